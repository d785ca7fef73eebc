-- Thirteen payment-behaviour features per applicant from instalment payments.
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, DAYS_INSTALMENT AS di, DAYS_ENTRY_PAYMENT AS de,
         AMT_INSTALMENT AS ai, AMT_PAYMENT AS ap,
         DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay
  FROM installments_payments
)
SELECT SK_ID_CURR,
  max(delay) AS inst_PAYMENT_DELAY_MAX,
  avg(CASE WHEN delay < 0 THEN 0 ELSE delay END) AS inst_PAYMENT_LATE_MEAN,
  avg(CASE WHEN di - de < 0 THEN 0 ELSE di - de END) AS inst_PAYMENT_EARLY_MEAN,
  max(CASE WHEN di - de < 0 THEN 0 ELSE di - de END) AS inst_PAYMENT_EARLY_MAX,
  max(delay / (abs(di) + 1)) AS inst_DELAY_RATIO_MAX,
  avg(CASE WHEN ai + 1e-5 = 0 THEN NULL ELSE ap / (ai + 1e-5) END) AS inst_PAYMENT_RATIO_MEAN,
  max(CASE WHEN ai + 1e-5 = 0 THEN NULL ELSE ap / (ai + 1e-5) END) AS inst_PAYMENT_RATIO_MAX,
  avg(abs(ap - ai)) AS inst_ABS_PAY_DIFF_MEAN,
  avg(CASE WHEN ap < ai THEN 1 ELSE 0 END) AS inst_IS_UNDERPAYMENT_MEAN,
  avg(CASE WHEN ap > ai THEN 1 ELSE 0 END) AS inst_IS_OVERPAYMENT_MEAN,
  CAST(sum(CASE WHEN ap = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inst_MISSED_PAYMENT_SUM,
  CAST(sum(CASE WHEN ap = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inst_PAID_NOTHING_BUT_SHOULD_SUM,
  count(DISTINCT SK_ID_PREV) AS inst_NUM_PREV_LOANS_NUNIQUE
FROM p
GROUP BY SK_ID_CURR
