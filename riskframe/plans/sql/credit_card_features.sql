-- Twelve utilisation, payment and delinquency features per applicant from card balances.
WITH c AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF,
         AMT_BALANCE AS bal, AMT_CREDIT_LIMIT_ACTUAL AS lim, AMT_DRAWINGS_CURRENT AS draw,
         AMT_PAYMENT_CURRENT AS pay, AMT_TOTAL_RECEIVABLE AS tot, AMT_RECEIVABLE_PRINCIPAL AS princ
  FROM credit_card_balance
)
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_COUNT,
  avg(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE bal / (lim + 1e-5) END) AS ccb_LIMIT_BAL_RATIO_MEAN,
  max(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE bal / (lim + 1e-5) END) AS ccb_LIMIT_BAL_RATIO_MAX,
  avg(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE draw / (lim + 1e-5) END) AS ccb_DRAWINGS_RATIO_MEAN,
  avg(CASE WHEN bal + 1e-5 = 0 THEN NULL ELSE pay / (bal + 1e-5) END) AS ccb_PAYMENT_BAL_RATIO_MEAN,
  avg(CASE WHEN tot + 1e-5 = 0 THEN NULL ELSE (tot - princ) / (tot + 1e-5) END) AS ccb_RECV_DIFF_RATIO_MEAN,
  avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_MEAN,
  max(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_MAX,
  avg(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_DEF_MEAN,
  max(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_DEF_MAX
FROM c
GROUP BY SK_ID_CURR
