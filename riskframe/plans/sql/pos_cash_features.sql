-- Ten term and delinquency features per applicant from point-of-sale and cash balances.
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_COUNT,
  avg(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS pc_CNT_INSTALMENT_MEAN,
  avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS pc_CNT_INSTALMENT_FUTURE_MEAN,
  avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_MEAN,
  max(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_MAX,
  avg(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_DEF_MEAN,
  max(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_DEF_MAX,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1 ELSE 0 END) AS pc_ACTIVE_MEAN
FROM pos_cash_balance
GROUP BY SK_ID_CURR
