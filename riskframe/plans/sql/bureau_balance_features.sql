-- Six delinquency features per applicant from monthly bureau statuses; orphan months left out.
WITH bridge AS (
  SELECT SK_ID_BUREAU, min(SK_ID_CURR) AS SK_ID_CURR FROM bureau GROUP BY SK_ID_BUREAU
), m AS (
  SELECT br.SK_ID_CURR, bb.MONTHS_BALANCE,
         CASE bb.STATUS WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 ELSE 0 END AS sev,
         CASE WHEN bb.STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS delinq
  FROM bureau_balance bb JOIN bridge br ON bb.SK_ID_BUREAU = br.SK_ID_BUREAU
)
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_COUNT,
  avg(sev) AS bb_STATUS_NUM_MEAN,
  CAST(max(sev) AS INTEGER) AS bb_STATUS_NUM_MAX,
  avg(delinq) AS bb_DELINQ_MEAN
FROM m
GROUP BY SK_ID_CURR
