-- Every monthly bureau status row with the applicant of its credit; orphans keep NULL.
WITH bridge AS (
  SELECT SK_ID_BUREAU, min(SK_ID_CURR) AS SK_ID_CURR FROM bureau GROUP BY SK_ID_BUREAU
)
SELECT bb.SK_ID_BUREAU, bb.MONTHS_BALANCE, bb.STATUS, br.SK_ID_CURR
FROM bureau_balance bb LEFT JOIN bridge br ON bb.SK_ID_BUREAU = br.SK_ID_BUREAU
