-- The ten applicants of train and test with the highest declared income.
WITH a AS (
  SELECT SK_ID_CURR, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, 1 AS IS_TRAIN FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0 FROM application_test
)
SELECT CAST(row_number() OVER (ORDER BY AMT_INCOME_TOTAL DESC NULLS LAST, SK_ID_CURR) AS INTEGER) AS rank,
       SK_ID_CURR, AMT_INCOME_TOTAL, IS_TRAIN
FROM a ORDER BY rank LIMIT 10
