-- Family-status indicators fitted on the labelled applicants, applied to the test applicants.
WITH lv AS (
  SELECT level, row_number() OVER (ORDER BY level) AS pos
  FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS level FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL) d
), ind AS (
  SELECT 'NAME_FAMILY_STATUS_' || level AS indicator, level FROM lv WHERE pos > 1
  UNION ALL SELECT 'NAME_FAMILY_STATUS_nan', NULL
)
SELECT t.SK_ID_CURR, ind.indicator,
  CAST(CASE WHEN ind.level IS NULL THEN (CASE WHEN t.NAME_FAMILY_STATUS IS NULL THEN 1 ELSE 0 END)
            WHEN t.NAME_FAMILY_STATUS = ind.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM application_test t, ind
