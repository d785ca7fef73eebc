-- Text columns as smoothed default rates (prior 0.08) of the labelled applicants before each one in the order of md5('42:' || key).
WITH applicants AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS position FROM application_train
  UNION ALL BY NAME
  SELECT * FROM application_test
), labels AS (
  SELECT SK_ID_CURR, position, TARGET, column_name, label
  FROM applicants UNPIVOT INCLUDE NULLS (label FOR column_name IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE,
  NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE))
), codes AS (
  -- Test applicants have no position and come last, so that all labelled ones lie before them.
  SELECT SK_ID_CURR, CAST(position IS NOT NULL AS INTEGER) AS IS_TRAIN, position, column_name,
    (coalesce(sum(CAST(TARGET = 1 AS INTEGER)) OVER earlier, 0) + 0.08::DOUBLE) / (count(position) OVER earlier + 1) AS code
  FROM labels
  WINDOW earlier AS (PARTITION BY column_name, label ORDER BY position NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT SK_ID_CURR, IS_TRAIN, position,
  NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE,
  NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE
FROM (PIVOT codes ON column_name USING first(code) GROUP BY SK_ID_CURR, IS_TRAIN, position)
