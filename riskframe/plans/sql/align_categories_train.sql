-- Test applicants' text values coded by the labelled rows' vocabulary; unseen levels are NULL.
WITH v AS (
  SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, level FROM (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level FROM application_train
  UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS level FROM application_train
  UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level FROM application_train
  UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level FROM application_train
  UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level FROM application_train
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM application_train
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM application_train
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM application_train
  UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level FROM application_train
  UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level FROM application_train
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level FROM application_train
  UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level FROM application_train) s WHERE level IS NOT NULL) d
), l AS (
  SELECT SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'CODE_GENDER' AS column_name, CODE_GENDER AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level FROM application_test
  UNION ALL SELECT SK_ID_CURR, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level FROM application_test
)
SELECT l.SK_ID_CURR, l.column_name, l.level, v.code FROM l LEFT JOIN v ON l.column_name = v.column_name AND l.level = v.level
