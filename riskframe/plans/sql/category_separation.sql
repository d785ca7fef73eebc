-- Text columns ranked by the unweighted mean distance of their levels' default rates from the overall rate.
WITH l AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level, TARGET FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS level, TARGET FROM application_train WHERE CODE_GENDER IS NOT NULL
  UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level, TARGET FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS level, TARGET FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS level, TARGET FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level, TARGET FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level, TARGET FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level, TARGET FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level, TARGET FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level, TARGET FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS level, TARGET FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level, TARGET FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL
), overall AS (SELECT avg(TARGET) AS o FROM application_train),
r AS (SELECT column_name, level, avg(TARGET) AS rate FROM l GROUP BY column_name, level),
s AS (SELECT column_name, count(*) AS n_levels, avg(abs(rate - o)) AS score FROM r, overall GROUP BY column_name HAVING count(*) >= 2)
SELECT column_name, n_levels, score, CAST(row_number() OVER (ORDER BY round(score, 12) DESC, column_name) AS INTEGER) AS rank FROM s
