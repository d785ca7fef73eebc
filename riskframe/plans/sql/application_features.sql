-- The cleaned applicant table with its eighteen derived features, train and test together.
WITH u AS (
  SELECT *, 1 AS IS_TRAIN FROM application_train
  UNION ALL BY NAME
  SELECT *, 0 AS IS_TRAIN FROM application_test
), med AS (
  SELECT median(FLOORSMAX_MEDI) AS m FROM u WHERE NOT isnan(FLOORSMAX_MEDI)
), c AS (
  SELECT u.*,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS days_emp,
    coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END, med.m) AS floors,
    CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3
  FROM u, med
), d AS (
  SELECT c.*,
    CASE WHEN -DAYS_BIRTH / 365.0 < 0 THEN 0 ELSE -DAYS_BIRTH / 365.0 END AS age,
    CASE WHEN -days_emp / 365.0 < 0 THEN 0 ELSE -days_emp / 365.0 END AS yrs,
    (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0))
      / nullif((CASE WHEN e1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN e2 IS NULL THEN 0 ELSE 1 END)
               + (CASE WHEN e3 IS NULL THEN 0 ELSE 1 END), 0) AS ext_mean,
    CASE WHEN NAME_EDUCATION_TYPE IN ('Secondary / secondary special', 'Lower secondary') THEN 'Secondary'
         WHEN NAME_EDUCATION_TYPE IN ('Higher education', 'Incomplete higher', 'Academic degree') THEN 'Higher'
         ELSE NAME_EDUCATION_TYPE END AS edu,
    CASE WHEN NAME_INCOME_TYPE IN ('Working', 'State servant') THEN 'Employed'
         WHEN NAME_INCOME_TYPE IN ('Commercial associate', 'Business Entity Type 3') THEN 'Self-employed'
         WHEN NAME_INCOME_TYPE = 'Pensioner' THEN 'Retired'
         ELSE NAME_INCOME_TYPE END AS inc,
    CASE WHEN NAME_FAMILY_STATUS IN ('Civil marriage', 'Single / not married', 'Widow', 'Separated') THEN 'Single'
         ELSE NAME_FAMILY_STATUS END AS fam
  FROM c
)
SELECT SK_ID_CURR, IS_TRAIN, TARGET,
  days_emp AS DAYS_EMPLOYED,
  floors AS FLOORSMAX_MEDI,
  age AS AGE,
  yrs AS YEARS_EMPLOYED,
  CASE WHEN AMT_INCOME_TOTAL > -1 THEN ln(1 + AMT_INCOME_TOTAL) END AS LOG_INCOME,
  CASE WHEN AMT_CREDIT > -1 THEN ln(1 + AMT_CREDIT) END AS LOG_CREDIT,
  CASE WHEN AMT_GOODS_PRICE > -1 THEN ln(1 + AMT_GOODS_PRICE) END AS LOG_GOODS_PRICE,
  CASE WHEN AMT_INCOME_TOTAL + 1 = 0 THEN NULL ELSE AMT_ANNUITY / (AMT_INCOME_TOTAL + 1) END AS ANNUITY_INCOME_RATIO,
  AMT_CREDIT - AMT_GOODS_PRICE AS CREDIT_GOODS_DIFF,
  CASE WHEN AMT_ANNUITY + 1 = 0 THEN NULL ELSE AMT_CREDIT / (AMT_ANNUITY + 1) END AS CREDIT_ANNUITY_RATIO,
  age * yrs AS AGE_EMPLOYED_PRODUCT,
  ext_mean AS EXT_SOURCE_MEAN,
  CASE WHEN -abs(DAYS_ID_PUBLISH) > -1 THEN ln(1 - abs(DAYS_ID_PUBLISH)) END * ext_mean AS ID_PUBLISH_SCORE_INTERACTION,
  AMT_REQ_CREDIT_BUREAU_DAY * (1 - ext_mean) AS CREDIT_STRESS_SCORE,
  YEARS_BEGINEXPLUATATION_MEDI * floors AS BUILDING_AGE_SCORE,
  CAST(coalesce(FLAG_DOCUMENT_2, 0) + coalesce(FLAG_DOCUMENT_3, 0) + coalesce(FLAG_DOCUMENT_4, 0) + coalesce(FLAG_DOCUMENT_5, 0) + coalesce(FLAG_DOCUMENT_6, 0) + coalesce(FLAG_DOCUMENT_7, 0) + coalesce(FLAG_DOCUMENT_8, 0) + coalesce(FLAG_DOCUMENT_9, 0) + coalesce(FLAG_DOCUMENT_10, 0) + coalesce(FLAG_DOCUMENT_11, 0) + coalesce(FLAG_DOCUMENT_12, 0) + coalesce(FLAG_DOCUMENT_13, 0) + coalesce(FLAG_DOCUMENT_14, 0) + coalesce(FLAG_DOCUMENT_15, 0) + coalesce(FLAG_DOCUMENT_16, 0) + coalesce(FLAG_DOCUMENT_17, 0) + coalesce(FLAG_DOCUMENT_18, 0) + coalesce(FLAG_DOCUMENT_19, 0) + coalesce(FLAG_DOCUMENT_20, 0) + coalesce(FLAG_DOCUMENT_21, 0) AS BIGINT) AS DOCUMENT_COUNT,
  edu AS EDU_SIMPLE, inc AS INC_SIMPLE, fam AS FAM_SIMPLE,
  edu || '_' || inc || '_' || fam AS SOCIO_GROUP
FROM d
