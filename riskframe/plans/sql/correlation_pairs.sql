-- Absolute Pearson correlation of every pair of numeric applicant columns over rows where both are present.
WITH wide AS (
  SELECT SK_ID_CURR, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END AS YEARS_BEGINEXPLUATATION_MEDI, CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END AS FLOORSMAX_MEDI, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS FLAG_DOCUMENT_2, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS FLAG_DOCUMENT_4, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS FLAG_DOCUMENT_5, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS FLAG_DOCUMENT_7, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8, CAST(FLAG_DOCUMENT_9 AS DOUBLE) AS FLAG_DOCUMENT_9, CAST(FLAG_DOCUMENT_10 AS DOUBLE) AS FLAG_DOCUMENT_10, CAST(FLAG_DOCUMENT_11 AS DOUBLE) AS FLAG_DOCUMENT_11, CAST(FLAG_DOCUMENT_12 AS DOUBLE) AS FLAG_DOCUMENT_12, CAST(FLAG_DOCUMENT_13 AS DOUBLE) AS FLAG_DOCUMENT_13, CAST(FLAG_DOCUMENT_14 AS DOUBLE) AS FLAG_DOCUMENT_14, CAST(FLAG_DOCUMENT_15 AS DOUBLE) AS FLAG_DOCUMENT_15, CAST(FLAG_DOCUMENT_16 AS DOUBLE) AS FLAG_DOCUMENT_16, CAST(FLAG_DOCUMENT_17 AS DOUBLE) AS FLAG_DOCUMENT_17, CAST(FLAG_DOCUMENT_18 AS DOUBLE) AS FLAG_DOCUMENT_18, CAST(FLAG_DOCUMENT_19 AS DOUBLE) AS FLAG_DOCUMENT_19, CAST(FLAG_DOCUMENT_20 AS DOUBLE) AS FLAG_DOCUMENT_20, CAST(FLAG_DOCUMENT_21 AS DOUBLE) AS FLAG_DOCUMENT_21, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS AMT_REQ_CREDIT_BUREAU_DAY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train
), long AS (
  UNPIVOT wide ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME column_name VALUE value
), names AS (
  SELECT unnest(['CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) AS column_name
), pairs AS (
  SELECT a.column_name AS feature_a, b.column_name AS feature_b FROM names a JOIN names b ON a.column_name < b.column_name
), stats AS (
  SELECT a.column_name AS feature_a, b.column_name AS feature_b, count(*) AS n_both,
         regr_sxx(b.value, a.value) AS sxx, regr_syy(b.value, a.value) AS syy, regr_sxy(b.value, a.value) AS sxy
  FROM long a JOIN long b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.column_name < b.column_name
  GROUP BY 1, 2
)
SELECT p.feature_a, p.feature_b, coalesce(s.n_both, 0) AS n_both,
       CASE WHEN s.sxx * s.syy > 0 THEN least(1.0, abs(s.sxy / sqrt(s.sxx * s.syy))) END AS abs_corr
FROM pairs p LEFT JOIN stats s ON p.feature_a = s.feature_a AND p.feature_b = s.feature_b
