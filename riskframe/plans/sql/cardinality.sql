-- Exact number of distinct present values per applicant column.
SELECT 'SK_ID_CURR' AS column_name, 'numeric' AS kind, count(DISTINCT SK_ID_CURR) AS n_distinct FROM application_train
UNION ALL
SELECT 'TARGET' AS column_name, 'numeric' AS kind, count(DISTINCT TARGET) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'text' AS kind, count(DISTINCT NAME_CONTRACT_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 'text' AS kind, count(DISTINCT CODE_GENDER) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 'text' AS kind, count(DISTINCT FLAG_OWN_CAR) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 'text' AS kind, count(DISTINCT FLAG_OWN_REALTY) AS n_distinct FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 'numeric' AS kind, count(DISTINCT CNT_CHILDREN) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 'text' AS kind, count(DISTINCT NAME_TYPE_SUITE) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 'text' AS kind, count(DISTINCT NAME_INCOME_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'text' AS kind, count(DISTINCT NAME_EDUCATION_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 'text' AS kind, count(DISTINCT NAME_FAMILY_STATUS) AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 'text' AS kind, count(DISTINCT NAME_HOUSING_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 'numeric' AS kind, count(DISTINCT DAYS_BIRTH) AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 'numeric' AS kind, count(DISTINCT DAYS_EMPLOYED) AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS kind, count(DISTINCT DAYS_ID_PUBLISH) AS n_distinct FROM application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 'text' AS kind, count(DISTINCT OCCUPATION_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS n_distinct FROM application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'text' AS kind, count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS n_distinct FROM application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 'text' AS kind, count(DISTINCT ORGANIZATION_TYPE) AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS n_distinct FROM application_train
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END) AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_2) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_3) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_4) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_5) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_6) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_7) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_8) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_9' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_9) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_10' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_10) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_11' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_11) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_12) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_13' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_13) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_14' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_14) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_15' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_15) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_16' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_16) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_17' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_17) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_18' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_18) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_19' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_19) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_20' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_20) AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_21' AS column_name, 'numeric' AS kind, count(DISTINCT FLAG_DOCUMENT_21) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END) AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS kind, count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS n_distinct FROM application_train
