-- Type and number of present values for every applicant column.
SELECT 'SK_ID_CURR' AS column_name, 1 AS position, 'bigint' AS spark_type, count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'TARGET' AS column_name, 2 AS position, 'int' AS spark_type, count(*) FILTER (WHERE TARGET IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 3 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 4 AS position, 'string' AS spark_type, count(*) FILTER (WHERE CODE_GENDER IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 5 AS position, 'string' AS spark_type, count(*) FILTER (WHERE FLAG_OWN_CAR IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 6 AS position, 'string' AS spark_type, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 7 AS position, 'bigint' AS spark_type, count(*) FILTER (WHERE CNT_CHILDREN IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 8 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND NOT isnan(AMT_INCOME_TOTAL)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 9 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_CREDIT IS NOT NULL AND NOT isnan(AMT_CREDIT)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 10 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_ANNUITY IS NOT NULL AND NOT isnan(AMT_ANNUITY)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 11 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_GOODS_PRICE IS NOT NULL AND NOT isnan(AMT_GOODS_PRICE)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 12 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 13 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 14 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 15 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 16 AS position, 'string' AS spark_type, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 17 AS position, 'bigint' AS spark_type, count(*) FILTER (WHERE DAYS_BIRTH IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 18 AS position, 'bigint' AS spark_type, count(*) FILTER (WHERE DAYS_EMPLOYED IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 19 AS position, 'double' AS spark_type, count(*) FILTER (WHERE DAYS_REGISTRATION IS NOT NULL AND NOT isnan(DAYS_REGISTRATION)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 20 AS position, 'bigint' AS spark_type, count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 21 AS position, 'string' AS spark_type, count(*) FILTER (WHERE OCCUPATION_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 22 AS position, 'double' AS spark_type, count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NOT NULL AND NOT isnan(CNT_FAM_MEMBERS)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 23 AS position, 'string' AS spark_type, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 24 AS position, 'string' AS spark_type, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 25 AS position, 'double' AS spark_type, count(*) FILTER (WHERE EXT_SOURCE_1 IS NOT NULL AND NOT isnan(EXT_SOURCE_1)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 26 AS position, 'double' AS spark_type, count(*) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 27 AS position, 'double' AS spark_type, count(*) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS column_name, 28 AS position, 'double' AS spark_type, count(*) FILTER (WHERE YEARS_BEGINEXPLUATATION_MEDI IS NOT NULL AND NOT isnan(YEARS_BEGINEXPLUATATION_MEDI)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS column_name, 29 AS position, 'double' AS spark_type, count(*) FILTER (WHERE FLOORSMAX_MEDI IS NOT NULL AND NOT isnan(FLOORSMAX_MEDI)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 30 AS position, 'double' AS spark_type, count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NOT NULL AND NOT isnan(DAYS_LAST_PHONE_CHANGE)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 31 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, 32 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, 33 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, 34 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, 35 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, 36 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, 37 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_9' AS column_name, 38 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_10' AS column_name, 39 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_11' AS column_name, 40 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS column_name, 41 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_13' AS column_name, 42 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_14' AS column_name, 43 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_15' AS column_name, 44 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_16' AS column_name, 45 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_17' AS column_name, 46 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_18' AS column_name, 47 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_19' AS column_name, 48 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_20' AS column_name, 49 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_21' AS column_name, 50 AS position, 'int' AS spark_type, count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NOT NULL) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, 51 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_DAY IS NOT NULL AND NOT isnan(AMT_REQ_CREDIT_BUREAU_DAY)) AS n_present, count(*) AS n_rows FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 52 AS position, 'double' AS spark_type, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NOT NULL AND NOT isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS n_present, count(*) AS n_rows FROM application_train
