-- Shape, type families and the five columns with most gaps and most zeros of every credit table.
WITH per_column AS (
  SELECT 'application_train' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM application_train) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_REGISTRATION', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_CURR', 'TARGET', 'NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'CNT_CHILDREN', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_ID_PUBLISH', 'OCCUPATION_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'ORGANIZATION_TYPE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21'])) FROM application_train) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_CURR', 'TARGET', 'CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'OCCUPATION_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'ORGANIZATION_TYPE'])) FROM application_train) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'application_test' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM application_test) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_REGISTRATION', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_CURR', 'NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'CNT_CHILDREN', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_ID_PUBLISH', 'OCCUPATION_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'ORGANIZATION_TYPE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21'])) FROM application_test) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_CURR', 'CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'OCCUPATION_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'ORGANIZATION_TYPE'])) FROM application_test) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'bureau' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM bureau) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['DAYS_CREDIT_ENDDATE', 'DAYS_ENDDATE_FACT', 'AMT_CREDIT_MAX_OVERDUE', 'AMT_CREDIT_SUM', 'AMT_CREDIT_SUM_DEBT', 'AMT_CREDIT_SUM_LIMIT', 'AMT_CREDIT_SUM_OVERDUE', 'AMT_ANNUITY']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_CURR', 'SK_ID_BUREAU', 'CREDIT_ACTIVE', 'CREDIT_CURRENCY', 'DAYS_CREDIT', 'CREDIT_DAY_OVERDUE', 'CNT_CREDIT_PROLONG', 'CREDIT_TYPE', 'DAYS_CREDIT_UPDATE'])) FROM bureau) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_CURR', 'SK_ID_BUREAU', 'DAYS_CREDIT', 'CREDIT_DAY_OVERDUE', 'DAYS_CREDIT_ENDDATE', 'DAYS_ENDDATE_FACT', 'AMT_CREDIT_MAX_OVERDUE', 'CNT_CREDIT_PROLONG', 'AMT_CREDIT_SUM', 'AMT_CREDIT_SUM_DEBT', 'AMT_CREDIT_SUM_LIMIT', 'AMT_CREDIT_SUM_OVERDUE', 'DAYS_CREDIT_UPDATE', 'AMT_ANNUITY']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['CREDIT_ACTIVE', 'CREDIT_CURRENCY', 'CREDIT_TYPE'])) FROM bureau) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'bureau_balance' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM bureau_balance) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(lambda c: c IN ['SK_ID_BUREAU', 'MONTHS_BALANCE', 'STATUS'])) FROM bureau_balance) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_BUREAU', 'MONTHS_BALANCE']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['STATUS'])) FROM bureau_balance) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'previous_application' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM previous_application) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['AMT_ANNUITY', 'AMT_APPLICATION', 'AMT_CREDIT', 'AMT_DOWN_PAYMENT', 'AMT_GOODS_PRICE', 'CNT_PAYMENT', 'DAYS_FIRST_DRAWING', 'DAYS_FIRST_DUE', 'DAYS_LAST_DUE', 'DAYS_TERMINATION', 'NFLAG_INSURED_ON_APPROVAL']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'NAME_CONTRACT_TYPE', 'NAME_CASH_LOAN_PURPOSE', 'NAME_CONTRACT_STATUS', 'DAYS_DECISION', 'NAME_PAYMENT_TYPE', 'CODE_REJECT_REASON', 'NAME_CLIENT_TYPE', 'CHANNEL_TYPE', 'NAME_YIELD_GROUP'])) FROM previous_application) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'AMT_ANNUITY', 'AMT_APPLICATION', 'AMT_CREDIT', 'AMT_DOWN_PAYMENT', 'AMT_GOODS_PRICE', 'DAYS_DECISION', 'CNT_PAYMENT', 'DAYS_FIRST_DRAWING', 'DAYS_FIRST_DUE', 'DAYS_LAST_DUE', 'DAYS_TERMINATION', 'NFLAG_INSURED_ON_APPROVAL']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['NAME_CONTRACT_TYPE', 'NAME_CASH_LOAN_PURPOSE', 'NAME_CONTRACT_STATUS', 'NAME_PAYMENT_TYPE', 'CODE_REJECT_REASON', 'NAME_CLIENT_TYPE', 'CHANNEL_TYPE', 'NAME_YIELD_GROUP'])) FROM previous_application) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'pos_cash_balance' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM pos_cash_balance) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['CNT_INSTALMENT', 'CNT_INSTALMENT_FUTURE']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'NAME_CONTRACT_STATUS', 'SK_DPD', 'SK_DPD_DEF'])) FROM pos_cash_balance) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'CNT_INSTALMENT', 'CNT_INSTALMENT_FUTURE', 'SK_DPD', 'SK_DPD_DEF']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['NAME_CONTRACT_STATUS'])) FROM pos_cash_balance) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'credit_card_balance' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM credit_card_balance) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['AMT_BALANCE', 'AMT_CREDIT_LIMIT_ACTUAL', 'AMT_DRAWINGS_ATM_CURRENT', 'AMT_DRAWINGS_CURRENT', 'AMT_INST_MIN_REGULARITY', 'AMT_PAYMENT_CURRENT', 'AMT_RECEIVABLE_PRINCIPAL', 'AMT_RECIVABLE', 'AMT_TOTAL_RECEIVABLE']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'CNT_DRAWINGS_CURRENT', 'NAME_CONTRACT_STATUS', 'SK_DPD', 'SK_DPD_DEF'])) FROM credit_card_balance) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'AMT_BALANCE', 'AMT_CREDIT_LIMIT_ACTUAL', 'AMT_DRAWINGS_ATM_CURRENT', 'AMT_DRAWINGS_CURRENT', 'AMT_INST_MIN_REGULARITY', 'AMT_PAYMENT_CURRENT', 'AMT_RECEIVABLE_PRINCIPAL', 'AMT_RECIVABLE', 'AMT_TOTAL_RECEIVABLE', 'CNT_DRAWINGS_CURRENT', 'SK_DPD', 'SK_DPD_DEF']) = 0 THEN 1 ELSE 0 END), 0 * count(COLUMNS(lambda c: c IN ['NAME_CONTRACT_STATUS'])) FROM credit_card_balance) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
  UNION ALL
  SELECT 'installments_payments' AS table_name, p.item, p.present, z.zeros, (SELECT count(*) FROM installments_payments) AS n
  FROM (UNPIVOT (SELECT count(nullif(COLUMNS(lambda c: c IN ['NUM_INSTALMENT_VERSION', 'DAYS_INSTALMENT', 'DAYS_ENTRY_PAYMENT', 'AMT_INSTALMENT', 'AMT_PAYMENT']), 'NaN'::DOUBLE)), count(COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'NUM_INSTALMENT_NUMBER'])) FROM installments_payments) ON COLUMNS(*) INTO NAME item VALUE present) p
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ['SK_ID_PREV', 'SK_ID_CURR', 'NUM_INSTALMENT_VERSION', 'NUM_INSTALMENT_NUMBER', 'DAYS_INSTALMENT', 'DAYS_ENTRY_PAYMENT', 'AMT_INSTALMENT', 'AMT_PAYMENT']) = 0 THEN 1 ELSE 0 END) FROM installments_payments) ON COLUMNS(*) INTO NAME item VALUE zeros) z ON p.item = z.item
), shares AS (
  SELECT table_name, 'missing' AS section, item, (n - present) / n AS value FROM per_column
  UNION ALL
  SELECT table_name, 'zero', item, zeros / n FROM per_column
), ranked AS (
  SELECT table_name, section, item, row_number() OVER (PARTITION BY table_name, section ORDER BY value DESC, item) AS rank, value
  FROM shares WHERE value > 0
)
SELECT table_name, section, item, CAST(rank AS INTEGER) AS rank, value FROM ranked WHERE rank <= 5
UNION ALL
SELECT DISTINCT table_name, 'shape', table_name, 0, CAST(n AS DOUBLE) FROM per_column
UNION ALL
SELECT t, 'shape', f, 0, v FROM (VALUES ('application_train', 'integer', 26.0), ('application_train', 'floating', 14.0), ('application_train', 'string', 12.0), ('application_test', 'integer', 25.0), ('application_test', 'floating', 14.0), ('application_test', 'string', 12.0), ('bureau', 'integer', 6.0), ('bureau', 'floating', 8.0), ('bureau', 'string', 3.0), ('bureau_balance', 'integer', 2.0), ('bureau_balance', 'floating', 0.0), ('bureau_balance', 'string', 1.0), ('previous_application', 'integer', 3.0), ('previous_application', 'floating', 11.0), ('previous_application', 'string', 8.0), ('pos_cash_balance', 'integer', 5.0), ('pos_cash_balance', 'floating', 2.0), ('pos_cash_balance', 'string', 1.0), ('credit_card_balance', 'integer', 6.0), ('credit_card_balance', 'floating', 9.0), ('credit_card_balance', 'string', 1.0), ('installments_payments', 'integer', 3.0), ('installments_payments', 'floating', 5.0), ('installments_payments', 'string', 0.0)) AS fam(t, f, v)
