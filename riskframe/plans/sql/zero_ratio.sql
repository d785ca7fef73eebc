-- Share of rows equal to numeric zero per card balance column, highest first.
WITH r AS (
SELECT 'SK_ID_PREV' AS column_name, count(*) FILTER (WHERE SK_ID_PREV = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'SK_ID_CURR' AS column_name, count(*) FILTER (WHERE SK_ID_CURR = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'MONTHS_BALANCE' AS column_name, count(*) FILTER (WHERE MONTHS_BALANCE = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_BALANCE' AS column_name, count(*) FILTER (WHERE AMT_BALANCE = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, count(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, count(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_DRAWINGS_CURRENT' AS column_name, count(*) FILTER (WHERE AMT_DRAWINGS_CURRENT = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_INST_MIN_REGULARITY' AS column_name, count(*) FILTER (WHERE AMT_INST_MIN_REGULARITY = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_PAYMENT_CURRENT' AS column_name, count(*) FILTER (WHERE AMT_PAYMENT_CURRENT = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, count(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_RECIVABLE' AS column_name, count(*) FILTER (WHERE AMT_RECIVABLE = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'AMT_TOTAL_RECEIVABLE' AS column_name, count(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'CNT_DRAWINGS_CURRENT' AS column_name, count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'NAME_CONTRACT_STATUS' AS column_name, 0.0 AS zero_ratio
UNION ALL
SELECT 'SK_DPD' AS column_name, count(*) FILTER (WHERE SK_DPD = 0) / count(*) AS zero_ratio FROM credit_card_balance
UNION ALL
SELECT 'SK_DPD_DEF' AS column_name, count(*) FILTER (WHERE SK_DPD_DEF = 0) / count(*) AS zero_ratio FROM credit_card_balance
)
SELECT column_name, zero_ratio, CAST(row_number() OVER (ORDER BY zero_ratio DESC, column_name) AS INTEGER) AS rank FROM r
