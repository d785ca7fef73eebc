-- Rows, columns and columns per type family of each credit table.
SELECT 'application_train' AS table_name, count(*) AS n_rows, 52 AS n_columns, 26 AS n_integer, 14 AS n_floating, 12 AS n_string FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, count(*) AS n_rows, 51 AS n_columns, 25 AS n_integer, 14 AS n_floating, 12 AS n_string FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, count(*) AS n_rows, 17 AS n_columns, 6 AS n_integer, 8 AS n_floating, 3 AS n_string FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS n_rows, 3 AS n_columns, 2 AS n_integer, 0 AS n_floating, 1 AS n_string FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS n_rows, 22 AS n_columns, 3 AS n_integer, 11 AS n_floating, 8 AS n_string FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS n_rows, 8 AS n_columns, 5 AS n_integer, 2 AS n_floating, 1 AS n_string FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS n_rows, 16 AS n_columns, 6 AS n_integer, 9 AS n_floating, 1 AS n_string FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS n_rows, 8 AS n_columns, 3 AS n_integer, 5 AS n_floating, 0 AS n_string FROM installments_payments
