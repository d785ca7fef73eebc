-- Applicants with rows, all rows and rows matching no applicant, per history table.
WITH apps AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), bridge AS (
  SELECT SK_ID_BUREAU, min(SK_ID_CURR) AS SK_ID_CURR FROM bureau GROUP BY SK_ID_BUREAU
), bb AS (
  SELECT br.SK_ID_CURR, br.SK_ID_BUREAU IS NULL AS orphan FROM bureau_balance b LEFT JOIN bridge br ON b.SK_ID_BUREAU = br.SK_ID_BUREAU
), t AS (
  SELECT 'bureau' AS table_name, SK_ID_CURR, NULL AS orphan FROM bureau
  UNION ALL SELECT 'previous_application', SK_ID_CURR, NULL FROM previous_application
  UNION ALL SELECT 'pos_cash_balance', SK_ID_CURR, NULL FROM pos_cash_balance
  UNION ALL SELECT 'credit_card_balance', SK_ID_CURR, NULL FROM credit_card_balance
  UNION ALL SELECT 'installments_payments', SK_ID_CURR, NULL FROM installments_payments
  UNION ALL SELECT 'bureau_balance', SK_ID_CURR, orphan FROM bb
)
SELECT t.table_name,
  count(DISTINCT a.SK_ID_CURR) AS n_applicants,
  count(*) AS n_rows,
  count(*) FILTER (WHERE coalesce(t.orphan, a.SK_ID_CURR IS NULL)) AS n_unmatched
FROM t LEFT JOIN apps a ON t.SK_ID_CURR = a.SK_ID_CURR
GROUP BY t.table_name
