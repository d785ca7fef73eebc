-- History rows by outcome: equal rows are counted first, then compared with their parent.
WITH judged AS (
  SELECT 'bureau_balance' AS table_name, n, p.id IS NULL AS orphan, FALSE AS foreign_row
  FROM (SELECT x.SK_ID_BUREAU AS SK_ID_BUREAU, count(*) AS n FROM bureau_balance x GROUP BY x, x.SK_ID_BUREAU) c
  LEFT JOIN (SELECT DISTINCT SK_ID_BUREAU AS id FROM bureau) p ON c.SK_ID_BUREAU = p.id
  UNION ALL
  SELECT table_name, n, p.id IS NULL, p.id IS NOT NULL AND c.SK_ID_CURR IS DISTINCT FROM p.owner
  FROM (
    SELECT 'pos_cash_balance' AS table_name, x.SK_ID_PREV AS id, x.SK_ID_CURR AS SK_ID_CURR, count(*) AS n FROM pos_cash_balance x GROUP BY x, x.SK_ID_PREV, x.SK_ID_CURR
    UNION ALL
    SELECT 'credit_card_balance', x.SK_ID_PREV, x.SK_ID_CURR, count(*) FROM credit_card_balance x GROUP BY x, x.SK_ID_PREV, x.SK_ID_CURR
    UNION ALL
    SELECT 'installments_payments', x.SK_ID_PREV, x.SK_ID_CURR, count(*) FROM installments_payments x GROUP BY x, x.SK_ID_PREV, x.SK_ID_CURR
  ) c
  LEFT JOIN (SELECT SK_ID_PREV AS id, min(SK_ID_CURR) AS owner FROM previous_application GROUP BY SK_ID_PREV) p ON c.id = p.id
), counted AS (
  SELECT table_name,
    coalesce(sum(n) FILTER (orphan), 0) AS no_parent,
    coalesce(sum(n) FILTER (foreign_row), 0) AS other_applicant,
    coalesce(sum(n - 1) FILTER (NOT orphan AND NOT foreign_row), 0) AS repeat,
    count(*) FILTER (NOT orphan AND NOT foreign_row) AS clean
  FROM judged GROUP BY table_name
)
SELECT table_name, outcome, CAST(n_rows AS BIGINT) AS n_rows
FROM counted UNPIVOT (n_rows FOR outcome IN (no_parent, other_applicant, repeat, clean))
