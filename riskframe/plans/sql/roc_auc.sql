-- Exact ROC AUC (ties half) of 1 - EXT_SOURCE_2 against default, per contract type and overall.
WITH s AS (
  SELECT NAME_CONTRACT_TYPE AS grp, 1 - EXT_SOURCE_2 AS s, TARGET FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
  UNION ALL
  SELECT 'ALL', 1 - EXT_SOURCE_2, TARGET FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
), d AS (
  SELECT grp, s, count(*) FILTER (WHERE TARGET = 1) AS p, count(*) FILTER (WHERE TARGET = 0) AS n FROM s GROUP BY grp, s
), c AS (
  SELECT grp, p, n, coalesce(sum(n) OVER (PARTITION BY grp ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d
)
SELECT grp, sum(p) AS n_pos, sum(n) AS n_neg,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY grp
