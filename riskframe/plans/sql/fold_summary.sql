-- Per-fold AUC of 1 - EXT_SOURCE_2 over folds SK_ID_CURR mod 5, running mean, mean and population std.
WITH s AS (
  SELECT CAST(SK_ID_CURR % 5 AS INTEGER) AS fold, 1 - EXT_SOURCE_2 AS s, TARGET FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
), d AS (
  SELECT fold, s, count(*) FILTER (WHERE TARGET = 1) AS p, count(*) FILTER (WHERE TARGET = 0) AS n FROM s GROUP BY fold, s
), c AS (
  SELECT fold, p, n, coalesce(sum(n) OVER (PARTITION BY fold ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d
), a AS (
  SELECT fold, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc FROM c GROUP BY fold
)
SELECT fold, auc, avg(auc) OVER (ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_auc,
  avg(auc) OVER () AS mean_auc, stddev_pop(auc) OVER () AS std_auc
FROM a
