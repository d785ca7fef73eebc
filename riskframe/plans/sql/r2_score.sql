-- R^2 of EXT_SOURCE_2 as a prediction of EXT_SOURCE_3, over rows where both are present.
WITH b AS (
  SELECT EXT_SOURCE_2 AS p, EXT_SOURCE_3 AS a FROM application_train
  WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2) AND EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3)
)
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(a) < max(a) THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2
FROM b
