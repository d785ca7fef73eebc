-- Density histogram of the second external score per class on shared bins.
WITH v AS (
  SELECT TARGET, EXT_SOURCE_2 AS v FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
), s AS (
  SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v
), w AS (
  SELECT *, CASE WHEN iqr > 0 AND 2 * iqr * pow(n, -1.0 / 3) < (hi - lo) / (log2(n) + 1)
                 THEN 2 * iqr * pow(n, -1.0 / 3) ELSE (hi - lo) / (log2(n) + 1) END AS width FROM s
), b AS (
  SELECT *, CASE WHEN hi > lo THEN greatest(1, CAST(ceil((hi - lo) / width) AS INTEGER)) ELSE 1 END AS bins FROM w
), e AS (
  SELECT bins, CASE WHEN hi > lo THEN lo ELSE lo - 0.5 END AS edge0, CASE WHEN hi > lo THEN (hi - lo) / bins ELSE 1.0 END AS step FROM b
), binned AS (
  SELECT v.TARGET, least(greatest(CAST(floor((v.v - e.edge0) / e.step) AS INTEGER), 0), e.bins - 1) AS bin FROM v, e
), classes AS (
  SELECT TARGET, count(*) AS class_n FROM v GROUP BY TARGET
), grid AS (
  SELECT c.TARGET, c.class_n, g.bin, e.edge0 + g.bin * e.step AS lo, e.edge0 + (g.bin + 1) * e.step AS hi
  FROM classes c, e, (SELECT unnest(range(0, (SELECT bins FROM e))) AS bin) g
), counts AS (
  SELECT TARGET, bin, count(*) AS n_rows FROM binned GROUP BY TARGET, bin
)
SELECT g.TARGET, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi, coalesce(c.n_rows, 0) AS n_rows,
       coalesce(c.n_rows, 0) / (g.class_n * (g.hi - g.lo)) AS density
FROM grid g LEFT JOIN counts c ON g.TARGET = c.TARGET AND g.bin = c.bin
