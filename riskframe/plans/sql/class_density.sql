-- Gaussian kernel density of applicant age per class on a 200-point grid.
WITH v AS (
  SELECT TARGET, -DAYS_BIRTH / 365.0 AS v FROM application_train WHERE DAYS_BIRTH IS NOT NULL
), s AS (
  SELECT TARGET, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY TARGET
), h AS (
  SELECT *, sd * pow(n, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0
), grid AS (
  SELECT TARGET, n, bw, p.point, (lo - 3 * bw) + p.point * ((hi + 3 * bw) - (lo - 3 * bw)) / 199 AS x
  FROM h, (SELECT unnest(range(0, 200)) AS point) p
)
SELECT g.TARGET, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bw) * ((g.x - v.v) / g.bw)) / (g.bw * sqrt(2 * pi()))) / g.n AS density
FROM grid g JOIN v ON g.TARGET = v.TARGET
GROUP BY g.TARGET, g.point, g.x, g.n
