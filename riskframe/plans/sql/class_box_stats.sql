-- Box-plot numbers of the credit amount per class: interpolated quartiles, 1.5 IQR whiskers, outliers.
WITH v AS (
  SELECT TARGET, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS v FROM application_train
), q AS (
  SELECT TARGET, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v WHERE v IS NOT NULL GROUP BY TARGET
), w AS (
  SELECT q.TARGET, min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN v ON q.TARGET = v.TARGET WHERE v.v IS NOT NULL GROUP BY q.TARGET
)
SELECT q.TARGET, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
  (SELECT count(*) FROM v WHERE v.TARGET = q.TARGET AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS n_outliers
FROM q JOIN w ON q.TARGET = w.TARGET
