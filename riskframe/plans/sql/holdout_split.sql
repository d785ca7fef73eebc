-- Stratified 20% holdout: the first floor(n_c / 5) of each class in md5('42:' || key) order, plus one for the
-- classes with the largest remainders until ceil(n / 5) rows are held out.
WITH r AS (
  SELECT SK_ID_CURR, TARGET,
    row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS rk
  FROM application_train
), c AS (
  SELECT TARGET, count(*) AS n, count(*) // 5 AS fl, count(*) - 5 * (count(*) // 5) AS rem FROM application_train GROUP BY TARGET
), t AS (
  SELECT (sum(n) + 4) // 5 - sum(fl) AS extra FROM c
), a AS (
  SELECT c.TARGET, c.fl + CASE WHEN row_number() OVER (ORDER BY c.rem DESC, c.TARGET) <= t.extra THEN 1 ELSE 0 END AS take FROM c, t
)
SELECT r.SK_ID_CURR, r.TARGET, CAST(CASE WHEN r.rk <= a.take THEN 1 ELSE 0 END AS INTEGER) AS is_holdout
FROM r JOIN a ON r.TARGET = a.TARGET
