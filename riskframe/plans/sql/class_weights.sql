-- Row weights per class: negatives / positives for defaulters (1 for others), and n / (2 * class count).
WITH c AS (SELECT TARGET, count(*) AS n_rows FROM application_train GROUP BY TARGET)
SELECT TARGET, n_rows,
  CASE WHEN TARGET = 1 THEN (SELECT sum(n_rows) FROM c WHERE TARGET = 0) / nullif((SELECT sum(n_rows) FROM c WHERE TARGET = 1), 0) ELSE 1.0 END AS weight_ratio,
  (SELECT sum(n_rows) FROM c) / (2.0 * n_rows) AS weight_balanced
FROM c
