-- Five stratified folds: rank applicants within their class by md5('42:' || key), fold = (rank - 1) mod 5.
SELECT SK_ID_CURR, TARGET,
  CAST((row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) - 1) % 5 AS INTEGER) AS fold
FROM application_train
