-- Mean of the present external scores of each test applicant, standing in for fold-model scores.
WITH l AS (
  SELECT SK_ID_CURR, unnest([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3]) AS s FROM application_test
), c AS (
  SELECT SK_ID_CURR, CASE WHEN isnan(s) THEN NULL ELSE s END AS s FROM l
)
SELECT SK_ID_CURR, CAST(count(s) AS INTEGER) AS n_scores, avg(s) AS score FROM c GROUP BY SK_ID_CURR
