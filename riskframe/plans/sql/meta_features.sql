-- Three score tables matched by key next to each labelled applicant.
WITH t AS (SELECT SK_ID_CURR, TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train),
l AS (SELECT SK_ID_CURR, EXT_SOURCE_1 AS score FROM t WHERE EXT_SOURCE_1 IS NOT NULL AND NOT isnan(EXT_SOURCE_1)),
c AS (SELECT SK_ID_CURR, EXT_SOURCE_2 AS score FROM t WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
x AS (SELECT SK_ID_CURR, EXT_SOURCE_3 AS score FROM t WHERE EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3))
SELECT t.SK_ID_CURR, t.TARGET, l.score AS lgb, c.score AS cat, x.score AS xgb
FROM t LEFT JOIN l ON t.SK_ID_CURR = l.SK_ID_CURR LEFT JOIN c ON t.SK_ID_CURR = c.SK_ID_CURR LEFT JOIN x ON t.SK_ID_CURR = x.SK_ID_CURR
