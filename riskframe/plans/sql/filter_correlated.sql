-- For every pair of numeric applicant features correlated above 0.9, the less important one is dropped.
WITH names AS (
  SELECT unnest(['CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) AS feature, unnest(range(0, 38)) AS pos
), tl AS (
  SELECT feature, TARGET, nullif(value, 'NaN'::DOUBLE) AS value
  FROM (SELECT TARGET, CAST(COLUMNS(lambda c: c IN ['CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) AS DOUBLE) FROM application_train)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(lambda c: c != 'TARGET')))
), cr AS (
  SELECT n.feature, n.pos, s.corr FROM names n LEFT JOIN (SELECT feature, CASE WHEN regr_sxx(TARGET, value) * regr_syy(TARGET, value) > 0 THEN regr_sxy(TARGET, value) / sqrt(regr_sxx(TARGET, value) * regr_syy(TARGET, value)) END AS corr FROM tl GROUP BY feature) s ON n.feature = s.feature
), imp AS (SELECT feature, pos, coalesce(abs(corr), 0) AS importance FROM cr), wide AS (
  SELECT SK_ID_CURR, CAST(COLUMNS(lambda c: c IN ['CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR']) AS DOUBLE) FROM application_train
), long AS (
  SELECT SK_ID_CURR, column_name, nullif(value, 'NaN'::DOUBLE) AS value
  FROM wide UNPIVOT (value FOR column_name IN (COLUMNS(lambda c: c != 'SK_ID_CURR')))
), stats AS (
  SELECT a.column_name AS feature_a, b.column_name AS feature_b,
         regr_sxx(b.value, a.value) AS sxx, regr_syy(b.value, a.value) AS syy, regr_sxy(b.value, a.value) AS sxy
  FROM long a JOIN long b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.column_name < b.column_name
  GROUP BY 1, 2
), pairs AS (
  SELECT feature_a, feature_b, CASE WHEN sxx * syy > 0 THEN least(1.0, abs(sxy / sqrt(sxx * syy))) END AS abs_corr FROM stats
), strong AS (
  SELECT p.feature_a, p.feature_b, ia.importance AS ia, ib.importance AS ib, ia.pos AS pa, ib.pos AS pb
  FROM pairs p JOIN imp ia ON p.feature_a = ia.feature JOIN imp ib ON p.feature_b = ib.feature
  WHERE p.abs_corr > 0.9
), losers AS (
  SELECT DISTINCT CASE WHEN round(ia, 12) < round(ib, 12) OR (round(ia, 12) = round(ib, 12) AND pa < pb) THEN feature_a ELSE feature_b END AS feature FROM strong
)
SELECT i.feature, i.importance, CASE WHEN l.feature IS NULL THEN 1 ELSE 0 END AS kept
FROM imp i LEFT JOIN losers l ON i.feature = l.feature
