-- Eight approval, amount and duration features per applicant from earlier applications.
WITH med AS (
  SELECT median(DAYS_TERMINATION) AS m FROM previous_application WHERE NOT isnan(DAYS_TERMINATION)
), p AS (
  SELECT SK_ID_CURR, DAYS_DECISION, NAME_CONTRACT_STATUS,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
         coalesce(AMT_ANNUITY, 0) AS annuity,
         coalesce(AMT_CREDIT, 0) AS credit,
         coalesce(AMT_GOODS_PRICE, 0) AS goods,
         coalesce(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END, med.m) AS term
  FROM previous_application, med
)
SELECT SK_ID_CURR,
  avg(abs(DAYS_DECISION)) AS prev_APP_AGE_MEAN,
  max(abs(DAYS_DECISION)) AS prev_APP_AGE_MAX,
  avg(CASE WHEN app + 1e-5 = 0 THEN NULL ELSE credit / (app + 1e-5) END) AS prev_APPROVAL_RATIO_MEAN,
  avg(CASE WHEN annuity + 1e-5 = 0 THEN NULL ELSE credit / (annuity + 1e-5) END) AS prev_CREDIT_ANNUITY_RATIO_MEAN,
  avg(credit - goods) AS prev_GOODS_CREDIT_DIFF_MEAN,
  avg(term - DAYS_DECISION) AS prev_CREDIT_DURATION_MEAN,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS prev_WAS_APPROVED_MEAN,
  CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS prev_WAS_APPROVED_SUM
FROM p
GROUP BY SK_ID_CURR
