-- Nine debt, activity and duration features per applicant from bureau credits.
WITH med AS (
  SELECT median(DAYS_CREDIT_ENDDATE) AS m FROM bureau WHERE NOT isnan(DAYS_CREDIT_ENDDATE)
), b AS (
  SELECT SK_ID_CURR, DAYS_CREDIT, CNT_CREDIT_PROLONG,
         coalesce(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END, med.m) AS enddate,
         coalesce(AMT_CREDIT_MAX_OVERDUE, 0) AS max_overdue,
         coalesce(AMT_CREDIT_SUM_LIMIT, 0) AS lim,
         coalesce(AMT_CREDIT_SUM_DEBT, 0) AS debt,
         coalesce(AMT_CREDIT_SUM, 0) AS total
  FROM bureau, med
)
SELECT SK_ID_CURR,
  CAST(count(*) AS BIGINT) AS bur_CREDIT_COUNT_SUM,
  avg(CASE WHEN enddate > 0 THEN 1 ELSE 0 END) AS bur_IS_ACTIVE_MEAN,
  avg(CASE WHEN total + 1e-5 = 0 THEN NULL ELSE debt / (total + 1e-5) END) AS bur_DEBT_CREDIT_RATIO_MEAN,
  max(CASE WHEN total + 1e-5 = 0 THEN NULL ELSE debt / (total + 1e-5) END) AS bur_DEBT_CREDIT_RATIO_MAX,
  avg(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE debt / (lim + 1e-5) END) AS bur_DEBT_LIMIT_RATIO_MEAN,
  avg(enddate - DAYS_CREDIT) AS bur_CREDIT_DURATION_MEAN,
  max(enddate - DAYS_CREDIT) AS bur_CREDIT_DURATION_MAX,
  avg(CASE WHEN total + 1e-5 = 0 THEN NULL ELSE max_overdue / (total + 1e-5) END) AS bur_MAX_OVERDUE_RATIO_MEAN,
  avg(CNT_CREDIT_PROLONG / (1 + 1e-5)) AS bur_PROLONG_RATIO_MEAN
FROM b
GROUP BY SK_ID_CURR
