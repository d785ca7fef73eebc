-- Default rate and size of every socio-economic group among labelled applicants.
WITH r AS (
  SELECT TARGET,
    CASE WHEN NAME_EDUCATION_TYPE IN ('Secondary / secondary special', 'Lower secondary') THEN 'Secondary'
         WHEN NAME_EDUCATION_TYPE IN ('Higher education', 'Incomplete higher', 'Academic degree') THEN 'Higher'
         ELSE NAME_EDUCATION_TYPE END || '_' ||
    CASE WHEN NAME_INCOME_TYPE IN ('Working', 'State servant') THEN 'Employed'
         WHEN NAME_INCOME_TYPE IN ('Commercial associate', 'Business Entity Type 3') THEN 'Self-employed'
         WHEN NAME_INCOME_TYPE = 'Pensioner' THEN 'Retired'
         ELSE NAME_INCOME_TYPE END || '_' ||
    CASE WHEN NAME_FAMILY_STATUS IN ('Civil marriage', 'Single / not married', 'Widow', 'Separated') THEN 'Single'
         ELSE NAME_FAMILY_STATUS END AS SOCIO_GROUP
  FROM application_train
)
SELECT SOCIO_GROUP, count(*) AS n_rows, count(*) FILTER (WHERE TARGET = 1) AS n_default,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate
FROM r GROUP BY SOCIO_GROUP
