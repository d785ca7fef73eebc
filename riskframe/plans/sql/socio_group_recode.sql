-- Coarse education, income and family levels and their cross, per applicant of train and test.
WITH a AS (
  SELECT SK_ID_CURR, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, NAME_FAMILY_STATUS FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, NAME_FAMILY_STATUS FROM application_test
), r AS (
  SELECT SK_ID_CURR,
    CASE WHEN NAME_EDUCATION_TYPE IN ('Secondary / secondary special', 'Lower secondary') THEN 'Secondary'
         WHEN NAME_EDUCATION_TYPE IN ('Higher education', 'Incomplete higher', 'Academic degree') THEN 'Higher'
         ELSE NAME_EDUCATION_TYPE END AS EDU_SIMPLE,
    CASE WHEN NAME_INCOME_TYPE IN ('Working', 'State servant') THEN 'Employed'
         WHEN NAME_INCOME_TYPE IN ('Commercial associate', 'Business Entity Type 3') THEN 'Self-employed'
         WHEN NAME_INCOME_TYPE = 'Pensioner' THEN 'Retired'
         ELSE NAME_INCOME_TYPE END AS INC_SIMPLE,
    CASE WHEN NAME_FAMILY_STATUS IN ('Civil marriage', 'Single / not married', 'Widow', 'Separated') THEN 'Single'
         ELSE NAME_FAMILY_STATUS END AS FAM_SIMPLE
  FROM a
)
SELECT SK_ID_CURR, EDU_SIMPLE, INC_SIMPLE, FAM_SIMPLE,
       EDU_SIMPLE || '_' || INC_SIMPLE || '_' || FAM_SIMPLE AS SOCIO_GROUP
FROM r
