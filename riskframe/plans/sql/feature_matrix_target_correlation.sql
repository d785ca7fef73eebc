-- The fifteen numeric columns of the training matrix most correlated with default.
WITH u AS (
  SELECT *, 1 AS IS_TRAIN FROM application_train
  UNION ALL BY NAME
  SELECT *, 0 AS IS_TRAIN FROM application_test
), med AS (
  SELECT median(FLOORSMAX_MEDI) AS m FROM u WHERE NOT isnan(FLOORSMAX_MEDI)
), base AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH, OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END AS YEARS_BEGINEXPLUATATION_MEDI, coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END, (SELECT m FROM med)) AS FLOORSMAX_MEDI, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10, FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15, FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20, FLAG_DOCUMENT_21, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS AMT_REQ_CREDIT_BUREAU_DAY, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR, IS_TRAIN FROM u
), appf AS (
WITH u AS (
  SELECT *, 1 AS IS_TRAIN FROM application_train
  UNION ALL BY NAME
  SELECT *, 0 AS IS_TRAIN FROM application_test
), med AS (
  SELECT median(FLOORSMAX_MEDI) AS m FROM u WHERE NOT isnan(FLOORSMAX_MEDI)
), c AS (
  SELECT u.*,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS days_emp,
    coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END, med.m) AS floors,
    CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3
  FROM u, med
), d AS (
  SELECT c.*,
    CASE WHEN -DAYS_BIRTH / 365.0 < 0 THEN 0 ELSE -DAYS_BIRTH / 365.0 END AS age,
    CASE WHEN -days_emp / 365.0 < 0 THEN 0 ELSE -days_emp / 365.0 END AS yrs,
    (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0))
      / nullif((CASE WHEN e1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN e2 IS NULL THEN 0 ELSE 1 END)
               + (CASE WHEN e3 IS NULL THEN 0 ELSE 1 END), 0) AS ext_mean,
    CASE WHEN NAME_EDUCATION_TYPE IN ('Secondary / secondary special', 'Lower secondary') THEN 'Secondary'
         WHEN NAME_EDUCATION_TYPE IN ('Higher education', 'Incomplete higher', 'Academic degree') THEN 'Higher'
         ELSE NAME_EDUCATION_TYPE END AS edu,
    CASE WHEN NAME_INCOME_TYPE IN ('Working', 'State servant') THEN 'Employed'
         WHEN NAME_INCOME_TYPE IN ('Commercial associate', 'Business Entity Type 3') THEN 'Self-employed'
         WHEN NAME_INCOME_TYPE = 'Pensioner' THEN 'Retired'
         ELSE NAME_INCOME_TYPE END AS inc,
    CASE WHEN NAME_FAMILY_STATUS IN ('Civil marriage', 'Single / not married', 'Widow', 'Separated') THEN 'Single'
         ELSE NAME_FAMILY_STATUS END AS fam
  FROM c
)
SELECT SK_ID_CURR, IS_TRAIN, TARGET,
  days_emp AS DAYS_EMPLOYED,
  floors AS FLOORSMAX_MEDI,
  age AS AGE,
  yrs AS YEARS_EMPLOYED,
  CASE WHEN AMT_INCOME_TOTAL > -1 THEN ln(1 + AMT_INCOME_TOTAL) END AS LOG_INCOME,
  CASE WHEN AMT_CREDIT > -1 THEN ln(1 + AMT_CREDIT) END AS LOG_CREDIT,
  CASE WHEN AMT_GOODS_PRICE > -1 THEN ln(1 + AMT_GOODS_PRICE) END AS LOG_GOODS_PRICE,
  CASE WHEN AMT_INCOME_TOTAL + 1 = 0 THEN NULL ELSE AMT_ANNUITY / (AMT_INCOME_TOTAL + 1) END AS ANNUITY_INCOME_RATIO,
  AMT_CREDIT - AMT_GOODS_PRICE AS CREDIT_GOODS_DIFF,
  CASE WHEN AMT_ANNUITY + 1 = 0 THEN NULL ELSE AMT_CREDIT / (AMT_ANNUITY + 1) END AS CREDIT_ANNUITY_RATIO,
  age * yrs AS AGE_EMPLOYED_PRODUCT,
  ext_mean AS EXT_SOURCE_MEAN,
  CASE WHEN -abs(DAYS_ID_PUBLISH) > -1 THEN ln(1 - abs(DAYS_ID_PUBLISH)) END * ext_mean AS ID_PUBLISH_SCORE_INTERACTION,
  AMT_REQ_CREDIT_BUREAU_DAY * (1 - ext_mean) AS CREDIT_STRESS_SCORE,
  YEARS_BEGINEXPLUATATION_MEDI * floors AS BUILDING_AGE_SCORE,
  CAST(coalesce(FLAG_DOCUMENT_2, 0) + coalesce(FLAG_DOCUMENT_3, 0) + coalesce(FLAG_DOCUMENT_4, 0) + coalesce(FLAG_DOCUMENT_5, 0) + coalesce(FLAG_DOCUMENT_6, 0) + coalesce(FLAG_DOCUMENT_7, 0) + coalesce(FLAG_DOCUMENT_8, 0) + coalesce(FLAG_DOCUMENT_9, 0) + coalesce(FLAG_DOCUMENT_10, 0) + coalesce(FLAG_DOCUMENT_11, 0) + coalesce(FLAG_DOCUMENT_12, 0) + coalesce(FLAG_DOCUMENT_13, 0) + coalesce(FLAG_DOCUMENT_14, 0) + coalesce(FLAG_DOCUMENT_15, 0) + coalesce(FLAG_DOCUMENT_16, 0) + coalesce(FLAG_DOCUMENT_17, 0) + coalesce(FLAG_DOCUMENT_18, 0) + coalesce(FLAG_DOCUMENT_19, 0) + coalesce(FLAG_DOCUMENT_20, 0) + coalesce(FLAG_DOCUMENT_21, 0) AS BIGINT) AS DOCUMENT_COUNT,
  edu AS EDU_SIMPLE, inc AS INC_SIMPLE, fam AS FAM_SIMPLE,
  edu || '_' || inc || '_' || fam AS SOCIO_GROUP
FROM d
), inst AS (
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, DAYS_INSTALMENT AS di, DAYS_ENTRY_PAYMENT AS de,
         AMT_INSTALMENT AS ai, AMT_PAYMENT AS ap,
         DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay
  FROM installments_payments
)
SELECT SK_ID_CURR,
  max(delay) AS inst_PAYMENT_DELAY_MAX,
  avg(CASE WHEN delay < 0 THEN 0 ELSE delay END) AS inst_PAYMENT_LATE_MEAN,
  avg(CASE WHEN di - de < 0 THEN 0 ELSE di - de END) AS inst_PAYMENT_EARLY_MEAN,
  max(CASE WHEN di - de < 0 THEN 0 ELSE di - de END) AS inst_PAYMENT_EARLY_MAX,
  max(delay / (abs(di) + 1)) AS inst_DELAY_RATIO_MAX,
  avg(CASE WHEN ai + 1e-5 = 0 THEN NULL ELSE ap / (ai + 1e-5) END) AS inst_PAYMENT_RATIO_MEAN,
  max(CASE WHEN ai + 1e-5 = 0 THEN NULL ELSE ap / (ai + 1e-5) END) AS inst_PAYMENT_RATIO_MAX,
  avg(abs(ap - ai)) AS inst_ABS_PAY_DIFF_MEAN,
  avg(CASE WHEN ap < ai THEN 1 ELSE 0 END) AS inst_IS_UNDERPAYMENT_MEAN,
  avg(CASE WHEN ap > ai THEN 1 ELSE 0 END) AS inst_IS_OVERPAYMENT_MEAN,
  CAST(sum(CASE WHEN ap = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inst_MISSED_PAYMENT_SUM,
  CAST(sum(CASE WHEN ap = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inst_PAID_NOTHING_BUT_SHOULD_SUM,
  count(DISTINCT SK_ID_PREV) AS inst_NUM_PREV_LOANS_NUNIQUE
FROM p
GROUP BY SK_ID_CURR
), bur AS (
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
), prev AS (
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
), bb AS (
WITH bridge AS (
  SELECT SK_ID_BUREAU, min(SK_ID_CURR) AS SK_ID_CURR FROM bureau GROUP BY SK_ID_BUREAU
), m AS (
  SELECT br.SK_ID_CURR, bb.MONTHS_BALANCE,
         CASE bb.STATUS WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 ELSE 0 END AS sev,
         CASE WHEN bb.STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS delinq
  FROM bureau_balance bb JOIN bridge br ON bb.SK_ID_BUREAU = br.SK_ID_BUREAU
)
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS bb_MONTHS_BALANCE_COUNT,
  avg(sev) AS bb_STATUS_NUM_MEAN,
  CAST(max(sev) AS INTEGER) AS bb_STATUS_NUM_MAX,
  avg(delinq) AS bb_DELINQ_MEAN
FROM m
GROUP BY SK_ID_CURR
), pc AS (
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS pc_MONTHS_BALANCE_COUNT,
  avg(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS pc_CNT_INSTALMENT_MEAN,
  avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS pc_CNT_INSTALMENT_FUTURE_MEAN,
  avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_MEAN,
  max(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_MAX,
  avg(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_DEF_MEAN,
  max(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS pc_DELINQ_DEF_MAX,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1 ELSE 0 END) AS pc_ACTIVE_MEAN
FROM pos_cash_balance
GROUP BY SK_ID_CURR
), ccb AS (
WITH c AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF,
         AMT_BALANCE AS bal, AMT_CREDIT_LIMIT_ACTUAL AS lim, AMT_DRAWINGS_CURRENT AS draw,
         AMT_PAYMENT_CURRENT AS pay, AMT_TOTAL_RECEIVABLE AS tot, AMT_RECEIVABLE_PRINCIPAL AS princ
  FROM credit_card_balance
)
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS ccb_MONTHS_BALANCE_COUNT,
  avg(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE bal / (lim + 1e-5) END) AS ccb_LIMIT_BAL_RATIO_MEAN,
  max(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE bal / (lim + 1e-5) END) AS ccb_LIMIT_BAL_RATIO_MAX,
  avg(CASE WHEN lim + 1e-5 = 0 THEN NULL ELSE draw / (lim + 1e-5) END) AS ccb_DRAWINGS_RATIO_MEAN,
  avg(CASE WHEN bal + 1e-5 = 0 THEN NULL ELSE pay / (bal + 1e-5) END) AS ccb_PAYMENT_BAL_RATIO_MEAN,
  avg(CASE WHEN tot + 1e-5 = 0 THEN NULL ELSE (tot - princ) / (tot + 1e-5) END) AS ccb_RECV_DIFF_RATIO_MEAN,
  avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_MEAN,
  max(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_MAX,
  avg(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_DEF_MEAN,
  max(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS ccb_DELINQ_DEF_MAX
FROM c
GROUP BY SK_ID_CURR
), m AS (
  SELECT base.*, appf.AGE, appf.YEARS_EMPLOYED, appf.LOG_INCOME, appf.LOG_CREDIT, appf.LOG_GOODS_PRICE, appf.ANNUITY_INCOME_RATIO, appf.CREDIT_GOODS_DIFF, appf.CREDIT_ANNUITY_RATIO, appf.AGE_EMPLOYED_PRODUCT, appf.EXT_SOURCE_MEAN, appf.ID_PUBLISH_SCORE_INTERACTION, appf.CREDIT_STRESS_SCORE, appf.BUILDING_AGE_SCORE, appf.DOCUMENT_COUNT, appf.EDU_SIMPLE, appf.INC_SIMPLE, appf.FAM_SIMPLE, appf.SOCIO_GROUP,
    inst.inst_PAYMENT_DELAY_MAX, inst.inst_PAYMENT_LATE_MEAN, inst.inst_PAYMENT_EARLY_MEAN, inst.inst_PAYMENT_EARLY_MAX, inst.inst_DELAY_RATIO_MAX, inst.inst_PAYMENT_RATIO_MEAN, inst.inst_PAYMENT_RATIO_MAX, inst.inst_ABS_PAY_DIFF_MEAN, inst.inst_IS_UNDERPAYMENT_MEAN, inst.inst_IS_OVERPAYMENT_MEAN, inst.inst_MISSED_PAYMENT_SUM, inst.inst_PAID_NOTHING_BUT_SHOULD_SUM, inst.inst_NUM_PREV_LOANS_NUNIQUE, bur.bur_CREDIT_COUNT_SUM, bur.bur_IS_ACTIVE_MEAN, bur.bur_DEBT_CREDIT_RATIO_MEAN, bur.bur_DEBT_CREDIT_RATIO_MAX, bur.bur_DEBT_LIMIT_RATIO_MEAN, bur.bur_CREDIT_DURATION_MEAN, bur.bur_CREDIT_DURATION_MAX, bur.bur_MAX_OVERDUE_RATIO_MEAN, bur.bur_PROLONG_RATIO_MEAN, prev.prev_APP_AGE_MEAN, prev.prev_APP_AGE_MAX, prev.prev_APPROVAL_RATIO_MEAN, prev.prev_CREDIT_ANNUITY_RATIO_MEAN, prev.prev_GOODS_CREDIT_DIFF_MEAN, prev.prev_CREDIT_DURATION_MEAN, prev.prev_WAS_APPROVED_MEAN, prev.prev_WAS_APPROVED_SUM, bb.bb_MONTHS_BALANCE_MIN, bb.bb_MONTHS_BALANCE_MAX, bb.bb_MONTHS_BALANCE_COUNT, bb.bb_STATUS_NUM_MEAN, bb.bb_STATUS_NUM_MAX, bb.bb_DELINQ_MEAN, pc.pc_MONTHS_BALANCE_MIN, pc.pc_MONTHS_BALANCE_MAX, pc.pc_MONTHS_BALANCE_COUNT, pc.pc_CNT_INSTALMENT_MEAN, pc.pc_CNT_INSTALMENT_FUTURE_MEAN, pc.pc_DELINQ_MEAN, pc.pc_DELINQ_MAX, pc.pc_DELINQ_DEF_MEAN, pc.pc_DELINQ_DEF_MAX, pc.pc_ACTIVE_MEAN, ccb.ccb_MONTHS_BALANCE_MIN, ccb.ccb_MONTHS_BALANCE_MAX, ccb.ccb_MONTHS_BALANCE_COUNT, ccb.ccb_LIMIT_BAL_RATIO_MEAN, ccb.ccb_LIMIT_BAL_RATIO_MAX, ccb.ccb_DRAWINGS_RATIO_MEAN, ccb.ccb_PAYMENT_BAL_RATIO_MEAN, ccb.ccb_RECV_DIFF_RATIO_MEAN, ccb.ccb_DELINQ_MEAN, ccb.ccb_DELINQ_MAX, ccb.ccb_DELINQ_DEF_MEAN, ccb.ccb_DELINQ_DEF_MAX
  FROM base JOIN appf ON base.SK_ID_CURR = appf.SK_ID_CURR
  LEFT JOIN inst ON base.SK_ID_CURR = inst.SK_ID_CURR LEFT JOIN bur ON base.SK_ID_CURR = bur.SK_ID_CURR LEFT JOIN prev ON base.SK_ID_CURR = prev.SK_ID_CURR LEFT JOIN bb ON base.SK_ID_CURR = bb.SK_ID_CURR LEFT JOIN pc ON base.SK_ID_CURR = pc.SK_ID_CURR LEFT JOIN ccb ON base.SK_ID_CURR = ccb.SK_ID_CURR
), tm AS (SELECT * FROM m WHERE IS_TRAIN = 1), mnames AS (
  SELECT unnest(['CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'YEARS_BEGINEXPLUATATION_MEDI', 'FLOORSMAX_MEDI', 'DAYS_LAST_PHONE_CHANGE', 'FLAG_DOCUMENT_2', 'FLAG_DOCUMENT_3', 'FLAG_DOCUMENT_4', 'FLAG_DOCUMENT_5', 'FLAG_DOCUMENT_6', 'FLAG_DOCUMENT_7', 'FLAG_DOCUMENT_8', 'FLAG_DOCUMENT_9', 'FLAG_DOCUMENT_10', 'FLAG_DOCUMENT_11', 'FLAG_DOCUMENT_12', 'FLAG_DOCUMENT_13', 'FLAG_DOCUMENT_14', 'FLAG_DOCUMENT_15', 'FLAG_DOCUMENT_16', 'FLAG_DOCUMENT_17', 'FLAG_DOCUMENT_18', 'FLAG_DOCUMENT_19', 'FLAG_DOCUMENT_20', 'FLAG_DOCUMENT_21', 'AMT_REQ_CREDIT_BUREAU_DAY', 'AMT_REQ_CREDIT_BUREAU_YEAR', 'AGE', 'YEARS_EMPLOYED', 'LOG_INCOME', 'LOG_CREDIT', 'LOG_GOODS_PRICE', 'ANNUITY_INCOME_RATIO', 'CREDIT_GOODS_DIFF', 'CREDIT_ANNUITY_RATIO', 'AGE_EMPLOYED_PRODUCT', 'EXT_SOURCE_MEAN', 'ID_PUBLISH_SCORE_INTERACTION', 'CREDIT_STRESS_SCORE', 'BUILDING_AGE_SCORE', 'DOCUMENT_COUNT', 'inst_PAYMENT_DELAY_MAX', 'inst_PAYMENT_LATE_MEAN', 'inst_PAYMENT_EARLY_MEAN', 'inst_PAYMENT_EARLY_MAX', 'inst_DELAY_RATIO_MAX', 'inst_PAYMENT_RATIO_MEAN', 'inst_PAYMENT_RATIO_MAX', 'inst_ABS_PAY_DIFF_MEAN', 'inst_IS_UNDERPAYMENT_MEAN', 'inst_IS_OVERPAYMENT_MEAN', 'inst_MISSED_PAYMENT_SUM', 'inst_PAID_NOTHING_BUT_SHOULD_SUM', 'inst_NUM_PREV_LOANS_NUNIQUE', 'bur_CREDIT_COUNT_SUM', 'bur_IS_ACTIVE_MEAN', 'bur_DEBT_CREDIT_RATIO_MEAN', 'bur_DEBT_CREDIT_RATIO_MAX', 'bur_DEBT_LIMIT_RATIO_MEAN', 'bur_CREDIT_DURATION_MEAN', 'bur_CREDIT_DURATION_MAX', 'bur_MAX_OVERDUE_RATIO_MEAN', 'bur_PROLONG_RATIO_MEAN', 'prev_APP_AGE_MEAN', 'prev_APP_AGE_MAX', 'prev_APPROVAL_RATIO_MEAN', 'prev_CREDIT_ANNUITY_RATIO_MEAN', 'prev_GOODS_CREDIT_DIFF_MEAN', 'prev_CREDIT_DURATION_MEAN', 'prev_WAS_APPROVED_MEAN', 'prev_WAS_APPROVED_SUM', 'bb_MONTHS_BALANCE_MIN', 'bb_MONTHS_BALANCE_MAX', 'bb_MONTHS_BALANCE_COUNT', 'bb_STATUS_NUM_MEAN', 'bb_STATUS_NUM_MAX', 'bb_DELINQ_MEAN', 'pc_MONTHS_BALANCE_MIN', 'pc_MONTHS_BALANCE_MAX', 'pc_MONTHS_BALANCE_COUNT', 'pc_CNT_INSTALMENT_MEAN', 'pc_CNT_INSTALMENT_FUTURE_MEAN', 'pc_DELINQ_MEAN', 'pc_DELINQ_MAX', 'pc_DELINQ_DEF_MEAN', 'pc_DELINQ_DEF_MAX', 'pc_ACTIVE_MEAN', 'ccb_MONTHS_BALANCE_MIN', 'ccb_MONTHS_BALANCE_MAX', 'ccb_MONTHS_BALANCE_COUNT', 'ccb_LIMIT_BAL_RATIO_MEAN', 'ccb_LIMIT_BAL_RATIO_MAX', 'ccb_DRAWINGS_RATIO_MEAN', 'ccb_PAYMENT_BAL_RATIO_MEAN', 'ccb_RECV_DIFF_RATIO_MEAN', 'ccb_DELINQ_MEAN', 'ccb_DELINQ_MAX', 'ccb_DELINQ_DEF_MEAN', 'ccb_DELINQ_DEF_MAX']) AS feature, unnest(range(0, 110)) AS pos
), mw AS (
  SELECT SK_ID_CURR, CAST(TARGET AS DOUBLE) AS TARGET,
    CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) OR isinf(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END AS CNT_CHILDREN,
    CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) OR isinf(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END AS AMT_INCOME_TOTAL,
    CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) OR isinf(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END AS AMT_CREDIT,
    CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) OR isinf(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY,
    CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) OR isinf(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS AMT_GOODS_PRICE,
    CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) OR isinf(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END AS DAYS_BIRTH,
    CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) OR isinf(CAST(DAYS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED,
    CASE WHEN isnan(CAST(DAYS_REGISTRATION AS DOUBLE)) OR isinf(CAST(DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END AS DAYS_REGISTRATION,
    CASE WHEN isnan(CAST(DAYS_ID_PUBLISH AS DOUBLE)) OR isinf(CAST(DAYS_ID_PUBLISH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_ID_PUBLISH AS DOUBLE) END AS DAYS_ID_PUBLISH,
    CASE WHEN isnan(CAST(CNT_FAM_MEMBERS AS DOUBLE)) OR isinf(CAST(CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS,
    CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS EXT_SOURCE_1,
    CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS EXT_SOURCE_2,
    CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS EXT_SOURCE_3,
    CASE WHEN isnan(CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE)) OR isinf(CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE)) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END AS YEARS_BEGINEXPLUATATION_MEDI,
    CASE WHEN isnan(CAST(FLOORSMAX_MEDI AS DOUBLE)) OR isinf(CAST(FLOORSMAX_MEDI AS DOUBLE)) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END AS FLOORSMAX_MEDI,
    CASE WHEN isnan(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) OR isinf(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END AS DAYS_LAST_PHONE_CHANGE,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_2 AS DOUBLE) END AS FLAG_DOCUMENT_2,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_3 AS DOUBLE) END AS FLAG_DOCUMENT_3,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_4 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_4 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_4 AS DOUBLE) END AS FLAG_DOCUMENT_4,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_5 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_5 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_5 AS DOUBLE) END AS FLAG_DOCUMENT_5,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_6 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_6 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_6 AS DOUBLE) END AS FLAG_DOCUMENT_6,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_7 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_7 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_7 AS DOUBLE) END AS FLAG_DOCUMENT_7,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_8 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_8 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_8 AS DOUBLE) END AS FLAG_DOCUMENT_8,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_9 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_9 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_9 AS DOUBLE) END AS FLAG_DOCUMENT_9,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_10 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_10 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_10 AS DOUBLE) END AS FLAG_DOCUMENT_10,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_11 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_11 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_11 AS DOUBLE) END AS FLAG_DOCUMENT_11,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_12 AS DOUBLE) END AS FLAG_DOCUMENT_12,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_13 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_13 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_13 AS DOUBLE) END AS FLAG_DOCUMENT_13,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_14 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_14 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_14 AS DOUBLE) END AS FLAG_DOCUMENT_14,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_15 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_15 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_15 AS DOUBLE) END AS FLAG_DOCUMENT_15,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_16 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_16 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_16 AS DOUBLE) END AS FLAG_DOCUMENT_16,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_17 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_17 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_17 AS DOUBLE) END AS FLAG_DOCUMENT_17,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_18 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_18 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_18 AS DOUBLE) END AS FLAG_DOCUMENT_18,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_19 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_19 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_19 AS DOUBLE) END AS FLAG_DOCUMENT_19,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_20 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_20 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_20 AS DOUBLE) END AS FLAG_DOCUMENT_20,
    CASE WHEN isnan(CAST(FLAG_DOCUMENT_21 AS DOUBLE)) OR isinf(CAST(FLAG_DOCUMENT_21 AS DOUBLE)) THEN NULL ELSE CAST(FLAG_DOCUMENT_21 AS DOUBLE) END AS FLAG_DOCUMENT_21,
    CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) OR isinf(CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_DAY,
    CASE WHEN isnan(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) OR isinf(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END AS AMT_REQ_CREDIT_BUREAU_YEAR,
    CASE WHEN isnan(CAST(AGE AS DOUBLE)) OR isinf(CAST(AGE AS DOUBLE)) THEN NULL ELSE CAST(AGE AS DOUBLE) END AS AGE,
    CASE WHEN isnan(CAST(YEARS_EMPLOYED AS DOUBLE)) OR isinf(CAST(YEARS_EMPLOYED AS DOUBLE)) THEN NULL ELSE CAST(YEARS_EMPLOYED AS DOUBLE) END AS YEARS_EMPLOYED,
    CASE WHEN isnan(CAST(LOG_INCOME AS DOUBLE)) OR isinf(CAST(LOG_INCOME AS DOUBLE)) THEN NULL ELSE CAST(LOG_INCOME AS DOUBLE) END AS LOG_INCOME,
    CASE WHEN isnan(CAST(LOG_CREDIT AS DOUBLE)) OR isinf(CAST(LOG_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(LOG_CREDIT AS DOUBLE) END AS LOG_CREDIT,
    CASE WHEN isnan(CAST(LOG_GOODS_PRICE AS DOUBLE)) OR isinf(CAST(LOG_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(LOG_GOODS_PRICE AS DOUBLE) END AS LOG_GOODS_PRICE,
    CASE WHEN isnan(CAST(ANNUITY_INCOME_RATIO AS DOUBLE)) OR isinf(CAST(ANNUITY_INCOME_RATIO AS DOUBLE)) THEN NULL ELSE CAST(ANNUITY_INCOME_RATIO AS DOUBLE) END AS ANNUITY_INCOME_RATIO,
    CASE WHEN isnan(CAST(CREDIT_GOODS_DIFF AS DOUBLE)) OR isinf(CAST(CREDIT_GOODS_DIFF AS DOUBLE)) THEN NULL ELSE CAST(CREDIT_GOODS_DIFF AS DOUBLE) END AS CREDIT_GOODS_DIFF,
    CASE WHEN isnan(CAST(CREDIT_ANNUITY_RATIO AS DOUBLE)) OR isinf(CAST(CREDIT_ANNUITY_RATIO AS DOUBLE)) THEN NULL ELSE CAST(CREDIT_ANNUITY_RATIO AS DOUBLE) END AS CREDIT_ANNUITY_RATIO,
    CASE WHEN isnan(CAST(AGE_EMPLOYED_PRODUCT AS DOUBLE)) OR isinf(CAST(AGE_EMPLOYED_PRODUCT AS DOUBLE)) THEN NULL ELSE CAST(AGE_EMPLOYED_PRODUCT AS DOUBLE) END AS AGE_EMPLOYED_PRODUCT,
    CASE WHEN isnan(CAST(EXT_SOURCE_MEAN AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_MEAN AS DOUBLE) END AS EXT_SOURCE_MEAN,
    CASE WHEN isnan(CAST(ID_PUBLISH_SCORE_INTERACTION AS DOUBLE)) OR isinf(CAST(ID_PUBLISH_SCORE_INTERACTION AS DOUBLE)) THEN NULL ELSE CAST(ID_PUBLISH_SCORE_INTERACTION AS DOUBLE) END AS ID_PUBLISH_SCORE_INTERACTION,
    CASE WHEN isnan(CAST(CREDIT_STRESS_SCORE AS DOUBLE)) OR isinf(CAST(CREDIT_STRESS_SCORE AS DOUBLE)) THEN NULL ELSE CAST(CREDIT_STRESS_SCORE AS DOUBLE) END AS CREDIT_STRESS_SCORE,
    CASE WHEN isnan(CAST(BUILDING_AGE_SCORE AS DOUBLE)) OR isinf(CAST(BUILDING_AGE_SCORE AS DOUBLE)) THEN NULL ELSE CAST(BUILDING_AGE_SCORE AS DOUBLE) END AS BUILDING_AGE_SCORE,
    CASE WHEN isnan(CAST(DOCUMENT_COUNT AS DOUBLE)) OR isinf(CAST(DOCUMENT_COUNT AS DOUBLE)) THEN NULL ELSE CAST(DOCUMENT_COUNT AS DOUBLE) END AS DOCUMENT_COUNT,
    CASE WHEN isnan(CAST(inst_PAYMENT_DELAY_MAX AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_DELAY_MAX AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_DELAY_MAX AS DOUBLE) END AS inst_PAYMENT_DELAY_MAX,
    CASE WHEN isnan(CAST(inst_PAYMENT_LATE_MEAN AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_LATE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_LATE_MEAN AS DOUBLE) END AS inst_PAYMENT_LATE_MEAN,
    CASE WHEN isnan(CAST(inst_PAYMENT_EARLY_MEAN AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_EARLY_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_EARLY_MEAN AS DOUBLE) END AS inst_PAYMENT_EARLY_MEAN,
    CASE WHEN isnan(CAST(inst_PAYMENT_EARLY_MAX AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_EARLY_MAX AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_EARLY_MAX AS DOUBLE) END AS inst_PAYMENT_EARLY_MAX,
    CASE WHEN isnan(CAST(inst_DELAY_RATIO_MAX AS DOUBLE)) OR isinf(CAST(inst_DELAY_RATIO_MAX AS DOUBLE)) THEN NULL ELSE CAST(inst_DELAY_RATIO_MAX AS DOUBLE) END AS inst_DELAY_RATIO_MAX,
    CASE WHEN isnan(CAST(inst_PAYMENT_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_RATIO_MEAN AS DOUBLE) END AS inst_PAYMENT_RATIO_MEAN,
    CASE WHEN isnan(CAST(inst_PAYMENT_RATIO_MAX AS DOUBLE)) OR isinf(CAST(inst_PAYMENT_RATIO_MAX AS DOUBLE)) THEN NULL ELSE CAST(inst_PAYMENT_RATIO_MAX AS DOUBLE) END AS inst_PAYMENT_RATIO_MAX,
    CASE WHEN isnan(CAST(inst_ABS_PAY_DIFF_MEAN AS DOUBLE)) OR isinf(CAST(inst_ABS_PAY_DIFF_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_ABS_PAY_DIFF_MEAN AS DOUBLE) END AS inst_ABS_PAY_DIFF_MEAN,
    CASE WHEN isnan(CAST(inst_IS_UNDERPAYMENT_MEAN AS DOUBLE)) OR isinf(CAST(inst_IS_UNDERPAYMENT_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_IS_UNDERPAYMENT_MEAN AS DOUBLE) END AS inst_IS_UNDERPAYMENT_MEAN,
    CASE WHEN isnan(CAST(inst_IS_OVERPAYMENT_MEAN AS DOUBLE)) OR isinf(CAST(inst_IS_OVERPAYMENT_MEAN AS DOUBLE)) THEN NULL ELSE CAST(inst_IS_OVERPAYMENT_MEAN AS DOUBLE) END AS inst_IS_OVERPAYMENT_MEAN,
    CASE WHEN isnan(CAST(inst_MISSED_PAYMENT_SUM AS DOUBLE)) OR isinf(CAST(inst_MISSED_PAYMENT_SUM AS DOUBLE)) THEN NULL ELSE CAST(inst_MISSED_PAYMENT_SUM AS DOUBLE) END AS inst_MISSED_PAYMENT_SUM,
    CASE WHEN isnan(CAST(inst_PAID_NOTHING_BUT_SHOULD_SUM AS DOUBLE)) OR isinf(CAST(inst_PAID_NOTHING_BUT_SHOULD_SUM AS DOUBLE)) THEN NULL ELSE CAST(inst_PAID_NOTHING_BUT_SHOULD_SUM AS DOUBLE) END AS inst_PAID_NOTHING_BUT_SHOULD_SUM,
    CASE WHEN isnan(CAST(inst_NUM_PREV_LOANS_NUNIQUE AS DOUBLE)) OR isinf(CAST(inst_NUM_PREV_LOANS_NUNIQUE AS DOUBLE)) THEN NULL ELSE CAST(inst_NUM_PREV_LOANS_NUNIQUE AS DOUBLE) END AS inst_NUM_PREV_LOANS_NUNIQUE,
    CASE WHEN isnan(CAST(bur_CREDIT_COUNT_SUM AS DOUBLE)) OR isinf(CAST(bur_CREDIT_COUNT_SUM AS DOUBLE)) THEN NULL ELSE CAST(bur_CREDIT_COUNT_SUM AS DOUBLE) END AS bur_CREDIT_COUNT_SUM,
    CASE WHEN isnan(CAST(bur_IS_ACTIVE_MEAN AS DOUBLE)) OR isinf(CAST(bur_IS_ACTIVE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_IS_ACTIVE_MEAN AS DOUBLE) END AS bur_IS_ACTIVE_MEAN,
    CASE WHEN isnan(CAST(bur_DEBT_CREDIT_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(bur_DEBT_CREDIT_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_DEBT_CREDIT_RATIO_MEAN AS DOUBLE) END AS bur_DEBT_CREDIT_RATIO_MEAN,
    CASE WHEN isnan(CAST(bur_DEBT_CREDIT_RATIO_MAX AS DOUBLE)) OR isinf(CAST(bur_DEBT_CREDIT_RATIO_MAX AS DOUBLE)) THEN NULL ELSE CAST(bur_DEBT_CREDIT_RATIO_MAX AS DOUBLE) END AS bur_DEBT_CREDIT_RATIO_MAX,
    CASE WHEN isnan(CAST(bur_DEBT_LIMIT_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(bur_DEBT_LIMIT_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_DEBT_LIMIT_RATIO_MEAN AS DOUBLE) END AS bur_DEBT_LIMIT_RATIO_MEAN,
    CASE WHEN isnan(CAST(bur_CREDIT_DURATION_MEAN AS DOUBLE)) OR isinf(CAST(bur_CREDIT_DURATION_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_CREDIT_DURATION_MEAN AS DOUBLE) END AS bur_CREDIT_DURATION_MEAN,
    CASE WHEN isnan(CAST(bur_CREDIT_DURATION_MAX AS DOUBLE)) OR isinf(CAST(bur_CREDIT_DURATION_MAX AS DOUBLE)) THEN NULL ELSE CAST(bur_CREDIT_DURATION_MAX AS DOUBLE) END AS bur_CREDIT_DURATION_MAX,
    CASE WHEN isnan(CAST(bur_MAX_OVERDUE_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(bur_MAX_OVERDUE_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_MAX_OVERDUE_RATIO_MEAN AS DOUBLE) END AS bur_MAX_OVERDUE_RATIO_MEAN,
    CASE WHEN isnan(CAST(bur_PROLONG_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(bur_PROLONG_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bur_PROLONG_RATIO_MEAN AS DOUBLE) END AS bur_PROLONG_RATIO_MEAN,
    CASE WHEN isnan(CAST(prev_APP_AGE_MEAN AS DOUBLE)) OR isinf(CAST(prev_APP_AGE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_APP_AGE_MEAN AS DOUBLE) END AS prev_APP_AGE_MEAN,
    CASE WHEN isnan(CAST(prev_APP_AGE_MAX AS DOUBLE)) OR isinf(CAST(prev_APP_AGE_MAX AS DOUBLE)) THEN NULL ELSE CAST(prev_APP_AGE_MAX AS DOUBLE) END AS prev_APP_AGE_MAX,
    CASE WHEN isnan(CAST(prev_APPROVAL_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(prev_APPROVAL_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_APPROVAL_RATIO_MEAN AS DOUBLE) END AS prev_APPROVAL_RATIO_MEAN,
    CASE WHEN isnan(CAST(prev_CREDIT_ANNUITY_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(prev_CREDIT_ANNUITY_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_CREDIT_ANNUITY_RATIO_MEAN AS DOUBLE) END AS prev_CREDIT_ANNUITY_RATIO_MEAN,
    CASE WHEN isnan(CAST(prev_GOODS_CREDIT_DIFF_MEAN AS DOUBLE)) OR isinf(CAST(prev_GOODS_CREDIT_DIFF_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_GOODS_CREDIT_DIFF_MEAN AS DOUBLE) END AS prev_GOODS_CREDIT_DIFF_MEAN,
    CASE WHEN isnan(CAST(prev_CREDIT_DURATION_MEAN AS DOUBLE)) OR isinf(CAST(prev_CREDIT_DURATION_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_CREDIT_DURATION_MEAN AS DOUBLE) END AS prev_CREDIT_DURATION_MEAN,
    CASE WHEN isnan(CAST(prev_WAS_APPROVED_MEAN AS DOUBLE)) OR isinf(CAST(prev_WAS_APPROVED_MEAN AS DOUBLE)) THEN NULL ELSE CAST(prev_WAS_APPROVED_MEAN AS DOUBLE) END AS prev_WAS_APPROVED_MEAN,
    CASE WHEN isnan(CAST(prev_WAS_APPROVED_SUM AS DOUBLE)) OR isinf(CAST(prev_WAS_APPROVED_SUM AS DOUBLE)) THEN NULL ELSE CAST(prev_WAS_APPROVED_SUM AS DOUBLE) END AS prev_WAS_APPROVED_SUM,
    CASE WHEN isnan(CAST(bb_MONTHS_BALANCE_MIN AS DOUBLE)) OR isinf(CAST(bb_MONTHS_BALANCE_MIN AS DOUBLE)) THEN NULL ELSE CAST(bb_MONTHS_BALANCE_MIN AS DOUBLE) END AS bb_MONTHS_BALANCE_MIN,
    CASE WHEN isnan(CAST(bb_MONTHS_BALANCE_MAX AS DOUBLE)) OR isinf(CAST(bb_MONTHS_BALANCE_MAX AS DOUBLE)) THEN NULL ELSE CAST(bb_MONTHS_BALANCE_MAX AS DOUBLE) END AS bb_MONTHS_BALANCE_MAX,
    CASE WHEN isnan(CAST(bb_MONTHS_BALANCE_COUNT AS DOUBLE)) OR isinf(CAST(bb_MONTHS_BALANCE_COUNT AS DOUBLE)) THEN NULL ELSE CAST(bb_MONTHS_BALANCE_COUNT AS DOUBLE) END AS bb_MONTHS_BALANCE_COUNT,
    CASE WHEN isnan(CAST(bb_STATUS_NUM_MEAN AS DOUBLE)) OR isinf(CAST(bb_STATUS_NUM_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bb_STATUS_NUM_MEAN AS DOUBLE) END AS bb_STATUS_NUM_MEAN,
    CASE WHEN isnan(CAST(bb_STATUS_NUM_MAX AS DOUBLE)) OR isinf(CAST(bb_STATUS_NUM_MAX AS DOUBLE)) THEN NULL ELSE CAST(bb_STATUS_NUM_MAX AS DOUBLE) END AS bb_STATUS_NUM_MAX,
    CASE WHEN isnan(CAST(bb_DELINQ_MEAN AS DOUBLE)) OR isinf(CAST(bb_DELINQ_MEAN AS DOUBLE)) THEN NULL ELSE CAST(bb_DELINQ_MEAN AS DOUBLE) END AS bb_DELINQ_MEAN,
    CASE WHEN isnan(CAST(pc_MONTHS_BALANCE_MIN AS DOUBLE)) OR isinf(CAST(pc_MONTHS_BALANCE_MIN AS DOUBLE)) THEN NULL ELSE CAST(pc_MONTHS_BALANCE_MIN AS DOUBLE) END AS pc_MONTHS_BALANCE_MIN,
    CASE WHEN isnan(CAST(pc_MONTHS_BALANCE_MAX AS DOUBLE)) OR isinf(CAST(pc_MONTHS_BALANCE_MAX AS DOUBLE)) THEN NULL ELSE CAST(pc_MONTHS_BALANCE_MAX AS DOUBLE) END AS pc_MONTHS_BALANCE_MAX,
    CASE WHEN isnan(CAST(pc_MONTHS_BALANCE_COUNT AS DOUBLE)) OR isinf(CAST(pc_MONTHS_BALANCE_COUNT AS DOUBLE)) THEN NULL ELSE CAST(pc_MONTHS_BALANCE_COUNT AS DOUBLE) END AS pc_MONTHS_BALANCE_COUNT,
    CASE WHEN isnan(CAST(pc_CNT_INSTALMENT_MEAN AS DOUBLE)) OR isinf(CAST(pc_CNT_INSTALMENT_MEAN AS DOUBLE)) THEN NULL ELSE CAST(pc_CNT_INSTALMENT_MEAN AS DOUBLE) END AS pc_CNT_INSTALMENT_MEAN,
    CASE WHEN isnan(CAST(pc_CNT_INSTALMENT_FUTURE_MEAN AS DOUBLE)) OR isinf(CAST(pc_CNT_INSTALMENT_FUTURE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(pc_CNT_INSTALMENT_FUTURE_MEAN AS DOUBLE) END AS pc_CNT_INSTALMENT_FUTURE_MEAN,
    CASE WHEN isnan(CAST(pc_DELINQ_MEAN AS DOUBLE)) OR isinf(CAST(pc_DELINQ_MEAN AS DOUBLE)) THEN NULL ELSE CAST(pc_DELINQ_MEAN AS DOUBLE) END AS pc_DELINQ_MEAN,
    CASE WHEN isnan(CAST(pc_DELINQ_MAX AS DOUBLE)) OR isinf(CAST(pc_DELINQ_MAX AS DOUBLE)) THEN NULL ELSE CAST(pc_DELINQ_MAX AS DOUBLE) END AS pc_DELINQ_MAX,
    CASE WHEN isnan(CAST(pc_DELINQ_DEF_MEAN AS DOUBLE)) OR isinf(CAST(pc_DELINQ_DEF_MEAN AS DOUBLE)) THEN NULL ELSE CAST(pc_DELINQ_DEF_MEAN AS DOUBLE) END AS pc_DELINQ_DEF_MEAN,
    CASE WHEN isnan(CAST(pc_DELINQ_DEF_MAX AS DOUBLE)) OR isinf(CAST(pc_DELINQ_DEF_MAX AS DOUBLE)) THEN NULL ELSE CAST(pc_DELINQ_DEF_MAX AS DOUBLE) END AS pc_DELINQ_DEF_MAX,
    CASE WHEN isnan(CAST(pc_ACTIVE_MEAN AS DOUBLE)) OR isinf(CAST(pc_ACTIVE_MEAN AS DOUBLE)) THEN NULL ELSE CAST(pc_ACTIVE_MEAN AS DOUBLE) END AS pc_ACTIVE_MEAN,
    CASE WHEN isnan(CAST(ccb_MONTHS_BALANCE_MIN AS DOUBLE)) OR isinf(CAST(ccb_MONTHS_BALANCE_MIN AS DOUBLE)) THEN NULL ELSE CAST(ccb_MONTHS_BALANCE_MIN AS DOUBLE) END AS ccb_MONTHS_BALANCE_MIN,
    CASE WHEN isnan(CAST(ccb_MONTHS_BALANCE_MAX AS DOUBLE)) OR isinf(CAST(ccb_MONTHS_BALANCE_MAX AS DOUBLE)) THEN NULL ELSE CAST(ccb_MONTHS_BALANCE_MAX AS DOUBLE) END AS ccb_MONTHS_BALANCE_MAX,
    CASE WHEN isnan(CAST(ccb_MONTHS_BALANCE_COUNT AS DOUBLE)) OR isinf(CAST(ccb_MONTHS_BALANCE_COUNT AS DOUBLE)) THEN NULL ELSE CAST(ccb_MONTHS_BALANCE_COUNT AS DOUBLE) END AS ccb_MONTHS_BALANCE_COUNT,
    CASE WHEN isnan(CAST(ccb_LIMIT_BAL_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(ccb_LIMIT_BAL_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_LIMIT_BAL_RATIO_MEAN AS DOUBLE) END AS ccb_LIMIT_BAL_RATIO_MEAN,
    CASE WHEN isnan(CAST(ccb_LIMIT_BAL_RATIO_MAX AS DOUBLE)) OR isinf(CAST(ccb_LIMIT_BAL_RATIO_MAX AS DOUBLE)) THEN NULL ELSE CAST(ccb_LIMIT_BAL_RATIO_MAX AS DOUBLE) END AS ccb_LIMIT_BAL_RATIO_MAX,
    CASE WHEN isnan(CAST(ccb_DRAWINGS_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(ccb_DRAWINGS_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_DRAWINGS_RATIO_MEAN AS DOUBLE) END AS ccb_DRAWINGS_RATIO_MEAN,
    CASE WHEN isnan(CAST(ccb_PAYMENT_BAL_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(ccb_PAYMENT_BAL_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_PAYMENT_BAL_RATIO_MEAN AS DOUBLE) END AS ccb_PAYMENT_BAL_RATIO_MEAN,
    CASE WHEN isnan(CAST(ccb_RECV_DIFF_RATIO_MEAN AS DOUBLE)) OR isinf(CAST(ccb_RECV_DIFF_RATIO_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_RECV_DIFF_RATIO_MEAN AS DOUBLE) END AS ccb_RECV_DIFF_RATIO_MEAN,
    CASE WHEN isnan(CAST(ccb_DELINQ_MEAN AS DOUBLE)) OR isinf(CAST(ccb_DELINQ_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_DELINQ_MEAN AS DOUBLE) END AS ccb_DELINQ_MEAN,
    CASE WHEN isnan(CAST(ccb_DELINQ_MAX AS DOUBLE)) OR isinf(CAST(ccb_DELINQ_MAX AS DOUBLE)) THEN NULL ELSE CAST(ccb_DELINQ_MAX AS DOUBLE) END AS ccb_DELINQ_MAX,
    CASE WHEN isnan(CAST(ccb_DELINQ_DEF_MEAN AS DOUBLE)) OR isinf(CAST(ccb_DELINQ_DEF_MEAN AS DOUBLE)) THEN NULL ELSE CAST(ccb_DELINQ_DEF_MEAN AS DOUBLE) END AS ccb_DELINQ_DEF_MEAN,
    CASE WHEN isnan(CAST(ccb_DELINQ_DEF_MAX AS DOUBLE)) OR isinf(CAST(ccb_DELINQ_DEF_MAX AS DOUBLE)) THEN NULL ELSE CAST(ccb_DELINQ_DEF_MAX AS DOUBLE) END AS ccb_DELINQ_DEF_MAX
  FROM tm
), mlong AS (
  UNPIVOT mw ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME feature VALUE value
), mlong_all AS (
  FROM mw UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))))
), mcorr AS (
  SELECT n.feature, n.pos,
    CASE WHEN s.lo < s.hi AND s.sxx * s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS corr
  FROM mnames n LEFT JOIN (
    SELECT feature, min(value) AS lo, max(value) AS hi,
      regr_sxx(TARGET, value) AS sxx, regr_syy(TARGET, value) AS syy, regr_sxy(TARGET, value) AS sxy
    FROM mlong GROUP BY feature
  ) s ON n.feature = s.feature
), r AS (
  SELECT feature, corr, abs(corr) AS abs_corr, row_number() OVER (ORDER BY round(abs(corr), 12) DESC, feature) AS rank FROM mcorr WHERE corr IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, feature, corr, abs_corr FROM r WHERE rank <= 15
