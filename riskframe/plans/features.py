"""Per-applicant features: the applicant table cleaned and six history roll-ups.

Each roll-up aggregates one history table to one row per ``SK_ID_CURR`` with
partial (map-side) aggregation, so a house account holding a large share of
the rows is merged inside every map task before the shuffle. The feature
matrix left-joins all roll-ups to the applicants; the roll-ups are already
hash-partitioned on the key by their own aggregation, so the joins add no
exchange on that side.

Column names follow ``prefix_VALUE_AGG``, e.g. ``inst_PAYMENT_DELAY_MAX``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import (
    clean_nan,
    clip0,
    cross_categories,
    days_to_years,
    flag,
    log1p_or_null,
    map_levels,
    ratio,
    recode,
    row_mean,
    row_sum,
)
from riskframe.operators.clean import fill_constant, null_sentinel
from riskframe.operators.ordered import fill_median, medians_row

KEY = "SK_ID_CURR"
DAYS_SENTINEL = 365243

# Coarse levels of three applicant labels. Exact, case-sensitive matches;
# labels not listed keep their value.
EDUCATION_LEVELS = {
    "Secondary / secondary special": "Secondary",
    "Lower secondary": "Secondary",
    "Higher education": "Higher",
    "Incomplete higher": "Higher",
    "Academic degree": "Higher",
}
INCOME_LEVELS = {
    "Working": "Employed",
    "State servant": "Employed",
    "Commercial associate": "Self-employed",
    "Business Entity Type 3": "Self-employed",
    "Pensioner": "Retired",
}
FAMILY_LEVELS = {
    "Civil marriage": "Single",
    "Single / not married": "Single",
    "Widow": "Single",
    "Separated": "Single",
}
# Bureau month status to overdue severity: the overdue buckets '1'..'5' keep
# their number; closed, unknown, '0', other codes and NULL count as 0.
STATUS_SEVERITY = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5}

DERIVED_APPLICANT_COLUMNS = [
    "AGE",
    "YEARS_EMPLOYED",
    "LOG_INCOME",
    "LOG_CREDIT",
    "LOG_GOODS_PRICE",
    "ANNUITY_INCOME_RATIO",
    "CREDIT_GOODS_DIFF",
    "CREDIT_ANNUITY_RATIO",
    "AGE_EMPLOYED_PRODUCT",
    "EXT_SOURCE_MEAN",
    "ID_PUBLISH_SCORE_INTERACTION",
    "CREDIT_STRESS_SCORE",
    "BUILDING_AGE_SCORE",
    "DOCUMENT_COUNT",
    "EDU_SIMPLE",
    "INC_SIMPLE",
    "FAM_SIMPLE",
    "SOCIO_GROUP",
]


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Append test to train by column name, flagging rows with ``IS_TRAIN``.

    Test rows get a NULL label; duplicates are kept.
    """
    return train.withColumn("IS_TRAIN", F.lit(1)).unionByName(
        test.withColumn("IS_TRAIN", F.lit(0)), allowMissingColumns=True
    )


def socio_columns(df: DataFrame) -> dict[str, F.Column]:
    edu = recode("NAME_EDUCATION_TYPE", EDUCATION_LEVELS)
    inc = recode("NAME_INCOME_TYPE", INCOME_LEVELS)
    fam = recode("NAME_FAMILY_STATUS", FAMILY_LEVELS)
    return {
        "EDU_SIMPLE": edu,
        "INC_SIMPLE": inc,
        "FAM_SIMPLE": fam,
        "SOCIO_GROUP": cross_categories([edu, inc, fam]),
    }


def socio_group_recode(app: DataFrame) -> DataFrame:
    return app.select(KEY, *[c.alias(n) for n, c in socio_columns(app).items()])


def _applicants_nulled(train: DataFrame, test: DataFrame) -> DataFrame:
    return null_sentinel(clean_nan(union_train_test(train, test)), "DAYS_EMPLOYED", DAYS_SENTINEL)


def clean_applicants(train: DataFrame, test: DataFrame, medians: DataFrame | dict | None = None) -> DataFrame:
    """Union both tables, NaN to NULL, null the employment sentinel and fill
    ``FLOORSMAX_MEDI`` with its median over train and test together."""
    return fill_median(_applicants_nulled(train, test), ["FLOORSMAX_MEDI"], medians=medians)


def applicant_derived_columns(app: DataFrame, publish_log: str = "one_minus_abs") -> list[F.Column]:
    """The eighteen derived applicant columns, as named expressions.

    ``ID_PUBLISH_SCORE_INTERACTION`` uses ``ln(1 - |DAYS_ID_PUBLISH|)`` by
    default, which is defined only on the publication day itself, so the
    column is nearly always NULL; ``publish_log="one_plus_abs"`` uses
    ``ln(1 + |DAYS_ID_PUBLISH|)`` instead.
    """
    age = days_to_years("DAYS_BIRTH")
    years_employed = days_to_years("DAYS_EMPLOYED")
    ext_mean = row_mean(["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"])
    docs = [c for c in app.columns if c.startswith("FLAG_DOCUMENT_")]
    exprs = {
        "AGE": age,
        "YEARS_EMPLOYED": years_employed,
        "LOG_INCOME": log1p_or_null("AMT_INCOME_TOTAL"),
        "LOG_CREDIT": log1p_or_null("AMT_CREDIT"),
        "LOG_GOODS_PRICE": log1p_or_null("AMT_GOODS_PRICE"),
        "ANNUITY_INCOME_RATIO": ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL", 1.0),
        "CREDIT_GOODS_DIFF": F.col("AMT_CREDIT") - F.col("AMT_GOODS_PRICE"),
        "CREDIT_ANNUITY_RATIO": ratio("AMT_CREDIT", "AMT_ANNUITY", 1.0),
        "AGE_EMPLOYED_PRODUCT": age * years_employed,
        "EXT_SOURCE_MEAN": ext_mean,
        "ID_PUBLISH_SCORE_INTERACTION": log1p_or_null(
            F.abs(F.col("DAYS_ID_PUBLISH")) if publish_log == "one_plus_abs" else -F.abs(F.col("DAYS_ID_PUBLISH"))
        )
        * ext_mean,
        "CREDIT_STRESS_SCORE": F.col("AMT_REQ_CREDIT_BUREAU_DAY") * (F.lit(1.0) - ext_mean),
        "BUILDING_AGE_SCORE": F.col("YEARS_BEGINEXPLUATATION_MEDI") * F.col("FLOORSMAX_MEDI"),
        "DOCUMENT_COUNT": row_sum(docs) if docs else F.lit(0).cast("long"),
        **socio_columns(app),
    }
    return [exprs[n].alias(n) for n in DERIVED_APPLICANT_COLUMNS]


def applicant_base(train: DataFrame, test: DataFrame, medians: DataFrame | dict | None = None) -> DataFrame:
    """Every applicant with its original (cleaned) columns, IS_TRAIN and the 18 derived columns."""
    app = clean_applicants(train, test, medians)
    return app.select(*app.columns, *applicant_derived_columns(app))


def applicant_rows(applicants: DataFrame, medians: dict) -> DataFrame:
    """Applicants of one table or stream, cleaned and with the 18 derived columns, filled with known medians."""
    app = null_sentinel(clean_nan(applicants), "DAYS_EMPLOYED", DAYS_SENTINEL)
    app = fill_median(app, ["FLOORSMAX_MEDI"], medians=medians)
    return app.select(*app.columns, *applicant_derived_columns(app))


def application_features(train: DataFrame, test: DataFrame) -> DataFrame:
    app = applicant_base(train, test)
    return app.select(
        KEY,
        "IS_TRAIN",
        "TARGET",
        "DAYS_EMPLOYED",
        "FLOORSMAX_MEDI",
        *DERIVED_APPLICANT_COLUMNS,
    )


def aggregate_children(
    df: DataFrame, key: str, spec: dict[str, list[str]], prefix: str, exprs: dict[str, F.Column] | None = None
) -> DataFrame:
    """Group ``df`` by ``key`` and name each aggregate ``prefix_VALUE_AGG``.

    ``spec`` maps a value name to aggregate names among min, max, mean, sum,
    count (present values) and nunique (exact distinct present values);
    ``exprs`` supplies row expressions for value names that are not columns.
    NULL keys are dropped first, as they belong to no parent row.
    """
    exprs = exprs or {}
    fns = {
        "min": F.min,
        "max": F.max,
        "mean": F.avg,
        "sum": F.sum,
        "count": F.count,
        "nunique": F.count_distinct,
    }
    aggs = []
    for value, names in spec.items():
        c = exprs.get(value, F.col(value))
        for agg in names:
            aggs.append(fns[agg](c).alias(f"{prefix}_{value}_{agg.upper()}"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def installment_features(inst: DataFrame) -> DataFrame:
    inst = clean_nan(inst)
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    missed = flag(F.col("AMT_PAYMENT") == 0)
    exprs = {
        "PAYMENT_DELAY": delay,
        "PAYMENT_LATE": clip0(delay),
        "PAYMENT_EARLY": clip0(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")),
        "DELAY_RATIO": ratio(delay, F.abs(F.col("DAYS_INSTALMENT")), 1.0),
        "PAYMENT_RATIO": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
        "ABS_PAY_DIFF": F.abs(F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")),
        "IS_UNDERPAYMENT": flag(F.col("AMT_PAYMENT") < F.col("AMT_INSTALMENT")),
        "IS_OVERPAYMENT": flag(F.col("AMT_PAYMENT") > F.col("AMT_INSTALMENT")),
        "MISSED_PAYMENT": missed,
        "PAID_NOTHING_BUT_SHOULD": missed,
        "NUM_PREV_LOANS": F.col("SK_ID_PREV"),
    }
    spec = {
        "PAYMENT_DELAY": ["max"],
        "PAYMENT_LATE": ["mean"],
        "PAYMENT_EARLY": ["mean", "max"],
        "DELAY_RATIO": ["max"],
        "PAYMENT_RATIO": ["mean", "max"],
        "ABS_PAY_DIFF": ["mean"],
        "IS_UNDERPAYMENT": ["mean"],
        "IS_OVERPAYMENT": ["mean"],
        "MISSED_PAYMENT": ["sum"],
        "PAID_NOTHING_BUT_SHOULD": ["sum"],
        "NUM_PREV_LOANS": ["nunique"],
    }
    return aggregate_children(inst, KEY, spec, "inst", exprs)


BUREAU_ZERO_FILL = [
    "AMT_ANNUITY",
    "AMT_CREDIT_MAX_OVERDUE",
    "AMT_CREDIT_SUM_LIMIT",
    "AMT_CREDIT_SUM_DEBT",
    "AMT_CREDIT_SUM",
]


def bureau_features(bureau: DataFrame, medians: DataFrame | dict | None = None) -> DataFrame:
    b = fill_constant(clean_nan(bureau), BUREAU_ZERO_FILL, 0.0)
    b = fill_median(b, ["DAYS_CREDIT_ENDDATE"], medians=medians)
    exprs = {
        "CREDIT_COUNT": F.lit(1).cast("long"),
        "IS_ACTIVE": flag(F.col("DAYS_CREDIT_ENDDATE") > 0),
        "DEBT_CREDIT_RATIO": ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
        "DEBT_LIMIT_RATIO": ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT"),
        "CREDIT_DURATION": F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_CREDIT"),
        "MAX_OVERDUE_RATIO": ratio("AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM"),
        "PROLONG_RATIO": ratio("CNT_CREDIT_PROLONG", F.lit(1.0)),
    }
    spec = {
        "CREDIT_COUNT": ["sum"],
        "IS_ACTIVE": ["mean"],
        "DEBT_CREDIT_RATIO": ["mean", "max"],
        "DEBT_LIMIT_RATIO": ["mean"],
        "CREDIT_DURATION": ["mean", "max"],
        "MAX_OVERDUE_RATIO": ["mean"],
        "PROLONG_RATIO": ["mean"],
    }
    return aggregate_children(b, KEY, spec, "bur", exprs)


PREVIOUS_ZERO_FILL = ["AMT_ANNUITY", "AMT_CREDIT", "AMT_GOODS_PRICE"]


def previous_application_features(prev: DataFrame, medians: DataFrame | dict | None = None) -> DataFrame:
    p = fill_constant(clean_nan(prev), PREVIOUS_ZERO_FILL, 0.0)
    p = fill_median(p, ["DAYS_TERMINATION"], medians=medians)
    approved = flag(F.col("NAME_CONTRACT_STATUS") == "Approved")
    exprs = {
        "APP_AGE": F.abs(F.col("DAYS_DECISION")),
        "APPROVAL_RATIO": ratio("AMT_CREDIT", "AMT_APPLICATION"),
        "CREDIT_ANNUITY_RATIO": ratio("AMT_CREDIT", "AMT_ANNUITY"),
        "GOODS_CREDIT_DIFF": F.col("AMT_CREDIT") - F.col("AMT_GOODS_PRICE"),
        "CREDIT_DURATION": F.col("DAYS_TERMINATION") - F.col("DAYS_DECISION"),
        "WAS_APPROVED": approved,
    }
    spec = {
        "APP_AGE": ["mean", "max"],
        "APPROVAL_RATIO": ["mean"],
        "CREDIT_ANNUITY_RATIO": ["mean"],
        "GOODS_CREDIT_DIFF": ["mean"],
        "CREDIT_DURATION": ["mean"],
        "WAS_APPROVED": ["mean", "sum"],
    }
    out = aggregate_children(p, KEY, spec, "prev", exprs)
    return out.withColumn("prev_WAS_APPROVED_SUM", F.col("prev_WAS_APPROVED_SUM").cast("long"))


def bureau_bridge(bureau: DataFrame) -> DataFrame:
    """One ``(SK_ID_BUREAU, SK_ID_CURR)`` row per bureau credit.

    Repeated credit rows are exact copies, so any one of them names the
    applicant; the result is hash-partitioned on ``SK_ID_BUREAU``.
    """
    return (
        bureau.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(F.min(KEY).alias(KEY))
    )


def attach_parent_key(child: DataFrame, bridge: DataFrame, on: str, key: str = KEY) -> DataFrame:
    """Left join giving each child row the parent key; orphans get NULL."""
    return child.join(bridge.select(on, key), on, "left")


def bureau_month_applicant_link(bureau_balance: DataFrame, bureau: DataFrame) -> DataFrame:
    linked = attach_parent_key(bureau_balance, bureau_bridge(bureau), "SK_ID_BUREAU")
    return linked.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS", KEY)


def bureau_balance_partials(bb: DataFrame, key: str = "SK_ID_BUREAU") -> DataFrame:
    """Per-``key`` partial sums of the month rows, mergeable by addition/min/max."""
    sev = map_levels("STATUS", STATUS_SEVERITY, 0)
    delinq = flag(F.col("STATUS").isin(*STATUS_SEVERITY))
    return bb.groupBy(key).agg(
        F.min("MONTHS_BALANCE").alias("mb_min"),
        F.max("MONTHS_BALANCE").alias("mb_max"),
        F.count("MONTHS_BALANCE").alias("mb_count"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(sev).alias("sev_sum"),
        F.max(sev).alias("sev_max"),
        F.sum(delinq).alias("delinq_sum"),
    )


def finish_bureau_balance(partials: DataFrame, key: str = KEY) -> DataFrame:
    """Merge partial sums to the six per-applicant bureau-balance features."""
    agg = partials.groupBy(key).agg(
        F.min("mb_min").alias("bb_MONTHS_BALANCE_MIN"),
        F.max("mb_max").alias("bb_MONTHS_BALANCE_MAX"),
        F.sum("mb_count").alias("bb_MONTHS_BALANCE_COUNT"),
        (F.sum("sev_sum") / F.sum("n_rows")).alias("bb_STATUS_NUM_MEAN"),
        F.max("sev_max").cast("int").alias("bb_STATUS_NUM_MAX"),
        (F.sum("delinq_sum") / F.sum("n_rows")).alias("bb_DELINQ_MEAN"),
    )
    return agg


def bureau_balance_features(bb: DataFrame, bureau: DataFrame) -> DataFrame:
    """Months are reduced per credit before the join, so the join moves one
    row per credit instead of one per month; means stay over months."""
    per_credit = bureau_balance_partials(bb.where(F.col("SK_ID_BUREAU").isNotNull()))
    linked = per_credit.join(bureau_bridge(bureau), "SK_ID_BUREAU", "inner")
    return finish_bureau_balance(linked.where(F.col(KEY).isNotNull()))


def pos_cash_features(pos: DataFrame) -> DataFrame:
    p = clean_nan(pos)
    exprs = {
        "DELINQ": flag(F.col("SK_DPD") > 0),
        "DELINQ_DEF": flag(F.col("SK_DPD_DEF") > 0),
        "ACTIVE": flag(F.col("NAME_CONTRACT_STATUS") == "Active"),
    }
    spec = {
        "MONTHS_BALANCE": ["min", "max", "count"],
        "CNT_INSTALMENT": ["mean"],
        "CNT_INSTALMENT_FUTURE": ["mean"],
        "DELINQ": ["mean", "max"],
        "DELINQ_DEF": ["mean", "max"],
        "ACTIVE": ["mean"],
    }
    return aggregate_children(p, KEY, spec, "pc", exprs)


def credit_card_features(cc: DataFrame) -> DataFrame:
    c = clean_nan(cc)
    lim = "AMT_CREDIT_LIMIT_ACTUAL"
    exprs = {
        "LIMIT_BAL_RATIO": ratio("AMT_BALANCE", lim),
        "DRAWINGS_RATIO": ratio("AMT_DRAWINGS_CURRENT", lim),
        "PAYMENT_BAL_RATIO": ratio("AMT_PAYMENT_CURRENT", "AMT_BALANCE"),
        "RECV_DIFF_RATIO": ratio(
            F.col("AMT_TOTAL_RECEIVABLE") - F.col("AMT_RECEIVABLE_PRINCIPAL"), "AMT_TOTAL_RECEIVABLE"
        ),
        "DELINQ": flag(F.col("SK_DPD") > 0),
        "DELINQ_DEF": flag(F.col("SK_DPD_DEF") > 0),
    }
    spec = {
        "MONTHS_BALANCE": ["min", "max", "count"],
        "LIMIT_BAL_RATIO": ["mean", "max"],
        "DRAWINGS_RATIO": ["mean"],
        "PAYMENT_BAL_RATIO": ["mean"],
        "RECV_DIFF_RATIO": ["mean"],
        "DELINQ": ["mean", "max"],
        "DELINQ_DEF": ["mean", "max"],
    }
    return aggregate_children(c, KEY, spec, "ccb", exprs)


def attach_features(base: DataFrame, blocks: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each per-key block; applicants without history get NULLs."""
    out = base
    for block in blocks:
        out = out.join(block, key, "left")
    return out


def fill_medians(tables: dict[str, DataFrame]) -> DataFrame:
    """The three medians the matrix fills with, from one quantile pass:
    ``FLOORSMAX_MEDI`` over train and test, ``DAYS_CREDIT_ENDDATE`` over the
    bureau and ``DAYS_TERMINATION`` over earlier applications."""
    return medians_row(
        [
            (_applicants_nulled(tables["application_train"], tables["application_test"]), "FLOORSMAX_MEDI"),
            (clean_nan(tables["bureau"].select("DAYS_CREDIT_ENDDATE")), "DAYS_CREDIT_ENDDATE"),
            (clean_nan(tables["previous_application"].select("DAYS_TERMINATION")), "DAYS_TERMINATION"),
        ]
    )


def history_blocks(tables: dict[str, DataFrame], medians: DataFrame | dict | None = None) -> list[DataFrame]:
    return [
        installment_features(tables["installments_payments"]),
        bureau_features(tables["bureau"], medians),
        previous_application_features(tables["previous_application"], medians),
        bureau_balance_features(tables["bureau_balance"], tables["bureau"]),
        pos_cash_features(tables["pos_cash_balance"]),
        credit_card_features(tables["credit_card_balance"]),
    ]


def feature_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """Every applicant of train and test: original columns, IS_TRAIN, 18
    applicant features and 58 history features, one row per applicant."""
    medians = fill_medians(tables).first().asDict()
    base = applicant_base(tables["application_train"], tables["application_test"], medians)
    return attach_features(base, history_blocks(tables, medians))
