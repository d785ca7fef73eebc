"""How well the history tables cover the applicants, and how many rows are orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans.features import bureau_bridge

KEY = "SK_ID_CURR"


def _coverage(per_key: DataFrame, applicants: DataFrame, name: str) -> DataFrame:
    """``per_key`` holds ``(SK_ID_CURR, n, unmatched)`` row counts; unmatched is NULL where
    the applicant tables decide. A NULL key never matches."""
    joined = per_key.join(applicants.withColumn("_known", F.lit(1)), KEY, "left")
    return joined.agg(
        F.count(F.when(F.col("_known").isNotNull(), F.lit(1))).alias("n_applicants"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.coalesce("unmatched", F.when(F.col("_known").isNull(), F.col("n")))), F.lit(0)).alias("n_unmatched"),
    ).select(F.lit(name).alias("table_name"), "n_applicants", F.col("n_rows").cast("bigint"), F.col("n_unmatched").cast("bigint"))


def history_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per history table: applicants with rows, all rows, rows matching no applicant.

    Rows are counted per key before any join, so each join moves one row per
    key; ``bureau_balance`` reaches applicants through its credit in ``bureau``
    and its rows of unknown credits count as unmatched.
    """
    applicants = (
        tables["application_train"].select(KEY).unionByName(tables["application_test"].select(KEY)).distinct()
    )
    parts = []
    for name in ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments"):
        per_key = tables[name].groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.lit(None).cast("bigint").alias("unmatched"))
        parts.append(_coverage(per_key, applicants, name))
    per_credit = tables["bureau_balance"].groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("n"))
    bridge = bureau_bridge(tables["bureau"]).withColumn("_credit", F.lit(1))
    linked = per_credit.join(bridge, "SK_ID_BUREAU", "left")
    orphans = F.sum(F.when(F.col("_credit").isNull(), F.col("n")).otherwise(0))
    per_applicant = linked.groupBy(KEY).agg(F.sum("n").alias("n"), orphans.alias("unmatched"))
    parts.append(_coverage(per_applicant, applicants, "bureau_balance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
