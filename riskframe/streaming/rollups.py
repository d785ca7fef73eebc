"""Streaming versions of the instalment and bureau-balance roll-ups.

Both read their history table as a stream of files, keep mergeable partial
aggregates in Spark's state store and publish every change of them (see
:mod:`riskframe.streaming.snapshots`). The features are computed
from the partials when read, and equal the batch roll-ups over the rows that
have arrived, whatever the batch boundaries or arrival order: every
aggregate is a sum, count, minimum or maximum.

Instalments keep their partials per ``(SK_ID_CURR, SK_ID_PREV)`` so the
number of distinct earlier loans is the number of pair rows per applicant;
bureau months are linked to their applicant by a stream-static join with the
bureau table (orphan months are dropped) and kept per applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.expressions import clean_nan, clip0, flag, map_levels, ratio
from riskframe.plans.features import STATUS_SEVERITY, bureau_bridge, finish_bureau_balance
from riskframe.session import materialize
from riskframe.sources.tables import hadoop_path
from riskframe.streaming import snapshots

KEY = "SK_ID_CURR"
INSTALMENT_KEYS = [KEY, "SK_ID_PREV"]
FILES_PER_BATCH = 1000

INSTALMENT_PARTIALS = (
    "SK_ID_CURR bigint, SK_ID_PREV bigint, delay_max double, late_sum double, late_n bigint, "
    "early_sum double, early_n bigint, early_max double, delay_ratio_max double, pay_ratio_sum double, "
    "pay_ratio_n bigint, pay_ratio_max double, abs_diff_sum double, abs_diff_n bigint, under_sum bigint, "
    "over_sum bigint, missed_sum bigint, n_rows bigint"
)
BUREAU_BALANCE_PARTIALS = (
    "SK_ID_CURR bigint, mb_min bigint, mb_max bigint, mb_count bigint, n_rows bigint, "
    "sev_sum bigint, sev_max int, delinq_sum bigint"
)


def instalment_partials(stream: DataFrame) -> DataFrame:
    """Running partial aggregates per (applicant, earlier loan)."""
    s = clean_nan(stream)
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    late = clip0(delay)
    early = clip0(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT"))
    pay_ratio = ratio("AMT_PAYMENT", "AMT_INSTALMENT")
    abs_diff = F.abs(F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT"))
    return s.where(F.col(KEY).isNotNull()).groupBy(KEY, "SK_ID_PREV").agg(
        F.max(delay).alias("delay_max"),
        F.sum(late).alias("late_sum"),
        F.count(late).alias("late_n"),
        F.sum(early).alias("early_sum"),
        F.count(early).alias("early_n"),
        F.max(early).alias("early_max"),
        F.max(ratio(delay, F.abs(F.col("DAYS_INSTALMENT")), 1.0)).alias("delay_ratio_max"),
        F.sum(pay_ratio).alias("pay_ratio_sum"),
        F.count(pay_ratio).alias("pay_ratio_n"),
        F.max(pay_ratio).alias("pay_ratio_max"),
        F.sum(abs_diff).alias("abs_diff_sum"),
        F.count(abs_diff).alias("abs_diff_n"),
        F.sum(flag(F.col("AMT_PAYMENT") < F.col("AMT_INSTALMENT"))).cast("long").alias("under_sum"),
        F.sum(flag(F.col("AMT_PAYMENT") > F.col("AMT_INSTALMENT"))).cast("long").alias("over_sum"),
        F.sum(flag(F.col("AMT_PAYMENT") == 0)).cast("long").alias("missed_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def finish_instalments(pairs: DataFrame) -> DataFrame:
    """The thirteen instalment features from per-loan partials."""

    def mean(s: str, n: str):
        return F.try_divide(F.sum(s), F.sum(n).cast("double"))

    return pairs.groupBy(KEY).agg(
        F.max("delay_max").alias("inst_PAYMENT_DELAY_MAX"),
        mean("late_sum", "late_n").alias("inst_PAYMENT_LATE_MEAN"),
        mean("early_sum", "early_n").alias("inst_PAYMENT_EARLY_MEAN"),
        F.max("early_max").alias("inst_PAYMENT_EARLY_MAX"),
        F.max("delay_ratio_max").alias("inst_DELAY_RATIO_MAX"),
        mean("pay_ratio_sum", "pay_ratio_n").alias("inst_PAYMENT_RATIO_MEAN"),
        F.max("pay_ratio_max").alias("inst_PAYMENT_RATIO_MAX"),
        mean("abs_diff_sum", "abs_diff_n").alias("inst_ABS_PAY_DIFF_MEAN"),
        mean("under_sum", "n_rows").alias("inst_IS_UNDERPAYMENT_MEAN"),
        mean("over_sum", "n_rows").alias("inst_IS_OVERPAYMENT_MEAN"),
        F.sum("missed_sum").alias("inst_MISSED_PAYMENT_SUM"),
        F.sum("missed_sum").alias("inst_PAID_NOTHING_BUT_SHOULD_SUM"),
        F.count("SK_ID_PREV").alias("inst_NUM_PREV_LOANS_NUNIQUE"),
    )


def bureau_balance_partials(stream: DataFrame, bureau: DataFrame) -> DataFrame:
    """Running partial aggregates per applicant of the monthly statuses."""
    # Every micro-batch joins the credits' applicants, which are therefore worked out once.
    linked = stream.join(materialize(bureau_bridge(bureau)), "SK_ID_BUREAU", "inner")
    sev = map_levels("STATUS", STATUS_SEVERITY, 0)
    delinq = flag(F.col("STATUS").isin(*STATUS_SEVERITY))
    return linked.groupBy(KEY).agg(
        F.min("MONTHS_BALANCE").alias("mb_min"),
        F.max("MONTHS_BALANCE").alias("mb_max"),
        F.count("MONTHS_BALANCE").alias("mb_count"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(sev).cast("long").alias("sev_sum"),
        F.max(sev).cast("int").alias("sev_max"),
        F.sum(delinq).cast("long").alias("delinq_sum"),
    )


def start(
    partials: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``partials`` in update mode, appending the changed rows to ``output``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        snapshots.append_changes(batch, batch_id, output)

    writer = partials.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_instalment_features(spark: SparkSession, output: str) -> DataFrame:
    return finish_instalments(snapshots.read_latest(spark, output, INSTALMENT_PARTIALS, INSTALMENT_KEYS))


def read_bureau_balance_features(spark: SparkSession, output: str) -> DataFrame:
    return finish_bureau_balance(snapshots.read_latest(spark, output, BUREAU_BALANCE_PARTIALS, [KEY]))


def file_stream(spark: SparkSession, path: str, schema, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or one file."""
    fs, p = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", "true")
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
