"""Deterministic, stratified splits and class weights.

Rows are shuffled by a hash of ``seed:key`` rather than ``rand()``, so a split
depends only on keys, labels and the seed -- never on partitioning, row order
or a retried task. Ranks within a class are exact: rows are spread over
``16 ** prefix`` buckets by the leading hex digits of their hash, ranked
inside ``(class, bucket)``, and shifted by the sizes of the earlier buckets
of their class (a table of at most ``classes * 16 ** prefix`` rows).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashed_rank(df: DataFrame, key: str, by: str, seed: int, prefix: int = 3) -> DataFrame:
    """Add ``_rank``: 1-based position of each row within its ``by`` class in
    the order of ``md5(seed:key)``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.substring("_h", 1, prefix))
    sizes = hashed.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    prev = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_bucket", F.coalesce(F.sum("_size").over(prev), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(by, "_bucket").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), [by, "_bucket"], "inner")
    return ranked.select(*df.columns, (F.col("_offset") + F.row_number().over(within)).alias("_rank"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = hashed_rank(df, key, label, seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def holdout_split(df: DataFrame, key: str, label: str | None, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_holdout`` (0/1). The holdout has ``ceil(fraction * n)`` rows;
    with a label, each class gets its proportional share (floor, plus one for
    the classes with the largest remainders until the total is reached)."""
    frac = Fraction(fraction).limit_denominator(10**6)
    num, den = frac.numerator, frac.denominator
    by = label if label is not None else "_all"
    base = df if label is not None else df.withColumn("_all", F.lit(0))
    ranked = hashed_rank(base, key, by, seed)
    counts = ranked.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    # Exact integer arithmetic: floor(n * num / den) and its remainder.
    counts = counts.withColumn("_floor", F.floor(F.col("_n") * num / den).cast("long")).withColumn(
        "_rem", F.col("_n") * num - F.col("_floor") * den
    )
    whole = Window.partitionBy()
    total = F.floor((F.sum("_n").over(whole) * num + den - 1) / den)
    extra = total - F.sum("_floor").over(whole)
    order = Window.orderBy(F.col("_rem").desc(), F.col(by))
    alloc = counts.select(
        by, (F.col("_floor") + F.when(F.row_number().over(order) <= extra, 1).otherwise(0)).alias("_take")
    )
    # One row per class.
    out = ranked.join(F.broadcast(alloc), by, "inner")
    out = out.select(*base.columns, F.when(F.col("_rank") <= F.col("_take"), 1).otherwise(0).alias("is_holdout"))
    return out.drop("_all") if label is None else out


def class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Per class: ``weight_ratio`` (negatives / positives for class 1, else 1)
    and ``weight_balanced`` (n / (2 * class count))."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    whole = Window.partitionBy()
    pos = F.sum(F.when(F.col(label) == 1, F.col("n_rows"))).over(whole)
    neg = F.sum(F.when(F.col(label) == 0, F.col("n_rows"))).over(whole)
    total = F.sum("n_rows").over(whole)
    return counts.select(
        label,
        "n_rows",
        F.when(F.col(label) == 1, F.try_divide(neg.cast("double"), pos.cast("double"))).otherwise(F.lit(1.0)).alias("weight_ratio"),
        (total / (2.0 * F.col("n_rows"))).alias("weight_balanced"),
    )


def with_class_weight(df: DataFrame, label: str = "TARGET", mode: str = "ratio", col: str = "weight") -> DataFrame:
    """Attach a per-row weight column from :func:`class_weights` (a table of one row per class)."""
    w = class_weights(df, label).select(label, F.col(f"weight_{mode}").alias(col))
    return df.join(F.broadcast(w), label, "left")
