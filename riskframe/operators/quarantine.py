"""Separate history rows that would distort features from clean ones.

A row is left out if its parent row is missing, if the parent belongs to another applicant,
or if it repeats a row that is already there. Equal rows are counted before anything else,
so a row that a broken export wrote a million times is one row to every later step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLEAN, NO_PARENT, OTHER_APPLICANT, REPEAT = "clean", "no_parent", "other_applicant", "repeat"
OUTCOMES = [NO_PARENT, OTHER_APPLICANT, REPEAT, CLEAN]
#: Copies that one task writes of a repeated row.
COPIES_PER_TASK = 1_000_000


@dataclass
class Parent:
    """Where a history table's rows belong: the key that names the parent, and the applicant if the rows carry one."""

    rows: DataFrame
    key: str
    applicant: str | None = None


def judge_rows(rows: DataFrame, parent: Parent) -> DataFrame:
    """Every different row once, with ``_copies``, how often it occurs, and ``_outcome``.

    Rows are equal if all columns are: NULL equals NULL, NaN equals NaN, numbers compare by
    value and text exactly. The outcome of the first copy is 'no_parent', 'other_applicant'
    or 'clean'; further copies of a clean row are repeats.
    """
    different = rows.groupBy(*[f"`{c}`" for c in rows.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    owner = F.min(parent.applicant) if parent.applicant else F.lit(None)
    known = parent.rows.where(F.col(parent.key).isNotNull()).groupBy(F.col(parent.key).alias("_parent")).agg(owner.alias("_owner"))
    joined = different.join(known, F.col(parent.key) == F.col("_parent"), "left")
    outcome = F.when(F.col("_parent").isNull(), NO_PARENT)
    if parent.applicant:
        outcome = outcome.when(~F.col(parent.applicant).eqNullSafe(F.col("_owner")), OTHER_APPLICANT)
    return joined.withColumn("_outcome", outcome.otherwise(CLEAN)).drop("_parent", "_owner")


def clean_rows(judged: DataFrame) -> DataFrame:
    """One of each clean row."""
    return judged.where(F.col("_outcome") == CLEAN).drop("_copies", "_outcome")


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """All other rows with their ``outcome``, each as often as it occurred."""
    repeated = F.col("_outcome") == CLEAN
    left_out = judged.withColumn("_copies", F.col("_copies") - repeated.cast("long")).where("_copies > 0")
    left_out = left_out.withColumn("outcome", F.when(repeated, REPEAT).otherwise(F.col("_outcome"))).drop("_outcome")
    # A row's copies are dealt to several tasks in parts of bounded length.
    last = F.floor((F.col("_copies") - 1) / COPIES_PER_TASK)
    parts = left_out.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    parts = parts.repartition(*[f"`{c}`" for c in parts.columns])
    n = F.least(F.lit(COPIES_PER_TASK).cast("long"), F.col("_copies") - F.col("_part") * COPIES_PER_TASK)
    return parts.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), n))).drop("_copies", "_part", "_copy")


def count_outcomes(judged: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, outcome, n_rows)`` for all four outcomes, also those without rows."""
    clean = F.col("_outcome") == CLEAN
    counts = {o: F.sum(F.when(F.col("_outcome") == o, F.col("_copies"))) for o in (NO_PARENT, OTHER_APPLICANT)}
    counts |= {REPEAT: F.sum(F.when(clean, F.col("_copies") - 1)), CLEAN: F.count(F.when(clean, F.lit(1)))}
    pairs = F.array(*[F.struct(F.lit(o).alias("outcome"), F.coalesce(counts[o], F.lit(0)).cast("long").alias("n_rows")) for o in OUTCOMES])
    return judged.agg(F.explode(pairs).alias("x")).select(F.lit(table_name).alias("table_name"), "x.*")
