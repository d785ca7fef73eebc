"""Code text columns by default rates without leaking a row's own label.

Labelled rows get a place in a shuffled order. A row's code for a column is the smoothed
default rate of the rows before it with the same label in that column, so neither its own
target nor any later one can enter. Rows without target use all labelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.encode import long_levels
from riskframe.operators.ordered import running_total
from riskframe.operators.split import hashed_rank

#: The default rate assumed for a label without earlier rows.
PRIOR = 0.08


def _rate(defaulted, n):
    return (defaulted + PRIOR) / (n + 1)


def ordered_target_codes(train: DataFrame, test: DataFrame, cols: Sequence[str], key: str = "SK_ID_CURR", label: str = "TARGET", seed: int = 42) -> DataFrame:
    """``(key, IS_TRAIN, position, cols...)`` for the rows of both tables.

    ``position`` numbers the rows of ``train`` from 1 by a hash of their keys and the seed; it
    is NULL for ``test``. NULL is a label like any other. Running counts are summed over
    buckets of positions, so a label that most rows share is spread over many tasks.
    """
    placed = hashed_rank(train.withColumn("_all", F.lit(0)), key, "_all", seed).withColumnRenamed("_rank", "position")
    levels = long_levels(placed, cols, [key, "position", label])
    counted = levels.withColumn("_n", F.lit(1)).withColumn("_d", F.coalesce((F.col(label) == 1).cast("int"), F.lit(0)))
    before = running_total(counted, ["column_name", "level"], "position", ["_n", "_d"], inclusive=False)
    own = before.select(key, F.lit(1).alias("IS_TRAIN"), "position", "column_name", _rate(F.col("cum__d"), F.col("cum__n")).alias("code"))

    totals = counted.groupBy("column_name", "level").agg(F.sum("_d").alias("d"), F.sum("_n").alias("n"))
    totals = totals.select(F.col("column_name").alias("_column"), F.col("level").alias("_level"), "d", "n")
    same = (F.col("column_name") == F.col("_column")) & F.col("level").eqNullSafe(F.col("_level"))
    unseen = F.coalesce(_rate(F.col("d"), F.col("n")), F.lit(PRIOR))
    new = long_levels(test, cols, [key]).join(totals, same, "left")
    new = new.select(key, F.lit(0).alias("IS_TRAIN"), F.lit(None).cast("long").alias("position"), "column_name", unseen.alias("code"))
    codes = own.unionByName(new).groupBy(key, "IS_TRAIN", "position").pivot("column_name", list(cols)).agg(F.first("code"))
    return codes.select(key, "IS_TRAIN", F.col("position").cast("long"), *cols)
