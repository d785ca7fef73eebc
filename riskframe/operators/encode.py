"""Category coding: sorted vocabularies learned from data, applied by joins.

A vocabulary is a DataFrame ``(column_name, level, code)`` with codes 0..k-1
in code-point order of the level; it is fitted once (on the labelled rows, or
on train and test together) and then reapplied unchanged to any other rows,
so training and scoring always agree. Coding is a join on
``(column_name, level)``: a vocabulary measured to be small is broadcast; with
a larger one the rows are shuffled, and those of frequent levels are dealt over
several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

BROADCAST_BYTES = 16 << 20
ENTRY_BYTES = 64  # of a vocabulary row in memory, besides its text
# A level on more than one in HOT_SHARE rows is dealt over HOT_PARTS tasks; there are fewer than HOT_SHARE such levels.
HOT_SHARE, HOT_PARTS = 1_000, 64


def long_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot text columns to ``(keep..., column_name, level)``; NULL levels kept."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("level")) for c in cols]
    return df.select(*keep, F.explode(F.array(*structs)).alias("kv")).select(*keep, "kv.column_name", "kv.level")


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, level, code)``: distinct non-NULL levels per column, coded
    by their position in code-point (binary) order, starting at 0."""
    levels = long_levels(df, cols).where(F.col("level").isNotNull()).distinct()
    # The window sorts one column's distinct levels, never the rows.
    w = Window.partitionBy("column_name").orderBy(F.col("level").cast("binary"))
    return levels.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("code"))


def _frequent_levels(levels: DataFrame) -> list[int]:
    """Hashes of the (column, level) pairs, missing levels included, that hold more than their share of the rows."""
    counts = materialize(levels.groupBy(F.xxhash64("column_name", "level").alias("pair")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r["pair"] for r in counts.where(F.col("count") * HOT_SHARE > total).select("pair").collect()]


def _spread_join(levels: DataFrame, vocab: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Left join by shuffle in which no task gets all rows of a frequent level."""
    frequent = F.xxhash64("column_name", "level").isin(_frequent_levels(levels))
    part = F.when(frequent, F.pmod(F.xxhash64(*keep), F.lit(HOT_PARTS))).otherwise(F.lit(0)).cast("int")
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return levels.withColumn("_part", part).join(vocab.withColumn("_part", F.explode(parts)), ["column_name", "level", "_part"], "left")


def apply_vocabulary(df: DataFrame, cols: Sequence[str], vocab: DataFrame, keep: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(keep..., column_name, level, code)``; NULL and unseen levels get code NULL.

    A vocabulary of at most ``broadcast_bytes`` is sent to every executor.
    """
    vocab = materialize(vocab)
    size = vocab.agg(F.sum(F.octet_length("level") + F.octet_length("column_name") + ENTRY_BYTES)).first()[0] or 0
    levels = long_levels(df, cols, keep)
    if size <= broadcast_bytes:
        joined = levels.join(F.broadcast(vocab), ["column_name", "level"], "left")
    else:
        joined = _spread_join(levels, vocab, keep)
    return joined.select(*keep, "column_name", "level", "code")


def encode_categories(train: DataFrame, test: DataFrame, cols: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """Code every applicant of both tables with the vocabulary of the labelled rows."""
    vocab = fit_vocabulary(train, cols)
    both = train.select(key, *cols, F.lit(1).alias("IS_TRAIN")).unionByName(
        test.select(key, *cols, F.lit(0).alias("IS_TRAIN"))
    )
    return apply_vocabulary(both, cols, vocab, [key, "IS_TRAIN"])


def align_categories_union(train: DataFrame, test: DataFrame, cols: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """Code the test rows with one vocabulary built from train and test together."""
    vocab = fit_vocabulary(train.select(*cols).unionByName(test.select(*cols)), cols)
    return apply_vocabulary(test, cols, vocab, [key])


def align_categories_train(train: DataFrame, test: DataFrame, cols: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """Code the test rows with the labelled rows' vocabulary; unseen levels become NULL."""
    return apply_vocabulary(test, cols, fit_vocabulary(train, cols), [key])


def one_hot_layout(fit_df: DataFrame, col: str) -> list[str]:
    """Fitted indicator layout: sorted non-NULL levels without the first one.

    The layout defines output columns, so it is brought to the driver; it is
    as long as the column's vocabulary, not the data.
    """
    levels = sorted(
        (r[0] for r in fit_df.select(col).where(F.col(col).isNotNull()).distinct().collect()),
        key=lambda s: s.encode("utf-8"),
    )
    return levels[1:]


def one_hot(fit_df: DataFrame, df: DataFrame, col: str, key: str = "SK_ID_CURR") -> DataFrame:
    """``(key, indicator, value)`` rows: one indicator per fitted level plus one
    for missing, named ``col + '_' + level`` and ``col + '_nan'``. Levels outside
    the fitted layout give 0 everywhere."""
    layout = one_hot_layout(fit_df, col)
    c = F.col(f"`{col}`")
    items = [F.struct(F.lit(f"{col}_{lvl}").alias("indicator"), F.when(c == lvl, 1).otherwise(0).alias("value")) for lvl in layout]
    items.append(F.struct(F.lit(f"{col}_nan").alias("indicator"), F.when(c.isNull(), 1).otherwise(0).alias("value")))
    return df.select(key, F.explode(F.array(*items)).alias("kv")).select(
        key, "kv.indicator", F.col("kv.value").cast("int").alias("value")
    )


def one_hot_wide(fit_df: DataFrame, df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Append 0/1 indicator columns for ``cols`` with layouts fitted on ``fit_df``.

    Columns are named by position (``col__is_0``, ``col__is_1``, ... and
    ``col__is_missing``), because labels that differ only in case or spaces
    would clash as column names.
    """
    new_cols = []
    exprs = []
    for col in cols:
        c = F.col(f"`{col}`")
        for i, lvl in enumerate(one_hot_layout(fit_df, col)):
            name = f"{col}__is_{i}"
            new_cols.append(name)
            exprs.append(F.when(c == lvl, 1).otherwise(0).alias(name))
        new_cols.append(f"{col}__is_missing")
        exprs.append(F.when(c.isNull(), 1).otherwise(0).alias(f"{col}__is_missing"))
    return df.select("*", *exprs), new_cols
