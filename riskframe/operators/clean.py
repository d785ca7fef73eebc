"""Row cleaning and splitting: sentinels, non-finite values, constant fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import finite_or_null


def null_sentinel(df: DataFrame, col: str, value) -> DataFrame:
    """``value`` in ``col`` means "not applicable": make it NULL."""
    return df.withColumn(col, F.when(F.col(col) != F.lit(value), F.col(col)))


def null_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN and +/- infinity become NULL in ``cols``, keeping column order."""
    wanted = set(cols)
    return df.select(*[finite_or_null(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL becomes ``value`` in ``cols``."""
    return df.fillna(value, subset=list(cols))


def split_train_test(df: DataFrame, flag: str = "IS_TRAIN") -> tuple[DataFrame, DataFrame]:
    """Labelled and unlabelled rows of a combined table."""
    return df.where(F.col(flag) == 1), df.where(F.col(flag) == 0)


def split_by_missing(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Rows where ``col`` is present (not NULL, NaN or infinite) and rows where it is missing."""
    present = finite_or_null(F.col(col)).isNotNull()
    return df.where(present), df.where(~present)
