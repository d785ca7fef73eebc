"""NULL-safe column expressions shared by every feature and profiling job.

Spark's defaults differ from the semantics the feature definitions need in a
few quiet ways: ``greatest(NULL, 0)`` is 0, a comparison with NULL is NULL (so
a 0/1 flag would drop the row from a mean), an exact zero divisor raises under
ANSI mode, ``concat_ws`` skips NULL, and floating NaN is a value that wins
``max`` and poisons ``avg``. Every job builds its columns from the helpers
here so those rules are written once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = 1e-5

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def type_family(dtype: T.DataType) -> str:
    """'integer', 'floating', 'string' or 'other' for a Spark type."""
    if isinstance(dtype, INTEGER_TYPES):
        return "integer"
    if isinstance(dtype, FLOATING_TYPES):
        return "floating"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/- infinity become NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def present(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True where a value is neither NULL nor (for floating columns) NaN."""
    c = col_of(c)
    if dtype is not None and not is_floating(dtype):
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c) if dtype is not None else c.isNotNull()


def clean_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column, keeping column order."""
    return df.select(
        *[
            nan_to_null(f.name).cast(f.dataType).alias(f.name) if is_floating(f.dataType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clip0(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def ratio(num: str | Column, den: str | Column, eps: float = EPS) -> Column:
    """``num / (den + eps)``; NULL when the shifted denominator is exactly 0.

    A zero amount plus ``eps`` gives a huge but finite ratio, which is kept.
    """
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double") + F.lit(eps))


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 -- also when it is NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the present (non-NULL, non-NaN) values of a row; NULL if none."""
    vals = [nan_to_null(c) for c in cols]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0.0)))
    count = sum((flag(v.isNotNull()) for v in vals[1:]), flag(vals[0].isNotNull()))
    return F.try_divide(total, F.when(count > 0, count.cast("double")))


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of a row's values with NULL counted as 0 (never NULL)."""
    parts = [F.coalesce(col_of(c).cast("long"), F.lit(0).cast("long")) for c in cols]
    return sum(parts[1:], parts[0])


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map listed labels to new ones; unlisted labels and NULL pass through."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    c = col_of(c)
    return F.coalesce(F.try_element_at(m, c), c)


def map_levels(c: str | Column, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Map labels to numbers; unlisted labels and NULL take ``default``."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(m, col_of(c)), F.lit(default))


def cross_categories(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Join labels with ``sep``; NULL if any part is NULL (``concat`` semantics)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_of(c))
    return F.concat(*parts)


def days_to_years(c: str | Column) -> Column:
    """Negated day offset in years, clipped at 0: age and tenure."""
    return clip0(-col_of(c).cast("double") / F.lit(365.0))


def log1p_or_null(c: str | Column) -> Column:
    """``ln(1 + x)``; NULL where the logarithm is undefined (x <= -1)."""
    c = col_of(c).cast("double")
    return F.when(c > -1, F.log1p(c))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def select_features(
    df: DataFrame,
    kind: str = "numeric",
    prefix: str | None = None,
    exclude: Iterable[str] = ("SK_ID_CURR", "TARGET", "IS_TRAIN"),
) -> list[str]:
    """Column names picked by type ('numeric', 'string', 'all') and name prefix."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip or (prefix is not None and not f.name.startswith(prefix)):
            continue
        if kind == "numeric" and not is_numeric(f.dataType):
            continue
        if kind == "string" and not isinstance(f.dataType, T.StringType):
            continue
        out.append(f.name)
    return out
