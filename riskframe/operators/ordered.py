"""Order-dependent aggregates that stay distributed: running totals and exact quantiles.

A global running sum written as ``sum(...).over(Window.orderBy(v))`` moves
every row into one task. Here the ordered values are first cut into buckets
whose bounds come from an approximate quantile sketch (a few hundred numbers
per group), totals per bucket give each bucket its offset, and the running
sum inside a bucket is a window partitioned by ``(group, bucket)``. Every row
keeps an exact result; no task holds more than about ``1 / n_buckets`` of a
group.

Exact quantiles build on this: values are reduced to ``(value, count)`` pairs
first, so the data that is ordered is the set of distinct values, never the
raw rows, and the wanted ranks are found by a range match against the
running counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL; keeps one copy of each key."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols]
    return left.join(r, cond, "inner").drop(*[f"__r_{c}" for c in cols])


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``cum_<w>`` per weight column: the running sum in ``order_col`` order.

    Rows are ordered by ``order_col`` within each ``group_cols`` group; rows
    with equal ``order_col`` must already be merged (one row per value), as
    the running sum over ties is otherwise arbitrary. With ``inclusive`` the
    row's own weight is included, else only rows strictly before it.
    """
    if not group_cols:
        one = running_total(df.withColumn("_all", F.lit(0)), ["_all"], order_col, weight_cols, n_buckets, inclusive)
        return one.drop("_all")
    group_cols = list(group_cols)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col).cast("double"), probs, 10 * n_buckets).alias("_bounds")
    )
    # One row per group with a bounded array: safe to broadcast.
    v = F.col(order_col).cast("double")
    bucketed = _null_safe_join(df, F.broadcast(bounds), group_cols)
    bucketed = bucketed.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(w).alias(f"_tot_{w}") for w in weight_cols]
    )
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{w}").over(w_prev), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    # At most n_buckets rows per group.
    out = _null_safe_join(bucketed, F.broadcast(offsets), [*group_cols, "_bucket"])
    frame_end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(w_in), F.lit(0))).alias(f"cum_{w}") for w in weight_cols],
    )


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Linearly interpolated quantiles per group, as pandas and NumPy define them.

    ``long_df`` holds one value per row (NULLs are skipped). For ``n`` values
    and probability ``p`` the position is ``p * (n - 1)`` counted from 0; the
    result interpolates between the order statistics on either side. Returns
    ``group_cols + [p, value]``.
    """
    group_cols = list(group_cols)
    vals = long_df.where(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("_v")
    )
    counts = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(counts, group_cols, "_v", ["_c"], n_buckets)
    # Rows cover 0-based ranks [cum - c, cum - 1].
    cum = cum.withColumn("_lo_rank", F.col("cum__c") - F.col("_c")).withColumn("_hi_rank", F.col("cum__c") - 1)

    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        sizes.select(*group_cols, "_n", F.explode(p_arr).alias("p"))
        .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
        .withColumn("_r0", F.floor("_pos"))
        .withColumn("_r1", F.ceil("_pos"))
    )
    ranks = targets.select(*group_cols, "p", F.col("_r0").alias("_r"), F.lit(0).alias("_side")).unionByName(
        targets.select(*group_cols, "p", F.col("_r1").alias("_r"), F.lit(1).alias("_side"))
    )
    # Targets are (#groups x #probs x 2) rows; the match is an equi-join on the
    # group followed by a range filter over the distinct values.
    cond: list[Column] = [F.col(f"c.{g}").eqNullSafe(F.col(f"t.{g}")) for g in group_cols]
    cond.append(F.col("t._r").between(F.col("c._lo_rank"), F.col("c._hi_rank")))
    matched = cum.alias("c").join(F.broadcast(ranks.alias("t")), cond, "inner").select(
        *[F.col(f"t.{g}").alias(g) for g in group_cols], F.col("t.p").alias("p"), "t._side", "c._v"
    )
    sides = matched.groupBy(*group_cols, "p").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_v1"),
    )
    result = sides.join(targets.select(*group_cols, "p", "_pos", "_r0"), [*group_cols, "p"], "inner")
    frac = F.col("_pos") - F.col("_r0")
    return result.select(
        *group_cols,
        "p",
        F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("value"),
    )


def exact_median_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row DataFrame ``(median_<c> ...)`` of interpolated medians over the whole table."""
    return medians_row([(df, c) for c in cols])


def medians_row(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One-row DataFrame ``(median_<c> ...)`` for columns of possibly different tables.

    All columns go through one quantile pipeline: their present values are
    stacked into one ``(column_name, value)`` table, so the distinct-value
    counting, bucketing and rank matching run once for all of them.
    """
    long_df = None
    for df, c in sources:
        part = df.select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        long_df = part if long_df is None else long_df.unionByName(part)
    med = exact_quantiles(long_df, ["column_name"], "value", [0.5])
    return med.groupBy().agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"median_{c}") for _, c in sources]
    )


def fill_median(
    df: DataFrame, cols: Sequence[str], over: DataFrame | None = None, medians: DataFrame | Mapping | None = None
) -> DataFrame:
    """Fill NULLs in ``cols`` with the interpolated median of their present values.

    The medians are taken over ``over`` (default ``df`` itself), or come
    precomputed as a one-row ``medians`` table (or a mapping) with ``median_<c>`` entries;
    that row is read once and the fill is a map-side projection with constants.
    """
    if isinstance(medians, Mapping):
        values = medians
    else:
        med = medians if medians is not None else exact_median_row(over if over is not None else df, cols)
        # One row of len(cols) numbers: read once and applied as constants.
        values = med.select(*[f"median_{c}" for c in cols]).first().asDict()
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in cols:
            # A median of whole numbers can fall between them: keep it as double.
            target = types[c] if types[c] in ("double", "float") else "double"
            fill = F.lit(values[f"median_{c}"]).cast("double")
            out.append(F.coalesce(F.col(c).cast("double"), fill).cast(target).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
