"""Column profiles: shapes, gaps, zeros, distinct counts, moments, quantiles,
class-wise distributions and correlations.

Per-column statistics are computed in one wide aggregate per table (each
statistic is a partial aggregate merged across tasks) and then unpivoted
into a long ``(column_name, ...)`` table, which is as wide as the schema and
never as long as the data. Statistics that need the values themselves --
distinct counts, exact quantiles, densities -- reduce the rows to
``(value, count)`` pairs first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import (
    is_floating,
    is_numeric,
    nan_to_null,
    type_family,
)
from riskframe.operators.correlation import correlation_with, pair_correlations
from riskframe.operators.ordered import exact_quantiles


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _present(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return c.isNotNull() & ~F.isnan(c) if is_floating(field.dataType) else c.isNotNull()


def _is_zero(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if is_numeric(field.dataType):
        return F.coalesce(c == 0, F.lit(False))
    if isinstance(field.dataType, T.BooleanType):
        return F.coalesce(~c, F.lit(False))
    return F.lit(False)


def schema_table(df: DataFrame) -> DataFrame:
    """``(column_name, position, spark_type, family)``: one row per column."""
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), type_family(f.dataType)) for i, f in enumerate(df.schema.fields)
    ]
    return _spark(df).createDataFrame(
        rows, "column_name string, position int, spark_type string, family string"
    )


def column_counts(df: DataFrame, zeros: bool = True, means: bool = False) -> DataFrame:
    """Per column: position, type, n_rows, n_present (neither NULL nor NaN),
    n_zero and the mean of present numeric values, from one pass over ``df``.

    Each row is unpivoted into one ``(column, present, zero, value)`` entry per
    column inside its task, and the entries are aggregated per column.
    """
    fields = df.schema.fields
    structs = []
    for i, f in enumerate(fields):
        numeric = is_numeric(f.dataType)
        value = nan_to_null(F.col(f"`{f.name}`").cast("double")) if numeric else F.lit(None).cast("double")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                _present(f).alias("present"),
                _is_zero(f).alias("zero"),
                value.alias("value"),
            )
        )
    long = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("present"), F.lit(1))).alias("n_present"),
        F.count(F.when(F.col("zero"), F.lit(1))).alias("n_zero"),
        F.avg("value").alias("mean"),
    )
    info = schema_table(df)
    cols = ["column_name", "position", "spark_type", "family", "n_rows", "n_present"]
    cols += ["n_zero"] if zeros else []
    cols += ["mean"] if means else []
    # One row per column on both sides; an empty table has no statistics and counts 0.
    return info.join(stats, "column_name", "left").select(*cols).fillna(0, [c for c in cols if c.startswith("n_")]).orderBy("position")


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and columns per type family for each table."""
    out = None
    for name, df in tables.items():
        fams = [type_family(f.dataType) for f in df.schema.fields]
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name.lower()).alias("table_name"),
            "n_rows",
            F.lit(len(fams)).alias("n_columns"),
            F.lit(fams.count("integer")).alias("n_integer"),
            F.lit(fams.count("floating")).alias("n_floating"),
            F.lit(fams.count("string")).alias("n_string"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def column_info(df: DataFrame) -> DataFrame:
    return column_counts(df, zeros=False).select("column_name", "position", "spark_type", "n_present", "n_rows")


def _ranked(long_df: DataFrame, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Rank rows by ``value`` descending, then name; the table is schema-sized."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last(), F.col("column_name"))
    return long_df.withColumn("rank", F.row_number().over(w))


def missing_ratio(df: DataFrame) -> DataFrame:
    """Share of NULL or NaN per column, highest first; zero shares included."""
    counts = column_counts(df, zeros=False)
    ratio = counts.select(
        "column_name", ((F.col("n_rows") - F.col("n_present")) / F.col("n_rows")).alias("missing_ratio")
    )
    return _ranked(ratio, "missing_ratio").select("column_name", "missing_ratio", "rank")


def zero_ratio(df: DataFrame) -> DataFrame:
    """Share of all rows equal to numeric 0 per column; text is never zero."""
    counts = column_counts(df, zeros=True)
    ratio = counts.select("column_name", (F.col("n_zero") / F.col("n_rows")).alias("zero_ratio"))
    return _ranked(ratio, "zero_ratio").select("column_name", "zero_ratio", "rank")


def profile_tables(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Shape, type families, and the ``k`` columns with most gaps and most zeros per table.

    One wide aggregate per table feeds a single long table of per-column
    counts; one window over it (partitioned by table and section) ranks the
    columns.
    """
    spark = _spark(next(iter(tables.values())))
    longs = None
    family_rows = []
    for name, df in tables.items():
        tname = name.lower()
        fams = [type_family(f.dataType) for f in df.schema.fields]
        family_rows += [(tname, "shape", fam, 0, float(fams.count(fam))) for fam in ("integer", "floating", "string")]
        counts = column_counts(df, zeros=True).select(
            F.lit(tname).alias("table_name"), "column_name", "n_rows", "n_present", "n_zero"
        )
        longs = counts if longs is None else longs.unionByName(counts)
    schema = "table_name string, section string, item string, rank int, value double"
    shapes = longs.groupBy("table_name").agg(F.first("n_rows").alias("n_rows")).select(
        "table_name",
        F.lit("shape").alias("section"),
        F.col("table_name").alias("item"),
        F.lit(0).alias("rank"),
        F.col("n_rows").cast("double").alias("value"),
    )
    shares = longs.select(
        "table_name",
        F.explode(
            F.array(
                F.struct(
                    F.lit("missing").alias("section"),
                    F.col("column_name").alias("item"),
                    ((F.col("n_rows") - F.col("n_present")) / F.col("n_rows")).alias("value"),
                ),
                F.struct(
                    F.lit("zero").alias("section"),
                    F.col("column_name").alias("item"),
                    (F.col("n_zero") / F.col("n_rows")).alias("value"),
                ),
            )
        ).alias("s"),
    ).select("table_name", "s.*").where(F.col("value") > 0)
    order = Window.partitionBy("table_name", "section").orderBy(F.col("value").desc(), F.col("item"))
    ranked = shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    top = ranked.select("table_name", "section", "item", F.col("rank").cast("int"), "value")
    return shapes.unionByName(top).unionByName(spark.createDataFrame(family_rows, schema))


def describe_numeric(df: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    Moments and quantiles both come from the unpivoted ``(column, value)``
    rows of present values; columns with no present value still get a row.
    """
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    long = long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", probs)
    pivoted = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in zip(probs, ("q25", "q50", "q75"))]
    )
    names = schema_table(df.select(*[f"`{c}`" for c in cols])).select("column_name")
    return (
        names.join(moments, "column_name", "left")
        .join(pivoted, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean",
            F.when(F.col("n") >= 2, F.col("std")).alias("std"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(keep..., column_name, value)`` rows of present doubles."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("value"))
        for c in cols
    ]
    return (
        df.select(*keep, F.explode(F.array(*structs)).alias("kv"))
        .select(*keep, "kv.column_name", "kv.value")
        .where(F.col("value").isNotNull())
    )


def quantiles_long(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``cols`` (optionally per ``by`` group)."""
    return exact_quantiles(long_values(df, cols, by), [*by, "column_name"], "value", probs)


def approx_quantiles(df: DataFrame, probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Quantile sketches per numeric column: rank error at most ``n / accuracy``."""
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.agg(
        *[
            F.percentile_approx(nan_to_null(F.col(f"`{c}`").cast("double")), p_arr, accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)
        ]
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("vals")) for i, c in enumerate(cols)]
    exploded = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.column_name", "s.vals")
    return exploded.select(
        "column_name", F.posexplode(F.arrays_zip(p_arr.alias("p"), F.col("vals").alias("v"))).alias("i", "z")
    ).select("column_name", F.col("z.p").alias("p"), F.col("z.v").alias("value"))


def _typed_long(df: DataFrame, family: str) -> DataFrame | None:
    fields = [f for f in df.schema.fields if type_family(f.dataType) == family]
    if not fields:
        return None
    target = {"integer": "bigint", "floating": "double", "string": "string"}[family]
    structs = []
    for f in fields:
        v = F.col(f"`{f.name}`").cast(target)
        if family == "floating":
            v = nan_to_null(v)
        structs.append(F.struct(F.lit(f.name).alias("column_name"), v.alias("value")))
    return df.select(F.explode(F.array(*structs)).alias("kv")).select("kv.column_name", "kv.value").where(
        F.col("value").isNotNull()
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct present values per column, by an unpivot and two-level grouping."""
    counts = None
    for family in ("integer", "floating", "string"):
        long = _typed_long(df, family)
        if long is None:
            continue
        c = long.distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n_distinct")
        )
        counts = c if counts is None else counts.unionByName(c)
    info = schema_table(df).select(
        "column_name",
        F.when(F.col("family").isin("integer", "floating"), F.lit("numeric")).otherwise(F.lit("text")).alias("kind"),
    )
    return info.join(counts, "column_name", "left").select(
        "column_name", "kind", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def approx_cardinality(df: DataFrame, precision: int = 14, exact_up_to: int = 100) -> DataFrame:
    """Distinct counts of every column from one sketch per column.

    Columns whose estimate lies near or below ``exact_up_to`` are counted exactly in a
    second pass; their values are few, so they fit into one set per column.
    """
    fields = df.schema.fields

    def value(f):
        column = nan_to_null(F.col(f"`{f.name}`")) if is_floating(f.dataType) else F.col(f"`{f.name}`")
        return column.cast("string")

    estimates = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value(f), precision)).alias(f"d{i}") for i, f in enumerate(fields)]).first()
    counts = {f.name: estimates[i] or 0 for i, f in enumerate(fields)}
    few = [f for f in fields if counts[f.name] <= 1.5 * exact_up_to]
    if few:
        exact = df.agg(*[F.size(F.collect_set(value(f))).alias(f"d{i}") for i, f in enumerate(few)]).first()
        counts |= {f.name: exact[i] for i, f in enumerate(few)}
    return df.sparkSession.createDataFrame(list(counts.items()), "column_name string, n_distinct_approx bigint")


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(label, "n_rows", (F.col("n_rows") / total).alias("share"))


def rank_key(c: str | Column, digits: int = 12) -> Column:
    """Sort key for computed floats: equal values that differ only by rounding
    noise in the last bits tie, so the name decides between them."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits)


def clamp_unit(r: Column) -> Column:
    """Keep a correlation inside [-1, 1] against rounding; NULL stays NULL."""
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def pearson_with(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``(feature, n, corr)``: Pearson r of each column with ``label`` over rows
    where both are present; NULL when either is constant there or n < 2."""
    return correlation_with(df, cols, label)


def target_correlation(df: DataFrame, label: str = "TARGET", exclude: Sequence[str] = ("SK_ID_CURR",)) -> DataFrame:
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in {label, *exclude}]
    corr = pearson_with(df, cols, label).select("feature", "corr", F.abs("corr").alias("abs_corr"))
    w = Window.orderBy(rank_key("abs_corr").desc_nulls_last(), F.col("feature"))
    return corr.withColumn("rank", F.row_number().over(w))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Absolute Pearson r for every unordered pair (names ascending), over rows
    where both are present, in one scan of ``df``."""
    pc = pair_correlations(df, sorted(cols))
    return pc.select("feature_a", "feature_b", "n_both", F.abs("corr").alias("abs_corr"))


def class_histogram(df: DataFrame, col: str, label: str = "TARGET") -> DataFrame:
    """Shared-bin histogram per class, each normalised to a density.

    Bin width is the smaller of the Sturges and Freedman-Diaconis widths over
    all present values; bins are closed on the left, the last also on the right.
    """
    vals = df.select(label, nan_to_null(F.col(col).cast("double")).alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(vals.select(F.lit(1).alias("_g"), "v"), ["_g"], "v", [0.25, 0.75]).groupBy().agg(
        (F.max(F.when(F.col("p") == 0.75, F.col("value"))) - F.max(F.when(F.col("p") == 0.25, F.col("value")))).alias(
            "iqr"
        )
    )
    stats = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    iqr = q.first()["iqr"]
    schema = f"{label} {dict(df.dtypes)[label]}, bin int, lo double, hi double, n_rows bigint, density double"
    if not stats["n"]:
        return df.sparkSession.createDataFrame([], schema)
    # Bin layout from four numbers of the whole column, read once.
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    rng = hi - lo
    if rng > 0:
        sturges = rng / (math.log2(n) + 1)
        fd = 2 * iqr * n ** (-1.0 / 3) if iqr is not None else None
        width = fd if (iqr is not None and iqr > 0 and fd < sturges) else sturges
        bins, edge0, step = max(1, math.ceil(rng / width)), lo, rng / max(1, math.ceil(rng / width))
    else:
        # Equal values: one bin of width 1 centred on them.
        bins, edge0, step = 1, lo - 0.5, 1.0
    e0, st = F.lit(edge0), F.lit(step)
    idx0 = F.floor((F.col("v") - e0) / st).cast("int")
    binned = vals.withColumn("b", F.least(F.greatest(idx0, F.lit(0)), F.lit(bins - 1)))
    # Move values that rounding put on the wrong side of an edge.
    lo_b = e0 + F.col("b") * st
    hi_b = e0 + (F.col("b") + 1) * st
    binned = binned.withColumn(
        "b",
        F.when((F.col("v") < lo_b) & (F.col("b") > 0), F.col("b") - 1)
        .when((F.col("v") >= hi_b) & (F.col("b") < bins - 1), F.col("b") + 1)
        .otherwise(F.col("b")),
    )
    counts = binned.groupBy(label, "b").agg(F.count(F.lit(1)).alias("n_rows"))
    class_n = vals.groupBy(label).agg(F.count(F.lit(1)).alias("class_n"))
    grid = class_n.select(label, "class_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("b"))
    out = grid.join(counts, [label, "b"], "left").select(
        label,
        F.col("b").alias("bin"),
        (e0 + F.col("b") * st).alias("lo"),
        (e0 + (F.col("b") + 1) * st).alias("hi"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "class_n",
    )
    return out.select(
        label, "bin", "lo", "hi", "n_rows", (F.col("n_rows") / (F.col("class_n") * (F.col("hi") - F.col("lo")))).alias("density")
    )


def class_density(df: DataFrame, value: Column, label: str = "TARGET", grid: int = 200) -> DataFrame:
    """Gaussian kernel density per class on a ``grid``-point grid.

    Bandwidth is ``s * n^(-1/5)``; the grid spans min - 3h to max + 3h. Rows
    are first reduced to ``(class, value, count)``, and each distinct value
    meets the class's grid points through a broadcast of the grid.
    """
    vals = df.select(label, nan_to_null(value.cast("double")).alias("v")).where(F.col("v").isNotNull())
    stats = vals.groupBy(label).agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    start = F.col("lo") - 3 * F.col("h")
    step = ((F.col("hi") + 3 * F.col("h")) - start) / (grid - 1)
    points = stats.select(
        label, "n", "h", start.alias("x0"), step.alias("dx"), F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")
    ).withColumn("x", F.col("x0") + F.col("point") * F.col("dx"))
    distinct = vals.groupBy(label, "v").agg(F.count(F.lit(1)).alias("c"))
    # grid x classes rows: bounded by the grid size.
    joined = distinct.join(F.broadcast(points.select(label, "point", "x", "h", "n")), label, "inner")
    z = (F.col("x") - F.col("v")) / F.col("h")
    pdf = F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    return (
        joined.groupBy(label, "point", "x")
        .agg((F.sum(F.col("c") * pdf) / F.first("n")).alias("density"))
        .select(label, F.col("point").cast("int").alias("point"), "x", "density")
    )


def class_box_stats(df: DataFrame, col: str, label: str = "TARGET") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per class."""
    vals = df.select(label, nan_to_null(F.col(col).cast("double")).alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(vals, [label], "v", [0.25, 0.5, 0.75]).groupBy(label).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per class.
    joined = vals.join(F.broadcast(q), label, "inner")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = joined.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("whisker_high"),
    )
    outliers = joined.join(F.broadcast(w.select(label, "whisker_low", "whisker_high")), label).groupBy(label).agg(
        F.count(F.when((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")), F.lit(1))).alias(
            "n_outliers"
        )
    )
    return (
        w.join(q, label)
        .join(outliers, label)
        .select(label, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
    )


def category_levels(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """``(column_name, level, label)`` rows for every non-NULL text value."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in cols]
    return (
        df.select(label, F.explode(F.array(*structs)).alias("kv"))
        .select("kv.column_name", "kv.level", label)
        .where(F.col("level").isNotNull())
    )


def category_target_rate(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    return (
        category_levels(df, cols, label)
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("default_rate"))
    )


def category_separation(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Unweighted mean over levels of |level rate - overall rate| per text column."""
    overall = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    rates = category_target_rate(df, cols, label).withColumn("overall", F.lit(overall).cast("double"))
    scored = (
        rates.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("n_levels"),
            F.avg(F.abs(F.col("default_rate") - F.col("overall"))).alias("score"),
        )
        .where(F.col("n_levels") >= 2)
    )
    w = Window.orderBy(rank_key("score").desc(), F.col("column_name"))
    return scored.withColumn("rank", F.row_number().over(w)).select("column_name", "n_levels", "score", "rank")


def top_k(df: DataFrame, by: str, k: int, ascending: bool = False, tie: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``by``; missing values last."""
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    orders = [order] + ([F.col(tie).asc()] if tie else [])
    top = df.orderBy(*orders).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*orders)))


def preview(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest key, every column unchanged."""
    return df.orderBy(F.col(key).asc()).limit(n)


def train_test_comparison(train: DataFrame, test: DataFrame) -> DataFrame:
    shared = [c for c in train.columns if c in set(test.columns)]
    a = column_counts(train.select(*shared), zeros=False, means=True)
    b = column_counts(test.select(*shared), zeros=False, means=True)

    def sel(d: DataFrame, s: str) -> DataFrame:
        return d.select(
            "column_name",
            "position",
            ((F.col("n_rows") - F.col("n_present")) / F.col("n_rows")).alias(f"missing_{s}"),
            F.col("mean").alias(f"mean_{s}"),
        )

    return (
        sel(a, "train")
        .join(sel(b, "test").drop("position"), "column_name")
        .orderBy("position")
        .select("column_name", "missing_train", "missing_test", "mean_train", "mean_test")
    )

