"""Model-based imputation: fill gaps in a column with a forest regression.

For each target column a random forest is fitted on the rows where the
column is known (a seeded 90% of them) and judged by R^2 on the other 10%;
only the missing cells are then filled with its predictions, and a flag
marks them. The other targets, the key and the label are never predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import finite_or_null, is_numeric
from riskframe.operators.encode import one_hot_wide
from riskframe.operators.metrics import r2_score
from riskframe.operators.models import MISSING, VECTOR_COL, assemble, in_parallel
from riskframe.operators.split import holdout_split


def impute_with_model(
    df: DataFrame,
    targets: Sequence[str],
    key: str,
    exclude: Sequence[str] = (),
    holdout: float = 0.1,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    flags: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(filled, report)``.

    ``filled`` has the key, each target after filling and one flag per
    target (1 where the value was NULL or NaN), named by ``flags`` or
    ``imputed_<target>``. ``report`` has one row per
    target: ``(column_name, n_holdout, r2)``.
    """
    skip = {key, *exclude, *targets}
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in df.columns if c not in skip and isinstance(types[c], T.StringType)]
    numeric = [c for c in df.columns if c not in skip and is_numeric(types[c])]
    coded, indicators = one_hot_wide(df, df, text)
    predictors = numeric + indicators
    prepared = coded.select(
        key,
        *[finite_or_null(F.col(t).cast("double")).alias(t) for t in targets],
        *[F.coalesce(finite_or_null(F.col(f"`{c}`").cast("double")), F.lit(MISSING)).alias(c) for c in numeric],
        *[F.col(f"`{c}`").cast("double").alias(c) for c in indicators],
    )
    data = assemble(prepared, predictors).select(key, *targets, VECTOR_COL)

    def one(target: str):
        known = data.where(F.col(target).isNotNull())
        split = holdout_split(known, key, None, holdout, seed)
        # Every partition shuffles sums for every node of the forest, so there are no more of them than tasks that run at once.
        fit_rows = split.where(F.col("is_holdout") == 0).coalesce(df.sparkSession.sparkContext.defaultParallelism)
        hold_rows = split.where(F.col("is_holdout") == 1)
        rf = RandomForestRegressor(
            featuresCol=VECTOR_COL,
            labelCol=target,
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="all",
            seed=seed,
        ).fit(fit_rows)
        scored = rf.transform(hold_rows).select(F.col("prediction"), F.col(target))
        r2 = r2_score(scored, "prediction", target).select(
            F.lit(target).alias("column_name"), F.col("n").alias("n_holdout"), "r2"
        )
        missing = data.where(F.col(target).isNull())
        filled = rf.transform(missing).select(key, F.col("prediction").alias(f"_pred_{target}"))
        return filled, r2

    results = in_parallel([lambda t=t: one(t) for t in targets], len(targets))
    out = prepared.select(key, *targets)
    report = None
    names = {t: (flags or {}).get(t, f"imputed_{t}") for t in targets}
    for target, (preds, r2) in zip(targets, results):
        out = out.join(preds, key, "left").select(
            *[c for c in out.columns if c != target],
            F.coalesce(F.col(target), F.col(f"_pred_{target}")).alias(target),
            F.when(F.col(target).isNull(), 1).otherwise(0).alias(names[target]),
        )
        report = r2 if report is None else report.unionByName(r2)
    ordered = [key, *targets, *[names[t] for t in targets]]
    return out.select(*ordered), report
