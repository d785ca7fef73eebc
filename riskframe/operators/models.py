"""Boosted-tree learners: presets, fitting, scoring and cross validation.

Three presets stand in for the three boosting libraries the workflow tunes:
``deep`` (deep trees, column sampling), ``shallow`` (depth 3, positives
up-weighted by the class ratio) and ``medium`` (depth 5, balanced class
weights). Their number of trees is found with patience: one fit keeps some
rows out and scores them after every tree; the final fit has as many trees as
scored best and sees every row.

Input preparation needs no fitting on the rows it is applied to: text
columns are coded by a vocabulary learned on the training rows, and missing
numbers are replaced by a value below every real one, so a tree sends them
down the low side of each split -- the boosters' default direction. The
models of all folds, presets and feature sets of a job grow side by side
(:mod:`riskframe.operators.boosting`).
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import finite_or_null, is_numeric
from riskframe.operators import trees as tr
from riskframe.operators.boosting import Fit, bin_cuts, binned_blocks, grow
from riskframe.operators.metrics import fold_summary, roc_auc

MISSING = -1.0e30
LABEL_COL = "_label"
VECTOR_COL = "_features"


# Share of the rows that an inner holdout gets, and the most rows: enough to tell tree counts apart.
HOLDOUT_SHARE, HOLDOUT_ROWS = 0.1, 100_000


@dataclass
class Preset:
    """Settings of a boosted-tree learner.

    With ``patience``, ``maxIter`` is the most trees: the number is the one with the best
    AUC on an inner holdout, where so many further trees have brought no gain.
    """

    name: str
    params: dict
    class_weight: str | None = None  # None, 'ratio' or 'balanced'
    patience: int | None = None

    def sized(self, trees: int | None = None, **overrides) -> Preset:
        p = copy.deepcopy(self)
        if trees is not None:
            p.params["maxIter"] = trees
        p.params.update(overrides)
        return p


# At this learning rate ten further trees move the scores as far as a hundred at a tenth of it.
PATIENCE = 10

PRESETS: dict[str, Preset] = {
    "deep": Preset(
        "deep",
        dict(maxIter=100, stepSize=0.1, maxDepth=7, minInstancesPerNode=20, subsamplingRate=0.848, featureSubsetStrategy="0.444"),
        patience=PATIENCE,
    ),
    "shallow": Preset(
        "shallow",
        dict(maxIter=100, stepSize=0.1, maxDepth=3, subsamplingRate=0.879, featureSubsetStrategy="0.911"),
        class_weight="ratio",
        patience=PATIENCE,
    ),
    "medium": Preset("medium", dict(maxIter=100, stepSize=0.1, maxDepth=5, maxBins=72), class_weight="balanced", patience=PATIENCE),
}


@dataclass
class ModelInput:
    """How rows become model features: numeric columns and coded text columns."""

    numeric: list[str]
    text: list[str] = field(default_factory=list)
    indexer: object | None = None

    @property
    def features(self) -> list[str]:
        return self.numeric + [f"{c}__code" for c in self.text]

    def prepare(self, df: DataFrame, key: str, label: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """Key, ``keep`` columns, label (as double, if given) and filled feature columns."""
        out = df
        if self.text:
            out = self.indexer.transform(out)
        cols = [F.col(key), *[F.col(c) for c in keep]]
        if label is not None:
            cols.append(F.col(label).cast("double").alias(LABEL_COL))
        cols += [F.coalesce(finite_or_null(F.col(f"`{c}`").cast("double")), F.lit(MISSING)).alias(c) for c in self.numeric]
        # Codes are used as ordered numbers: drop the indexer's nominal metadata so
        # trees split them like any other column.
        cols += [F.col(f"{c}__code").cast("double").alias(f"{c}__code", metadata={}) for c in self.text]
        return out.select(*cols)


def model_input(train: DataFrame, features: Sequence[str]) -> ModelInput:
    """Split ``features`` into numeric and text; fit the text vocabulary on ``train``."""
    types = dict((f.name, f.dataType) for f in train.schema.fields)
    numeric = [c for c in features if is_numeric(types[c])]
    text = [c for c in features if isinstance(types[c], T.StringType)]
    indexer = None
    if text:
        indexer = StringIndexer(
            inputCols=text,
            outputCols=[f"{c}__code" for c in text],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ).fit(train.select(*text))
    return ModelInput(numeric=numeric, text=text, indexer=indexer)


def assemble(prepared: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COL).transform(prepared)


def _class_weights(counts: dict[float, int], mode: str | None) -> tuple[float, float]:
    """The weights of rows labelled 0 and 1: 'ratio' gives positives the ratio of negatives to them, 'balanced' each class the same total."""
    negative, positive = counts.get(0.0, 0), counts.get(1.0, 0)
    if mode == "ratio":
        return 1.0, negative / (positive or 1) or 1.0
    if mode == "balanced":
        return tuple((negative + positive) / (2.0 * n) if n else 1.0 for n in (negative, positive))
    return 1.0, 1.0


@dataclass
class FitRows:
    """Rows ready for a learner, with the classes' sizes and what decides on the inner holdout."""

    rows: DataFrame
    features: list[str]
    class_weight: str | None
    classes: list  # per fold and label: rows, lowest and highest place

    def _counted(self, left_out: int) -> dict[float, list]:
        found: dict[float, list] = {}
        for r in self.classes:
            if r["_fold"] != left_out:
                found.setdefault(r[LABEL_COL], []).append(r)
        return found

    def size(self, left_out: int = -1) -> int:
        return sum(r["n"] for own in self._counted(left_out).values() for r in own)

    def weights(self, left_out: int = -1) -> tuple[float, float]:
        return _class_weights({label: sum(r["n"] for r in own) for label, own in self._counted(left_out).items()}, self.class_weight)

    def holdout(self, left_out: int = -1) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
        """The share of a million that is held out, and the places that always and never are: one row of every class that has two."""
        share = min(HOLDOUT_SHARE, HOLDOUT_ROWS / max(1, self.size(left_out)))
        own = self._counted(left_out).values()
        return int(1_000_000 * share), tuple(min(r["low"] for r in x) for x in own), tuple(max(r["high"] for r in x) for x in own)

    def dealt(self, held_out: bool) -> DataFrame:
        """Label and feature vector of the rows inside or outside the inner holdout."""
        share, always, never = self.holdout()
        chosen = ((F.col("_draw") < share) | F.col("_place").isin(*always)) & ~F.col("_place").isin(*never)
        return assemble(self.rows.where(chosen == held_out), self.features).select(LABEL_COL, VECTOR_COL)


def fit_rows(prepared: DataFrame, features: Sequence[str], class_weight: str | None, seed: int, fold_col: str | None = None) -> FitRows:
    """Place the rows by a hash of their values and count the classes. The inner holdout is a hashed share of the rows."""
    placed = prepared.withColumn("_place", F.xxhash64(LABEL_COL, *[F.col(f"`{c}`") for c in features]))
    placed = placed.withColumn("_draw", F.pmod(F.xxhash64("_place", F.lit(seed)), F.lit(1_000_000)))
    placed = placed.withColumn("_fold", F.col(fold_col) if fold_col else F.lit(0))
    classes = placed.groupBy("_fold", LABEL_COL).agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("low"), F.max("_place").alias("high"))
    found = classes.collect()
    if others := {r[LABEL_COL] for r in found} - {0.0, 1.0}:
        raise ValueError(f"labels must be 0 or 1, not {others}")
    return FitRows(placed, list(features), class_weight, found)


def best_count(curve: Sequence[float | None], patience: int) -> tuple[int, bool]:
    """The first tree count with the best AUC, looking until ``patience`` further trees bring no gain; and whether that happened."""
    best = 0
    for t, auc in enumerate(curve):
        if auc is not None and (curve[best] is None or auc > curve[best]):
            best = t
        elif t - best >= patience:
            return best + 1, True
    return best + 1, False


@dataclass
class BoostedTrees:
    """A fitted model; reads the feature vectors that :func:`assemble` makes."""

    ensemble: tr.Ensemble

    @property
    def getNumTrees(self) -> int:
        return len(self.ensemble.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``rawPrediction`` (the margin of each class) and ``probability``."""
        plain, staged = self.ensemble.plain(), tr.kernels()["margin"]

        def margin(x: pd.Series) -> pd.Series:
            return pd.Series(staged(*plain[:2], np.stack(x.to_numpy())) if len(x) else [], dtype=float)

        margin = F.pandas_udf(margin, "double")
        out = df.withColumn("_margin", margin(vector_to_array(VECTOR_COL)))
        chance = 1 / (1 + F.exp(-self.ensemble.scale * F.col("_margin")))
        raw, probability = F.array(-F.col("_margin"), F.col("_margin")), F.array(1 - chance, chance)
        return out.withColumn("rawPrediction", array_to_vector(raw)).withColumn("probability", array_to_vector(probability)).drop("_margin")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees to a new folder, one row each."""
        rows = [(i, float(w), *(x.tolist() for x in vars(t).values())) for i, (w, t) in enumerate(zip(self.ensemble.weights, self.ensemble.trees))]
        schema = "tree int, rate double, left array<long>, right array<long>, feature array<long>, threshold array<double>, value array<double>, cover array<double>, gain array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        rows = sorted(spark.read.parquet(folder).collect(), key=lambda r: r["tree"])
        trees = [tr.Tree(*(np.array(x) for x in r[2:])) for r in rows]
        return cls(tr.Ensemble(trees, np.array([r["rate"] for r in rows])))


@dataclass
class Wanted:
    """A model to fit: its preset, the fold that it must not see and the features that it may use (all, if None)."""

    preset: Preset
    left_out: int = -1
    features: Sequence[str] | None = None


def fit_together(prepared: DataFrame, features: Sequence[str], wanted: Sequence[Wanted], seed: int = 42, fold_col: str | None = None, keep_holdout: bool = False) -> list[BoostedTrees]:
    """Fit many models on the same prepared rows (with ``_label``); the same rows and seed give the same models.

    All models read the vector of all ``features``. With patience a model is grown twice side by
    side: without the inner holdout, which finds the number of trees, and on every row. With
    ``keep_holdout`` the first is returned, so the holdout stays out of the model too. Models
    that turn out alike are one object.
    """
    rows = fit_rows(prepared, features, None, seed, fold_col)
    bins = sorted({w.preset.params.get("maxBins", 32) for w in wanted})

    def some(most: int) -> dict[int, BoostedTrees]:
        own = [i for i, w in enumerate(wanted) if w.preset.params.get("maxBins", 32) == most]
        fits: list[Fit] = []
        final, judge = {}, {}
        for i in own:
            fit = _fit_of(replace(rows, class_weight=wanted[i].preset.class_weight), wanted[i], seed)
            if wanted[i].preset.patience is not None:
                judge[i] = len(fits)
                fits.append(replace(fit, holdout=rows.holdout(fit.left_out)))
            if i in judge and keep_holdout:
                final[i] = judge[i]
            else:
                final[i] = len(fits)
                fits.append(fit)
        curves: dict[int, list] = {j: [] for j in judge.values()}

        def ended(aucs: dict[int, list]) -> set[int]:
            for j, found in aucs.items():
                curves[j] += found
            return {k for i, j in judge.items() if best_count(curves[j] or [None], wanted[i].preset.patience)[1] for k in (j, final[i])}

        cuts = bin_cuts(rows.rows, features, rows.size(), most)
        grown = grow(binned_blocks(rows.rows, features, cuts, LABEL_COL), fits, cuts, ended)
        models, known = {}, {}
        for i in own:
            count = best_count(curves[judge[i]], wanted[i].preset.patience)[0] if i in judge else None
            own_trees = grown[final[i]]
            if (id(own_trees), count) not in known:
                trees = [t.finished(cuts) for t in own_trees[:count]]
                known[id(own_trees), count] = BoostedTrees(tr.Ensemble(trees, np.array([1.0] + [fits[final[i]].rate] * (len(trees) - 1))))
            models[i] = known[id(own_trees), count]
        return models

    models = {i: m for part in in_parallel([lambda b=b: some(b) for b in bins], len(bins)) for i, m in part.items()}
    return [models[i] for i in range(len(wanted))]


def _fit_of(rows: FitRows, wanted: Wanted, seed: int) -> Fit:
    params = wanted.preset.params
    known = {"maxIter", "stepSize", "maxDepth", "maxBins", "minInstancesPerNode", "subsamplingRate", "featureSubsetStrategy"}
    if set(params) - known:
        raise ValueError(f"unknown settings: {sorted(set(params) - known)}")
    used = rows.features if wanted.features is None else wanted.features
    share = params.get("featureSubsetStrategy", "all")
    return Fit(
        features=tuple(sorted(rows.features.index(f) for f in used)),
        trees=params.get("maxIter", 20),
        rate=params.get("stepSize", 0.1),
        depth=params.get("maxDepth", 5),
        least=params.get("minInstancesPerNode", 1),
        rows=params.get("subsamplingRate", 1.0),
        columns=1.0 if share in ("all", "auto") else float(share),
        weights=rows.weights(wanted.left_out),
        seed=seed,
        left_out=wanted.left_out,
    )


def fit_gbt(prepared: DataFrame, features: Sequence[str], preset: Preset, seed: int = 42, keep_holdout: bool = False) -> BoostedTrees:
    """Fit one model on all prepared rows, see :func:`fit_together`."""
    return fit_together(prepared, features, [Wanted(preset)], seed, keep_holdout=keep_holdout)[0]


def settled(prepared: DataFrame, features: Sequence[str], preset: Preset, seed: int = 42) -> Preset:
    """The preset with its number of trees found once, for jobs that compare many fits under the same settings."""
    trees = fit_gbt(prepared, features, preset, seed, keep_holdout=True).getNumTrees
    return replace(preset.sized(trees=trees), patience=None)


def fit_logistic(prepared: DataFrame, features: Sequence[str], seed: int = 42):
    data = assemble(prepared, features)
    return LogisticRegression(featuresCol=VECTOR_COL, labelCol=LABEL_COL, maxIter=100, regParam=0.0).fit(data)


def predict_proba(model, prepared: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``score``: the positive-class probability."""
    scored = model.transform(assemble(prepared, features))
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias("score"))


def in_parallel(tasks: list[Callable[[], object]], workers: int) -> list:
    if workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fold_scores(
    prepared: DataFrame,
    features: Sequence[str],
    preset: Preset,
    key: str,
    fold_col: str = "fold",
    folds: Sequence[int] | None = None,
    fit: Callable | None = None,
    workers: int = 5,
    extra: DataFrame | None = None,
    fitted: Sequence[BoostedTrees] | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Out-of-fold scores ``(key, fold, _label, score)``: each fold is scored by a
    model fitted on the other folds, or by the one that ``fitted`` has for it. With ``extra``
    rows (prepared the same way), also returns ``(key, fold, score)`` of every fold model on them."""
    if folds is None:
        folds = sorted(r[0] for r in prepared.select(fold_col).distinct().collect())
    if fitted is None and fit is None:
        fitted = fit_together(prepared, features, [Wanted(preset, f) for f in folds], fold_col=fold_col)
    together = dict(zip(folds, fitted or ()))

    def one(f: int):
        model = fit(prepared.where(F.col(fold_col) != f)) if fit else together[f]
        held = predict_proba(model, prepared.where(F.col(fold_col) == f), features, [key, fold_col, LABEL_COL])
        other = None
        if extra is not None:
            other = predict_proba(model, extra, features, [key]).withColumn(fold_col, F.lit(f))
        return held, other

    results = in_parallel([lambda f=f: one(f) for f in folds], min(workers, len(folds)))
    held = results[0][0]
    for h, _ in results[1:]:
        held = held.unionByName(h)
    others = None
    if extra is not None:
        others = results[0][1]
        for _, o in results[1:]:
            others = others.unionByName(o)
    return held, others


def fold_aucs(prepared: DataFrame, features: Sequence[str], wanted: Sequence[Wanted], fold_col: str = "fold", seed: int = 42) -> list[float | None]:
    """The AUC of every wanted model on the fold that it must not see; None without both classes there."""
    models = fit_together(prepared, features, wanted, seed, fold_col)
    # Models that turned out alike score the fold once.
    numbers = {model: i for i, model in enumerate({(id(m), w.left_out): None for m, w in zip(models, wanted)})}
    plain = {(id(m), w.left_out): m.ensemble.plain()[:2] for m, w in zip(models, wanted)}
    known = prepared.sparkSession.sparkContext.broadcast([(fold, number, *plain[model, fold]) for (model, fold), number in numbers.items()])
    margin, feats = tr.kernels()["margin"], list(features)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fold, own in pdf.groupby("fold"):
                x = own[feats].to_numpy(dtype=float)
                for left_out, number, trees, weights in known.value:
                    if left_out == fold:
                        yield pd.DataFrame({"model": number, "label": own["label"], "score": margin(trees, weights, x)})

    rows = prepared.select(F.col(fold_col).alias("fold"), F.col(LABEL_COL).alias("label"), *[F.col(f"`{c}`") for c in feats])
    aucs = {r["model"]: r["auc"] for r in roc_auc(rows.mapInPandas(scored, "model int, label double, score double"), "score", "label", ["model"]).collect()}
    return [aucs.get(numbers[id(m), w.left_out]) for m, w in zip(models, wanted)]


def cross_validate(
    prepared: DataFrame,
    features: Sequence[str],
    preset: Preset,
    key: str,
    fold_col: str = "fold",
    fit: Callable | None = None,
    workers: int = 5,
) -> DataFrame:
    """``(fold, n_rows, auc, running_auc, mean_auc, std_auc)``; no row is scored
    by a model that saw it."""
    held, _ = fold_scores(prepared, features, preset, key, fold_col, fit=fit, workers=workers)
    summary = fold_summary(held, fold_col, "score", LABEL_COL)
    return summary.select(
        "fold",
        (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_rows"),
        "auc",
        "running_auc",
        "mean_auc",
        "std_auc",
    )


def pooled_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return roc_auc(scores, "score", LABEL_COL, list(by))
