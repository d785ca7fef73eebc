"""Boosted-tree internals computed from a fitted model's node table.

A fitted MLlib tree ensemble is saved to the shared checkpoint folder and its
node table (``treeID``, ``nodeData``) read back: a few entries per tree, so
its size is bounded by the model, not the data. From it this module derives
split counts and gains per feature, staged margins (the model cut to its
first ``t`` trees) and SHAP attributions.

Attribution is path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): for
each row and tree the exact Shapley values of the tree output, where a
feature subset's value is the expected output with the other features
following the training cover at each split. A leaf counts with the product of
one factor per feature on its path, so its Shapley values are integrals of a
polynomial, which a few sample points give exactly. Whole Arrow batches are
explained at once for many leaves together; the leaves travel once per
executor as a broadcast variable.

A boosted classifier's margin is ``sum_t w_t * tree_t(x)`` and its
probability ``1 / (1 + exp(-2 * margin))``, so log-odds are ``2 * margin``;
contributions are reported on the log-odds scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def kernels() -> dict:
    """Row-level tree functions used inside tasks.

    They are built inside this factory so that they travel to the Python
    workers by value together with the closures that use them: a worker
    needs NumPy, not this package. A tree is a tuple of arrays
    ``(left, right, feature, threshold, value, cover)``; ``left`` is -1 at a
    leaf and a row goes left when ``x[feature] <= threshold``.
    """

    def predict(tree, x):
        left, right, feature, threshold, value, _ = tree
        node = np.zeros(len(x), dtype=np.int64)
        active = left[node] >= 0
        while active.any():
            idx = np.nonzero(active)[0]
            n = node[idx]
            go_left = x[idx, feature[n]] <= threshold[n]
            node[idx] = np.where(go_left, left[n], right[n])
            active = left[node] >= 0
        return value[node]

    def expected(tree):
        left, _, _, _, value, cover = tree
        leaves = left < 0
        return float(np.sum(value[leaves] * cover[leaves]) / cover[0])

    def staged(trees, weights, scale, x):
        parts = np.stack([w * predict(t, x) for w, t in zip(weights, trees)], axis=1)
        return scale * np.cumsum(parts, axis=1)

    def margin(trees, weights, x):
        total = np.zeros(len(x))
        for w, t in zip(weights, trees):
            total += w * predict(t, x)
        return total

    def shap_rows(leaf_groups, x):
        phi = np.zeros(x.shape)
        for feature, low, high, zero, value in leaf_groups:
            depth = feature.shape[1]
            # Gauss-Legendre points on 0..1 integrate polynomials of degree depth - 1 exactly.
            points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
            step = max(1, 2_000_000 // (len(x) * depth))
            for k in range(0, len(feature), step):
                part = slice(k, k + step)
                own = x[:, feature[part]]
                one = ((own > low[part]) & (own <= high[part])).astype(float)
                inside = np.zeros(one.shape)
                for point, weight in zip((points + 1) / 2, weights / 2):
                    factor = one * point + zero[part] * (1 - point)
                    inside += weight * factor.prod(axis=2, keepdims=True) / factor
                given = ((one - zero[part]) * inside * value[part][:, None]).reshape(len(x), -1)
                order = np.argsort(feature[part].ravel(), kind="stable")
                used, first = np.unique(feature[part].ravel()[order], return_index=True)
                phi[:, used] += np.add.reduceat(given[:, order], first, axis=1)
        return phi

    def auc(score, label):
        order = np.argsort(score, kind="stable")
        _, first, count = np.unique(score[order], return_index=True, return_counts=True)
        rank = np.repeat(first + (count + 1) / 2, count)
        positive = label[order] == 1
        n_pos, n_neg = int(positive.sum()), int((~positive).sum())
        if not n_pos or not n_neg:
            return None
        return float((rank[positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))

    return {
        "predict": predict,
        "expected": expected,
        "staged": staged,
        "margin": margin,
        "shap_rows": shap_rows,
        "auc": auc,
    }


K = kernels()


@dataclass
class Tree:
    left: np.ndarray  # child index or -1 for a leaf
    right: np.ndarray
    feature: np.ndarray  # split feature, -1 for leaves
    threshold: np.ndarray  # go left when x <= threshold
    value: np.ndarray  # node prediction
    cover: np.ndarray  # weighted training count reaching the node
    gain: np.ndarray

    def arrays(self) -> tuple:
        return (self.left, self.right, self.feature, self.threshold, self.value, self.cover)

    def expected(self) -> float:
        return K["expected"](self.arrays())

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Leaf value for each row of ``x`` (rows x features)."""
        return K["predict"](self.arrays(), x)


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    scale: float = 2.0  # log-odds per unit of margin

    def plain(self) -> tuple:
        """``(trees as array tuples, weights, scale)``: what tasks receive."""
        return ([t.arrays() for t in self.trees], np.asarray(self.weights, dtype=float), float(self.scale))

    def base(self) -> float:
        return self.scale * float(sum(w * t.expected() for w, t in zip(self.weights, self.trees)))

    def staged(self, x: np.ndarray) -> np.ndarray:
        """Log-odds after each tree: rows x trees, cumulative."""
        return K["staged"](*self.plain(), x)


def model_ensemble(model, spark: SparkSession) -> Ensemble:
    """The trees of a fitted model."""
    return model.ensemble


def split_importance(ens: Ensemble, features: Sequence[str]) -> pd.DataFrame:
    """Per feature: number of internal nodes splitting on it and their total
    gain weighted by the training cover of the node (loss reduction)."""
    splits = np.zeros(len(features), dtype=np.int64)
    gain = np.zeros(len(features))
    for t in ens.trees:
        internal = t.left >= 0
        np.add.at(splits, t.feature[internal], 1)
        np.add.at(gain, t.feature[internal], t.gain[internal] * t.cover[internal])
    return pd.DataFrame({"feature": list(features), "splits": splits, "gain": gain})


def leaf_groups(ens: Ensemble) -> list[tuple]:
    """All leaves by the number of different features on their path: (feature, low, high, zero, value) arrays.

    A row reaches a leaf if ``low < x <= high`` for every feature on its path. ``zero`` is the
    share of the training cover that the feature's splits send the leaf's way; ``value`` is
    what the leaf adds to the log-odds.
    """
    found: dict[int, list[tuple]] = {}
    for weight, tree in zip(ens.weights, ens.trees):
        waiting = [(0, {})]
        while waiting:
            node, path = waiting.pop()
            if tree.left[node] < 0:
                if path:
                    found.setdefault(len(path), []).append((list(path), *zip(*path.values()), ens.scale * weight * tree.value[node]))
                continue
            feature, threshold = int(tree.feature[node]), tree.threshold[node]
            low, high, zero = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((tree.left[node], (low, min(high, threshold))), (tree.right[node], (max(low, threshold), high))):
                waiting.append((child, path | {feature: (*bounds, zero * tree.cover[child] / tree.cover[node])}))
    return [tuple(np.array(column) for column in zip(*leaves)) for leaves in found.values()]


def ensemble_shap(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Rows x features contributions to the log-odds."""
    return K["shap_rows"](leaf_groups(ens), x)


def shap_frame(
    df: DataFrame, ens: Ensemble, key: str, features: Sequence[str], vector_col: str | None = None
) -> DataFrame:
    """``(key, feature, contribution, base)`` for every row of ``df`` and feature.

    ``df`` holds the model's input columns (already filled as the model saw
    them); the ensemble is broadcast and each Arrow batch is explained in the
    Python worker.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(leaf_groups(ens))
    shap_rows = kernels()["shap_rows"]
    feats = list(features)
    base = ens.base()
    key_type = dict(df.dtypes)[key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            phi = shap_rows(bc.value, pdf[feats].to_numpy(dtype=float))
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), len(feats)),
                    "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                    "contribution": phi.reshape(-1),
                    "base": base,
                }
            )

    return df.select(key, *feats).mapInPandas(
        run, f"{key} {key_type}, feature string, contribution double, base double"
    )


def strongest_contributions(df: DataFrame, ens: Ensemble, key: str, features: Sequence[str], columns: Sequence[str], k: int = 5) -> DataFrame:
    """``(key, rank, feature, contribution, base, rest, score)``: the ``k`` columns that move each row's log-odds most.

    ``columns`` names the column that each model feature comes from; features of one column
    count together. Ties go by name. ``rest`` sums the other columns' contributions and
    ``score`` is the model's probability.
    """
    bc = df.sparkSession.sparkContext.broadcast(leaf_groups(ens))
    shap_rows = kernels()["shap_rows"]
    feats, names, base = list(features), sorted(set(columns)), ens.base()
    k = min(k, len(names))
    source = np.array([names.index(c) for c in columns])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            phi = shap_rows(bc.value, pdf[feats].to_numpy(dtype=float))
            by_column = np.zeros((len(phi), len(names)))
            for feature, column in enumerate(source):
                by_column[:, column] += phi[:, feature]
            top = np.argsort(-np.abs(by_column), axis=1, kind="stable")[:, :k]
            given = np.take_along_axis(by_column, top, axis=1)
            total = by_column.sum(axis=1)
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), k),
                    "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), len(pdf)),
                    "feature": np.array(names, dtype=object)[top].ravel(),
                    "contribution": given.ravel(),
                    "base": base,
                    "rest": np.repeat(total - given.sum(axis=1), k),
                    "score": np.repeat(1 / (1 + np.exp(-(base + total))), k),
                }
            )

    return df.select(key, *feats).mapInPandas(
        run, f"{key} {dict(df.dtypes)[key]}, rank int, feature string, contribution double, base double, rest double, score double"
    )


def holdout_curve(model, rows: DataFrame, vector: str, label: str) -> list[float | None]:
    """AUC on ``rows`` of the model cut to its first 1, 2, ... trees; None without both classes.

    Each tree count's scores are ranked in one task, so ``rows`` must be a holdout of bounded size.
    """
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(model_ensemble(model, spark).plain())
    staged, auc = kernels()["staged"], kernels()["auc"]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                scores = staged(*bc.value, np.stack(pdf["x"].to_numpy()))
                trees = np.tile(np.arange(1, scores.shape[1] + 1, dtype=np.int32), len(pdf))
                yield pd.DataFrame({"trees": trees, "score": scores.ravel(), "label": np.repeat(pdf["label"].to_numpy(), scores.shape[1])})

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"trees": pdf["trees"].iloc[:1], "auc": [auc(pdf["score"].to_numpy(), pdf["label"].to_numpy())]}).astype({"auc": float})

    long = rows.select(vector_to_array(vector).alias("x"), F.col(label).alias("label")).mapInPandas(scored, "trees int, score double, label double")
    found = {r["trees"]: r["auc"] for r in long.groupBy("trees").applyInPandas(one, "trees int, auc double").collect()}
    return [None if found.get(t) is None or math.isnan(found[t]) else found[t] for t in range(1, model.getNumTrees + 1)]


def staged_log_odds(df: DataFrame, ens: Ensemble, key: str, features: Sequence[str], label: str) -> DataFrame:
    """``(key, label, trees, log_odds)``: the model cut to its first ``trees`` trees."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(ens.plain())
    staged_fn = kernels()["staged"]
    feats = list(features)
    types = dict(df.dtypes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, weights, scale = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            staged = staged_fn(trees, weights, scale, pdf[feats].to_numpy(dtype=float))
            t = staged.shape[1]
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), t),
                    label: np.repeat(pdf[label].to_numpy(), t),
                    "trees": np.tile(np.arange(1, t + 1, dtype=np.int32), len(pdf)),
                    "log_odds": staged.reshape(-1),
                }
            )

    return df.select(key, label, *feats).mapInPandas(
        run, f"{key} {types[key]}, {label} {types[label]}, trees int, log_odds double"
    )
