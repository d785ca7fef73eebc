"""TreeSHAP against brute-force Shapley values, and against a fitted model's margin."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators import models as mdl
from riskframe.operators import trees as tr


def tiny_tree():
    # node: 0 split f0<=0.5 -> 1,2 ; 1 split f1<=0.3 -> 3,4 ; 2 split f0<=0.8 -> 5,6 ; 5 split f2<=0 -> 7,8
    left = np.array([1, 3, 5, -1, -1, 7, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, 8, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, 2, -1, -1, -1])
    threshold = np.array([0.5, 0.3, 0.8, 0, 0, 0.0, 0, 0, 0])
    value = np.array([0.0, 0.0, 0.0, 1.0, -2.0, 0.0, 3.0, 0.5, -1.5])
    cover = np.array([100.0, 60.0, 40.0, 25.0, 35.0, 30.0, 10.0, 12.0, 18.0])
    return tr.Tree(left, right, feature, threshold, value, cover, np.zeros(9))


def cond_expectation(tree, x, subset, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    l, r = tree.left[node], tree.right[node]
    if f in subset:
        return cond_expectation(tree, x, subset, l if x[f] <= tree.threshold[node] else r)
    return (tree.cover[l] * cond_expectation(tree, x, subset, l) + tree.cover[r] * cond_expectation(tree, x, subset, r)) / tree.cover[node]


def brute_shap(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (cond_expectation(tree, x, set(s) | {i}) - cond_expectation(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("x", [[0.2, 0.1, -1.0], [0.2, 0.9, 1.0], [0.7, 0.0, -0.5], [0.9, 0.5, 2.0], [0.6, 0.3, 0.0]])
def test_tree_shap_matches_brute_force(x):
    tree = tiny_tree()
    ens = tr.Ensemble([tree], np.array([1.0]), scale=1.0)
    got = tr.ensemble_shap(ens, np.array([x]))[0]
    want = brute_shap(tree, np.array(x), 3)
    assert got == pytest.approx(want, abs=1e-12)
    assert got.sum() + ens.base() == pytest.approx(tree.predict(np.array([x]))[0])


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    n = 400
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = (x1 + 0.5 * x2 + rng.normal(scale=0.7, size=n) > 0.8).astype(int)
    pdf = pd.DataFrame({"SK_ID_CURR": np.arange(n), "x1": x1, "x2": x2, "x3": x3, "TARGET": y})
    return spark.createDataFrame(pdf)


def test_shap_sums_to_model_log_odds(spark, planted):
    inputs = mdl.model_input(planted, ["x1", "x2", "x3"])
    prepared = inputs.prepare(planted, "SK_ID_CURR", "TARGET")
    preset = mdl.Preset("t", dict(maxIter=8, maxDepth=3, stepSize=0.2))
    model = mdl.fit_gbt(prepared, inputs.features, preset)
    ens = tr.model_ensemble(model, spark)
    contrib = tr.shap_frame(prepared, ens, "SK_ID_CURR", inputs.features)
    total = contrib.groupBy("SK_ID_CURR").agg((F.sum("contribution") + F.first("base")).alias("s"))
    margin = model.transform(mdl.assemble(prepared, inputs.features)).select(
        "SK_ID_CURR", (2 * vector_to_array("rawPrediction").getItem(1)).alias("m")
    )
    diff = total.join(margin, "SK_ID_CURR").select(F.max(F.abs(F.col("s") - F.col("m")))).first()[0]
    assert diff < 1e-6
    staged = tr.staged_log_odds(prepared, ens, "SK_ID_CURR", inputs.features, mdl.LABEL_COL).where(F.col("trees") == 8)
    diff2 = staged.join(margin, "SK_ID_CURR").select(F.max(F.abs(F.col("log_odds") - F.col("m")))).first()[0]
    assert diff2 < 1e-9


def test_unused_feature_gets_zero(spark, planted):
    inputs = mdl.model_input(planted, ["x1", "x2", "x3"])
    prepared = inputs.prepare(planted, "SK_ID_CURR", "TARGET").withColumn("x3", F.lit(0.0))
    model = mdl.fit_gbt(prepared, inputs.features, mdl.Preset("t", dict(maxIter=4, maxDepth=2)))
    ens = tr.model_ensemble(model, spark)
    imp = tr.split_importance(ens, inputs.features).set_index("feature")
    assert imp.loc["x3", "splits"] == 0
    assert imp["splits"].sum() == sum(int((t.left >= 0).sum()) for t in ens.trees)
    contrib = tr.shap_frame(prepared.limit(20), ens, "SK_ID_CURR", inputs.features)
    assert contrib.where(F.col("feature") == "x3").agg(F.max(F.abs("contribution"))).first()[0] == 0.0


def test_cross_validation_laws(spark, planted):
    from riskframe.operators import split

    folds = split.stratified_folds(planted, "SK_ID_CURR", "TARGET", 5, 42)
    inputs = mdl.model_input(planted, ["x1", "x2", "x3"])
    prepared = inputs.prepare(folds, "SK_ID_CURR", "TARGET", keep=("fold",))
    preset = mdl.Preset("t", dict(maxIter=5, maxDepth=3, stepSize=0.3))
    cv = mdl.cross_validate(prepared, inputs.features, preset, "SK_ID_CURR").toPandas()
    assert cv["n_rows"].sum() == 400 and cv["mean_auc"].iloc[0] > 0.55
    held, _ = mdl.fold_scores(prepared, inputs.features, preset, "SK_ID_CURR")
    assert held.count() == 400 and held.select("SK_ID_CURR").distinct().count() == 400
    shuffled = prepared.withColumn(mdl.LABEL_COL, F.when(F.rand(1) < 0.3, 1.0).otherwise(0.0))
    cv0 = mdl.cross_validate(shuffled, inputs.features, preset, "SK_ID_CURR").toPandas()
    assert abs(cv0["mean_auc"].iloc[0] - 0.5) < 0.12
