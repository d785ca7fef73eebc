"""Trees that grow for many fits together: right splits, shared work, models that stay the same when saved."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import boosting
from riskframe.operators import models as mdl
from riskframe.session import materialize

FEATURES = [f"x{k}" for k in range(4)]


@pytest.fixture(scope="module")
def rows(spark):
    """Made up for the test: the label follows x0 and x1; x3 never changes."""
    rows = spark.range(2000).select("id", (F.col("id") % 5).cast("int").alias("fold"), *[(F.abs(F.xxhash64("id", F.lit(k))) % 20 / 20.0).alias(f"x{k}") for k in range(3)])
    noise = F.abs(F.xxhash64("id", F.lit(9))) % 100 / 200.0
    return materialize(rows.withColumn("x3", F.lit(1.0)).withColumn(mdl.LABEL_COL, (F.col("x0") + F.col("x1") / 2 + noise > 1.1).cast("double")))


def test_first_split_is_the_best_of_all(rows):
    tree = mdl.fit_gbt(rows, FEATURES, mdl.Preset("t", dict(maxIter=1, maxDepth=1))).ensemble.trees[0]
    pdf = rows.toPandas()
    y = 2 * pdf[mdl.LABEL_COL].to_numpy() - 1
    best = max((y[left := (pdf[f] <= c).to_numpy()].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum(), f, c) for f in FEATURES[:3] for c in np.arange(19) / 20)
    left = (pdf[best[1]] <= best[2]).to_numpy()
    assert FEATURES[tree.feature[0]] == best[1] and best[2] < tree.threshold[0] < best[2] + 0.05
    assert tree.value[1:].tolist() == pytest.approx([y[left].mean(), y[~left].mean()]) and tree.cover.tolist() == [2000, left.sum(), (~left).sum()]


def test_more_fits_need_no_more_jobs(spark, rows):
    preset = mdl.Preset("t", dict(maxIter=5, maxDepth=3, stepSize=0.3))

    def jobs(folds):
        spark.sparkContext.setJobGroup(f"folds-{folds}", "")
        mdl.fold_scores(rows, FEATURES, preset, "id", folds=range(folds))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"folds-{folds}"))

    assert jobs(5) <= jobs(1) + 2


def test_fits_without_an_unused_feature_are_shared(rows):
    preset = mdl.Preset("t", dict(maxIter=6, maxDepth=3, stepSize=0.3))
    full, same, other = mdl.fit_together(rows, FEATURES, [mdl.Wanted(preset, features=f) for f in (FEATURES, FEATURES[:3], FEATURES[1:])])
    assert same is full and other is not full
    assert all(0 not in t.feature for t in other.ensemble.trees)
    alone = mdl.fit_together(rows, FEATURES, [mdl.Wanted(preset, features=FEATURES[1:])])[0]
    assert [t.value.tolist() for t in alone.ensemble.trees] == [t.value.tolist() for t in other.ensemble.trees]


def test_saved_model_scores_alike(spark, rows):
    model = mdl.fit_gbt(rows, FEATURES, mdl.Preset("t", dict(maxIter=3, maxDepth=2)))
    folder = tempfile.mkdtemp(prefix="riskframe-model-test-") + "/model"
    model.save(spark, folder)
    before, after = (mdl.predict_proba(m, rows, FEATURES, ["id"]).orderBy("id").toPandas() for m in (model, mdl.BoostedTrees.load(spark, folder)))
    assert before.equals(after) and before["score"].between(0, 1).all()


def test_rows_without_a_label_are_refused(rows):
    with pytest.raises(ValueError, match="labels must be 0 or 1"):
        mdl.fit_gbt(rows.withColumn(mdl.LABEL_COL, F.when(F.col("id") > 5, F.col(mdl.LABEL_COL))), FEATURES, mdl.Preset("t", dict(maxIter=1)))


def test_only_the_smaller_of_two_nodes_is_summed(spark):
    """Rows are made up for the test. Without the rows of the larger node the splits stay the same, as its sums follow from the parent's."""

    def block(seed):
        x = np.random.default_rng(seed)
        bins = np.stack([x.integers(0, 10, 500), x.integers(0, 5, 500)]).astype(np.uint8)
        label = np.where(bins[0] + bins[1] + x.integers(0, 4, 500) > 11, 1.0, -1.0)
        return {"bins": bins, "label": label, "fold": np.zeros(500, int), "place": x.integers(0, 2**62, 500), "draw": np.zeros(500, int), "margin": np.zeros((0, 0))}

    cuts, fits, line = [np.arange(9) + 0.5, np.arange(4) + 0.5], [boosting.Fit((0, 1), depth=2, least=5, weights=(1.0, 3.5))], boosting.Line([0])
    rows = boosting.aimed(spark.sparkContext.parallelize([block(1), block(2)], 2), [line], fits, cuts)
    found, sums = boosting.best_splits(rows, None, [line], fits, cuts)
    line.split(found)
    feature, cut, left_is_larger = line.tree.feature[0], line.tree.cut[0], line.tree.weight[1] > line.tree.weight[2]
    smaller = rows.map(lambda b: b | {"value": np.where((b["bins"][feature] <= cut) == left_is_larger, 0.0, b["value"])})
    expected, _ = boosting.best_splits(rows, None, [line], fits, cuts)
    assert len(line.tree.open) == 2 and (expected[0][:, 0] > 0).any()
    assert np.array_equal(boosting.best_splits(smaller, sums, [line], fits, cuts)[0][0], expected[0])


def test_partitions_do_not_change_the_trees(rows):
    preset = mdl.Preset("t", dict(maxIter=6, maxDepth=4, stepSize=0.3, minInstancesPerNode=9, subsamplingRate=0.8, featureSubsetStrategy="0.7"), class_weight="ratio")
    one, more = (mdl.fit_gbt(rows.repartition(n, "id"), FEATURES, preset).ensemble.trees for n in (1, 5))
    assert [[x.tolist() for x in vars(t).values()] for t in one] == [[x.tolist() for x in vars(t).values()] for t in more]
