"""Saved models score new applicants alike as a table and as a stream, and their scores can be explained."""

import os
import subprocess
import sys
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import models as mdl
from riskframe.operators import trees as tr
from riskframe.plans import modelling, scoring
from riskframe.session import materialize
from riskframe.sources.tables import read_tables


@pytest.fixture(scope="module")
def scored(spark, request):
    from conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    tables = read_tables(spark, folder)
    run = tempfile.mkdtemp(prefix="riskframe-scoring-test-")
    scoring.fit_bundle(tables, mdl.PRESETS["shallow"].sized(trees=10)).save(spark, f"{run}/bundle")
    bundle = scoring.ScoringBundle.load(spark, f"{run}/bundle")
    return tables, bundle, materialize(bundle.history(tables)), run


def test_restarted_stream_gives_the_batch_scores(spark, scored):
    tables, bundle, history, run = scored
    # Made up for the test: a label that training never saw, and an applicant without history.
    new = tables["application_test"].withColumn("CODE_GENDER", F.when(F.col("SK_ID_CURR") % 3 == 0, "unseen").otherwise(F.col("CODE_GENDER")))
    new = materialize(new.unionByName(new.limit(1).withColumn("SK_ID_CURR", F.lit(-5).cast("long"))))
    batch = {r[0]: r[1] for r in bundle.score(new, history).collect()}
    assert len(batch) == new.count() and all(0 <= s <= 1 for s in batch.values())

    source = f"{run}/arrivals"
    for part, rows in enumerate(new.randomSplit([0.4, 0.6], 3)):
        rows.repartition(2).write.mode("append").parquet(source)
        found = scoring.score_stream(spark, source, history, bundle, f"{run}/stream", max_files=1).collect()
        assert len(found) == len({r[0] for r in found}) == spark.read.parquet(source).count()
    assert {r[0]: r[1] for r in found} == pytest.approx(batch, abs=1e-12)


def test_other_applicants_change_no_score(spark, scored):
    tables, bundle, history, _ = scored
    everyone = {r[0]: r[1] for r in bundle.score(tables["application_test"], history).collect()}
    few = bundle.score(tables["application_test"].limit(3), history).collect()
    assert len(few) == 3 and all(everyone[r[0]] == r[1] for r in few)


def test_explanations_add_up_to_the_score(spark, scored):
    tables, bundle, history, _ = scored
    inputs = bundle.inputs
    rows = scoring.feat.applicant_rows(tables["application_test"], bundle.medians).join(history, "SK_ID_CURR", "left")
    columns = [modelling._original_name(f) for f in inputs.features]
    found = tr.strongest_contributions(inputs.prepare(rows, "SK_ID_CURR"), tr.model_ensemble(bundle.model, spark), "SK_ID_CURR", inputs.features, columns).toPandas()
    scores = bundle.score(tables["application_test"], history).toPandas().set_index("SK_ID_CURR")["score"]
    assert found["base"].nunique() == 1 and set(found["SK_ID_CURR"]) == set(scores.index)
    for key, own in found.sort_values("rank").groupby("SK_ID_CURR"):
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and own["feature"].is_unique
        assert (np.diff(own["contribution"].abs()) <= 0).all()
        score = own["score"].iloc[0]
        assert score == pytest.approx(scores[key], abs=1e-9)
        assert own["base"].iloc[0] + own["rest"].iloc[0] + own["contribution"].sum() == pytest.approx(np.log(score / (1 - score)), abs=1e-6)


@pytest.mark.parametrize("curve, patience, expected", [([0.5, 0.7, 0.6, 0.7, 0.6], 3, (2, True)), ([0.5, 0.6, 0.7], 5, (3, False)), ([None, 0.5], 5, (2, False)), ([0.9, 0.1, 0.1, 0.95], 2, (1, True))])
def test_patience_on_known_curves(curve, patience, expected):
    assert mdl.best_count(curve, patience) == expected


def test_fit_keeps_the_best_number_of_trees(spark):
    rows = spark.range(4000).select("id", *[(F.abs(F.xxhash64("id", F.lit(k))) % 1000 / 1000.0).alias(f"x{k}") for k in range(4)])
    rows = rows.withColumn(mdl.LABEL_COL, (F.col("x0") * F.col("x1") + F.col("x2") / 3 + F.abs(F.xxhash64("id", F.lit(9))) % 1000 / 1500.0 > 0.9).cast("double"))
    rows, features = materialize(rows), [f"x{k}" for k in range(4)]
    preset = mdl.Preset("t", dict(maxIter=40, maxDepth=3, stepSize=0.3), patience=8)
    dealt = mdl.fit_rows(rows, features, None, 1)
    model = mdl.fit_gbt(rows, features, preset, seed=1, keep_holdout=True)
    curve = tr.holdout_curve(model, dealt.dealt(True), mdl.VECTOR_COL, mdl.LABEL_COL)
    assert 1 < model.getNumTrees < 40
    assert max(curve) == curve[-1] and curve.index(max(curve)) == len(curve) - 1


def test_checkpoint_folder_without_setting():
    code = "from riskframe.session import local_session, materialize; s = local_session(2); print(materialize(s.range(3)).count(), materialize(s.range(4)).count())"
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="riskframe-no-settings-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.split()[-2:] == ["3", "4"], done.stderr[-2000:]
