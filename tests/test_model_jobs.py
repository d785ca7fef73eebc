"""Laws of the model, selection and stream jobs, run end to end on the smallest tables."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.plans import jobs, modelling, streaming_jobs


@pytest.fixture(scope="module")
def folder():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def keys(folder, table):
    path = os.path.join(folder, f"{table}.parquet")
    return {r[0] for r in duckdb.sql(f"SELECT SK_ID_CURR FROM read_parquet('{path}')").fetchall()}


def test_cross_validate(spark, folder):
    cv = modelling.cross_validate(spark, folder).toPandas().sort_values("fold")
    assert list(cv["fold"]) == [0, 1, 2, 3, 4]
    assert cv["n_rows"].sum() == len(keys(folder, "application_train"))
    assert cv["running_auc"].iloc[-1] == pytest.approx(cv["mean_auc"].iloc[0])
    assert cv["auc"].dropna().between(0, 1).all()


def test_feature_importance(spark, folder):
    imp = modelling.feature_importance(spark, folder).toPandas()
    assert imp["feature"].is_unique and (imp["splits"] >= 0).all() and (imp["gain"] >= 0).all()
    assert sorted(imp["rank"]) == list(range(1, len(imp) + 1))
    assert imp.loc[imp["feature"] == "FLAG_DOCUMENT_2", "splits"].iloc[0] == 0  # constant column


def test_best_iteration(spark, folder):
    curve = modelling.best_iteration(spark, folder).toPandas().sort_values("trees")
    assert curve["is_best"].sum() == 1
    best = curve.loc[curve["is_best"] == 1, "trees"].iloc[0]
    assert (curve["trees"] > best).sum() <= 75
    assert curve["auc"].between(0, 1).all()
    assert curve.loc[curve["is_best"] == 1, "auc"].iloc[0] == curve["auc"].max()


def test_single_model_submission(spark, folder):
    sub = modelling.single_model_submission(spark, folder).toPandas()
    assert set(sub["SK_ID_CURR"]) == keys(folder, "application_test") and sub["SK_ID_CURR"].is_unique
    assert sub["TARGET"].between(0, 1).all()
    again = modelling.single_model_submission(spark, folder).toPandas()
    merged = sub.merge(again, on="SK_ID_CURR")
    assert (merged["TARGET_x"] - merged["TARGET_y"]).abs().max() < 1e-12


def test_out_of_fold_and_stacking(spark, folder):
    scores = modelling.out_of_fold_scores(spark, folder).toPandas()
    train, test = keys(folder, "application_train"), keys(folder, "application_test")
    for model, g in scores.groupby("model"):
        assert g["SK_ID_CURR"].is_unique
        assert set(g.loc[g["fold"].notna(), "SK_ID_CURR"]) == train
        assert set(g.loc[g["fold"].isna(), "SK_ID_CURR"]) == test
        assert g["score"].between(0, 1).all()
    assert set(scores["model"]) == {"deep", "shallow", "medium"}
    stacked = modelling.stacked_submission(spark, folder).toPandas()
    for meta, g in stacked.groupby("meta"):
        assert set(g["SK_ID_CURR"]) == test and g["SK_ID_CURR"].is_unique
        assert g["TARGET"].between(0, 1).all()
    assert set(stacked["meta"]) == {"boosted", "linear"}


def test_ensemble_comparison(spark, folder):
    found = modelling.ensemble_comparison(spark, folder).toPandas().set_index("model")
    assert found["kind"].to_dict() == {m: "base" for m in modelling.BASE_MODELS} | {m: "meta" for m in ("meta_linear", *modelling.META_MODELS)}
    assert set(found["n_rows"]) == {len(keys(folder, "application_train"))}
    assert sorted(found["rank"]) == list(range(1, 8))


def test_hyperparameter_search(spark, folder):
    trials = modelling.hyperparameter_search(spark, folder).toPandas()
    for _, g in trials.groupby("trial"):
        g = g.sort_values("fold")
        params = json.loads(g["params"].iloc[0])
        for p in modelling.SEARCH_SPACE:
            assert p.low <= params[p.name] <= p.high
        ok = g[g["state"] != "failed"]
        want = ok["auc"].astype(float).expanding().mean().tolist()
        assert ok["running_auc"].astype(float).tolist() == pytest.approx(want, nan_ok=True)
    assert set(trials["state"]) <= {"complete", "pruned", "failed"}


def test_ext_source_imputation(spark, folder):
    out = modelling.ext_source_imputation(spark, folder).toPandas().set_index("SK_ID_CURR")
    raw = jobs.feat.union_train_test(
        spark.read.parquet(os.path.join(folder, "application_train.parquet")),
        spark.read.parquet(os.path.join(folder, "application_test.parquet")),
    ).select("SK_ID_CURR", "EXT_SOURCE_1", "EXT_SOURCE_3").toPandas().set_index("SK_ID_CURR")
    for col, flag in (("EXT_SOURCE_1", "imputed_1"), ("EXT_SOURCE_3", "imputed_3")):
        missing = raw[col].isna()
        assert (out.loc[missing.index, flag] == missing.astype(int)).all()
        assert (out.loc[~missing, col] == raw.loc[~missing, col]).all()
        filled = out.loc[missing, col]
        assert filled.notna().all() and filled.between(0, 1).all()


def test_shap_values_and_importance(spark, folder):
    contrib = modelling.shap_values(spark, folder)
    pdf = contrib.toPandas()
    assert pdf["base"].nunique() == 1
    assert pdf.groupby("SK_ID_CURR")["feature"].nunique().nunique() == 1
    imp = modelling.mean_abs_attribution(contrib).toPandas().set_index("feature")
    want = pdf.assign(a=pdf["contribution"].abs()).groupby("feature")["a"].mean()
    assert (imp["mean_abs"] - want.loc[imp.index]).abs().max() < 1e-12


def test_elimination_and_auc_drop(spark, folder):
    curve = modelling.elimination_curve(spark, folder).toPandas().sort_values("n_dropped")
    assert list(curve["n_dropped"]) == list(range(1, 21))
    total = curve["n_features"].iloc[0] + 1
    assert (curve["n_features"] == total - curve["n_dropped"]).all()
    assert curve["dropped"].is_unique
    drop = modelling.auc_drop_importance(spark, folder).toPandas()
    assert len(drop) == 15 and drop["baseline_auc"].nunique() == 1
    assert ((drop["baseline_auc"] - drop["auc_without"]) == drop["auc_drop"]).all()
    assert drop["baseline_auc"].between(0, 1).all()


def test_feature_selection_run(spark, folder):
    out = modelling.feature_selection_run(spark, folder).toPandas()
    chosen = out[out["selected"] == 1]
    assert (chosen["passed_basic"] == 1).all() and (chosen["passed_elbow"] == 1).all()
    assert (chosen["passed_correlation"] == 1).all()
    survivors = int((out["passed_correlation"] == 1).sum())
    assert len(chosen) == max(0, survivors - 12)


def test_streams_equal_batch(spark, folder):
    from compare import assert_same

    got = streaming_jobs.streaming_installment_features(spark, folder)
    assert_same(got, jobs.installment_features(spark, folder).toPandas(), ["SK_ID_CURR"], rel=1e-9)
    got = streaming_jobs.streaming_bureau_balance_features(spark, folder)
    assert_same(got, jobs.bureau_balance_features(spark, folder).toPandas(), ["SK_ID_CURR"], rel=1e-9)


def test_synthesis_and_ingest(spark, folder):
    synth = jobs.synthesize_features(spark, folder)
    n = len(keys(folder, "application_train") | keys(folder, "application_test"))
    assert synth.count() == n and synth.select("SK_ID_CURR").distinct().count() == n
    shapes = {r["table_name"]: r["n_rows"] for r in jobs.ingest_credit_tables(spark, folder).collect()}
    path = os.path.join(folder, "bureau_balance.parquet")
    assert shapes["bureau_balance"] == duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
    assert len(shapes) == 8 and F is not None
