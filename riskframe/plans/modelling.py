"""Modelling jobs over a folder of credit tables: cross validation, importance,
early stopping, submissions, out-of-fold scores, stacking, search,
imputation, attribution and the selection run.

Every job starts from the applicant feature matrix, materialised once in the
shared checkpoint folder; folds come from the hashed stratified split, so
all jobs and reruns see the same folds. The learners are the presets in
:mod:`riskframe.operators.models`, whose number of trees is found with patience.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import __version__
from riskframe.functions.expressions import numeric_columns
from riskframe.operators import models as mdl
from riskframe.operators import selection as sel
from riskframe.operators import split
from riskframe.operators import trees as tr
from riskframe.operators.impute import impute_with_model
from riskframe.operators.metrics import decision_thresholds as thresholds_of
from riskframe.operators.metrics import fold_average, roc_auc
from riskframe.operators.stacking import MetaModel, compare_models, stack_boosted, stack_linear
from riskframe.operators.tuning import Param, tune
from riskframe.plans import features as feat
from riskframe.session import checkpoint_root, materialize
from riskframe.sources import sinks
from riskframe.sources.tables import CREDIT_TABLES, read_table, read_tables, table_stamp

log = logging.getLogger(__name__)

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SEED = 42
FOLDS = 5

IMPORTANCE_TREES = 100
IMPORTANCE_DEPTH = 5
MOST_TREES = 200  # of the curve that the best tree count is chosen from
PATIENCE = 75
BASE_MODELS = ["deep", "medium", "shallow"]
META_MODELS = {"meta_deep": MetaModel(rate=0.008), "meta_medium": MetaModel(), "meta_shallow": MetaModel(sampled=0.9)}


@dataclass
class Frames:
    """The matrix split into prepared training and test rows, with folds."""

    inputs: mdl.ModelInput
    train: DataFrame  # key, fold, _label, features
    test: DataFrame  # key, features

    @property
    def features(self) -> list[str]:
        return self.inputs.features


def matrix_features(matrix: DataFrame) -> list[str]:
    """Every feature column of the matrix (numeric and text): all but key, label and split flag."""
    return [c for c in matrix.columns if c not in (KEY, LABEL, "IS_TRAIN")]


def build_frames(
    spark: SparkSession, folder: str, features: list[str] | None = None, numeric_only: bool = False, matrix: DataFrame | None = None
) -> Frames:
    """Materialise the matrix (unless a saved one is given), attach the stratified folds to its
    training rows and prepare training and test rows for the learners (text coded, gaps filled)."""
    if matrix is None:
        matrix = materialize(feat.feature_matrix(read_tables(spark, folder)))
    train = matrix.where(F.col("IS_TRAIN") == 1)
    folds = split.stratified_folds(train.select(KEY, LABEL), KEY, LABEL, FOLDS, SEED).select(KEY, "fold")
    if features is None:
        features = numeric_columns(matrix, exclude=(KEY, LABEL, "IS_TRAIN")) if numeric_only else matrix_features(matrix)
    inputs = mdl.model_input(train, features)
    prepared = inputs.prepare(train.join(folds, KEY), KEY, LABEL, keep=("fold",))
    test = inputs.prepare(matrix.where(F.col("IS_TRAIN") == 0), KEY)
    return Frames(inputs, materialize(prepared), materialize(test))


def _original_name(feature: str) -> str:
    return feature[: -len("__code")] if feature.endswith("__code") else feature


def _run_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


# -- cross validation and importance -------------------------------------------


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold stratified cross validation of the 'shallow' preset."""
    fr = build_frames(spark, folder)
    return mdl.cross_validate(fr.train, fr.features, mdl.PRESETS["shallow"], KEY)


def importance_table(fr: Frames, features: list[str], trees: int = IMPORTANCE_TREES) -> DataFrame:
    """``(feature, splits, gain, rank)`` of boosted trees fitted on every training row."""
    preset = mdl.Preset("importance", dict(maxIter=trees, stepSize=0.1, maxDepth=IMPORTANCE_DEPTH))
    model = mdl.fit_gbt(fr.train, features, preset, seed=SEED)
    spark = fr.train.sparkSession
    imp = tr.split_importance(tr.model_ensemble(model, spark), features)
    imp["feature"] = imp["feature"].map(_original_name)
    table = spark.createDataFrame(imp, "feature string, splits bigint, gain double")
    order = Window.orderBy(F.col("splits").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts and gains of 100 trees (rate 0.1) over the numeric features."""
    fr = build_frames(spark, folder, numeric_only=True)
    return importance_table(fr, fr.features)


def best_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout AUC of the model cut to its first t trees, stopping after 75 rounds without gain."""
    fr = build_frames(spark, folder)
    part = split.holdout_split(fr.train.select(KEY, mdl.LABEL_COL), KEY, mdl.LABEL_COL, 0.2, SEED).select(KEY, "is_holdout")
    data = fr.train.join(part, KEY)
    preset = mdl.Preset("stopping", dict(maxIter=MOST_TREES, stepSize=0.1, maxDepth=3))
    model = mdl.fit_gbt(data.where(F.col("is_holdout") == 0), fr.features, preset, seed=SEED)
    ens = tr.model_ensemble(model, spark)
    staged = tr.staged_log_odds(data.where(F.col("is_holdout") == 1), ens, KEY, fr.features, mdl.LABEL_COL)
    curve = roc_auc(staged, "log_odds", mdl.LABEL_COL, ["trees"]).orderBy("trees").collect()
    return spark.createDataFrame(stopping_curve([(r["trees"], r["auc"]) for r in curve], PATIENCE), "trees int, auc double, is_best int")


def stopping_curve(curve: list[tuple[int, float]], patience: int) -> list[tuple[int, float, int]]:
    """Evaluate ``(trees, auc)`` in order until ``patience`` rounds bring no gain;
    mark the first tree count reaching the best AUC."""
    best_auc, best_t, rows = None, None, []
    for t, auc in curve:
        rows.append((t, auc))
        if best_auc is None or (auc is not None and auc > best_auc):
            best_auc, best_t = auc, t
        elif t - best_t >= patience:
            break
    return [(t, a, 1 if t == best_t else 0) for t, a in rows]


# -- submissions, out-of-fold scores, stacking ---------------------------------


def single_model_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 'shallow' preset on every labelled applicant and score the test applicants."""
    fr = build_frames(spark, folder)
    model = mdl.fit_gbt(fr.train, fr.features, mdl.PRESETS["shallow"], seed=SEED)
    scores = materialize(mdl.predict_proba(model, fr.test, fr.features, [KEY]).select(KEY, F.col("score").alias(LABEL)))
    sinks.write_scores(scores, f"{_run_folder(spark, 'submissions')}/submission.csv")
    return scores


def oof_scores(fr: Frames, presets: dict[str, mdl.Preset]) -> DataFrame:
    """``(model, key, TARGET, fold, score)`` for train (out of fold) and test (fold mean)."""
    out = None
    folds = list(range(FOLDS))
    models = mdl.fit_together(fr.train, fr.features, [mdl.Wanted(p, f) for p in presets.values() for f in folds], fold_col="fold")
    parts = [models[i : i + FOLDS] for i in range(0, len(models), FOLDS)]
    scored = [mdl.fold_scores(fr.train, fr.features, p, KEY, folds=folds, extra=fr.test, fitted=own) for p, own in zip(presets.values(), parts)]
    for name, (held, test_parts) in zip(presets, scored):
        train_rows = held.select(
            F.lit(name).alias("model"), KEY, F.col(mdl.LABEL_COL).cast("int").alias(LABEL), "fold", "score"
        )
        test_rows = fold_average(test_parts, KEY, "score").select(
            F.lit(name).alias("model"), KEY, F.lit(None).cast("int").alias(LABEL), F.lit(None).cast("int").alias("fold"), "score"
        )
        part = train_rows.unionByName(test_rows)
        out = part if out is None else out.unionByName(part)
    return materialize(out)


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold and fold-averaged test scores for the three presets; writes
    score files per model and reports pooled out-of-fold AUC."""
    fr = build_frames(spark, folder)
    presets = {name: mdl.PRESETS[name] for name in ("deep", "shallow", "medium")}
    scores = oof_scores(fr, presets)
    run = _run_folder(spark, "scores")
    for name in presets:
        rows = scores.where(F.col("model") == name)
        sinks.write_scores(rows.where(F.col("fold").isNotNull()).select(KEY, LABEL, F.col("score").alias(f"OOF_{name.upper()}")), f"{run}/oof_{name}.csv")
        sinks.write_scores(rows.where(F.col("fold").isNull()).select(KEY, F.col("score").alias(f"PRED_{name.upper()}")), f"{run}/test_{name}.csv")
    report = roc_auc(scores.where(F.col("fold").isNotNull()), "score", LABEL, ["model"])
    report.write.parquet(f"{run}/pooled_auc.parquet")
    for r in report.collect():
        log.info("pooled out-of-fold AUC %s: %.5f", r["model"], r["auc"])
    return scores


def decision_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, rates and F1 at every cut-off of the three presets' out-of-fold scores."""
    scores = out_of_fold_scores(spark, folder).where(F.col("fold").isNotNull())
    return thresholds_of(scores, "model", "score", LABEL)


def meta_rows(scores: DataFrame) -> DataFrame:
    """Each applicant's base scores side by side, joined on the key, with label and fold (NULL for test applicants)."""
    wide = scores.groupBy(KEY, LABEL, "fold").pivot("model", BASE_MODELS).agg(F.first("score"))
    return materialize(wide.select(KEY, "fold", F.col(LABEL).cast("double").alias(mdl.LABEL_COL), *BASE_MODELS))


def write_submissions(stacked: DataFrame, run: str) -> None:
    """One score file per meta-model with every test applicant."""
    for name in sorted(r[0] for r in stacked.select("model").distinct().collect()):
        rows = stacked.where((F.col("model") == name) & F.col("fold").isNull())
        sinks.write_scores(rows.select(KEY, F.col("score").alias(LABEL)), f"{run}/submission_{name}.csv")


def stacked_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted (500 depth-3 trees) and linear meta-models over the three base
    models' out-of-fold scores; one submission file per meta-model."""
    fr = build_frames(spark, folder)
    rows = meta_rows(oof_scores(fr, {name: mdl.PRESETS[name] for name in BASE_MODELS}))
    stacked = materialize(stack_boosted(rows, BASE_MODELS, {"boosted": MetaModel()}, KEY, seed=SEED).unionByName(stack_linear(rows, BASE_MODELS, "linear", KEY)))
    run = _run_folder(spark, "stacking")
    compare_models(stacked).write.parquet(f"{run}/cv.parquet")
    write_submissions(stacked, run)
    return stacked.where(F.col("fold").isNull()).select(F.col("model").alias("meta"), KEY, F.col("score").alias(LABEL))


def ensemble_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the three base models and four stacked ensembles by their AUC on the same folds;
    one submission file per ensemble."""
    scores = out_of_fold_scores(spark, folder)
    rows = meta_rows(scores)
    stacked = materialize(stack_boosted(rows, BASE_MODELS, META_MODELS, KEY, seed=SEED).unionByName(stack_linear(rows, BASE_MODELS, "meta_linear", KEY)))
    write_submissions(stacked, _run_folder(spark, "ensembles"))
    base = scores.select("model", F.lit("base").alias("kind"), "fold", F.col(LABEL).alias(mdl.LABEL_COL), "score")
    meta = stacked.select("model", F.lit("meta").alias("kind"), "fold", mdl.LABEL_COL, "score")
    ranked = compare_models(base.unionByName(meta), ["model", "kind"])
    return ranked.select("model", "kind", "n_rows", "mean_auc", "std_auc", "rank")


# -- search ------------------------------------------------------------------------

SEARCH_SPACE = (
    Param("maxDepth", "int", 3, 5),
    Param("stepSize", "log", 0.01, 0.3),
    Param("subsamplingRate", "uniform", 0.8, 1.0),
)
SEARCH_TRIALS = 8


def hyperparameter_search(spark: SparkSession, folder: str, preset: str = "shallow", trials: int = SEARCH_TRIALS) -> DataFrame:
    """Guided search around a preset with fold-level abandonment.

    Trials are recorded under a folder named after the inputs, their sizes and their
    times of change, so a rerun after a stop resumes from the recorded trials and changed
    tables start a new search. The best settings are written beside the trials.
    """
    fr = build_frames(spark, folder)
    inputs = [table_stamp(spark, folder, name) for name in CREDIT_TABLES]
    tag = hashlib.md5(f"{inputs}|{mdl.PRESETS[preset]}|{SEED}|{SEARCH_SPACE}|{__version__}".encode()).hexdigest()[:16]
    store = f"{checkpoint_root(spark)}/search/{tag}"
    table, best = tune(fr.train, fr.features, mdl.PRESETS[preset], SEARCH_SPACE, trials, KEY, store=store, seed=SEED)
    spark.createDataFrame([(json.dumps(best),)], "settings string").coalesce(1).write.text(f"{store}-best/{uuid.uuid4().hex}")
    return table


# -- imputation ------------------------------------------------------------------


def ext_source_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fill EXT_SOURCE_1 and EXT_SOURCE_3 with forest regressions; report holdout R2."""
    app = feat.union_train_test(read_table(spark, folder, "application_train"), read_table(spark, folder, "application_test"))
    filled, report = impute_with_model(
        app.drop("IS_TRAIN"),
        ["EXT_SOURCE_1", "EXT_SOURCE_3"],
        KEY,
        exclude=(LABEL,),
        holdout=0.1,
        seed=SEED,
        flags={"EXT_SOURCE_1": "imputed_1", "EXT_SOURCE_3": "imputed_3"},
    )
    run = _run_folder(spark, "imputation")
    report.write.parquet(f"{run}/holdout_r2.parquet")
    for r in report.collect():
        log.info("holdout R2 of %s: %s (n=%s)", r["column_name"], r["r2"], r["n_holdout"])
    return filled


# -- attribution and selection -----------------------------------------------------


def _holdout_model(fr: Frames, preset: mdl.Preset = mdl.PRESETS["shallow"]):
    part = split.holdout_split(fr.train.select(KEY, mdl.LABEL_COL), KEY, mdl.LABEL_COL, 0.2, SEED).select(KEY, "is_holdout")
    data = fr.train.join(part, KEY)
    model = mdl.fit_gbt(data.where(F.col("is_holdout") == 0), fr.features, preset, seed=SEED)
    return model, data.where(F.col("is_holdout") == 1)


def shap_table(fr: Frames, preset: mdl.Preset = mdl.PRESETS["shallow"]) -> DataFrame:
    """TreeSHAP contributions on the 20% holdout of a model fitted on the other 80%."""
    spark = fr.train.sparkSession
    model, holdout = _holdout_model(fr, preset)
    ens = tr.model_ensemble(model, spark)
    contrib = tr.shap_frame(holdout, ens, KEY, fr.features)
    names = F.create_map(*[x for f in fr.features for x in (F.lit(f), F.lit(_original_name(f)))])
    return contrib.select(KEY, names[F.col("feature")].alias("feature"), "contribution", "base")


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per holdout applicant and feature: TreeSHAP contribution to the log-odds."""
    return shap_table(build_frames(spark, folder))


def explain_applicant_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five columns that moved each test applicant's default score most, by the model of :func:`single_model_submission`."""
    fr = build_frames(spark, folder)
    model = mdl.fit_gbt(fr.train, fr.features, mdl.PRESETS["shallow"], seed=SEED)
    return tr.strongest_contributions(fr.test, tr.model_ensemble(model, spark), KEY, fr.features, [_original_name(f) for f in fr.features])


def mean_abs_attribution(contrib: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by name)."""
    imp = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(order).cast("int"))


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute attribution per feature over the holdout applicants."""
    return mean_abs_attribution(materialize(shap_table(build_frames(spark, folder))))


def _cv_many(fr: Frames, feature_sets: list[list[str]], preset: mdl.Preset) -> list[tuple[float, float]]:
    """Mean and population std of fold AUCs for each feature set; all models grow side by side."""
    folds = list(range(FOLDS))
    aucs = mdl.fold_aucs(fr.train, fr.features, [mdl.Wanted(preset, f, feats) for feats in feature_sets for f in folds], seed=SEED)
    out = []
    for i in range(len(feature_sets)):
        # Folds without both classes have no AUC and are left out of the mean.
        vals = [v for v in aucs[i * len(folds) : (i + 1) * len(folds)] if v is not None]
        if not vals:
            out.append((None, None))
            continue
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        out.append((mean, std))
    return out


def elimination_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC after dropping the 1..20 weakest features by one SHAP ranking."""
    fr = build_frames(spark, folder)
    ranking = mean_abs_attribution(materialize(shap_table(fr)))
    by_name = {_original_name(f): f for f in fr.features}
    weakest = [by_name[r["feature"]] for r in ranking.orderBy(F.col("rank").desc()).select("feature").collect()]
    sets, dropped = [], []
    for n in range(1, 21):
        gone = set(weakest[:n])
        sets.append([f for f in fr.features if f not in gone])
        dropped.append(_original_name(weakest[n - 1]))
    results = _cv_many(fr, sets, mdl.settled(fr.train, fr.features, mdl.PRESETS["shallow"], SEED))
    rows = [(n, len(fr.features) - n, dropped[n - 1], m, s) for n, (m, s) in zip(range(1, 21), results)]
    return spark.createDataFrame(rows, "n_dropped int, n_features int, dropped string, mean_auc double, std_auc double")


def auc_drop_importance(spark: SparkSession, folder: str) -> DataFrame:
    """AUC lost when each of the fifteen exported features is left out alone."""
    matrix = materialize(feat.feature_matrix(read_tables(spark, folder)))
    train = matrix.where(F.col("IS_TRAIN") == 1)
    ranked = sel.top_correlated(train, numeric_columns(train, exclude=(KEY, LABEL, "IS_TRAIN")), LABEL, 15)
    chosen = [r["feature"] for r in ranked.orderBy("rank").select("feature").collect()]
    fr = build_frames(spark, folder, chosen, matrix=matrix)
    sets = [fr.features] + [[f for f in fr.features if f != g] for g in fr.features]
    results = _cv_many(fr, sets, mdl.settled(fr.train, fr.features, mdl.PRESETS["shallow"], SEED))
    base = results[0][0]
    rows = [
        (_original_name(g), base, m, None if base is None or m is None else base - m)
        for g, (m, _) in zip(fr.features, results[1:])
    ]
    return spark.createDataFrame(rows, "feature string, baseline_auc double, auc_without double, auc_drop double")


def feature_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole selection chain on the training matrix, ending in a written short list.

    Steps: missing and near-constant filters; split-count importance of a
    boosted model; importance elbow; correlation filter (less important of
    every pair above 0.9 goes); SHAP ranking on a holdout; the twelve weakest
    dropped. Returns one row per numeric feature with each step's verdict.
    """
    matrix = materialize(feat.feature_matrix(read_tables(spark, folder)))
    train = matrix.where(F.col("IS_TRAIN") == 1)
    numeric = numeric_columns(train, exclude=(KEY, LABEL, "IS_TRAIN"))
    basic = sel.basic_filters(train, numeric)
    survivors = sel.kept_features(basic, numeric)

    fr = build_frames(spark, folder, survivors, matrix=matrix)
    importance = importance_table(fr, fr.features)
    imp = importance.select("feature", F.col("splits").cast("double").alias("importance"))
    elbow = sel.select_by_elbow(imp)
    after_elbow = sel.kept_features(elbow, survivors)
    pairs = sel.correlated_pairs(train, after_elbow)
    corr = sel.filter_correlated(imp.where(F.col("feature").isin(after_elbow)), pairs, after_elbow, 0.9)
    after_corr = sel.kept_features(corr, after_elbow)

    fr2 = build_frames(spark, folder, after_corr, matrix=matrix)
    attributions = mean_abs_attribution(materialize(shap_table(fr2)))
    weakest = sel.drop_weakest(attributions.select("feature", F.col("mean_abs").alias("importance")), 12)
    final = sel.kept_features(weakest, after_corr)

    out_dir = _run_folder(spark, "selection")
    sinks.write_selected(matrix, final, out_dir, key=KEY, label=LABEL)
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(final)], "position int, feature string").coalesce(1).write.csv(
        f"{out_dir}/features.csv", header=True
    )
    verdicts = (
        basic.select("feature", "missing_ratio", "variance", F.col("kept").alias("passed_basic"))
        .join(importance.select("feature", "splits"), "feature", "left")
        .join(elbow.select("feature", F.col("kept").alias("passed_elbow")), "feature", "left")
        .join(corr.select("feature", F.col("kept").alias("passed_correlation")), "feature", "left")
        .join(attributions.select("feature", F.col("mean_abs").alias("mean_abs_shap")), "feature", "left")
        .withColumn("selected", F.col("feature").isin(final).cast("int"))
    )
    return verdicts
