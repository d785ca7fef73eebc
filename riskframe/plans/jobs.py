"""Jobs over a folder of credit tables: each takes ``(spark, folder)`` and
returns the DataFrame it computes, without collecting it.

These are the entry points a scheduler or notebook calls; they only read the
tables they need and hand them to the DataFrame-level functions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import nan_to_null, numeric_columns, string_columns
from riskframe.operators import coverage as cov
from riskframe.operators import encode as enc
from riskframe.operators import metrics
from riskframe.operators import profile as prof
from riskframe.operators import quarantine
from riskframe.operators import selection as sel
from riskframe.operators import split
from riskframe.operators import synthesis as synth
from riskframe.operators import target_codes
from riskframe.plans import features as feat
from riskframe.session import checkpoint_root, materialize
from riskframe.sources import sinks
from riskframe.sources.exports import current_export
from riskframe.sources.tables import CREDIT_TABLES, hadoop_path, load_tables, read_table, read_tables


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- features ---------------------------------------------------------------


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned applicant tables with the eighteen derived columns, one row per applicant of train and test."""
    return feat.application_features(_t(spark, folder, "application_train"), _t(spark, folder, "application_test"))


def socio_group_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse education, income and family levels and their cross, per applicant."""
    app = feat.union_train_test(_t(spark, folder, "application_train"), _t(spark, folder, "application_test"))
    return feat.socio_group_recode(app)


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen payment-behaviour features per applicant from instalment payments."""
    return feat.installment_features(_t(spark, folder, "installments_payments"))


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Nine debt, activity and duration features per applicant from bureau credits."""
    return feat.bureau_features(_t(spark, folder, "bureau"))


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Eight approval, amount and duration features per applicant from earlier applications."""
    return feat.previous_application_features(_t(spark, folder, "previous_application"))


def bureau_balance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Six delinquency features per applicant from monthly bureau statuses (orphan months left out)."""
    return feat.bureau_balance_features(_t(spark, folder, "bureau_balance"), _t(spark, folder, "bureau"))


def bureau_month_applicant_link(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly bureau status with the applicant of its credit; orphans keep NULL."""
    return feat.bureau_month_applicant_link(_t(spark, folder, "bureau_balance"), _t(spark, folder, "bureau"))


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ten term and delinquency features per applicant from point-of-sale and cash balances."""
    return feat.pos_cash_features(_t(spark, folder, "pos_cash_balance"))


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve utilisation, payment and delinquency features per applicant from card balances."""
    return feat.credit_card_features(_t(spark, folder, "credit_card_balance"))


def applicant_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant with cleaned columns, 18 applicant and 58 history features: the model input."""
    return feat.feature_matrix(read_tables(spark, folder))


# -- profiling ----------------------------------------------------------------

APPLICANT_KEY = "SK_ID_CURR"
LABEL = "TARGET"


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "application_train")


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and columns per type family of each credit table."""
    return prof.table_overview(read_tables(spark, folder))


def profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """First look at every table: shape, type families, five columns with most gaps and most zeros."""
    return prof.profile_tables(read_tables(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Type and number of present values of every labelled-applicant column."""
    return prof.column_info(_train(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric applicant column."""
    return prof.describe_numeric(_train(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quantiles of every numeric instalment column, for tables too large for exact ranks."""
    return prof.approx_quantiles(_t(spark, folder, "installments_payments"))


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct present values per applicant column."""
    return prof.cardinality(_train(spark, folder))


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct counts of every instalment column."""
    return prof.approx_cardinality(_t(spark, folder, "installments_payments"))


def missing_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per column of earlier applications, highest first."""
    return prof.missing_ratio(_t(spark, folder, "previous_application"))


def zero_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows equal to numeric zero per card-balance column, highest first."""
    return prof.zero_ratio(_t(spark, folder, "credit_card_balance"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of repaid and defaulted applicants."""
    return prof.class_balance(_train(spark, folder), LABEL)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric applicant columns ranked by absolute Pearson correlation with default."""
    return prof.target_correlation(_train(spark, folder), LABEL, exclude=(APPLICANT_KEY,)).select(
        "feature", "corr", "abs_corr", "rank"
    )


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Density histogram of the second external score per class, on shared bins."""
    return prof.class_histogram(_train(spark, folder), "EXT_SOURCE_2", LABEL)


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of applicant age per class on a 200-point grid."""
    return prof.class_density(_train(spark, folder), -F.col("DAYS_BIRTH") / F.lit(365.0), LABEL, grid=200)


def class_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the credit amount per class."""
    return prof.class_box_stats(_train(spark, folder), "AMT_CREDIT", LABEL)


def category_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of every level of every text column of the labelled applicants."""
    train = _train(spark, folder)
    return prof.category_target_rate(train, string_columns(train), LABEL)


def category_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns ranked by how far their levels' default rates stray from the overall rate."""
    train = _train(spark, folder)
    return prof.category_separation(train, string_columns(train), LABEL)


def correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of numeric applicant columns."""
    train = _train(spark, folder)
    return prof.correlation_pairs(train, numeric_columns(train, exclude=(APPLICANT_KEY, LABEL)))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The three labelled applicants with the smallest keys, all columns unchanged."""
    return prof.preview(_train(spark, folder), APPLICANT_KEY, 3)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten applicants of train and test with the highest declared income."""
    app = feat.union_train_test(_train(spark, folder), _t(spark, folder, "application_test")).select(
        APPLICANT_KEY, nan_to_null("AMT_INCOME_TOTAL").alias("AMT_INCOME_TOTAL"), "IS_TRAIN"
    )
    top = prof.top_k(app, "AMT_INCOME_TOTAL", 10, ascending=False, tie=APPLICANT_KEY)
    return top.select(F.col("rank").cast("int").alias("rank"), APPLICANT_KEY, "AMT_INCOME_TOTAL", "IS_TRAIN")


def default_rate_by_socio_group(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate and size of every socio-economic group among labelled applicants."""
    train = _train(spark, folder)
    groups = train.select(LABEL, feat.socio_columns(train)["SOCIO_GROUP"].alias("SOCIO_GROUP"))
    return groups.groupBy("SOCIO_GROUP").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("n_default"),
        (F.count(F.when(F.col(LABEL) == 1, F.lit(1))) / F.count(F.lit(1))).alias("default_rate"),
    )


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table: applicants with rows, all rows, and rows matching no applicant."""
    tables = read_tables(spark, folder)
    return cov.history_coverage(tables)


def train_test_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share and mean of every column in labelled and unlabelled applicants."""
    return prof.train_test_comparison(_train(spark, folder), _t(spark, folder, "application_test"))


# -- encoding, splits, metrics ------------------------------------------------


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "application_test")


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant's text values coded by the labelled rows' sorted vocabulary."""
    train, test = _train(spark, folder), _test(spark, folder)
    return enc.encode_categories(train, test, string_columns(train), APPLICANT_KEY)


def align_categories_union(spark: SparkSession, folder: str) -> DataFrame:
    """Test applicants' text values coded by one vocabulary of train and test together."""
    train, test = _train(spark, folder), _test(spark, folder)
    return enc.align_categories_union(train, test, string_columns(train), APPLICANT_KEY)


def align_categories_train(spark: SparkSession, folder: str) -> DataFrame:
    """Test applicants' text values coded by the labelled rows' vocabulary; unseen levels NULL."""
    train, test = _train(spark, folder), _test(spark, folder)
    return enc.align_categories_train(train, test, string_columns(train), APPLICANT_KEY)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Family-status indicators fitted on labelled applicants, applied to test applicants."""
    return enc.one_hot(_train(spark, folder), _test(spark, folder), "NAME_FAMILY_STATUS", APPLICANT_KEY)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five stratified folds of the labelled applicants (seed 42)."""
    train = _train(spark, folder).select(APPLICANT_KEY, LABEL)
    return split.stratified_folds(train, APPLICANT_KEY, LABEL, k=5, seed=42)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """A stratified 20% holdout of the labelled applicants (seed 42)."""
    train = _train(spark, folder).select(APPLICANT_KEY, LABEL)
    return split.holdout_split(train, APPLICANT_KEY, LABEL, fraction=0.2, seed=42).select(
        APPLICANT_KEY, LABEL, F.col("is_holdout").cast("int")
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights in ratio and balanced modes."""
    return split.class_weights(_train(spark, folder), LABEL)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of ``1 - EXT_SOURCE_2`` against default, per contract type and overall."""
    train = _train(spark, folder)
    score = F.lit(1.0) - F.col("EXT_SOURCE_2")
    per_type = metrics.roc_auc(train.withColumn("grp", F.col("NAME_CONTRACT_TYPE")), score, LABEL, ["grp"])
    overall = metrics.roc_auc(train.withColumn("grp", F.lit("ALL")), score, LABEL, ["grp"])
    return per_type.unionByName(overall)


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fold summary of ``1 - EXT_SOURCE_2`` over folds ``SK_ID_CURR mod 5``."""
    train = _train(spark, folder).withColumn("fold", (F.col(APPLICANT_KEY) % 5).cast("int"))
    out = metrics.fold_summary(train, "fold", F.lit(1.0) - F.col("EXT_SOURCE_2"), LABEL)
    return out.select("fold", "auc", "running_auc", "mean_auc", "std_auc")


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    """R^2 of the second external score as a prediction of the third."""
    return metrics.r2_score(_train(spark, folder), "EXT_SOURCE_2", "EXT_SOURCE_3")


def fold_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each test applicant's three external scores stand in for three fold models' scores."""
    test = _test(spark, folder)
    long = test.select(
        APPLICANT_KEY,
        F.explode(F.array(*[F.col(f"EXT_SOURCE_{i}") for i in (1, 2, 3)])).alias("score"),
    )
    return metrics.fold_average(long, APPLICANT_KEY, "score")


def meta_features(spark: SparkSession, folder: str) -> DataFrame:
    """Three score tables (external scores 1, 2, 3 standing in for three models) side by side."""
    train = _train(spark, folder)

    def table(col: str) -> DataFrame:
        v = nan_to_null(col)
        return train.select(APPLICANT_KEY, v.alias("score")).where(F.col("score").isNotNull())

    tables = {"lgb": table("EXT_SOURCE_1"), "cat": table("EXT_SOURCE_2"), "xgb": table("EXT_SOURCE_3")}
    return metrics.meta_features(train.select(APPLICANT_KEY, LABEL), tables, APPLICANT_KEY)


# -- feature selection ----------------------------------------------------------

MATRIX_EXCLUDE = (APPLICANT_KEY, LABEL, "IS_TRAIN")


def _train_features(train: DataFrame) -> list[str]:
    return numeric_columns(train, exclude=(APPLICANT_KEY, LABEL))


def _stand_in_importance(train: DataFrame) -> DataFrame:
    return sel.correlation_importance(train, _train_features(train), LABEL)


def filter_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric applicant features with their missing share; dropped above 80%."""
    train = _train(spark, folder)
    return sel.filter_missing(train, _train_features(train), 0.8)


def filter_low_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric applicant features with their variance (missing as 0); dropped at or below 1e-5."""
    train = _train(spark, folder)
    return sel.filter_low_variance(train, _train_features(train), 1e-5)


def cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Running share of total stand-in importance (|correlation with default|)."""
    return sel.cumulative_share(_stand_in_importance(_train(spark, folder)))


def select_by_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Features kept up to the knee of the cumulative stand-in importance."""
    return sel.select_by_elbow(_stand_in_importance(_train(spark, folder)))


def filter_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """The less important feature of every pair correlated above 0.9 is dropped."""
    train = _train(spark, folder)
    feats = _train_features(train)
    pairs = sel.correlated_pairs(train, feats)
    return sel.filter_correlated(_stand_in_importance(train), pairs, feats, 0.9)


def drop_weakest(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve features with the lowest stand-in importance are dropped."""
    return sel.drop_weakest(_stand_in_importance(_train(spark, folder)), 12)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the feature matrix, materialised once in the shared
    checkpoint folder so the several scans of a selection run reuse it."""
    matrix = feat.feature_matrix(read_tables(spark, folder))
    return materialize(matrix.where(F.col("IS_TRAIN") == 1))


def matrix_features(matrix: DataFrame) -> list[str]:
    """Numeric feature columns of the matrix: all but key, label and split flag."""
    return numeric_columns(matrix, exclude=MATRIX_EXCLUDE)


def matrix_basic_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-share and near-constant filters over the training matrix's numeric features."""
    m = training_matrix(spark, folder)
    return sel.basic_filters(m, matrix_features(m), 0.8, 1e-5)


def _matrix_kept(m: DataFrame) -> list[str]:
    feats = matrix_features(m)
    return sel.kept_features(sel.basic_filters(m, feats, 0.8, 1e-5), feats)


def matrix_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise absolute correlation of the features that pass the basic filters."""
    m = training_matrix(spark, folder)
    return sel.correlated_pairs(m, _matrix_kept(m))


def matrix_correlation_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation filter over the training matrix with |correlation with default| as importance."""
    m = training_matrix(spark, folder)
    kept = _matrix_kept(m)
    importance = sel.correlation_importance(m, kept, LABEL)
    return sel.filter_correlated(importance, sel.correlated_pairs(m, kept), kept, 0.9)


def feature_matrix_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen matrix columns most correlated with default: a sanity check of the features."""
    m = training_matrix(spark, folder)
    return sel.top_correlated(m, matrix_features(m), LABEL, 15)


def selected_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Project the matrix on the fifteen features most correlated with default,
    write the train and test sets, and return both as one table."""
    matrix = materialize(feat.feature_matrix(read_tables(spark, folder)))
    train = matrix.where(F.col("IS_TRAIN") == 1)
    ranked = sel.top_correlated(train, matrix_features(train), LABEL, 15)
    features = [r["feature"] for r in ranked.orderBy("rank").select("feature").collect()]
    out_dir = f"{checkpoint_root(spark)}/selected_features/{uuid.uuid4().hex}"
    sinks.write_selected(matrix, features, out_dir, key=APPLICANT_KEY, label=LABEL)
    return sinks.read_selected(spark, out_dir, features, key=APPLICANT_KEY, label=LABEL)


def feature_matrix_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the whole feature matrix and count each feature's present values in the written sets.

    The export replaces an earlier one of the same tables in one step; ``target`` names its
    folder, by default one under the checkpoint folder.
    """
    name = hashlib.md5(folder.encode()).hexdigest()[:16]
    target = target or f"{checkpoint_root(spark)}/exports/feature_matrix/{name}"
    sinks.export_feature_matrix(materialize(feat.feature_matrix(read_tables(spark, folder))), target)
    return sinks.exported_features(spark, current_export(spark, target))


# -- checks of the history tables ---------------------------------------------


def quarantine_history_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split the monthly and payment tables into clean and quarantined rows and count both.

    Writes ``clean/TABLE.parquet`` and ``quarantined/TABLE.parquet`` below ``output``, by default a new
    folder under the checkpoint folder. The clean tables can take the place of the raw ones.
    """
    output = output or f"{checkpoint_root(spark)}/quarantine/{uuid.uuid4().hex}"
    credits = quarantine.Parent(_t(spark, folder, "bureau"), "SK_ID_BUREAU")
    loans = quarantine.Parent(_t(spark, folder, "previous_application"), "SK_ID_PREV", APPLICANT_KEY)
    parents = {"bureau_balance": credits, "pos_cash_balance": loans, "credit_card_balance": loans, "installments_payments": loans}
    counts = None
    for name, parent in parents.items():
        judged = materialize(quarantine.judge_rows(_t(spark, folder, name), parent))
        quarantine.clean_rows(judged).write.parquet(f"{output}/clean/{name}.parquet")
        quarantine.quarantined_rows(judged).write.parquet(f"{output}/quarantined/{name}.parquet")
        own = quarantine.count_outcomes(judged, name)
        counts = own if counts is None else counts.unionByName(own)
    return counts


def ordered_target_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the applicants as a default rate that never includes the applicant's own outcome."""
    train, test = _t(spark, folder, "application_train"), _t(spark, folder, "application_test")
    return target_codes.ordered_target_codes(train, test, string_columns(train))


# -- synthesis and ingest -----------------------------------------------------


def synthesize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-2 stacked aggregates of every history table, per applicant of train and test."""
    tables = read_tables(spark, folder)
    tables["application"] = feat.union_train_test(tables["application_train"], tables["application_test"]).select(
        APPLICANT_KEY
    )
    return synth.synthesize_features(tables, target="application", depth=2)


def ingest_credit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight tables (columnar copies first, delimited text otherwise,
    copies made in the shared folder) and report their shapes. Copies are kept by the
    full path of their source, so that folders do not mix."""
    files, path = hadoop_path(spark, folder)
    source = files.makeQualified(path).toString()
    copies = f"{checkpoint_root(spark)}/columnar/{hashlib.sha256(source.encode()).hexdigest()[:32]}"
    loaded = load_tables(spark, folder, CREDIT_TABLES, copy_folder=copies)
    out = None
    for name, df in loaded.items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        out = row if out is None else out.unionByName(row)
    return out
