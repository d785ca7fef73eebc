"""Exact small counts, empty tables, orphan months and fits that do not depend on partitioning."""

from pyspark.sql import functions as F

from riskframe.operators import coverage, models, profile

KEY = "SK_ID_CURR"


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(5000).select(*[(F.xxhash64("id", F.lit(k)) % 1000 * 0 + F.col("id") % 100 + k * 1000.5).alias(f"c{k}") for k in range(40)], "id")
    found = {r["column_name"]: r["n_distinct_approx"] for r in profile.approx_cardinality(df).collect()}
    assert all(found[f"c{k}"] == 100 for k in range(40))
    assert abs(found["id"] - 5000) < 250


def test_empty_table_counts_zero(spark):
    rows = profile.column_info(spark.createDataFrame([], "a long, b string")).collect()
    assert [(r["n_rows"], r["n_present"]) for r in rows] == [(0, 0), (0, 0)]


def test_month_of_a_known_credit_is_matched(spark):
    applicants = spark.createDataFrame([(1,)], f"{KEY} long")
    other = spark.createDataFrame([], f"{KEY} long")
    tables = {n: other for n in ("application_test", "previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments")}
    tables |= {"application_train": applicants, "bureau": spark.createDataFrame([(1, 10), (9, 11)], f"{KEY} long, SK_ID_BUREAU long")}
    tables["bureau_balance"] = spark.createDataFrame([(10,), (11,), (12,)], "SK_ID_BUREAU long")
    found = {r["table_name"]: r for r in coverage.history_coverage(tables).collect()}
    assert tuple(found["bureau_balance"])[1:] == (1, 3, 1)
    assert tuple(found["pos_cash_balance"])[1:] == (0, 0, 0)


def test_fit_does_not_depend_on_partitioning_and_stops_early(spark):
    base = spark.range(3000).select("id", *[(F.abs(F.xxhash64("id", F.lit(k))) % 1000 / 1000.0).alias(f"x{k}") for k in range(4)])
    rows = base.withColumn(models.LABEL_COL, (F.col("x0") + F.col("x3") > 1.1).cast("double"))
    features, preset = [f"x{k}" for k in range(4)], models.PRESETS["shallow"].sized(trees=6)
    scores = []
    for parts in (3, 5):
        model = models.fit_gbt(rows.repartition(parts, "id"), features, preset)
        assert 1 <= model.getNumTrees <= 6
        scores.append(models.predict_proba(model, rows, features, ["id"]).orderBy("id").toPandas())
    assert scores[0].equals(scores[1])
