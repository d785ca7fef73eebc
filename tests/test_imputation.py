"""Filling gaps with forests. The rows are made up for the tests."""

from pyspark.sql import functions as F

from riskframe.operators import impute


def test_forest_reads_no_more_partitions_than_run_at_once(spark, monkeypatch):
    seen = []

    class Forest(impute.RandomForestRegressor):
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))
            return super().fit(rows)

    monkeypatch.setattr(impute, "RandomForestRegressor", Forest)
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(3 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = spark.range(400).select("id", (F.col("id") % 7).alias("x"), F.when(F.col("id") % 4 > 0, F.col("id") % 7 * 2.0).alias("y"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        filled, report = impute.impute_with_model(rows, ["y"], "id", num_trees=3, max_depth=3)
        assert filled.where("imputed_y = 1 AND abs(y - id % 7 * 2) < 1").count() == 100
        assert report.first()["n_holdout"] == 30
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert seen == [(cores, 270)]
