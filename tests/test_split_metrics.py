"""Laws of the stratified splits and the exact metrics, on made-up rows."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import split


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 1001)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")


def fold_sizes(df):
    return df.groupBy("TARGET", "fold").count().toPandas()


def test_fold_sizes_differ_by_at_most_one(labelled):
    sizes = fold_sizes(split.stratified_folds(labelled, "SK_ID_CURR", "TARGET", 5, 42))
    for _, g in sizes.groupby("TARGET"):
        assert len(g) == 5 and g["count"].max() - g["count"].min() <= 1


def test_folds_ignore_partitioning_and_depend_on_seed(labelled):
    a = split.stratified_folds(labelled, "SK_ID_CURR", "TARGET", 5, 42).toPandas().sort_values("SK_ID_CURR")
    b = split.stratified_folds(labelled.repartition(7).orderBy(F.rand(3)), "SK_ID_CURR", "TARGET", 5, 42)
    b = b.toPandas().sort_values("SK_ID_CURR")
    c = split.stratified_folds(labelled, "SK_ID_CURR", "TARGET", 5, 7).toPandas().sort_values("SK_ID_CURR")
    assert a["fold"].tolist() == b["fold"].tolist()
    assert a["fold"].tolist() != c["fold"].tolist()


def test_holdout_total_and_per_class(labelled):
    out = split.holdout_split(labelled, "SK_ID_CURR", "TARGET", 0.2, 42).toPandas()
    assert out["is_holdout"].sum() == math.ceil(0.2 * 1000)
    for t, g in out.groupby("TARGET"):
        assert abs(g["is_holdout"].sum() - 0.2 * len(g)) <= 1


def test_holdout_ceil_with_awkward_count(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(35)], "SK_ID_CURR long, TARGET int")
    out = split.holdout_split(df, "SK_ID_CURR", "TARGET", 0.2, 1).toPandas()
    assert out["is_holdout"].sum() == 7


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "TARGET int")
    got = {r["TARGET"]: (r["weight_ratio"], r["weight_balanced"]) for r in split.class_weights(df).collect()}
    assert got == {0: (1.0, 0.625), 1: (4.0, 2.5)}
