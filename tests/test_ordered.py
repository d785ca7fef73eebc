"""Distributed running totals and exact quantiles against NumPy."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.ordered import exact_quantiles, running_total


def test_running_total_matches_cumsum(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "v": rng.normal(size=500).round(3), "w": rng.integers(1, 5, 500)})
    pdf = pdf.groupby(["g", "v"], as_index=False)["w"].sum()
    df = spark.createDataFrame(pdf).repartition(5)
    got = running_total(df, ["g"], "v", ["w"], n_buckets=16).toPandas().sort_values(["g", "v"])
    want = pdf.sort_values(["g", "v"]).groupby("g")["w"].cumsum()
    assert got["cum_w"].tolist() == want.tolist()


def test_running_total_exclusive_and_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("a", 1.0, 5)], "g string, v double, w long")
    got = {(r["g"], r["v"]): r["cum_w"] for r in running_total(df, ["g"], "v", ["w"], inclusive=False).collect()}
    assert got == {(None, 1.0): 0, (None, 2.0): 2, ("a", 1.0): 0}


@pytest.mark.parametrize("n", [1, 2, 5, 101])
def test_exact_quantiles_match_numpy_linear(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 7, n).astype(float)  # many ties
    df = spark.createDataFrame(pd.DataFrame({"g": ["x"] * n, "v": vals})).repartition(3)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["g"], "v", probs, n_buckets=4).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)))


def test_exact_quantiles_skip_null(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), ("x", 2.0), ("x", 3.0), ("x", 4.0)], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.5]).first()["value"]
    assert got == 2.5
