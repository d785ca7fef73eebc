"""Laws of the jobs whose results are approximate or model-based, checked on the test tables."""

import os

import duckdb
import numpy as np
import pytest

from riskframe.plans import jobs


def folder(name):
    from conftest import data_root

    return os.path.join(data_root(), name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_cardinality_within_tolerance(spark, dataset):
    f = folder(dataset)
    got = {r["column_name"]: r["n_distinct_approx"] for r in jobs.approx_cardinality(spark, f).collect()}
    path = os.path.join(f, "installments_payments.parquet")
    for col, approx in got.items():
        exact = duckdb.sql(
            f"SELECT count(DISTINCT CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE {col} END) FROM read_parquet('{path}')"
        ).fetchall()[0][0]
        if exact <= 100:
            assert approx == exact, col
        else:
            assert abs(approx - exact) <= 0.1 * exact, col


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, dataset):
    f = folder(dataset)
    path = os.path.join(f, "installments_payments.parquet")
    rows = jobs.approx_quantiles(spark, f).collect()
    assert {r["p"] for r in rows} == {0.01, 0.25, 0.5, 0.75, 0.99}
    for r in rows:
        col = r["column_name"]
        vals = duckdb.sql(f"SELECT CAST({col} AS DOUBLE) FROM read_parquet('{path}') WHERE {col} IS NOT NULL").fetchnumpy()
        v = np.sort(next(iter(vals.values())))
        v = v[~np.isnan(v)]
        n = len(v)
        lo = np.searchsorted(v, r["value"], side="left")
        hi = np.searchsorted(v, r["value"], side="right")
        assert hi > lo, col  # an element of the column
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (col, r["p"])


def test_density_and_histogram_integrate_to_one(spark):
    f = folder("sf0.01")
    dens = jobs.class_density(spark, f).toPandas()
    for _, g in dens.groupby("TARGET"):
        g = g.sort_values("point")
        step = g["x"].iloc[1] - g["x"].iloc[0]
        assert (g["density"] * step).sum() == pytest.approx(1.0, abs=0.02)
    hist = jobs.class_histogram(spark, f).toPandas()
    for _, g in hist.groupby("TARGET"):
        assert (g["density"] * (g["hi"] - g["lo"])).sum() == pytest.approx(1.0, abs=1e-9)


def test_top_k_and_preview_shapes(spark):
    f = folder("odd")
    assert jobs.preview(spark, f).count() == 3
    ranks = [r["rank"] for r in jobs.top_k(spark, f).orderBy("rank").collect()]
    assert ranks == list(range(1, 11))
