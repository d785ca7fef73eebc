"""NULL and NaN rules of the shared expressions, on hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import expressions as E


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (1, -3.0, 2.0, 0.0, "Married", "Working", float("nan")),
        (2, None, None, -1e-5, "married", "Working ", None),
        (3, 5.0, 0.0, None, None, "Pensioner", 0.5),
    ]
    return spark.createDataFrame(data, "id int, a double, b double, c double, fam string, inc string, e double")


def collect(df, expr):
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


def test_clip0_keeps_null(rows):
    assert collect(rows, E.clip0("a")) == [0.0, None, 5.0]


def test_flag_is_never_null(rows):
    assert collect(rows, E.flag(F.col("a") < F.col("b"))) == [1, 0, 0]


def test_ratio_zero_divisor_is_null_and_eps_is_kept(rows):
    got = collect(rows, E.ratio("a", "c"))
    assert got[0] == pytest.approx(-3.0 / 1e-5)
    assert got[1] is None  # NULL numerator
    assert got[2] is None  # NULL denominator
    zero = rows.sparkSession.createDataFrame([(1.0, -1e-5)], "n double, d double")
    assert zero.select(E.ratio("n", "d")).first()[0] is None


def test_row_mean_skips_nan_and_null(rows):
    got = collect(rows, E.row_mean(["a", "e"]))
    assert got[0] == -3.0
    assert got[1] is None
    assert got[2] == pytest.approx(2.75)


def test_row_sum_counts_null_as_zero(rows):
    assert collect(rows, E.row_sum(["a", "b"])) == [-1, 0, 5]


def test_recode_exact_match_passes_others_through(rows):
    got = collect(rows, E.recode("inc", {"Working": "Employed", "Pensioner": "Retired"}))
    assert got == ["Employed", "Working ", "Retired"]


def test_cross_categories_null_if_any_part_null(rows):
    got = collect(rows, E.cross_categories(["fam", "inc"]))
    assert got == ["Married_Working", "married_Working ", None]


def test_map_levels_default_for_null(rows):
    assert collect(rows, E.map_levels("fam", {"Married": 3}, 0)) == [3, 0, 0]


def test_log1p_undefined_is_null(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(E.log1p_or_null("x")).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] is None and got[3] is None


def test_clean_nan_turns_nan_into_null(spark):
    df = spark.createDataFrame([(float("nan"), 1)], "x double, y int")
    row = E.clean_nan(df).first()
    assert row["x"] is None and row["y"] == 1
    assert not math.isnan(1.0)


def test_cleaning_helpers(spark):
    from riskframe.operators import clean

    df = spark.createDataFrame(
        [(1, 365243, float("inf"), None), (2, -5, 1.0, 2.0), (3, None, float("nan"), None)],
        "id int, d long, x double, y double",
    )
    assert [r["d"] for r in clean.null_sentinel(df, "d", 365243).orderBy("id").collect()] == [None, -5, None]
    assert [r["x"] for r in clean.null_non_finite(df, ["x"]).orderBy("id").collect()] == [None, 1.0, None]
    assert [r["y"] for r in clean.fill_constant(df, ["y"]).orderBy("id").collect()] == [0.0, 2.0, 0.0]
    have, missing = clean.split_by_missing(df, "x")
    assert [r["id"] for r in have.collect()] == [2] and missing.count() == 2
