"""Search records and resumes; synthesis stacks aggregates as defined."""

import tempfile

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import models as mdl
from riskframe.operators import split
from riskframe.operators.synthesis import CREDIT_RELATIONSHIPS, Entity, Relationship, synthesize_features


@pytest.fixture(scope="module")
def prepared(spark):
    rng = np.random.default_rng(2)
    n = 200
    x = rng.normal(size=n)
    pdf = pd.DataFrame({"SK_ID_CURR": np.arange(n), "x": x, "TARGET": (x + rng.normal(size=n) > 1).astype(int)})
    df = split.stratified_folds(spark.createDataFrame(pdf), "SK_ID_CURR", "TARGET", 3, 42)
    inputs = mdl.model_input(df, ["x"])
    return inputs.prepare(df, "SK_ID_CURR", "TARGET", keep=("fold",)), inputs.features


def test_synthesis_depth_two(spark):
    app = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    bureau = spark.createDataFrame([(1, 10, 5.0), (1, 11, 7.0)], "SK_ID_CURR long, SK_ID_BUREAU long, AMT double")
    bb = spark.createDataFrame([(10, -1), (10, -3), (11, 0)], "SK_ID_BUREAU long, MONTHS_BALANCE long")
    tables = {"application": app, "bureau": bureau, "bureau_balance": bb}
    ents = [Entity("application", "SK_ID_CURR"), Entity("bureau", "SK_ID_BUREAU"), Entity("bureau_balance", "")]
    rels = [Relationship("bureau", "SK_ID_CURR", "application"), Relationship("bureau_balance", "SK_ID_BUREAU", "bureau")]
    out = {r["SK_ID_CURR"]: r for r in synthesize_features(tables, "application", ents, rels, depth=2).collect()}
    assert out[1]["bureau__count"] == 2
    assert out[1]["bureau__mean__AMT"] == 6.0
    assert out[1]["bureau__mean__bureau_balance__min__MONTHS_BALANCE"] == pytest.approx(-1.5)
    assert out[1]["bureau__max__bureau_balance__count"] == 2
    assert out[2]["bureau__count"] is None


def test_synthesis_counts_payments_of_unknown_loans(spark):
    """A payment whose loan has no earlier application still reaches its applicant."""
    tables = {
        "application": spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long"),
        "previous_application": spark.createDataFrame([(1, 10, 5.0)], "SK_ID_CURR long, SK_ID_PREV long, AMT double"),
        "installments_payments": spark.createDataFrame([(1, 10, 2.0), (1, 99, 4.0), (2, 98, 8.0)], "SK_ID_CURR long, SK_ID_PREV long, PAID double"),
    }
    rels = [r for r in CREDIT_RELATIONSHIPS if {r.child, r.parent} <= set(tables)]
    out = {r["SK_ID_CURR"]: r for r in synthesize_features(tables, relationships=rels).collect()}
    assert out[1]["installments_payments__count"] == 2 and out[1]["installments_payments__mean__PAID"] == 3.0
    assert out[1]["previous_application__mean__installments_payments__mean__PAID"] == 2.0
    assert out[2]["installments_payments__max__PAID"] == 8.0 and out[2]["previous_application__count"] is None
