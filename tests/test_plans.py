"""Physical plan checks: pruned scans, no row-at-a-time Python, no whole-table windows on rows."""

import os

import pytest

from riskframe.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.01")


def test_feature_matrix_plan(spark, folder):
    plan = plan_of(jobs.applicant_feature_matrix(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The instalment scan reads only the columns the roll-up uses.
    inst = [line for line in plan.splitlines() if "FileScan parquet" in line and "DAYS_ENTRY_PAYMENT" in line]
    assert inst and all("NUM_INSTALMENT_VERSION" not in line for line in inst)
    assert any("isnotnull(SK_ID_CURR" in line for line in inst)


@pytest.mark.parametrize(
    "name",
    ["installment_features", "bureau_balance_features", "describe_numeric", "correlation_pairs", "encode_categories", "roc_auc", "stratified_folds"],
)
def test_no_row_level_python_udf(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["stratified_folds", "holdout_split", "roc_auc", "describe_numeric"])
def test_row_level_windows_are_partitioned(spark, folder, name):
    """Windows over rows partition by bucket; whole-table windows only see per-bucket or per-class totals."""
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for line in plan.splitlines():
        if "Window [" in line and "_rank" in line or "Window [" in line and "cum__" in line:
            assert "_bucket" in line, line
