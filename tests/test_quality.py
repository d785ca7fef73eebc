"""Quarantined rows, exports that are replaced in one step, ordered codes and decision thresholds on small made-up rows."""

import tempfile
from collections import Counter

import pytest

from compare import duck
from riskframe.operators import quarantine
from riskframe.operators.target_codes import ordered_target_codes
from riskframe.plans import jobs, oracle

NAN = float("nan")


def judged(spark, rows):
    parents = spark.createDataFrame([(1, 10), (2, 20)], "loan long, owner long")
    table = spark.createDataFrame(rows, "loan long, owner long, amount double, note string")
    return quarantine.judge_rows(table, quarantine.Parent(parents, "loan", "owner"))


def counts(rows):
    return {r["outcome"]: r["n_rows"] for r in quarantine.count_outcomes(rows, "t").collect()}


def test_quarantine_outcomes_and_rows(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_PER_TASK", 2)
    rows = [(1, 10, NAN, None)] * 6 + [(1, 10, 0.0, "a"), (1, 10, -0.0, "a"), (1, 10, 0.0, "a ")]
    rows += [(9, 10, 1.0, "a")] * 3 + [(None, 10, 1.0, "a"), (2, 10, 1.0, "a"), (2, 10, 1.0, "a"), (2, None, 1.0, "a")]
    found = judged(spark, rows)
    assert counts(found) == {"no_parent": 4, "other_applicant": 3, "repeat": 6, "clean": 3}
    clean, left_out = quarantine.clean_rows(found), quarantine.quarantined_rows(found)
    assert Counter(r["outcome"] for r in left_out.collect()) == {"no_parent": 4, "other_applicant": 3, "repeat": 6}
    both = Counter(str((r[0], r[1], None if r[2] is None else r[2] + 0.0, r[3])) for r in clean.unionByName(left_out.drop("outcome")).collect())
    assert both == Counter(str((a, b, c + 0.0, d)) for a, b, c, d in rows)
    assert counts(judged(spark, clean.collect())) == {"no_parent": 0, "other_applicant": 0, "repeat": 0, "clean": 3}
    assert counts(judged(spark, [])) == {"no_parent": 0, "other_applicant": 0, "repeat": 0, "clean": 0}


def test_quarantine_writes_every_row(spark, sf0001):
    output = tempfile.mkdtemp(prefix="riskframe-quarantine-test-")
    result = jobs.quarantine_history_rows(spark, sf0001, output).collect()
    assert len(result) == 16
    for table in ("bureau_balance", "installments_payments"):
        clean, left_out = (spark.read.parquet(f"{output}/{part}/{table}.parquet").count() for part in ("clean", "quarantined"))
        assert clean == next(r["n_rows"] for r in result if (r[0], r[1]) == (table, "clean"))
        assert clean + left_out == spark.read.parquet(f"{sf0001}/{table}.parquet").count()


def test_exported_matrix_counts(spark, sf0001):
    target = tempfile.mkdtemp(prefix="riskframe-export-test-")
    found = {r[0]: (r[2], r[3]) for r in jobs.feature_matrix_export(spark, sf0001, target).collect()}
    matrix = duck(sf0001, oracle.reference_sql("applicant_feature_matrix"))
    present = matrix.notna().groupby(matrix["IS_TRAIN"]).sum()
    features = [c for c in matrix.columns if c not in ("SK_ID_CURR", "TARGET", "IS_TRAIN")]
    assert found == {c: (present.loc[1, c], present.loc[0, c]) for c in features}


def test_ordered_codes_by_hand(spark):
    rows = [(i, "a" if i % 3 else None, i % 2) for i in range(1, 40)]
    train = spark.createDataFrame(rows, "SK_ID_CURR long, t string, TARGET int")
    test = spark.createDataFrame([(100, "a"), (101, None), (102, "new")], "SK_ID_CURR long, t string")
    found = {r["SK_ID_CURR"]: r for r in ordered_target_codes(train, test, ["t"]).collect()}
    order = sorted(rows, key=lambda r: found[r[0]]["position"])
    assert [found[r[0]]["position"] for r in order] == list(range(1, 40))
    seen = {}
    for key, label, target in order:
        n, d = seen.get(label, (0, 0))
        assert found[key]["t"] == pytest.approx((d + 0.08) / (n + 1))
        seen[label] = (n + 1, d + target)
    for key, label in ((100, "a"), (101, None), (102, "new")):
        n, d = seen.get(label, (0, 0))
        assert found[key]["t"] == pytest.approx((d + 0.08) / (n + 1)) and found[key]["position"] is None
    other = {r["SK_ID_CURR"]: r["position"] for r in ordered_target_codes(train, test, ["t"], seed=1).collect()}
    assert any(other[k] != r["position"] for k, r in found.items())
