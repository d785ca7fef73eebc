"""Ingest: delimited text to columnar copies, reuse on rerun, clear errors."""

import os
import tempfile

import pytest

from riskframe.sources import tables as T


def write_csv(folder, name, header, rows):
    with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_round_trip_and_reuse(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-ingest-test-")
    # Made-up balance rows: an empty field, a literal NaN and an extra column.
    write_csv(folder, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS", "EXTRA"], [["1", "0", "C", "x"], ["1", "-1", "", "y"], ["2", "NaN", "1", "z"]])
    loaded = T.load_tables(spark, folder, ["bureau_balance"])["bureau_balance"]
    rows = sorted(loaded.collect(), key=lambda r: (r["SK_ID_BUREAU"], r["MONTHS_BALANCE"] if r["MONTHS_BALANCE"] is not None else 99))
    assert [r["STATUS"] for r in rows] == [None, "C", "1"]
    assert rows[2]["MONTHS_BALANCE"] is None
    assert dict(loaded.dtypes)["MONTHS_BALANCE"] == "bigint" and "EXTRA" in loaded.columns
    copy = os.path.join(folder, "bureau_balance.parquet")
    stamp = os.path.getmtime(copy)
    again = T.load_tables(spark, folder, ["bureau_balance"])["bureau_balance"]
    assert again.count() == 3 and os.path.getmtime(copy) == stamp


def test_missing_table_and_column(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-ingest-test-")
    with pytest.raises(FileNotFoundError, match="bureau"):
        T.load_tables(spark, folder, ["bureau"])
    write_csv(folder, "bureau_balance", ["SK_ID_BUREAU", "STATUS"], [["1", "C"]])
    with pytest.raises(ValueError, match="bureau_balance.*MONTHS_BALANCE"):
        T.load_tables(spark, folder, ["bureau_balance"])


def test_two_folders_keep_their_own_rows_and_texts(spark, monkeypatch):
    from riskframe.plans import jobs

    monkeypatch.setattr(jobs, "CREDIT_TABLES", ["bureau_balance"])
    counts = []
    for n in (2, 3):
        folder = tempfile.mkdtemp(prefix="riskframe-ingest-test-")
        # Made-up rows: a text that reads "nan" and one that is a single space are values.
        write_csv(folder, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"], [["1", "0", "nan"], ["2", "0", " "], ["3", "0", "C"]][:n])
        counts.append(jobs.ingest_credit_tables(spark, folder).first()["n_rows"])
        loaded = T.read_csv(spark, os.path.join(folder, "bureau_balance.csv"), T.SCHEMAS["bureau_balance"])
        assert {r["STATUS"] for r in loaded.collect()} >= {"nan", " "}
    assert counts == [2, 3]
