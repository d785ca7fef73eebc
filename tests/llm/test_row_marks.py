"""Rows picked by marks, and tables and shuffle files that go when they are no longer needed. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from riskframe import session
from riskframe.llm import jaccard_join
from riskframe.llm.jaccard_join import link_documents
from riskframe.llm.row_marks import keep_marked
from riskframe.session import SHUFFLE_CLEANUP, local_session, materialize, temporary_tables


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


def test_marks_pick_exactly_the_chosen_rows(spark):
    rows = spark.range(0, 200_000, 1, 3).select((F.monotonically_increasing_id()).alias("n"), F.col("id").cast("string").alias("text"))
    rows = materialize(rows.unionByName(rows.limit(2)))
    chosen = rows.where("n % 7 = 0 OR n % 32768 IN (0, 1, 32767)").select("n")
    found = keep_marked(rows, chosen, F.col("n"))
    assert found.columns == ["n", "text"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.where("n % 7 = 0 OR n % 32768 IN (0, 1, 32767)").collect()))


def test_links_do_not_depend_on_how_texts_are_picked(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))  # other sessions may write to the shared folder
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join([*words[:k], f"x{k}", *words[k:]]) for k in range(12)] + [" ".join(f"{k}y{j}" for j in range(40)) for k in range(30)]
    documents = spark.createDataFrame([(k * 10**12, t) for k, t in enumerate(texts)], "doc_id long, text string")
    expected = sorted(map(tuple, link_documents(documents).collect()))
    assert len(os.listdir(tmp_path / "tables")) == 1  # only the result stays
    assert [c for _, _, c in expected[:12]] == [0] * 12
    monkeypatch.setattr(jaccard_join, "BROADCAST_IDS", 0)
    assert sorted(map(tuple, link_documents(documents).collect())) == expected


def test_temporary_tables_and_settings_end_with_the_block(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    with temporary_tables(spark):
        with temporary_tables(spark):
            gone, kept = materialize(spark.range(3)), materialize(spark.range(4).repartition(2, "id"), keep=True)
        assert kept.count() == 4 and not os.path.exists(gone.inputFiles()[0].removeprefix("file://"))
        file = kept.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(file)
    assert not os.path.exists(file) and spark.conf.get(SHUFFLE_CLEANUP) == setting
