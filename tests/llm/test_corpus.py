"""Stages of the corpus pipeline on documents with repeated and missing ids. All texts are made up."""

import random

import pytest

import corpus_pipeline
from riskframe.session import local_session


@pytest.fixture(scope="module")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


def test_only_texts_decide_what_is_a_duplicate(spark):
    rng = random.Random(10)
    a, b, c, d, e = (" ".join(str(rng.randrange(1000)) for _ in range(40)) for _ in range(5))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, d), (None, a), (7, e + " end"), (3, e), (3, e), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    expected = [(1, a), (1, b), (None, c), (None, d), (3, e), (None, None), (4, ""), (4, "")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_boilerplate_goes_from_documents_without_an_id(spark):
    rng = random.Random(11)
    bodies = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) for _ in range(20)) for _ in range(12)]
    docs = spark.createDataFrame([(None, f"{body}\nPrinted by the friends of the old town") for body in bodies], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.without_boilerplate(spark, docs, "").collect()) == sorted(bodies)
