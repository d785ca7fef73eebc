"""Exact search against a brute-force version in Python numbers."""

import math

import numpy as np
import pytest

from riskframe.llm.exact_search import highest_products, inner_products, merged_lists

SCHEMA = "vec_id long, embedding array<double>, query_id string"


def brute_force(rows, queries, k, steps):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    different = {(i, tuple(v)) for i, v, *_ in rows if usable(v)}
    found = []
    for query_id, query in {(i, tuple(v)) for i, v, *_ in queries if usable(v)}:
        scores = [(-sum(math.floor(a * steps) * math.floor(b * steps) for a, b in zip(query, v)), i) for i, v in different if i != query_id and len(v) == len(query)]
        found += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile_rows", [5, 16_384])
def test_equals_brute_force(spark, tile_rows):
    draw = np.random.default_rng(1)
    rows = [(i, (draw.integers(-3, 4, 4) / 2).tolist(), "x") for i in range(200)]
    rows += [(300 + i, [0.5, 0.5, 1.0, 0.0], "x") for i in range(40)]  # one common vector: many ties
    rows += rows[:3] + [(7, [1.0, 1.0, 1.0, 1.0], "x"), (400, None, "x"), (401, [1.0, None, 0.0, 0.0], None), (402, [float("nan")] * 4, "x"), (403, [float("inf")] * 4, "x")]
    rows += [(500, [2.0, 1.0], "x"), (501, [1.0, 1.0], "x"), (502, [], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    queries = [r for r in rows if r[0] % 10 == 0]
    got = highest_products(table, table.where("vec_id % 10 = 0"), k=5, steps=2, tile_rows=tile_rows)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 5, 2)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0], "x")], SCHEMA)
    assert highest_products(none, none).count() == 0
    assert highest_products(one, none).count() == 0
    assert highest_products(one, one).count() == 0


def test_large_components_stay_exact():
    draw = np.random.default_rng(2)
    queries = np.concatenate([draw.integers(-9, 9, (4, 3)), draw.integers(-(2**40), 2**40, (4, 3))])
    vectors = np.concatenate([draw.integers(-9, 9, (4, 3)), draw.integers(-(2**62), 2**62, (4, 3))])
    for q, row in zip(queries.tolist(), inner_products(queries, vectors).tolist()):
        exact = [sum(a * b for a, b in zip(q, v)) for v in vectors.tolist()]
        assert row == [min(max(x, -(2**63)), 2**63 - 1) for x in exact]


def test_lists_merge_over_several_levels(spark):
    lists = spark.sql("SELECT 1L query_id, 0L version, id shard, array(struct(-id AS inverted, id AS vec_id), struct(id + 0L AS inverted, -id AS vec_id)) best FROM range(300)")
    (only,) = merged_lists(lists, 300, 3).collect()
    assert [tuple(x) for x in only.best] == [(-299, 299), (-298, 298), (-297, 297)]
