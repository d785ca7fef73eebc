"""Exact search: for each query, the vectors with the largest inner products.

Vectors are dealt to shards and queries to blocks, so a tile of the two has a bounded
size however large the tables are. A task multiplies one tile as matrices and keeps only
the best few of every query. The short lists of a query then merge like a tree, up to
``FAN_IN`` at a time, until one is left.

Components are whole numbers, so every score is exact and equal vectors tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block: two matrices of this many rows fit a task's memory.
TILE_ROWS = 16_384
#: Rows and columns of one product inside a tile: 32 MB of scores at a time.
PRODUCT_QUERIES, PRODUCT_VECTORS = 512, 8_192
FAN_IN = 16
LONG = np.iinfo(np.int64)

TILE_BEST = "query_id long, version long, shard long, scores array<long>, vec_ids array<long>"


def whole_steps(vector: Column, steps: int) -> Column:
    """Every component in whole steps of ``1 / steps``, rounded down; NULL for a vector that is NULL or has a NULL or non-finite component.

    Components beyond the range of a long count as the nearest long.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """(queries, vectors) exact products of two tables of longs; what does not fit a long counts as the nearest one.

    Doubles hold every sum of small components exactly. Rows with larger ones are
    multiplied as Python numbers.
    """
    limit = np.sqrt(2.0**53 / max(1, vectors.shape[1]))
    large_queries, large_vectors = ((np.abs(rows.astype(np.float64)) > limit).any(axis=1) for rows in (queries, vectors))
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    small = np.ix_(~large_queries, ~large_vectors)
    scores[small] = queries[~large_queries].astype(np.float64) @ vectors[~large_vectors].astype(np.float64).T
    for rows, columns in ((large_queries, ~large_vectors), (np.ones(len(queries), bool), large_vectors)):
        if rows.any() and columns.any():
            exact = queries[rows].astype(object) @ vectors[columns].astype(object).T
            scores[np.ix_(rows, columns)] = np.clip(exact, LONG.min, LONG.max).astype(np.int64)
    return scores


def _best_of_row(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        scores, ids = scores[near], ids[near]
    # Inverting all bits turns the order of longs round without leaving their range.
    order = np.lexsort((ids, ~scores))[:k]
    return scores[order], ids[order]


def tile_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every query its ``k`` best (scores, ids) among the vectors with other ids."""
    for q in range(0, len(queries), PRODUCT_QUERIES):
        own = query_ids[q : q + PRODUCT_QUERIES]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        for v in range(0, len(vectors), PRODUCT_VECTORS):
            ids = vec_ids[v : v + PRODUCT_VECTORS]
            scores = inner_products(queries[q : q + PRODUCT_QUERIES], vectors[v : v + PRODUCT_VECTORS])
            for row, query_id in enumerate(own):
                other = ids != query_id
                found = _best_of_row(scores[row][other], ids[other], k)
                best[row] = _best_of_row(*(np.concatenate(x) for x in zip(best[row], found, strict=True)), k)
        yield from best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), np.int64)


def _search_tile(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            found = list(tile_best(_matrix(queries["vector"]), queries["query_id"].to_numpy(), _matrix(vectors["vector"]), vectors["vec_id"].to_numpy(), k))
        n = len(found)
        lists = [pa.array([row[side] for row in found], pa.list_(pa.int64())) for side in (0, 1)]
        return pa.table([*(queries[c].slice(0, n) for c in ("query_id", "version", "shard")), *lists], ["query_id", "version", "shard", "scores", "vec_ids"])

    return search


def merged_lists(lists: DataFrame, shards: int, k: int) -> DataFrame:
    """One list of the ``k`` best for every query from its lists of all shards, merged level by level.

    ``best`` holds (inverted score, vec_id), so that its natural order is best first.
    """
    while shards > 1:
        together = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN)).groupBy("query_id", "version", "shard").agg(together.alias("best"))
        shards = -(-shards // FAN_IN)
    return lists


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, steps: int = 1, vec_id: str = "vec_id", vector: str = "embedding", tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have an id and a vector, whose components count in whole steps of
    ``1 / steps``. A query never finds vectors with its own id. Ranks start at 1, ties go to
    the smaller vec_id. With fewer than ``k`` candidates a query gets all of them.

    Vectors that are NULL or hold a NULL or non-finite component take no part, and only
    vectors with the same number of components are compared. Rows that repeat id and vector
    count once; different vectors with one id are queries, and candidates, of their own. An
    empty table gives an empty result; other columns are not read.
    """
    rows, asked = (
        t.select(F.col(vec_id).cast("long").alias(name), whole_steps(F.col(vector), steps).alias("vector")).dropna()
        for t, name in ((vectors, "vec_id"), (queries, "query_id"))
    )
    shards, blocks = (max(1, -(-t.count() // tile_rows)) for t in (rows, asked))
    version = F.xxhash64("vector")
    rows = rows.dropDuplicates().withColumn("shard", F.pmod(F.xxhash64("vec_id", version), F.lit(shards)))
    asked = asked.dropDuplicates().withColumn("version", version).withColumn("block", F.pmod(F.xxhash64("query_id", "version"), F.lit(blocks)))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    tile = ["shard", "block", "size"]
    rows, asked = (t.withColumn("size", F.size("vector")) for t in (rows, asked))
    found = rows.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInArrow(_search_tile(k), TILE_BEST)
    best = F.transform(F.arrays_zip("scores", "vec_ids"), lambda x: F.struct(F.bitwise_not(x["scores"]).alias("inverted"), x["vec_ids"].alias("vec_id")))
    lists = merged_lists(found.select("query_id", "version", "shard", best.alias("best")), shards, k)
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", F.bitwise_not("found.inverted").alias("score"))
