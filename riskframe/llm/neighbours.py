"""Approximate nearest neighbours by cosine with a hash-prefix forest.

Every tree gives each vector a long bit string (on which side of random hyperplanes it
lies) and keeps the strings in a sorted array. A query first descends in every tree to
the vectors that share the longest prefix with it. Then all trees ascend together, one
bit at a time, until the shared prefixes hold enough candidates, which are compared
exactly.

The vectors are dealt at random into shards of bounded size, each with its own forest, so
a common vector cannot fill a task; every query searches all shards in blocks and the
results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 12
BITS = 32
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
# Part of a shard that is compared with each query. Vectors with little structure need much of it for a high recall.
CANDIDATE_SHARE = 0.5
FOUND = "query_id long, vec_id long, score double"


def usable(vector):
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """The sorted bit strings of one shard's different vectors in every tree."""

    def __init__(self, units: np.ndarray, trees: int = TREES, seed: int = 7):
        self.planes = np.random.default_rng(seed).normal(size=(units.shape[1], trees * BITS))
        self.trees = trees
        strings = self.strings(units)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.units = units

    def strings(self, units: np.ndarray) -> np.ndarray:
        """(trees, vectors): bit strings as numbers, the first bit highest."""
        bits = (units @ self.planes > 0).reshape(len(units), self.trees, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def prefix_ranges(self, queries: np.ndarray, candidates: int) -> tuple[np.ndarray, np.ndarray]:
        """(trees, queries): begin and end of the vectors with the longest shared prefix that together are enough.

        All trees use the same prefix length. At length 0 every vector is a candidate.
        """
        strings = self.strings(queries)
        begin = np.zeros(strings.shape, np.int64)
        end = np.zeros(strings.shape, np.int64)
        open_ = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            low = strings[:, open_] >> (BITS - length) << (BITS - length)
            high = low + (1 << (BITS - length))
            for tree in range(self.trees):
                begin[tree, open_] = np.searchsorted(self.sorted[tree], low[tree])
                end[tree, open_] = np.searchsorted(self.sorted[tree], high[tree])
            open_ = open_[(end - begin)[:, open_].sum(axis=0) < candidates * COUNTED_TWICE]
            if not len(open_):
                break
        return begin, end

    def search(self, queries: np.ndarray, k: int, candidates: int) -> list[np.ndarray]:
        """For each query the candidates that may be among its ``k`` nearest, ties included."""
        begin, end = self.prefix_ranges(queries, candidates)
        found = []
        for q, query in enumerate(queries):
            chosen = np.zeros(len(self.units), bool)
            for tree in range(self.trees):
                chosen[self.order[tree, begin[tree, q] : end[tree, q]]] = True
            rows = np.flatnonzero(chosen)
            if len(rows) < min(k, len(self.units)):
                rows = np.arange(len(self.units))
            near = self.units[rows] @ query
            least = np.partition(near, len(near) - k)[len(near) - k] if len(near) > k else -2.0
            found.append(rows[near >= least - 1e-9])
        return found


# A candidate is met in several trees: so many entries stand for one vector at the usual share.
COUNTED_TWICE = 2


def _cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed in the same order for every row, so that equal vectors tie."""
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            raw = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
            ids = vectors["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            raw, ids = raw[order], ids[order]
            # Equal vectors are searched as one; the k + 1 smallest of their ids are enough, one of which may be the query's own.
            different, which = np.unique(raw, axis=0, return_inverse=True)
            members = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[members], np.arange(len(different) + 1))
            scale = np.abs(different).max(axis=1, keepdims=True)
            units = different / scale
            units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            directions = asked / np.abs(asked).max(axis=1, keepdims=True)
            directions /= np.sqrt((directions * directions).sum(axis=1, keepdims=True))
            hits = Forest(units).search(directions, k + 1, int(CANDIDATE_SHARE * len(units)))
            for query_id, query, rows in zip(queries["query_id"], asked, hits, strict=True):
                own = np.concatenate([members[bounds[r] : bounds[r + 1]][: k + 1] for r in rows])
                own = own[ids[own] != query_id]
                scores = _cosine(raw[own], query)
                best = np.lexsort((ids[own], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[own][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query: query_id, rank, vec_id, score.

    Both tables have an id and a vector; a query does not find the vector with its own
    id. Ranks start at 1; ties go to the smaller vec_id. Vectors without a direction take
    no part. Only vectors of the same number of components are compared. A query with
    fewer than ``k`` candidates gets all of them; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    asked = queries.select(F.col(vec_id).cast("long").alias("query_id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(12)), F.lit(blocks)))
    left = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).withColumn("parts", F.size("vector"))
    right = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).withColumn("parts", F.size("vector"))
    keys = ["shard", "block", "parts"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search_shard(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
