"""Exact n-gram Jaccard join of documents by a size-aware heavy-light method.

A document's set holds its distinct ``width``-word shingles. Two documents link when
``100 * |A & B| >= percent * |A | B|``. Equal sets are joined first by their digest, so
only different sets are compared:

* *Light* (small) sets list their subsets of the smallest size that a linked partner
  must share. Two sets that list the same subset link; nothing has to be verified.
* *Heavy* (large) sets go into inverted lists under their rarest shingles. Sets that
  meet in a list are compared in full.

The boundary between the two comes from the sizes of all sets and the cost of either
way. Frequencies come from a fixed-size table of counters over all shingles; they only
set the order in which shingles are taken, so collisions there cannot lose a link.

Links are needed only until two sets are known to be connected. The members of a list
are therefore first compared with one member, and in full only across the components
that remain. No list is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.row_marks import keep_marked
from riskframe.llm.textscan import MULTIPLIER, U64, hand_over_texts, mix, row_of, slices, words
from riskframe.session import materialize, temporary_tables

COUNTER_BITS = 18
COUNTER_BLOCK = 1 << 12
# Subsets are only ever listed for sets up to this size; the cost boundary lies at or below it.
LARGEST_LIGHT = 14
# Cost of one entry in an inverted list, its share of full comparisons included, in listed subsets.
LIST_ENTRY_COST = 4.0
# Shingles counted more often than this may have long lists, which are dealt to several parts.
HOT_LIST = 1 << 14
HOT_PARTS = 64
# Up to so many document ids (8 MB) are broadcast to pick texts. With more, a filter of so many bits for
# each of them, 64 MB at most, picks the texts that are joined by shuffle.
BROADCAST_IDS = 1_000_000
BITS_PER_ID, MOST_ID_BITS = 16, 1 << 29
# Sets are first compared by an eighth of their elements.
SAMPLE_BITS = 3
# A set is compared with so many others in one task.
PAIRS_PER_PART = 256
PARITY_WORDS = 8
# Keys are searched for repeats in at least 2 ** 6 parts, one more for every GB of text; a task hands over so many at a time.
LEAST_PART_BITS, PART_BYTES, KEYS_TOGETHER = 6, 1 << 30, 1 << 22
MOST_FILTER_BITS = 29

SET_ROW = "doc_id long, n int, node long, parity array<long>, block int, counters binary"
ENTRY = "key long, salt int, node long, n int, place int"


def least_overlap(n: int, m: int, percent: int) -> int:
    """The smallest intersection with which sets of ``n`` and ``m`` elements link."""
    return -(-percent * (n + m) // (100 + percent))


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: (first row, hashes of all sets behind each other, offsets).

    Every set is sorted and free of repeats. A text with fewer words than ``width``
    has its whole word sequence as one shingle; one without words has an empty set.
    """
    for first, _, data, offsets in slices(column):
        starts, _, hashes = words(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        shingles = np.zeros(max(0, len(hashes) - width + 1), U64)
        for k in range(width):
            shingles = mix(shingles * MULTIPLIER + hashes[k : k + len(shingles)])
        parts = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                part = np.sort(shingles[a : b - width + 1])
                parts.append(part[np.r_[True, part[1:] != part[:-1]]])
            else:
                whole = np.full(min(1, b - a), b - a, U64)
                for h in hashes[a:b]:
                    whole = mix(whole * MULTIPLIER + h)
                parts.append(whole)
        yield first, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _digests(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit digest of every set."""
    running = np.concatenate([np.zeros(1, U64), np.cumsum(mix(sets ^ MULTIPLIER), dtype=U64)])
    return mix(running[offsets[1:]] - running[offsets[:-1]]).view(np.int64)


def _parities(sets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For every set, which of 512 classes hold an odd number of its elements.

    Where these bits differ between two sets, so do the sets: the number of different
    bits never exceeds the number of elements that only one of them has.
    """
    n, bits = len(offsets) - 1, 64 * PARITY_WORDS
    odd = np.bincount(row_of(np.arange(len(sets)), offsets) * bits + (sets & U64(bits - 1)).astype(np.int64), minlength=n * bits) & 1
    return pa.FixedSizeListArray.from_arrays(np.packbits(odd.astype(bool)).view(np.int64), PARITY_WORDS).cast(pa.list_(pa.int64()))


def _cells(sets: np.ndarray) -> np.ndarray:
    return (sets >> U64(64 - COUNTER_BITS)).astype(np.int64)


def _set_rows(width: int):
    """Per document its set's size, digest and parities; at a task's end, its shingle counters in blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        names = ["doc_id", "n", "node", "parity", "block", "counters"]
        for batch in batches:
            for first, sets, offsets in shingle_sets(batch.column(1), width):
                counters += np.bincount(_cells(sets), minlength=len(counters))
                n = len(offsets) - 1
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), pa.array(np.diff(offsets), pa.int32()), pa.array(_digests(sets, offsets)), _parities(sets, offsets), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    names,
                )
        blocks = counters.reshape(-1, COUNTER_BLOCK)
        if counters.any():
            k = len(blocks)
            yield pa.record_batch(
                [pa.nulls(k, pa.int64()), pa.nulls(k, pa.int32()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.list_(pa.int64())), pa.array(range(k), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                names,
            )

    return rows


def _frequencies(blocks: DataFrame) -> np.ndarray:
    """The counters summed over all tasks: 2**COUNTER_BITS numbers, however large the input is."""

    def total(group):
        counters = np.sum([np.frombuffer(b, np.int64) for b in group["counters"]], axis=0)
        return group.head(1).assign(counters=[counters.tobytes()])

    parts = blocks.select("block", (F.abs(F.xxhash64("counters")) % 64).cast("int").alias("part"), "counters")
    for keys in (["block", "part"], ["block"]):  # in two steps, so that no task reads the counters of all others
        parts = parts.groupBy(*keys).applyInPandas(total, parts.schema)
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    for row in parts.collect():
        counters[row.block * COUNTER_BLOCK :][:COUNTER_BLOCK] = np.frombuffer(row.counters, np.int64)
    return counters


def subset_plan(n: int, percent: int) -> list[tuple[int, int, int]]:
    """(smaller size, larger size, subset size) of the subsets that a set of ``n`` elements lists.

    Sizes between which only equal sets could link are left out: equal sets are one.
    """
    sizes = range(max(1, -(-percent * n // 100)), 100 * n // percent + 1)
    plan = [(min(n, m), max(n, m), least_overlap(n, m, percent)) for m in sizes]
    return [(a, b, c) for a, b, c in plan if not a == b == c]


def prefix_length(n: int, percent: int) -> int:
    """So many elements of a set are taken that a linked partner cannot lack them all."""
    return n - -(-percent * n // 100) + 1


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size up to which listing subsets costs less than inverted lists, given how many sets have each size."""
    best, best_cost, cost = 0, 0.0, 0.0
    for n in range(1, LARGEST_LIGHT + 1):
        subsets = sum(math.comb(n, c) for _, _, c in subset_plan(n, percent))
        cost += sizes.get(n, 0) * (subsets - LIST_ENTRY_COST * prefix_length(n, percent))
        if cost <= best_cost:
            best, best_cost = n, cost
    return best


def _first_seen(nodes: np.ndarray, seen: set) -> np.ndarray:
    """Which sets a task meets for the first time; copies need no rows of their own."""
    new = np.zeros(len(nodes), bool)
    for k, node in enumerate(nodes.tolist()):
        if node not in seen:
            seen.add(node)
            new[k] = True
    return new


def _light_rows(width: int, percent: int, boundary: int):
    """One row per listed subset of every light set. side: 0 both sets have that size, 1 the smaller, 2 the larger."""
    plans = {n: [(a, b, np.array(list(combinations(range(n), c)))) for a, b, c in subset_plan(n, percent)] for n in range(1, boundary + 1)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            keys, sides, nodes = [np.zeros(0, U64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for _, sets, offsets in shingle_sets(batch.column(0), width):
                ids, n = _digests(sets, offsets), np.diff(offsets)
                fresh = (n > 0) & (n <= boundary)
                fresh[fresh] = _first_seen(ids[fresh], seen)
                for size, plan in plans.items():
                    chosen = np.flatnonzero(fresh & (n == size))
                    members = mix(sets[offsets[chosen][:, None] + np.arange(size)])
                    for small, large, subsets in plan if len(chosen) else []:
                        listed = mix(members[:, subsets].sum(axis=2, dtype=U64) + U64(small * 1000 + large)).ravel()
                        keys.append(listed)
                        sides.append(np.full(len(listed), 0 if small == large else 1 if size == small else 2, np.int32))
                        nodes.append(np.repeat(ids[chosen], len(subsets)))
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sides)), pa.array(np.concatenate(nodes))], ["key", "side", "node"])

    return rows


def _light_links(texts: DataFrame, width: int, percent: int, boundary: int) -> DataFrame:
    """Links between light sets: each holder of a subset with the least holder that it links to."""
    rows = materialize(texts.mapInArrow(_light_rows(width, percent, boundary), "key long, side int, node long").distinct())
    least = rows.groupBy("key").agg(*(F.min(F.when(F.col("side") == k, F.col("node"))).alias(f"least_{k}") for k in range(3)))
    other = F.when(F.col("side") == 0, F.col("least_0")).when(F.col("side") == 1, F.col("least_2")).otherwise(F.col("least_1"))
    return rows.join(least.where("least_0 IS NOT NULL OR (least_1 IS NOT NULL AND least_2 IS NOT NULL)"), "key").select(F.col("node").alias("a"), other.alias("b")).where("a <> b").distinct()


def _list_keys(batches: Iterator[pa.RecordBatch], width: int, percent: int, least_size: int, counters: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For every heavy set its rarest shingles: (keys, node, set size and place of each key), the sets of a slice behind each other."""
    level = np.log2(np.maximum(counters, 1)).astype(U64) << U64(58)
    seen: set = set()
    for batch in batches:
        for _, sets, offsets in shingle_sets(batch.column(0), width):
            ids, n = _digests(sets, offsets), np.diff(offsets)
            fresh = n >= max(1, least_size)
            fresh[fresh] = _first_seen(ids[fresh], seen)
            take = np.where(fresh, n - -(-percent * n // 100) + 1, 0)
            ordered = level[_cells(sets)] | (mix(sets) >> U64(6))
            keys = np.concatenate([np.zeros(0, U64), *(np.sort(ordered[a : a + size])[:k] for a, size, k in zip(offsets[:-1], n, take, strict=True) if k)])
            yield keys, np.repeat(ids, take), np.repeat(n, take), np.arange(len(keys)) - np.repeat(np.cumsum(take) - take, take)


def _key_blocks(width: int, percent: int, least_size: int, frequency, part_bits: int):
    """The keys of a task's sets, 32 bits of each, dealt to parts by the bits before them."""

    def blocks(held: list[np.ndarray]) -> pa.RecordBatch:
        spread = np.sort(mix(np.concatenate(held)))
        borders = np.searchsorted(spread, np.arange(1, 1 << part_bits, dtype=U64) << U64(64 - part_bits))
        items = [part.astype("<u4").tobytes() for part in np.split(spread >> U64(32 - part_bits), borders)]
        return pa.record_batch([pa.array(range(1 << part_bits), pa.int32()), pa.array(items, pa.binary())], ["part", "items"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for keys, *_ in _list_keys(batches, width, percent, least_size, frequency.value):
            held.append(keys)
            n += len(keys)
            if n >= KEYS_TOGETHER:
                yield blocks(held)
                held, n = [], 0
        if n:
            yield blocks(held)

    return rows


def _repeated_keys(part_bits: int, filter_bits: int):
    """For every part its stretch of the filter: one bit for each key that more than one set has. Rows come sorted by part."""
    stretch_bits = filter_bits - part_bits

    def bits(part: int, held: list[bytes]) -> pa.RecordBatch:
        items = np.sort(np.frombuffer(b"".join(held), "<u4"))
        stretch = np.zeros(1 << stretch_bits, bool)
        stretch[items[1:][items[1:] == items[:-1]] >> np.uint32(32 - stretch_bits)] = True
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(stretch).tobytes()], pa.binary())], ["part", "bits"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for own, items in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != part and held:
                    yield bits(part, held)
                    held = []
                part = own
                held.append(items)
        if held:
            yield bits(part, held)

    return rows


def _shared_keys(texts: DataFrame, width: int, percent: int, least_size: int, frequency) -> tuple[object, int]:
    """A filter that passes every key of more than one set and few others, and its number of bits (a power of two).

    It has a bit for every 16 bytes of text, up to 64 MB in all: with more text it lets more
    single keys through, which meet nobody in their list and leave there.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    part_bits = max(LEAST_PART_BITS, math.ceil(math.log2(size / PART_BYTES)))
    filter_bits = max(part_bits + 3, min(MOST_FILTER_BITS, math.ceil(math.log2(size / 16))))
    keys = texts.mapInArrow(_key_blocks(width, percent, least_size, frequency, part_bits), "part int, items binary")
    found = keys.repartition("part").sortWithinPartitions("part").mapInArrow(_repeated_keys(part_bits, filter_bits), "part int, bits binary")
    shared = np.zeros((1 << part_bits, 1 << filter_bits - part_bits - 3), np.uint8)
    for row in found.toLocalIterator():
        shared[row.part] = np.frombuffer(row.bits, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(shared.tobytes()), filter_bits


def _heavy_rows(width: int, percent: int, least_size: int, frequency, shared, filter_bits: int):
    """The list entries of every heavy set that can meet another: its rarest shingles, each with its place among them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.frombuffer(shared.value, np.uint8)
        # A counter holds many shingles: a frequent one stands out from the average.
        hot_level = U64(int(math.log2(HOT_LIST + 4 * frequency.value.mean())))
        for entries in _list_keys(batches, width, percent, least_size, frequency.value):
            bit = mix(entries[0]) >> U64(64 - filter_bits)
            chosen = (passes[bit >> U64(3)] << (bit & U64(7)).astype(np.uint8) & 128).astype(bool)
            keys, nodes, n, place = (column[chosen] for column in entries)
            hot = (keys >> U64(58)) >= hot_level
            salt = np.where(hot, (nodes.view(U64) % U64(HOT_PARTS)).astype(np.int32), -1)
            yield pa.record_batch(
                [pa.array(keys.view(np.int64)), pa.array(salt, pa.int32()), pa.array(nodes), pa.array(n, pa.int32()), pa.array(place, pa.int32())],
                ["key", "salt", "node", "n", "place"],
            )

    return rows


def _gathered(batches: Iterator[pa.RecordBatch], least_rows: int = 50_000) -> Iterator[list[pa.RecordBatch]]:
    """Batches of short rows in groups of at least ``least_rows`` rows."""
    several, n = [], 0
    for batch in batches:
        several.append(batch)
        n += batch.num_rows
        if n >= least_rows:
            yield several
            several, n = [], 0
    if several:
        yield several


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop lists with one member. Rows come sorted by key and node; a repeated node counts once.

    Entries of lists that are dealt to several parts always pass.
    """
    held, held_stays = None, False
    for several in _gathered(batches):
        rows = pa.Table.from_batches([*several] if held is None else [held, *several]).combine_chunks()
        if not rows.num_rows:
            continue
        key, node, salt = (rows.column(c).to_numpy() for c in ("key", "node", "salt"))
        once = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
        rows, key, salt = rows.filter(pa.array(once)), key[once], salt[once]
        same = key[1:] == key[:-1]
        stays = (salt >= 0) | np.r_[held_stays, same] | np.r_[same, False]
        yield from rows.slice(0, len(key) - 1).filter(pa.array(stays[:-1])).to_batches()
        held, held_stays = rows.slice(len(key) - 1).combine_chunks().to_batches()[0], bool(stays[-1])
    if held is not None and held_stays:
        yield held


def _possible(a: str, b: str, percent: int):
    """Whether two sets that share a list entry can still link, from their sizes, places and parities."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    overlap = F.ceil(percent * (n + m) / (100 + percent))
    rest = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    differ = sum((F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (rest >= overlap) & (differ <= n + m - 2 * overlap)


def _sets_for_pairs(width: int, sample_bits: int):
    """The set of every text that a comparison needs, or the one part in ``2 ** sample_bits`` of it with the lowest hashes.

    Texts whose digest is not the one asked for share only their id with it.
    """
    names = ["a", "part", "node", "n", "members"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            asked = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
            for first, sets, offsets in shingle_sets(batch.column(3), width):
                chosen = []
                for k, digest in enumerate(_digests(sets, offsets).tolist()):
                    place = asked[first + k]
                    if place[2] == digest and place not in seen:  # repeated rows need one comparison
                        seen.add(place)
                        chosen.append(k)
                columns = list(zip(*(asked[first + k] for k in chosen), strict=True)) or [[], [], []]
                whole = [sets[offsets[k] : offsets[k + 1]] for k in chosen]
                columns += [[len(s) for s in whole], [s[: np.searchsorted(s, U64(2 ** (64 - sample_bits) - 1), "right")].tobytes() for s in whole]]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return rows


def _links_to_first(percent: int):
    """The sets that can link with the one that comes first in their part of a comparison group. Rows come sorted, the first set before the others.

    Two sets link if they differ in few enough elements. If already the samples differ in
    more, so do the sets; with whole sets the answer is final.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, first = None, 0, None
        for batch in batches:
            linked = []
            for a, part, node, n, members in zip(*(batch.column(k) for k in range(5)), strict=True):
                a, node, n = a.as_py(), node.as_py(), n.as_py()
                own = np.frombuffer(members.as_buffer(), U64)
                if node == a:
                    group, size, first = (a, part.as_py()), n, own
                elif group == (a, part.as_py()):
                    both = np.concatenate([first, own])
                    both.sort(kind="stable")
                    differ = len(both) - 2 * int((both[1:] == both[:-1]).sum())
                    if differ <= n + size - 2 * least_overlap(n, size, percent):
                        linked.append((a, node))
            yield pa.record_batch([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows


def _asked_texts(documents: DataFrame, asked: DataFrame) -> DataFrame:
    """The documents joined with the rows of ``asked`` that have their id. Texts that nobody asks for are never shuffled."""
    n = asked.count()
    if n <= BROADCAST_IDS:
        return documents.join(F.broadcast(asked), "doc_id")
    return keep_marked(documents, asked, F.pmod(F.xxhash64("doc_id"), F.lit(min(MOST_ID_BITS, BITS_PER_ID * n)))).join(asked, "doc_id")


def _compared(pairs: DataFrame, documents: DataFrame, holders: DataFrame, width: int, percent: int, sample_bits: int) -> DataFrame:
    """The pairs (a, b) that can link by what ``sample_bits`` leaves of their sets.

    Every set travels to the sets that it is compared with: ``a`` once for up to PAIRS_PER_PART
    pairs, ``b`` once for each pair. A set in very many pairs is compared in several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_PER_PART).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b")
    asked = dealt.select("a", "part", F.explode(F.array("a", "b")).alias("node")).distinct()
    asked = materialize(asked.join(holders, "node").select("doc_id", "a", "part", "node"))
    texts = _asked_texts(documents, asked).select("a", "part", "node", "text")
    sets = texts.mapInArrow(_sets_for_pairs(width, sample_bits), "a long, part int, node long, n int, members binary")
    together = sets.repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
    return materialize(together.mapInArrow(_links_to_first(percent), "a long, b long").distinct())


def _verified(pairs: DataFrame, documents: DataFrame, holders: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link. holders: one document for every set.

    Unlike sets give themselves away by a small part, so that only likely links are compared in full.
    """
    for sample_bits in (SAMPLE_BITS, 0):
        pairs = _compared(pairs, documents, holders, width, percent, sample_bits)
    return pairs


def _heavy_links(documents: DataFrame, sets: DataFrame, holders: DataFrame, light: DataFrame, frequency, width: int, percent: int, boundary: int) -> DataFrame:
    """Enough verified links to connect all that inverted lists can connect, given the light links."""
    least_size = -(-percent * (boundary + 1) // 100)
    texts = documents.select("text")
    shared, filter_bits = _shared_keys(texts, width, percent, least_size, frequency)
    entries = texts.mapInArrow(_heavy_rows(width, percent, least_size, frequency, shared, filter_bits), ENTRY)
    lists = entries.repartition("key", "salt").sortWithinPartitions("key", "node").mapInArrow(_in_company, ENTRY).drop("salt")
    parities = sets.groupBy("node").agg(F.first("parity").alias("parity"))
    lists = materialize(lists.join(parities, "node"))

    # The least edited member of a group of copies has the fewest shingles of its own before a shared one.
    member = F.struct("place", "n", "node", "parity")
    first = lists.groupBy("key").agg(F.min(member).alias("x"))
    near = lists.select("key", member.alias("y")).join(first, "key").where("x.node <> y.node").where(_possible("x", "y", percent))
    tried = materialize(near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    links = _verified(tried, documents, holders, width, percent).unionByName(light)

    # Sets in different components may still link: compare them wherever they share a list.
    roots = connected_components(links)
    placed = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    placed = materialize(placed.join(mixed, "key").select("key", "root", member.alias("x")))
    left, right = placed, placed.select("key", F.col("root").alias("other"), F.col("x").alias("y"))
    rest = left.join(right, "key").where("root <> other AND (x.n < y.n OR (x.n = y.n AND x.node < y.node))").where(_possible("x", "y", percent))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    return links.unionByName(_verified(materialize(rest), documents, holders, width, percent))


def link_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``n_shingles`` is the size of the document's set; ``component_id`` the smallest
    document id that it reaches over links, its own included. Words are runs of
    characters other than ASCII white space, with A-Z as a-z. NULL and word-free texts
    have an empty set and link with nothing. Repeated rows give repeated results; an
    empty table gives an empty result. Other columns are not read.
    """
    spark = documents.sparkSession
    hand_over_texts(spark)
    with temporary_tables(spark):
        return materialize(_linked(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), width, percent), keep=True)


def _linked(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """What :func:`link_documents` returns, read from tables that the caller removes."""
    spark = documents.sparkSession
    rows = materialize(documents.mapInArrow(_set_rows(width), SET_ROW))
    sets = rows.where("node IS NOT NULL").drop("block", "counters")
    frequency = spark.sparkContext.broadcast(_frequencies(rows.where("block IS NOT NULL")))
    filled = sets.where("n > 0")
    sizes = {r.n: r["count"] for r in filled.where(F.col("n") <= LARGEST_LIGHT).groupBy("n").count().collect()}
    boundary = light_boundary(sizes, percent)

    holders = materialize(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    light = materialize(_light_links(documents.select("text"), width, percent, boundary))
    links = _heavy_links(documents, filled, holders, light, frequency, width, percent, boundary)
    roots = connected_components(links)
    named = roots.join(holders, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = holders.join(roots.join(named, "root"), "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = sets.where("n = 0").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(materialize(named), "node").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id").unionByName(alone)
