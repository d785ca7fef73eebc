"""Mine phrases whose words belong together, in two passes over the corpus.

Nearly all word sequences of a corpus are rare, and they are far too many to count by
their text. The first pass therefore only finds out which ones can be frequent. Every task
counts the hashes of its own sequences and deals them to hash partitions. A partition
merges what it gets into a Misra-Gries summary: where more hashes come together than it has
room for, all counts fall by the same amount and those at zero leave. With more room than
the partition's occurrences divided by the threshold, the counts fall by less than the
threshold in all, so no frequent sequence is ever lost.

The second pass reads the texts again and counts exactly, by their words, the sequences
that survived. Rare ones that got through leave with their exact counts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.textscan import LOWER_CASE, MULTIPLIER, SYMBOL, U64, hand_over_texts, hash_spans, mix, row_of, runs, slices
from riskframe.session import materialize

NO_LANGUAGE = "und"
#: At least 2 ** 8 hash partitions, and one more for every GB of text: their summaries stay below some hundred MB each.
LEAST_PART_BITS, PART_BYTES = 8, 1 << 30
#: Hashes that a task counts together before it hands them over, and hashes in a row.
COUNTED_HASHES, BLOCK_HASHES = 1 << 23, 1 << 14
#: The survivors travel as one bit each at the place that their hash gives, a bit for every 16 bytes of text up to 64 MB in all.
#: With more text the bits only tell rare sequences apart less well; the exact counts stay the same.
BYTES_PER_BIT, MOST_FILTER_BITS = 16, 29
RANKED_PARTS = 64

# Bytes that end a piece: . , ; : ! ? and the control characters line feed to carriage return.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_END = PIECE_END.copy()
WORD_END[[0x20, 0x09]] = True

BLOCK = "part int, mass long, once binary, items binary, counts binary"
COUNTED = "lang string, words int, phrase string, n long"


class Words:
    """The words of a slice of texts and the hashes of their sequences."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        self.data, self.offsets = data, offsets
        self.starts, self.ends = runs(~WORD_END[data], offsets)
        self.rows = row_of(self.starts, offsets)
        self.hashes = hash_spans(SYMBOL[LOWER_CASE[data]], self.starts, self.ends)
        self.salts = salts[self.rows]
        breaks = np.concatenate([[0], np.cumsum(PIECE_END[data])])
        self.joined = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (self.rows[1:] == self.rows[:-1])

    def sequences(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: (words, position of the first word, hash) of every sequence within a piece."""
        keys = mix(self.hashes + self.salts)
        whole = np.ones(len(keys), bool)
        yield 1, np.arange(len(keys)), keys
        for n in range(2, longest + 1):
            if len(keys) < 2:
                return
            keys = mix(keys[:-1] * MULTIPLIER + self.hashes[n - 1 :])
            whole = whole[:-1] & self.joined[n - 2 :]
            at = np.flatnonzero(whole)
            yield n, at, keys[at]

    def written(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """The sequences in lower case, with one space between words."""
        inside = ~WORD_END[self.data]
        inside[self.ends[self.ends < len(inside)]] = True  # keep one separator behind each word
        place = np.concatenate([[0], np.cumsum(inside)])
        text = np.where(WORD_END[self.data], np.uint8(0x20), LOWER_CASE[self.data])[inside]
        begin = place[self.starts[first]]
        size = place[self.ends[first + words - 1]] - begin
        bounds = np.concatenate([[0], np.cumsum(size)])
        text = text[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def _slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """(languages, words) for slices of batches of (lang, text)."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        known = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(languages)}
        salts = np.array([known[lang] for lang in languages], U64)
        for first, end, data, offsets in slices(batch.column(1)):
            yield languages[first:end], Words(data, offsets, salts[first:end])


def _by_place(numbers: np.ndarray) -> bytes:
    """32-bit numbers written byte place by byte place: equal high bytes lie together and compress to nothing."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _task_counts(part_bits: int, longest: int):
    """How often a task's sequences occur, by hash partition: first how many occurrences each partition gets, then the hashes."""
    names = [f.split()[0] for f in BLOCK.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def handed_over(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.unique(np.concatenate(keys), return_counts=True)
        # The partition takes the first bits of a hash, its summary tells the next 32 apart.
        items = (hashes >> U64(32 - part_bits)).astype(np.uint32)
        borders = np.searchsorted(hashes, np.arange(1, 1 << part_bits, dtype=U64) << U64(64 - part_bits))
        rows = []
        for part, (a, b) in enumerate(zip([0, *borders], [*borders, len(hashes)], strict=True)):
            if b > a:
                rows.append((part, int(counts[a:b].sum()), None, None, None))
            for begin in range(a, b, BLOCK_HASHES):
                own, n = items[begin : min(b, begin + BLOCK_HASHES)], counts[begin : min(b, begin + BLOCK_HASHES)]
                rows.append((part, None, _by_place(own[n == 1]), _by_place(own[n > 1]), _by_place(n[n > 1])))
        for k in range(0, len(rows), 500):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[k : k + 500], strict=True), kinds, strict=True)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for _, words in _slices_of(batches):
            for _, _, found in words.sequences(longest):
                keys.append(found)
                held += len(found)
            if held >= COUNTED_HASHES:
                yield from handed_over(keys)
                keys, held = [], 0
        if held:
            yield from handed_over(keys)

    return rows


class Summary:
    """A Misra-Gries summary of counted items that keeps every item with at least ``least`` occurrences among ``mass``."""

    def __init__(self, mass: int, least: int):
        self.least = least
        self.capacity = mass // least + 1
        self.lowered = 0  # by how much counts have fallen; always less than ``least``
        self.items, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((items, counts))
        self.n_waiting += len(items)
        if self.n_waiting > max(self.capacity, COUNTED_HASHES // 8):
            self.merge()

    def merge(self) -> None:
        """Take in what waits; if more items are left than there is room for, lower all counts until enough are gone."""
        items, counts = (np.concatenate(x) for x in zip((self.items, self.counts), *self.waiting, strict=True))
        self.waiting, self.n_waiting = [], 0
        order = np.argsort(items)
        items, counts = items[order], counts[order]
        first = np.flatnonzero(np.r_[True, items[1:] != items[:-1]]) if len(items) else np.zeros(0, np.int64)
        items, counts = items[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(items) > self.capacity:
            least = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.lowered += int(least)
            items, counts = items[counts > least], counts[counts > least] - least
        self.items, self.counts = items, counts

    def survivors(self) -> np.ndarray:
        """Every frequent item, and some that may be."""
        self.merge()
        return self.items[self.counts + self.lowered >= self.least]


def _survivor_bits(least: int, part_bits: int, filter_bits: int):
    """For every hash partition its stretch of the filter. Rows come sorted by partition, the occurrences before the hashes."""
    width = filter_bits - part_bits

    def bits(part: int, summary: Summary) -> pa.RecordBatch:
        stretch = np.zeros(1 << width, bool)
        stretch[summary.survivors() >> np.uint32(32 - width)] = True
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(stretch).tobytes()], pa.binary())], ["part", "bits"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for own, n, once, items, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != part:
                    if summary:
                        yield bits(part, summary)
                    part, mass, summary = own, 0, None
                if n is not None:
                    mass += n
                    continue
                summary = summary or Summary(mass, least)
                single = _from_places(once)
                summary.add(single, np.ones(len(single), np.int64))
                summary.add(_from_places(items), _from_places(counts).astype(np.int64))
        if summary:
            yield bits(part, summary)

    return rows


def _exact_counts(survivors, filter_bits: int, longest: int):
    """The surviving sequences of every slice with their counts; without words: how many words a language has."""
    names = [f.split()[0] for f in COUNTED.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.frombuffer(survivors.value, np.uint8)
        for languages, words in _slices_of(batches):
            language = pa.array(languages, pa.string())
            present, n = np.unique(words.rows, return_counts=True)
            yield pa.record_batch([language.take(pa.array(present)), pa.array(np.zeros(len(n)), pa.int32()), pa.nulls(len(n), pa.string()), pa.array(n, pa.int64())], names)
            for size, at, keys in words.sequences(longest):
                place = keys >> U64(64 - filter_bits)
                chosen = (passes[place >> U64(3)] << (place & U64(7)).astype(np.uint8) & 128).astype(bool)
                _, first, n = np.unique(keys[chosen], return_index=True, return_counts=True)
                first = at[chosen][first]
                yield pa.record_batch([language.take(pa.array(words.rows[first])), pa.array(np.full(len(n), size), pa.int32()), words.written(first, np.full(len(n), size)), pa.array(n, pa.int64())], names)

    return rows


def frequent_sequences(documents: DataFrame, least: int, longest: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every sequence of up to ``longest`` words with at least ``least`` occurrences in its language: (lang, words, phrase, n); and (lang, n) for all words."""
    spark = documents.sparkSession
    hand_over_texts(spark)
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    part_bits = max(LEAST_PART_BITS, math.ceil(math.log2(size / PART_BYTES)))
    filter_bits = max(part_bits + 3, min(MOST_FILTER_BITS, math.ceil(math.log2(size / BYTES_PER_BIT))))
    hashes = rows.mapInArrow(_task_counts(part_bits, longest), BLOCK)
    merged = hashes.repartition("part").sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(_survivor_bits(least, part_bits, filter_bits), "part int, bits binary")
    survivors = np.zeros((1 << part_bits, 1 << filter_bits - part_bits - 3), np.uint8)
    for row in merged.toLocalIterator():
        survivors[row.part] = np.frombuffer(row.bits, np.uint8)
    passes = spark.sparkContext.broadcast(survivors.tobytes())
    counted = rows.mapInArrow(_exact_counts(passes, filter_bits, longest), COUNTED).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    counted = materialize(counted.where((F.col("n") >= least) | (F.col("words") == 0)))
    return counted.where("words > 0"), counted.where("words = 0").select("lang", "n")


def _stretch(first, words):
    """Some of a phrase's words, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _weakest_cuts(frequent: DataFrame) -> DataFrame:
    """Every phrase of several words with its count a and, at its lowest-scoring cut, the counts l and r of both parts and the score."""
    cuts = frequent.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", _stretch(F.lit(1), F.col("k")).alias("first"), _stretch(F.col("k") + 1, F.col("words")).alias("rest"))
    part = frequent.select("lang", "phrase", "n")
    both = cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("CAST(CAST(a AS DECIMAL(19, 0)) * 2000000 DIV (CAST(l AS DECIMAL(19, 0)) + r) AS BIGINT)")
    weakest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covers(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, cover): for phrases inside longer frequent ones, the count of the most frequent of these."""
    inner = frequent.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    return inner.select("lang", _stretch(F.col("at"), F.col("size")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("cover"))


def mine_phrases(documents: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs, with A-Z as a-z. A phrase has 2 to ``longest`` words of one piece and
    occurs ``a >= least`` times in its language. Cut in two, its parts occur ``l`` and ``r``
    times, which gives the score ``floor(2000000 * a / (l + r))``; the lowest score of all its
    cuts counts, at ties the first such cut. ``n`` is the language's number of words.

    Phrases inside a longer one that occurs at least ``covered_percent`` as often are left
    out. Ranks go by score, then by ``a``, then by the phrase's bytes.

    Texts without language count as language ``und``. NULL and empty texts hold no words;
    repeated rows count each time; an empty table gives an empty result. Other columns are not read.
    """
    frequent, totals = frequent_sequences(documents, least, longest, lang, text)
    scored = _weakest_cuts(frequent).join(_covers(frequent), ["lang", "phrase"], "left")
    scored = scored.where(F.col("cover").isNull() | (100 * F.col("cover") < covered_percent * F.col("a")))
    # The best of every part of a language first, so that no task ranks a whole language.
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
