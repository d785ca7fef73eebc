"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A fingerprint adds the digest of every distinct paragraph to a few cells. Subtracting two
fingerprints cancels what both documents hold; from what is left, the digests that
differ are peeled off one by one. If too many differ for the number of cells, peeling
gets stuck and both documents are sketched again with more cells.

A paragraph is a line, or a sentence within one: documents without line breaks would
otherwise have one paragraph and differ altogether after any edit.

A task works on many documents at once: their sketches lie behind each other in one array
and are filled, subtracted and peeled together.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textscan import SYMBOL, U64, WHITE_SPACE, hand_over_texts, hash_spans, mix, row_of, runs

HASHES = 3
# The first hash of a digest is its check value, the others choose its cells.
SALTS = np.concatenate([np.zeros(1, U64), mix(np.arange(1, HASHES + 1, dtype=U64))])[:, None]
CELLS = 24  # of a stored fingerprint; a multiple of HASHES
RANGES_PER_TASK = 8
TOGETHER = 1 << 19  # so many characters of text, and one document, are worked on at once
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])
LINE_END = np.arange(256) == 10


class Paragraphs:
    """The different paragraph digests of several documents, behind each other, with their hashes."""

    def __init__(self, digests: np.ndarray, numbers: np.ndarray):
        self.digests, self.numbers = digests, numbers
        self.hashes = mix(digests ^ SALTS)
        self.document = np.repeat(np.arange(len(numbers)), numbers)

    def where(self, chosen: np.ndarray) -> Paragraphs:
        """Only the documents for which ``chosen`` is true."""
        return Paragraphs(self.digests[chosen[self.document]], self.numbers[chosen])


def paragraphs_of(texts: list[str]) -> Paragraphs:
    """The 64-bit digests of the texts' paragraphs, without white space at their ends."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    if not len(data):
        return Paragraphs(np.zeros(0, U64), np.zeros(len(texts), np.int64))
    offsets = np.cumsum([0, *map(len, encoded)])
    space = WHITE_SPACE[data]
    cut = LINE_END[data]
    cut[1:] |= space[1:] & SENTENCE_END[data[:-1]]
    starts, ends = runs(~cut, offsets)
    solid = np.concatenate([[0], np.cumsum(~space)])
    filled = solid[ends] > solid[starts]
    starts, ends = starts[filled], ends[filled]
    places = np.flatnonzero(~space)
    digests = hash_spans(SYMBOL[data], places[solid[starts]], places[solid[ends] - 1] + 1)
    document, digests, _ = _different(row_of(starts, offsets), digests)
    return Paragraphs(digests, np.bincount(document, minlength=len(texts)))


def _different(document: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different (document, digest) pairs in order, and where each stands."""
    order = np.lexsort((digests, document))
    document, digests = document[order], digests[order]
    first = np.ones(len(order), bool)
    first[1:] = (document[1:] != document[:-1]) | (digests[1:] != digests[:-1])
    return document[first], digests[first], order[first]


class Sketches:
    """One sketch per document, with ``cells`` cells each.

    Every cell has three sums modulo 2**64: the number of digests it holds, the digests, and
    their check values.
    """

    def __init__(self, cells: np.ndarray):
        self.part = cells // HASHES
        self.begin = np.cumsum(cells) - cells
        self.sums = np.zeros((3, cells.sum()), U64)

    @classmethod
    def of(cls, paragraphs: Paragraphs, cells: np.ndarray) -> Sketches:
        sketches = cls(cells)
        sketches.add(paragraphs.document, paragraphs.digests, paragraphs.hashes, np.ones(len(paragraphs.digests), U64))
        return sketches

    def add(self, document: np.ndarray, digests: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Add every digest to one cell in each of HASHES equal parts of its document's sketch; returns these cells."""
        part = self.part[document]
        cells = (hashes[1:] % part.astype(U64)).astype(np.int64) + self.begin[document] + np.arange(HASHES)[:, None] * part
        for sums, values in zip(self.sums, (times, digests * times, hashes[0] * times), strict=True):
            np.add.at(sums, cells.ravel(), np.tile(values, HASHES))
        return cells.ravel()

    def subtract(self, other: Sketches) -> None:
        self.sums -= other.sums

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty differences of sketches as far as possible.

        Returns (document, digest, whether the first version has it) of everything that was
        peeled off, and for every document whether peeling got stuck.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, bool))]
        cells = np.arange(self.sums.shape[1])
        while len(cells):
            cells = cells[np.abs(self.sums[0, cells].view(np.int64)) == 1]
            times, digests, check = self.sums[:, cells]
            digests = digests * times
            pure = mix(digests) * times == check
            document = np.searchsorted(self.begin, cells[pure], "right") - 1
            times = times[pure]
            document, digests, at = _different(document, digests[pure])
            times = times[at]
            found.append((document, digests, times == 1))
            cells = self.add(document, digests, mix(digests ^ SALTS), -times)
        stuck = np.logical_or.reduceat(self.sums.any(axis=0), self.begin) if len(self.begin) else np.zeros(0, bool)
        return *(np.concatenate(c) for c in zip(*found, strict=True)), stuck

    def texts(self) -> list[str]:
        """Each sketch as text; equal documents have equal texts."""
        ends = self.begin + HASHES * self.part
        return [base64.b64encode(self.sums[0, a:b].astype("<u4").tobytes() + self.sums[1:, a:b].astype("<u8").tobytes()).decode() for a, b in zip(self.begin, ends, strict=True)]


def differences(a: Paragraphs, b: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What differs between the documents of ``a`` and those in the same places of ``b``.

    Returns (place, digest, whether ``a`` has it). Where peeling gets stuck, both documents
    are sketched again with more cells until it succeeds.
    """
    places, cells = np.arange(len(a.numbers)), np.full(len(a.numbers), CELLS)
    found = [(np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, bool))]
    while len(places):
        left = Sketches.of(a, cells)
        left.subtract(Sketches.of(b, cells))
        document, digests, in_a, stuck = left.peel()
        done = ~stuck[document]
        found.append((places[document[done]], digests[done], in_a[done]))
        a, b, places, cells = a.where(stuck), b.where(stuck), places[stuck], cells[stuck]
        # Twice as many cells as digests can differ nearly always suffice at once.
        enough = -(-2 * (a.numbers + b.numbers) // HASHES) * HASHES
        cells = np.maximum(2 * cells, np.where(cells == CELLS, enough, 0))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def differing_digests(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests only in one and only in the other of two documents, given by their different digests."""
    _, digests, in_a = differences(*(Paragraphs(d, np.array([len(d)])) for d in (a, b)))
    return digests[in_a], digests[~in_a]


def likeness(a: Paragraphs, b: Paragraphs) -> np.ndarray:
    """Share of all paragraphs of two documents that both hold, place by place; 1 for two documents without any."""
    place, _, in_a = differences(a, b)
    only_a, only_b = (np.bincount(place[side], minlength=len(a.numbers)) for side in (in_a, ~in_a))
    common = a.numbers - only_a
    either = common + only_a + only_b
    return np.where(either > 0, common / np.maximum(either, 1), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following document."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _versions(rows: pd.DataFrame) -> pd.DataFrame:
    """Results of all rows but the last; each is compared with the row after it."""
    texts = rows["text"].tolist()
    changed = [edited(text, following) for text, following in pairwise(texts)]
    own, new = paragraphs_of(texts), paragraphs_of(changed)
    place = np.arange(len(texts))
    before, after = own.where(place < len(changed)), own.where(place > 0)
    marks, new_marks = (Sketches.of(p, np.full(len(changed), CELLS)).texts() for p in (before, new))
    checksums = [hashlib.sha256(text.encode()).hexdigest() for text in changed]
    columns = (rows["doc_id"].iloc[:-1].array, list(map(len, texts[:-1])), checksums, marks, new_marks, likeness(before, new), likeness(before, after))
    return pd.DataFrame(dict(zip([f.split()[0] for f in RESULT.split(", ")], columns, strict=True)))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Let each document meet the one after it. Rows come sorted by part, guest, doc_id and text.

    A guest is the first document of the next part; it is met but has no result here.
    """
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch])
        part, guest = rows["part"].to_numpy(), rows["guest"].to_numpy()
        again = np.zeros(len(rows), bool)
        again[1:] = guest[1:] & guest[:-1] & (part[1:] == part[:-1])
        rows, part = rows[~again], part[~again]
        filled = rows["text"].str.len().to_numpy().cumsum() // TOGETHER
        borders = [0, *(np.flatnonzero(filled[1:] != filled[:-1]) + 1), len(rows)]
        for a, b in pairwise(borders):
            some = rows.iloc[a : b + 1]
            if len(some) > 1:
                yield _versions(some)[part[a : a + len(some) - 1] == part[a + 1 : a + len(some)]]
        last = rows.iloc[-1:]


def fingerprint_versions(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare the two.

    The edited version replaces the last half of the characters by the beginning of the
    next document in ascending doc_id (the first one after the last). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the
    edited version) and near_next (likeness to the next document).

    NULL texts count as empty. Rows with the same doc_id follow each other by text. A
    single row is its own next document; an empty table gives an empty result.

    Texts are shuffled once: ids are cut into several ranges per shuffle partition, so that
    partitions even out, each range is read in order, and the first document of a range is sent to
    the range before it as a guest.
    """
    spark = documents.sparkSession
    hand_over_texts(spark)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = RANGES_PER_TASK * tasks
    borders = sorted({int(b) for b in rows.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<long>"), lambda b: b <= F.coalesce("doc_id", F.lit(-(1 << 63)))))
    placed = rows.withColumn("part", part)

    # One row per range: the first document of each, and the range before it that has documents.
    first = sorted((r.part, r.doc_id) for r in placed.groupBy("part").agg(F.min("doc_id").alias("doc_id")).collect())
    hosts = [(doc, first[k - 1][0]) for k, (_, doc) in enumerate(first)]
    guests = F.broadcast(spark.createDataFrame(hosts, "doc_id long, host int"))
    stays = [F.struct(F.col("part"), F.lit(False).alias("guest"))]
    visits = [F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))]
    everywhere = F.when(F.col("host").isNull(), F.array(*stays)).otherwise(F.array(*stays, *visits))
    seats = placed.join(guests, "doc_id", "left").withColumn("seat", F.explode(everywhere)).select("seat.part", "seat.guest", "doc_id", "text")
    return seats.repartition(tasks, "part").sortWithinPartitions("part", "guest", "doc_id", "text").mapInPandas(_compare, RESULT)
