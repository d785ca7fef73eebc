"""Drop boilerplate lines with a log-template tree.

Lines are parsed like log messages by a tree of fixed depth: first by their number of
words, then by their leading words, where words with digits count as one variable field.
The remaining words are read in three fields, and a template leaves one of them open. Lines
that differ in one field only, say a name or a date, thus share a template.

A template that recurs across documents is boilerplate, and its lines are dropped. Copies
of a document repeat all of its lines without making them boilerplate, so a group of near
copies counts as one document. Each text has a sketch, a sample of its word sequences. In
a near copy almost the whole sketch recurs; in a text that shares a header, a footer or a
licence with others, enough of it is found nowhere else. Copies are left whole for a
near-duplicate join to find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textscan import MULTIPLIER, U64, hand_over_texts, mix, row_of, runs, slices, words
from riskframe.session import materialize

LEADING_WORDS = 3
FIELDS = 3
LEAST_DOCUMENTS = 3
# Short lines recur by chance: one of n words has to recur in SHORT_LINE / n documents.
SHORT_LINE = 18
SKETCH = 16  # sampled word sequences of a text
SEQUENCE = 5  # words in each
OWN = 5  # a text with so many samples of its own is no copy; near copies differ in about one of them
LEAST_SHARE = 0.05  # of the texts with a template; fewer may be copies whose sketches differ by chance
SALTS = mix(np.arange(1, SKETCH + 1, dtype=U64))
VARIABLE = U64(1)
DIGIT = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
LINE = "doc_id long, text_hash long, line int, words int, templates array<long>, sketch array<long>"


def line_templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, number in its text, templates, number of words) of every line with words.

    There is one column per field that a template leaves open; lines without words beyond
    the leading ones and one per field have one template, which is repeated.
    """
    starts, ends, hashes = words(data, offsets)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    hashes[digits[ends] > digits[starts]] = VARIABLE
    line_starts, line_ends = runs(data != 10, offsets)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = last > first
    line_starts, first, last = line_starts[filled], first[filled], last[filled]
    if not len(first):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros((0, FIELDS), np.int64), none
    size = last - first
    place = np.arange(len(hashes)) - np.repeat(first, size)
    total = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes + place.astype(U64) * MULTIPLIER), dtype=U64)])
    whole = total[last] - total[first]
    rest = np.maximum(size - LEADING_WORDS, 0)
    borders = [last - rest + rest * k // FIELDS for k in range(FIELDS + 1)]
    open_field = rest >= FIELDS
    salt = size.astype(U64) * MULTIPLIER
    templates = np.stack(
        [mix(np.where(open_field, whole - (total[b] - total[a]) + U64(k + 1), whole) + salt) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True))], axis=1
    )
    rows = row_of(line_starts, offsets)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    number = breaks[line_starts] - breaks[offsets[rows]]
    return rows, number, templates.view(np.int64), size


def text_sketches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, sketch) of every text with words: the least of its word sequences in each of SKETCH random orders."""
    starts, ends, hashes = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, SKETCH), np.int64)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    hashes[digits[ends] > digits[starts]] = VARIABLE
    rows = row_of(starts, offsets)
    sequences = hashes.copy()
    for k in range(1, SEQUENCE):  # sequences end with their text
        following = np.zeros(len(hashes), U64)
        following[:-k] = np.where(rows[k:] == rows[:-k], hashes[k:], U64(0))
        sequences = mix(sequences * MULTIPLIER + following)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    return rows[first], np.stack([np.minimum.reduceat(sequences ^ salt, first) for salt in SALTS], axis=1).view(np.int64)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every text, and one row with its sketch."""
    names = [f.split()[0] for f in LINE.split(", ")]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))

    for batch in batches:
        doc_ids, text_hashes = batch.column(0), batch.column(1)
        for start, _, data, offsets in slices(batch.column(2)):
            rows, number, templates, size = line_templates(data, offsets)
            at = pa.array(rows + start)
            yield pa.record_batch(
                [doc_ids.take(at), text_hashes.take(at), pa.array(number, pa.int32()), pa.array(size, pa.int32()), lists(templates), pa.nulls(len(at), pa.list_(pa.int64()))], names
            )
            rows, sketches = text_sketches(data, offsets)
            at, n = pa.array(rows + start), len(rows)
            yield pa.record_batch([doc_ids.take(at), text_hashes.take(at), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64())), lists(sketches)], names)


def _copied_texts(sketches: DataFrame) -> DataFrame:
    """(text_hash, copies) of the texts that have near copies: about how many texts their group holds."""
    samples = sketches.dropDuplicates(["text_hash"]).select("text_hash", F.explode("sketch").alias("sample"))
    shared = samples.groupBy("sample").agg(F.count("*").alias("texts")).where("texts > 1")
    counts = samples.join(shared, "sample").groupBy("text_hash").agg(F.sort_array(F.collect_list("texts")).alias("counts"))
    own = SKETCH - F.size("counts")
    return counts.where(own < OWN).select("text_hash", F.expr("counts[size(counts) div 2]").alias("copies"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by its lines without boilerplate and add ``n_dropped``, the number of dropped lines.

    A line is dropped if one of its templates occurs in at least ``least_documents``
    documents, where near copies count as one; lines of fewer than six words need more. All
    rows and other columns stay; a text may become empty. NULL stays NULL, and texts without
    such lines stay as they are.
    """
    hand_over_texts(documents.sparkSession)
    # The id only spreads the copies of a text over several tasks, so documents without one may share it.
    marked = documents.withColumn("_text_hash", F.xxhash64(text)).withColumn("_doc_id", F.coalesce(F.col(doc_id).cast("long"), F.lit(0)))
    rows = materialize(marked.select("_doc_id", "_text_hash", text).mapInArrow(_line_rows, LINE))
    copied = materialize(_copied_texts(rows.where("sketch IS NOT NULL").select("text_hash", "sketch")))
    lines = rows.where("line IS NOT NULL").drop("sketch")
    templates = lines.select("*", F.explode(F.array_distinct("templates")).alias("template"))
    weighed = lines.join(copied, "text_hash", "left").select("text_hash", "copies", "words", F.explode(F.array_distinct("templates")).alias("template"))
    held = weighed.groupBy("template", "text_hash").agg((1 / F.coalesce(F.first("copies"), F.lit(1))).alias("part"), F.first("words").alias("words"))
    spread = held.groupBy("template").agg(F.count("*").alias("texts"), F.sum("part").alias("documents"), F.first("words").alias("words"))
    enough = F.round("documents", 1) >= F.greatest(F.lit(least_documents), SHORT_LINE / F.col("words"))
    recurring = materialize(spread.where(enough & (F.col("documents") >= LEAST_SHARE * F.col("texts"))).select("template"))
    dropped = templates.join(recurring, "template").groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("_dropped"))
    dropped = materialize(dropped.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "_dropped"))
    joined = marked.join(dropped, ["_doc_id", "_text_hash"], "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("_dropped", k)), "\n")
    columns = [F.when(F.col("_dropped").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in documents.columns if c != "n_dropped"]
    return joined.select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
