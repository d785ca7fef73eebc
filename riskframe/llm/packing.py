"""Pack tokenised documents into training sequences of fixed length, best fit first.

How many pieces there are of each length is all that a packing needs: at most
``capacity`` numbers, whatever the size of the corpus. The plan fills sequences from the
longest pieces down, each into the fullest sequence that still has room, and handles all
pieces of one length at once. Pieces then take their planned places by their rank among
those of the same length, which is a join, not a loop over documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.textscan import hand_over_texts
from riskframe.llm.word_tokens import WordTokenizer
from riskframe.session import materialize

END_OF_TEXT = 2
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Start positions of a document's pieces: all full but the first, which takes what is left over."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def _piece_rows(tokenizer_path: str, capacity: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([END_OF_TEXT], np.uint32)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, ids, offsets in tokenizer.encode(batch.column(1)):
                pieces = []
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = np.concatenate([ids[a:b], end]).astype("<u4")
                    starts = cut_points(len(own), capacity)
                    for piece, (s, e) in enumerate(zip(starts, [*starts[1:], len(own)], strict=True)):
                        pieces.append((doc_ids[first + k], piece, s, e - s, zlib.crc32(own[s:e])))
                columns = zip(*pieces, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [f.split()[0] for f in PIECE.split(", ")])

    return rows


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids with an end mark, cut into pieces of at most ``capacity``: place, length and checksum."""
    hand_over_texts(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("long"), F.col(text))
    return rows.mapInArrow(_piece_rows(tokenizer_path, capacity), PIECE)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Rows are (length, first rank, end rank, first sequence, pieces per sequence, offset):
    the piece of rank r goes to sequence ``first + (r - first rank) // per`` at
    ``offset + (r - first rank) % per * length``. Open sequences are kept as ranges of
    numbers by the room they have left, so the work depends on the capacity alone.
    """
    plan, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in sorted(r for r in room if r >= length):
            per = free // length
            while left and room[free]:
                start, n = room[free].pop()
                used = min(n, -(-left // per))
                placed = min(left, used * per)
                plan.append((length, rank, rank + placed, start, per, capacity - free))
                full, part = divmod(placed, per)
                for begin, k, rest in ((start, full, free - per * length), (start + full, int(part > 0), free - part * length), (start + used, n - used, free)):
                    if k and rest:
                        room.setdefault(rest, []).append((begin, k))
                rank, left = rank + placed, left - placed
                if n > used:
                    break
            if not left:
                break
        if left:
            per = capacity // length
            new = -(-left // per)
            plan.append((length, rank, rank + left, opened, per, 0))
            full, part = divmod(left, per)
            for begin, k, rest in ((opened, full, capacity - per * length), (opened + full, int(part > 0), capacity - part * length)):
                if k and rest:
                    room.setdefault(rest, []).append((begin, k))
            opened += new
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column (1 to ``capacity``).

    Ranks within a length are counted in parts and then shifted by the parts before, so
    that a length which very many pieces share never meets in one task. The table is
    read several times and should be a stored one.
    """
    spark = pieces.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    own = [F.col(c) for c in pieces.columns]
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*own), F.lit(parts)))
    counts = materialize(dealt.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    places = spark.createDataFrame(best_fit_plan(lengths, capacity), "length long, _from long, _to long, _first long, _per long, _base long")
    among = Window.partitionBy("length", "_part").orderBy(*own)
    ranked = dealt.withColumn("_rank", F.row_number().over(among) - 1).join(counts, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan's size is bounded by the capacity, so every task can hold all of it.
    placed = ranked.join(F.broadcast(places), "length").where("_rank >= _from AND _rank < _to")
    step = F.col("_rank") - F.col("_from")
    return placed.select(
        *own,
        (F.col("_first") + F.floor(step / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_base") + step % F.col("_per") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences as best fit gives.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 (of the little-endian 32-bit ids), sequence_id and offset there.
    Sequences are filled without gaps from offset 0. Only documents longer than
    ``capacity`` are cut. NULL and empty texts hold just the end mark; repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    ``tokenizer_path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(materialize(tokenized_pieces(documents, path, capacity, doc_id, text)), capacity)
