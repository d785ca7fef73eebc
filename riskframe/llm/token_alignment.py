"""Align the tokens of two tokenizers over the same text.

Tokens of both end at byte offsets of one text. Where two end together they are linked,
and the text is cut into groups that hold the same bytes in either tokenizer. All texts of
a batch are merged at once: one NumPy vector holds for every text where it stands in both
token lists, each step moves all of them on by a token, and finished texts leave the vector.

How often two ids are linked in the whole corpus tells likely counterparts from chance
ones. Of two tokens that end together one is the end of the other, so at most as many
different pairs exist as both vocabularies have endings: their counts always fit a
broadcast, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textscan import hand_over_texts, slices
from riskframe.llm.word_tokens import WordTokenizer
from riskframe.session import materialize

#: Bytes of text per place in the vector of texts: longer texts take several places, so that no text is merged alone.
LANE_BYTES = 1024
SLICE_BYTES = 1 << 21
#: Pairs of ids are numbers: id of the first tokenizer times this, plus id of the second.
PAIR = 1 << 32

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


@cache
def _byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others counted up from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_bytes(entry: str) -> bytes:
    """The bytes of an entry of a byte-level vocabulary."""
    table = _byte_of_symbol()
    return b"".join(bytes([table[c]]) if c in table else c.encode() for c in entry)


def piece_bytes(piece: str) -> bytes:
    """The bytes of a SentencePiece piece: U+2581 is a space and <0xHH> a single byte."""
    single = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()


class Vocabulary:
    """The bytes of all ids behind each other, and where each id's bytes end."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of ids."""
        size = self.sizes[ids]
        shift = self.ends[ids] - (np.cumsum(size) - size)
        return self.data[np.arange(size.sum()) + np.repeat(shift, size)]


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the ends that they share, in order.

    ``borders`` cut the byte range into stretches, which are merged side by side. A step looks
    at the next end of either list in every stretch: equal ones are a link and a cut, and
    the list with the smaller end moves on.
    """
    a, b = (np.searchsorted(ends, borders[:-1], "right") for ends in (ends_a, ends_b))
    last_a, last_b = (np.searchsorted(ends, borders[1:], "right") for ends in (ends_a, ends_b))
    links_a, links_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        busy = (a < last_a) & (b < last_b)
        if not busy.all():
            a, b, last_a, last_b = a[busy], b[busy], last_a[busy], last_b[busy]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        equal = end_a == end_b
        links_a.append(a[equal])
        links_b.append(b[equal])
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group ends in it.

    ``cuts`` are the positions of the last token of every group; each group ends with a semicolon.
    """
    size_a, size_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    # Tokens of the first tokenizer move behind those of the second in earlier groups, and the other way round.
    place_a = np.arange(len(ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(ids_b)) + np.repeat(np.cumsum(size_a), size_b)
    ids, sign = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    sign[place_a[cuts_a]], sign[place_b[cuts_b]] = ord("|"), ord(";")
    numbers = np.arange(ids.max(initial=0) + 1)
    width = len(str(numbers[-1]))
    digits = numbers[:, None] // 10 ** np.arange(width - 1, -1, -1)
    length = np.maximum(1, (digits > 0).sum(axis=1)) + 1  # with the sign behind it
    signed = np.concatenate([(digits % 10 + ord("0")).astype(np.uint8), np.zeros((len(digits), 1), np.uint8)], axis=1)[ids]
    signed[:, width] = sign
    length = length[ids]
    text = signed[np.arange(width, -1, -1) < length[:, None]]
    return text, np.cumsum(length)[place_b[cuts_b]]


class Aligner:
    """Both tokenizers with the bytes of their ids. Special tokens in texts are plain text."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.words = WordTokenizer(byte_level_path)
        self.words.library.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        size = self.words.library.get_vocab_size()
        self.vocabulary_a = Vocabulary([byte_level_bytes(self.words.library.id_to_token(i) or "") for i in range(size)])
        self.vocabulary_b = Vocabulary([piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size())])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per tokenizer the ids and the token offsets of texts that start with a space."""
        ids_a, bounds_a = self.words.encode_slice(data, offsets)
        raw = data.tobytes()
        # The piece tokenizer puts the space there itself.
        lists = self.pieces.encode([raw[a + 1 : b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], num_threads=1)
        bounds_b = np.concatenate([[0], np.cumsum([len(ids) for ids in lists])])
        ids_b = np.concatenate([np.zeros(0, np.int64), *(np.array(ids, np.int64) for ids in lists)])
        return [ids_a.astype(np.int64), ids_b], [bounds_a, bounds_b]

    def align(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """For each text (n_a, n_b, n_groups, checksum of the groups, linked pairs); zeros where the tokens do not spell the text."""
        ids, bounds = self.encode(data, offsets)
        spelt = [self._spelt(i, b, v, data, offsets) for i, b, v in zip(ids, bounds, (self.vocabulary_a, self.vocabulary_b), strict=True)]
        good = spelt[0] & spelt[1]
        rows = [(0, 0, 0, "", [])] * len(good)
        if not good.any():
            return rows
        # From here on only texts that both tokenizers spell, behind each other.
        sizes = np.diff(offsets)[good]
        counts = [np.diff(b) for b in bounds]
        ids = [i[np.repeat(good, n)] for i, n in zip(ids, counts, strict=True)]
        counts = [n[good] for n in counts]
        ends = [np.cumsum(v.sizes[i]) for i, v in zip(ids, (self.vocabulary_a, self.vocabulary_b), strict=True)]
        text_ends = np.cumsum(sizes)
        borders = np.union1d(np.concatenate([[0], text_ends]), np.arange(0, text_ends[-1], LANE_BYTES))
        cuts_a, cuts_b = merge_ends(*ends, borders)
        written, group_ends = written_groups(*ids, cuts_a, cuts_b)
        pairs = ids[0][cuts_a] * PAIR + ids[1][cuts_b]
        last = np.searchsorted(cuts_a, np.cumsum(counts[0]) - 1) + 1  # every text ends with a cut
        first_group, first_byte, written = 0, 0, written.tobytes()
        for row, n_a, n_b, group in zip(np.flatnonzero(good).tolist(), counts[0].tolist(), counts[1].tolist(), last.tolist(), strict=True):
            byte = int(group_ends[group - 1])
            rows[row] = (n_a, n_b, group - first_group, hashlib.sha256(written[first_byte : byte - 1]).hexdigest(), pairs[first_group:group])
            first_group, first_byte = group, byte
        return rows

    @staticmethod
    def _spelt(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts the ids spell byte by byte; a lone space stands for an empty text and does not count."""
        total = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])[bounds]
        sizes = np.diff(offsets)
        good = (np.diff(total) == sizes) & (sizes > 1)
        own = vocabulary.spell(ids[np.repeat(good, np.diff(bounds))])
        differs = np.concatenate([[0], np.cumsum(own != data[np.repeat(good, sizes)])])
        stops = np.concatenate([[0], np.cumsum(sizes[good])])
        good[np.flatnonzero(good)] = np.diff(differs[stops]) == 0
        return good


def _aligned_rows(byte_level_path: str, piece_path: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, piece_path)
        names = [f.split()[0] for f in ALIGNED.split(", ")]
        kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64())]
        for batch in batches:
            texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), batch.column(1).cast(pa.large_string()).fill_null(""), pa.scalar(" ", pa.large_string()))
            for first, end, data, offsets in slices(texts, SLICE_BYTES):
                columns = zip(*aligner.align(data, offsets), strict=True)
                yield pa.record_batch([batch.column(0).slice(first, end - first), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)

    return rows


def _scored_rows(counts):
    """Per document, how many links are their second id's most frequent ones, and the sum of all their counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = counts.value
        for batch in batches:
            links = batch.column(batch.schema.get_field_index("links"))
            size = pc.list_value_length(links).to_numpy()
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            bounds = np.concatenate([[0], np.cumsum(size)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[bounds]) for x in (best, count)]
            kept = [batch.column(k) for k, name in enumerate(batch.schema.names) if name != "links"]
            names = [name for name in batch.schema.names if name != "links"]
            yield pa.record_batch([*kept, pa.array(size, pa.int64()), *map(pa.array, sums)], [*names, "n_links", "n_best", "count_sum"])

    return rows


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links of the corpus hold each pair of ids."""
    return aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare two tokenizations of every document.

    Columns: doc_id; n_a and n_b tokens of the byte-level and of the piece tokenizer;
    n_groups stretches of text that hold whole tokens of both; n_links token pairs that end
    together; n_best of them whose ids are linked more often than any other pair with the
    same second id (ties included); count_sum, how often the linked ids are linked in the
    whole corpus, summed over the links; groups_sha256 of the groups' ids.

    Both tokenizers read the text with a space before it. Texts that are NULL or empty, or
    that the tokens do not spell byte by byte, have zeros and an empty checksum. Every row
    gives one row, repeated ones too, and counts in the corpus; an empty table gives an empty
    result. Other columns are not read. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    hand_over_texts(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("long"), F.col(text))
    aligned = materialize(rows.mapInArrow(_aligned_rows(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), ALIGNED))
    counted = count_links(aligned).orderBy("pair").toPandas()
    pairs, count = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    highest = np.zeros(int((pairs % PAIR).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs % PAIR, count)
    counts = documents.sparkSession.sparkContext.broadcast((pairs, count, count == highest[pairs % PAIR]))
    kept = ", ".join(ALIGNED.split(", ")[:-1])
    scored = aligned.mapInArrow(_scored_rows(counts), f"{kept}, n_links long, n_best long, count_sum long")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
