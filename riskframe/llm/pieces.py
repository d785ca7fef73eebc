"""N-best segmentation of text into SentencePiece pieces, and decoding.

The lattice of a text has an edge for every piece that occurs in it. A forward Viterbi
pass gives the best score up to every position. These scores are exact heuristics for an
A* search that goes backwards from the end, which therefore reaches the start by the
best segmentation first, then the second best, and so on.

No piece spans two characters that stand together in no piece, so a text falls apart
there into short words whose lattices are independent. Every different word is solved once
per task; the n best segmentations of the text combine those of the few words that lose
least by a change.

The score of a segmentation is the sum of its pieces' log-probabilities. A model trained by
merges has none: its scores are only the order of the merges. They are therefore estimated
from how often each piece occurs when the model's own encoder cuts all texts.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textscan import MULTIPLIER, U64, hand_over_texts, hash_spans, mix, slices

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0  # below the least score of a piece, for characters without one
UNUSED = -1e8  # longer pieces with a lower score are never chosen
LONGEST_TABLE = 24  # longer words are solved one by one
KNOWN_WORDS = 500_000
# A word with the spaces before it; spaces at the end of a text belong to its last word.
SPACED_WORD = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")
COUNTED_BYTES = 1 << 25  # of text, whose different words are held at a time to be encoded once
SEGMENTATION = "doc_id long, rank int, n_pieces long, score double, ids_crc32 long, round_trip boolean, ids array<int>, decoded string"


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback, and their scores: those given for every id, else the model's own."""

    def __init__(self, path: str, scores: Sequence[float] | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        normal = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if scores is not None:
            normal = [(piece, i, float(scores[i]) if own > UNUSED or len(piece) == 1 else own) for piece, i, own in normal]
        self.unknown = min(score for *_, score in normal if score > UNUSED) - UNKNOWN_PENALTY
        # Single characters can always be used, so that a piece's id goes before raw bytes.
        self.pieces = {p: (i, max(score, self.unknown)) for p, i, score in normal if score > UNUSED or len(p) == 1}
        self.longest = max(map(len, self.pieces))
        surface = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            surface[i] = bytes([value])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_ends = np.concatenate([[0], np.cumsum([len(s) for s in surface])])

        letters = sorted({c for p in self.pieces for c in p})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = range(1, len(letters) + 1)
        self.together = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        # Every task loads the model, so pieces of one length are hashed together.
        by_length: dict[int, list[str]] = {}
        for piece in self.pieces:
            by_length.setdefault(len(piece), []).append(piece)
        hashes = []
        for own in by_length.values():
            points = np.array([[ord(c) for c in piece] for piece in own])
            known = self.letter[points]
            self.together[known[:, :-1], known[:, 1:]] = True
            hashes.append(_table_hash(points.astype(U64))[-1][:, 0])
        found = np.concatenate(hashes)
        order = np.argsort(found)
        ids, scores = zip(*(self.pieces[piece] for own in by_length.values() for piece in own), strict=True)
        self.hashes, self.hash_ids, self.hash_scores = found[order], np.array(ids, np.int32)[order], np.array(scores)[order]

    def edges(self, word: str) -> list[list[tuple[int, int, float]]]:
        """For every end position, the (start, id, score) of the pieces that end there; id -1 stands for raw bytes."""
        found = [[] for _ in range(len(word) + 1)]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                if piece := self.pieces.get(word[start:end]):
                    found[end].append((start, *piece))
            if word[end - 1] not in self.pieces:
                found[end].append((end - 1, -1, self.unknown))
        return found

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` segmentations with the largest sums of scores, best first, as (score, ids)."""
        edges = self.edges(word)
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + score for start, _, score in edges[end])
        order, found = count(), []
        # Entries: (-(best score of a whole segmentation with this ending), tie-break, position, score of the ending, its ids).
        heap = [(-best[-1], next(order), len(word), 0.0, None)]
        while heap and len(found) < n:
            _, _, at, behind, ending = heapq.heappop(heap)
            if at == 0:
                ids = []
                while ending:
                    (start, end, piece), ending = ending
                    ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[start:end].encode()]
                found.append((behind, ids))
                continue
            for start, piece, score in edges[at]:
                heapq.heappush(heap, (-(best[start] + score + behind), next(order), start, score + behind, ((start, at, piece), ending)))
        return found

    def solve(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentations of many words of one length, given as rows of code points.

        Returns their scores, what the second best loses (inf without one), their ids
        behind each other and how many ids each has. All characters must have pieces.
        """
        m, n = words.shape
        hashes = _table_hash(words.astype(U64))
        forward, backward = np.full((n + 1, m), -np.inf), np.full((n + 1, m), -np.inf)
        forward[0] = backward[n] = 0
        score, piece = {}, {}
        for size in range(1, min(n, self.longest) + 1):
            at = np.minimum(np.searchsorted(self.hashes, hashes[size - 1]), len(self.hashes) - 1)
            known = self.hashes[at] == hashes[size - 1]
            scores, ids = np.where(known, self.hash_scores[at], -np.inf), np.where(known, self.hash_ids[at], -1)
            for start in range(n - size + 1):
                score[start, start + size], piece[start, start + size] = scores[:, start], ids[:, start]
        came = np.zeros((n + 1, m), np.int64)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                total = forward[start] + score[start, end]
                better = total > forward[end]
                forward[end][better], came[end][better] = total[better], start
        for start in range(n - 1, -1, -1):
            for end in range(start + 1, min(n, start + self.longest) + 1):
                np.maximum(backward[start], score[start, end] + backward[end], out=backward[start])
        chosen, at, rows = np.full((m, n), -1, np.int32), np.full(m, n), np.arange(m)
        used = np.zeros((n + 1, n + 1, m), bool)
        while len(rows := rows[at[rows] > 0]):
            start = came[at[rows], rows]
            used[start, at[rows], rows] = True
            at[rows] = start
        second = np.full(m, -np.inf)
        for (start, end), scores in score.items():
            on = used[start, end]
            chosen[on, start] = piece[start, end][on]
            np.maximum(second, np.where(on, -np.inf, forward[start] + scores + backward[end]), out=second)
        taken = chosen >= 0
        return forward[n], forward[n] - second, chosen[taken], taken.sum(axis=1)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; the space put before every text is taken off again."""
        begin = self.surface_ends[ids]
        length = self.surface_ends[ids + 1] - begin
        done = np.cumsum(length)
        index = np.arange(done[-1] if len(done) else 0) + np.repeat(begin - done + length, length)
        return self.surface[index].tobytes().decode("utf-8", "replace")[1:]


def _table_hash(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of all parts of rows of characters: entry k has those of k + 1 characters, one column per start."""
    current, found = np.zeros(words.shape, U64), []
    for size in range(1, words.shape[1] + 1):
        current = current[:, : words.shape[1] - size + 1] * MULTIPLIER + words[:, size - 1 :] + U64(1)
        found.append(mix(current))
    return found


class Segmenter:
    """Segments whole texts, keeping what it has found out about every word."""

    def __init__(self, model: PieceModel, n: int):
        self.model, self.n = model, n
        self.alternatives = lru_cache(1 << 16)(lambda word: model.n_best(word, n))
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.score, self.loss = np.zeros(0), np.zeros(0)

    def _learn(self, hashes: np.ndarray, text: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        lengths = ends - starts
        alone = (self.model.letter[points[starts]] == 0) | (lengths > LONGEST_TABLE)
        for size in np.unique(lengths[~alone]):
            own = np.flatnonzero(~alone & (lengths == size))
            self._keep(hashes[own], *self.model.solve(points[starts[own][:, None] + np.arange(size)]))
        for k in np.flatnonzero(alone):
            best, *others = self.model.n_best(text[starts[k] : ends[k]], 2)
            loss = best[0] - others[0][0] if others else np.inf
            self._keep(hashes[k : k + 1], np.array([best[0]]), np.array([loss]), np.array(best[1], np.int32), np.array([len(best[1])]))

    def _keep(self, hashes: np.ndarray, score: np.ndarray, loss: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(hashes.tolist(), range(len(self.score), len(self.score) + len(hashes)), strict=True))
        self.score, self.loss = np.concatenate([self.score, score]), np.concatenate([self.loss, loss])
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def segment(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For every text its ``n`` best segmentations as (score, ids), best first. An empty text has one without pieces."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        text = "".join(marked)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in marked])])
        letters = self.model.letter[points]
        first = np.ones(len(points) + 1, bool)
        first[1:-1] = ~self.model.together[letters[:-1], letters[1:]]
        first[bounds] = True
        starts = np.flatnonzero(first[:-1])
        ends = np.append(starts[1:], len(points))
        hashes = hash_spans(points.astype(U64) + U64(1), starts, ends)
        different, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = np.array([h not in self.known for h in different.tolist()], bool)
        if new.any():
            self._learn(different[new], text, points, starts[where[new]], ends[where[new]])
        entry = np.fromiter(map(self.known.__getitem__, different.tolist()), np.int64, len(different))[which]
        begin = self.ends[entry]
        length = self.ends[entry + 1] - begin
        done = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(begin - done[:-1], length)]
        edges = np.searchsorted(starts, bounds)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own, loss = ids[done[a] : done[b]], self.loss[entry[a:b]]
            least = np.argsort(loss, kind="stable")[: self.n - 1] if b - a < self.n else np.sort(np.argpartition(loss, self.n - 2)[: self.n - 1]) if self.n > 1 else []
            yield self._combine(float(self.score[entry[a:b]].sum()), own, [(done[a + k] - done[a], done[a + k + 1] - done[a], text[starts[a + k] : ends[a + k]]) for k in least if np.isfinite(loss[k])])

    def _combine(self, score: float, ids: np.ndarray, changes: list[tuple[int, int, str]]) -> list[tuple[float, np.ndarray]]:
        """The n best texts from the n best of each word that may change; the others keep their best."""
        best: list[tuple[float, tuple]] = [(0.0, ())]
        for begin, end, word in changes:
            options = self.alternatives(word)
            both = [(loss + options[0][0] - s, made + ((begin, end, new),) * (k > 0)) for loss, made in best for k, (s, new) in enumerate(options)]
            best = sorted(both, key=lambda x: x[0])[: self.n]
        found = []
        for loss, made in best:
            parts, at = [], 0
            for begin, end, new in sorted(made, key=lambda x: x[0]):
                parts += [ids[at:begin], np.array(new, np.int32)]
                at = end
            found.append((score - loss, np.concatenate([*parts, ids[at:]])))
        return found


def piece_log_probabilities(documents: DataFrame, model_path: str, text: str = "text") -> np.ndarray:
    """The log-probability of every piece id, from its count over all whole texts as the model's encoder cuts them.

    Every count is one higher, so that pieces which never occur stay possible; without
    texts all are equal. Tasks count on their own, and one row per piece reaches the driver.
    Pieces have spaces at their start only, so each different word is encoded once and
    its pieces count as often as it occurs.
    """
    from sentencepiece import SentencePieceProcessor

    size = SentencePieceProcessor(model_file=model_path).get_piece_size()

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = SentencePieceProcessor(model_file=model_path), np.zeros(size, np.int64)
        words, held = Counter(), 0

        def encode_words() -> None:
            found = model.encode([word[1:] for word in words], num_threads=1)  # the encoder puts one space before
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(ids) for ids in found])
            np.add.at(counts, np.fromiter((i for ids in found for i in ids), np.int64, len(times)), times)
            words.clear()

        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                raw = data.tobytes()
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    words.update(SPACED_WORD.findall(" " + raw[a:b].decode()))
                held += len(raw)
                if held > COUNTED_BYTES:
                    encode_words()
                    held = 0
        encode_words()
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    hand_over_texts(documents.sparkSession)
    rows = documents.select(F.col(text)).mapInArrow(count_pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(size)
    counts[[r["piece"] for r in rows]] += [r["n"] for r in rows]
    return np.log(counts / counts.sum())


def segment_documents(
    documents: DataFrame, model_path: str | None = None, n: int = 3, doc_id: str = "doc_id", text: str = "text", scores: Sequence[float] | None = None, with_text: bool = True
) -> DataFrame:
    """Encode every whole text in its ``n`` best ways and decode each again.

    One row per segmentation: doc_id, rank (from 1), n_pieces, score (sum over the
    pieces), ids_crc32 (of the little-endian 32-bit ids), round_trip (whether the
    decoded text equals the original; it does unless the text holds the character that
    stands for spaces), ids (the pieces in order) and decoded (the text made of them; left out
    without ``with_text``). NULL and empty texts have one segmentation without pieces; short
    texts may have fewer than ``n``. Every row is segmented on its own, repeated ones too; an
    empty table gives an empty result, and further columns are ignored. ``scores`` has the
    log-probability of every piece id; without it they are those of :func:`piece_log_probabilities`
    over the documents. ``model_path`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    hand_over_texts(documents.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = piece_log_probabilities(documents, path, text) if scores is None else np.asarray(scores, float)
    schema = SEGMENTATION if with_text else SEGMENTATION.removesuffix(", decoded string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(path, known)
        segmenter = Segmenter(model, n)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, _, data, offsets in slices(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                found, pieces, made = [], [], []
                for k, best in enumerate(segmenter.segment(texts)):
                    for rank, (score, ids) in enumerate(best, 1):
                        pieces.append(ids.astype("<i4"))
                        decoded = model.decode(ids)
                        found.append((doc_ids[first + k], rank, len(ids), score, zlib.crc32(pieces[-1]), decoded == texts[k]))
                        if with_text:
                            made.append(decoded)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.bool_())
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))))
                if with_text:
                    columns.append(pa.array(made, pa.string()))
                yield pa.record_batch(columns, [f.split()[0] for f in schema.split(", ")])

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(rows, schema)
