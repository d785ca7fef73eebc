"""Byte-level BPE token ids for whole columns of text, without tokenising a word twice.

Byte-level BPE never merges across the borders of its pre-tokens (a word with the space
before it, a number, a run of signs, white space). The borders are found for a whole
slice of texts at once, every different pre-token is encoded once by the ``tokenizers``
library, and the ids are put together from there. The result equals the library's own.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from riskframe.llm.textscan import U64, hash_spans, slices

SLICE_BYTES = 1 << 20
KNOWN_WORDS = 1_000_000  # pre-tokens a worker remembers; beyond that it starts afresh
LETTER, NUMBER, SPACE = 1, 2, 3


@cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or other (0) for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8, 0x110000)
    # The characters with the Unicode property White_Space.
    classes[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return classes


def pre_token_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in texts given as code points.

    The rules: English contractions ('s 't 're 've 'm 'll 'd) stand alone; runs of
    letters, of numbers and of other signs take one space before them; further white
    space forms a run of its own.
    """
    n = len(points)
    classes = character_classes()[points]
    first = np.zeros(n + 3, bool)
    first[offsets] = True
    start = first.copy()
    start[1:n] |= classes[1:] != classes[:-1]
    space = classes == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False

    quote = np.flatnonzero((points == ord("'")) & start[:n] & ~first[1 : n + 1])
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b)) & ~first[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start[:n])


class WordTokenizer:
    """Encodes slices of texts, keeping the ids of the pre-tokens it has met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values() if t.special]
        self.forget()

    def forget(self) -> None:
        # Sorted hashes and places in ``ends``, which take a fraction of the memory of a dict.
        self.hashes, self.entries = np.zeros(0, U64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)  # of all known pre-tokens, behind each other
        self.ends = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at, known = np.searchsorted(self.hashes, hashes), len(self.hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.entries = np.insert(self.entries, at, np.arange(known, known + len(hashes)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts behind each other, offsets of the texts in them)."""
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(points) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        starts = pre_token_starts(points, characters)
        ends = np.append(starts[1:], len(points))
        hashes = hash_spans(points.astype(U64) + U64(1), starts, ends)
        different, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, different)
        inside = at < len(self.hashes)
        inside[inside] = self.hashes[at[inside]] == different[inside]
        new = np.flatnonzero(~inside)
        if len(new):
            at = where[new]
            self._learn(different[new], [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        entry = self.entries[np.searchsorted(self.hashes, different)][which]
        begin = self.ends[entry]
        length = self.ends[entry + 1] - begin
        bounds = np.concatenate([[0], np.cumsum(length)])
        index = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], length)
        return self.ids[index], bounds[np.searchsorted(starts, characters)]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of a text column: (first row, ids behind each other, offsets). NULL counts as empty."""
        for first, end, data, offsets in slices(column, SLICE_BYTES):
            raw = data.tobytes()
            if any(s.encode() in raw for s in self.special):  # the library treats these strings in its own way
                texts = [raw[a:b].decode("utf-8") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
                yield first, np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])])
            else:
                yield first, *self.encode_slice(data, offsets)

