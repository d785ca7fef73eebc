"""Token alignment against a plain version that works text by text."""

import hashlib
import os
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.token_alignment import align_documents, byte_level_bytes, merge_ends, piece_bytes

TEXTS = [
    "The quick brown fox, 12 times; it's done.\n\nNew line\twith tab.",
    "Grüße aus Köln – ça va? 你好 🙂 ",
    "  two spaces  and trailing  ",
    "a <|endoftext|> and <s> </s> <unk> are plain text here <0x41>",
    "a real ▁ sign is no space",  # the pieces spell a space there
    "",
    None,
    " ",
    "x",
    "\u0000 control \r\n",
    "word " * 3000 + "end",
    "é" * 700,
    "The quick brown fox, 12 times; it's done.\n\nNew line\twith tab.",
]


def plain_version(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    aligned = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelt_a = [byte_level_bytes(a.id_to_token(i)) for i in ids_a]
        spelt_b = [piece_bytes(b.id_to_piece(i)) for i in ids_b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            aligned.append((0, 0, [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in spelt_a]).tolist(), np.cumsum([len(x) for x in spelt_b]).tolist()
        links, groups, first_a, first_b = [], [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            last_a, last_b = bisect_right(ends_a, cut), bisect_right(ends_b, cut)
            groups.append((ids_a[first_a:last_a], ids_b[first_b:last_b]))
            links.append((ids_a[last_a - 1], ids_b[last_b - 1]))  # no token is empty, so one of each ends here
            first_a, first_b = last_a, last_b
        aligned.append((len(ids_a), len(ids_b), groups, links))
    count = Counter(link for *_, links in aligned for link in links)
    highest = Counter()
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    rows = []
    for n_a, n_b, groups, links in aligned:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), len(links), sum(count[i, j] == highest[j] for i, j in links), sum(count[link] for link in links), digest))
    return rows


def test_equals_plain_version(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "without id", None)]
    got = align_documents(spark.createDataFrame(rows, "doc_id long, text string, links string")).collect()
    expected = {i: r for (i, *_), r in zip(rows, plain_version([t for _, t, _ in rows]))}
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert expected[4] == (0, 0, 0, 0, 0, 0, "") and expected[3][0] > 0


def test_real_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = documents.select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in align_documents(documents).collect()}
    assert got == dict(zip([r.doc_id for r in rows], plain_version([r.text for r in rows])))


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("step", [1, 7, 10_000])
def test_stretches_do_not_change_the_links(step):
    draw = np.random.default_rng(3)
    a, b = (np.unique(np.append(draw.integers(1, 2000, 700), 2000)) for _ in range(2))
    links = merge_ends(a, b, np.union1d([0, 2000], np.arange(0, 2000, step)))
    shared = np.intersect1d(a, b)
    assert a[links[0]].tolist() == b[links[1]].tolist() == shared.tolist()
