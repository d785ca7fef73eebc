"""Segmentation of whole tables into pieces, checked against the model's own encoder and a count by hand. All texts are made up."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm import pieces
from riskframe.llm.pieces import PieceModel, piece_log_probabilities, segment_documents
from riskframe.session import local_session

TEXTS = [
    "The weather in the mountains changed before the evening, and the children went home.",
    "Children in the mountains went to the evening market before the weather changed.",
    "Zoë paid 12,50 € for   two coffees\n\tand left — 漢字 \U0001f600.",
    "the the the",
    "x",
    "",
    None,
    "the the the",
    "home before evening " * 20_000,
    "   ",
    "  led by two spaces and followed by three   ",
    "a▁b ▁ c",
]


@pytest.fixture(scope="module")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, 9, 0.5) for k, t in enumerate(TEXTS)], "doc_id long, text string, rank int, score double")


def test_log_probabilities_count_all_texts(documents, path):
    encoder = SentencePieceProcessor(model_file=path)
    counts = Counter(i for t in TEXTS if t for i in encoder.encode(t))
    size = encoder.get_piece_size()
    found = piece_log_probabilities(documents, path)
    expected = [math.log((counts[i] + 1) / (counts.total() + size)) for i in range(size)]
    assert found == pytest.approx(expected)
    assert np.exp(piece_log_probabilities(documents.limit(0), path)) == pytest.approx(np.full(size, 1 / size))


def test_tables_are_segmented_whole(documents, path):
    found = segment_documents(documents, path).collect()
    by_text = {k: sorted((r for r in found if r["doc_id"] == k), key=lambda r: r["rank"]) for k in range(len(TEXTS))}
    assert all(r["round_trip"] == ("▁" not in TEXTS[k]) for k, rows in by_text.items() for r in rows if TEXTS[k])
    assert [[(r["rank"], r["n_pieces"]) for r in by_text[k]] for k in (5, 6)] == [[(1, 0)]] * 2
    assert [r[1:] for r in by_text[3]] == [r[1:] for r in by_text[7]]
    assert all(a["score"] >= b["score"] for rows in by_text.values() for a, b in zip(rows, rows[1:], strict=False))
    assert segment_documents(documents.limit(0), path).count() == 0

    # The best of common words is what the encoder makes of them, and its score the sum of their log-probabilities.
    scores, encoder = piece_log_probabilities(documents, path), SentencePieceProcessor(model_file=path)
    for k in (0, 1, 3, 8):
        ids = encoder.encode(TEXTS[k])
        assert by_text[k][0]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        assert by_text[k][0]["score"] == pytest.approx(scores[ids].sum())


def test_best_segmentations_equal_all_paths(documents, path):
    model = PieceModel(path, piece_log_probabilities(documents, path))

    def every(edges, at, score):
        if at == 0:
            return [score]
        return [s for start, _, own in edges[at] for s in every(edges, start, score + own)]

    for word in ("▁weather", "▁evening", "xqz", "▁é漢\U0001f600"):
        assert [s for s, _ in model.n_best(word, 4)] == pytest.approx(sorted(every(model.edges(word), len(word), 0.0), reverse=True)[:4])


def test_segmentations_hold_their_pieces_and_decoded_text(documents, path):
    encoder, scores = SentencePieceProcessor(model_file=path), piece_log_probabilities(documents, path)
    model, texts = PieceModel(path, scores), dict(enumerate(TEXTS))
    rows = segment_documents(documents.where("doc_id <> 8"), path, scores=scores).collect()
    for r in rows:
        assert r["n_pieces"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4"))
        assert r["decoded"] == encoder.decode(r["ids"]) == (texts[r["doc_id"]] or "").replace("▁", " ")
    for k in (0, 1, 2, 3, 4):  # the whole text searched at once
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["rank"])
        assert len({tuple(r["ids"]) for r in own}) == len(own)
        assert [r["score"] for r in own] == pytest.approx([s for s, _ in model.n_best("▁" + TEXTS[k].replace(" ", "▁"), 3)])


def test_loading_a_model_hashes_pieces_of_one_length_together(path, monkeypatch):
    calls, table_hash = [], pieces._table_hash
    monkeypatch.setattr(pieces, "_table_hash", lambda words: calls.append(words.shape[0]) or table_hash(words))
    model = PieceModel(path)
    assert len(calls) <= model.longest and sum(calls) == len(model.pieces) == len(model.hashes)
    hashes = [int(table_hash(np.array([[ord(c) for c in piece]], np.uint64))[-1][0, 0]) for piece in list(model.pieces)[::500]]
    assert model.hash_ids[np.searchsorted(model.hashes, np.array(hashes, np.uint64))].tolist() == [i for i, _ in list(model.pieces.values())[::500]]


def test_text_can_be_left_out(documents, path):
    full, without = (segment_documents(documents, path, 2, with_text=with_text) for with_text in (True, False))
    assert without.columns == [c for c in full.columns if c != "decoded"]
    assert sorted(without.collect()) == sorted(full.drop("decoded").collect())
