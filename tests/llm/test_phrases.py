"""Phrase mining against a plain count of all word sequences."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskframe.llm import phrases
from riskframe.llm.phrases import Summary, mine_phrases


def plain_version(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * candidates[p[i : i + n]]}
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    draw = np.random.default_rng(5)
    words = ["The", "cat", "sat", "on", "mat", "Zürich", "a.b", "don't", " x", "dog,", "end.\r\n", "über\t", "é"]
    rows = [(lang, " ".join(draw.choice(words, 60, p=np.r_[0.3, np.full(12, 0.7 / 12)]))) for lang in ("en", "de", None) for _ in range(40)]
    return rows + [("en", None), ("en", ""), ("fr", " \t "), ("en", "cat" + " sat cat" * 2000), *rows[:5]]


@pytest.mark.parametrize("hashes", [500, 1 << 23])
def test_equals_plain_count(spark, monkeypatch, hashes):
    monkeypatch.setattr(phrases, "COUNTED_HASHES", hashes)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int")
    got = mine_phrases(table, least=10)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5
    assert sorted(map(tuple, got.collect())) == plain_version(rows, 10)
    assert sorted(map(tuple, mine_phrases(table, least=10, top=3).collect())) == plain_version(rows, 10, 3)


def test_real_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = plain_version(documents.select("lang", "text").collect(), 30)
    assert expected and sorted(map(tuple, mine_phrases(documents).collect())) == expected


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summary_never_loses_a_frequent_item():
    draw = np.random.default_rng(6)
    items = np.concatenate([np.repeat(np.arange(50), 10), draw.integers(100, 10**9, 5000)]).astype(np.uint32)
    draw.shuffle(items)
    summary = Summary(len(items), 10)
    for part in np.array_split(items, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.items) <= summary.capacity
    assert summary.lowered > 0
    survivors = summary.survivors()
    assert set(range(50)) <= set(survivors.tolist()) and len(survivors) < 1000
