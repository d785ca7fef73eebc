"""Operators on small tables with odd rows: NULLs, empty and repeated rows, clashing columns, empty tables.

All texts, urls and vectors are made up.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import fingerprint, jaccard_join, language, line_templates, main_text, neighbours, url_filter, warc
from riskframe.session import local_session


@pytest.fixture(scope="module")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sentence(rng, n):
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) for _ in range(n))


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["", None, " \n", "One", "one", "a b c", "A b c"]
    for n in (8, 9, 14, 40, 200):
        base = sentence(rng, n).split()
        for edits in (0, 0, 1, 2, 5):
            changed = list(base)
            for _ in range(edits):
                changed[rng.randrange(n)] = "new"
            texts += [" ".join(changed), " ".join(changed[:-1])]
    documents = spark.createDataFrame([(k + 5, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(documents, width=2, percent=80).collect()}

    sets = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k + 5] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_urls_follow_rules_and_model(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://WWW.Example.com/en/1?x#y", "https://a.example.com/en/", "http://badexample.com/en/", "http://best-casino.example.net/slots", "http://library.example.org/en/books", None, "no host", "x://?q"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, url_filter.train_url_model(url_filter.labelled_urls(spark)), rules).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows[:2]] == [("www.example.com", "/en/1"), ("a.example.com", "/en/")]
    assert [(r.host, r.path) for r in rows[5:]] == [("", "")] * 3
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None, None]
    assert [r.verdict for r in rows[:5]] == ["allow", "block", "allow", "block", "allow"]


def test_language_is_learned_and_letterless_texts_are_rejected(spark):
    rng = random.Random(6)
    words = {"aa": "thing other weather together".split(), "bb": "nicht schicht bericht gesicht".split()}
    rows = [(k, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for k in range(60) for lang in words]
    model = language.train_language_model(spark.createDataFrame(rows, "k int, text string, lang string"))
    asked = spark.createDataFrame([("weather thing", 0), ("bericht", 1), ("12 !", 2), (None, 3), ("", 4)], "text string, score int")
    found = language.identify_language(asked, model).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]
    assert [r.lang_accepted for r in found] == [True, True, False, False, False]
    assert language.train_language_model(spark.createDataFrame([], "text string, lang string")) is None


def test_copies_do_not_crowd_out_the_language_sample(spark):
    rows = [(f"text {k}", "aa") for k in range(40)] + [(f"text {k} copied", "bb") for k in range(8) for _ in range(200)]
    texts, labels = language.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), 10)
    assert len(set(zip(texts, labels, strict=True))) == len(texts)
    assert labels.count("bb") == 8 and 3 <= labels.count("aa") <= 20


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(7)
    notice = "All rights reserved by the owners of site"
    rows = [(k, f"{sentence(rng, 12)}\n{notice} {k}\n{sentence(rng, 9)}") for k in range(15)]
    copy = "\n".join(sentence(rng, 11) for _ in range(4))
    rows += [(k, copy) for k in range(20, 40)] + [(50, None), (51, ""), (0, rows[0][1])]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all(notice not in (r.text or "") and r.n_dropped == 1 and r.text.count("\n") == 1 for r in found if r.doc_id < 15)
    assert all(r.text == copy and r.n_dropped == 0 for r in found if 20 <= r.doc_id < 40)
    assert {r.doc_id: r.text for r in found if r.doc_id >= 50} == {50: None, 51: ""}


def test_shared_header_and_footer_go_and_near_copies_stay(spark):
    rng = random.Random(8)
    header, footer = "Welcome to the pages of our club", "Printed with kind permission of the club"
    bodies = {k: f"{sentence(rng, 12)}\n{sentence(rng, 14)}" for k in range(60)}
    rows = [(k, f"{header}\n{body}\n{footer}") for k, body in bodies.items()]
    lines = [sentence(rng, 20) for _ in range(8)]
    for k in range(100, 160):  # near copies: each has one word of its own
        changed = list(lines)
        changed[k % 8] += f" {chr(97 + k % 26)}{chr(97 + k // 26)}x"
        rows.append((k, "\n".join(changed)))
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == bodies | {k: text for k, text in rows if k >= 100}


def test_few_documents_suffice_for_long_lines_and_many_for_short_ones(spark):
    rng = random.Random(9)
    passage, short, rare = sentence(rng, 55), "Read on.", "Thank you."
    rows, kept = [], {}
    for k in range(40):
        lines = [sentence(rng, 15), *[passage] * (k < 3), *[short] * (k >= 10), *[rare] * (k < 4), sentence(rng, 15)]
        rows.append((k, "\n".join(lines)))
        kept[k] = "\n".join(line for line in lines if line not in (passage, short))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == kept


def test_nearest_vectors(spark):
    vectors = [(k, v) for k, v in enumerate(np.random.default_rng(8).normal(size=(300, 8)).round(3).tolist())]
    vectors += [(1000 + k, vectors[0][1]) for k in range(10)] + [(2000, [0.0] * 8), (2001, None), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [1000, 1001, 1002, 1003, 1004]
    good = {k: np.array(v) for k, v in vectors if k < 2000}
    hits = 0
    for query in (50, 100, 150, 200, 250):
        cosine = {k: v @ good[query] / np.linalg.norm(v) for k, v in good.items() if k != query}
        hits += len({r.vec_id for r in found if r.query_id == query} & set(sorted(cosine, key=lambda k: (-cosine[k], k))[:5]))
    assert hits >= 23


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 50)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 100)
    }
    assert found[1].payload_digest == warc.payload_digest(b"same") and found[1].url == "http://a/%20b"


def test_versions_meet_the_next_document(spark):
    texts = {7: "One line.\nTwo lines.\nThree lines.\nFour.", 3: "Else.", 9: None, 12: "One line.\nTwo lines.\nThree lines.\nFour."}
    found = {r.doc_id: r for r in fingerprint.fingerprint_versions(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    import hashlib

    for doc, following in ((3, 7), (7, 9), (9, 12), (12, 3)):
        expected = fingerprint.edited(texts[doc] or "", texts[following] or "")
        assert found[doc].edited_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert found[7].fingerprint == found[12].fingerprint != found[3].fingerprint
    assert 0 < found[7].near_edited < 1 and found[7].near_next == 0


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_documents(documents).count() == 0
    assert line_templates.drop_recurring_lines(documents).count() == 0
    assert fingerprint.fingerprint_versions(documents).count() == 0
    assert main_text.extract_main_text(documents.withColumn("html", F.lit(None).cast("string"))).count() == 0
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
