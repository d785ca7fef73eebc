"""Kernels that run inside tasks, against brute force and exact round trips. All texts are made up."""

import gzip
import os
import random
import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import fingerprint, jaccard_join, line_templates, main_text, packing, textscan, warc
from riskframe.llm.pieces import SPACE, PieceModel, Segmenter
from riskframe.llm.word_tokens import WordTokenizer


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def random_texts(letters, number, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(number)]


def test_words_match_a_regular_expression():
    texts = [*random_texts("aB \t\n\x0b\x1cé漢\xa0", 300, 20), None, ""]
    found = []
    for _, _, data, offsets in textscan.slices(pa.array(texts), limit=64):
        starts, ends, _ = textscan.words(data, offsets)
        rows = textscan.row_of(starts, offsets)
        found += [[data[s:e].tobytes().decode() for s, e, r in zip(starts, ends, rows, strict=True) if r == k] for k in range(len(offsets) - 1)]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def test_token_ids_equal_the_library():
    own = WordTokenizer(tokenizer_file("byte_bpe_50k.json"))
    texts = [*random_texts("ab s'trevlmd  \n\t é1२,.!’一", 3000, 30), "", None, "<|endoftext|> a", "x" * 5000]
    expected = own.library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = [ids[a:b].tolist() for _, ids, offsets in own.encode(pa.array(texts)) for a, b in pairwise(offsets)]
    assert found == [e.ids for e in expected]


def test_best_fit_plan_places_every_piece_without_gaps_or_overlap():
    rng = random.Random(2)
    for capacity in (1, 7, 64):
        counts = {n: rng.randint(1, 40) for n in range(1, capacity + 1) if rng.random() < 0.7 or n == 1}
        used, placed = {}, dict.fromkeys(counts, 0)
        for length, low, high, first, per, base in packing.best_fit_plan(counts, capacity):
            assert placed[length] == low
            placed[length] = high
            for k in range(high - low):
                used.setdefault(first + k // per, []).append((base + k % per * length, length))
        assert placed == counts
        for places in used.values():
            places.sort()
            assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(places)) and sum(places[-1]) <= capacity
        total = sum(n * c for n, c in counts.items())
        assert len(used) <= -(-total // capacity) * 11 / 9 + 1


def test_n_best_segmentations_equal_all_segmentations_in_order():
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    segmenter = Segmenter(model, 3)

    def every(word):
        edges, found = model.edges(word), []

        def back(at, score):
            if at == 0:
                found.append(score)
            for start, _, own in edges[at] if at else []:
                back(start, score + own)

        back(len(word), 0.0)
        return sorted(found, reverse=True)

    for text in random_texts("abthe rin  .\n1é漢", 150, 9, seed=3):
        best = next(iter(segmenter.segment([text])))
        assert [s for s, _ in best] == pytest.approx(every(SPACE + text.replace(" ", SPACE))[:3] if text else [0.0])
        assert all(model.decode(ids) == text for _, ids in best)


def test_salvage_reader_recovers_records_behind_damage():
    records = [warc._page_record(k, f"http://example.com/{k}", "page " * k, None, "2020-01-01T00:00:00Z") for k in range(20)]
    data = warc.EMPTY_MEMBER.join(records)
    assert [r.payload for r in warc.read_records(data) if r.fields] == [b"page " * k for k in range(20)]
    start = data.index(records[5])
    broken = data[: start + 30] + b"\0\0\0\0" + data[start + 34 : -10]  # made-up damage: overwritten bytes and a cut end
    found = list(warc.read_records(broken))
    assert [warc.page_of(r.fields["warc-record-id"]) for r in found if r.fields] == [k for k in range(19) if k != 5]
    assert [r.start for r in found if r.problem] == [start, data.index(records[19])]
    plain = b"junk" + b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [(r.problem is None, r.payload) for r in warc.read_records(plain)] == [(False, b""), (True, b"hi")]
    assert list(warc.read_records(b"")) == []


def test_records_around_a_bad_one_in_the_same_member_are_kept():
    rng = np.random.default_rng(3)
    texts = [rng.bytes(3000).hex() for _ in range(30)]
    plain = [gzip.decompress(warc._page_record(k, "http://example.com", text, None, "2020-01-01T00:00:00Z")) for k, text in enumerate(texts)]

    def pages(data):
        return [warc.page_of(r.fields["warc-record-id"]) for r in warc.read_records(data) if not r.problem]

    # Made-up damage: a changed payload, a cut end, and overwritten bytes in the compressed member.
    changed = b"".join([*plain[:7], plain[7].replace(texts[7][:9].encode(), b"x" * 9), *plain[8:]])
    assert pages(gzip.compress(changed) + warc.write_record("warcinfo", {"WARC-Record-ID": warc.record_id(99)}, b"")) == [k for k in range(30) if k != 7] + [99]
    whole = gzip.compress(b"".join(plain))
    assert pages(whole) == list(range(30))
    assert pages(whole[: len(whole) // 2]) == list(range(len(pages(whole[: len(whole) // 2])))) and len(pages(whole[: len(whole) // 2])) >= 13
    broken = pages(whole[:-8] + b"\0" * 8)
    assert broken == list(range(30))


def test_peeled_differences_are_exact():
    rng = np.random.default_rng(4)
    for shared, left, right in ((0, 0, 0), (5, 1, 0), (50, 3, 4), (10, 300, 200)):
        digests = rng.integers(1, 2**63, shared + left + right).astype(np.uint64)
        a, b = np.sort(digests[: shared + left]), np.sort(np.concatenate([digests[:shared], digests[shared + left :]]))
        only_a, only_b = fingerprint.differing_digests(a, b)
        assert set(only_a) == set(a) - set(b) and set(only_b) == set(b) - set(a)


def test_linked_small_sets_share_a_listed_subset():
    for percent in (80, 85):
        for n in range(1, 15):
            for m in range(n, 15):
                least = jaccard_join.least_overlap(n, m, percent)
                links = [k for k in range(n + 1) if 100 * k >= percent * (n + m - k)]
                assert (min(links) if links else n + 1) == max(least, 0) or not links and least > n
                if links and not n == m == least:
                    assert (n, m, least) in jaccard_join.subset_plan(n, percent) and (n, m, least) in jaccard_join.subset_plan(m, percent)


def test_lines_that_differ_in_one_field_share_a_template():
    texts = ["Posted by Anna on page 12 of our big forum", "Posted by Anna on page 345 of our big forum", "Posted by Anna on page 7 of their old forum", "Something else is written in here by me now ok"]
    _, _, data, offsets = next(textscan.slices(pa.array(texts)))
    _, _, templates, _ = line_templates.line_templates(data, offsets)
    sets = [set(t.tolist()) for t in templates]
    assert sets[0] == sets[1] and sets[0] & sets[2] and not sets[0] & sets[3]


def test_main_text_leaves_out_what_is_around_the_article():
    page = """<title>T</title><script>var a="</p>";</script><nav><a href=/>Home</a></nav><div class="cookie-banner">We use cookies on this site.</div>
    <article><h1>Caf&eacute; &amp; bar</h1><p>It is open on all days   of the week, and
    has room for forty guests inside.<br>Come in.<p>Short.</p><aside>Read more about this.</aside></article>
    <section id="comments"><p>What a lovely place, we had a great time there!</p></section><footer>&copy; Example</footer>"""
    tree = main_text.main_text_tree()
    assert main_text.main_text(page, tree) == "Café & bar\nIt is open on all days of the week, and has room for forty guests inside. Come in.\nShort."
    assert main_text.main_text(None, tree) == main_text.main_text("", tree) == main_text.main_text("<p", tree) == ""


def test_ordinary_attributes_do_not_hide_an_article():
    paragraph = "The museum opens its new wing in June, with twelve rooms of paintings that were kept in the cellar for many years."
    tree = main_text.main_text_tree()
    for wrapper in (
        'div style="overflow: hidden"', 'div class="col hidden-print"', "div title='a hidden gem'", 'div class="content with-sidebar"', "div id=has-banner", "div data-class='ad'",
        'div hidden="until-found"', 'body class="cookie"', 'article class="shared hidden-xs"', "div class=loadMore",
    ):
        page = f'<{wrapper}><div class="article-header"><h1>A new wing</h1></div><p>{paragraph}</p></div>'
        assert main_text.main_text(page, tree) == f"A new wing\n{paragraph}", wrapper
    for wrapper in ("div hidden", "div class=x HIDDEN=''", 'div class="big cookie-banner"', "div id=siteFooter", "div role='navigation'", "div class='ad_slot-3'"):
        assert main_text.main_text(f"<{wrapper}><p>{paragraph}</p></div>", tree) == "", wrapper


def test_words_and_links_decide_without_telling_names():
    article = [
        "Why the old mill turns again",
        "For forty years the wheel of the mill stood still, until a group of pupils asked the owner whether they might repair it in their holidays.",
        "He said yes.",
        "They cleaned the stream, cut new boards for the wheel and greased its axle, and in September the first flour was ground in front of the whole village.",
    ]
    before = ["Start", "Village", "Our website uses cookies to work better.", "<a href='/c'>Agree</a>"]
    after = ["<a href='/m'>All mills</a>", "Cheap flour, today only", "Copyright Example Village"]
    tree = main_text.main_text_tree()
    for tag in ("div", "p"):
        page = "".join(f"<{tag}>{block}</{tag}>" for block in [*before, *article, *after])
        assert main_text.main_text(page, tree) == "\n".join(article)


def test_known_words_take_little_memory():
    own = WordTokenizer(tokenizer_file("byte_bpe_50k.json"))
    letters = str.maketrans("0123456789", "ghijklmnop")  # digits would part the words
    texts = pa.array([" ".join(f"{k:x}".translate(letters) for k in range(start, start + 5000)) for start in range(0, 100_000, 5000)])
    own.encode_slice(*next(textscan.slices(texts.slice(0, 1)))[2:])  # tables that do not depend on the words
    tracemalloc.start()
    for _ in own.encode(texts):
        pass
    taken, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert taken < 64 * 100_000
