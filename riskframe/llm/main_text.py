"""Main text of web pages: flat text blocks classified by a decision tree.

A page is cut into text blocks at its block elements. Blocks in elements that are named as
menus, notices and the like are left out. What tells article text from the rest of the page
is how many words a block and its neighbours have, how much of them is link text, and
whether an article element holds them. The tree is trained on the small labelled table of
blocks in ``labelled_blocks``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskframe.llm.labelled_blocks import LABELLED_PAGES
from riskframe.llm.textscan import hand_over_texts

# Elements within a line of text; all others end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
RAW = "script|style|template|noscript|iframe|textarea|title|svg|math|select|object|canvas|audio|video"
# Elements around the page rather than in its article.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
ARTICLE = {"article", "main"}
# Class names, ids and roles that stand for menus, adverts, notices and comments.
FRAME_NAMES = (
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside widget related recommended cookie cookies consent notice alert dialog modal popup overlay newsletter subscribe "
    "signup login search share sharing social comment comments respond disqus pagination pager copyright disclaimer toolbar complementary contentinfo"
).split()
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/a-zA-Z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
# Words that may stand beside them in a longer name, as in site-header or nav-bar.
PLACE_NAMES = "site top bottom main global primary secondary left right bar box block container wrapper wrap inner list links item items unit slot buttons form text message".split()
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++)))?+")
WORD = re.compile(r"[A-Z]?[a-z]+|[^\W\d_]+")
FEATURES = ("words", "link share", "words before", "link share before", "words after", "link share after", "in article")


def _in_frame(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds text around the article. A header within the article belongs to it."""
    if tag in FRAME and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("body", "html"):
        return False
    values = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
    if values.get("hidden", "until-found").lower() != "until-found":  # such text is shown when searched for
        return True
    return tag not in ARTICLE and any(_names_frame(name) for key in ("class", "id", "role") for name in values.get(key, "").split())


@lru_cache(1 << 14)
def _names_frame(name: str) -> bool:
    """Whether a whole name stands for a frame: cookie-banner does, has-banner and article-header do not."""
    parts = {part.lower() for part in WORD.findall(name)}
    return not FRAME_WORDS.isdisjoint(parts) and parts <= FRAME_WORDS | PLACE_WORDS


FRAME_WORDS = frozenset(FRAME_NAMES)
PLACE_WORDS = frozenset(PLACE_NAMES)


def text_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, words in links, in frame, in article) of each block of a page, in page order.

    Character references are decoded and white space becomes single spaces. Comments,
    scripts, styles and other elements without text of the page are left out.
    """
    blocks, parts, links = [], [], []
    opened: list[tuple[str, bool, bool]] = []
    in_frame = in_article = in_link = False
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, len(text.split(" ")), len(unescape(" ".join(links)).split()), in_frame, in_article))
        parts.clear()
        links.clear()

    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            if in_link:
                links.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                parts.append(" ")
            if tag != "span" or not (token[4] or token[2]):
                continue
        else:
            end_block()
            in_link = False
        if tag in VOID:
            continue
        if token[2]:
            place = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag), None)
            if place is not None:
                _, in_frame, in_article = opened[place]
                del opened[place:]
        elif tag != "span":
            if tag == "p" and opened and opened[-1][0] == "p":
                _, in_frame, in_article = opened.pop()
            opened.append((tag, in_frame, in_article))
            in_frame = in_frame or _in_frame(tag, token[4], in_article)
            in_article = in_article or tag in ARTICLE
    parts.append(html[at:])
    end_block()
    return blocks


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row per block, in the order of FEATURES; before the first and after the last one there are no words."""
    own = np.array([(w, k / w) for _, w, k, _, _ in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.array([b[4] for b in blocks], float).reshape(-1, 1)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], around])


@dataclass
class Tree:
    """A binary decision tree: rows with ``feature <= threshold`` go to ``low``; a leaf has its share of main text."""

    share: float
    feature: int = -1
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.share)
        below, out = rows[:, self.feature] <= self.threshold, np.empty(len(rows))
        out[below], out[~below] = self.low.predict(rows[below]), self.high.predict(rows[~below])
        return out


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Tree:
    """Split by the feature and threshold that leave the least Gini impurity, ties to the earlier feature."""
    share = float(main.mean())
    best = (2 * share * (1 - share) * len(main) - 1e-9, None)
    if depth:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[:-1] + values[1:]) / 2:
                below = rows[:, feature] <= threshold
                impurity = sum(2 * p.mean() * (1 - p.mean()) * len(p) for p in (main[below], main[~below]))
                if impurity < best[0] - 1e-9:
                    best = (impurity, (feature, threshold, below))
    if best[1] is None:
        return Tree(share)
    feature, threshold, below = best[1]
    return Tree(share, feature, float(threshold), grow_tree(rows[below], main[below], depth - 1), grow_tree(rows[~below], main[~below], depth - 1))


@cache
def main_text_tree() -> Tree:
    """The tree trained on the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES:
        blocks = text_blocks("".join(markup for markup, _ in page))
        own = [label for _, label in page if label is not None]
        if len(blocks) != len(own):
            raise ValueError(f"{len(own)} labels for {len(blocks)} blocks")
        outside = [k for k, block in enumerate(blocks) if not block[3]]
        rows.append(block_features([blocks[k] for k in outside]))
        labels += [own[k] for k in outside]
    return grow_tree(np.vstack(rows), np.array(labels, float))


def main_text(html: str | None, tree: Tree) -> str:
    """The blocks outside frames that the tree takes for main text, one per line."""
    blocks = [block for block in text_blocks(html or "") if not block[3]]
    if not blocks:
        return ""
    return "\n".join(b[0] for b, share in zip(blocks, tree.predict(block_features(blocks)), strict=True) if share >= 0.5)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text`` and ``n_chars``: the page's main text and its number of characters.

    The whole page is read; all rows and other columns stay, but columns that are already
    called text or n_chars are replaced. NULL html and pages without main text give an
    empty text.
    """
    hand_over_texts(pages.sparkSession)
    tree = main_text_tree()
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column(len(kept)).to_pylist()]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, [*kept, "text", "n_chars"])

    schema = StructType([*(pages.schema[c] for c in kept), StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.select(*kept, html).mapInArrow(extract, schema)
