"""Main text of web pages.

A page is flattened into text blocks. Each block is described by its number of
words and its link density, those of its neighbours, and where it stands: inside
an article, or inside a menu, footer, advert and the like. A decision tree,
trained on the small labelled table below, tells article text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves when another of their kind begins.
SELF_ENDING = frozenset("p li dt dd td th tr option".split())
#: Elements without readable text.
UNREAD = frozenset("head script style template noscript svg math iframe object canvas select textarea button title".split())
#: Elements and class, id or role words that mark a part of the page beside the article.
BESIDE = frozenset("nav header footer aside form menu dialog".split())
BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|"
    r"aside|widget|related|recommended|share|social|subscribe|newsletter|signup|login|search|cookies?|consent|notice|"
    r"alert|popup|modal|overlay|disclaimer|comments?|replies|respond|disqus|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: Class words that say what a part has or lacks, not what it is.
HAS_OR_LACKS = re.compile(r"(?<![^\s_-])(?:no|has|with|without)[_-]\S*", re.I)
#: Marks that hold even for most of a page's text: a short post may have long comments.
COMMENTS = re.compile(r"comments?|replies|respond|disqus", re.I)
MAIN = frozenset(("article", "main"))
#: A tag that the end of the page cuts off; the parser would take it for text.
CUT_OFF_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")

FEATURES = ("words", "link density", "words before", "density before", "words after", "density after", "beside", "place")
#: Labelled blocks: the features in order, then 1 for article text. ``place`` is 1 inside an article, 0 on a page that
#: marks no article, -1 outside the article of a page that has one.
LABELLED = (
    (60, 0.00, 40, 0.00, 55, 0.00, 0, 1, 1),
    (3, 0.00, 60, 0.00, 45, 0.00, 0, 1, 1),
    (1, 0.00, 9, 0.00, 0, 0.00, 0, 1, 1),
    (8, 0.00, 6, 1.00, 70, 0.00, 0, 1, 1),
    (5, 1.00, 50, 0.00, 50, 0.00, 0, 1, 1),
    (2, 0.50, 0, 0.00, 3, 0.00, 0, 1, 1),
    (80, 0.05, 70, 0.00, 1, 1.00, 0, 1, 1),
    (45, 0.00, 30, 0.00, 60, 0.10, 0, 0, 1),
    (25, 0.10, 50, 0.00, 12, 0.00, 0, 0, 1),
    (14, 0.00, 40, 0.00, 35, 0.00, 0, 0, 1),
    (120, 0.20, 5, 0.00, 8, 1.00, 0, 0, 1),
    (6, 0.00, 3, 1.00, 90, 0.00, 0, 0, 1),
    (4, 0.00, 60, 0.00, 70, 0.00, 0, 0, 1),
    (4, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1),
    (7, 0.00, 0, 0.00, 60, 0.00, 0, 0, 1),
    (90, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1),
    (30, 0.00, 20, 0.00, 1, 0.00, 0, 0, 1),
    (22, 0.00, 60, 0.00, 2, 1.00, 0, 0, 1),
    (18, 0.00, 18, 0.00, 0, 0.00, 0, 0, 1),
    (16, 0.10, 2, 1.00, 3, 0.00, 0, 0, 1),
    (35, 0.00, 1, 0.00, 1, 0.00, 0, 0, 1),
    (3, 0.00, 0, 0.00, 18, 0.00, 0, 0, 1),
    (3, 0.00, 4, 1.00, 20, 0.00, 0, 0, 1),
    (2, 0.00, 18, 0.00, 0, 0.00, 0, 0, 0),
    (1, 0.00, 30, 0.00, 0, 0.00, 0, 0, 0),
    (2, 0.00, 17, 0.00, 2, 1.00, 0, 0, 0),
    (4, 1.00, 1, 1.00, 12, 0.00, 0, 0, 0),
    (4, 0.90, 30, 0.00, 20, 0.00, 0, 0, 0),
    (2, 1.00, 0, 0.00, 4, 0.00, 0, 0, 0),
    (5, 1.00, 0, 0.00, 60, 0.00, 0, 0, 0),
    (3, 1.00, 70, 0.00, 0, 0.00, 0, 0, 0),
    (1, 1.00, 1, 1.00, 1, 1.00, 0, 0, 0),
    (3, 1.00, 2, 1.00, 40, 0.00, 0, 0, 0),
    (12, 0.90, 8, 0.80, 9, 1.00, 0, 0, 0),
    (30, 0.80, 20, 0.90, 25, 0.90, 0, 0, 0),
    (4, 0.00, 2, 1.00, 3, 1.00, 0, 0, 0),
    (5, 0.00, 3, 0.00, 0, 0.00, 0, 0, 0),
    (1, 1.00, 1, 1.00, 1, 1.00, 1, -1, 0),
    (9, 0.00, 1, 1.00, 8, 0.00, 1, -1, 0),
    (70, 0.00, 60, 0.00, 5, 0.00, 1, 1, 0),
    (40, 0.00, 1, 1.00, 50, 0.00, 1, 0, 0),
    (6, 0.20, 60, 0.00, 40, 0.00, 1, 1, 0),
    (25, 0.00, 80, 0.00, 0, 0.00, 1, -1, 0),
    (15, 0.10, 50, 0.00, 60, 0.00, 0, -1, 0),
    (50, 0.00, 3, 0.00, 4, 0.00, 0, -1, 0),
    (2, 0.00, 2, 1.00, 70, 0.00, 0, -1, 0),
)


class _Blocks(HTMLParser):
    """Collects blocks with the parts of the page that they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, bool, bool, tuple[int, ...]]] = []  # tag, unread, beside, in article, marked parts
        self.parts = 0  # parts marked as beside the article, unless they hold most of the text
        self.text: list[str] = []
        self.linked: list[str] = []
        self.link = False

    def _state(self) -> tuple[bool, bool, bool, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, False, False, ())

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, beside, main, parts = self._state()
            self.blocks.append((text, text.count(" ") + 1, len("".join(self.linked).split()), beside, main, parts))
        self.text, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag in VOID:
            return
        while self.open and (self.open[-1][0] == "p" or tag in SELF_ENDING and self.open[-1][0] == tag):
            self.open.pop()
        self.link = False
        unread, beside, main, parts = self._state()
        named = HAS_OR_LACKS.sub(" ", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag not in ("html", "body"):
            unread = unread or tag in UNREAD
            marks = " ".join(BESIDE_WORDS.findall(named))
            beside = beside or tag in BESIDE - {"form"} or bool(COMMENTS.search(marks)) or any(k == "hidden" for k, _ in attrs)
            if marks or tag == "form":
                parts = (*parts, self.parts)
                self.parts += 1
        self.open.append((tag, unread, beside, main or tag in MAIN, parts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag in INLINE:
            return
        self.end_block()
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if depth is not None:
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)
            if self.link:
                self.linked.append(data)


def blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, linked words, beside, in article) of every text block, in page order.

    A part whose name or form marks it as beside the article is none if it holds most of the page's unlinked words.
    """
    parser = _Blocks()
    parser.feed(CUT_OFF_TAG.sub("", html))
    parser.close()
    parser.end_block()
    held = [0] * parser.parts
    for _, words, linked, _, _, parts in parser.blocks:
        for part in parts:
            held[part] += words - linked
    most = sum(words - linked for _, words, linked, *_ in parser.blocks) / 2
    return [(*block, beside or any(held[p] <= most for p in parts), main) for *block, beside, main, parts in parser.blocks]


def describe(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """The features of every block."""
    words = np.array([b[1] for b in found], float)
    density = np.minimum(1, np.array([b[2] for b in found], float) / words)
    beside, main = np.array([b[3] for b in found], float), np.array([b[4] for b in found], float)
    # an article element beside the article, such as a comment, does not tell where the article is
    place = np.where(main > 0, 1, -1 if (main > beside).any() else 0)
    before, after = lambda x: np.append(0, x[:-1]), lambda x: np.append(x[1:], 0)
    return np.stack([words, density, before(words), before(density), after(words), after(density), beside, place], 1)


def grow(x: np.ndarray, y: np.ndarray) -> tuple | float:
    """A decision tree (feature, limit, tree up to the limit, tree above it), split by Gini impurity down to pure leaves."""
    best = None
    for f in range(x.shape[1]) if 0 < y.mean() < 1 else ():
        values = np.unique(x[:, f])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= limit
            p, q = y[low].mean(), y[~low].mean()
            impurity = low.sum() * p * (1 - p) + (~low).sum() * q * (1 - q)
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, limit, low)
    if best is None:
        return float(y.mean())
    _, f, limit, low = best
    return f, float(limit), grow(x[low], y[low]), grow(x[~low], y[~low])


def judge(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """The tree's value for every row of ``x``."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, limit, low, high = tree
    return np.where(x[:, f] <= limit, judge(low, x), judge(high, x))


def trained_tree() -> tuple | float:
    table = np.array(LABELLED, float)
    # where the article stands tells most, so ties between splits go to the last features
    order = np.arange(len(FEATURES))[::-1]
    return _renamed(grow(table[:, order], table[:, -1]), order)


def _renamed(tree: tuple | float, order: np.ndarray) -> tuple | float:
    if isinstance(tree, float):
        return tree
    return int(order[tree[0]]), tree[1], _renamed(tree[2], order), _renamed(tree[3], order)


def article(html: str, tree: tuple | float) -> str:
    """The blocks that the tree takes for article text, one per line."""
    found = blocks(html)
    return "\n".join(b[0] for b, p in zip(found, judge(tree, describe(found))) if p >= 0.5) if found else ""


def main_text(html: Column) -> Column:
    """Main text of a page; empty for NULL, empty and text-free pages."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = trained_tree()
        for pages in batches:
            yield pa.array([article(p.as_py() or "", tree) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``; repeated rows give repeated results."""
    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), main_text(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
