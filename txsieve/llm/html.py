"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut into blocks of text at every tag that starts a new line. Each block
has its word count, the share of its words inside links, the same two figures of the
blocks before and after it, and whether an enclosing element is marked as page
furniture (menus, headers, footers, sidebars, adverts, forms, notices, comments) or
as the article. Wrappers of whole pages often have names like "layout with-sidebar", so
an article is no furniture for the name of what it stands in. A decision tree fitted to the short labelled table below tells which
blocks belong to the main text.

Extraction needs one page at a time, so it runs inside the scan's tasks, without a
shuffle, in Arrow batches. Null or empty html gives an empty text. Broken markup is
read as far as it goes: elements left open end with the page. Repeated pages give
repeated rows. Other columns of the input do not appear in the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import table

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "furniture", "article")

# Blocks labelled by hand. Columns: the features above in order, then 1 for main text.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
2 1.0 1 1.0 14 0.0 1 0 0
9 0.0 1 1.0 12 0.0 1 0 0
25 0.0 3 1.0 80 0.0 1 0 0
60 0.0 40 0.0 90 0.0 1 0 0
7 0.1 55 0.0 0 0.0 1 0 0
12 0.0 90 0.0 0 0.0 1 0 0
110 0.0 8 0.0 45 0.0 1 0 0
18 0.0 120 0.0 130 0.0 1 0 0
1 0.0 30 0.0 70 0.0 1 0 0
40 0.05 12 0.0 22 0.0 1 1 0
15 0.0 60 0.0 20 0.0 1 1 0
3 1.0 80 0.0 70 0.0 1 1 0
95 0.0 9 0.0 110 0.0 1 1 0
22 0.3 75 0.0 64 0.0 1 1 0
9 0.0 7 0.0 40 0.0 0 1 1
6 0.0 9 0.0 6 0.0 0 1 1
1 0.0 45 0.0 60 0.0 0 1 1
2 0.0 2 0.0 3 0.0 0 1 1
12 0.0 10 0.0 7 0.0 0 1 1
55 0.02 9 0.0 48 0.0 0 1 1
120 0.0 70 0.0 0 0.0 0 1 1
16 0.0 110 0.0 9 0.0 0 1 1
3 0.0 0 0.0 0 0.0 0 1 1
30 0.6 50 0.0 41 0.0 0 1 1
4 1.0 60 0.0 52 0.0 0 1 1
2 1.0 1 1.0 2 1.0 0 1 1
1 1.0 12 0.0 5 1.0 0 1 1
85 0.1 3 1.0 4 1.0 0 1 1
34 0.0 1 1.0 18 0.0 0 1 1
70 0.0 10 0.0 64 0.0 0 0 1
45 0.04 70 0.0 52 0.0 0 0 1
28 0.0 33 0.0 41 0.1 0 0 1
19 0.0 62 0.0 58 0.0 0 0 1
8 0.0 45 0.0 50 0.0 0 0 1
9 0.0 0 0.0 12 0.0 0 0 1
5 0.0 14 0.0 0 0.0 0 0 1
11 0.0 2 1.0 75 0.0 0 0 1
45 0.0 60 0.0 3 1.0 0 0 1
78 0.0 52 0.0 2 1.0 0 0 1
24 0.0 35 0.0 12 1.0 0 0 1
8 0.0 45 0.0 6 1.0 0 0 1
6 0.0 18 0.0 1 1.0 0 0 1
60 0.1 0 0.0 3 1.0 0 0 1
52 0.0 2 1.0 3 1.0 0 0 1
130 0.2 1 1.0 2 1.0 0 0 1
3 1.0 2 1.0 4 1.0 0 0 0
5 0.8 3 1.0 2 1.0 0 0 0
1 1.0 0 0.0 2 1.0 0 0 0
14 0.9 6 1.0 90 0.0 0 0 0
30 0.8 12 0.9 6 1.0 0 0 0
4 1.0 60 0.0 0 0.0 0 0 0
6 0.7 45 0.0 3 1.0 0 0 0
2 0.0 1 1.0 2 1.0 0 0 0
4 0.0 3 1.0 1 1.0 0 0 0
3 0.0 2 1.0 3 1.0 0 0 0
"""

# What stands in a tag before its end. Another tag's start ends it, and no character is tried
# twice, so markup that is never closed takes no more time than other text.
_ATTRS = r"""(?:"[^"]*"|'[^']*'|[^'"<>]|<(?![a-z/!?]))*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|select|svg|title|iframe|object)\b{_ATTRS}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attrs>{_ATTRS})(?:>|(?=<))"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)

# Tags inside a line of text; every other tag ends the block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button".split())
_ARTICLE_TAGS = frozenset("article main".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|\s|(?<!\bwith)(?<!\bhas)(?<!\bno)[_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|banner|promo(?:tion)?|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"sidebar|side-?bar|footer|masthead|header|site-?header|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|share|sharing|social|related|recommended|comments?|replies|disqus|widget|pager|pagination|toolbar)(?:$|[\s_-])",
    re.I,
)
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Comments are often marked up as articles of their own.
_COMMENT = re.compile(r"(?:^|\s)comment(?:-\w+)?(?:\s|$)", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Block(NamedTuple):
    text: str
    words: int
    link_words: int
    furniture: bool
    article: bool


class Mark(IntEnum):
    """Whether an element is furniture: by what it is, or only by its name or as a form, which may wrap an article."""

    NONE = 0
    WRAPPER = 1
    FURNITURE = 2


def _furniture_mark(tag: str, attrs: str, in_article: bool) -> Mark:
    if tag in ("html", "body", "article", "main"):
        return Mark.NONE
    if tag in _FURNITURE_TAGS and tag != "form" or tag == "header" and not in_article:
        return Mark.FURNITURE
    mark = Mark.WRAPPER if tag == "form" else Mark.NONE
    if not attrs:
        return mark
    for name, *values in _NAMED.findall(attrs):
        value = "".join(values)
        if name.lower() == "role":
            if value.lower() in _FURNITURE_ROLES:
                return Mark.FURNITURE
        elif _FURNITURE_NAMES.search(value):
            if not (in_article and re.search(r"header", value, re.I)):
                mark = Mark.WRAPPER
    return Mark.FURNITURE if _HIDDEN.search(attrs) else mark


def _opens_article(tag: str, attrs: str) -> bool:
    """Whether the element holds an article of the page, not a comment on it."""
    return tag in _ARTICLE_TAGS and not any(_COMMENT.search("".join(values)) for _, *values in _NAMED.findall(attrs))


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with white space made single and references decoded."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # Open elements, each with the counts of marks around it.
    stack: list[tuple[str, int, int, int]] = []
    opened: Counter[str] = Counter()
    furniture = wrappers = article = links = 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(text, len(text.split()), in_links, furniture + wrappers > 0, article > 0))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if links:
                linked.append(text)

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if token["end"] else 1
        if tag not in _INLINE:
            finish()
        if tag in _VOID or token["attrs"].endswith("/"):
            continue
        if not token["end"]:
            marks = _furniture_mark(tag, token["attrs"], article > 0), tag in _ARTICLE_TAGS
            if marks[0] and tag in _INLINE:
                finish()
            if tag in _INLINE and not marks[0] or tag in ("p", "li", "td", "tr", "dt", "dd", "option") and not any(marks):
                continue  # often left open, and without a mark to carry
            stack.append((tag, furniture, wrappers, article))
            opened[tag] += 1
            furniture += marks[0] == Mark.FURNITURE
            wrappers += marks[0] == Mark.WRAPPER
            if not article and _opens_article(tag, token["attrs"]):
                wrappers = 0
            article += marks[1]
        elif opened[tag]:
            if tag in _INLINE:
                finish()
            while True:
                name, furniture, wrappers, article = stack.pop()
                opened[name] -= 1
                if name == tag:
                    break
    add(page[at:])
    finish()
    return blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The ``FEATURES`` of each block; blocks beyond either end of the page have no words."""
    own = [(0, 0.0), *((b.words, min(1.0, b.link_words / b.words)) for b in blocks), (0, 0.0)]
    return [
        (*own[k + 1], *own[k], *own[k + 2], float(b.furniture), float(b.article)) for k, b in enumerate(blocks)
    ]


class Node(NamedTuple):
    """A split (rows with ``feature`` up to ``limit`` go to ``low``) or, without a feature, a leaf."""

    share: float
    feature: int | None = None
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def fit_tree(rows: list[tuple[float, ...]], depth: int = 5) -> Node:
    """A decision tree by Gini impurity over rows whose last value is the label."""
    share = sum(r[-1] for r in rows) / len(rows)
    if depth == 0 or share in (0.0, 1.0):
        return Node(share)

    def impurity(part: list[tuple[float, ...]]) -> float:
        p = sum(r[-1] for r in part) / len(part)
        return len(part) * p * (1 - p)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for a, b in zip(values, values[1:]):
            limit = (a + b) / 2
            low, high = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            cost = impurity(low) + impurity(high)
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, limit, low, high
    if best is None:
        return Node(share)
    _, feature, limit, low, high = best
    return Node(share, feature, limit, fit_tree(low, depth - 1), fit_tree(high, depth - 1))


def is_main(tree: Node, features: tuple[float, ...]) -> bool:
    while tree.feature is not None:
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree.share >= 0.5


def labelled_rows(labelled: str = LABELLED_BLOCKS) -> list[tuple[float, ...]]:
    return [tuple(map(float, line.split())) for line in labelled.strip().splitlines()]


def main_text(page: str | None, tree: Node) -> str:
    blocks = text_blocks(page or "")
    return " ".join(b.text for b, f in zip(blocks, block_features(blocks)) if is_main(tree, f))


def extract(pages: DataFrame, labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """page_id, url, main text and its length in code points for every page."""
    tree = fit_tree(labelled_rows(labelled))

    @F.pandas_udf("string")
    def texts(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda page: main_text(page, tree))

    return pages.select("page_id", "url", texts("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, root, "pages"))
