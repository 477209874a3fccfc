"""Main text of web pages.

A page is cut into a flat list of text blocks. A decision tree looks at each block's
number of words and link density, at those of the blocks before and after it, and at the
kind of element around it, and tells text from page furniture. It is grown here from the
small labelled table below.

Tags and names such as ``form`` or ``with-sidebar`` mark furniture, but can also stand on a
wrapper around the whole page. So marks that hold most of a page's words don't count there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
#: Elements that start and end a block.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("nav aside footer form menu dialog".split())
#: Parts of a class, id or role that name page furniture.
FURNITURE_NAMES = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie
cookies footer form header login menu modal nav navbar navigation newsletter notice popup promo promoted related search
share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split())
COMMENT_NAMES = set("comment comments discussion disqus replies respond responses".split())
#: Beside a comment name, these tell that a page has comments, or can have them, not where they are.
COMMENT_STATES = set("allowed closed disabled enabled has no off on open with without".split())

#: Fewer words than this are no reason to take furniture for text.
LEAST_WORDS = 25

#: What stands in a tag up to its end. Quotation marks only count behind an equals sign.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"""
                    rf"|<({UNSEEN})(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
                    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({ATTRIBUTES})(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

#: words, link density, the same of the block before and of the block after (0 words at either
#: end of the page), inside furniture, inside an article, and whether the block is text.
LABELLED = """
  1 1.0   0 0.0   1 1.0  1 0  0
  1 1.0   1 1.0   1 1.0  1 0  0
  2 1.0   1 1.0   9 0.0  1 0  0
 10 0.0   1 1.0   8 0.0  1 0  0
  1 1.0   1 1.0  80 0.0  1 0  0
  8 0.0   1 1.0  90 0.0  1 0  0
 12 0.0   3 0.0  60 0.0  1 0  0
 35 0.0   0 0.0  75 0.0  1 0  0
 70 0.0  90 0.0  80 0.0  1 0  0
 40 0.0  12 0.0  60 0.0  1 0  0
 12 0.1  80 0.0   0 0.0  1 0  0
 25 0.0  50 0.0  30 0.0  1 1  0
  6 0.0  40 0.0  70 0.0  1 1  0
 90 0.0  30 0.0  10 0.0  1 1  0
  3 0.3  25 0.0  20 0.0  1 1  0
120 0.0   6 0.0  40 0.0  1 0  1
150 0.0 130 0.0  60 0.0  1 0  1
130 0.1   2 1.0   5 1.0  1 0  1
140 0.0  50 0.0  70 0.0  1 1  1
130 0.7   2 1.0   5 1.0  1 0  0
150 1.0  60 0.0   9 0.0  1 0  0
  8 0.0  10 0.0  60 0.0  0 1  1
  1 0.0   9 0.0  45 0.0  0 1  1
 50 0.0  40 0.0   0 0.0  0 1  1
 40 0.0  60 0.0   5 0.1  0 1  1
  6 0.0  30 0.0   6 0.5  0 1  1
  1 0.0   1 0.0   1 0.0  0 1  1
  3 0.0  70 0.0   2 0.0  0 1  1
 70 0.0   8 0.0  55 0.0  0 1  1
150 0.0  60 0.1   9 0.0  0 1  1
 60 0.3  40 0.0  80 0.0  0 1  1
  5 1.0  60 0.0  50 0.0  0 1  1
  2 1.0  30 0.0  40 0.1  0 1  1
 30 0.0   1 1.0   7 0.1  0 1  1
  4 0.0   2 1.0  60 0.0  0 1  1
  3 1.0   4 1.0   3 1.0  0 1  1
  5 1.0   3 1.0   6 1.0  0 1  1
  2 1.0   6 1.0   4 1.0  0 1  1
  2 1.0   2 1.0  40 0.0  0 1  1
  3 1.0   2 1.0   0 0.0  0 1  1
  4 1.0   3 1.0   6 0.1  0 1  1
 80 0.0   6 0.0  60 0.0  0 0  1
 45 0.1  50 0.0  70 0.0  0 0  1
 60 0.0  70 0.0   4 0.2  0 0  1
 55 0.0  45 0.0   0 0.0  0 0  1
 25 0.0   6 0.0   5 0.0  0 0  1
 30 0.0   5 0.0  40 0.0  0 0  1
120 0.0   2 1.0   5 0.1  0 0  1
  7 0.0   2 1.0  70 0.0  0 0  1
  3 0.0   2 1.0  60 0.0  0 0  1
  2 0.0   1 1.0  45 0.0  0 0  1
  6 0.0  60 0.0  50 0.0  0 0  1
  2 1.0   2 1.0   2 1.0  0 0  0
  4 1.0   1 1.0   8 0.0  0 0  0
  3 0.7   5 1.0   4 1.0  0 0  0
  5 0.0   2 1.0   3 1.0  0 0  0
  4 0.0   3 0.8   5 0.0  0 0  0
 20 0.9   4 1.0   6 1.0  0 0  0
"""


@cache
def decision_tree() -> tuple:
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grown(rows[:, :-1], rows[:, -1] == 1)


def grown(x: np.ndarray, y: np.ndarray) -> tuple:
    """A tree of (column, limit, tree at or below, tree above); leaves are (whether text,)."""
    if y.all() or not y.any():
        return (bool(y[0]),)

    def mixed(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    # Columns that name the surroundings come first among equally good splits.
    splits = [(mixed(y[x[:, c] <= a]) + mixed(y[x[:, c] > a]), -c, (a + b) / 2)
              for c in range(x.shape[1]) for values in [np.unique(x[:, c])] for a, b in zip(values, values[1:])]
    if not splits:
        return (bool(y.mean() >= 0.5),)
    _, column, limit = min(splits)
    below = x[:, -column] <= limit
    return -column, limit, grown(x[below], y[below]), grown(x[~below], y[~below])


def is_text(features: tuple[float, ...]) -> bool:
    node = decision_tree()
    while len(node) > 1:
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return node[0]


@dataclass
class Element:
    tag: str
    #: Tag and names of each element around it, or its own, that mark furniture.
    marks: frozenset = frozenset()
    comments: bool = False
    article: bool = False


@dataclass
class Block:
    inside: Element
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def measures(self) -> tuple[int, float]:
        words = len("".join(self.pieces).split())
        return words, min(1.0, len(" ".join(self.linked).split()) / words)


def opened(tag: str, attributes: str, outer: Element) -> Element:
    """An element with what it takes over from the one around it."""
    each = [set(re.split(r"[^a-z]+", name)) for value in NAMED.findall(attributes) for name in value.lower().split()]
    names = set().union(*each)
    comments = outer.comments or tag not in ("body", "html") and any(n & COMMENT_NAMES and not n & COMMENT_STATES for n in each)
    if tag in ("article", "main"):
        return Element(tag, frozenset(), comments, True)
    own = tag in FURNITURE or tag == "header" and not outer.article or bool(names & FURNITURE_NAMES) or bool(HIDDEN.search(attributes))
    marks = outer.marks | {(tag, frozenset(names))} if own and tag not in ("body", "html") else outer.marks
    return Element(tag, marks, comments, outer.article)


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with at least one word, in page order."""
    stack, links, at = [Element("")], 0, 0
    blocks = [Block(stack[0])]

    def add(text: str) -> None:
        if text:
            blocks[-1].pieces.append(text := html.unescape(text))
            if links:
                blocks[-1].linked.append(text)

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            blocks[-1].pieces.append(" ")
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag and m[2]:
            if depth := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0):
                del stack[depth:]
        elif tag and tag not in VOID:
            if tag in BLOCKS and (depth := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)) and stack[depth].tag == "p":
                del stack[depth:]
            stack.append(opened(tag, m[4], stack[-1]))
        inside = blocks[-1].inside
        if tag in BLOCKS or (inside.marks, inside.comments) != (stack[-1].marks, stack[-1].comments):
            blocks.append(Block(stack[-1]))
    add(page[at:])
    return [b for b in blocks if "".join(b.pieces).strip()]


def furniture_marks(blocks: list[Block], sizes: list[tuple[int, float]]) -> set:
    """The marks that name furniture on this page.

    While marked blocks hold most of the words outside links and comments, the mark with most of
    them is dropped: it stands on a wrapper of the text.
    """
    own = [(b.inside.marks, words * (1 - linked)) for b, (words, linked) in zip(blocks, sizes) if not b.inside.comments]
    held, marked = Counter(), defaultdict(list)
    for i, (marks, words) in enumerate(own):
        for mark in marks:
            held[mark] += words
            marked[mark].append(i)
    left = [len(marks) for marks, _ in own]
    total, in_marks = sum(words for _, words in own), sum(words for marks, words in own if marks)
    for mark, words in held.most_common():
        if 2 * in_marks <= total or words < LEAST_WORDS:
            break
        del held[mark]
        for i in marked[mark]:
            left[i] -= 1
            in_marks -= 0 if left[i] else own[i][1]
    return set(held)


def main_text(page: str) -> str:
    """Text blocks joined by line feeds, white space inside a block as single spaces."""
    blocks = blocks_of(page)
    sizes = [(0, 0.0), *(b.measures() for b in blocks), (0, 0.0)]
    marks = furniture_marks(blocks, sizes[1:-1])
    return "\n".join(" ".join("".join(b.pieces).split()) for i, b in enumerate(blocks, 1)
                     if not b.inside.comments
                     and is_text((*sizes[i], *sizes[i - 1], *sizes[i + 1], bool(b.inside.marks & marks), b.inside.article)))


def page_text(page: Column | str) -> Column:
    """Main text of a column of HTML pages; null counts as empty, and a page without text gives ''."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())

    return text.asNondeterministic()(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` and its number of characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", page_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
