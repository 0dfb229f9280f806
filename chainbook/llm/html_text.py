"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of block elements from the page's root.
Navigation and notices spread little text over many blocks of their path,
articles put long punctuated text on few paths.  Per path the mean length and
the mean punctuation of its blocks are taken, smoothed with the other paths of
the same parent, multiplied and compared with the best path of the page.
The element that holds nearly all text of the paths that hold up is the
article: every block in it is main text, short titles, list items and table
cells too, unless an element marks it as something beside the article.  Of the
blocks elsewhere only a headline counts, and only if the article has none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
OUTSIDE = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog "
    "menu".split()
)
# Words in a class or id that mark a block as something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "footer masthead menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Class names or ids that begin like this hold readers' comments, however much text that is.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|commentlist|discussion|disqus|replies|respond|responses)\b")
# Elements that hold an article, and those whose class or id says nothing about their text.
ARTICLE = frozenset({"article", "main"})
PAGE_WIDE = ARTICLE | {"html", "body"}
# Elements that are parts of an article and never the whole.
PARTS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
# Start tags that end an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
IN_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
NAME = re.compile(r"[a-z]+")
# Share of a path's own figures against those of its siblings, and of the page's best path that it needs.
OWN_SHARE = 0.5
LEAST_SHARE = 0.05
# Share of the text on such paths that the article's element holds.
CONTAINER_SHARE = 0.8


@dataclass(slots=True)
class Element:
    """An element of a page; ``parent`` is its parent's number, ``chars`` and ``articles`` count what it holds.

    ``path`` numbers the tags and names from the root to it; elements with equal ones share it.
    """

    parent: int
    tag: str
    path: int = 0
    outside: bool = False
    marked: bool = False
    in_article: bool = False
    chars: int = 0
    articles: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block elements, with the number of its element, its path and the path above."""

    element: int
    path: int
    above: int
    text: str


class _Blocks(HTMLParser):
    """Splits a page into elements, parents first, and blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "")]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int]] = []  # tag and number
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        at = self.open[-1][1] if self.open else 0
        if text and not self.elements[at].outside:
            element = self.elements[at]
            element.chars += len(text)
            self.blocks.append(Block(at, element.path, self.elements[element.parent].path, text))

    def _close(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in INLINE:
            return
        if tag in IN_PARAGRAPH or tag in CLOSES:
            closed = CLOSES.get(tag, set()) | ({"p"} if tag in IN_PARAGRAPH else set())
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closed:
                    self._close(at)
                    break
                if self.open[at][0] not in ("p", "td", "th"):
                    break
        self.end_block()
        if tag in VOID:
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        at = self.open[-1][1] if self.open else 0
        parent = self.elements[at]
        in_article = parent.in_article or parent.tag in ARTICLE
        comments = tag not in ("html", "body", "main") and COMMENTS.search(marks)
        outside = parent.outside or tag in OUTSIDE or tag == "header" and not in_article or bool(comments)
        # Some sites wrap the whole page in one form, so a form is judged by what it holds.
        marked = tag == "form" or tag not in PAGE_WIDE and not BESIDE.isdisjoint(NAME.findall(marks))
        self.open.append((tag, len(self.elements)))
        path = self.paths.setdefault((parent.path, f"{tag}.{marks}"), len(self.paths) + 1)
        self.elements.append(Element(at, tag, path, outside, marked, in_article, articles=int(tag in ARTICLE and not outside)))

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data):
        self.parts.append(data)


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """A page's elements, and its blocks that no element marks as lying beside the article.

    A class or id does not mark an element around the page's only article, nor one
    that holds most of the page's text, unless an article stands elsewhere.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    elements = parser.elements
    for element in elements[:0:-1]:
        elements[element.parent].chars += element.chars
        elements[element.parent].articles += element.articles
    page = elements[0]
    for element in elements[1:]:
        around = element.articles == page.articles
        widest = 2 * element.chars > page.chars and (element.in_article or around)
        beside = element.marked and not widest and not (around and page.articles == 1)
        element.outside = element.outside or elements[element.parent].outside or beside
    return elements, [block for block in parser.blocks if not elements[block.element].outside]


def content_paths(blocks: list[Block]) -> set[int]:
    """Paths whose smoothed and fused ratios reach a share of the best path's."""
    sums: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in blocks:
        for of in (("path", block.path), ("siblings", block.above)):
            total = sums[of]
            total[0] += 1
            total[1] += len(block.text)
            total[2] += len(PUNCTUATION.findall(block.text)) + 1
    fused = {}
    for path, above in {(block.path, block.above) for block in blocks}:
        ratios = []
        for feature in (1, 2):
            own, around = sums["path", path], sums["siblings", above]
            ratios.append(OWN_SHARE * own[feature] / own[0] + (1 - OWN_SHARE) * around[feature] / around[0])
        fused[path] = ratios[0] * ratios[1]
    best = max(fused.values(), default=0.0)
    return {path for path, value in fused.items() if value >= LEAST_SHARE * best}


def in_container(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """For every element whether it lies in the article that ``blocks`` are the long texts of.

    The article is the innermost element with nearly all of their text, or an
    ``article`` or ``main`` element that lies around it or has most of that text.
    """
    held = [0] * len(elements)
    for block in blocks:
        at = block.element
        while elements[at].tag in PARTS:
            at = elements[at].parent
        held[at] += len(block.text)
    for at in range(len(elements) - 1, 0, -1):
        held[elements[at].parent] += held[at]
    # Elements with more than half of the text lie in each other, the innermost last.
    article = max(
        at
        for at, chars in enumerate(held)
        if chars >= CONTAINER_SHARE * held[0] or elements[at].tag in ARTICLE and 2 * chars > held[0]
    )
    if elements[article].in_article:
        while elements[article].tag not in ARTICLE:
            article = elements[article].parent
    inside = [at == article for at in range(len(elements))]
    for at in range(1, len(elements)):
        inside[at] = inside[at] or inside[elements[at].parent]
    return inside


def main_text(html: str) -> str:
    """The page's main text: its blocks in page order, one a line."""
    elements, blocks = page_blocks(html)
    chosen = content_paths(blocks)
    inside = in_container(elements, [block for block in blocks if block.path in chosen])
    titled = any(inside[b.element] and elements[b.element].tag == "h1" for b in blocks)
    return "\n".join(b.text for b in blocks if inside[b.element] or not titled and elements[b.element].tag == "h1")


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """Columns ``keep``, ``text`` and ``n_chars`` of every page.

    A null, empty or text-free page has an empty text.  Every row gives one row.
    """

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series) -> pd.Series:
        return htmls.map(main_text)

    found = pages.select(*keep, extracted(F.coalesce(F.col(html), F.lit(""))).alias("_main"))
    return found.select(*keep, F.col("_main").alias("text"), F.char_length("_main").cast("long").alias("n_chars"))
