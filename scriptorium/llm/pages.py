"""Main text of web pages, from parser events and text density.

The standard-library parser streams a page's events into blocks of text.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
reader comments are left out by element and by class, id or role.  The
text-to-tag ratio of the other blocks is smoothed with a Gaussian; blocks
above a share of its peak cluster into regions, and the innermost element
around the heaviest region is where the article is looked for.  Sections of
one article can differ much in density, so the choice then widens to the
article element around it or, without one, to the elements whose other
blocks are text too and not links.  All of the chosen element's blocks are
kept, short ones too.

A null, empty or text-free page gives an empty text.  Unclosed and stray
tags are tolerated.  Repeated rows are extracted row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.sources.tables import load_table

SMOOTHING = 2.0      # standard deviation of the Gaussian, in blocks
THRESHOLD = 0.2      # share of the smoothed peak that a region's blocks reach
PARAGRAPH = 100      # characters from which a block counts as running text

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                     "small span strike strong sub sup time tt u var wbr").split())
_LEFT_OUT = frozenset(("aside audio button canvas dialog footer head iframe input menu nav noscript object "
                       "script select style svg template textarea title video").split())
_LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Names that say what stands beside an element, not what it is: 'with-sidebar', 'no-menu'.
_LAYOUT_NAMES = re.compile(r"\b(?:with|without|no|has|is|show|hide)-[\w-]+", re.IGNORECASE)
_READERS = re.compile(r"comment|repl(?:y|ies)|disqus", re.IGNORECASE)
# Elements whose text belongs to the block around it or is a block of its own,
# never the container of an article.
_NOT_CONTAINERS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th caption figcaption".split())


_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE = 0  # number of the container that holds everything


class _Block(NamedTuple):
    text: str
    tags: int
    linked: int                  # characters inside links
    heading: bool
    containers: tuple[int, ...]  # from the page inwards
    doubtful: tuple[int, ...]    # elements around it that their names leave out


class _Blocks(HTMLParser):
    """Blocks of text and the containers they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.names = {_PAGE: ""}  # container number -> tag
        self.around_main: set[int] = set()  # doubtful elements that hold an article or main element
        self._open: list[tuple[str, bool, int]] = []  # tag, left out, container number or 0
        self._doubtful: list[int] = []  # one for each open element, 0 if its name is in order
        self._seen = 0
        self._text: list[str] = []
        self._tags = 0
        self._linked = 0

    def _left_out(self) -> bool:
        return bool(self._open) and self._open[-1][1]

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(_Block(text, self._tags, self._linked, any(t in _HEADINGS for t, _, _ in self._open),
                                      (_PAGE, *(c for _, _, c in self._open if c)), tuple(d for d in self._doubtful if d)))
        self._text, self._tags, self._linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            if self._open and self._open[-1][0] == "p":
                self._close_from(len(self._open) - 1)
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        named = dict(attrs)
        names = " ".join(_LAYOUT_NAMES.sub(" ", named.get(a) or "") for a in ("class", "id"))
        from_readers = bool(_READERS.search(names)) and tag not in ("html", "body", "main")
        out = (self._left_out() or tag in _LEFT_OUT or "hidden" in named
               or (tag == "header" and not any(t in ("article", "main") for t, _, _ in self._open))
               or (named.get("role") or "").lower() in _LEFT_OUT_ROLES
               or (from_readers and bool(_LEFT_OUT_NAMES.search(names) or tag == "article")))
        # A name alone can mislead, as can a form: whether the element goes is decided when all is read.
        self._seen += 1
        doubtful = tag == "form" or (tag not in ("html", "body", "main", "article") and bool(_LEFT_OUT_NAMES.search(names)))
        if tag in ("article", "main") and not out:
            self.around_main.update(self._doubtful)
        number = 0
        if tag not in _NOT_CONTAINERS:
            number = len(self.names)
            self.names[number] = tag
        self._open.append((tag, out, number))
        self._doubtful.append(self._seen if doubtful else 0)

    def _close_from(self, at: int) -> None:
        del self._open[at:], self._doubtful[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self._tags += 1
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close_from(at)
                break
            if tag in _INLINE and self._open[at][0] not in _INLINE:
                break  # a stray inline end tag doesn't close the block around it

    def handle_data(self, data: str) -> None:
        if not self._left_out():
            self._text.append(data)
            if any(t == "a" for t, _, _ in self._open):
                self._linked += len(data.strip())


def _cleared(parser: _Blocks) -> list[_Block]:
    """The blocks that no doubtful element leaves out.

    Such an element stays if it holds an article or main element, or most of
    the page's running text: then it is the frame of the page.
    """
    running: dict[int, int] = {_PAGE: 0}
    for block in parser.blocks:
        if len(block.text) >= PARAGRAPH and 2 * block.linked <= len(block.text):
            for element in {_PAGE, *block.doubtful}:
                running[element] = running.get(element, 0) + len(block.text)
    kept = parser.around_main | {e for e, size in running.items() if 2 * size > running[_PAGE]}
    return [b for b in parser.blocks if kept.issuperset(b.doubtful)]


def _densest(blocks: list[_Block]) -> int:
    """The innermost container that holds nearly all text of the densest region."""
    density = np.array([len(b.text) / (b.tags + 1) for b in blocks])
    reach = np.arange(-3 * int(SMOOTHING), 3 * int(SMOOTHING) + 1)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(density, kernel / kernel.sum(), "full")[len(reach) // 2:][:len(density)]
    dense = smooth >= THRESHOLD * smooth.max()
    edges = np.flatnonzero(np.diff(np.concatenate(([0], dense.astype(np.int8), [0]))))
    first, last = max(zip(edges[::2], edges[1::2]), key=lambda r: density[r[0]:r[1]].sum())
    inside: dict[int, int] = {}
    for block in blocks[first:last]:
        for container in block.containers:
            inside[container] = inside.get(container, 0) + len(block.text)
    return max(c for c, held in inside.items() if held >= 0.9 * inside[_PAGE])


def _continues(article: list[_Block], others: list[_Block], in_main: bool) -> bool:
    """Whether the other blocks of the element around an article belong to it."""
    size = sum(len(b.text) for b in others)
    if 2 * sum(b.linked for b in others) > size:
        return False
    body = [b for b in others if not b.heading]
    if in_main or not body:  # a heading alone is the title of an article that has none yet
        return in_main or not article[0].heading
    running = sum(len(b.text) for b in body if len(b.text) >= PARAGRAPH and 2 * b.linked <= len(b.text))
    return 2 * running > sum(len(b.text) for b in body)


def _article(blocks: list[_Block], names: dict[int, str]) -> list[str]:
    """Texts of the blocks in the element that holds the whole article."""
    chosen = _densest(blocks)
    path = next(b.containers for b in blocks if chosen in b.containers)
    around = path[:path.index(chosen) + 1]
    articles = [c for c in around if names[c] == "article"]
    if articles:
        chosen = articles[0]
    else:
        for at in range(len(around) - 2, -1, -1):
            if names[around[at + 1]] == "main":
                break
            others = [b for b in blocks if around[at] in b.containers and chosen not in b.containers]
            if others and not _continues([b for b in blocks if chosen in b.containers], others,
                                         any(names[c] == "main" for c in around[:at + 1])):
                break
            chosen = around[at]
    return [b.text for b in blocks if chosen in b.containers]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, parted by empty lines."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = _cleared(parser)
    return "\n\n".join(_article(blocks, parser.names)) if blocks else ""


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` without the html column and with a ``text`` column (replaced if there)."""
    kept = pages.drop(text) if text != html else pages
    schema = kept.select(*[c for c in kept.columns if c != html], F.lit("").alias(text)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [c for c in batch.schema.names if c != html]
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), texts], [*rest, text])

    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every stored web page."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
