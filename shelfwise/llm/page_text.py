"""The main text of web pages, found block by block.

A first pass judges each block by itself: blocks in menus, footers, forms and the like, and those made of links, are
set aside; long blocks with a usual share of function words are text.  Short blocks, and long ones without such words
(code, tables, languages not listed), stay open.  A second pass gives them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in that is was for it with as on be at by this are from or an not have but which
    le la les des du de et en un une que qui dans pour pas sur est au avec par ne il elle
    der die das und nicht für ist von den dem zu mit sich auf ein eine im auch als es
    el los las del y una por con para no se su lo como más pero
    """.split()
)
WORD = re.compile(r"[^\W\d_]+")
LONG = 80
STOP_SHARE = 0.15
LINK_SHARE = 0.5

# Elements whose content is never text of the page, and those that hold no text of the article.
SILENT = frozenset("head script style noscript template svg math iframe object canvas select textarea button audio video".split())
APART = frozenset("nav aside footer form menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in class, id and role that mark parts around the article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|disqus|cookies?|consent|notice|alert|footer|masthead|menu|nav\w*|newsletter"
    r"|popup|modal|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)


@dataclass
class Block:
    """A stretch of text between two block elements."""

    apart: bool
    main: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class BlockReader(HTMLParser):
    """Splits a page into blocks; character references are decoded on the way."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.count = {"silent": 0, "apart": 0, "main": 0, "link": 0}
        self._start()

    def _start(self) -> None:
        self.blocks.append(Block(self.count["apart"] > 0, self.count["main"] > 0))

    def _kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        """What an element means for the text inside it."""
        if tag in SILENT:
            return "silent"
        if tag in ("html", "body"):
            return ""
        given = dict(attributes)
        names = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
        if tag in APART or (tag == "header" and not self.count["main"]) or "hidden" in given or AROUND.search(names):
            return "apart"
        if tag in ("article", "main") or given.get("role") == "main":
            return "main"
        return "link" if tag == "a" else ""

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag == "body" and self.count["silent"]:
            self._close(0)  # a head that was never closed
        kind = self._kind(tag, attributes)
        self.open.append((tag, kind))
        if kind:
            self.count[kind] += 1
        if tag not in INLINE or kind == "apart":
            self._start()

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        # Elements left open inside the closed one end with it; an end without a start is ignored.
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                apart = self.open[at][1] == "apart"
                self._close(at)
                if tag not in INLINE or apart:
                    self._start()
                return

    def _close(self, at: int) -> None:
        for _, kind in self.open[at:]:
            if kind:
                self.count[kind] -= 1
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.count["silent"]:
            self.blocks[-1].pieces.append(data)
            if self.count["link"]:
                self.blocks[-1].linked += len(data.strip())


def judge(block: Block, text: str) -> bool | None:
    """Whether a block is text of the article, by itself; None where that is open."""
    if block.apart or block.linked > LINK_SHARE * len(text):
        return False
    if len(text) < LONG:
        return None
    words = WORD.findall(text.lower())
    return True if sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * max(len(words), 1) else None


def main_text(html: str) -> str:
    """The blocks of the article, one a line.

    Where a page marks its article, the blocks outside it are set aside.  An open block follows its nearest decided neighbour
    inside the article, the next one if both are as near; without any, it is text.
    """
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    found = [(block, text) for block in reader.blocks if (text := block.text())]
    if any(block.main and not block.apart for block, _ in found):
        found = [(block, text) for block, text in found if block.main]
    # Blocks that are apart by their place say nothing about their neighbours.
    found = [(text, judge(block, text)) for block, text in found if not block.apart]
    before, after = [], []
    for nearest, order in ((before, found), (after, found[::-1])):
        distance, label = len(found), True
        for _, decided in order:
            distance, label = (0, decided) if decided is not None else (distance + 1, label)
            nearest.append((distance, label))
    after.reverse()
    kept = [text for (text, _), b, a in zip(found, before, after, strict=True) if (a if a[0] <= b[0] else b)[1]]
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars) for every row of a table (page_id, url, html); repeated rows are kept.

    A null or empty page, and one without an article, gives an empty text.  Whole pages are read, whatever their length, and markup
    that is broken off or never closed is read as far as it goes.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [main_text(html.as_py() or "") for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", F.col("html")).mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
