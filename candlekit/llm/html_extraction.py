"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  A linear classifier gives each block a score
from the elements around it, its links, its length and its last character; the
score is the capacity of its edge to the content or the boilerplate side.  Blocks that follow each
other, and blocks of one parent element, are tied by smoothness edges, the
stronger the closer they lie in the page's tree.  The cheapest cut labels all
blocks at once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from candlekit.llm.tables import read

#: Elements whose text is never shown as text.
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that hold boilerplate wherever they stand.
BOILERPLATE = {"nav", "footer", "aside", "button", "dialog", "menu"}
CONTENT = {"article", "main"}
#: Class, id and role names of boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright dialog footer"
    " gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " promoted recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar"
    " widget complementary contentinfo".split()
)
#: Names of reader comments, which hold elements that look like articles.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}

# Scores are log-odds of content.  A name of several words says what its last word says; its others are a faint hint.
CERTAIN, NAMED, LAST_WORD, HINT = 12.0, 5.0, 4.0, 0.25
IN_CONTENT, LINKED, PROSE, SENTENCE, FRAGMENT = 4.0, -4.0, 1.0, 0.75, 0.0
#: Prose counts fully from this many characters on.
LONG_TEXT = 160
#: Tie of two neighbours under one parent; each further step between neighbours quarters it.
SMOOTHNESS = 1.0


class Element(NamedTuple):
    """An open element, with what it and those around it say about the text inside."""

    tag: str
    number: int
    parent: int
    evidence: float
    certain: bool
    in_article: bool


class Block(NamedTuple):
    text: str
    parent: int
    evidence: float
    linked: int
    away: int  # steps through the page's tree from the block before


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with the evidence of the elements around it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.path = [Element("", 0, 0, 0.0, False, False)]
        self.open: Counter = Counter()
        self.text: list[str] = []
        self.linked = self.number = self.unseen = self.before = self.lowest = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            around, depth = self.path[-1], len(self.path)
            away = self.before + depth - 2 * min(self.lowest, depth)
            self.blocks.append(Block(text, around.parent, around.evidence, self.linked, away))
            self.before = self.lowest = depth
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag == "p" and self.open["p"]:
            self.handle_endtag("p")  # a paragraph ends where the next one starts
        if tag in VOID:
            return
        self.number += 1
        self.path.append(inside(self.path[-1], tag, self.number, dict(attrs)))
        self.open[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.open[tag]:
            closed = self.path.pop().tag
            self.open[closed] -= 1
            self.unseen -= closed in UNSEEN
            self.lowest = min(self.lowest, len(self.path))
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) if self.open["a"] else 0


def named(names: list[str]) -> float:
    """What class, id and role names say: below zero for boilerplate, above for content."""
    found = [0.0]
    for name in names:
        *others, last = re.findall("[a-z]+", name) or [""]
        weight = LAST_WORD if others else NAMED
        if last in BOILERPLATE_NAMES:
            found.append(-weight)
        elif last in CONTENT_NAMES:
            found.append(IN_CONTENT)
        elif BOILERPLATE_NAMES.intersection(others):
            found.append(-HINT)
    return min(found) or max(found)


def inside(around: Element, tag: str, number: int, attrs: dict[str, str | None]) -> Element:
    """An element within ``around``.  The innermost telling element counts, unless an outer one is certain."""
    names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower().split()
    parent = around.parent if tag in INLINE else around.number
    evidence, certain, in_article = around.evidence, around.certain, around.in_article or tag == "article"
    if not certain and tag not in ("html", "body"):
        words = {word for name in names for word in re.split("[^a-z]+", name)[:1] + re.split("[^a-z]+", name)[-1:]}
        if tag in BOILERPLATE or words & COMMENT_NAMES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            evidence, certain = -CERTAIN, True
        elif says := named(names):
            # A faint hint doesn't outweigh what is known already.
            evidence = says if abs(says) > HINT else evidence + says
        elif tag in CONTENT:
            evidence = IN_CONTENT
        elif tag == "form" or (tag == "header" and not in_article):
            evidence = -NAMED
    return Element(tag, number, parent, evidence, certain, in_article)


def score(block: Block) -> float:
    """Log-odds that a block is content: the elements around it, its links, its length and how it ends."""
    size = len(block.text)
    total = block.evidence + LINKED * min(1.0, block.linked / size) + PROSE * min(1.0, size / LONG_TEXT)
    return total + (SENTENCE if block.text[-1] in ".!?…:;\"”»。！？" else FRAGMENT)


def ties(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Smoothness of neighbours in the page, less the further apart they lie in its tree, and of siblings."""
    out: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for j, block in enumerate(blocks):
        if j:
            out[j - 1, j] = SMOOTHNESS * 4.0 ** min(0, 2 - block.away)
        if (sibling := last.get(block.parent, j - 1)) < j - 1:
            out[sibling, j] = SMOOTHNESS / 3
        last[block.parent] = j
    return out


def minimum_cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Is each node on the content side of the cheapest cut?  Max-flow by shortest augmenting levels."""
    n = len(scores)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, s in enumerate(scores):
        a, b = (source, i) if s > 0 else (i, sink)
        room[a][b], room[b][a] = abs(s), 0.0
    for (i, j), weight in ties.items():
        room[i][j] = room[j][i] = weight
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        edges, path = {a: iter(list(room[a])) for a in level}, [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:], strict=False))
                for x, y in zip(path, path[1:], strict=False):
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(k for k, (x, y) in enumerate(zip(path, path[1:], strict=False)) if room[x][y] <= 1e-9)
                edges[path[full]] = iter(list(room[path[full]]))
                path = path[: full + 1]
                continue
            for b in edges[a]:
                if room[a][b] > 1e-9 and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                del level[a]
                path.pop()


def main_text(html: str | None) -> str:
    """The content blocks of a page, in order, joined by blanks."""
    blocks = Blocks(html or "").blocks
    content = minimum_cut([score(b) for b in blocks], ties(blocks))
    return " ".join(b.text for b, good in zip(blocks, content, strict=True) if good)


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page gives an empty text, repeated rows give equal rows, and an empty table gives none.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html) for html in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read(spark, tables_dir, "pages"))
