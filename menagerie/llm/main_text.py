"""The main text of web pages, found by composite text density.

Every block of a page gets a density: its characters per tag, lowered by links. A
block whose children's densities add up to the most holds the article. Parts beside
it stay if they are as dense as the thinnest block on the way from there up to the
page's body. Parts that their tag or name marks as navigation, adverts, forms or
reader comments are never text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav object ol option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
# Elements that end where the next of their kind begins, and the lists or tables that keep them apart.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}
NOISE_TAGS = frozenset("aside button dialog footer form menu nav object search select".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that mark parts beside the article.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup "
    "promo promoted recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<hidden>script|style|title|textarea|noscript|template|iframe|svg|xmp|noembed|noframes)(?=[\s/>])[^>]*(?:>|\Z).*?(?:</(?P=hidden)(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?=[\s/]|\Z))""", re.IGNORECASE)


def _marked(attributes: str) -> bool:
    """Whether a class, id or role names a part beside the article, or the element is hidden."""
    for name, *values in _NAMED.findall(attributes):
        words = set(re.split(r"[^a-z0-9]+", "".join(values).lower()))
        if name.lower() == "hidden" or words & (NOISE_ROLES if name.lower() == "role" else NOISE_WORDS):
            return True
    return False


class Page:
    """A page's blocks in page order, each with its parent's number, and the texts inside them."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.marked = ["html"], [0], [False]
        # Of each block without its children: characters, tags, and those of links.
        self.sizes = [[0, 1, 0, 0]]
        self.texts: list[tuple[int, str]] = []
        self._open, self._places = [0], {"html": [0]}
        self._pieces: list[str] = []
        self._link = False
        self._read(source)

    def _read(self, source: str) -> None:
        begin = 0
        for token in _TOKEN.finditer(source):
            self._add(source[begin : token.start()])
            begin = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._add(source[begin:])
        self._flush()

    def _add(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self._pieces.append(text)
            size = self.sizes[self._open[-1]]
            visible = len(text.strip())
            size[0] += visible
            size[2] += visible * self._link

    def _flush(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            self.texts.append((self._open[-1], text))

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._places[self.tags[self._open.pop()]].pop()
        self._link = False

    def _last(self, tags: tuple[str, ...]) -> int:
        return max((self._places[t][-1] for t in tags if self._places.get(t)), default=-1)

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag not in BLOCK_TAGS:
            if tag == "a":
                self._link = not ends
            if tag == "br":
                self._pieces.append(" ")
            if not ends:
                size = self.sizes[self._open[-1]]
                size[1] += 1
                size[3] += tag == "a"
            return
        self._flush()
        if ends:
            if tag != "html" and self._places.get(tag):
                self._close_to(self._places[tag][-1])
            return
        if self.tags[self._open[-1]] == "p" or (tag in HEADINGS and self.tags[self._open[-1]] in HEADINGS):
            self._close_to(len(self._open) - 1)
        if tag in SIBLINGS:
            kin, walls = SIBLINGS[tag]
            if self._last(kin) > self._last(walls):
                self._close_to(self._last(kin))
        if tag == "html":
            return
        number = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.marked.append(_marked(attributes))
        self.sizes.append([0, 1, 0, 0])
        if tag != "hr":
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append(number)


def noise(page: Page) -> list[bool]:
    """Whether each block lies in a part beside the article.

    A name alone does not mark a part that holds the page's first heading or its article.
    """
    n = len(page.tags)
    holds = [t == "main" or t == "h1" or (t == "article" and not m) for t, m in zip(page.tags, page.marked)]
    for i in range(n - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    found, inside = [False] * n, [False] * n
    for i in range(1, n):
        up, tag = page.parents[i], page.tags[i]
        inside[i] = inside[up] or tag in ARTICLES
        found[i] = found[up] or tag in NOISE_TAGS or (tag == "header" and not inside[i]) or (page.marked[i] and not holds[i])
    return found


def composite_density(size: list[int], page: list[int]) -> float:
    """Characters per tag, lowered by the share of links; ``page`` is the whole page's size.

    On a page without links it is the plain ratio. The divisor stays at 1 or more, as
    short texts would otherwise outweigh long ones on pages with few links.
    """
    chars, tags, linked, links = size
    if not (chars and page[2]):
        return chars / tags
    free = max(chars * tags / (max(linked, 1) * max(links, 1)), 1)
    weight = log(log(e + chars * linked / max(chars - linked, 1) + chars * page[2] / page[0]))
    return chars / tags * log(free) / max(weight, 1)


def article_blocks(page: Page) -> list[bool]:
    """Whether each block belongs to the main text.

    The text right inside a block counts like one more child. An article or main
    element around the densest block is taken whole, and headings beside it stay.
    """
    n, beside = len(page.tags), noise(page)
    totals = [list(size) for size in page.sizes]
    for i in range(n - 1, 0, -1):
        above = totals[page.parents[i]]
        for k, value in enumerate(totals[i]):
            above[k] += value
    density = [composite_density(size, totals[0]) for size in totals]
    sums = [composite_density(size, totals[0]) for size in page.sizes]
    for i in range(1, n):
        if not beside[i]:
            sums[page.parents[i]] += density[i]
    best = max((i for i in range(n) if not beside[i]), key=lambda i: sums[i])
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    top = next((i for i in reversed(path) if page.tags[i] in ARTICLES), best)
    above = set(path[path.index(top) + 1 :])
    keep = [top == 0] + [False] * (n - 1)
    for i in range(1, n):
        up = page.parents[i]
        heading = page.tags[i] in HEADINGS and page.tags[up] not in ("html", "body")
        alongside = up in above and i not in above and (heading or density[i] >= threshold)
        keep[i] = not beside[i] and (i == top or keep[up] or alongside)
    return keep


def main_text(source: str | None) -> str:
    """The page's main text, one line per block; empty for NULL and for pages without text.

    Character references are decoded. White space inside a block, line breaks and
    no-break spaces included, becomes one space.
    """
    page = Page(source or "")
    if not page.texts:
        return ""
    keep = article_blocks(page)
    return "\n".join(text for block, text in page.texts if keep[block])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with each page's main text in ``text_col`` in place of its HTML.

    Broken and cut-off markup is read as far as it goes. Other columns and repeated
    rows stay as they are; a column that has the text's name is replaced.
    """
    others = [f for f in pages.schema.fields if f.name.lower() not in (html_col.lower(), text_col.lower())]
    rows = pages.select(*[f"`{f.name}`" for f in others], html_col)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*[f.name for f in others], text_col])

    return rows.mapInArrow(batches, T.StructType([*others, T.StructField(text_col, T.StringType())]))
