"""Main text of web pages, told from the site's template by comparing neighbouring pages.

Markup that names its purpose (menus, footers, adverts, forms, comments and the like) is dropped
first. Where a page marks its article, that is its main text. Elsewhere the template is found by
differencing: a site serves pages with similar URLs from one template, so each page is compared with
its nearest neighbour by URL path on the same host, their lines are aligned by longest common
subsequence, and shared lines are deleted.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.operators.joins import lookup_join

# Pages of a host that one task can take; larger hosts are spread over tasks.
HOST_PAGES = 1000

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
# Elements whose content is no markup.
RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "textarea", "title")}
MAIN = {"article", "main"}
DROPPED = {"aside", "button", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript", "select", "svg", "template"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be left out, by the elements whose start ends them.
BLOCKS = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
ENDED_BY = {name: {"p"} for name in BLOCKS} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tbody": {"tr", "td", "th", "tbody", "thead", "p"},
}
OPTIONAL_END = set().union(*ENDED_BY.values())
PURPOSE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Words in class, id or role that mark an element as no part of the article.
NOISE = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sidebar", "social",
    "sponsored", "subscribe",
}
# Two pages that share more of their lines may be copies of one text, which tells nothing about a template.
COPY_SHARE = 0.8
# Words without their digits; scripts without spaces count by character.
LETTERS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\d_]+")


@dataclass
class Page:
    """Lines of a page in order; ``marked`` if they come from an element that marks the article.

    ``whole`` also has the lines around a marked article.
    """

    lines: list[str]
    marked: bool
    whole: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.whole = self.whole or self.lines


class OpenElements:
    """The elements that are open at some place of a page, ended as HTML ends them."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.count: Counter[str] = Counter()

    def start(self, name: str) -> None:
        ended, at = ENDED_BY.get(name, ()), len(self.names)
        while at and any(self.count[e] for e in ended) and (self.names[at - 1] in ended or self.names[at - 1] in INLINE):
            at -= 1
            if self.names[at] in ended:
                self._cut(at)
        self.names.append(name)
        self.count[name] += 1

    def end(self, name: str) -> None:
        """An end tag also ends what is open inside its element; without such an element it means nothing.

        That of an inline element doesn't reach out of the block that it stands in.
        """
        if self.count[name]:
            at = len(self.names) - 1
            while self.names[at] != name and not (name in INLINE and self.names[at] not in INLINE):
                at -= 1
            if self.names[at] == name:
                self._cut(at)

    def _cut(self, at: int) -> None:
        self.count.subtract(self.names[at:])
        del self.names[at:]


def read_page(source: str) -> Page:
    """The lines of a page without elements that are named as something else than text.

    A line is the text of a block: character references decoded, white space turned into single spaces.
    An element ends with its parent at the latest. One that should have an end tag, but has none in the rest
    of the page, is not dropped, since nobody knows how much of the text belongs to it.
    """
    blocks: list[tuple[bool, str]] = []  # whether an article element is open, and the text
    pieces: list[str] = []
    elements = OpenElements()
    last_end = {tag[2].lower(): tag.start() for tag in TAG.finditer(source) if tag[1]}
    at = 0
    dropped: int | None = None  # how many elements are open around the one that is dropped

    def close_block(inside: bool) -> None:
        if line := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((inside, line))
        pieces.clear()

    while True:
        tag = TAG.search(source, at)
        if dropped is None:
            pieces.append(source[at : tag.start() if tag else len(source)])
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if not closing and name in RAW:
            end = RAW[name].search(source, at)
            at = end.end() if end else len(source)
            continue
        inside = any(elements.count[main] for main in MAIN)
        opened = not closing and name not in VOID
        if closing:
            elements.end(name)
        elif opened:
            elements.start(name)
        if dropped is not None and len(elements.names) - opened <= dropped:
            dropped = None
        if dropped is None:
            if name not in INLINE:
                close_block(inside)
            if opened and (name in OPTIONAL_END or last_end.get(name, 0) >= at) and _is_noise(name, tag[3], inside):
                dropped = len(elements.names) - 1
    close_block(any(elements.count[main] for main in MAIN))
    marked = [line for inside, line in blocks if inside]
    whole = [line for _, line in blocks]
    return Page(marked or whole, bool(marked), whole)


def _is_noise(name: str, attributes: str, inside: bool) -> bool:
    if name in DROPPED or name == "header" and not inside:  # an article's own header holds its title
        return True
    words = re.findall(r"[a-z]+", " ".join(PURPOSE.findall(attributes)).lower()) if attributes else ()
    return name not in ("html", "body") and not NOISE.isdisjoint(words)


def shared_lines(a: Sequence[str], b: Sequence[str]) -> list[int]:
    """Places in ``a`` of the lines of a longest common subsequence with ``b``.

    A row of the usual table is one long integer, in which a zero bit marks where the common length
    grows (Hyyro, 2004).
    """
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    row, rows = every, []
    for line in b:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & every
        rows.append(row)
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> i - 1 & 1:
                i -= 1
                found.append(i)
    return found[::-1]


def _has_other_text(lines: Sequence[str], others: Sequence[str]) -> bool:
    """Whether a line is more than an edited one of ``others``, such as one with another date or counter."""
    known = [set(LETTERS.findall(line)) for line in others]
    return any(words and all(2 * len(words & k) <= max(len(words), len(k)) for k in known)
               for words in (set(LETTERS.findall(line)) for line in lines))


def is_copy(a: Sequence[str], b: Sequence[str], shared: Collection[int]) -> bool:
    """Whether two pages hold one text: without the lines that they share, one of them has no text of its own.

    ``shared`` are the places in ``a`` of the shared lines. A short article in a long template shares
    most lines with its neighbours too, but each has text of its own.
    """
    if len(shared) <= COPY_SHARE * len(a):
        return False
    common = Counter(a[i] for i in shared)
    rest_a, rest_b = [line for i, line in enumerate(a) if i not in shared], list((Counter(b) - common).elements())
    return not (_has_other_text(rest_a, rest_b) and _has_other_text(rest_b, rest_a))


def without_template(page: Page, neighbours: Sequence[Page]) -> list[str]:
    """A page's lines without those shared with the first of its neighbours that is no copy of it."""
    if page.marked:
        return page.lines
    for other in neighbours:
        shared = set(shared_lines(page.lines, other.whole))
        if not is_copy(page.lines, other.whole, shared):
            return [line for i, line in enumerate(page.lines) if i not in shared]
    return page.lines


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, URL and ``text``, its lines joined by ``\\n``, empty if there are none.

    Pages are sorted by host and path over the whole table. Those of one host stay in one task unless it has
    more than ``HOST_PAGES``; such a host spreads over many tasks, each with enough pages to compare.
    A null page has no text. Pages without a host are compared with none. Repeated rows stay; other
    columns are left out.
    """
    url = F.coalesce(pages[url_col], F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    located = pages.select(host.alias("host"), path.alias("path"), pages[url_col].alias("url"), pages[id_col].alias("id"), pages[html_col].alias("html"))
    large = located.groupBy("host").count().where(F.col("count") > HOST_PAGES).select("host", F.lit(True).alias("large"))
    order = ["path", "url", "id"]
    ordered = (
        lookup_join(located, large, "host", "left")
        .repartitionByRange("host", *(F.when(F.col("large"), F.col(c)) for c in order)).sortWithinPartitions("host", *order)
    )
    id_type = pages.schema[id_col].dataType.simpleString()
    return ordered.select("id", "url", "host", "path", "html").mapInArrow(_main_texts, f"id {id_type}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


@dataclass
class Located:
    """A page with its row's values and its place on the web."""

    id: pa.Scalar
    url: pa.Scalar
    host: str
    path: str
    page: Page

    def continues(self, other: Located) -> bool:
        """Whether this page is a copy of one before it on the same host."""
        a, b = self.page.whole, other.page.whole
        return self.host != "" and self.host == other.host and is_copy(a, b, set(shared_lines(a, b)))

    def text(self, around: Sequence[Located | None]) -> str:
        """The page's text, told from those of the pages around it that are of the same host, the nearer path first."""
        near = [p for p in around if p and self.host and p.host == self.host]
        near.sort(key=lambda p: -len(os.path.commonprefix([self.path, p.path])))
        return "\n".join(without_template(self.page, [p.page for p in near]))


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come in the order of their URLs.

    Pages without a marked article wait until a page comes that is no copy of them, so all copies in a row
    are compared with the other pages before and after them. A task holds the lines of its own pages at most.
    """
    before: Located | None = None
    copies: list[Located] = []
    schema = None

    def texts(found: Sequence[tuple[Located, str]]) -> pa.RecordBatch:
        columns = ([p.id.as_py() for p, _ in found], [p.url.as_py() for p, _ in found], [text for _, text in found])
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema)], ["id", "url", "text"])

    for batch in batches:
        schema = [batch.schema.field("id").type, batch.schema.field("url").type, pa.string()]
        done = []
        for id_, url, host, path, source in zip(*(batch[c] for c in ("id", "url", "host", "path", "html"))):
            new = Located(id_, url, host.as_py(), path.as_py(), read_page(source.as_py() or ""))
            if not new.page.whole:  # tells nothing about a template
                done.append((new, ""))
                continue
            if copies and not new.continues(copies[-1]):
                done += [(p, p.text((before, new))) for p in copies]
                before, copies = copies[-1], []
            if not new.page.marked:
                copies.append(new)
            else:
                done.append((new, new.text(())))
                before = before if copies else new
        yield texts(done)
    if copies:
        yield texts([(p, p.text((before,))) for p in copies])
