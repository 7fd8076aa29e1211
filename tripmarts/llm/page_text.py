"""Extract the main text of web pages, without what a site puts around it.

A page is read as a tree of elements. Menus, forms, comments and the like go by
their tag or by the words in their class, id or role. What a site repeats under other
names is found by counting: every block element is hashed with all it contains, the
hashes are counted per host, and an element that comes back on many pages of its
host is part of the site's template. Pages with the same story count once, so copies
of an article don't turn it into a template.

The text comes from the page's article where it marks one, otherwise from the
whole body. Inside a marked article, headings, paragraphs, lists and tables
always stay; only containers such as a box for sharing can be template there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.hashing import text_chunks
from tripmarts.llm.text import stored
from tripmarts.sources.storage import bounded_broadcast

#: An element is template from so many different pages of a host on, and from this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.05
#: The templates of so many sites at most are sent to every executor.
TEMPLATE_SITES = 10_000

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on in a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr td th".split()
)
#: Elements that hold an article's own text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold an article's text.
ASIDE = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea input dialog menu"
    " iframe object svg canvas audio video".split()
)
#: The same by words in class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice"
    " popup modal newsletter subscribe subscription signup login search sidebar menu nav navbar navigation breadcrumb breadcrumbs"
    " pagination pager footer complementary contentinfo comment comments disqus respond replies related recommended share sharing"
    " social widget toolbar".split()
)
#: A start tag that closes an open element: these close an element of the named kinds.
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table article section div main aside nav td th body".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An element, the range of the page's pieces that it covers, and its hash once it is closed."""

    __slots__ = ("tag", "words", "parent", "start", "end", "content", "digest")

    def __init__(self, tag: str, words: frozenset[str], parent: Element | None, start: int) -> None:
        self.tag, self.words, self.parent, self.start, self.end = tag, words, parent, start, start
        self.content = blake2b(f"{tag} {' '.join(sorted(words))}".encode("utf-8", "replace"), digest_size=8)
        self.digest = 0


class Page(HTMLParser):
    """A parsed page: ``elements`` in document order, and ``pieces`` of text, None standing between blocks."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self.feed(html)
        self.close()
        while self._open:
            self._leave()

    def _leave(self) -> None:
        element = self._open.pop()
        element.end = len(self.pieces)
        element.digest = int.from_bytes(element.content.digest(), "big", signed=True)
        if element.tag not in INLINE:
            self.pieces.append(None)
        if element.parent:
            element.parent.content.update(b"<" + element.content.digest())

    def _close(self, tags: Collection[str], stops: Callable[[str], bool]) -> None:
        """Leave the innermost open element of one of the kinds, unless one that stops the search stands between."""
        for depth in range(len(self._open) - 1, -1, -1):
            tag = self._open[depth].tag
            if tag in tags:
                while len(self._open) > depth:
                    self._leave()
                return
            if stops(tag):
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers do

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.pieces.append(None)
            return
        if tag not in INLINE:
            self._close(("p",), _SCOPES.__contains__)
        if tag in _CLOSED_BY:
            self._close(_CLOSED_BY[tag], _SCOPES.__contains__)
        if tag not in INLINE:
            self.pieces.append(None)
        elif tag in ("td", "th"):
            self.pieces.append(" ")
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        element = Element(tag, frozenset(w.lower() for w in _WORDS.findall(named)), self._open[-1] if self._open else None, len(self.pieces))
        self.elements.append(element)
        self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        # The end tag of a run of text doesn't end the blocks opened since.
        self._close((tag,), (lambda other: other not in INLINE) if tag in INLINE else (lambda other: False))

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self._open:
            self._open[-1].content.update(" ".join(data.split()).encode("utf-8", "replace"))

    def blocks(self, start: int, end: int, left_out: Collection[tuple[int, int]] = ()) -> list[str]:
        """The blocks of text between two pieces, without the ranges left out."""
        found, now, at = [], [], start
        for low, high in [*left_out, (end, end)]:
            for piece in self.pieces[at : max(at, min(low, end))]:
                if piece is None:
                    found.append(now)
                    now = []
                else:
                    now.append(piece)
            at = max(at, high)
        return [text for words in [*found, now] if (text := " ".join("".join(words).split()))]


class Layout:
    """What a page marks as its article, what isn't part of it by name, and what may be the site's template."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.left_out: list[tuple[int, int]] = []
        self.template: list[Element] = []
        articles, mains = [], []
        gone = told = 0
        for e in page.elements:
            root = e.tag in ("html", "body", "article", "main")
            if e.start >= gone and (e.tag in ASIDE or not root and e.words & ASIDE_WORDS):
                self.left_out.append((e.start, e.end))
                gone = e.end
            elif e.start >= max(gone, told) and e.tag == "article":
                articles.append(e)
                told = e.end
            elif e.start >= gone and (e.tag == "main" or e.tag == "div" and "main" in e.words):
                mains.append(e)
        self.parts = [(e.start, e.end) for e in articles or mains[:1]]
        self._find_template()
        self.parts = self.parts or [(0, len(page.pieces))]

    def _find_template(self) -> None:
        """Blocks that may be template, and headers, of which an article's own keep their headings."""
        part = 0
        for e in self.page.elements:
            while part < len(self.parts) and self.parts[part][1] <= e.start:
                part += 1
            low, high = self.parts[part] if part < len(self.parts) else (e.end, e.end)
            inside = low <= e.start and e.end <= high
            around = e.start <= low and high <= e.end and low < high
            if e.tag in INLINE or e.tag in ("html", "body", "head") or e.end == e.start or around:
                continue
            if not (inside and e.tag in PROSE):
                self.template.append(e)
            if e.tag == "header":
                kept = [(h.start, h.end) for h in self.page.elements if inside and h.tag in HEADINGS and e.start <= h.start < e.end]
                bounds = [e.start, *chain.from_iterable(kept), e.end]
                self.left_out += zip(bounds[::2], bounds[1::2])

    def blocks(self, template: Collection[int] = ()) -> list[str]:
        """The article's blocks of text, without elements whose hash is in ``template``."""
        left_out = sorted([*self.left_out, *((e.start, e.end) for e in self.template if e.digest in template)])
        return [block for low, high in self.parts for block in self.page.blocks(low, high, left_out)]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few megabytes of HTML."""
    for batch in batches:
        for low, high in text_chunks(batch["html"]):
            yield batch.slice(low, high - low)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """site, story and element of every element that may be template; one row without element per page."""
    for batch in _rows(batches):
        found = []
        for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
            layout = Layout(Page(html))
            story = _hash(max(layout.blocks(), key=len, default=""))
            found += [(site, story, digest) for digest in {None, *(e.digest for e in layout.template)}]
        columns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["site", "story", "element"])


def site_of(url: Column) -> Column:
    """The host in a URL in lower case, null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, least: int = TEMPLATE_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """site and template: the hashes of the elements that recur on the site's pages.

    ``pages`` needs site and html. An element counts on so many pages as have different
    stories; it is template from ``least`` pages and from ``share`` of all on. So a
    site's list is at most 1 / ``share`` times as long as its pages have elements.
    """
    read = pages.select("site", "html").dropna()
    seen = stored(read.mapInArrow(_elements, "site string, story long, element long").distinct())
    sizes = seen.filter("element IS NULL").groupBy("site").agg(F.count("*").alias("pages"))
    counts = seen.filter("element IS NOT NULL").groupBy("site", "element").agg(F.count("*").alias("found"))
    recurring = counts.filter(F.col("found") >= least).join(sizes, "site").filter(F.col("found") >= share * F.col("pages"))
    return recurring.groupBy("site").agg(F.collect_list("element").alias("template"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns one row per
    row of ``pages``: page_id, url and text. White space inside a block becomes one space,
    and blocks are joined by an empty line. A page that is null, empty or without an
    article's text gives an empty text. A page whose url names no host has no site: only
    the rules by name apply. Repeated rows each give a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows(batches):
            templates = (set(t or ()) for t in batch["template"].to_pylist())
            texts = ["\n\n".join(Layout(Page(html or "")).blocks(t)) for html, t in zip(batch["html"].to_pylist(), templates)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site"))
    templates = bounded_broadcast(stored(site_templates(rows)), TEMPLATE_SITES)
    schema = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType())])
    return rows.join(templates, "site", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)
