"""Main text of web pages.

The standard library's parser streams over a page and yields one line per block of
text, with the markup spent on it.  Text-to-tag ratios of the lines are smoothed by a
Gaussian, and a threshold between their two clusters marks the dense lines.  The
smallest section that holds the dense lines is the content region; all its lines are
kept, short ones too.

Elements named as page furniture (menus, adverts, comments, forms) are left out unless
they turn out to wrap the content: no page loses its text to a form around it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table
tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never content.
SKIPPED = frozenset("""aside audio button canvas datalist dialog footer head iframe map menu nav noscript object optgroup
option script search select style svg template textarea title video""".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search status toolbar".split())
#: Words in class or id that name page furniture, adverts, notices and reader comments.
FURNITURE = frozenset("""ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment
comments commentlist consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
notification outbrain overlay pager pagination popup promo promoted promotion recommended related replies respond share
sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget""".split())
#: Words that turn a furniture word into a remark on the layout, as in "with-sidebar".
QUALIFIERS = frozenset("with without no not has enabled disabled".split())
READERS = frozenset("comment comments commentlist disqus replies respond".split())
#: Elements that end an open one of the same group, whose end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot article section main div select".split())
LANDMARKS = frozenset(("article", "main"))
PAGE = frozenset(("", "html", "body"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements nested deeper become siblings, as in browsers; this bounds the work per tag.
MAX_DEPTH = 512
#: Lines over which ratios are smoothed, as the Gaussian's standard deviation.
SMOOTHING = 1.0


class Element(NamedTuple):
    """An element of a page, by the number of its parent; elements are numbered in page order."""

    tag: str
    parent: int
    muted: bool = False
    furniture: str = ""
    in_landmark: bool = False


class Line(NamedTuple):
    """A block's text, the tags before it, its characters in links and the element around it."""

    text: str
    tags: int
    linked: int
    element: int
    heading: bool

    @property
    def is_link(self) -> bool:
        return 2 * self.linked > len(self.text)


def furniture_kind(tag: str, attrs: dict[str, str]) -> str:
    """'form', 'header', 'readers' (comments), 'named' for other furniture, '' for none."""
    if tag in ("form", "header"):
        return tag
    if tag in PAGE | LANDMARKS:
        return ""
    names = [{word.lower() for word in WORDS.findall(name)} for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()]
    words = set().union(*(name for name in names if not name & QUALIFIERS)) & FURNITURE
    if words & READERS:
        return "readers"
    return "named" if words or attrs.get("role", "").lower() in SKIPPED_ROLES else ""


class _Page(HTMLParser):
    """Collects the elements and lines of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0)]
        self.stack = [0]
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.in_links = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            block = next((tag for tag in map(self._tag, reversed(self.stack)) if tag in BLOCKS), "")
            self.lines.append(Line(text, self.tags, self.linked, self.stack[-1], block in HEADINGS))
            self.tags = self.linked = 0
        self.parts = []

    def _tag(self, number: int) -> str:
        return self.elements[number].tag

    def _pop_to(self, depth: int) -> None:
        self.in_links -= sum(self._tag(number) == "a" for number in self.stack[depth:])
        del self.stack[depth:]

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        if len(self.stack) > MAX_DEPTH:
            self._pop_to(MAX_DEPTH)
        parent = self.elements[self.stack[-1]]
        kind = furniture_kind(tag, attrs)
        if kind == "header" and parent.in_landmark:
            kind = ""
        hidden = ("hidden" in attrs or attrs.get("aria-hidden") == "true"
                  or "display:none" in attrs.get("style", "").replace(" ", "").lower())
        # Only blocks can wrap the content, so furniture within a line is muted at once.
        muted = parent.muted or tag in SKIPPED or hidden and tag not in PAGE or bool(kind) and tag not in BLOCKS
        self.elements.append(Element(tag, self.stack[-1], muted, kind, parent.in_landmark or tag in LANDMARKS))
        self.stack.append(len(self.elements) - 1)
        self.in_links += tag == "a"

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self._end_line()
            for depth in range(len(self.stack) - 1, 0, -1):
                name = self._tag(self.stack[depth])
                if name == "p" or name in CLOSES.get(tag, ()):
                    self._pop_to(depth)
                if name in HOLDERS:
                    break
        if tag not in VOID:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self._tag(self.stack[depth])
            if name == tag:
                self._pop_to(depth)
                return
            if tag not in BLOCKS and name in BLOCKS:
                return

    def handle_data(self, data):
        if not self.elements[self.stack[-1]].muted:
            self.parts.append(data)
            if self.in_links:
                self.linked += len(data.strip())

    def close(self):
        super().close()
        self._end_line()


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the upper of two clusters of smoothed ratios."""
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    padded = np.pad(np.log1p(ratios), 3, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), "valid")
    if np.ptp(smooth) < 1e-9:
        return np.ones(len(smooth), bool)
    threshold, before = smooth.mean(), None
    while threshold != before:
        before = threshold
        threshold = (smooth[smooth < threshold].mean() + smooth[smooth >= threshold].mean()) / 2
    return smooth >= threshold


def _dense(lines: list[Line]) -> list[Line]:
    ratios = np.array([max(len(line.text) - line.linked, 0) / (1 + line.tags) for line in lines])
    return [line for line, dense in zip(lines, dense_lines(ratios)) if dense]


def _furniture_around(elements: list[Element], wrappers: set[int]) -> list[int]:
    """Per element the innermost furniture around it that is no wrapper; 0 for none."""
    around = [0]
    for number, element in enumerate(elements[1:], 1):
        around.append(number if element.furniture and number not in wrappers else around[element.parent])
    return around


def content_lines(elements: list[Element], lines: list[Line]) -> list[Line]:
    """The lines outside page furniture.

    A header with a headline belongs to the text if it stands in a section of the page.
    Other furniture wraps the content if it holds more dense text than all that lies
    outside furniture.  A named element must also hold the only headlines, articles or
    main elements, so that a long sidebar or many comments don't replace a short text.
    """
    around = _furniture_around(elements, set())
    titles = [around[line.element] for line in lines if line.heading and not line.is_link]
    wrappers = {number for number in titles
                if elements[number].furniture == "header" and elements[elements[number].parent].tag not in PAGE}
    around = _furniture_around(elements, wrappers)
    marked = {around[line.element] for line in lines
              if elements[line.element].in_landmark or line.heading and not line.is_link}
    held: Counter[int] = Counter()
    for line in _dense(lines):
        held[around[line.element]] += len(line.text)
    for number, size in held.most_common():
        kind = elements[number].furniture
        if size <= held[0]:
            break
        if kind == "form" or 0 not in marked and (number in marked or not marked and kind == "named"):
            while number:
                wrappers.add(number)
                number = around[elements[number].parent]
            around = _furniture_around(elements, wrappers)
            break
    return [line for line in lines if not around[line.element]]


def content_region(elements: list[Element], dense: list[Line]) -> int:
    """The smallest section that holds the dense lines.

    Where articles or main elements hold at least half of the dense text, the rest of
    it is taken for notices.
    """
    marked = [line for line in dense if elements[line.element].in_landmark]
    if 2 * sum(len(line.text) for line in marked) >= sum(len(line.text) for line in dense):
        dense = marked
    held = np.bincount([line.element for line in dense], minlength=len(elements)).tolist()
    for number in range(len(elements) - 1, 0, -1):
        if held[number] == len(dense):
            break
        held[elements[number].parent] += held[number]
    else:
        number = 0
    ends = LANDMARKS if elements[number].in_landmark else PAGE | {"div"}
    while elements[number].tag not in ends:
        number = elements[number].parent
    return number


def main_text(html: str) -> str:
    """The page's content lines, joined by line feeds; '' if it has none.

    A region without a heading is preceded by the last headline before it and the lines
    between them.  Where the region is the whole page, lists of links that stand apart
    from the dense lines are menus and left out.
    """
    page = _Page()
    page.feed(html)
    page.close()
    lines = page.lines and content_lines(page.elements, page.lines)
    if not lines:
        return ""
    dense = _dense(lines)
    region = content_region(page.elements, dense)
    # The region's child around each element; 0 outside the region.
    child = [0] * len(page.elements)
    for number, element in enumerate(page.elements[1:], 1):
        child[number] = number if element.parent == region else child[element.parent]
    inside = [line.element == region or child[line.element] > 0 for line in lines]
    first = inside.index(True)
    if page.elements[region].tag in PAGE:
        text, linked = Counter(), Counter()
        for line in lines:
            text[child[line.element]] += len(line.text)
            linked[child[line.element]] += line.linked
        apart = {number for number in text if number and 2 * linked[number] > text[number]} - {child[line.element] for line in dense}
        inside = [within and child[line.element] not in apart for line, within in zip(lines, inside)]
    elif not any(line.heading for line, within in zip(lines, inside) if within):
        title = next((at for at in range(first - 1, -1, -1) if lines[at].heading and not lines[at].is_link), first)
        for at in range(title, first):
            inside[at] = not lines[at].is_link
    return "\n".join(line.text for line, within in zip(lines, inside) if within)


def content_text(html: str | Column) -> Column:
    """The main text of a column of pages; null and empty pages have the text ''."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return arrow_udf(extract, "string")(F.col(html) if isinstance(html, str) else html)
