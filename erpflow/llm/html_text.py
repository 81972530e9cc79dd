"""Main text of web pages, from the density of text between tags.

The standard library's parser reports tags and text as a stream of events.
They are folded into lines, one for each block of the page. A line's density is
its text length over the number of its tags. The densities are smoothed with a
Gaussian, so that a short paragraph between long ones counts with them, and are
split into a dense and a sparse cluster. The innermost element that holds most of
the dense text leads to the content region: the main or article element around it,
or else the smallest element that holds all dense text and the title. All lines of the region are
returned, short ones too, but for those inside menus, forms, adverts and the like.

Class names tell furniture from content only where they can: layouts name the frame around an
article after the sidebar beside it. A name therefore never removes the element that holds the
page's article or most of its dense text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)

# Elements whose text never belongs to an article.
SKIPPED_TAGS = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object"
    " option script select style svg template textarea title video".split()
)

# Elements without content, which are never closed.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that end where the next of their kind starts, and the elements within which that holds.
SELF_CLOSING = {
    "p": ({"p"}, BLOCK_TAGS - {"p"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

# Words in a class, id or role that name page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices overlay pager"
    " pagination popup promo promoted promotion related respond search share sharing sidebar signup skip social"
    " sponsor sponsored subscribe subscription toolbar".split()
)

# Words that name furniture at the start of a name only, as page builders call every block some kind of widget.
LEADING_FURNITURE_WORDS = frozenset({"widget", "widgets"})

# Elements that are never furniture themselves, whatever their class says.
FRAME_TAGS = frozenset({"html", "body", "main", "article"})

# Elements within or above an article's running text. Their names say what they link to or speak of, not that they are furniture.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 a abbr b cite code em i kbd mark q s small span strong sub sup time u var".split())

# Lines on either side that a density is smoothed over, as a standard deviation.
SMOOTHING_LINES = 1.5

# Share of the dense text that leads to the content region.
REGION_SHARE = 0.8

# An article counts as one of the page's own from this share of the longest one's dense text; shorter ones are teasers.
# An element that holds more than this share of the text around it is no furniture.
MOST = 0.5


def _is_left_out(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element never shows or never holds an article's text, whatever is in it."""
    if tag in FRAME_TAGS:
        return False
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return True
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return bool(re.search(r"display\s*:\s*none", attrs.get("style") or "", re.IGNORECASE))


def _has_furniture_name(attrs: dict[str, str | None], in_article: bool) -> bool:
    names = " ".join(filter(None, (attrs.get("class"), attrs.get("id"), attrs.get("role"))))
    for name in names.split():
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        words = [w.lower() for w in words]
        if not words or words[0] in {"has", "with", "no"}:
            continue
        if words[0] in LEADING_FURNITURE_WORDS or not FURNITURE_WORDS.isdisjoint(words):
            return True
        if not in_article and words == ["header"]:
            return True
    return False


@dataclass
class Line:
    """One block of text: its parts, tags, and the element that holds it."""

    region: int
    skipped: bool
    is_title: bool = False
    parts: list[str] = field(default_factory=list)
    tags: int = 0


@dataclass
class _Element:
    """An element that can hold content or has the name of furniture."""

    tag: str
    parent: int
    named: bool
    # The outermost article and the innermost main element around it or itself, 0 without one.
    article: int
    main: int


@dataclass
class _Open:
    tag: str
    region: int
    skipped: bool
    in_article: bool


class _Lines(HTMLParser):
    """Folds parser events into lines and numbers the elements that can hold content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, False, 0, 0)]
        self.lines: list[Line] = []
        self._stack = [_Open("", 0, False, False)]
        self._open_tags: dict[str, int] = {}
        self._start_line()

    def _start_line(self) -> None:
        top = self._stack[-1]
        if self.lines and not self.lines[-1].parts:
            self.lines[-1].region, self.lines[-1].skipped = top.region, top.skipped
            self.lines[-1].is_title = top.tag == "h1"
        else:
            self.lines.append(Line(top.region, top.skipped, top.tag == "h1"))

    def _pop(self) -> None:
        self._open_tags[self._stack.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._start_line()
            return
        ends, within = SELF_CLOSING.get(tag, (frozenset({"p"}) if tag in BLOCK_TAGS else frozenset(), BLOCK_TAGS - {"p"}))
        if any(self._open_tags.get(t) for t in ends):
            last = max((i for i, o in enumerate(self._stack) if o.tag in within), default=0)
            first = next((i for i in range(last + 1, len(self._stack)) if self._stack[i].tag in ends), None)
            while first is not None and len(self._stack) > first:
                self._pop()
        top = self._stack[-1]
        attributes = dict(attrs)
        skipped = top.skipped or _is_left_out(tag, attributes, top.in_article)
        in_text = tag in TEXT_TAGS and top.in_article
        named = not skipped and not in_text and _has_furniture_name(attributes, top.in_article)
        if tag in BLOCK_TAGS or named or skipped != top.skipped:
            region = top.region
            if named or (tag in BLOCK_TAGS and tag != "p"):
                region = len(self.elements)
                around = self.elements[top.region]
                article = around.article or (region if tag == "article" else 0)
                main = region if tag == "main" else around.main
                self.elements.append(_Element(tag, top.region, named, article, main))
            self._stack.append(_Open(tag, region, skipped, top.in_article or tag in {"article", "main"}))
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
            self._start_line()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if self._open_tags.get(tag):
            while self._stack[-1].tag != tag:
                self._pop()
            self._pop()
            self._start_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)


def _smooth(values: list[float], spread: float = SMOOTHING_LINES) -> list[float]:
    reach = math.ceil(3 * spread)
    weights = [math.exp(-(k * k) / (2 * spread * spread)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        pairs = [(w, values[i + k - reach]) for k, w in enumerate(weights) if 0 <= i + k - reach < len(values)]
        out.append(sum(w * v for w, v in pairs) / sum(w for w, _ in pairs))
    return out


def _dense_threshold(densities: list[float]) -> float:
    """The value that splits densities into two clusters around their means."""
    low, high = min(densities), max(densities)
    cut = (low + high) / 2
    for _ in range(20):
        below = [d for d in densities if d < cut]
        above = [d for d in densities if d >= cut]
        if not below or not above:
            return low
        moved = (sum(below) / len(below) + sum(above) / len(above)) / 2
        if moved == cut:
            break
        cut = moved
    return cut


def _sums(elements: list[_Element], own: list[int]) -> list[int]:
    """For each element the sum of its own number and those of all elements in it."""
    # Inner elements have higher numbers than those around them.
    total = list(own)
    for i in range(len(total) - 1, 0, -1):
        total[elements[i].parent] += total[i]
    return total


def _dense_lengths(lines: list[tuple[Line, str]], skipped: list[bool]) -> tuple[list[int], list[int]]:
    """The length of each line's text if it is dense, else 0: once with its neighbours, once by itself."""
    # Logarithms keep one very long paragraph from making all others look sparse.
    alone = [0.0 if s else math.log1p(len(text) / max(1, line.tags)) for (line, text), s in zip(lines, skipped, strict=True)]
    smooth = _smooth(alone)
    threshold = _dense_threshold([d for d, s in zip(smooth, skipped, strict=True) if not s])

    def lengths(densities: list[float]) -> list[int]:
        return [len(text) if d >= threshold and not s else 0 for (_, text), d, s in zip(lines, densities, skipped, strict=True)]

    return lengths(smooth), lengths(alone)


def _held(elements: list[_Element], lines: list[tuple[Line, str]], lengths: list[int]) -> list[int]:
    own = [0] * len(elements)
    for (line, _), length in zip(lines, lengths, strict=True):
        own[line.region] += length
    return _sums(elements, own)


def _furniture(elements: list[_Element], held: list[int]) -> list[bool]:
    """Which elements are furniture by their name or that of an element around them, given the dense text in each."""
    articles = [int(e.article == i > 0 and not e.named) for i, e in enumerate(elements)]
    inside = _sums(elements, articles)
    works = [i for i, e in enumerate(elements) if articles[i] or (e.tag == "main" and not inside[i])]
    longest = max((held[i] for i in works), default=0)
    own = [0] * len(elements)
    for i in works:
        own[i] = int(held[i] > 0 and held[i] >= MOST * longest)
    leading = _sums(elements, own)

    furniture = [False] * len(elements)
    # The article, main or spared element that a name is judged within.
    scope = [0] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        around = scope[i] = scope[element.parent]
        furniture[i] = furniture[element.parent]
        if furniture[i]:
            continue
        if element.named and element.tag not in FRAME_TAGS:
            if leading[around] > own[around]:
                furniture[i] = not leading[i]
            else:
                furniture[i] = held[i] <= MOST * held[around]
            scope[i] = i
        elif element.tag in {"article", "main"}:
            scope[i] = i
    return furniture


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, white space collapsed, joined by an empty line.

    A page that is NULL, empty or holds no text outside page furniture gives an
    empty text. Broken markup is read as far as browsers would. Where the text stands in one
    article of a main element, the main element's other articles are left out.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    elements = parser.elements
    lines = []
    for line in parser.lines:
        text = " ".join("".join(line.parts).split())
        if text:
            lines.append((line, text))
    skipped = [line.skipped for line, _ in lines]
    if all(skipped):
        return ""
    lengths, alone = _dense_lengths(lines, skipped)
    if any(e.named for e in elements):
        furniture = _furniture(elements, _held(elements, lines, lengths))
        skipped = [line.skipped or furniture[line.region] for line, _ in lines]
        if all(skipped):
            return ""
        lengths, alone = _dense_lengths(lines, skipped)
    held = _held(elements, lines, lengths)
    found = elements[max(i for i, n in enumerate(held) if n >= REGION_SHARE * held[0])]
    region = found.main or found.article
    if not region:
        kept = [n or int(line.is_title and not s) for (line, _), n, s in zip(lines, alone, skipped, strict=True)]
        held = _held(elements, lines, kept)
        region = max(i for i, n in enumerate(held) if n == held[0]) if held[0] else 0
    inside = [i == region for i in range(len(elements))]
    for i in range(region + 1, len(elements)):
        inside[i] = inside[elements[i].parent] and (not found.article or elements[i].article in {0, found.article})
    return "\n\n".join(text for (line, text), s in zip(lines, skipped, strict=True) if inside[line.region] and not s)


@F.pandas_udf(T.StringType())
def main_text_column(html: pd.Series) -> pd.Series:
    """:func:`main_text` of each page."""
    return html.map(main_text)


def extract_main_text(pages: DataFrame, *, html_column: str = "html", output_column: str = "text") -> DataFrame:
    """All columns of ``pages`` with the main text in ``output_column``, which replaces a column of that name.

    Pages are independent rows: repeated ones give repeated results, an empty
    table gives none.
    """
    return pages.withColumn(output_column, main_text_column(F.col(html_column).cast("string")))
