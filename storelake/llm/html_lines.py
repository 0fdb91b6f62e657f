"""Extract lines of text from a web page with the standard library's streaming HTML parser.

Lines are split on block tags rather than source newlines, so minified pages parse the same way.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PASSAGE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section table tbody td tfoot th thead "
    "tr".split()
)
_BLOCK_TAGS = _PASSAGE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th"),
}

# ARIA roles and class/ID keywords that indicate boilerplate rather than main content.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# References with thousands of digits exceed Python's int conversion limit and are not valid
# code points.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines that it spans.

    ``marks`` holds the boilerplate markers (menu, footer, ad, etc.) in its tag and attributes.
    ``container`` is the nearest element that groups blocks, which may be the element itself.
    """

    tag: str
    classes: str
    parent: "Element | None" = field(repr=False)
    start: int
    stop: int = 0
    unread: bool = False
    in_link: bool = False
    in_passage: bool = False
    marks: set[str] = field(default_factory=set)
    container: "Element | None" = field(default=None, repr=False)
    article: "Element | None" = field(default=None, repr=False)

    def spans_any(self, line_numbers: list[int]) -> bool:
        return any(self.start <= number < self.stop for number in line_numbers)


@dataclass(slots=True)
class Line:
    """The text of one block. ``is_passage`` is true for paragraphs, headings, list items, etc."""

    text: str
    n_tags: int
    link_chars: int
    is_passage: bool
    container: Element


class ParsedPage(NamedTuple):
    """A page's title, visible lines and block elements in document order."""

    title: str
    lines: list[Line]
    blocks: list[Element]


def parse_page(html: str) -> ParsedPage:
    """Parse HTML into lines, decoding character references and collapsing whitespace.

    Scripts, styles and hidden text are excluded.
    """
    reader = _LineReader()
    reader.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html))
    reader.close()
    return ParsedPage(" ".join(reader.title.split()), reader.lines, reader.blocks)


class _LineReader(HTMLParser):
    """Converts parser events into lines, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", "", None, 0)
        root.container = root
        self.title = ""
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open, self._n_open = root, Counter()
        self._parts: list[str] = []
        self._n_tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open.unread:
            self._end_line()
        if (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._open.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._close()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return

        parent = self._open
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, attributes.get("class", ""), parent, len(self.lines))
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = element if tag == "article" else parent.article
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_passage = tag in _PASSAGE_TAGS or (
            parent.in_passage and tag not in _BLOCK_TAGS
        )
        element.marks = _boilerplate_markers(tag, attributes)
        element.unread = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or _is_hidden(attributes)
            or (
                bool(element.marks)
                and tag not in _BLOCK_TAGS
                and not self._n_open["code"]
            )
        )
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)
        self._open = element
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title" and not self._n_open["svg"]:
            self.title += data
        elif not self._open.unread:
            self._parts.append(data)
            if self._open.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Drop unterminated markup, as browsers do. The base class would reparse it from every
        # subsequent "<", which takes quadratic time.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open.parent:
            self._close()
        self._end_line()
        self._open.stop = len(self.lines)

    def _close(self) -> str:
        element = self._open
        if element.tag in _BLOCK_TAGS and not element.unread:
            self._end_line()
        element.stop = len(self.lines)
        if element.tag == "div" and element.stop == element.start + 1:
            # Treat a single-line <div> as a paragraph rather than a container.
            self.lines[-1].container = element.parent.container
        self._open = element.parent
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        """Flush buffered text as a line. With no text, the tag count carries over to the next."""
        if text := " ".join("".join(self._parts).split()):
            context = self._open.in_passage, self._open.container
            self.lines.append(Line(text, self._n_tags, self._link_chars, *context))
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    if tag in ("html", "body", "main"):
        return set()
    tokens = _NAME_WORD.findall(
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    keywords = _BOILERPLATE_WORDS.intersection(map(str.lower, tokens))
    return (
        keywords
        | (_BOILERPLATE_TAGS & {tag})
        | (_BOILERPLATE_ROLES & {attributes.get("role")})
    )
