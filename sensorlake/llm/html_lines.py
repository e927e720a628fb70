"""Split an HTML page into lines of visible text, one per block element, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags are split into text content and layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p li ul ol dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption address "
    "details summary hgroup".split()
)
CONTAINER_TAGS = frozenset(
    "html body div section article main center nav header footer aside form fieldset menu dialog".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits; character references this long are outside the Unicode range.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class Element:
    """An HTML element with its visible character and line counts. ``label`` concatenates its class, id and role."""

    __slots__ = (
        "tag",
        "parent",
        "block",
        "style_class",
        "label",
        "hidden",
        "characters",
        "lines",
        "first_line",
    )

    def __init__(
        self,
        tag: str,
        parent: Element | None,
        attributes: dict[str, str | None],
        first_line: int,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first_line = first_line
        self.characters = self.lines = 0
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.hidden = tag in _INVISIBLE_TAGS or (parent is not None and parent.hidden)
        self.style_class = self.label = ""
        if attributes:
            self.style_class = attributes.get("class") or ""
            self.label = f"{self.style_class} {attributes.get('id') or ''} {attributes.get('role') or ''}".strip()
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            self.hidden |= is_hidden and tag not in ("html", "body")


class Line(NamedTuple):
    """A line of a block: its ``(text, element, in_link)`` fragments and the tag count since the previous line."""

    block: Element
    pieces: list[tuple[str, Element, bool]]
    tags: int


class Page(NamedTuple):
    elements: list[Element]
    lines: list[Line]
    title: str


def parse_page(html: str) -> Page:
    """Parse HTML into elements and non-blank lines in document order. Tolerates unclosed, stray and truncated tags."""
    parser = _PageParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    if not re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_line()
    for element in reversed(parser.elements[1:]):
        element.parent.characters += element.characters
        element.parent.lines += element.lines
    return Page(parser.elements, parser.lines, " ".join(parser.title.split()))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = Element("html", None, {}, 0)
        self.elements = [self.current]
        self.lines = []
        self.title = ""
        self._open = Counter()
        self._pieces = []
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            if not self.current.hidden:
                self.end_line()
            if tag != "br":
                self._end_implied(tag)
        elif tag == "a" and self.current.tag == "a":
            self._end("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self.current = Element(tag, self.current, dict(attrs), len(self.lines))
            self.elements.append(self.current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in ("p", "br") and not self.current.hidden:
            self.end_line()
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if self.current.tag == "title":
            self.title += data
        elif not self.current.hidden and (self._pieces or not data.isspace()):
            self._pieces.append((data, self.current, self._open["a"] > 0))
            self.current.characters += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start)

    def end_line(self) -> None:
        if self._pieces:
            block = self._pieces[0][1].block
            block.lines += 1
            self.lines.append(Line(block, self._pieces, self._tags))
            self._pieces, self._tags = [], 0

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        if (
            tag not in _BLOCK_TAGS
            and tag not in _INVISIBLE_TAGS
            and tag != "a"
            and self.current is self.current.block
        ):
            return
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self.current.tag in _BLOCK_TAGS and not self.current.hidden:
                self.end_line()
            self._open[self.current.tag] -= 1
            self.current = self.current.parent

    def _end_implied(self, tag: str) -> None:
        block = self.current.block
        if block.tag == "p" and block.hidden == self.current.hidden:
            self._end("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            element = self.current
            while element.tag not in tags_to_close and element.tag not in scope_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self._end(element.tag)
