"""Event-based HTML parsing that splits a page into lines of text with per-line tag counts."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block elements start a new line, void elements have no end tag, and skipped elements are never rendered as prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Classes such as has-sidebar or tag-social describe the page rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_ENDED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning lines ``start`` to ``stop`` (exclusive). ``furniture`` flags it as boilerplate."""

    tag: str
    classes: str
    parent: Block | None
    furniture: bool
    start: int
    stop: int = 0

    @property
    def style(self) -> tuple:
        """A key shared by sibling blocks with the same tag and classes."""
        return self.parent, self.tag, self.classes


class Line(NamedTuple):
    """The text between two block boundaries, with the tag count since the previous line and the link text length.

    A headline is an ``h1``, or any heading that is a prefix of the page title.
    """

    text: str
    tags: int
    link_chars: int
    block: Block
    is_headline: bool


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    muted: bool
    in_link: bool


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    class_and_id = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return not BOILERPLATE_WORDS.isdisjoint(map(str.lower, _WORD.findall(class_and_id)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _LineParser(HTMLParser):
    """An HTML parser that auto-closes unclosed elements much like a browser, in constant time per event."""

    def __init__(self):
        super().__init__()
        self.blocks = [Block("", "", None, False, 0)]
        self.lines = []
        self._stack = [_OpenElement("", self.blocks[0], False, False)]
        self._open_by_tag = defaultdict(list)
        self._title = ""
        self._pieces = []
        self._tags = 0
        self._link_chars = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._stack[-1].block
            is_headline = block.tag == "h1" or (
                block.tag in HEADING_TAGS and self._title.startswith(text)
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    min(self._link_chars, len(text)),
                    block,
                    is_headline,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        while True:
            closed = self._open_by_tag[self._stack.pop().tag].pop()
            closed.block.stop = len(self.lines)
            if closed.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].muted:
            self._end_line()
            enclosing_tag = self._stack[-1].block.tag
            if (
                enclosing_tag == "p" and tag != "br"
            ) or enclosing_tag in _ENDED_BY_SIBLING.get(tag, ()):
                self._close_through(enclosing_tag)
        self._tags += 1
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs if name != "href"}
        _, block, skip_text, in_link = self._stack[-1]
        is_boilerplate = _is_boilerplate(tag, attributes)
        skip_text = (
            skip_text
            or tag in SKIPPED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        if tag in BLOCK_TAGS:
            block_tag = "main" if attributes.get("role") == "main" else tag
            block = Block(
                block_tag,
                attributes.get("class", ""),
                block,
                is_boilerplate,
                len(self.lines),
            )
            self.blocks.append(block)
        self._stack.append(
            _OpenElement(
                tag,
                block,
                skip_text,
                in_link or (tag == "a" and len(attributes) < len(attrs)),
            )
        )
        self._open_by_tag[tag].append(self._stack[-1])

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        open_elements = self._open_by_tag[tag]
        if tag in BLOCK_TAGS and not (open_elements and open_elements[-1].muted):
            self._end_line()
        if open_elements and (
            tag in BLOCK_TAGS
            or open_elements[-1].muted
            or open_elements[-1].block is self._stack[-1].block
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.muted:
            self._pieces.append(data)
            self._link_chars += element.in_link * len(data)
        elif element.tag == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.block.stop = len(self.lines)


def parse_lines(html: str) -> tuple[list[Block], list[Line]]:
    """Parse a page into its block elements (root first) and visible lines, both in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks, parser.lines
