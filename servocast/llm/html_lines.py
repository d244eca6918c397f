"""Parse an HTML page into text lines using the standard library's streaming parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption".split()
)
CONTAINER_TAGS = frozenset("body main article section div center td form".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set("address details summary fieldset legend hgroup".split())
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar
    banner header masthead footer contentinfo copyright sidebar aside complementary widget
    cookie cookies consent notice alert newsletter subscribe signup popup modal dialog
    share sharing social related recommended comment comments commentlist disqus reply replies""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``start`` (inclusive) to ``stop`` (exclusive).

    ``furniture`` is the tag or attribute keyword that marks the element as likely boilerplate.
    """

    tag: str
    classes: str
    parent: Element | None
    start: int
    stop: int = 0
    furniture: str = ""
    unread: bool = False


class Line(NamedTuple):
    """A text block, with the number of tags since the previous line and the number of link characters."""

    text: str
    tags: int
    linked: int
    owner: Element


def _find_boilerplate_word(tag: str, attributes: dict[str, str | None]) -> str:
    if tag in _BOILERPLATE_TAGS or tag == "form":
        return tag
    if not attributes:
        return ""
    # Ignore heading ids and multi-word labels: they describe the topic, not the element's role.
    names = [
        attributes.get("class"),
        None if tag in HEADING_TAGS else attributes.get("id"),
        attributes.get("role"),
    ]
    if (label := attributes.get("aria-label")) and label.isalpha():
        names.append(label)
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(filter(None, names))))
    return next(
        (word for word in map(str.lower, words) if word in _BOILERPLATE_WORDS), ""
    )


def _is_block(tag: str, boilerplate_word: str) -> bool:
    """Return whether an element is block-level. Custom elements qualify if they have a boilerplate keyword."""
    return tag in _BLOCK_TAGS or bool(boilerplate_word) and "-" in tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"] or "")
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.current = Element("body", "", None, 0)
        self.elements = [self.current]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = 0
        self._in_link = False

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(text, self._tags, min(self._linked, len(text)), self.current)
                )
                self._tags = 0
            self._pieces, self._linked = [], 0

    def close_current(self) -> None:
        element = self.current
        if _is_block(element.tag, element.furniture):
            self.end_line()
        element.stop, self.current = len(self.lines), element.parent
        self._open[element.tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self.current.unread:
                self.end_line()
            return
        # Ignore root element attributes: they reflect page state, such as an open menu or a fade-in.
        attributes = {} if tag in ("html", "body") else dict(attrs)
        boilerplate_word = _find_boilerplate_word(tag, attributes)
        is_skipped = tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if _is_block(tag, boilerplate_word):
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLIED_END_TAGS.get(tag, "").split()
            ):
                self.close_current()
            self.end_line()
        else:
            self._in_link |= tag == "a" and "href" in attributes
            # Within prose, a class such as "comment" is more likely to be syntax highlighting.
            is_skipped |= (
                boilerplate_word in _ADVERT_WORDS
                or bool(boilerplate_word)
                and self.current.tag not in PROSE_TAGS
            )
            if not (is_skipped or self._open[tag]):
                return
        parent = self.current
        self.current = Element(
            tag,
            attributes.get("class") or "",
            parent,
            len(self.lines),
            0,
            boilerplate_word,
            is_skipped or parent.unread,
        )
        self.elements.append(self.current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag not in ("a", "li", "p", "td", "nav")
        if depth := self._open[tag]:
            while self._open[tag] == depth:
                self.close_current()
        elif tag == "p":
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.current.unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment, whereas the base class fails on unknown keywords.
        return self.parse_bogus_comment(i)


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order. Tolerates unclosed and unmatched tags."""
    parser = _LineParser()
    # Replace oversized numeric character references, which can exceed Python's int conversion digit limit.
    parser.feed(re.sub(r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", html))
    # Skip close() if the page ends inside a tag or comment: it would emit the markup as text, in quadratic time.
    if not parser.rawdata.startswith("<"):
        parser.close()
    while parser.current:
        parser.close_current()
    return parser.lines, parser.elements
