"""Lenient HTML parsing that reduces a page to lines of text linked to their source elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Tags grouped by HTML semantics.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary table "
        "tbody tfoot th thead tr ul".split()
    )
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
_IMPLICITLY_CLOSED_BY |= {"tr": ("tr",), "p": _BLOCK_TAGS - {"br"}}

# Tags, roles, and class or id keywords that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with character and line counts for its subtree."""

    tag: str
    parent: Element | None
    classes: str = ""
    is_furniture: bool = False
    n_chars: int = 0
    n_lines: int = 0


@dataclass(slots=True)
class Line:
    """The text between two block tags, split into fragments at inline element boundaries."""

    block: Element
    pieces: list[tuple[str, Element]]


def strip_markup(page: str) -> tuple[list[Element], list[Line]]:
    """Return the elements in document order (synthetic root first) and the lines, with character references decoded.

    Comments, scripts, styles and the title are dropped. Runs in linear time regardless of nesting depth.
    """
    parser, position = _MarkupParser(), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match[2]:
            parser.close(match[3].lower())
        elif match[3]:
            parser.open(match[3].lower(), match[4])
    parser.add_text(page[position:])
    parser.end_line()
    for element in reversed(parser.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_lines += element.n_lines
    return parser.elements, parser.lines


class _MarkupParser:
    """Builds the element tree and lines. End tags also close unclosed descendants; unmatched end tags are ignored."""

    def __init__(self) -> None:
        self.elements = [Element("body", None)]
        self.lines = []
        self._current, self._blocks = self.elements[0], self.elements[:1]
        self._open, self._pieces = Counter(), []

    def add_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
                self.close(self._blocks[-1].tag)
        if tag in _NON_NESTING_TAGS or attributes.endswith("/") and tag != "a":
            return
        classes, is_boilerplate = _classify_element(
            tag, attributes, self._open["article"] + self._open["main"] > 0
        )
        self._current = Element(
            tag,
            self._current,
            classes,
            is_boilerplate or tag == "article" and self._open[tag] > 0,
        )
        self.elements.append(self._current)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(self._current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            if self._current is self._blocks[-1]:
                self.end_line()
                self._blocks.pop()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def end_line(self) -> None:
        if n_chars := sum(len(text.strip()) for text, _ in self._pieces):
            block = self._blocks[-1]
            block.n_chars += n_chars
            block.n_lines += 1
            self.lines.append(Line(block, self._pieces))
        self._pieces = []


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, in_content: bool) -> tuple[str, bool]:
    """Return an element's classes and whether it is boilerplate. Headers inside the main content count as content."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in attrs.get(key, "").split()
    ]
    words = {
        word.lower()
        for name in names
        if not _STATE_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    }
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_content
        and not words & {"article", "entry", "post"}
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN.search(attrs.get("style", ""))
    )
    return attrs.get("class", ""), bool(
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_page_header
        or is_hidden
    )
