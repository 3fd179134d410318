"""Split an HTML page into lines, one per text block, using a streaming parser.

Each line records its tag count, link count and enclosing elements. Hidden text is dropped, and
elements whose tag or attributes indicate boilerplate are flagged.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their function in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset(["article", "main"])
_CONTAINER_TAGS = ARTICLE_TAGS | {"body", "center", "div", "form", "section", "td"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references far outside the Unicode range, which can exceed Python's int parsing limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,}")

# A block is treated as a menu if more than this fraction of its text is inside links.
_MENU_LINK_DENSITY = 0.7


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``end`` (exclusive).

    ``box`` is the nearest enclosing multi-line container, which may be the element itself.
    """

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    box: Element | None = None
    style_class: str | None = None
    furniture: bool = False
    unseen: bool = False
    in_article: bool = False

    def continues(self, other: Element) -> bool:
        """Return whether ``other`` is a sibling with the same tag and class.

        Elements without a class match only if they are sections.
        """
        same_tag_and_class = (self.tag, self.style_class) == (
            other.tag,
            other.style_class,
        )
        is_groupable = bool(self.style_class) or self.tag == "section"
        return (
            is_groupable
            and same_tag_and_class
            and self.parent is other.parent
            and self is not other
        )


@dataclass(slots=True)
class Line:
    """A block of text. ``styled`` is true if it starts inside an inline element."""

    text: str
    tags: int
    links: int
    linked_chars: int
    styled: bool
    block: Element

    def is_menu(self) -> bool:
        """Return whether the line is mostly links. Prose blocks with a single link are exempt."""
        is_prose = self.block.tag in PROSE_TAGS and self.links < 2
        return self.linked_chars > _MENU_LINK_DENSITY * len(self.text) and not is_prose


@dataclass(frozen=True)
class Page:
    """A parsed page. ``elements`` is in document order, starting with the body."""

    tab_title: str
    lines: list[Line]
    elements: list[Element]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    tokens = _NAME_TOKEN_PATTERN.findall(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return {token.lower() for token in tokens}


class _LineParser(HTMLParser):
    """HTML parser that collects lines and element line ranges, tolerating malformed nesting."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tab_title: list[str] = []
        self.lines: list[Line] = []
        self.elements = [Element("body", None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._tags = self._links = self._linked = 0
        self._in_link = self._styled = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS or tag in _IGNORED_TAGS:
            self._open_inline(tag, dict(attrs))
        elif tag not in ("html", "head", "body"):
            self._end_line()
            if tag not in _VOID_TAGS:
                self._open_block(tag, dict(attrs))
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a"
        self._styled &= bool(self._pieces)
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title" and not self._open_tags["svg"]:
            self.tab_title.append(data)
        elif not self._open[-1].unseen and (self._pieces or data.strip()):
            self._pieces.append(data)
            self._linked += self._in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        """Handle an inline tag, pushing it only if it hides text or the same tag is already open."""
        if tag == "a" and "href" in attributes:
            self._in_link, self._links = True, self._links + 1
        is_boilerplate = (
            self._open[-1].tag not in PROSE_TAGS
            and _attribute_tokens(attributes) & _BOILERPLATE_NAMES
        )
        hides_text = (
            tag in _IGNORED_TAGS
            or is_boilerplate
            or _is_hidden(attributes)
            or self._open_tags[tag]
        )
        if hides_text and tag not in _VOID_TAGS:
            self._push(tag).unseen = True
        elif not self._pieces and tag not in _VOID_TAGS:
            self._styled = True

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        element = self._push(tag)
        tokens = _attribute_tokens(attributes)
        element.style_class = attributes.get("class")
        element.unseen |= _is_hidden(attributes)
        element.in_article |= tag in ARTICLE_TAGS or bool(tokens & _ARTICLE_NAMES)
        boilerplate_hints = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        if element.in_article:
            boilerplate_hints.discard("header")
        if tag in ARTICLE_TAGS and self._open_tags[tag] == 1:
            # Ignore most hints: a top-level article's classes often name its topics or page layout.
            boilerplate_hints &= {"comment", "reply", "sponsored"}
        element.furniture = (
            bool(boilerplate_hints) or attributes.get("role") in _BOILERPLATE_ROLES
        )

    def _push(self, tag: str) -> Element:
        parent = self._open[-1]
        element = Element(tag, parent, len(self.lines))
        element.unseen, element.in_article = parent.unseen, parent.in_article
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        return element

    def _pop(self) -> Element:
        self._end_line()
        element = self._open.pop()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        self._in_link &= element.unseen
        return element

    def _end_line(self) -> None:
        block = self._open[-1]
        if self._pieces and not block.unseen:
            text = " ".join("".join(self._pieces).split())
            counts = self._tags, self._links, self._linked
            self.lines.append(Line(text, *counts, self._styled, block))
            self._tags = self._links = self._linked = 0
            self._pieces, self._styled = [], False


def parse_page(html: str) -> Page:
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#0", html))
    parser.close()
    for element in parser.elements:
        is_container = (
            element.tag in _CONTAINER_TAGS
            and element.end - element.first > 1
            or element.tag in ARTICLE_TAGS
        )
        element.box = (
            element if is_container or not element.parent else element.parent.box
        )
    return Page(
        " ".join("".join(parser.tab_title).split()), parser.lines, parser.elements
    )
