"""Tokenize HTML into a flat list of tags and text runs, each labelled with its zone in the page.

The parser runs in linear time and tolerates unclosed, misnested and truncated tags.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Token zones: inside an article or main landmark, outside it, or on a page without one.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Token kinds other than tag names. FURNITURE stands in for an entire boilerplate element.
WORDS, LINK_WORDS, FURNITURE = "#words", "#link words", "#furniture"

# Standard HTML element names, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt "
    "u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# ARIA roles and class or id keywords that typically indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Element roles. A _SUSPECT element is treated as boilerplate unless it wraps the main content.
_PLAIN, _MAIN, _ARTICLE, _FURNITURE, _SUSPECT = range(5)


class Token(NamedTuple):
    zone: str
    kind: str
    text: str = ""


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    role: int
    text_length: int = 0
    wraps_content: bool = False
    hidden: bool = False
    in_link: bool = False
    landmark: int = _PLAIN

    def ancestors(self) -> Iterator["_Element"]:
        element = self
        while element := element.parent:
            yield element


def tokenize_page(page: str) -> list[Token]:
    """Return the page's tokens in document order, excluding comments, scripts and styles."""
    return next(iter_candidate_tokenizations(page))


def iter_candidate_tokenizations(page: str) -> Iterator[list[Token]]:
    """Yield tokenizations, demoting the selected landmark to boilerplate until none remain."""
    elements, events = _parse_elements(page)
    _mark_content_wrappers(elements)
    while True:
        landmark, tokens = _read(elements, events)
        yield tokens
        if not landmark:
            return
        for element in elements:
            if element.role == landmark:
                element.role = _FURNITURE


def _read(
    elements: list[_Element], events: list[tuple[_Element, str | None]]
) -> tuple[int, list[Token]]:
    """Return the highest-priority landmark with visible text, and tokens zoned relative to it."""
    for element in elements:
        parent = element.parent
        is_boilerplate = element.role == _FURNITURE or (
            element.role == _SUSPECT and not element.wraps_content
        )
        element.hidden = parent.hidden or is_boilerplate
        element.in_link = parent.in_link or element.name == "a"
        element.landmark = max(
            parent.landmark, element.role * (element.role <= _ARTICLE)
        )
    visible = (
        node for node, text in events if text and not (node.hidden or text.isspace())
    )
    landmark = max((node.landmark for node in visible), default=_PLAIN)

    tokens = []
    for node, text in events:
        zone = (
            (INSIDE if node.landmark == landmark else OUTSIDE) if landmark else UNMARKED
        )
        if node.hidden:
            if text is None and not node.parent.hidden:
                tokens.append(
                    Token(zone, node.name if node.name in INLINE_TAGS else FURNITURE)
                )
        elif text is None:
            tokens.append(Token(zone, node.name))
        else:
            decoded = (
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            tokens.append(Token(zone, LINK_WORDS if node.in_link else WORDS, decoded))
    return landmark, tokens


def _parse_elements(
    page: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Parse a page into elements and ``(element, text)`` events. ``text`` is None for tags."""
    stack = [_Element("", None, _PLAIN)]
    open_tag_counts = Counter()
    elements, events = [], []

    def close_tag(name: str) -> None:
        while open_tag_counts[name]:
            events.append((closed := stack.pop(), None))
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                break

    for name, attributes, text in _scan_markup(page):
        if text:
            events.append((stack[-1], text))
            stack[-1].text_length += len(text)
        elif attributes is None:
            close_tag(name)
        else:
            if name not in INLINE_TAGS:
                close_tag("p")
            if name == stack[-1].name and name in (
                "a",
                "dd",
                "dt",
                "li",
                "td",
                "th",
                "tr",
            ):
                close_tag(name)
            element = _Element(name, stack[-1], _classify_element(name, attributes))
            elements.append(element)
            events.append((element, None))
            if name not in VOID_TAGS and not (attributes.endswith("/") and name != "a"):
                stack.append(element)
                open_tag_counts[name] += 1
    return elements, events


def _mark_content_wrappers(elements: list[_Element]) -> None:
    """Flag elements wrapping the main landmark, an article headline, or a headline and most text."""
    for element in reversed(elements):
        element.parent.text_length += element.text_length
    main_elements = [element for element in elements if element.role == _MAIN]
    # The first headline is often the site name, and the second the article title.
    headlines = [element for element in elements if element.name == "h1"]
    for anchor in main_elements[:1] + headlines[:2]:
        *wrappers, root = anchor.ancestors()
        in_landmark = any(
            e.role == _MAIN or e.name == "article" for e in (anchor, *wrappers)
        )
        for wrapper in wrappers:
            wrapper.wraps_content |= (
                in_landmark or 2 * wrapper.text_length > root.text_length
            )
        if in_landmark and anchor.name == "h1":
            break


def _scan_markup(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield ``(name, attributes, text)`` per tag or text run. Only start tags have attributes."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield "", None, page[position : match.start()]
        closing, name, attributes = match.groups()
        position = match.end()
        if name and not closing and name.lower() in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[name.lower()].search(page, position).end()
        elif name:
            yield name.lower(), None if closing else attributes, ""
    if position < len(page):
        yield "", None, page[position:]


def _classify_element(name: str, raw_attrs: str) -> int:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    if name in ("html", "body"):
        return _PLAIN
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return _FURNITURE
    if name in BOILERPLATE_TAGS:
        return _SUSPECT if name in ("form", "header") else _FURNITURE
    if name == "main" or attrs.get("role") == "main":
        return _MAIN
    if attrs:
        names = " ".join(attrs.get(key, "") for key in ("role", "class", "id"))
        parts = _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        if not BOILERPLATE_NAMES.isdisjoint(map(str.lower, parts)):
            return _SUSPECT
    return _ARTICLE if name == "article" or attrs.get("role") == "article" else _PLAIN
