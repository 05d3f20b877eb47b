"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 100

# Block elements used for prose and for page layout, respectively.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address caption".split()
)
LAYOUT_TAGS = frozenset(
    "div main article section header hgroup center details summary fieldset "
    "table thead tbody tfoot tr td th".split()
)
# Tags, ARIA roles and id/class keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer menu nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_HIDES_OR_CLOSES = re.compile(r"hidden|display|/\Z", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?|(/)\Z"""
)
_IN_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, a raw text element with its content, a tag, or any other declaration. Unclosed
# markup extends to the end of the page, as in browsers, which also keeps matching linear in time.
_MARKUP = re.compile(
    rf"""<(?:
      !--(?:-?>|.*?(?:--!?>|\Z))
    | (script|style|title|textarea|iframe)(?=[\s/>]){_IN_TAG}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | (/?[a-z][^\s/>]*+)({_IN_TAG})>?
    | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Block(NamedTuple):
    """Whitespace-normalized text between block boundaries. ``place`` is its index in page order."""

    place: int
    text: str
    link_chars: int


class Label(NamedTuple):
    """The key used to match corresponding elements across pages."""

    tag: str
    names: tuple[str, ...] = ()
    is_furniture: bool = False


class Element(NamedTuple):
    """A block element and the text blocks it directly contains."""

    label: Label
    blocks: list[Block]
    children: list[Element]


def parse(html: str) -> Element:
    """Parse a page into a tree, decoding character references and dropping hidden content.

    Inline tags are stripped, and ``br`` ends a block. Text nested deeper than ``MAX_DEPTH``
    blocks is attached to its ancestor at that depth.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            builder.end_tag(tag[1:].lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.root


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies to its content."""

    tag: str
    block_tag: str
    element: Element
    depth: int
    is_unseen: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element(Label("body"), [], [])
        self._open = [_OpenTag("", "", self.root, 0, False)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = self._blocks = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
        # Most inline tags differ only in a URL, so their attributes aren't worth parsing.
        parsed_attrs = _parse_attributes(
            attributes if is_block or _HIDES_OR_CLOSES.search(attributes) else ""
        )
        _, block_tag, element, depth, is_hidden = self._open[-1]
        is_hidden = is_hidden or parsed_attrs.is_hidden or tag in IGNORED_TAGS
        if is_block:
            self.end_block()
            block_tag = tag
            if not is_hidden and depth < MAX_DEPTH:
                in_content = tag == "header" and any(
                    map(self._open_tags.get, ("article", "main"))
                )
                element.children.append(
                    Element(_build_label(tag, in_content, parsed_attrs), [], [])
                )
                element, depth = element.children[-1], depth + 1
        elif tag in IGNORED_TAGS:
            block_tag = tag
        self._open.append(_OpenTag(tag, block_tag, element, depth, is_hidden))
        self._open_tags[tag] += 1
        if parsed_attrs.closes_itself:
            self.end_tag(tag)

    def end_tag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1].block_tag in _HEADINGS:
            tag = self._open[-1].block_tag
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, escaped: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(text := _decoded(escaped))
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._open[-1].element.blocks.append(
                    Block(self._blocks, text, self._link_chars)
                )
                self._blocks += 1
            self._parts, self._link_chars = [], 0


def _decoded(escaped: str) -> str:
    try:
        return unescape(escaped)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Truncate to eight digits, which
        # is already out of the Unicode range.
        return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", escaped))


class _TagAttributes(NamedTuple):
    """The parsed attributes of a start tag."""

    names: str
    role: str | None
    is_hidden: bool
    closes_itself: bool


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> _TagAttributes:
    matches = _ATTRIBUTE.findall(attributes)
    values = {
        name.lower() or slash: _decoded("".join(value))
        for name, *value, slash in matches
    }
    names = f"{values.get('id', '')} {values.get('class', '')}"
    is_hidden = "hidden" in values or bool(
        _NOT_DISPLAYED.search(values.get("style", ""))
    )
    return _TagAttributes(names, values.get("role"), is_hidden, "/" in values)


@lru_cache(maxsize=4096)
def _build_label(tag: str, in_content: bool, stated: _TagAttributes) -> Label:
    """Build a label, reducing id and class names to words so ``post-17`` matches ``post-18``."""
    names = tuple(word.lower() for word in _NAME_WORD.findall(stated.names))
    is_boilerplate = (
        (tag == "header" and not in_content)
        or tag in BOILERPLATE_TAGS
        or stated.role in BOILERPLATE_ROLES
        or (tag not in _HEADINGS and not BOILERPLATE_WORDS.isdisjoint(names))
    )
    return Label(tag, names, is_boilerplate)
