"""Tokenise an HTML page into a sequence of block-level tags and text blocks.

A token's role is a hash of its DOM path and, for text, its content, which distinguishes identical
tokens at different paths. Unclosed elements are closed the way browsers close them. Text that the
markup identifies as boilerplate, such as the contents of `<nav>`, produces no token.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Token kinds. Boxes are containers that may hold the main text; a bare box has no class or id.
ARTICLE, NAMED_BOX, NAMED_SECTION, BARE_BOX, OPEN, CLOSE, TEXT, HEADLINE = range(8)

_CONTAINER_TAGS = set("body center div form main section td".split())
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _PROSE_TAGS,
    "address article aside caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup html li menu nav ol summary table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar".split()
)
_MENU_LINK_SHARE, _MENU_LINKS = 0.7, 3

_ATTRIBUTES = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)"
    r"|(iframe|noscript|script|style|textarea|title)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*){_ATTRIBUTES})",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a state or topic rather than the element itself.
_MODIFIER = re.compile(r"(?:category|has|is|no|tag|with)[-_]")


class Token(NamedTuple):
    role: int
    kind: int
    text: str = ""


@dataclass(slots=True)
class _Element:
    """A parsed element. `furniture` is its nearest ancestor-or-self marked as boilerplate."""

    tag: str
    block: str
    role: int
    parent: "_Element | None"
    furniture: "_Element | None"
    article: "_Element | None"
    size: int
    landmarks: int
    is_dropped: bool = False


def tokenise(html: str) -> list[Token]:
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    """Parser state for a single page. Each step takes amortised constant time."""

    def __init__(self):
        self._top = _Element("", "", 0, None, None, None, 0, 0)
        self._open: Counter[str] = Counter()
        self._tokens: list[tuple[Token, _Element | None]] = []
        self._furniture: list[_Element] = []
        self._pieces: list[str] = []
        self._links: list[str] = []
        self._size = self._landmarks = 0

    def add_text(self, text: str) -> None:
        """Append text to the current block, skipping inline boilerplate within that block."""
        boilerplate = self._top.furniture
        if (
            boilerplate
            and boilerplate.tag not in _BLOCK_TAGS
            and boilerplate.role == self._top.role
        ):
            return
        self._pieces.append(unescape(text))
        if self._open["a"]:
            self._links.append(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.close("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._top.block == implied_tag:
                    self.close(implied_tag)
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        parent = self._top
        element = self._top = _Element(
            tag,
            parent.block,
            parent.role,
            parent,
            parent.furniture,
            parent.article,
            self._size,
            self._landmarks,
        )
        self._open[tag] += 1
        self._landmarks += tag in ("h1", "main")
        if tag == "h1" and parent.article:
            element.furniture = parent.article.furniture
        elif tag in _BOILERPLATE_TAGS or (
            is_boilerplate and tag not in ("html", "body", "main")
        ):
            element.furniture = element
            self._furniture.append(element)
        if tag in _BLOCK_TAGS:
            element.block, element.role = tag, _hash_role(parent.role, f"<{tag} {name}")
            kind = (
                OPEN if tag not in _CONTAINER_TAGS else NAMED_BOX if name else BARE_BOX
            )
            if tag == "article":
                element.article, kind = element, ARTICLE
            elif tag == "section" and name:
                kind = NAMED_SECTION
            self._tokens.append((Token(element.role, kind), None))

    def close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> list[Token]:
        """Return the tokens, dropping boilerplate unless it wraps the headline and most of the text."""
        while self._top.parent:
            self._pop()
        self._end_block()
        for element in self._furniture:
            is_wrapper = element.landmarks and 2 * element.size > self._size
            ancestor = element.parent.furniture
            element.is_dropped = not is_wrapper or bool(
                ancestor and ancestor.is_dropped
            )
        return [
            token
            for token, boilerplate in self._tokens
            if not (boilerplate and boilerplate.is_dropped)
        ]

    def _pop(self) -> str:
        element = self._top
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._tokens.append((Token(element.role + 1, CLOSE), None))
        element.size = self._size - element.size
        element.landmarks = self._landmarks - element.landmarks
        self._open[element.tag] -= 1
        self._top = element.parent
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        element = self._top
        text = " ".join("".join(self._pieces).split())
        is_menu = sum(map(len, self._links)) > _MENU_LINK_SHARE * len(text) and (
            element.block not in _PROSE_TAGS or len(self._links) >= _MENU_LINKS
        )
        if text and not is_menu:
            kind = HEADLINE if element.block == "h1" else TEXT
            self._tokens.append(
                (Token(_hash_role(element.role, text), kind, text), element.furniture)
            )
            self._size += len(text)
        self._pieces, self._links = [], []


def _hash_role(parent_role: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(), parent_role) >> 2


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the first class or id without numbering, and whether the element is hidden or boilerplate."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    words_per_name = [
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        for key in ("class", "id", "role")
        for name in values.get(key, "").split()
        if not _MODIFIER.match(name)
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = any(
        word.lower() in _BOILERPLATE_NAMES for words in words_per_name for word in words
    )
    label = (values.get("class", "").split() or [values.get("id", "")])[0]
    return re.sub(r"[-_][0-9]+", "", label), is_hidden or is_boilerplate
