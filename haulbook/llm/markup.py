"""Tokenize a possibly malformed HTML page for template induction.

A token is the start or end of a block element, a text block, or the label that prefixes a text
block. Its *role* is a hash of its content and its DOM path, so the same tag or sentence in two
parts of a page yields two distinct tokens. No block is dropped here: boilerplate hints in the
markup are only recorded, and are applied once the template has been used to locate the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from haulbook.llm.batches import BoundedCache

# How an element is marked as boilerplate: not at all, by its class, id or role, or by its tag.
PLAIN, NAMED, TAGGED = range(3)

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)

# A numeric character reference that could exceed Python's digit limit for int conversion.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{640,};?")

# A colon within this many characters of a block's start marks the end of its label.
_LABEL_LENGTH = 32

# Repeatable elements, mapped to the open elements that their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center details dialog div dl fieldset figcaption"
    " figure footer form header hgroup hr html main menu nav ol p pre section summary table tbody"
    " tfoot thead ul".split()
).union(_IMPLIED_END_TAGS, HEADINGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())

# A class name, id or role marks boilerplate if it has a boilerplate word and any other words are
# qualifiers. So "cookie-bar" matches, but "comments-open" and "social-impact" do not.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment"
    " comments complementary consent contentinfo cookie cookies dialog footer form menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe".split()
)
_QUALIFIER_WORDS = frozenset(
    "area articles author bar block body bottom box buttons container global icons inner item js"
    " left links list main meta mobile page panel posts primary reader right search secondary"
    " section signup site slot stories text thread top unit user widget wrap wrapper".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])


class Element(NamedTuple):
    """A block element with its tag name, parent index and boilerplate level."""

    name: str
    parent: int
    declared: int


class Block(NamedTuple):
    """A text block with its element index and the role hashes of its text and label."""

    text: str
    element: int
    role: int
    label: int | None
    is_links: bool


class Page(NamedTuple):
    """A page's tokens, elements and blocks, each in document order. Element 0 is the root."""

    roles: list[int]
    elements: list[Element]
    blocks: list[Block]


class _Tag(NamedTuple):
    name: str
    identity: bytes
    in_article: int
    elsewhere: int


class _OpenElement(NamedTuple):
    name: str
    role: int
    element: int
    children: dict[bytes, int]


class PageParser:
    """A reusable HTML page parser. Role hashes are even for tags and odd for text."""

    def __init__(self):
        self._tags = BoundedCache(_parse_tag, 200_000)

    def read(self, html: str) -> Page:
        """Tokenize a whole page, closing any elements left open."""
        self._page = Page([0], [Element("", 0, PLAIN)], [])
        self._open = [_OpenElement("", 0, 0, {})]
        self._open_names = Counter()
        self._pieces, self._link_chars, self._muted = [], 0, []
        self._in_link = self._in_code = False

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, name, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if closing:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()
        return self._page

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            if self._in_link:
                self._link_chars += len("".join(self._pieces[-1].split()))

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            implicitly_closed = _IMPLIED_END_TAGS.get(name, ())
            while (
                self._open[-1].name == "p" or self._open[-1].name in implicitly_closed
            ):
                self._close()
            # A paragraph without attributes is treated as text rather than page structure.
            if name not in _VOID_TAGS and (attributes or name != "p"):
                self._open_element(self._tags[f"{name} {attributes}"])
        elif name == "br":
            self._pieces.append(" ")
        elif name == "a":
            self._in_link = True
        elif name == "code":
            self._in_code = True
        elif name not in _VOID_TAGS and not attributes.endswith("/"):
            # In a code listing, class names such as "comment" describe the code, not the page.
            min_level = TAGGED if self._in_code or self._open_names["pre"] else NAMED
            if (
                self._muted[-1:] == [name]
                or self._tags[f"{name} {attributes}"].in_article >= min_level
            ):
                self._muted.append(name)

    def _end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open_names[name] and self._close() != name:
                pass
        elif name == "a":
            self._in_link = False
        elif name == "code":
            self._in_code = False
        elif self._muted[-1:] == [name]:
            self._muted.pop()

    def _open_element(self, tag: _Tag) -> None:
        parent = self._open[-1]
        elements = self._page.elements
        occurrence = parent.children[tag.identity] = (
            parent.children.get(tag.identity, 0) + 1
        )
        sibling_index = 0 if tag.name in ("li", "dt", "dd", "tr", "p") else occurrence
        role = xxh3_64_intdigest(tag.identity, parent.role + sibling_index) >> 3 << 2
        boilerplate_level = (
            tag.in_article if self._open_names["article"] else tag.elsewhere
        )
        self._open.append(_OpenElement(tag.name, role, len(elements), {}))
        self._open_names[tag.name] += 1
        self._page.roles.append(role)
        elements.append(Element(tag.name, parent.element, boilerplate_level))

    def _close(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self._in_link = self._in_code = False
        self._page.roles.append(element.role + 2)
        return element.name

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                page = self._page
                label = None
                if (colon_index := text.find(": ", 0, _LABEL_LENGTH)) > 0:
                    label = (
                        xxh3_64_intdigest(text[:colon_index], parent.role + 1) >> 1 | 1
                    )
                    page.roles.append(label)
                page.roles.append(role := xxh3_64_intdigest(text, parent.role) >> 1 | 1)
                non_link_chars = len(text) - text.count(" ") - self._link_chars
                is_links = 4 * non_link_chars < self._link_chars
                page.blocks.append(Block(text, parent.element, role, label, is_links))
            self._pieces, self._link_chars = [], 0
        self._muted.clear()


def _parse_tag(source: str) -> _Tag:
    name, _, raw_attributes = source.partition(" ")
    attributes = {
        key: "".join(value)
        for key, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes.lower()))
    }
    # Ignore class, id and role on headings, whose id repeats their text, and on the outermost
    # elements, where they describe the layout.
    keys = (
        () if name in (*HEADINGS, "html", "body", "main") else ("class", "id", "role")
    )
    identifiers = [
        re.findall("[a-z]+", token)
        for key in keys
        for token in attributes.get(key, "").split()
    ]

    def classify_by_name(keywords: frozenset[str]) -> int:
        significant_words = (set(words) - _QUALIFIER_WORDS for words in identifiers)
        return (
            NAMED
            if any(words and words <= keywords for words in significant_words)
            else PLAIN
        )

    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in "".join(attributes.get("style", "").split())
    )
    if is_hidden or name in _BOILERPLATE_TAGS:
        article_level = TAGGED
    else:
        # Some sites wrap the whole page in a form, so that tag only gets the weaker NAMED level.
        article_level = (
            NAMED if name == "form" else classify_by_name(_BOILERPLATE_WORDS)
        )
    header_level = (
        TAGGED
        if name == "header"
        else classify_by_name(_BOILERPLATE_WORDS | _HEADER_WORDS)
    )
    identity = " ".join([name, *map("-".join, identifiers)]).encode()
    return _Tag(name, identity, article_level, max(article_level, header_level))
