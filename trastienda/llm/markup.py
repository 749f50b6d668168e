"""Extract the visible text of an HTML page as blocks annotated with their container paths."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# Tag names grouped by HTML parsing behaviour.
CONTAINER_TAGS = set("article center div main section table td".split())
BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ROOT_TAGS = set("body head html".split())
ITEM_TAGS = set("dd dt li option td th tr".split())
RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()

# Tags, and keywords in class, id and role attributes, that mark boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

# Containers nested deeper than this inherit their parent's path.
_MAX_PATH_DEPTH = 32

_BLOCK_BOUNDARY_TAGS = (
    BLOCK_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS - {"button", "select", "svg", "template"}
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
_STATE_CLASS_PATTERN = re.compile(r"(?:has|is|no|with|tag|category)[-_]")


class TextBlock(NamedTuple):
    """Whitespace-normalised text, its normalised container path, and the length of its link text."""

    text: str
    path: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    path: str
    hidden: bool
    link: bool


class _ElementStack:
    """Stack of open elements. An end tag also closes any unclosed descendants."""

    def __init__(self):
        self.stack = [_OpenElement("", "/", hidden=False, link=False)]
        self._counts = Counter()

    def open(self, tag: str, attribute_text: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in ROOT_TAGS
            or _SELF_CLOSING_PATTERN.search(attribute_text)
        ):
            return
        if tag in _BLOCK_BOUNDARY_TAGS:
            self.close("p")
        if tag in ITEM_TAGS and tag == self.stack[-1].tag:
            self.close(tag)
        parent = self.stack[-1]
        if tag in ("h1", "h2") and parent.tag == "header" and self._counts["article"]:
            # Keep the article title even though the rest of its header is boilerplate.
            parent = self.stack[-2]
        self._counts[tag] += 1
        self.stack.append(_create_element(parent, tag, attribute_text))

    def close(self, tag: str) -> None:
        open_count = self._counts[tag]
        while open_count and self._counts[tag] == open_count:
            self._counts[self.stack.pop().tag] -= 1


def blocks(page: str) -> Iterator[TextBlock]:
    """Yield non-boilerplate text blocks in page order. Line breaks within a block become spaces."""
    for _, fragments in groupby(_iter_visible_text(page), itemgetter(0)):
        _, texts, elements = zip(*fragments)
        if text := " ".join("".join(texts).split()):
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in zip(texts, elements)
                if element.link
            )
            yield TextBlock(text, elements[0].path, link_chars)


def _iter_visible_text(page: str) -> Iterator[tuple[int, str, _OpenElement]]:
    """Yield (block index, unescaped text, enclosing element) for each visible text node."""
    elements, block_index = _ElementStack(), 0
    tokens = _MARKUP_PATTERN.split(page) + [None] * _MARKUP_PATTERN.groups
    for text, _, closing, name, attribute_text in zip(
        *[iter(tokens)] * (_MARKUP_PATTERN.groups + 1)
    ):
        tag = name.lower() if name else ""
        text += " " * (tag == "br")
        if text and not elements.stack[-1].hidden:
            yield block_index, unescape(
                _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text)
            ), elements.stack[-1]
        block_index += tag in _BLOCK_BOUNDARY_TAGS
        if closing:
            elements.close(tag)
        elif tag:
            elements.open(tag, attribute_text)


def _create_element(
    parent: _OpenElement, tag: str, attribute_text: str
) -> _OpenElement:
    """Create a child element. A container's path segment is its tag and sorted classes, numbers as #."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    hidden, classes = parent.hidden or tag in BOILERPLATE_TAGS, []
    if attrs:
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not _STATE_CLASS_PATTERN.match(name)
        ]
        names = " ".join([*classes, attrs.get("id", ""), attrs.get("role", "")])
        hidden |= not BOILERPLATE_KEYWORDS.isdisjoint(
            re.findall(r"(?<![a-z0-9])[a-z]+", names)
        )
        hidden |= "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        )
    path = parent.path
    if tag in CONTAINER_TAGS and path.count("/") <= _MAX_PATH_DEPTH:
        path += (
            ".".join([tag, *sorted({re.sub(r"[\d/]+", "#", name) for name in classes})])
            + "/"
        )
    return _OpenElement(
        tag, path, hidden, parent.link or tag == "a" and "href" in attrs
    )
