"""Parse HTML pages into a single flat forest of block elements with text blocks as leaves.

Any input parses to a tree in linear time: unclosed elements are closed with their parent, and unmatched end tags are
ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Node kinds and their HTML tags. All other elements are treated as inline.
KINDS = {
    "text": "",
    "page": "html body",
    "main": "main",
    "article": "article",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption caption summary address",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "box": "div section figure details center hgroup hr",
    "furniture": "nav menu header footer aside dialog form fieldset button select label",
}

# Keywords in an element's class, id or role that indicate boilerplate, and names that indicate main content.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner footer contentinfo
    sidebar aside complementary widget related recommended share sharing social ad ads advert adverts advertisement
    sponsor sponsored promo cookie cookies consent notice alert dialog popup modal newsletter subscribe signup login
    search comment comments reply replies copyright""".split()
)
_CONTENT_NAME = re.compile(
    r"main|article|(main|article|post|entry|story)[-_]?(content|body|text)",
    re.IGNORECASE,
)

_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(KINDS.values()) for tag in tags.split()
}

_MARKUP = re.compile(
    r"""<(?: !-(?:-+>|-.*?(?:-->|\Z)) | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^>]*/>).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Forest(NamedTuple):
    """Nodes in document order. ``end`` is the exclusive end index of a node's subtree; page roots have parent -1.

    ``mark`` is an element's markup hint: 1 for main content, -1 for boilerplate. Only leaves have non-empty ``texts``.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    mark: np.ndarray
    link_chars: np.ndarray
    texts: list[str]


def parse(pages: Iterable[str | None]) -> Forest:
    """Parse each page into a tree, treating null as an empty page."""
    builder = _ForestBuilder()
    for page in pages:
        builder.add_page(page or "")
    return Forest(*np.array(builder.nodes, np.int64).reshape(-1, 6).T, builder.texts)


class _ForestBuilder:
    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = self._link_depth = 0

    def add_page(self, page: str) -> None:
        self._start("", _KIND_BY_TAG["html"], 0)
        parts = _MARKUP.split(page.removeprefix("﻿")) + [None] * 4
        for text, is_end, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and (self._pending or not text.isspace()):
                self._pending.append(
                    html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
                    if "&" in text
                    else text
                )
                self._link_chars += len(text.strip()) if self._link_depth else 0
            if is_end:
                self._on_end_tag(tag.lower())
            elif tag:
                self._on_start_tag(tag.lower(), attributes)
        self._end("")

    def _on_start_tag(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._flush()
            while (
                current_tag := self._open[-1][0]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._end(current_tag)
            if tag not in _VOID_TAGS:
                self._start(tag, _KIND_BY_TAG[tag], _classify_element(tag, attributes))
        elif tag == "a":
            self._link_depth = len(self._open)
        elif tag == "br":
            self._pending.append(" ")
        elif (
            attributes
            and not self._pending
            and tag not in _VOID_TAGS
            and _classify_element(tag, attributes) < 0
        ):
            self._start(tag, _KIND_BY_TAG["div"], -1)

    def _on_end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end(tag)
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._flush()

    def _start(self, tag: str, kind: int, mark: int) -> None:
        self._add(kind, mark, "")
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._flush()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self.nodes[node][1] = len(self.nodes)
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _flush(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add(0, 0, text)
            self._pending, self._link_chars = [], 0

    def _add(self, kind: int, mark: int, text: str) -> None:
        parent = self._open[-1][1] if self._open else -1
        self.nodes.append(
            [
                parent,
                len(self.nodes) + 1,
                len(self._open),
                kind,
                mark,
                min(self._link_chars, len(text)),
            ]
        )
        self.texts.append(text)


def _classify_element(tag: str, attributes: str) -> int:
    if _KIND_BY_TAG.get(tag) == _KIND_BY_TAG["nav"]:
        return -1
    if not attributes:
        return int(tag in ("main", "article"))
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names))
    ):
        return -1
    return int(any(map(_CONTENT_NAME.fullmatch, [tag, *names.split()])))
