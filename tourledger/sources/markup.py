"""HTML parsing and element selection, following a browser with scripting disabled.

Spark's XML functions reject real-world HTML, so this module uses the standard library parser. It adds
handling of mismatched tags, and tag, class and id selectors with the descendant combinator.
Parsing never raises and runs in linear time on any input.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# (pattern, replacement) pairs for markup that the standard parser fails on or parses differently from a browser.
_NORMALIZATION_RULES = (
    (re.compile(r"\r\n?"), "\n"),
    (re.compile(r"<!\["), "<! ["),
    (re.compile(r"<!---?>"), "<!---->"),
    (re.compile(r"--!>"), "-->"),
    (re.compile(r"</(script|style)[\s/][^<>]*>", re.IGNORECASE), r"</\1>"),
    (re.compile(r"&#[0-9]{100,};?"), "\N{REPLACEMENT CHARACTER}"),
)
# In an attribute, '&copy=1' is part of a URL, not an entity.
_BARE_AMPERSAND = re.compile(r"&(?!#|\w++;|(?:amp|lt|gt|quot|nbsp)(?![\w=]))", re.ASCII)
_SCRIPT_ESCAPE = re.compile(r"<!(?=--)|-->|<script[\s/>]", re.IGNORECASE)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
# A start tag with no terminator is truncated. The standard parser needs over 100x the tag's size to detect that.
_TAG_END = re.compile(r"[>\0]")

# Element categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea template iframe noframes noembed xmp".split()
)
_FOREIGN_TAGS = ("svg", "math")
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = _TABLE_TAGS | set(
    "ul ol li dl dt dd select main nav section article aside header footer".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "div p form fieldset figure blockquote pre button details h1 h2 h3 h4 h5 h6".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (["li"], _CONTAINER_TAGS),
    "a": (["a"], _CONTAINER_TAGS),
    **dict.fromkeys(("option", "optgroup"), (["option"], _CONTAINER_TAGS)),
    **dict.fromkeys(("dt", "dd"), (["dt", "dd"], _CONTAINER_TAGS)),
    **dict.fromkeys(("td", "th"), (["td", "th"], _TABLE_TAGS)),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"), (["thead", "tbody", "tfoot"], ["table"])
    ),
}
# End tag -> scope boundaries that stop the search for its start tag. Unlisted tags stop at any block element.
_END_TAG_SCOPE_BOUNDARIES = dict.fromkeys(_BLOCK_TAGS, _TABLE_TAGS) | dict.fromkeys(
    _TABLE_TAGS, ["table"]
)
_END_TAG_SCOPE_BOUNDARIES["li"] = _TABLE_TAGS | {"ul", "ol"}

# Per-worker cache of recently parsed start tags, keyed by source text.
_TAG_CACHE: dict[str, _Tag] = {}
_MAX_TAG_CACHE_SIZE = 10_000
_MAX_CACHED_TAG_LENGTH = 200
# Matches a tag short enough to be cached and the text after it, or else the empty string.
_TAG_AND_TEXT = re.compile(rf"(<[^>]{{0,{_MAX_CACHED_TAG_LENGTH - 2}}}+>)([^<]*+)|")

Selector = tuple[tuple[str, ...], ...]


def compile_selector(text: str) -> Selector:
    """Compile a selector such as 'table.results tbody tr'."""
    return tuple(tuple(re.findall(r"[.#]?[^.#]+", step)) for step in text.split())


class _Tag:
    """A parsed start tag. `marks` lists the simple selectors it matches: its name, classes and id."""

    __slots__ = ("attributes", "end_tag", "marks", "name")

    def __init__(self, name: str, attributes: dict[str, str | None]):
        self.name = name
        self.attributes = attributes
        self.end_tag = name and f"</{name}>"
        self.marks = [
            name,
            *{
                f".{class_name}"
                for class_name in _CLASS_NAME.findall(attributes.get("class") or "")
            },
        ]
        if attributes.get("id"):
            self.marks.append(f"#{attributes['id']}")


class _Page(HTMLParser):
    """A parsed page whose element and text nodes are numbered in document order, with the root at 0.

    An element spans the nodes from its own index up to, but excluding, its entry in `ends`.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__()
        self.texts = []
        self.ends = {}
        self.attributes = {}
        self._marked = defaultdict(list)
        self._matches = {}
        self._open, self._depths = [], defaultdict(list)
        self._script_escapes = 0
        self._start(_Tag("", {}))
        # Never call close(): a truncated tag is then dropped, as in a browser, instead of being reparsed as text.
        self.feed(html + "<")
        self._end_from(0)

    def _start(self, tag: _Tag) -> None:
        if tag.name in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag.name])
            if tag.name == "tr" and self._open[-1][0] == "table":
                self._start(_Tag("tbody", {}))
        node = len(self.texts)
        self.texts.append("")
        self.attributes[node] = tag.attributes
        for simple_selector in tag.marks:
            self._marked[simple_selector].append(node)
        if tag.name in _VOID_TAGS:
            self.ends[node] = node + 1
        else:
            self._depths[tag.name].append(len(self._open))
            self._open.append((tag.name, node, tag.end_tag))

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, _ = self._open.pop()
            self._depths[tag].pop()
            self.ends[node] = len(self.texts)

    def _innermost(self, tags: Iterable[str]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _end(self, tags: Iterable[str], scope_boundaries: Iterable[str]) -> None:
        if (depth := self._innermost(tags)) and depth >= self._innermost(
            scope_boundaries
        ):
            self._end_from(depth)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused."""
        return j

    def _read_familiar(self, i: int) -> int:
        """Consume consecutive cached start tags, matching end tags and text, and return the offset reached.

        This fast path covers nearly all of a page and avoids the standard parser's several calls per token.
        Raw text tags are never cached, so this text doesn't need the special cases in `handle_data`.
        """
        texts = self.texts
        ends = self.ends
        open_elements = self._open
        depths = self._depths
        for match in _TAG_AND_TEXT.finditer(self.rawdata, i):
            raw_tag, text = match.groups()
            if raw_tag == open_elements[-1][2]:
                name, node, _ = open_elements.pop()
                depths[name].pop()
                ends[node] = len(texts)
            elif tag := _TAG_CACHE.get(raw_tag):
                self._start(tag)
            else:
                break
            if text:
                texts.append(unescape(text) if "&" in text else text)
        return match.start()

    def parse_starttag(self, i: int) -> int:
        """Try the tag cache before the standard parser, since a site's pages repeat the same few tags."""
        if (end := self._read_familiar(i)) > i:
            return end
        return super().parse_starttag(i) if _TAG_END.search(self.rawdata, i) else -1

    def parse_endtag(self, i: int) -> int:
        """Parse an end tag, with a fast path for the common case of closing the innermost element."""
        expected = f"</{self._open[-1][0]}>"
        if (
            self.cdata_elem
            or len(self._open) == 1
            or not self.rawdata.startswith(expected, i)
        ):
            return super().parse_endtag(i)
        self._end_from(len(self._open) - 1)
        return i + len(expected)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        raw_tag = self.get_starttag_text()
        escaped_tag, num_escaped = _BARE_AMPERSAND.subn("&amp;", raw_tag)
        self._start(
            parsed := _Tag(
                tag,
                (
                    _Page(escaped_tag).attributes.get(1, {})
                    if num_escaped
                    else dict(reversed(attrs))
                ),
            )
        )
        if (
            tag not in _RAW_TEXT_TAGS
            and not raw_tag.endswith("/>")
            and len(raw_tag) <= _MAX_CACHED_TAG_LENGTH
        ):
            if len(_TAG_CACHE) >= _MAX_TAG_CACHE_SIZE:
                _TAG_CACHE.clear()
            _TAG_CACHE[raw_tag] = parsed

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """Honor self-closing syntax only in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if self._innermost(_FOREIGN_TAGS):
            self.handle_endtag(tag)
        elif tag in _RAW_TEXT_TAGS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        self._script_escapes = max(self._script_escapes - 1, 0)
        if self._script_escapes:
            self.texts.append("</script>")
        elif tag == self._open[-1][0]:
            self._end_from(len(self._open) - 1)
        else:
            self._end([tag], _END_TAG_SCOPE_BOUNDARIES.get(tag, _BLOCK_TAGS))

    def handle_data(self, data: str) -> None:
        parent_tag = self._open[-1][0]
        if parent_tag != "template":
            self.texts.append(data)
        if parent_tag == "script":
            # '<!--' followed by '<script' enters the double-escaped state, where an end tag doesn't close the script.
            for token in _SCRIPT_ESCAPE.findall(data):
                level = self._script_escapes
                self._script_escapes = (
                    0
                    if token == "-->"
                    else max(level, 1) if token == "<!" else level and 2
                )

    def clear_cdata_mode(self) -> None:
        if not self._script_escapes:
            super().clear_cdata_mode()

    def text(self, node: int) -> str:
        """Return all text inside an element."""
        return "".join(self.texts[node : self.ends[node]])

    def matches(self, selector: Selector) -> list[int]:
        """Return all nodes that match a selector, in document order. Results are cached per page."""
        if (nodes := self._matches.get(selector)) is not None:
            return nodes
        nodes, *other_matches = (
            self._marked[simple_selector] for simple_selector in selector[-1]
        )
        if other_matches:
            nodes = sorted(set(nodes).intersection(*other_matches))
        if len(selector) > 1:
            descendants, end = [], 0
            for ancestor in self.matches(selector[:-1]):
                if ancestor >= end:
                    end = self.ends[ancestor]
                    descendants += nodes[
                        bisect_right(nodes, ancestor) : bisect_left(nodes, end)
                    ]
            nodes = descendants
        self._matches[selector] = nodes
        return nodes


class Element(NamedTuple):
    """An element of a parsed page."""

    page: _Page
    node: int

    @property
    def text(self) -> str:
        """All text inside the element, untrimmed."""
        return self.page.text(self.node)

    def attribute(self, name: str) -> str | None:
        """Return an attribute's decoded value, using the first occurrence if it is duplicated."""
        attributes = self.page.attributes.get(self.node, {})
        return attributes[name] or "" if name in attributes else None

    def _matches(self, selector: Selector) -> tuple[list[int], int, int]:
        nodes = self.page.matches(selector)
        return (
            nodes,
            bisect_right(nodes, self.node),
            bisect_left(nodes, self.page.ends[self.node]),
        )

    def select(self, selector: Selector) -> list[Element]:
        """Return the descendants that match a selector, in document order."""
        nodes, start, stop = self._matches(selector)
        return [Element(self.page, node) for node in nodes[start:stop]]

    def children(self, selector: Selector) -> list[Element]:
        """Return the direct children that match a selector."""
        nodes = self.page.matches(selector)
        elements = []
        child = self.node + 1
        while child < self.page.ends[self.node]:
            if bisect_left(nodes, child) < bisect_right(nodes, child):
                elements.append(Element(self.page, child))
            child = self.page.ends.get(child, child + 1)
        return elements

    def first(self, selector: Selector) -> Element | None:
        """Return the first descendant that matches a selector, or None."""
        nodes, start, stop = self._matches(selector)
        return Element(self.page, nodes[start]) if start < stop else None

    def text_of(self, selector: Selector) -> str | None:
        """Return the text of the first match, or None."""
        nodes, start, stop = self._matches(selector)
        return self.page.text(nodes[start]) if start < stop else None

    def href_of(self, selector: Selector) -> str | None:
        """Return the href of the first match, or None."""
        element = self.first(selector)
        return element and element.attribute("href")


def parse_html(html: str) -> Element:
    """Parse a page and return its root element. Unclosed elements are closed at the end of the input."""
    for pattern, replacement in _NORMALIZATION_RULES:
        html = pattern.sub(replacement, html)
    return Element(_Page(html), 0)
