"""Parse HTML into an element tree, recovering from misnested and omitted tags as browsers do."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard that determine which end tags are implied.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PART_TAGS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
SCOPE_TAGS = frozenset("caption object table td template th".split())
FOREIGN_TAGS = frozenset(("math", "svg"))
METADATA_TAGS = frozenset("base link meta noscript script style template title".split())

_TABLE_SECTION_TAGS = frozenset(("tbody", "tfoot", "thead"))
_TABLE_CONTAINER_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_LIST_ITEM_SCOPE_TAGS = SCOPE_TAGS | (BLOCK_TAGS - {"address", "div", "p"})

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that end the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption", "colgroup"}, {"table"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS | {"caption", "colgroup"}, {"table"})
    ),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, SCOPE_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(>)?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|(?<=&#)0{8,}")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its tag, attributes and children (elements or text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def descendants(self) -> Iterator[Element]:
        """Yield this element and its descendants in document order, skipping ``svg`` and ``template`` contents."""
        stack = [self]
        while stack:
            yield (current := stack.pop())
            if current.tag not in ("svg", "template"):
                stack += (
                    child
                    for child in reversed(current.children)
                    if isinstance(child, Element)
                )


def _decode(text: str) -> str:
    """Decode character references, including those with more digits than ``int`` accepts."""
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: "�" if match[0][0] == "&" else "0", text)
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _decode("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements, with depths indexed by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self._head = Element("head")
        self._body = Element("body")
        self.root = Element("html", children=[self._head, self._body])
        self._in_head = True
        # Each entry pairs an open element (None if closed out of order) with its parent's list of children.
        self._open: list[tuple[Element | None, list]] = [
            (self._body, self.root.children)
        ]
        self._depths: dict[str, list[int]] = {}

    @property
    def _current(self) -> Element:
        return self._open[-1][0]

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _forget(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._current is None:
            if element := self._open.pop()[0]:
                self._forget(element.tag)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._close_from(depth)
        return bool(depth)

    def add(self, node: Element | str) -> list:
        """Append a node and return its parent's list of children.

        Content inside a table but outside its cells is inserted before the table (foster parenting).
        """
        is_text = isinstance(node, str)
        if self._in_head and len(self._open) == 1:
            if not node.strip(" \t\n\f") if is_text else node.tag in METADATA_TAGS:
                self._head.children.append(node)
                return self._head.children
            self._in_head = False
        if self._current.tag in _TABLE_CONTAINER_TAGS and (
            node.strip() if is_text else node.tag not in TABLE_PART_TAGS
        ):
            siblings = self._open[self._innermost({"table"})][1]
            siblings.insert(-1, node)
            return siblings
        self._current.children.append(node)
        return self._current.children

    def _prepare_table_part(self, tag: str) -> None:
        """Close misnested elements and open any implied ``tr`` or ``tbody`` that a cell or row requires."""
        is_cell = tag in ("td", "th")
        self._close_from(
            self._innermost(
                _TABLE_CONTAINER_TAGS if is_cell else _TABLE_CONTAINER_TAGS - {"tr"}
            )
            + 1
        )
        if is_cell and self._current.tag != "tr":
            self.start("tr", {})
        elif tag == "tr" and self._current.tag == "table":
            self.start("tbody", {})
        elif tag in ("caption", "colgroup"):
            self._close(_TABLE_SECTION_TAGS, {"table"})

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> Element | None:
        if tag in ("html", "body"):
            self._in_head &= tag == "html"
            for name, value in attributes.items():
                (self.root if tag == "html" else self._body).attributes.setdefault(
                    name, value
                )
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and "table" not in self._depths
        ):
            return None
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag == "table":
            self._close({"table"}, {"caption", "td", "th"})
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS | {"button"})
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag in TABLE_PART_TAGS:
            self._prepare_table_part(tag)
        siblings = self.add(element := Element(tag, attributes))
        if tag in VOID_TAGS or (
            self_closing and (tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS))
        ):
            return None
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((element, siblings))
        return element

    def end(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.add(Element("p"))
        elif tag == "br":
            self.add(Element("br"))
        elif not self._close({tag}, SCOPE_TAGS | BLOCK_TAGS) and (
            depth := self._find({tag}, SCOPE_TAGS)
        ):
            self._open[depth] = None, []
            self._forget(tag)


def parse(html: str) -> Element:
    """Parse any string as HTML and return the root ``html`` element. Comments and truncated tags are dropped."""
    html = (
        html.removeprefix("﻿")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add(_decode(html[position : markup.start()]))
        position, (end_tag_slash, name, raw_attributes, closing_bracket) = (
            markup.end(),
            markup.groups(),
        )
        if not closing_bracket:
            continue
        tag = name.lower()
        if end_tag_slash:
            builder.end(tag)
        elif (
            element := builder.start(
                tag, _parse_attributes(raw_attributes), raw_attributes.endswith("/")
            )
        ) and tag in RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END[tag].search(html, position)
            content = html[position : end_match.start()]
            position = end_match.end()
            element.children.append(
                _decode(content) if tag in ("textarea", "title") else content
            )
            builder.end(tag)
        elif tag in ("listing", "pre") and html.startswith("\n", position):
            position += 1
    if position < len(html):
        builder.add(_decode(html[position:]))
    return builder.root
