"""Resolve the CSS cascade for the properties that control text visibility and layout.

Declarations take precedence in this order: ``!important``, the inline ``style`` attribute, selector
specificity, then source order (later wins). Media queries are evaluated against a desktop viewport.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from kithgraph.llm.html_selectors import SelectorSet
from kithgraph.llm.html_tree import BLOCK_TAGS, Element

VIEWPORT_WIDTH_PX = 1_280
PIXELS_PER_EM = 16

# Elements whose content browsers never render as text, and elements that preserve whitespace.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
LIST_TAGS = frozenset(("dir", "menu", "ol", "ul"))

# Maps a list's ``type`` attribute to its CSS ``list-style-type``.
LIST_STYLE_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

INITIAL_STYLE = {
    "display": "inline",
    "visibility": "visible",
    "white-space": "normal",
    "list-style-type": "disc",
}

# Valid values for each property. Declarations with any other value are ignored, as in browsers.
_PROPERTY_VALUE_PATTERNS = {
    "display": r"none|contents|block|flex|grid|flow-root|list-item|(?:inline|table)(?:-[a-z]+)*",
    "visibility": r"visible|hidden|collapse",
    "white-space": r"normal|nowrap|pre|pre-wrap|pre-line|break-spaces",
    "list-style-type": r"none|disc|circle|square|decimal|(?:lower|upper)-(?:alpha|latin|roman)",
}
_CSS_WIDE_KEYWORDS = "inherit|initial|revert|unset"
_VALUE = {
    name: re.compile(rf"(?<!\S)(?:{pattern}|{_CSS_WIDE_KEYWORDS})(?![^\s!])")
    for name, pattern in _PROPERTY_VALUE_PATTERNS.items()
}
_CSS_TOKEN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?|[^{};"'/]+|.""",
    re.DOTALL,
)
_MEDIA_WIDTH = re.compile(
    r"\(\s*(min|max)-(?:device-)?width\s*:\s*([0-9]{1,9}(?:\.[0-9]+)?)(px|r?em)?\s*\)"
)

Style = dict[str, str]


class _Declaration(NamedTuple):
    name: str
    value: str
    important: bool


def _parse_declaration(source: str) -> _Declaration | None:
    name, _, raw_value = source.lower().partition(":")
    name = "list-style-type" if name.strip() == "list-style" else name.strip()
    value_match = name in _VALUE and _VALUE[name].search(raw_value)
    return (
        _Declaration(
            name, value_match[0], raw_value.partition("!")[2].strip() == "important"
        )
        if value_match
        else None
    )


def _matches_media_condition(condition: str) -> bool:
    if width_match := _MEDIA_WIDTH.fullmatch(condition):
        pixels = float(width_match[2]) * (
            PIXELS_PER_EM if width_match[3] in ("em", "rem") else 1
        )
        return (
            pixels <= VIEWPORT_WIDTH_PX
            if width_match[1] == "min"
            else pixels >= VIEWPORT_WIDTH_PX
        )
    return condition in ("", "all", "screen")


def _matches_media_query(media: str) -> bool:
    """Return whether any query in a comma-separated media query list matches."""
    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        all(map(_matches_media_condition, query.removeprefix("not ").split(" and ")))
        != query.startswith("not ")
        for query in queries
    )


def _at_rule_applies(prelude: str) -> bool:
    keyword, condition = re.match(
        r"@([-\w]*)\s*(.*)", prelude.lower(), re.DOTALL
    ).groups()
    if keyword == "media":
        return _matches_media_query(condition)
    return keyword == "layer" or (
        keyword == "supports" and not condition.startswith("not")
    )


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, list[_Declaration]]]:
    """Yield the selectors and declarations of each rule that applies on screen and affects text."""
    # One entry per open block: a rule's selectors, or a flag for whether its nested rules apply.
    block_stack: list[str | bool] = [True]
    tokens, declarations = [], []
    for token in [
        *_CSS_TOKEN.findall(stylesheet.replace("<!--", " ").replace("-->", " ")),
        "}",
    ]:
        if token not in "{};":
            tokens.append("" if token.startswith("/*") else token)
            continue
        text, tokens = "".join(tokens).strip(), []
        if token == "{":
            block_stack.append(
                block_stack[-1] is True
                and (_at_rule_applies(text) if text.startswith("@") else text)
            )
            continue
        if isinstance(block_stack[-1], str) and (
            declaration := _parse_declaration(text)
        ):
            declarations.append(declaration)
        if (
            token == "}"
            and len(block_stack) > 1
            and isinstance(closed_block := block_stack.pop(), str)
            and declarations
        ):
            yield closed_block, declarations
            declarations = []


def _default_style(element: Element, parent_style: Style) -> Style:
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    style = parent_style | {
        "display": "none" if is_hidden else "block" if tag in BLOCK_TAGS else "inline"
    }
    if tag in PREFORMATTED_TAGS:
        style["white-space"] = "pre"
    if tag in LIST_TAGS:
        style["list-style-type"] = "decimal" if tag == "ol" else "disc"
    if tag in ("li", "ol") and attributes.get("type") in LIST_STYLE_TYPES:
        style["list-style-type"] = LIST_STYLE_TYPES[attributes["type"]]
    return style


class Cascade:
    """Matches a page's embedded stylesheets against its elements."""

    def __init__(self, root: Element):
        stylesheets = (node for node in root.descendants() if node.tag == "style")
        rules = (
            rule
            for stylesheet in stylesheets
            if _matches_media_query(stylesheet.attributes.get("media", ""))
            for rule in _parse_rules("".join(stylesheet.children))
        )
        selectors = SelectorSet()
        declarations_by_selector = {
            selector: declarations
            for selector_list, declarations in rules
            for selector in selectors.add(selector_list)
        }
        self._declared: dict[Element, list[_Declaration]] = {}
        for element, matched_selectors in selectors.matches(root):
            sorted_selectors = sorted(
                matched_selectors,
                key=lambda selector: (selector.specificity, selector.number),
            )
            self._declared[element] = [
                decl
                for selector in sorted_selectors
                for decl in declarations_by_selector.get(selector, ())
            ]

    def style(self, element: Element, parent_style: Style) -> Style:
        """Return an element's computed style, given its parent's style."""
        default_style = _default_style(element, parent_style)
        declarations = self._declared.get(element, [])
        if "style" in element.attributes:
            declarations = declarations + [
                decl
                for _, inline_decls in _parse_rules(f"*{{{element.attributes['style']}")
                for decl in inline_decls
            ]
        style = default_style
        for name, value, _ in sorted(
            declarations, key=lambda declaration: declaration.important
        ):
            unset_style = INITIAL_STYLE if name == "display" else parent_style
            source_style = {
                "inherit": parent_style,
                "initial": INITIAL_STYLE,
                "revert": default_style,
                "unset": unset_style,
            }.get(value)
            style = style | {name: source_style[name] if source_style else value}
        return style
