"""CSS selector matching for all elements of a tree in a single traversal.

A selector is a chain of compound selectors, such as ``div.menu`` and ``a``, joined by combinators. An element
matches a compound if it satisfies its predicates and the relevant ancestor, parent or preceding sibling
matched the previous compound. Matches are propagated down the tree, so matching never traverses back up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from kithgraph.llm.html_tree import Element

_IDENTIFIER = r"(?:[-\w]|[^\x00-\x7f]|\\[0-9a-fA-F]{1,6}\s?|\\.)++"
_SIMPLE_SELECTOR = re.compile(
    rf"""(?P<sign>[.\#]?)(?P<name>\*|{_IDENTIFIER})
      | \[\s*(?P<attribute>{_IDENTIFIER})\s*
          (?:(?P<operator>[~|^$*]?)=\s*(?P<value>"[^"]*"|'[^']*'|{_IDENTIFIER})\s*(?P<any_case>[iI])?\s*)?\]
      | :(?P<state>{_IDENTIFIER})(?:\((?P<argument>(?:[^()]|\([^()]*+\))*+)\))?""",
    re.VERBOSE,
)
_COMBINATOR = re.compile(r"\s*+([>+~])\s*|\s+")
_SELECTOR_LIST_ITEM = re.compile(
    r"(?:[^,(\[]|\[[^\[\]]*+\]?|\((?:[^()]|\([^()]*+\))*+\)?)++"
)
_ESCAPE = re.compile(r"\\(?:([0-9a-fA-F]{1,6})\s?|(.))")
_NTH = re.compile(r"(?:([+-]?)([0-9]{0,9})n)?([+-]?[0-9]{1,9})?")

# Specificity weights, packed into one integer: id; class, attribute or pseudo-class; and tag.
_ID, _CLASS, _TAG = 1 << 64, 1 << 32, 1

# Pseudo-classes that depend on user interaction and so never match on a static page.
_INACTIVE_PSEUDO_CLASSES = frozenset(
    "active focus focus-visible focus-within hover target visited".split()
)

_ATTRIBUTE_OPERATORS: dict[str, Callable[[str, str], bool]] = {
    "": str.__eq__,
    "~": lambda actual, expected: expected in actual.split(),
    "|": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^": lambda actual, expected: bool(expected) and actual.startswith(expected),
    "$": lambda actual, expected: bool(expected) and actual.endswith(expected),
    "*": lambda actual, expected: bool(expected) and expected in actual,
}


class _ElementContext(NamedTuple):
    """An element with its ``names`` (``*``, tag, ``#id`` and ``.classes``) and its 1-based position among siblings."""

    element: Element
    names: set[str]
    number: int
    siblings: int


_Predicate = Callable[[_ElementContext], bool]

_PSEUDO_CLASSES: dict[str, _Predicate] = {
    "root": lambda ctx: ctx.element.tag == "html",
    "empty": lambda ctx: not ctx.element.children,
    "first-child": lambda ctx: ctx.number == 1,
    "last-child": lambda ctx: ctx.number == ctx.siblings,
    "only-child": lambda ctx: ctx.siblings == 1,
    "link": lambda ctx: "href" in ctx.element.attributes,
    "checked": lambda ctx: bool(
        ctx.element.attributes.keys() & {"checked", "selected"}
    ),
    "disabled": lambda ctx: "disabled" in ctx.element.attributes,
    **dict.fromkeys(_INACTIVE_PSEUDO_CLASSES, lambda ctx: False),
}


class _UnsupportedSelectorError(ValueError):
    """Raised for a malformed or unsupported selector."""


@dataclass(frozen=True, eq=False)
class Selector:
    """A compound selector that follows compound ``number - 1`` in a chain. An element must pass all its ``tests``."""

    name: str
    tests: tuple[_Predicate, ...]
    specificity: int
    number: int
    combinator: str | None


def _unescape(name: str) -> str:
    return _ESCAPE.sub(
        lambda match: chr(min(int(match[1], 16), 0x10FFFF)) if match[1] else match[2],
        name,
    )


def _build_attribute_predicate(match: re.Match) -> _Predicate:
    name = match["attribute"].lower()
    fold_case = str.lower if match["any_case"] else str
    if (value := match["value"]) is None:
        return lambda ctx: name in ctx.element.attributes
    compare = _ATTRIBUTE_OPERATORS[match["operator"]]
    expected = fold_case(_unescape(value[1:-1] if value[0] in "\"'" else value))
    return lambda ctx: name in ctx.element.attributes and compare(
        fold_case(ctx.element.attributes[name]), expected
    )


def _build_nth_predicate(argument: str, from_end: bool) -> _Predicate:
    formula = "".join(argument.lower().split())
    if not (
        match := _NTH.fullmatch({"odd": "2n+1", "even": "2n"}.get(formula, formula))
    ):
        raise _UnsupportedSelectorError
    step = 0 if match[1] is None else int(match[1] + (match[2] or "1"))
    offset = int(match[3] or 0)

    def predicate(ctx: _ElementContext) -> bool:
        distance = (ctx.siblings + 1 - ctx.number if from_end else ctx.number) - offset
        return distance == 0 or (distance * step > 0 and distance % step == 0)

    return predicate


def _build_pseudo_class_predicate(
    pseudo_class: str, argument: str | None
) -> tuple[_Predicate, int]:
    if argument is None and pseudo_class in _PSEUDO_CLASSES:
        return _PSEUDO_CLASSES[pseudo_class], _CLASS
    if argument and pseudo_class in ("nth-child", "nth-last-child"):
        return _build_nth_predicate(argument, "last" in pseudo_class), _CLASS
    chains = [
        _parse_selector_chain(source, 0)
        for source in _SELECTOR_LIST_ITEM.findall(argument or "")
    ]
    if pseudo_class not in ("is", "not", "where") or {
        len(chain) for chain in chains
    } != {1}:
        raise _UnsupportedSelectorError

    def predicate(ctx: _ElementContext) -> bool:
        return any(
            all(test(ctx) for test in compound.tests) for (compound,) in chains
        ) != (pseudo_class == "not")

    return predicate, (
        0
        if pseudo_class == "where"
        else max(compound.specificity for (compound,) in chains)
    )


def _parse_simple_selector(match: re.Match) -> tuple[str | None, _Predicate, int]:
    """Return a simple selector's required name (if any), predicate and specificity."""
    if match["attribute"]:
        return None, _build_attribute_predicate(match), _CLASS
    if match["state"]:
        return None, *_build_pseudo_class_predicate(
            match["state"].lower(), match["argument"]
        )
    prefix, name = match["sign"], _unescape(match["name"])
    name = prefix + name if prefix else name.lower()
    return (
        name,
        lambda ctx: name in ctx.names,
        {"#": _ID, ".": _CLASS, "": _TAG * (name != "*")}[prefix],
    )


def _parse_selector_chain(source: str, first_number: int) -> list[Selector]:
    source = source.strip()
    position = 0
    combinator = None
    specificity = 0
    compounds = []
    while True:
        name, predicates = "*", []
        while match := _SIMPLE_SELECTOR.match(source, position):
            required_name, predicate, weight = _parse_simple_selector(match)
            name = required_name or name
            specificity = specificity + weight
            position = match.end()
            predicates.append(predicate)
        compounds.append(
            Selector(
                name,
                tuple(predicates),
                specificity,
                first_number + len(compounds),
                combinator,
            )
        )
        if predicates and position == len(source):
            return compounds
        if not predicates or not (match := _COMBINATOR.match(source, position)):
            raise _UnsupportedSelectorError
        combinator = match[1] or " "
        position = match.end()


class SelectorSet:
    """A page's selectors, with each compound indexed by a name that it requires."""

    def __init__(self) -> None:
        self._by_name: dict[str, list[Selector]] = defaultdict(list)
        self._count = 0

    def add(self, selector_list: str) -> Iterator[Selector]:
        """Register comma-separated selectors. Pseudo-elements and other unsupported selectors never match."""
        for source in _SELECTOR_LIST_ITEM.findall(selector_list):
            try:
                compounds = _parse_selector_chain(source, self._count)
            except _UnsupportedSelectorError:
                continue
            self._count += len(compounds)
            for compound in compounds:
                self._by_name[compound.name].append(compound)
            yield compounds[-1]

    def _reached(
        self, ctx: _ElementContext, matches_by_combinator: dict[str, Container[int]]
    ) -> list[Selector]:
        return [
            compound
            for name in ctx.names
            for compound in self._by_name.get(name, ())
            if (
                compound.combinator is None
                or compound.number - 1 in matches_by_combinator[compound.combinator]
            )
            and all(test(ctx) for test in compound.tests)
        ]

    def matches(self, root: Element) -> Iterator[tuple[Element, list[Selector]]]:
        """Yield each element that matches any compound selector, along with the compounds it matches."""
        stack = [([root], frozenset(), frozenset())] if self._count else []
        while stack:
            children, ancestor_matches, parent_matches = stack.pop()
            elements = [child for child in children if isinstance(child, Element)]
            matches_by_combinator = {
                " ": ancestor_matches,
                ">": parent_matches,
                "+": frozenset(),
                "~": set(),
            }
            for position, element in enumerate(elements, start=1):
                classes = (
                    f".{name}" for name in element.attributes.get("class", "").split()
                )
                names = {
                    "*",
                    element.tag,
                    "#" + element.attributes.get("id", ""),
                    *classes,
                }
                if compounds := self._reached(
                    _ElementContext(element, names, position, len(elements)),
                    matches_by_combinator,
                ):
                    yield element, compounds
                matches_by_combinator["+"] = matched = frozenset(
                    compound.number for compound in compounds
                )
                matches_by_combinator["~"] |= matched
                stack.append(
                    (
                        element.children,
                        (
                            ancestor_matches
                            if matched <= ancestor_matches
                            else ancestor_matches | matched
                        ),
                        matched,
                    )
                )
