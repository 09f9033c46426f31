"""Extract all visible text from web pages, laid out as in a text-mode browser.

Block elements start new lines and paragraphs are separated by blank lines. List items get markers and
hanging indents, preformatted text keeps its whitespace, and table cells are padded to align columns.
No boilerplate removal is applied: the output contains exactly the text a reader would see.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.html_layout import (
    Cell,
    LineBuffer,
    collapse_whitespace,
    list_marker,
    render_table,
)
from kithgraph.llm.html_style import (
    INITIAL_STYLE,
    LIST_TAGS,
    HIDDEN_TAGS,
    Cascade,
    Style,
)
from kithgraph.llm.html_tree import HEADING_TAGS, Element, parse

DEFAULT_WIDTH = 120

# Elements that browsers render by default with margins, with an indent, or as a box.
MARGIN_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hr listing menu ol p pre table ul xmp".split()
)
INDENTED_TAGS = frozenset(("blockquote", "dd"))
BOX_TAGS = frozenset(("button", "li", "option", "text", "textarea"))

_TABLE_SECTION_ORDER = {"thead": 1, "tbody": 2, "tfoot": 3}

_StyledElement = tuple[Element, Style]

# A render task yields subtasks that must finish before it resumes, so nested markup needs no recursion.
_RenderTask = Iterator["_Work"]


def _run_trampoline(task: _RenderTask) -> None:
    stack = [task]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    int_match = re.match(r"\s*([+-]?)0*([0-9]{1,18})", element.attributes.get(name, ""))
    return int(int_match[1] + int_match[2]) if int_match else default


class _Renderer:
    def __init__(self, cascade: Cascade, width: int):
        self._cascade, self._width = cascade, width

    def _shown(
        self, element: Element, style: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        """Yield each displayed child with its computed style."""
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        elif element.tag == "select" and "multiple" not in element.attributes:
            options = [
                child for child in element.descendants() if child.tag == "option"
            ]
            children = [
                option for option in options if "selected" in option.attributes
            ][-1:] or options[:1]
        for child in children:
            if isinstance(child, str):
                if style["visibility"] == "visible":
                    yield child, style
            elif (
                child.tag not in HIDDEN_TAGS
                and (child_style := self._cascade.style(child, style))["display"]
                != "none"
            ):
                yield child, child_style

    def _shown_elements(self, element: Element, style: Style) -> list[_StyledElement]:
        return [
            (child, child_style)
            for child, child_style in self._shown(element, style)
            if isinstance(child, Element)
        ]

    def _counting(self, element: Element, style: Style) -> tuple[int, int]:
        """Return the start value and step for numbering an element's list items."""
        if element.tag != "ol":
            return 1, 1
        if "reversed" not in element.attributes:
            return _parse_int_attribute(element, "start", 1), 1
        return (
            _parse_int_attribute(
                element,
                "start",
                sum(
                    child.tag == "li"
                    for child, _ in self._shown_elements(element, style)
                ),
            ),
            -1,
        )

    def content(self, element: Element, style: Style, out: LineBuffer) -> _RenderTask:
        item_number, step = self._counting(element, style)
        for child, child_style in self._shown(element, style):
            if isinstance(child, str):
                if child_style["white-space"] in ("normal", "nowrap"):
                    out.flow(child)
                else:
                    out.place(
                        child.split("\n"),
                        running=child_style["white-space"] == "pre-line",
                    )
            elif child.tag == "br":
                out.new_line()
            elif (
                child_style["display"].startswith(("inline", "contents"))
                and child.tag != "table"
            ):
                out.flow(separator := " " * (child.tag in BOX_TAGS))
                yield self.content(child, child_style, out)
                out.flow(separator)
            else:
                margin = (
                    2
                    if child.tag in MARGIN_TAGS
                    and not (child.tag in LIST_TAGS and element.tag == "li")
                    else 1
                )
                out.require_breaks(margin)
                if child.tag == "li":
                    item_number = _parse_int_attribute(child, "value", item_number)
                    yield self._indented(
                        list_marker(child_style["list-style-type"], item_number),
                        child,
                        child_style,
                        out,
                    )
                    item_number += step
                elif child.tag in INDENTED_TAGS:
                    yield self._indented("    ", child, child_style, out)
                else:
                    yield (self._table if child.tag == "table" else self.content)(
                        child, child_style, out
                    )
                out.require_breaks(margin)

    def _indented(
        self, marker: str, element: Element, style: Style, out: LineBuffer
    ) -> _RenderTask:
        out.indent(marker)
        yield self.content(element, style, out)
        out.outdent()

    def _table(self, table: Element, style: Style, out: LineBuffer) -> _RenderTask:
        """Render a table's captions, header, bodies and footer in that order, regardless of source order."""
        sections = []
        for child, child_style in sorted(
            self._shown_elements(table, style),
            key=lambda styled: _TABLE_SECTION_ORDER.get(styled[0].tag, 0),
        ):
            if child.tag in _TABLE_SECTION_ORDER:
                sections.append(
                    [
                        self._shown_elements(*row)
                        for row in self._shown_elements(child, child_style)
                    ]
                )
            else:
                yield self._stacked([(child, child_style)], out)
        rows = [row for section in sections for row in section if row]
        if all(len(row) == 1 and "rowspan" not in row[0][0].attributes for row in rows):
            yield self._stacked([cell for (cell,) in rows], out)
        else:
            yield self._aligned(sections, out)

    def _stacked(
        self, styled_elements: list[_StyledElement], out: LineBuffer
    ) -> _RenderTask:
        """Render a single column without alignment, which avoids copying the text of nested wrapper tables."""
        for element, style in styled_elements:
            yield self._indented("", element, style, out)
            out.require_breaks(1)

    def _aligned(
        self, sections: list[list[list[_StyledElement]]], out: LineBuffer
    ) -> _RenderTask:
        rendered_cells = {}
        for cell, style in (
            styled_cell
            for section in sections
            for row in section
            for styled_cell in row
        ):
            yield self.content(cell, style, cell_buffer := LineBuffer(self._width))
            colspan = _parse_int_attribute(cell, "colspan", 1)
            rowspan = _parse_int_attribute(cell, "rowspan", 1)
            rendered_cells[cell] = Cell(
                cell_buffer.finish(), max(colspan, 1), 1 if rowspan < 0 else rowspan
            )
        out.place(
            render_table(
                [
                    [[rendered_cells[cell] for cell, _ in row] for row in rows]
                    for rows in sections
                ],
                self._width,
            )
        )


def render(html: str, width: int = DEFAULT_WIDTH) -> tuple[str | None, str]:
    """Return a page's title (``None`` if absent) and its visible text.

    A hidden ``html`` or ``body`` is still rendered, since pages only hide those until their scripts have run.
    """
    root = parse(html)
    cascade = Cascade(root)
    body = root.children[-1]
    out = LineBuffer(width)
    style = cascade.style(body, cascade.style(root, INITIAL_STYLE)) | {
        "visibility": "visible"
    }
    _run_trampoline(_Renderer(cascade, width).content(body, style, out))
    titles = (
        collapse_whitespace("".join(node.children)).strip(" ")
        for node in root.descendants()
        if node.tag == "title"
    )
    return next(titles, None), "\n".join(out.finish())


def extract_text(pages: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Replace the ``html`` column with extracted ``title`` and ``text`` columns, without a shuffle.

    ``width`` limits padding but never truncates text: table cells wrap at it and indents are capped at it.
    Null or empty HTML yields a null title and empty text. Malformed markup is repaired as in browsers, and
    pages may have any length or nesting depth. Rows are rendered independently, so ids may be null or
    duplicated, and empty input yields empty output. Existing ``title`` and ``text`` columns are overwritten;
    all other columns are preserved.
    """

    @F.pandas_udf("title string, text string")
    def render_udf(html_series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [render(html.decode(errors="replace"), width) for html in html_series]
        )

    rendered = render_udf(F.coalesce("html", F.lit("")).cast("binary"))
    return pages.withColumns(
        {"title": rendered["title"], "text": rendered["text"]}
    ).drop("html")
