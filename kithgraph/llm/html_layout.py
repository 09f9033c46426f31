"""Plain-text layout: lines with collapsing margins and hanging indents, list markers and tables."""

from __future__ import annotations

import re
import textwrap
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain, zip_longest
from typing import NamedTuple

COLUMN_GAP = 2

_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")

# Roman numerals and their values, including subtractive pairs.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


def collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace with a single space."""
    return _WHITE_SPACE.sub(" ", text)


class LineBuffer:
    """A buffer of output lines. Line breaks and markers are deferred until text follows, so that margins collapse."""

    def __init__(self, width: int) -> None:
        self._lines: list[list[str]] = []
        self._width = width
        self._indents = [0]
        self._markers = []
        self._owed, self._space = 0, False

    def require_breaks(self, count: int) -> None:
        self._owed = self._owed if self._markers else max(self._owed, count)

    def new_line(self) -> None:
        self._owed += not self._markers

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its width."""
        self._indents.append(min(self._indents[-1] + len(marker), self._width))
        self._markers.append(marker)

    def outdent(self) -> None:
        self._indents.pop()
        if self._markers:
            self._markers.pop()
        else:
            self._owed = 0

    def write(self, text: str) -> None:
        """Append text verbatim, after any pending line breaks or space."""
        if self._owed or not self._lines:
            self._lines += ([] for _ in range(self._owed - 1 if self._lines else 0))
            self._lines.append(
                [" " * self._indents[-1 - len(self._markers)], *self._markers]
            )
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._owed, self._space, self._markers = 0, False, []

    def flow(self, text: str) -> None:
        """Append inline text, collapsing whitespace."""
        text = collapse_whitespace(text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write(stripped)
            self._space = text.endswith(" ")

    def place(self, lines: list[str], running: bool = False) -> None:
        """Append lines starting at the current position. Whitespace is preserved unless ``running`` is true."""
        for index, line in enumerate(lines):
            if index:
                self.new_line()
            if line:
                (self.flow if running else self.write)(line)

    def finish(self) -> list[str]:
        return [
            "".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self._lines
        ]


def list_marker(style: str, number: int) -> str:
    """Return a list item's marker, falling back to decimal for numbers outside the alphabetic or Roman range."""
    if style in ("none", "disc", "circle", "square"):
        return "" if style == "none" else "* "
    label = ""
    if style.endswith("roman") and 0 < number < 4_000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    while style.endswith(("alpha", "latin")) and number > 0:
        number, letter_index = divmod(number - 1, 26)
        label = chr(ord("a") + letter_index) + label
    return f"{(label.upper() if style.startswith('upper') else label) or number}. "


class Cell(NamedTuple):
    """A cell's lines, colspan (``across``) and rowspan (``down``). A rowspan of 0 spans the rest of the section."""

    lines: list[str]
    across: int
    down: int


class _PlacedCell(NamedTuple):
    first: int
    end: int
    lines: list[str]


def _place_cells(section: list[list[Cell]]) -> Iterator[list[_PlacedCell]]:
    """Yield each row's non-empty cells, placed in the columns not occupied by rowspans from earlier rows.

    Spans are stored as intervals, so their cost is independent of their size.
    """
    active_spans: list[tuple[int, int, int]] = []
    for row_index, row in enumerate(section):
        active_spans = sorted(span for span in active_spans if span[2] > row_index)
        occupied = deque(active_spans)
        column = 0
        cells = []
        for lines, colspan, rowspan in row:
            while occupied and occupied[0][0] <= column:
                column = max(column, occupied.popleft()[1])
            if lines:
                cells.append(_PlacedCell(column, column + colspan, lines))
            if rowspan != 1:
                active_spans.append(
                    (
                        column,
                        column + colspan,
                        row_index + rowspan if rowspan else len(section),
                    )
                )
            column += colspan
        yield cells


def _wrap_cell(cell: _PlacedCell, width: int) -> _PlacedCell:
    """Word-wrap the cell's long lines, except those already aligned with spaces."""
    lines = []
    for line in cell.lines:
        no_wrap = len(line) <= width or "  " in line.lstrip()
        lines += (
            [line]
            if no_wrap
            else textwrap.wrap(
                line, width, break_long_words=False, break_on_hyphens=False
            )
        )
    return cell._replace(lines=lines)


def _compute_column_offsets(
    rows: list[list[_PlacedCell]], width: int
) -> dict[int, int]:
    """Return the minimum offset of each column that leaves room for every cell to its left."""
    cells_by_end = defaultdict(list)
    offsets = {}
    offset = 0
    for cell in chain.from_iterable(rows):
        cells_by_end.setdefault(cell.first, [])
        cells_by_end[cell.end].append(cell)
    for column, cells in sorted(cells_by_end.items()):
        min_offsets = (
            offsets[cell.first]
            + min(max(map(len, cell.lines), default=0), width)
            + COLUMN_GAP
            for cell in cells
        )
        offsets[column] = offset = max(offset, max(min_offsets, default=0))
    return offsets


def _render_row(row: list[_PlacedCell], offsets: dict[int, int]) -> list[str]:
    lines: list[list[str]] = []
    for texts in zip_longest(*(cell.lines for cell in row)):
        lines.append([])
        line_length = 0
        for cell, text in zip(row, texts):
            if text and line_length and line_length + COLUMN_GAP > offsets[cell.first]:
                lines.append([])
                line_length = 0
            if text:
                lines[-1] += " " * (offsets[cell.first] - line_length), text
                line_length = offsets[cell.first] + len(text)
    return ["".join(parts) for parts in lines]


def render_table(sections: list[list[list[Cell]]], width: int) -> list[str]:
    """Render a table as lines of text, with every cell aligned to its column offset.

    A column is as wide as its widest line, up to ``width``. Longer lines are wrapped if there is a cell to
    their right. If a line cannot be wrapped, the rest of the row continues in its columns on the next line.
    """
    placed_rows = (row for section in sections for row in _place_cells(section))
    rows = [
        [*(_wrap_cell(cell, width) for cell in row[:-1]), *row[-1:]]
        for row in placed_rows
    ]
    offsets = _compute_column_offsets(rows, width)
    return list(chain.from_iterable(_render_row(row, offsets) for row in rows))
