"""Render HTML pages as plain text, preserving paragraphs, lists and table alignment."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorcast.llm.frames import map_texts
from sensorcast.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse,
)

# Limits on column width, rowspan/colspan and padding. Longer text overflows its cell and is never truncated.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 64
MAX_PADDING = 400

_CELL_GAP = 2
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = ("blockquote", "dd")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _InheritedStyle(NamedTuple):
    """Style inherited by child nodes. ``numbering`` holds the enclosing list's next number, or is empty for bullets."""

    visible: bool = True
    keeps_spaces: bool = False
    numbering: list[int] | None = None


class _Cell(NamedTuple):
    first: int
    end: int
    align: str
    lines: list[str]


class _Canvas:
    """Buffer of output lines. Line breaks between adjacent blocks collapse to the largest requested count."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self.indents: list[str] = []
        self.breaks, self.space = 1, False

    def separate(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def put(self, text: str) -> None:
        if self.breaks:
            self.lines += [[] for _ in range(self.breaks - 1 if self.lines else 0)]
            self.lines.append(self.indents)
            self.indents = [" " * len(marker) for marker in self.indents]
        elif self.space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self.breaks, self.space = 0, False

    def flow(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self.space |= text[0] == " "
        if stripped := text.strip(" "):
            self.put(stripped)
            self.space = text[-1] == " "

    def verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self.breaks += line_index > 0
            if line:
                self.put(line)

    def finish(self) -> list[str]:
        return ["".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self.lines]


def _int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER.match(element.properties.get(name, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _inherit_style(element: Element, style: _InheritedStyle) -> _InheritedStyle:
    if element.tag in LISTS:
        style = style._replace(
            numbering=(
                [_int_attribute(element, "start", 1)] if element.tag == "ol" else []
            )
        )
    if white_space := element.properties.get(
        "white-space:", "pre" if element.tag in PREFORMATTED else ""
    ):
        style = style._replace(
            keeps_spaces=white_space.startswith(("pre", "break-spaces"))
        )
    if (visibility := element.properties.get("visibility:")) in (
        "visible",
        "hidden",
        "collapse",
    ):
        style = style._replace(visible=visibility == "visible")
    return style


def _list_marker(item: Element, numbering: list[int] | None) -> str:
    if not numbering:
        return "* "
    number = _int_attribute(item, "value", numbering[0])
    numbering[0] = number + 1
    return f"{number}. "


def _render_node(
    node: Element | str, canvas: _Canvas, parent_style: _InheritedStyle
) -> None:
    if isinstance(node, str):
        if parent_style.visible:
            (canvas.verbatim if parent_style.keeps_spaces else canvas.flow)(node)
        return
    style = _inherit_style(node, parent_style)
    display = node.properties.get("display:", "")
    is_block = display in _BLOCK_DISPLAYS or (
        node.tag in BLOCKS and not display.startswith("inline")
    )
    is_sublist = node.tag in LISTS and parent_style.numbering is not None
    breaks = is_block + (is_block and node.tag in _BLANK_LINE_TAGS and not is_sublist)
    indent = (
        _list_marker(node, style.numbering)
        if node.tag == "li"
        else "  " if node.tag in _INDENTED_TAGS else ""
    )
    canvas.breaks += node.tag == "br"
    canvas.separate(breaks)
    canvas.space |= node.tag in BLOCKS
    canvas.indents.append(indent if is_block else "")
    if node.tag == "table":
        _render_table(node, canvas, style)
    else:
        for child in node.children:
            _render_node(child, canvas, style)
    canvas.indents.pop()
    canvas.separate(breaks)


def _render_rows(
    parent: Element, canvas: _Canvas, style: _InheritedStyle
) -> Iterator[list[tuple[Element, list[str]]]]:
    """Yield each row's ``(cell, lines)`` pairs. As in a browser, captions and non-cell content go above the table."""
    cells = []
    for child in parent.children:
        tag = None if isinstance(child, str) else child.tag
        if tag in CELLS:
            _render_node(
                child, cell_canvas := _Canvas(), style._replace(numbering=None)
            )
            cells.append((child, cell_canvas.finish()))
        elif tag == "tr" or tag in ROW_GROUPS:
            yield from _render_rows(child, canvas, _inherit_style(child, style))
        else:
            _render_node(child, canvas, style)
    if parent.tag == "tr" or cells:
        yield cells


def _assign_columns(
    rows: Iterator[list[tuple[Element, list[str]]]],
) -> Iterator[list[_Cell]]:
    """Assign a column range to each non-empty cell, skipping columns occupied by a rowspan from an earlier row."""
    occupied_until = defaultdict(int)
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element, lines in row:
            while occupied_until[column] > row_index:
                column += 1
            colspan, rowspan = (
                min(max(_int_attribute(element, name, 1), 1), MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            if rowspan > 1:
                occupied_until.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
            if any(lines):
                align = element.properties.get(
                    "text-align:", element.properties.get("align", "")
                ).lower()
                cells.append(_Cell(column, column + colspan, align, lines))
            column += colspan
        yield cells


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    """Return the smallest start position for each column that leaves room for all preceding cells."""
    cells_by_end = {column: [] for cell in cells for column in (cell.first, cell.end)}
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    starts, position = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            position = max(position, starts[cell.first] + width + _CELL_GAP)
        starts[column] = position
    return starts


def _render_table(table: Element, canvas: _Canvas, style: _InheritedStyle) -> None:
    grid = [row for row in _assign_columns(_render_rows(table, canvas, style)) if row]
    starts = _column_starts([cell for row in grid for cell in row])
    for row in grid:
        height = max(len(cell.lines) for cell in row)
        lines = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                width = _display_width(text)
                free_width = max(
                    starts[cell.end] - starts[cell.first] - _CELL_GAP - width, 0
                )
                start = starts[cell.first] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = min(
                    max(
                        start - widths[line_index],
                        _CELL_GAP if widths[line_index] else 0,
                    ),
                    MAX_PADDING,
                )
                lines[line_index] += (" " * padding, text)
                widths[line_index] += padding + width
        for parts in lines:
            canvas.separate(1)
            canvas.put("".join(parts))


def render(html: str) -> str:
    _render_node(parse(html), canvas := _Canvas(), _InheritedStyle())
    return "\n".join(canvas.finish()).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the visible text of each ``(page_id, html)`` row and return ``(page_id, text)``.

    Paragraphs and headings are separated by a blank line, list items are marked and indented, table cells are aligned
    in columns, and preformatted text keeps its whitespace. Scripts, styles, the title, comments and content hidden by
    an attribute or inline style are dropped; style sheets are not applied. Malformed markup is repaired rather than
    rejected, and pages are never truncated, regardless of length or depth. A null or empty page yields an empty
    string. Null and duplicate IDs are passed through, and other columns are ignored. No shuffle is required.
    """

    def render_batch(batch: pa.Array) -> list:
        return [pa.array(map(render, batch.to_pylist()), pa.string())]

    return map_texts(pages, render_batch, "text string", carry="page_id", text="html")
