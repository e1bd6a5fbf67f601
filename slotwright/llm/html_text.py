"""Extract all visible text from HTML pages, with a layout like that of a text-mode browser.

Block elements start a new line, and paragraphs, headings, lists and tables are surrounded by blank lines. List
items are indented and bulleted or numbered, preformatted text keeps its whitespace, and table cells are aligned
in columns. There is no boilerplate removal: only hidden content is dropped.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from slotwright.llm.html_style import Cascade
from slotwright.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    TABLE_PARTS,
    Element,
    Tree,
)
from slotwright.llm.tasks import map_texts, with_fields

# Tag names grouped by how browsers render them.
HIDDEN_TAGS = set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
PREFORMATTED = {"listing", "pre", "textarea", "xmp"}
SPACED = {"blockquote", "dl", "figure", "hr", "p", "pre", "table", *HEADINGS, *LISTS}
ON_OWN_LINE = {"option", "textarea", *BLOCKS, *TABLE_PARTS}
INDENTED = {"blockquote", "dd"}

CELL_SEPARATOR = " | "
# These limits only affect layout: wider cells overflow their column, and deeper tables render as plain blocks.
MAX_COLUMN_WIDTH = 60
MAX_COLUMN_SPAN = 50
MAX_TABLE_DEPTH = 4
MAX_INDENT = 40

_COLLAPSIBLE = re.compile("  +")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with the visible text of each page, without a shuffle.

    Null or empty HTML produces an empty string, and malformed markup is repaired. Pages are rendered in full
    regardless of length or nesting depth. All rows are preserved, including duplicates and those with null IDs.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": [render(html) for html in html_batch.to_pylist()]}

    return with_fields(
        pages, map_texts(pages.sparkSession, html_col, extract_batch, "text string")
    )


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    tree, page_buffer = Tree(html), _LineBuffer()
    # Each element's generator yields its children's generators, so deep nesting can't hit the recursion limit.
    stack = [
        _render_nodes(
            tree.root.children,
            page_buffer,
            _Context(Cascade.of(tree.style_sheets), _ListMarkers()),
        )
    ]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return "\n".join(page_buffer.finished())


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its parent."""

    cascade: Cascade
    markers: _ListMarkers
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    table_depth: int = 0


@dataclass
class _ListMarkers:
    """Generates list item markers: numbers starting at ``number`` if it is set, and bullets otherwise."""

    number: int | None = None
    step: int = 1

    def take(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _LineBuffer:
    """Accumulates the lines of a page or table cell. If set, ``marker`` replaces the indent of the next line."""

    def __init__(self) -> None:
        self.indent = self.marker = ""
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.end_line()
        else:
            text = _COLLAPSIBLE.sub(
                " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            )
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def end_line(self) -> None:
        if self._wants_blank and self._lines and self._lines[-1]:
            self._lines.append("")
        line = (
            "".join([self.marker or self.indent, *self._parts])
            .replace("\xa0", " ")
            .replace("\xad", "")
            .rstrip()
        )
        if line or self._lines:
            self._lines.append(line)
        self._parts, self.marker, self._wants_blank = [], "", False

    def end_block(self, needs_blank_line: bool) -> None:
        if self._parts:
            self.end_line()
        self._wants_blank |= needs_blank_line

    def finished(self) -> list[str]:
        self.end_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _render_element(
    element: Element, out: _LineBuffer, parent_context: _Context
) -> Iterator:
    display, context = _compute_style(element, parent_context)
    if display == "none":
        return
    tag, children, indent = element.tag, element.children, out.indent
    is_block = not display.startswith(("inline", "contents"))
    needs_blank_line = tag in SPACED and not (tag in LISTS and parent_context.in_list)
    if is_block:
        out.end_block(needs_blank_line)
    prefix = (
        context.markers.take(element)
        if tag == "li" and is_block
        else "  " if tag in INDENTED else ""
    )
    if prefix:
        out.marker = (out.marker or indent)[:MAX_INDENT] + prefix
        out.indent = " " * len(out.marker)

    if tag in LISTS:
        context = replace(context, markers=_build_list_markers(element), in_list=True)
    elif tag == "details" and "open" not in element.attributes:
        children = [child for child in children if _tag(child) == "summary"][:1]
    elif tag in PREFORMATTED and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]

    if tag == "br":
        out.end_line()
    elif tag == "table" and context.table_depth < MAX_TABLE_DEPTH:
        rows = []
        yield _gather_rows(
            element, rows, out, replace(context, table_depth=context.table_depth + 1)
        )
        out.end_block(False)
        out.write("\n".join(_format_table(rows)), preformatted=True)
    else:
        yield from _render_nodes(children, out, context)

    if is_block:
        out.end_block(needs_blank_line)
    if prefix:
        out.indent, out.marker = indent, out.marker[: len(indent)]


def _render_nodes(
    nodes: list[Element | str], out: _LineBuffer, context: _Context
) -> Iterator:
    for node in nodes:
        if isinstance(node, Element):
            yield _render_element(node, out, context)
        elif context.visible:
            out.write(node, context.preformatted)


def _gather_rows(
    parent: Element, rows: list[list], out: _LineBuffer, context: _Context
) -> Iterator:
    """Render each cell separately into ``rows``. Captions and content outside cells go to ``out``, above the table."""
    for child in parent.children:
        if _tag(child) not in TABLE_PARTS or child.tag == "caption":
            yield from _render_nodes([child], out, context)
            continue
        display, child_context = _compute_style(child, context)
        if display == "none":
            continue
        if child.tag in CELLS:
            cell_buffer = _LineBuffer()
            yield _render_nodes(child.children, cell_buffer, child_context)
            rows[-1].append(
                (
                    cell_buffer.finished(),
                    _get_int_attribute(child, "colspan", 1),
                    _get_int_attribute(child, "rowspan", 1),
                )
            )
        else:
            if child.tag == "tr":
                rows.append([])
            yield _gather_rows(child, rows, out, child_context)


def _format_table(rows: list[list[tuple[list[str], int, int]]]) -> Iterator[str]:
    """Yield the table's aligned lines. A spanning cell is written to its first slot, leaving the others empty."""
    grid, occupied_until_row, widths = [], {}, {}
    for row_idx, cells in enumerate(rows):
        slots: list[list[str]] = []
        for lines, colspan, rowspan in cells:
            while occupied_until_row.get(len(slots), 0) > row_idx:
                slots.append([])
            widths[len(slots)] = min(
                MAX_COLUMN_WIDTH,
                max([widths.get(len(slots), 0), *map(_display_width, lines)]),
            )
            for content in [lines, *[[]] * (min(colspan, MAX_COLUMN_SPAN) - 1)]:
                if len(slots) < MAX_COLUMN_SPAN:
                    occupied_until_row[len(slots)] = row_idx + rowspan
                slots.append(content)
        grid.append(slots)
    for slots in grid:
        for parts in zip_longest(*slots, fillvalue=""):
            last_col = max((col for col, part in enumerate(parts) if part), default=0)
            visible_parts = [
                (part, widths[col])
                for col, part in enumerate(parts[: last_col + 1])
                if widths.get(col)
            ]
            yield CELL_SEPARATOR.join(
                part + " " * (width - _display_width(part))
                for part, width in visible_parts
            )


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return max(
        1,
        sum(
            1 + (unicodedata.east_asian_width(c) in "WF")
            for c in text
            if not unicodedata.combining(c)
        ),
    )


def _build_list_markers(element: Element) -> _ListMarkers:
    if element.tag != "ol":
        return _ListMarkers()
    is_reversed = "reversed" in element.attributes
    start = _get_int_attribute(
        element,
        "start",
        sum(_tag(child) == "li" for child in element.children) if is_reversed else 1,
    )
    return _ListMarkers(start, -1 if is_reversed else 1)


def _compute_style(element: Element, context: _Context) -> tuple[str, _Context]:
    """Return the element's ``display`` value and the context for its children."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return "none", context
    style, cascade = context.cascade.apply(element)
    if cascade is not context.cascade:
        context = replace(context, cascade=cascade)
    if tag in PREFORMATTED:
        style.setdefault("white-space", "pre")
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = replace(context, visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = replace(
            context,
            preformatted=style["white-space"].startswith(("pre", "break-spaces")),
        )
    return style.get("display", "block" if tag in ON_OWN_LINE else "inline"), context


def _tag(node: Element | str) -> str:
    return node.tag if isinstance(node, Element) else ""


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
