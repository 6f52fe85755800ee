"""Extract visible text from HTML, preserving blocks, lists and table alignment like a text-mode browser."""

import math
import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import map_texts
from roomledger.llm.text_boxes import Box, LayoutItem, stack_vertically

COLUMN_CHARS = 60
COLUMN_GAP = 2
# Limit defined by the HTML standard.
MAX_CELL_SPAN = 1000

# Element categories from the parsing and rendering rules of the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = RAW_TEXT_TAGS - {"textarea"} | set(
    "audio canvas datalist defs desc template video".split()
)
FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
LIST_TAGS = {"menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | set("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = SPACED_TAGS | set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav section summary".split()
)
TABLE_SCOPE_TAGS = {"table", "template"}
SCOPE_TAGS = TABLE_SCOPE_TAGS | CELL_TAGS | {"button", "caption", "object"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "tr": ({"caption", "tr"}, TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption", "tr"}, TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
}

# Every alternative can match through the end of the input, so unclosed markup is scanned only once.
MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
      | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
STYLE_RULE_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")

# A trampolined layout step: it yields child steps instead of recursing and receives each child's resulting box.
_Step = Generator["_Step", Box | None, Box | None]


def extract_text(
    pages: DataFrame,
    *,
    html: str = "html",
    text: str = "text",
    column_chars: int = COLUMN_CHARS,
) -> DataFrame:
    """Add a column with the visible text of each page, without a shuffle.

    Missing start and end tags are inferred as in a browser. Scripts, comments, closed dialog and details elements, and
    content hidden by the `hidden` attribute or an inline style are omitted. Stylesheets are not applied. Paragraphs
    and headings are separated by blank lines, list items get markers and indentation, and table cells are padded into
    aligned columns. Every cell but the last in its row is word-wrapped at `column_chars`.

    Null pages produce null and empty pages produce an empty string. Pages are rendered in full regardless of length or
    nesting depth. Rows are processed independently, so duplicates are allowed. Existing columns are preserved, except
    that the output column is overwritten if present.
    """

    def render_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            (render(source, column_chars) for source in sources.to_pylist()),
            pa.string(),
        )

    rendered = map_texts(html, lambda: render_batch, "string")
    return pages.withColumn(text, F.when(F.col(html).isNotNull(), rendered))


def render(source: str, column_chars: int = COLUMN_CHARS) -> str:
    source = source.replace("\r\n", "\n")
    builder = _TreeBuilder()
    text_start = 0
    match = MARKUP_PATTERN.search(source)
    while match:
        builder.add_text(source[text_start : match.start()])
        text_start = search_start = match.end()
        closing_slash, tag, raw_attributes = (
            match[1],
            (match[2] or "").lower(),
            match[3],
        )
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in reversed(
                        ATTRIBUTE_PATTERN.findall(raw_attributes)
                    )
                },
            )
            if raw_attributes.endswith("/") and (
                "math" in builder.depths or "svg" in builder.depths
            ):
                builder.end(tag)
            elif tag in RAW_TEXT_TAGS:
                search_start = (
                    re.compile(rf"(?i)</{tag}[\s/>]|\Z")
                    .search(source, text_start)
                    .start()
                )
        match = MARKUP_PATTERN.search(source, search_start)
    builder.add_text(source[text_start:])
    return _run(_Layout(column_chars).content(builder.finish())).painted()


@dataclass(slots=True)
class _Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    breaks: int = 0
    displayed: bool = True
    visible: bool | None = None
    verbatim: bool = False
    ended: bool = False
    children: list["_Element | str"] = field(default_factory=list)

    def number(self, attribute: str, default: int) -> int:
        match = re.match(r"\s*-?\d{1,9}", self.attributes.get(attribute, ""))
        return int(match[0]) if match else default

    def shows(self, tag: str | None) -> bool:
        return self.tag != "details" or "open" in self.attributes or tag == "summary"


class _TreeBuilder:
    """Builds the tree of displayed elements, discarding nodes that start and end while a hidden element is open."""

    def __init__(self):
        self.open = [_Element("body", visible=True)]
        # Stack depths of the open elements by tag, so lookups don't have to scan a deep stack.
        self.depths: dict[str, list[int]] = {}
        self.hidden_open = 0
        self.setting_visibility = self.open[:]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if (
            tag in ("head", "colgroup")
            or tag in TABLE_PART_TAGS
            and not self._find({"table"}, TABLE_SCOPE_TAGS)
        ):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        elif tag == "a":
            self.end(tag)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and not self._find({"tr"}, TABLE_SCOPE_TAGS):
            self.start("tr", {})
        parent = self.open[-1]
        style = dict(STYLE_RULE_PATTERN.findall(attributes.get("style", "").lower()))
        display = style.get("display", "none" if "hidden" in attributes else "")
        is_block = (
            tag in BLOCK_TAGS
            or tag in TABLE_PART_TAGS
            or tag == "option"
            or display in ("block", "flex", "grid")
        )
        breaks = 0 if display.startswith("inline") else is_block + (tag in SPACED_TAGS)
        if tag in LIST_TAGS and self._find({"li"}, SCOPE_TAGS):
            breaks = min(breaks, 1)
        visible = {"hidden": False, "collapse": False, "visible": True}.get(
            style.get("visibility")
        )
        white_space = style.get(
            "white-space",
            "pre" if parent.verbatim or tag in ("pre", "textarea") else "",
        )
        is_collapsed = (
            not parent.shows(tag) or tag == "dialog" and "open" not in attributes
        )
        displayed = not is_collapsed and tag not in HIDDEN_TAGS and display != "none"
        element = _Element(
            tag, attributes, breaks, displayed, visible, white_space.startswith("pre")
        )
        if displayed and not (tag in VOID_TAGS and self.hidden_open):
            parent.children.append(element)
        if tag not in VOID_TAGS:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)
            self.hidden_open += not displayed
            if visible is not None:
                self.setting_visibility.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find({"p"}, SCOPE_TAGS):
            self.start(tag, {})
        if tag in TABLE_PART_TAGS or tag in HIDDEN_TAGS or tag == "table":
            self._close({tag}, TABLE_SCOPE_TAGS)
        elif not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            SCOPE_TAGS if tag in BLOCK_TAGS else SCOPE_TAGS | BLOCK_TAGS,
        ):
            # A block still open inside the formatting element remains open, but no longer inherits its hidden state.
            if tag in FORMATTING_TAGS and (depth := self._find({tag}, SCOPE_TAGS)):
                self._retire(self.open[depth])

    def add_text(self, raw_text: str) -> None:
        parent = self.open[-1]
        if (
            raw_text
            and not self.hidden_open
            and self.setting_visibility[-1].visible
            and parent.shows(None)
        ):
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            parent.children.append(
                text.removeprefix("\n")
                if parent.tag == "pre" and not parent.children
                else text
            )

    def _find(self, tags: set[str], scope: set[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if none is in scope."""
        depth = max(
            (self.depths[tag][-1] for tag in tags if tag in self.depths), default=0
        )
        if 0 < depth < len(self.open) - 1 and any(
            self.depths[tag][-1] > depth for tag in scope if tag in self.depths
        ):
            return 0
        return depth

    def _close(self, tags: set[str], scope: set[str]) -> bool:
        depth = self._find(tags, scope)
        while 0 < depth < len(self.open) or self.open[-1].ended:
            element = self.open.pop()
            if not element.ended:
                self._retire(element)
                if element.displayed and self.hidden_open:
                    self.open[-1].children.pop()
            elif not element.displayed:
                self.open[-1].children.append(element)
        return depth > 0

    def _retire(self, element: _Element) -> None:
        element.ended = True
        self.depths[element.tag].pop()
        if not self.depths[element.tag]:
            del self.depths[element.tag]
        self.hidden_open -= not element.displayed
        while self.setting_visibility[-1].ended:
            self.setting_visibility.pop()

    def finish(self) -> _Element:
        while len(self.open) > 1:
            self._close({self.open[-1].tag}, set())
        return self.open[0]


def _run(step: _Step) -> Box:
    """Run a layout step on an explicit stack, since page nesting can exceed Python's recursion limit."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


@dataclass(frozen=True)
class _Layout:
    """Layout steps that build nested boxes. Child boxes are held by reference, so lines are never copied."""

    column_chars: int
    wraps: bool = False

    def content(self, element: _Element) -> _Step:
        layout_items = []
        yield self._flow(element, layout_items)
        return stack_vertically(layout_items, self.column_chars if self.wraps else None)

    def _flow(self, parent: _Element, layout_items: list[LayoutItem]) -> _Step:
        ordinal = increment = -1 if "reversed" in parent.attributes else 1
        if parent.tag == "ol":
            n_list_items = sum(
                not isinstance(node, str) and node.tag == "li"
                for node in parent.children
            )
            ordinal = parent.number("start", 1 if increment > 0 else n_list_items)
        for node in parent.children:
            if isinstance(node, str):
                text = node if parent.verbatim else WHITESPACE_PATTERN.sub(" ", node)
                separators = [
                    None if char == " " and not parent.verbatim else ""
                    for char in (text[:1], text[-1:])
                ]
                layout_items += (
                    separators[0],
                    text if parent.verbatim else text.strip(" "),
                    separators[1],
                )
                continue
            layout_items.append(node.breaks)
            if node.tag == "br":
                layout_items.append("\n")
            elif node.tag == "table":
                layout_items.append((yield self._table(node)))
            elif node.tag in ("li", "dd", "blockquote") and node.breaks:
                prefix = "- " if node.tag == "li" else "  "
                if node.tag == "li" and parent.tag == "ol":
                    ordinal = node.number("value", ordinal) + increment
                    prefix = f"{ordinal - increment}. "
                layout_items.append((yield self.content(node)).after(prefix))
            else:
                yield self._flow(node, layout_items)
            layout_items.append(node.breaks)

    def _table(self, table: _Element) -> _Step:
        """Lay out the caption and misplaced content, then the rows. Each column starts past the widest prior cell."""
        non_cell_nodes = []
        rows = []
        widths_by_stop = defaultdict(list)
        for row in _iter_table_grid(table, non_cell_nodes):
            rows.append(cells := [])
            for column, stop, cell in row:
                is_last = cell is row[-1][-1]
                cells.append(
                    (
                        column,
                        (
                            yield _Layout(
                                self.column_chars, self.wraps or not is_last
                            ).content(cell)
                        ),
                    )
                )
                widths_by_stop[stop].append(
                    (
                        column,
                        (
                            0
                            if is_last and cell.number("rowspan", 1) == 1
                            else cells[-1][1].width
                        ),
                    )
                )
        column_offsets, max_offset = {0: 0}, 0
        for stop, cells in sorted(widths_by_stop.items()):
            column_offsets[stop] = max_offset = max(
                max_offset,
                *(
                    column_offsets[column] + width + COLUMN_GAP
                    for column, width in cells
                ),
            )
        box = yield self.content(_Element("caption", children=non_cell_nodes))
        for cells in rows:
            top = box.height
            for column, content in cells:
                box.place(content, column_offsets[column], top)
        return box


def _iter_table_grid(
    table: _Element, non_cell_nodes: list[_Element | str]
) -> Iterator[list[tuple[int, int, _Element]]]:
    """Yield each row as a list of (start column, exclusive end column, cell). Row spans never cross row groups."""
    row_index, ungrouped_spans = 0, {}
    for part in _find_table_parts(table, ROW_GROUP_TAGS | {"tr"}, non_cell_nodes):
        spans = ungrouped_spans if part.tag == "tr" else {}
        for row in (
            [part]
            if part.tag == "tr"
            else _find_table_parts(part, {"tr"}, non_cell_nodes)
        ):
            cells, column = [], 0
            for cell in _find_table_parts(row, CELL_TAGS, non_cell_nodes):
                while column in spans and spans[column][0] > row_index:
                    column = spans[column][1]
                stop = column + min(max(cell.number("colspan", 1), 1), MAX_CELL_SPAN)
                spans[column] = (
                    row_index + (cell.number("rowspan", 1) or math.inf),
                    stop,
                )
                cells.append((column, stop, cell))
                column = stop
            yield cells
            row_index += 1


def _find_table_parts(
    element: _Element, tags: set[str], non_cell_nodes: list[_Element | str]
) -> Iterator[_Element]:
    """Yield descendants matching `tags`, even inside wrappers such as forms. Add other content to `non_cell_nodes`."""
    stack = element.children[::-1]
    while stack:
        child = stack.pop()
        if isinstance(child, str) or child.tag in SPACED_TAGS or child.tag == "caption":
            non_cell_nodes.append(child)
        elif child.tag in tags:
            yield child
        else:
            stack += reversed(child.children)
