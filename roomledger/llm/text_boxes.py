"""Plain-text layout with nested boxes, rendered in a single pass in time proportional to the output size."""

import textwrap
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass(slots=True)
class Box:
    """A container of lines and nested boxes, each at a column and row. Each row must be filled from left to right."""

    width: int = 0
    height: int = 0
    parts: list[tuple["str | Box", int, int]] = field(default_factory=list)

    def place(self, part: "str | Box", column: int, row: int) -> None:
        width, height = (
            (_display_width(part), bool(part))
            if isinstance(part, str)
            else (part.width, part.height)
        )
        if height:
            self.parts.append((part, column, row))
            self.width, self.height = max(self.width, column + width), max(
                self.height, row + height
            )

    def after(self, prefix: str) -> "Box":
        """Return this box indented, with `prefix` on its first line. An empty box gets no prefix."""
        prefixed = Box()
        prefixed.place(prefix if self.height else "", 0, 0)
        prefixed.place(self, len(prefix), 0)
        return prefixed

    def painted(self) -> str:
        lines = [[] for _ in range(self.height)]
        line_widths = [0] * self.height
        stack = [(self, 0, 0)]
        while stack:
            part, column, row = stack.pop()
            if isinstance(part, str):
                lines[row] += " " * (column - line_widths[row]), part
                line_widths[row] = column + _display_width(part)
            else:
                stack += (
                    (child, column + dx, row + dy)
                    for child, dx, dy in reversed(part.parts)
                )
        return "\n".join(map("".join, lines))


# Text, a box, the number of line breaks that a block requires, or None for a collapsible space.
LayoutItem = str | Box | int | None


def stack_vertically(items: Iterable[LayoutItem], wrap_width: int | None = None) -> Box:
    """Lay out text as lines, with boxes stacked between them. Adjacent line breaks collapse to the largest count."""
    box, buffer, pending_breaks, pending_space, below_box = Box(), [], 0, False, False

    def flush_buffer() -> int:
        """Place the buffered text, skipping blank lines at the top, and return the row on which it ends."""
        row = box.height - below_box - 1
        for line in "".join(buffer).replace("\xa0", " ").split("\n"):
            for wrapped_line in _wrap_line(line.rstrip(), wrap_width):
                row = row + 1 if box.height else 0
                box.place(wrapped_line, 0, row)
        buffer.clear()
        return row

    for item in items:
        if item is None:
            pending_space = True
        elif isinstance(item, int):
            pending_breaks = max(pending_breaks, item)
        elif item.height if isinstance(item, Box) else item:
            at_line_start = buffer[-1].endswith("\n") if buffer else not below_box
            if isinstance(item, Box):
                buffer.append("\n" * (max(pending_breaks, 1) - at_line_start))
                box.place(item, 0, flush_buffer())
                pending_breaks, pending_space, below_box = 1, False, True
            else:
                buffer += [
                    "\n" * (pending_breaks - at_line_start)
                    or " " * (pending_space and not at_line_start),
                    item,
                ]
                pending_breaks, pending_space = 0, False
    flush_buffer()
    return box


def _wrap_line(line: str, width: int | None) -> list[str]:
    if width is None or len(line) <= width:
        return [line]
    return textwrap.wrap(line, width, break_long_words=False, break_on_hyphens=False)


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two for a wide character and zero for a combining one."""
    if text.isascii() or max(text) < "\N{COMBINING GRAVE ACCENT}":
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
