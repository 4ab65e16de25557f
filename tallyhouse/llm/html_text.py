"""The visible text of web pages, laid out as a browser would show it.

A tree builder opens and closes elements, also where tags are left out, and lays
out each one when it ends: blocks stand on lines of their own, paragraphs are set
apart by a blank line, list items are marked and indented, and table cells are
padded to columns, also where they span several.  Elements that a browser does
not show give no text; inside an invisible one, children can be visible again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.executors import ship_by_value
from tallyhouse.sources.tables import read_table

ship_by_value(__name__)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
#: What can stand in a page's head; anything else ends it, as its end tag and the body's tag can be left out.
IN_HEAD = frozenset("html head title base link meta style script noscript template basefont bgsound noframes".split())
#: Blocks that a blank line sets apart, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
PLAIN = frozenset("html body div article section nav header footer main aside form fieldset address li dt dd tr td th caption thead tbody tfoot figcaption details summary option optgroup text textarea".split())
#: Open elements that a new element ends, and the ancestors beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
_REMOVED = re.compile(r"(?i)(?<![\w-])display\s*:\s*none")
_VISIBILITY = re.compile(r"(?i)(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_BREAK = "\x00"
#: The most columns and rows that a browser lets a cell span.
MAX_COLUMNS, MAX_ROWS = 1000, 65534


@dataclass
class Element:
    """An open element; inline ones share the parts of the block around them."""

    tag: str
    seen: bool  # laid out at all, with everything inside it
    visible: bool = True  # whether its own text shows
    parts: list = field(default_factory=list)  # inline text, or (set apart?, lines) of a block
    rows: list = field(default_factory=list)  # a table's rows, also those inside other elements, or a row's cells
    items: int = 0
    span: tuple[int, int] = (1, 1)  # columns and rows of a cell
    lines: list = field(default_factory=list)  # a finished cell's text


def _lines(parts: list) -> list[str]:
    """Lay out inline text and blocks below each other."""
    lines: list[str] = []
    gap, run = False, []
    for part in [*parts, (False, [])]:
        if isinstance(part, str):
            run.append(part)
            continue
        text = _SPACE.sub(" ", "".join(run)).strip(" " + _BREAK)
        run = []
        for spaced, block in ((False, [line.strip(" ") for line in text.split(_BREAK)] if text else []), part):
            if block:
                if lines and (gap or spaced):
                    lines.append("")
                if lines:
                    lines.extend(block)
                else:
                    lines = block  # only its parent holds a finished block
                gap = spaced
    return lines


def _columns(rows: list[list[Element]]) -> list[str]:
    """A table's cells, padded to the widest of their column; cells can hold several lines."""
    placed: list[list[tuple[int, Element]]] = []
    taken: dict[int, int] = {}  # by column, the row at which a cell from above ends
    widths: dict[int, int] = {}
    for at, row in enumerate(rows):
        column = 0
        placed.append([])
        for cell in row:
            while taken.get(column, 0) > at:
                column += 1
            columns, down = cell.span
            placed[-1].append((column, cell))
            if down > 1:
                taken.update(dict.fromkeys(range(column, column + columns), at + down))
            if columns == 1:
                widths[column] = max(widths.get(column, 0), max(map(len, cell.lines), default=0))
            column += columns
    width = max(widths, default=-1) + 1
    for column, cell in (place for row in placed for place in row if place[1].span[0] > 1):
        # The last column that a cell spans takes what the others have no room for.
        last = max(min(column + cell.span[0], width) - 1, column)
        room = sum(widths[at] + 2 for at in range(column, last) if at in widths)
        widths[last] = max(widths.get(last, 0), max(map(len, cell.lines), default=0) - room)
    starts, start = {}, 0
    for column in range(max(widths, default=-1) + 1):
        starts[column] = start
        start += widths[column] + 2 if column in widths else 0
    lines = []
    for row in placed:
        for texts in zip_longest(*(cell.lines for _, cell in row), fillvalue=""):
            line = ""
            for (column, _), text in zip(row, texts):
                if text:
                    line = line.ljust(starts.get(column, start))
                    line += ("  " if line and not line.endswith("  ") else "") + text
            lines.append(line)
    return lines


def _span(value: str | None, most: int) -> int:
    """A span attribute as browsers read it: 1 unless it is a positive number."""
    digits = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


class PageBuilder(HTMLParser):
    """Builds and lays out one page; ``finish`` gives its text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", True)]
        self.depths: dict[str, list[int]] = {}  # where the open elements of each tag are, innermost last

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        block = tag in SPACED or tag in PLAIN
        ended, within = ENDS.get(tag, (set(), set()))
        if block:
            self._end_open({"p"}, {"td", "th", "li", "table", "button"})
        if ended:
            self._end_open(ended, within)
        around = self.open[-1]
        if tag in VOID:
            if around.seen and around.visible and tag in ("br", "hr"):
                around.parts.append(_BREAK if tag == "br" else (True, []))
            return
        values = dict(attrs)
        style = values.get("style") or ""
        removed = tag in UNSEEN or "hidden" in values or _REMOVED.search(style)
        visibility = _VISIBILITY.search(style)
        visible = visibility[1].lower() == "visible" if visibility else around.visible
        element = Element(tag, around.seen and not removed, visible)
        if tag in ("td", "th"):
            element.span = _span(values.get("colspan"), MAX_COLUMNS), _span(values.get("rowspan"), MAX_ROWS)
        if not block and element.seen:
            element.parts = around.parts
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end_open({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self._end_head()
        if self.open[-1].seen and self.open[-1].visible:
            self.open[-1].parts.append(data.replace(_BREAK, ""))

    def _end_head(self) -> None:
        """End the head if it is the innermost open element."""
        while self.open[-1].tag == "head":
            self._end_last()

    def _innermost(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element with one of the tags, and all inside it, but none around one of ``within``."""
        depth = self._innermost(tags)
        if depth > self._innermost(within - tags):
            while len(self.open) > depth:
                self._end_last()

    def _end_last(self) -> None:
        element = self.open.pop()
        self.depths[element.tag].pop()
        around = self.open[-1]
        tag = element.tag
        if not element.seen or element.parts is around.parts:
            return
        if tag in ("pre", "textarea"):
            lines = "".join(part if isinstance(part, str) else "\n".join(part[1]) for part in element.parts).replace(_BREAK, "\n").strip("\n").split("\n")
        else:
            lines = _lines(element.parts)
        if tag in ("td", "th") and around.tag == "tr":
            element.lines = lines
            around.rows.append(element)
        elif tag == "tr":
            table = self._innermost({"table"})
            if table:
                self.open[table].rows.append(element.rows)
            else:
                lines += _columns([element.rows])
            around.parts.append((False, lines))
        else:
            if tag == "table":
                lines += _columns(element.rows)
            elif tag == "li":
                around.items += 1
                mark = f"{around.items}. " if around.tag == "ol" else "- "
                lines = [(mark if at == 0 else " " * len(mark)) + line for at, line in enumerate(lines)]
            elif tag in ("dd", "blockquote"):
                lines = ["  " + line for line in lines]
            around.parts.append((tag in SPACED, lines))

    def finish(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._end_last()
        return "\n".join(line.rstrip() for line in _lines(self.open[0].parts))


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for None."""
    page = PageBuilder()
    page.feed(html or "")
    return page.finish()


@F.pandas_udf(StringType())
def _page_text(pages: pd.Series) -> pd.Series:
    return pages.map(page_text, na_action=None).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of pages.  NULL, empty and fully hidden pages have an empty text."""
    return pages.select("page_id", "url", _page_text("html").alias("text"))


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
