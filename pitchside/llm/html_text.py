"""All visible text of web pages, laid out as a reader sees it.

A tolerant parser keeps the open elements, closing those whose end tags pages leave
out. Text goes to the innermost table cell or the page itself: blocks start on new
lines, paragraphs are set apart, list items are marked and indented, and the cells of
a table line up in columns. Cells keep their own blocks, so a page that is laid out in a
table reads like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import takewhile, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_STYLE = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([a-z-]+)")
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: The end of a tag whose slash belongs to an attribute's value.
_SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'>]+/>\Z""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is text up to their own end tag, and is not markup.
RAW = {"script", "style", "textarea", "title", "noembed", "noframes", "iframe", "xmp"}
NEVER_SHOWN = {"script", "style", "template", "title", "noscript", "noembed", "noframes", "iframe", "datalist", "object", "audio", "video", "canvas"}
#: In a drawing (SVG): elements that are not drawn where they stand, those that hold page content, and those whose text begins on a new line.
UNDRAWN = {"defs", "symbol", "clippath", "mask", "marker", "pattern", "desc", "metadata"}
_PAGE_IN_DRAWING, _DRAWN_BLOCKS = {"foreignobject", "desc"}, {"text", "foreignobject"}
#: Elements that cannot stand in a drawing and so end it.
ENDS_DRAWING = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "i", "img", "li",
                "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
#: Blocks with a blank line around them, and blocks that only begin on a new line.
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCKS = APART | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "li", "dt", "dd", "tr", "caption",
                  "form", "fieldset", "legend", "figcaption", "details", "summary", "dialog", "center", "option", "thead", "tbody", "tfoot"}
_ROWS, _CELLS = {"tr"}, {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
#: Columns are padded to at most this width, so one long cell does not widen every row.
WIDEST_COLUMN = 120
#: Whether an element is shown. Invisible ones take up their place and may hold visible ones; nothing in an absent one shows.
SHOWN, INVISIBLE, ABSENT = range(3)
#: What a start tag closes, and the elements beyond which it doesn't look.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
    "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}), "tr": (_ROWS, {"table"}),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, {"table"})),
}
_CLOSES_P = BLOCKS - {"option", "html", "body", "tr", "thead", "tbody", "tfoot", "caption"}


class Flow:
    """Text with white space collapsed and breaks between blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.mark = 0, False, ""

    def apart(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def add(self, text: str, indent: str, kept: bool) -> None:
        if not kept:
            inner = _SPACE.sub(" ", text)
            self.space |= inner[:1] == " "
            text = inner.strip(" ")
            if not text:
                return
        if self.breaks or not self.parts:
            self.parts.append(("\n" * self.breaks if self.parts else "") + (self.mark or indent))
            self.breaks, self.mark = 0, ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", "\n" + indent) if kept else text)
        self.space = not kept and inner[-1:] == " "

    def text(self) -> str:
        return "".join(self.parts)


class Element:
    """``drawing``: "svg" in a drawing, "text" in text of one, otherwise empty. ``count``: items of a list, columns
    of a cell. ``height``: rows that a cell goes down. ``summary``: how a closed ``details`` shows its first summary.

    A table has ``rows`` of cells, and in ``free`` the row from which each column is free of cells that reach down.
    """

    __slots__ = ("block", "count", "drawing", "free", "height", "hidden", "name", "rows", "summary")

    def __init__(self, name: str, hidden: int, drawing: str = "", block: bool = False) -> None:
        self.name, self.hidden, self.drawing, self.block = name, hidden, drawing, block
        self.count, self.height, self.rows, self.free, self.summary = 0, 1, [], {}, ABSENT

    def put(self, text: str, cell: Element) -> None:
        """Add a cell to the last row of this table, in the first columns that are free."""
        at, row = len(self.rows) - 1, self.rows[-1]
        while self.free.get(len(row), 0) > at:
            row.append("")
        self.free.update(dict.fromkeys(range(len(row), len(row) + cell.count), at + cell.height))
        row += [text] + [""] * (cell.count - 1)


def _span(value: str | None, most: int) -> int:
    """The number of columns or rows that an attribute gives; 1 if it gives none."""
    return min(int(value), most) if value and value.isdecimal() and len(value) < 10 else 1


def _laid_out(rows: list[list[str]]) -> str:
    """Cells side by side, every column as wide as its widest cell. The cells of a row in which one has several
    paragraphs come one after the other instead."""
    prose = [any("\n\n" in cell for cell in row) for row in rows]
    widths: list[int] = []
    for row in (r for r, long in zip(rows, prose) if not long):
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(min(len(line), WIDEST_COLUMN) for line in cell.split("\n")))
    out = []
    for i, (row, long) in enumerate(zip(rows, prose)):
        if i:
            out.append("\n\n" if long or prose[i - 1] else "\n")
        if long:
            out.append("\n\n".join(filter(None, row)))
        else:
            lines = zip_longest(*(cell.split("\n") for cell in row), fillvalue="")
            out.append("\n".join("  ".join(part.ljust(w) for part, w in zip(line, widths)).rstrip() for line in lines))
    return "".join(out)


def visible_text(html: str) -> str:
    """The text that a page shows, without scripts, comments and hidden elements."""
    stack, flows = [Element("", SHOWN)], [Flow()]

    def indent() -> str:
        """That of the innermost cell or the page; a table is indented as a whole."""
        inner = takewhile(lambda e: e.name not in _CELLS, reversed(stack))
        return "  " * max(0, sum(e.name in ("ul", "ol", "menu", "blockquote") for e in inner) - 1)

    def close() -> None:
        element = stack.pop()
        if element.name in _CELLS:
            text = flows.pop().text().strip()
            table = next((e for e in reversed(stack) if e.name == "table"), None)
            if table is not None and table.rows and element.hidden != ABSENT:
                table.put(text, element)
        elif element.name == "table" and element.hidden != ABSENT:
            if table := _laid_out([r for r in element.rows if any(r)]):
                flows[-1].apart(2)
                flows[-1].add(table, indent(), True)
            flows[-1].apart(2)
        elif element.block and element.hidden != ABSENT:
            flows[-1].apart(2 if element.name in APART and not (element.name in ("ul", "ol") and indent()) else 1)

    def close_to(names: set[str], stops: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                while len(stack) > i:
                    close()
                return
            if stack[i].name in stops:
                return

    def show(text: str) -> None:
        if text and not stack[-1].hidden and stack[-1].drawing != "svg":
            flows[-1].add(unescape(text) if "&" in text else text, indent(), any(e.name == "pre" for e in stack))

    at, last = 0, html.rfind(">") + 1
    while found := _MARKUP.search(html, at, last):
        show(html[at: found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name == "head":
            # Pages leave out its end. What it holds is hidden by itself, and anything else ends it.
            continue
        if found[1]:
            close_to({name}, {"td", "th", "table"} if name not in _CELLS | _ROWS | _SECTIONS | {"table"} else {"table"} if name != "table" else set())
            continue
        if name in ENDS_DRAWING:
            while stack[-1].drawing:
                close()
        if name in _CELLS and all(e.name != "table" for e in stack):
            continue
        if name in IMPLIED:
            close_to(*IMPLIED[name])
        if name in _CLOSES_P:
            close_to({"p"}, {"td", "th", "table", "button", "object", "foreignobject"})
        given = {a.lower(): b or c or d for a, b, c, d in _ATTRIBUTE.findall(found[3][:-1])} if len(found[3]) > 1 else {}
        outer, inside = stack[-1], stack[-1].drawing
        hidden = outer.hidden
        if name == "summary" and outer.summary != ABSENT:
            hidden, outer.summary = outer.summary, ABSENT
        # Of several values the last counts, and in drawings a style before an attribute.
        style = {c: given[c] for c in ("display", "visibility") if inside and c in given} | dict(_STYLE.findall(given.get("style", "").lower()))
        if name in NEVER_SHOWN or "hidden" in given or style.get("display") == "none" or name == "dialog" and "open" not in given or inside and name in UNDRAWN:
            hidden = ABSENT
        elif hidden != ABSENT and style.get("visibility") in ("visible", "hidden", "collapse"):
            hidden = SHOWN if style["visibility"] == "visible" else INVISIBLE
        closed = name == "details" and "open" not in given
        if (inside or name == "svg") and found[3].endswith("/>") and not _SLASH_IN_VALUE.search(found[3]):
            continue
        if name in VOID:
            if name == "br" and not hidden:
                flows[-1].apart(flows[-1].breaks + 1)
            elif name == "hr" and not hidden:
                flows[-1].apart(2)
            continue
        drawing = "svg" if name == "svg" else "" if name in _PAGE_IN_DRAWING else name if inside and name == "text" else inside
        element = Element(name, ABSENT if closed else hidden, drawing, name in BLOCKS or bool(inside) and name in _DRAWN_BLOCKS)
        if closed:
            element.summary = hidden
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            if not hidden:
                show(html[at:stop])
            at = html.find(">", stop) + 1 if end and ">" in html[stop:] else len(html)
            continue
        table = next((e for e in reversed(stack) if e.name == "table"), None)
        if name in _CELLS:
            if table is not None and not table.rows:
                table.rows.append([])
            # A height of 0 reaches to the end of the section.
            element.count, element.height = max(1, _span(given.get("colspan"), 1000)), _span(given.get("rowspan"), 65534) or 65534
            flows.append(Flow())
        elif name == "tr" and table is not None:
            table.rows.append([])
        elif name in _SECTIONS and table is not None:
            table.free.clear()
        elif name == "li" and not hidden:
            outer = next((e for e in reversed(stack) if e.name in ("ul", "ol", "menu")), stack[0])
            outer.count += 1
            flows[-1].apart(1)
            flows[-1].mark = indent() + (f"{outer.count}. " if outer.name == "ol" else "- ")
        elif element.block and not hidden:
            flows[-1].apart(2 if name in APART and not (name in ("ul", "ol") and any(e.name == "li" for e in stack)) else 1)
        stack.append(element)
    show(html[at:])
    while len(stack) > 1:
        close()
    return flows[0].text().strip("\n")


def page_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in ``text_col``, which replaces any column of
    that name, instead of ``html_col``. A null page gives null, an empty one empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else visible_text(h) for h in batch[html_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], names=[*kept, text_col])

    pages = pages.select(*(c for c in pages.columns if c not in (text_col, html_col)), html_col)
    kept = [c for c in pages.columns if c != html_col]
    return pages.mapInArrow(run, ", ".join([*(f"`{n}` {t}" for n, t in pages.dtypes if n != html_col), f"`{text_col}` string"]))


def web_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every stored web page, with its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return page_text(pages).withColumn("n_chars", F.length("text"))
