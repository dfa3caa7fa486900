"""Visible text of web pages, laid out roughly as a browser would.

Tags build a tree of open elements, with the end tags that HTML lets authors leave out. When an
element closes, its content is laid out and handed to its parent: inline text flows together,
blocks stand on lines of their own, list items get markers, and table cells are aligned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                    r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']\S*))?")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_INVISIBLE = {"head", "title", "script", "style", "template", "noscript", "iframe", "object",
              "svg", "audio", "video", "canvas", "datalist"}
_RAW = {"script", "style", "textarea", "title", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
# Blocks with an empty line around them, and blocks without.
_SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote",
           "figure", "hr"}
_BLOCK = _SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt",
                    "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li",
                    "main", "nav", "option", "section", "summary", "tr"}
_CELLS, _ROW_GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
# A start tag ends an open element of the second set, unless one of the third lies between.
_IMPLIED = {
    **dict.fromkeys(_BLOCK | _ROW_GROUPS, ({"p"}, {"table", "button"})),
    "li": ({"li"}, {"ul", "ol"}), "option": ({"option"}, {"select"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"})), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS, {"table"})),
}
# Open elements in which a part of a table can stand; others inside the table end before it.
_PLACES = {**dict.fromkeys(_CELLS, {"tr", "table"} | _ROW_GROUPS), "tr": {"table"} | _ROW_GROUPS,
           **dict.fromkeys(_ROW_GROUPS, {"table"})}
_SPAN = re.compile(r"(?<![\w-])colspan\s*=\s*[\"']?(\d+)", re.I)
_WIDEST_SPAN = 1000
_BREAK = "\0"


def _hides(attributes: str) -> bool:
    """Whether the attributes of a start tag hide its element."""
    if not _MAY_HIDE.search(attributes):
        return False
    return any(name.lower() == "hidden" or (
        name.lower() == "style" and _HIDING_STYLE.search(unescape(value)))
        for name, value in _ATTRIBUTE.findall(attributes))


class _Element:
    __slots__ = ("tag", "hidden", "span", "parts", "items")

    def __init__(self, tag: str, hidden: bool, span: int = 1) -> None:
        self.tag, self.hidden, self.span = tag, hidden, span
        # Inline text, or (lines, spaced) of a block. Cells and rows are kept as nested lists.
        self.parts: list = []
        self.items = 0


def _lines(parts: list, preformatted: bool = False) -> list[str]:
    """Lay out parts below one another; empty lines mark the space around spaced blocks."""
    lines: list[str] = []
    text: list[str] = []
    gap = False

    def flow() -> None:
        nonlocal gap
        joined = "".join(text)
        text.clear()
        if preformatted:
            added = joined.replace(_BREAK, "\n").strip("\n").split("\n") if joined.strip() else []
        else:
            added = [" ".join(line.split()) for line in joined.split(_BREAK)]
            while added and not added[-1]:
                added.pop()
        if added:
            if gap and lines:
                lines.append("")
            lines.extend(added)
            gap = False

    for part in parts:
        if isinstance(part, str):
            text.append(part)
            continue
        flow()
        block, spaced = part
        if block:
            if (gap or spaced) and lines:
                lines.append("")
            lines.extend(block)
            gap = spaced
    flow()
    return lines


def _table(rows: list[list[str | None]]) -> list[str]:
    """Rows of cells with every column as wide as its widest cell. A cell is followed by a None
    for every further column that it spans; the last of these columns makes room for it."""
    widths = [0] * max(map(len, rows), default=0)
    for narrow in (True, False):
        for row in rows:
            for first, cell, after in _spans(row):
                if narrow == (after == first + 1):
                    room = sum(widths[first:after - 1]) + 2 * (after - first - 1)
                    widths[after - 1] = max(widths[after - 1], len(cell) - room)
    return ["  ".join(cell.ljust(sum(widths[first:after]) + 2 * (after - first - 1))
                      for first, cell, after in _spans(row)).rstrip() for row in rows]


def _spans(row: list[str | None]) -> Iterator[tuple[int, str, int]]:
    """First column, text, and column after the last one of every cell."""
    first = 0
    for i in range(1, len(row) + 1):
        if i == len(row) or row[i] is not None:
            yield first, row[first], i
            first = i


class _Page:
    def __init__(self) -> None:
        self.open = [_Element("", False)]
        # Number of open elements by tag, so that no search goes through all of them in vain.
        self.count: Counter[str] = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED:
            ends, barriers = _IMPLIED[tag]
            self._close_up_to(ends, barriers)
            if tag in _BLOCK and ends != {"p"}:
                self._close_up_to({"p"}, barriers | {"table"})
        if tag in _PLACES:
            self._return_to(_PLACES[tag])
            if tag in _CELLS and self.open[-1].tag in _PLACES["tr"]:
                self.start("tr", "")
        parent = self.open[-1]
        if tag in _VOID:
            if tag == "br":
                parent.parts.append(_BREAK)
            elif tag == "hr":
                parent.parts.append((["---"], True))
            return
        hidden = parent.hidden or tag in _INVISIBLE or _hides(attributes)
        span = _SPAN.search(attributes) if tag in _CELLS else None
        self.open.append(_Element(tag, hidden, min(max(int(span[1][:4]), 1), _WIDEST_SPAN)
                                  if span else 1))
        self.count[tag] += 1

    def _close_up_to(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.close()
                return
            if self.open[depth].tag in barriers:
                return

    def _return_to(self, tags: set[str]) -> None:
        """Close what is open inside the innermost element of ``tags``, if there is one."""
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth + 1:
                    self.close()
                return

    def end(self, tag: str) -> None:
        self._close_up_to({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def close(self) -> None:
        """Lay out the innermost element and give the result to its parent."""
        element = self.open.pop()
        self.count[element.tag] -= 1
        parent, tag, parts = self.open[-1], element.tag, element.parts
        if element.hidden:
            return
        if tag in _CELLS:
            parent.parts.append([" ".join(x for x in _lines(parts) if x)])
            parent.parts.extend([None] for _ in range(element.span - 1))
        elif tag == "tr":
            # What stands between cells is shown before the table.
            parent.parts.extend(p for p in parts if not isinstance(p, list))
            cells = [c[0] for c in parts if isinstance(c, list)]
            if cells:
                parent.parts.append([cells])
        elif tag in _ROW_GROUPS:
            parent.parts.extend(parts)
        elif tag == "table":
            others = [p for p in parts if not isinstance(p, list)]
            parent.parts.append((_lines(others) + _table([p[0] for p in parts if isinstance(
                p, list) and isinstance(p[0], list)]), True))
        elif tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = _lines(self._plain(parts)) or [""]
            parent.parts.append(([mark + lines[0], *(
                " " * len(mark) + x if x else x for x in lines[1:])], False))
        elif tag in _BLOCK:
            parent.parts.append((_lines(self._plain(parts), tag == "pre"), tag in _SPACED))
        else:
            parent.parts.extend(parts)

    @staticmethod
    def _plain(parts: list) -> list:
        """Cells and rows outside a table read as text."""
        return [p if not isinstance(p, list) else
                f" {' '.join(c or '' for c in p[0]) if isinstance(p[0], list) else p[0] or ''} "
                for p in parts]


def visible_text(html: str) -> str:
    """The visible text of one page."""
    page, at = _Page(), 0
    # No tag ends later; what starts one there is text, but an open comment hides the rest.
    end = html.rfind(">") + 1
    while True:
        match = _TOKEN.search(html, at, max(at, end))
        text = html[at:match.start()] if match else html[at:].partition("<!--")[0]
        if text and not page.open[-1].hidden:
            page.open[-1].parts.append(unescape(text).replace(_BREAK, ""))
        if not match:
            break
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        tag = (match[2] or "").lower()
        if match[1]:
            page.end(tag)
        elif tag:
            page.start(tag, match[3])
            if tag in _RAW:
                close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                raw = html[at:close.start() if close else len(html)]
                if not page.open[-1].hidden:
                    page.open[-1].parts.append(unescape(raw).replace(_BREAK, ""))
                at = close.start() if close else len(html)
    while len(page.open) > 1:
        page.close()
    return "\n".join(_lines(page._plain(page.open[0].parts)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every row of ``pages`` (``html``).

    A NULL or empty page has an empty text. Broken markup never fails: unknown end tags are
    ignored and open elements end with the page. Repeated rows are laid out one by one; other
    columns are not read.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                text = [visible_text(h or "") for h in part.column("html").to_pylist()]
                yield pa.record_batch({"page_id": part.column("page_id"),
                                       "url": part.column("url"),
                                       "text": pa.array(text, pa.string())})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        local, f"page_id {id_type}, url string, text string")
