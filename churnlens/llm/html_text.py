"""Text of web pages as a reader sees it.

A page becomes a tree first: elements that end implicitly are closed, stray end
tags ignored. The tree is then laid out as plain text. Everything visible is
kept; scripts, styles, the head and hidden elements are not. Paragraphs and
headings stand apart by a blank line, list items carry bullets or numbers, and
table cells are aligned in columns. Formulas become a run of their symbols,
drawings their labels, and a drop-down list its chosen option.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Quotes count only after an equals sign. A tag that never ends takes the rest of the page, as in browsers, so no part is read twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*>|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed xmp".split())
_RAW_END = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in RAW}
UNSEEN = frozenset("head title script style template noscript iframe noembed datalist object audio video canvas".split())
# Parts of drawings and formulas that are not drawn themselves.
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
# What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | frozenset("html body div article section nav header footer main aside address form fieldset legend details summary li dt dd tr caption figcaption center".split())
# Open elements that a start tag closes, up to the nearest element of the last set.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"optgroup", "option"}, {"select", "datalist"}),
}
# Deeper elements become siblings, as in browsers.
DEEPEST = 200
# Columns are padded up to this width; longer cells stick out.
WIDEST = 40


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        shut = self.tag == "dialog" and "open" not in self.attributes
        return shut or self.tag in UNSEEN or "hidden" in self.attributes or bool(_HIDING.search(self.attributes.get("style", "")))

    @property
    def shown(self) -> list[Element | str]:
        """The children, of a closed ``details`` element only its summary."""
        if self.tag == "details" and "open" not in self.attributes:
            return [c for c in self.children if isinstance(c, Element) and c.tag == "summary"][:1]
        return self.children

    def span(self, name: str, most: int) -> int:
        """How many columns or rows a table cell covers."""
        value = self.attributes.get(name, "").strip()
        return min(max(int(value), 1), most) if value.isdecimal() and len(value) < 9 else 1


def build_tree(page: str) -> Element:
    """The page's elements; raw text elements end only at their own end tag."""
    root = Element("html")
    stack, at = [root], 0

    def close(tags: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    def drawn() -> bool:
        """Whether the innermost open element belongs to a drawing or formula."""
        return next((e.tag for e in reversed(stack) if e.tag in ("svg", "math", "foreignobject")), "") in ("svg", "math")

    while match := _TOKEN.match(page, at):
        at = match.end()
        name = match[2]
        if name is None:
            if match[0][0] != "<" or match[0] == "<":
                if stack[-1].tag == "head" and match[0].strip():
                    stack.pop()
                stack[-1].children.append(html.unescape(match[0]))
            continue
        tag = name.lower()
        if match[1]:
            close({tag}, {"table"} - {tag})
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        elif tag in BLOCKS:
            close({"p"}, {"table", "li", "td", "th", "dd", "blockquote", "div"})
        attributes = {k.lower(): html.unescape((v or "").strip("\"'")) for k, v in _ATTRIBUTE.findall(match[3])}
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if tag in UNDRAWN and drawn():
            attributes["hidden"] = ""
        if tag not in VOID and match[3].endswith("/") and (tag in ("svg", "math") or drawn()):
            continue  # only drawings and formulas have elements that end in their start tag
        if tag in RAW:
            found = _RAW_END[tag].search(page, at)
            end = found.start() if found else len(page)
            element.children.append(html.unescape(page[at:end]))
            at = end
            if len(stack) < DEEPEST:
                stack.append(element)
        elif tag not in VOID and len(stack) < DEEPEST:
            stack.append(element)
    return root


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # a blank line is due before the next text
        self.lead = ""  # what the next line starts with
        self.indent = ""

    def write(self, text: str) -> None:
        if text and (text != " " or (self.line and not self.line[-1].endswith(" "))):
            self.line.append(text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text)

    def end_line(self, apart: bool = False, keep: bool = False) -> None:
        text = "".join(self.line).rstrip()
        if text or keep:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.lead + text if self.lead else self.indent + text)
            self.lead, self.gap = "", False
        self.line = []
        self.gap = self.gap or apart

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _lay_out(element: Element, page: Page) -> None:
    if element.hidden:
        return
    tag, apart = element.tag, element.tag in APART
    if tag == "br":
        page.end_line(keep=bool(page.line))
    elif tag == "img":
        page.write(" ".join(element.attributes.get("alt", "").split()))
    elif tag == "select":
        page.write(_chosen(element))
    elif tag == "table":
        page.end_line(apart=True)
        for line in _table(element):
            page.line = [line]
            page.end_line()
        page.end_line(apart=True)
    elif tag in ("ul", "ol"):
        nested = bool(page.indent)
        page.end_line(apart=not nested)
        _list(element, page)
        page.end_line(apart=not nested)
    elif tag == "pre":
        page.end_line(apart=True)
        for line in _plain(element).strip("\n").split("\n"):
            page.line = [line]
            page.end_line(keep=True)
        page.end_line(apart=True)
    else:
        if tag in BLOCKS:
            page.end_line(apart)
        if tag == "text":  # labels of a drawing stand apart
            page.write(" ")
        for child in element.shown:
            if isinstance(child, str):
                words = " ".join(child.split())
                page.write(" " * child[:1].isspace() + words + " " * (child[-1:].isspace() and bool(words)))
            else:
                _lay_out(child, page)
        if tag == "text":
            page.write(" ")
        if tag in BLOCKS:
            page.end_line(apart)


def _plain(element: Element) -> str:
    return "".join(c if isinstance(c, str) else "" if c.hidden else "\n" if c.tag == "br" else _chosen(c) if c.tag == "select" else _plain(c) for c in element.shown)


def _options(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element):
            yield from [child] if child.tag == "option" else _options(child)


def _chosen(select: Element) -> str:
    """What a closed drop-down list shows, or all options of an open list."""
    options = list(_options(select))
    if "multiple" in select.attributes or select.attributes.get("size", "1").strip() not in ("", "0", "1"):
        shown = [o for o in options if not o.hidden]
    else:
        shown = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    return " ".join(" ".join((o.attributes.get("label") or _plain(o)).split()) for o in shown)


def _list(element: Element, page: Page) -> None:
    number, outer = 0, page.indent
    for child in element.children:
        if isinstance(child, str) or child.tag != "li":
            _lay_out(Element("div", children=[child]), page)
        elif not child.hidden:
            number += 1
            mark = f"{number}. " if element.tag == "ol" else "- "
            page.lead, page.indent = outer + mark, outer + " " * len(mark)
            _lay_out(child, page)
            page.lead, page.indent = "", outer


def _rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and not child.hidden and child.tag != "table":
            if child.tag in ("tr", "caption"):
                yield child
            else:
                yield from _rows(child) if child.tag in ("thead", "tbody", "tfoot") else [Element("tr", children=[child])]
        elif isinstance(child, Element) or child.strip():
            yield Element("tr", children=[Element("td", children=[child])])


def _table(element: Element) -> list[str]:
    """Lines of a table with its cells aligned; line breaks in a cell become spaces.

    A cell over several columns or rows stands in the first of them.
    """
    rows: list[dict[int, str]] = []
    widths: dict[int, int] = {}
    covered: dict[int, int] = {}  # columns that cells from above still cover, and for how many rows
    for row in _rows(element):
        at, cells, below = 0, {}, {column: left - 1 for column, left in covered.items() if left > 1}
        for child in [row] if row.tag == "caption" else row.children:
            if isinstance(child, Element) and not child.hidden or isinstance(child, str) and child.strip():
                cell = child if isinstance(child, Element) and child.tag in ("td", "th", "caption") else Element("td", children=[child])
                inner = Page()
                _lay_out(Element("div", children=cell.children), inner)
                while at in covered:
                    at += 1
                cells[at] = " ".join(inner.text().split("\n"))
                across, down = cell.span("colspan", 1000), cell.span("rowspan", 65534)
                widths[at] = max(widths.get(at, 0), min(len(cells[at]), WIDEST) if across == 1 and row.tag != "caption" else 0)
                if down > 1:
                    below |= dict.fromkeys(range(at, at + across), down - 1)
                at += across
        rows.append(cells)
        covered = below
    starts, end = {}, 0
    for column in sorted(widths):
        starts[column], end = end, end + widths[column] + 2
    lines = []
    for cells in rows:
        line = ""
        for column, text in cells.items():
            line = (line + "  " * (column > 0)).ljust(starts[column]) + text
        lines.append(line.rstrip())
    return lines


def page_text(page: str) -> str:
    out = Page()
    _lay_out(build_tree(page), out)
    return out.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: (id, text).

    Null markup gives null text; markup without visible text gives empty text.
    Broken markup is read as far as it goes, so every row comes out, repeated
    ones repeated. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if page is None else page_text(page) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[html_col].cast("string").alias("html"))
    return rows.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)
