"""The visible text of web pages, laid out as a reader would see it.

The markup is built into a tree with the end tags that HTML lets authors leave
out, and with a row around table cells that have none.  What a browser would not show is skipped.  Blocks stand on lines of their
own, list items get a mark or number, and the cells of a table are padded so
that its columns line up.  Cells outside any table are set apart by a blank.

Null and empty pages give an empty text.  Broken markup never fails: unknown
end tags are passed over, and open elements end with their parent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object svg canvas datalist audio video".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())  # a blank line around them
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption "
                            "footer form header hr html legend li main menu nav option section summary tr".split())
TABLE_PARTS = frozenset("thead tbody tfoot tr td th caption colgroup".split())
# A start tag ends the open elements named here, up to the nearest element named second.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption", "colgroup"}, {"tr", "table"})),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
CLOSES_P = BLOCKS - {"body", "html", "li", "option", "tr", "caption", "legend", "summary"}
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)


@dataclass
class Node:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parts: list[Node | str] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)  # of a table, once drawn

    def shown(self) -> bool:
        return not (self.tag in HIDDEN or "hidden" in self.attributes
                    or self.tag == "input" or UNSEEN.search(self.attributes.get("style") or ""))


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.tables: list[Node] = []

    def end_open(self, tags: set[str] | frozenset[str], limits: set[str]) -> None:
        """End the nearest open element among `tags`, unless one of `limits` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self.end_open({"p"}, {"td", "th", "li", "div", "table", "button", "section", "article"})
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.open[-1].parts.append(node)
        if tag == "table":
            self.tables.append(node)
        # A form between the parts of a table holds nothing itself; what follows belongs to the table.
        if tag not in VOID and not (tag == "form" and self.open[-1].tag in ("table", "thead", "tbody", "tfoot", "tr")):
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.end_open({tag}, {"table"} if tag not in TABLE_PARTS | {"table"} and tag in BLOCKS else set())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over <![...]> as a comment, whatever stands in it."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


class Page:
    """Lines of text; blank lines and spaces are held back until something follows them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.space, self.blank = "", False, False
        self.mark = ""  # of a list item whose text is still to come

    def write(self, text: str) -> None:
        words = " ".join(text.split())
        if not words:
            self.space |= bool(text)
            return
        if self.line and (self.space or text[0].isspace()) and not self.line.endswith(" "):
            self.line += " "
        self.line += words
        self.space = text[-1].isspace()

    def start_item(self, mark: str) -> None:
        self.end_mark()
        self.line = self.mark = mark

    def end_mark(self) -> None:
        """Let a mark stand alone if no text has followed it."""
        self.mark = ""
        self.end_line()

    def end_line(self, blank: bool = False) -> None:
        if self.mark and self.line == self.mark:
            return
        if self.line.strip():
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.blank = False
        self.line, self.space = "", False
        self.blank |= blank

    def add(self, lines: list[str]) -> None:
        for line in lines:
            self.line = line
            self.end_line(blank=not line)

    def text(self) -> str:
        self.end_mark()
        return "\n".join(self.lines)


def table_parts(table: Node) -> tuple[list[Node], list[Node | str]]:
    """The rows of a table in order, and what stands outside its cells; browsers show that before the table."""
    rows: list[Node] = []
    loose: list[Node | str] = []
    todo = [iter(table.parts)]
    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
        elif isinstance(part, str) or part.tag not in TABLE_PARTS:
            loose.append(part)
        elif part.shown():
            if part.tag in ("tr", "caption"):
                rows.append(part)
            if part.tag == "tr":
                loose += [x for x in part.parts if isinstance(x, str) or x.tag not in TABLE_PARTS]
            elif part.tag != "caption":
                todo.append(iter(part.parts))
    return rows, loose


def columns_taken(cell: Node) -> int:
    """The cell's colspan, from 1 to 1000 as browsers read it."""
    given = re.match(r"\s*([0-9]{1,9})", cell.attributes.get("colspan") or "")
    return min(max(int(given[1]), 1), 1000) if given else 1


def draw_table(parts: list[Node]) -> list[str]:
    """Each row as lines whose cells start at the same column in all rows."""
    rows: list[list[tuple[int, int, list[str]]]] = []  # column, the one after the cell, lines
    captions = set()
    for row in parts:
        at, cells = 0, []
        if row.tag == "caption":
            captions.add(len(rows))
            cells = [(0, 1, draw(row).split("\n"))]
        else:
            for cell in row.parts:
                if isinstance(cell, Node) and cell.tag in ("td", "th") and cell.shown():
                    cells.append((at, at + columns_taken(cell), draw(cell).split("\n")))
                    at = cells[-1][1]
        rows.append(cells)
    # A column starts as far right as the cells that end before it need.
    ends: dict[int, list[tuple[int, int]]] = {}
    for number, cells in enumerate(rows):
        for column, after, lines in cells if number not in captions else []:
            ends.setdefault(after, []).append((column, max(map(len, lines)) + 2))
    starts, known = {0: 0}, 0
    for after in sorted(ends):
        known = starts[after] = max(known, *(starts[column] + width for column, width in ends[after]))
    drawn = []
    for cells in rows:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                line = line.ljust(starts[column]) + (lines[k] if k < len(lines) else "")
            drawn.append(line.rstrip())
    return [line for line in drawn if line]


def is_spaced(node: Node, around: list[Node | None]) -> bool:
    """Whether blank lines go around a block; inside a list they don't."""
    return node.tag in SPACED and not any(x is not None and x.tag == "li" for x in around[-2:])


def draw(top: Node) -> str:
    """The text of an element's parts, once the tables in it are drawn.

    Open elements lie on a stack, so depth is no limit.
    """
    page, todo = Page(), [iter(top.parts)]
    ends: list[Node | None] = [None]
    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
            node = ends.pop()
            if node is not None and node.tag == "li":
                page.end_mark()
            elif node is not None and node.tag in BLOCKS:
                page.end_line(is_spaced(node, ends))
            elif node is not None and node.tag in ("td", "th"):
                page.space = True
        elif isinstance(part, str):
            if ends[-1] is not None and ends[-1].tag == "pre":
                page.add([page.line + part.split("\n")[0], *part.split("\n")[1:]])
            else:
                page.write(part)
        elif part.tag == "br":
            page.end_line()
        elif part.tag == "img":
            page.write(part.attributes.get("alt") or "")
        elif part.shown():
            if part.tag in BLOCKS:
                page.end_line(is_spaced(part, ends))
            if part.tag == "li":
                owner = ends[-1]
                number = owner.attributes["n"] = str(int(owner.attributes.get("n") or 0) + 1) \
                    if owner is not None and owner.tag == "ol" else None
                depth = sum(x is not None and x.tag in ("ul", "ol") for x in ends)
                page.start_item("  " * max(depth - 1, 0) + (f"{number}. " if number else "- "))
            if part.tag in ("td", "th"):
                page.space = True
            if part.tag == "table":
                page.end_mark()
                page.add(part.lines)
                page.end_line(blank=True)
            else:
                todo.append(iter(part.parts))
                ends.append(part)
    return page.text()


def page_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in reversed(builder.tables):  # those inside others come first
        rows, loose = table_parts(table)
        before = " ".join(draw(Node("div", {}, loose)).split())
        table.lines = [before] * bool(before) + draw_table(rows)
    return draw(builder.root)


def visible_text(html: Column) -> Column:
    """The laid-out text of a column of pages."""

    @F.pandas_udf("string")
    def convert(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action=None)

    return convert(html)
