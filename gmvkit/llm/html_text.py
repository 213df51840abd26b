"""Visible text of HTML pages, laid out as a browser would show it.

``parse`` builds a tree with the tags that HTML implies (an open paragraph ends
where a block begins, a row where the next row does, and so on); ``render``
walks it and keeps what is visible: no scripts, styles, templates, comments,
hidden elements or closed details.  Of form fields the content of text areas and the
chosen options are visible, of drawings their text elements.  Blocks stand on lines of their own,
paragraphs and headings with a blank line around them; list items get a bullet
or number, nested ones an indent; table cells are aligned in columns.

Null and empty pages give an empty text.  Broken markup never fails: stray end
tags are ignored and open elements end with the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table
from gmvkit.session import ship_package


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


VOID = _names("area base br col embed hr img input link meta param source track wbr")
RAW = _names("script style textarea title xmp iframe noembed noframes")
HIDDEN = _names("head script style template noscript title iframe object audio video canvas datalist noembed noframes")
#: Parts of a drawing that are only shown where others use them.
UNDRAWN = _names("defs symbol clippath mask pattern marker metadata desc")
BLOCKS = _names("address article aside blockquote body center details dialog dd div dl dt fieldset figcaption figure "
                "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
                "summary table ul tr caption")
SPACED = _names("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure")
#: Open elements that a start tag ends, and those beyond which it does not look.
CLOSES = {
    "li": (_names("li"), _names("ul ol menu")),
    "dt": (_names("dt dd"), _names("dl")), "dd": (_names("dt dd"), _names("dl")),
    "tr": (_names("tr td th caption colgroup"), _names("table")),
    "td": (_names("td th"), _names("tr table")), "th": (_names("td th"), _names("tr table")),
    **{x: (_names("tr td th thead tbody tfoot caption colgroup"), _names("table")) for x in ("thead", "tbody", "tfoot")},
    "option": (_names("option"), _names("select")), "optgroup": (_names("option optgroup"), _names("select")),
    "body": (_names("head"), _names("html")),
}
#: Elements whose end tags and implied ends stop at these.
SCOPES = _names("table td th caption html template")
TABLE_ONLY, TABLE_PARTS = _names("table"), _names("tr td th caption colgroup thead tbody tfoot")
#: Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 512
#: Cells wider than this don't widen their column, so padding stays in proportion to the text.
MAX_COLUMN = 40

#: Names and values of attributes. A quote only opens a string right after the equals sign, and only if
#: the string ends; elsewhere it is an ordinary character.
_NAME, _VALUE = r"[^\s/>][^\s/>=]*+", r"""(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)"""
_ATTRIBUTES = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?+")
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
                    rf"<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{_NAME}(?:\s*+=\s*+{_VALUE})?+)*+)(?:>|\Z)",
                    re.DOTALL)
#: Declarations of the style attribute that hide an element.
_INVISIBLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_START = re.compile(r"\s*(\d{1,9})")


def parse_attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTES.findall(text):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        found.setdefault(name.lower(), html.unescape(value) if "&" in value else value)
    return found


class Node:
    """An element; its children are nodes and strings."""
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, parse_attributes(attributes), []


def parse(page: str) -> Node:
    """The element tree of a page, with implied end tags."""
    root = Node("html")
    stack, at = [root], 0

    def end(tags: frozenset[str], scope: frozenset[str], innermost: bool = False) -> None:
        """Close the outermost (or innermost) open element of ``tags`` within the scope."""
        found = None
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                found = depth
                if innermost:
                    break
            elif stack[depth].tag in scope:
                break
        if found:
            del stack[found:]

    while at < len(page):
        token = _TOKEN.search(page, at)
        if not token:
            stack[-1].children.append(page[at:])
            break
        if token.start() > at:
            stack[-1].children.append(page[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            end(frozenset((tag,)), frozenset() if tag == "table" else TABLE_ONLY if tag in TABLE_PARTS else SCOPES,
                innermost=True)
            continue
        if tag in CLOSES:
            end(*CLOSES[tag])
        if tag in BLOCKS and tag != "html":
            end(frozenset("p"), SCOPES)
        node = Node(tag, token[3])
        stack[-1].children.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            node.children.append(page[at:close.start() if close else len(page)])
            at = close.end() if close else len(page)
        elif token[3].endswith("/") and (tag == "svg" or any(x.tag == "svg" for x in stack)):
            continue  # only drawings have elements that end themselves
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(node)
    return root


class Lines:
    """Text under construction: words join within a line, blocks start new lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.open: list[str] = []
        self.space = self.blank = False

    def text(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.line(always=True)
                self._add(line)
            return
        words = _SPACE.sub(" ", text)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if words:
            self._add(words[:-1] if words.endswith(" ") else words)
            self.space = words.endswith(" ")

    def _add(self, text: str) -> None:
        if text:
            if self.blank and self.lines:
                self.lines.append("")
            if self.space and self.open:
                self.open.append(" ")
            self.space = self.blank = False
            self.open.append(text)

    def line(self, always: bool = False) -> None:
        if self.open or always:
            self.lines.append("".join(self.open).rstrip())
            self.open = []
        self.space = False

    def result(self) -> list[str]:
        self.line()
        return self.lines


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells (each a list of lines) as lines with aligned columns."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for column, cell in enumerate(row):
            widths[column] = max([widths[column], *(len(x) for x in cell if len(x) <= MAX_COLUMN)])
    out = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            out.append("  ".join(parts).rstrip())
    return out


def _is_hidden(node: Node) -> bool:
    return node.tag in HIDDEN or "hidden" in node.attributes or bool(_INVISIBLE.search(node.attributes.get("style", "")))


def _inside(root: Node, tags: frozenset[str], skipped: frozenset[str] = frozenset()) -> list[Node]:
    """The outermost elements of ``tags`` under an element, in order."""
    found, todo = [], [*reversed(root.children)]
    while todo:
        node = todo.pop()
        if isinstance(node, Node) and node.tag in tags:
            found.append(node)
        elif isinstance(node, Node) and node.tag not in skipped and not _is_hidden(node):
            todo.extend(reversed(node.children))
    return found


def _shown_options(select: Node) -> list[Node]:
    """All options of a list box; else the selected one, or the first that can be chosen."""
    options = _inside(select, _names("option"))
    if "multiple" in select.attributes or select.attributes.get("size", "").strip() not in ("", "0", "1"):
        return [x for x in options if not _is_hidden(x)]
    return [x for x in options if "selected" in x.attributes][-1:] or [x for x in options if "disabled" not in x.attributes][:1]


def render(root: Node) -> str:
    """The visible text of a tree."""
    out, outer = Lines(), []  # outer: buffers of the elements around a list item, cell or table
    tables: list[list[list[list[str]]]] = []
    counters: list[int | None] = []
    kept = 0  # open <pre> elements
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            out.text(html.unescape(node) if "&" in node else node, keep=kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if _is_hidden(node):
                continue
            if tag == "textarea":
                out.text(" ")
                out.text(html.unescape("".join(node.children).removeprefix("\r").removeprefix("\n")), keep=True)
                out.text(" ")
                continue
            if tag in ("select", "svg"):
                if tag == "select":  # a chosen option shows even if it is hidden in the list
                    parts = [y for x in _shown_options(node) for y in (" ", *x.children)]
                else:
                    parts = [y for x in _inside(node, _names("text foreignobject"), UNDRAWN) for y in (" ", x)]
                todo.extend((x, False) for x in reversed([*parts, " "]))
                continue
            if tag == "br":
                out.line(always=True)
                continue
            if tag in BLOCKS:
                out.line()
                out.blank |= tag in SPACED and not (tag in ("ul", "ol") and counters)
            if tag in ("ul", "ol", "menu"):
                start = _START.match(node.attributes.get("start", ""))
                counters.append(int(start[1]) if start else 1 if tag == "ol" else None)
                if tag != "ol":
                    counters[-1] = None
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "pre":
                kept += 1
            if tag in ("li", "td", "th", "table"):
                outer.append(out)
                out = Lines()
            todo.append((node, True))
            shut = tag == "details" and "open" not in node.attributes
            todo.extend((x, False) for x in reversed(node.children)
                        if not shut or isinstance(x, Node) and x.tag == "summary")
            continue
        if tag in ("li", "td", "th", "table"):
            inner, out = out.result(), outer.pop()
            if tag == "li":
                mark = "- "
                if counters and counters[-1] is not None:
                    mark, counters[-1] = f"{counters[-1]}. ", counters[-1] + 1
                inner = [(mark if not k else " " * len(mark)) + x if x else x for k, x in enumerate(inner)]
            elif tag != "table" and tables:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(inner)
                inner = []
            elif tag == "table":
                inner += _table(tables.pop())
            if inner:
                out.text("\n".join(inner), keep=True)
                out.line()
        elif tag == "pre":
            kept -= 1
        elif tag in ("ul", "ol", "menu"):
            counters.pop()
        if tag in BLOCKS:
            out.line()
            out.blank |= tag in SPACED and not (tag in ("ul", "ol") and counters)
    return "\n".join(out.result()).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of its column ``html`` as ``text``."""
    ship_package(pages.sparkSession)

    def visible(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([render(parse(x.as_py() or "")) for x in batch], pa.string())

    return pages.withColumn("text", F.arrow_udf(visible, "string")(F.col("html").cast("string")))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
