"""Page structure extraction: anchors and tables of an HTML document.

Spark has no HTML parser, so each page is reduced, inside an Arrow-batched
pandas UDF, to the few structures the extraction jobs need: its anchors and,
per table, the caption, header cells, first-row cells with their column spans,
and the data cells of every row. All filtering, keyword tests, price parsing
and joins then run as Spark expressions over those arrays.

Text follows the usual "element text" rule: every text node inside the
element, stripped of surrounding white space, joined with nothing between,
entities decoded. Comments and the content of script and style elements are
ignored. Nested elements are searched the way a DOM query would: a table's
rows are all ``tr`` below it, a row's cells all ``td`` below it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}
RAW_TEXT_TAGS = {"script", "style"}
CELL_TAGS = {"td", "th"}
# Elements that the next one of their kind closes, unless one of these lies between.
CLOSED_BY_NEXT = {"p": {"td", "th", "li", "div", "table", "caption"}, "li": {"ul", "ol", "table"}, "a": {"td", "th", "caption"}}
#: The HTML standard lets a cell span no more columns.
MAX_SPAN = 1000
PAGES_AT_ONCE = 64

PAGE_STRUCTURE = T.StructType([
    T.StructField("anchors", T.ArrayType(T.StructType([
        T.StructField("href", T.StringType()), T.StructField("text", T.StringType())]))),
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("caption", T.StringType()),
        T.StructField("th_texts", T.ArrayType(T.StringType())),
        T.StructField("header_cells", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()), T.StructField("span", T.IntegerType())]))),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]))),
])


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent


class _TreeBuilder(HTMLParser):
    """A small tolerant tree builder: implied closes for cells and rows, void tags, raw text skipped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root
        self.skip = 0

    def _close_until(self, tags, stop):
        node = self.cur
        while node is not self.root and node.tag not in stop:
            if node.tag in tags:
                self.cur = node.parent
                return True
            node = node.parent
        return False

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        if tag in CLOSED_BY_NEXT:
            self._close_until({tag}, CLOSED_BY_NEXT[tag])
        if tag in CELL_TAGS:
            while self._close_until(CELL_TAGS, {"tr", "table"}):
                pass
        elif tag == "tr":
            while self._close_until(CELL_TAGS | {"tr"}, {"table"}):
                pass
        if tag in RAW_TEXT_TAGS:
            self.skip = 1
            self._part_text()
            return
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        if self.skip:
            return
        self.cur.children.append(_Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS:
            self.skip = 0
            return
        if self.skip or tag in VOID_TAGS:
            return
        node = self.cur
        while node is not self.root:
            if node.tag == tag:
                self.cur = node.parent
                return
            node = node.parent

    def handle_data(self, data):
        """The parser hands over one text node in several pieces; they belong together."""
        children = self.cur.children
        if self.skip:
            return
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def _part_text(self):
        """Keep text before and after this place apart."""
        self.cur.children.append(_Node("#gap", {}, self.cur))

    def parse_marked_section(self, i, report=1):
        """What begins with ``<![`` is a comment up to the next ``>`` in HTML, whatever it holds."""
        return self.parse_bogus_comment(i, report)

    def handle_comment(self, data):
        if not self.skip:
            self._part_text()


def _inside(node):
    """All elements and texts below ``node`` in document order, without recursion, as pages may nest without end."""
    waiting = list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        yield child
        if isinstance(child, _Node):
            waiting.extend(reversed(child.children))


def _descendants(node, tag):
    return (child for child in _inside(node) if isinstance(child, _Node) and child.tag == tag)


def _first(node, tag):
    return next(_descendants(node, tag), None)


def element_text(node) -> str:
    return "".join(child.strip() for child in _inside(node) if isinstance(child, str))


def _span(cell) -> int:
    try:
        return min(MAX_SPAN, max(0, int(str(cell.attrs.get("colspan", "1")).strip())))
    except ValueError:
        return 1


def page_structure(html: str | None) -> dict | None:
    """Anchors and tables of one document (see the module docstring)."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    anchors = [{"href": a.attrs["href"], "text": element_text(a)}
               for a in _descendants(root, "a") if "href" in a.attrs]
    tables = []
    for table in _descendants(root, "table"):
        caption = _first(table, "caption")
        first_tr = _first(table, "tr")
        header = []
        if first_tr is not None:
            for cell in _cells(first_tr):
                header.append({"text": element_text(cell), "span": _span(cell)})
        rows = [[element_text(td) for td in _descendants(tr, "td")] for tr in _descendants(table, "tr")]
        tables.append({
            "caption": element_text(caption) if caption is not None else None,
            "th_texts": [element_text(th) for th in _descendants(table, "th")],
            "header_cells": header,
            "rows": rows,
        })
    return {"anchors": anchors, "tables": tables}


def _cells(tr):
    return (child for child in _inside(tr) if isinstance(child, _Node) and child.tag in CELL_TAGS)


@F.pandas_udf(PAGE_STRUCTURE)
def parse_pages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Vectorised entry point: one structure per document. Only a few are held at once, as they take many times their page's size."""
    for html in batches:
        for at in range(0, len(html), PAGES_AT_ONCE):
            parsed = [page_structure(h) for h in html.iloc[at:at + PAGES_AT_ONCE]]
            yield pd.DataFrame({
                "anchors": [p["anchors"] if p else None for p in parsed],
                "tables": [p["tables"] if p else None for p in parsed],
            })
