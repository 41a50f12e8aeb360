"""Text nodes of saved ratings pages, in document order.

Spark's ``xpath`` needs well-formed XML, and the pages are loose HTML: bare
``&nbsp`` without a semicolon, unclosed cells, markup inside scripts, pages
cut off mid-table.  This module walks a page once with the standard library's
tolerant ``html.parser`` and a small open-element stack, and returns the four
node lists the ratings layouts use:

``cells``  direct text children of ``td`` elements, minus nodes that are
           exactly one space;
``links``  direct text of ``a`` elements whose parent is a ``td``;
``pre2``   all text under the second ``pre`` child of the
           ``div class="ratings-page"`` element;
``fonts``  direct text of ``font`` elements under that ``div``.

Character references are decoded, except that a bare ``&nbsp`` (no
semicolon) stays as written, because the text layouts use it as a marker.
Text inside ``script``/``style`` is never a node.

:func:`page_nodes_udf` wraps :func:`extract_nodes` as an Arrow UDF, so Spark
ships pages to it in Arrow batches and the parse runs on executors, one
page at a time, with no shuffle.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_DIV_CLASS = "ratings-page"

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that implicitly close an open element of the listed kinds, within
# the nearest enclosing element of the "scope" kinds.
IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option"}, {"select"}),
    "p": ({"p"}, {"div", "body", "td", "th", "li", "pre"}),
}
#: Elements whose text, nested or not, is never a node.
NO_NODES = frozenset({"script", "style", "th"})

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BARE_NBSP = re.compile(r"&nbsp(?!;)")


class _Element:
    __slots__ = ("tag", "is_page_div", "in_page", "pre2", "hidden", "child_counts")

    def __init__(self, tag: str, is_page_div: bool, in_page: bool, pre2: bool, hidden: bool):
        self.tag = tag
        self.is_page_div = is_page_div
        self.in_page = in_page
        self.pre2 = pre2
        self.hidden = hidden
        self.child_counts: dict[str, int] = {}


class _NodeCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = [_Element("#root", False, False, False, False)]
        self.buf: list[str] = []
        self.out: dict[str, list[str]] = {"cells": [], "links": [], "pre2": [], "fonts": []}

    # text is buffered so a run of text between two tags is one node
    def handle_data(self, data: str) -> None:
        self.buf.append(data)

    def _flush(self) -> None:
        if not self.buf:
            return
        text = "".join(self.buf)
        self.buf = []
        if text == "":
            return
        top = self.stack[-1]
        if top.hidden:
            return
        parent = self.stack[-2] if len(self.stack) > 1 else None
        if top.tag == "td" and text != " ":
            self.out["cells"].append(text)
        if top.tag == "a" and parent is not None and parent.tag == "td":
            self.out["links"].append(text)
        if top.pre2:
            self.out["pre2"].append(text)
        if top.tag == "font" and top.in_page:
            self.out["fonts"].append(text)

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def handle_starttag(self, tag, attrs) -> None:
        self._flush()
        rule = IMPLIED_CLOSE.get(tag)
        if rule:
            closes, scope = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    self._close_to(i)
                    break
                if t in scope:
                    break
        parent = self.stack[-1]
        n = parent.child_counts.get(tag, 0) + 1
        parent.child_counts[tag] = n
        is_div = tag == "div" and dict(attrs).get("class") == PAGE_DIV_CLASS
        in_page = parent.in_page or parent.is_page_div
        pre2 = parent.pre2 or (tag == "pre" and parent.is_page_div and n == 2)
        if tag in VOID:
            return
        self.stack.append(_Element(tag, is_div, in_page, pre2, parent.hidden or tag in NO_NODES))

    def handle_startendtag(self, tag, attrs) -> None:
        self._flush()
        parent = self.stack[-1]
        parent.child_counts[tag] = parent.child_counts.get(tag, 0) + 1

    def handle_endtag(self, tag) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return
        # a stray end tag with no open element is ignored

    def handle_comment(self, data) -> None:
        self._flush()

    def handle_decl(self, decl) -> None:
        self._flush()

    def handle_pi(self, data) -> None:
        self._flush()

    def close(self) -> None:
        super().close()
        self._flush()


def extract_nodes(html: str | None) -> dict[str, list[str]] | None:
    """The four node lists of one page; ``None`` for a missing page."""
    if html is None:
        return None
    parser = _NodeCollector()
    parser.feed(_BARE_NBSP.sub("&amp;nbsp", html))
    parser.close()
    return parser.out


NODES_TYPE = T.StructType([
    T.StructField(name, T.ArrayType(T.StringType(), containsNull=False))
    for name in ("cells", "links", "pre2", "fonts")
])


#: Pages walked before their nodes leave Python's own objects, which take several times the memory of the text.
PAGES_AT_ONCE = 16


@F.arrow_udf(NODES_TYPE)
def page_nodes_udf(html: pa.Array) -> pa.Array:
    """Arrow-batched wrapper: one struct of four string arrays per page."""
    kind = pa.struct([(name, pa.list_(pa.string())) for name in ("cells", "links", "pre2", "fonts")])
    walked = [pa.array([extract_nodes(h.as_py()) for h in html.slice(at, PAGES_AT_ONCE)], kind) for at in range(0, len(html), PAGES_AT_ONCE)]
    return pa.concat_arrays(walked) if walked else pa.array([], kind)
