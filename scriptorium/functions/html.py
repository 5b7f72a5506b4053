"""Flatten stored HTML pages into arrays of elements (Arrow-batched).

This is the only Python step of the page jobs: the standard library's
``html.parser`` reads each page inside a Spark task and gives one row per
page with its elements.  Every extraction (labelled tables, links,
holdings, search hits) is then a column expression over that array.

An element has node (1-based document order, so its place in the array),
last (node of its last descendant, its own if it has none), parent (node of
the enclosing element, 0 at top level; ``tbody``/``thead``/``tfoot`` are
transparent so rows hang directly off their table), tag (lower case),
classes, href (entity-decoded) and text (all descendant text,
entity-decoded, untrimmed; NULL for pure containers such as ``body``,
``table``, ``tr`` or ``div``, whose text would repeat the whole page at
every nesting level).  Each page becomes its own Arrow batch, so output size
follows one page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOM_SCHEMA = ("id string, elements array<struct<node:int,last:int,parent:int,tag:string,"
              "classes:array<string>,href:string,text:string>>")
_ELEMENT = pa.struct([("node", pa.int32()), ("last", pa.int32()), ("parent", pa.int32()), ("tag", pa.string()),
                      ("classes", pa.list_(pa.string())), ("href", pa.string()), ("text", pa.string())])
_ARROW = pa.schema([("id", pa.string()), ("elements", pa.list_(_ELEMENT))])

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
TRANSPARENT = {"tbody", "thead", "tfoot"}
# Elements whose descendant text no extractor reads.
CONTAINERS = {"html", "head", "body", "table", "tr", "div", "ul", "ol", "dl", "section", "article", "main",
              "nav", "header", "footer", "form", "fieldset"}


class _Flattener(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[dict] = []
        self.open: list[dict] = []   # enclosing elements, outermost first

    def _add(self, tag, attrs, encloses):
        if tag in TRANSPARENT:
            return
        a = dict(attrs)
        node = len(self.elements) + 1
        element = {"node": node, "last": node, "parent": self.open[-1]["node"] if self.open else 0, "tag": tag,
                   "classes": (a.get("class") or "").split(), "href": a.get("href"), "text": []}
        self.elements.append(element)
        if encloses and tag not in VOID:
            self.open.append(element)

    def _close_from(self, depth):
        for element in self.open[depth:]:
            element["last"] = len(self.elements)
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        self._add(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs, False)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth]["tag"] == tag:
                self._close_from(depth)
                return

    def handle_data(self, data):
        for element in self.open:
            if element["tag"] not in CONTAINERS:
                element["text"].append(data)

    def finish(self) -> list[dict]:
        self.close()
        self._close_from(0)
        for element in self.elements:
            element["text"] = None if element["tag"] in CONTAINERS else "".join(element["text"])
        return self.elements


def page_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (id, html) rows in, (id, elements) rows out, one batch per page."""
    for batch in batches:
        for pid, page in zip(batch["id"].to_pylist(), batch["html"]):
            flattener = _Flattener()
            flattener.feed(page.as_py() or "")
            yield pa.RecordBatch.from_pylist([{"id": pid, "elements": flattener.finish()}], schema=_ARROW)
