"""Arrow-batched parsers for stored documents (delimited tables and XML).

Each function takes an iterator of Arrow record batches of ``(path,
content)`` rows and yields flat or nested rows for ``mapInArrow``.  They
run inside Spark tasks, one stored file at a time, so a file's rows never
pass through the driver.  All selection and shaping of the parsed rows is
done afterwards with DataFrame expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIMITED_ROW_SCHEMA = "file string, line long, cells array<string>"
MARCXML_ROW_SCHEMA = (
    "file string, record_ord long, leader string, "
    "fields array<struct<tag:string,ind1:string,ind2:string,data:string,"
    "subfields:array<struct<code:string,value:string>>>>, error string")
METS_ROW_SCHEMA = "mets string, ord int, checksum string, href string, error string"

_SUBFIELDS = pa.list_(pa.struct([("code", pa.string()), ("value", pa.string())]))
_FIELDS = pa.list_(pa.struct([("tag", pa.string()), ("ind1", pa.string()), ("ind2", pa.string()),
                              ("data", pa.string()), ("subfields", _SUBFIELDS)]))
_DELIMITED = pa.schema([("file", pa.string()), ("line", pa.int64()), ("cells", pa.list_(pa.string()))])
_MARCXML = pa.schema([("file", pa.string()), ("record_ord", pa.int64()), ("leader", pa.string()),
                      ("fields", _FIELDS), ("error", pa.string())])
_METS = pa.schema([("mets", pa.string()), ("ord", pa.int32()), ("checksum", pa.string()),
                   ("href", pa.string()), ("error", pa.string())])


def _files(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        d = batch.to_pydict()
        for path, content in zip(d["path"], d["content"]):
            yield path, (content or b"")


def delimited_rows(batches: Iterator[pa.RecordBatch], sep: str = "\t") -> Iterator[pa.RecordBatch]:
    """Split tab-separated files into rows of cells (doubled-quote escaping,
    quoted cells may hold separators and newlines).  The header is line 0,
    data lines are numbered from 1; blank lines are skipped."""
    csv.field_size_limit((1 << 31) - 1)  # a cell can be as long as its file
    for path, content in _files(batches):
        files, lines, cells = [], [], []
        reader = csv.reader(io.StringIO(content.decode("utf-8", errors="replace"), newline=""),
                            delimiter=sep, quotechar='"', doublequote=True)
        n = 0
        for row in reader:
            if not row or (len(row) == 1 and not row[0].strip()):
                continue
            files.append(path)
            lines.append(n)
            cells.append(row)
            n += 1
        if files:
            yield pa.RecordBatch.from_pydict({"file": files, "line": lines, "cells": cells}, schema=_DELIMITED)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _marc_record(rec: ET.Element) -> tuple[str | None, list[dict]]:
    leader = None
    fields = []
    for el in rec:
        name = _local(el.tag)
        if name == "leader":
            leader = el.text or ""
        elif name == "controlfield":
            fields.append({"tag": el.get("tag"), "ind1": None, "ind2": None,
                           "data": el.text or "", "subfields": None})
        elif name == "datafield":
            subs = [{"code": s.get("code"), "value": s.text or ""}
                    for s in el if _local(s.tag) == "subfield"]
            fields.append({"tag": el.get("tag"), "ind1": el.get("ind1"), "ind2": el.get("ind2"),
                           "data": None, "subfields": subs})
    return leader, fields


_RECORD_TEXT = re.compile(rb"<(?:[\w.-]+:)?record\b.*?</(?:[\w.-]+:)?record\s*>", re.S)
_PREFIX = re.compile(rb"<(/?)[\w.-]+:")


def _records_one_by_one(content: bytes):
    """(position, element or None, error) for each record element of a document
    that does not parse as a whole: each record is parsed on its own, with
    namespace prefixes dropped, so one bad record does not lose the file."""
    for i, m in enumerate(_RECORD_TEXT.finditer(content), 1):
        try:
            yield i, ET.fromstring(_PREFIX.sub(rb"<\1", m.group(0))), None
        except ET.ParseError as exc:
            yield i, None, f"unparsable record: {exc}"


def marcxml_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ``record`` element of each MARCXML file (any namespace),
    in document order.  When a file is not well-formed, its records are
    parsed one by one; a record that still fails yields a row with its
    position and the parser error, and a file without any record element
    yields one row with ``record_ord`` 0."""
    for path, content in _files(batches):
        out = {"file": [], "record_ord": [], "leader": [], "fields": [], "error": []}

        def emit(ordinal, leader, fields, error):
            for k, v in (("file", path), ("record_ord", ordinal), ("leader", leader),
                         ("fields", fields), ("error", error)):
                out[k].append(v)
        try:
            root = ET.fromstring(content)
            records = [root] if _local(root.tag) == "record" else [
                el for el in root.iter() if _local(el.tag) == "record"]
            for i, rec in enumerate(records, 1):
                emit(i, *_marc_record(rec), None)
        except ET.ParseError as exc:
            found = False
            for i, rec, error in _records_one_by_one(content):
                found = True
                if rec is None:
                    emit(i, None, None, error)
                else:
                    emit(i, *_marc_record(rec), None)
            if not found:
                emit(0, None, None, f"unparsable: {exc}")
        if out["file"]:
            yield pa.RecordBatch.from_pydict(out, schema=_MARCXML)


_START_TAG = re.compile(rb"\A.*?<(?:[\w.-]+:)?record\s[^>]*>", re.S)
_END_TAG = re.compile(rb"</(?:[\w.-]+:)?\Z")


def marcxml_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from (file, record_ord, content) rows, whose content
    runs from the record's start tag, or just after it, into its end tag."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            body = _PREFIX.sub(rb"<\1", _END_TAG.sub(b"", _START_TAG.sub(b"", row["content"])))
            try:
                leader, fields = _marc_record(ET.fromstring(b"<record>" + body + b"</record>"))
                error = None
            except ET.ParseError as exc:
                leader, fields, error = None, None, f"unparsable record: {exc}"
            rows.append({"file": row["file"], "record_ord": row["record_ord"], "leader": leader, "fields": fields, "error": error})
        yield pa.RecordBatch.from_pylist(rows, schema=_MARCXML)


def mets_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ``file`` element (any namespace) of each METS manifest:
    its CHECKSUM and the href of its first FLocat.  A manifest that is not
    well-formed yields one row with ord 0 and error 'unparsable'."""
    for path, content in _files(batches):
        out = {"mets": [], "ord": [], "checksum": [], "href": [], "error": []}
        try:
            root = ET.fromstring(content)
            n = 0
            for el in root.iter():
                if _local(el.tag) != "file":
                    continue
                n += 1
                href = None
                for loc in el.iter():
                    if _local(loc.tag) == "FLocat":
                        href = next((v for k, v in loc.attrib.items() if _local(k) == "href"), None)
                        break
                for k, v in (("mets", path), ("ord", n), ("checksum", el.get("CHECKSUM")),
                             ("href", href), ("error", None)):
                    out[k].append(v)
        except ET.ParseError:
            for k, v in (("mets", path), ("ord", 0), ("checksum", None), ("href", None),
                         ("error", "unparsable")):
                out[k].append(v)
        if out["mets"]:
            yield pa.RecordBatch.from_pydict(out, schema=_METS)
