"""Readers over a stored file tree held as a ``(path, content)`` table.

Id lists and ISO 2709 dumps are decoded with built-in expressions only.
ISO 2709 is a byte format: content is decoded as ISO-8859-1, which maps
every byte to one character losslessly, so character positions are byte
positions for all slicing; field text is re-encoded to bytes and decoded
as UTF-8 at the end.  Delimited tables and XML go through the Arrow
parsers of ``functions.parsers`` inside the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions import parsers
from scriptorium.session import materialize

RECORD_END = "\u001d"
FIELD_END = "\u001e"
SUBFIELD_MARK = "\u001f"
WHITESPACE_TRIM = r"(?U)^\s+|\s+$"


def under(files: DataFrame, prefix: str) -> DataFrame:
    """Stored files whose path starts with ``prefix``."""
    return files.filter(F.col("path").startswith(prefix))


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, WHITESPACE_TRIM, "")


def read_id_list(files: DataFrame, prefix: str = "ids/") -> DataFrame:
    """file, line (1-based), id (trimmed) for every non-blank line."""
    lines = under(files, prefix).select(
        F.col("path").alias("file"),
        F.posexplode(F.split(F.decode("content", "UTF-8"), "\n", -1)).alias("pos", "text"))
    return (lines.select("file", (F.col("pos") + 1).cast("long").alias("line"),
                         strip_whitespace(F.col("text")).alias("id"))
            .filter(F.col("id") != ""))


def delimited_cells(files: DataFrame) -> DataFrame:
    """(file, line, cells) rows of tab-separated files; line 0 is the header."""
    return (files.select("path", "content")
            .mapInArrow(parsers.delimited_rows, parsers.DELIMITED_ROW_SCHEMA))


def read_catalog_table(files: DataFrame, prefix: str, required: list[str],
                       columns: list[str] | None = None, select_by: str | None = None) -> DataFrame:
    """Headered tab-separated tables under ``prefix`` as (file, line, columns...).

    With ``select_by``, only files whose header names that column belong
    to the table (several kinds of table may share a folder).  Fails,
    before returning anything, when a file of the table lacks one of
    ``required``.  ``columns`` (default ``required``) are the header names
    returned; a column missing from a file's header is NULL there.  Empty
    cells are NULL; values are not trimmed.
    """
    columns = columns or required
    # Parsed once: the header check, the headers and the rows all read it.
    cells = materialize(delimited_cells(under(files, prefix)))
    headers = cells.filter(F.col("line") == 0).select("file", F.col("cells").alias("header"))
    if select_by:
        headers = headers.filter(F.array_contains("header", select_by))
    lacking = headers.filter(~F.forall(F.array(*[F.lit(c) for c in required]),
                                       lambda r: F.array_contains(F.col("header"), r)))
    bad = lacking.select("file").limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0].file}: header lacks a required column of {required}")
    rows = cells.filter(F.col("line") > 0).join(headers, "file")
    return rows.select(
        "file", "line",
        *[F.nullif(F.get(F.col("cells"), F.array_position("header", F.lit(c)).cast("int") - 1),
                   F.lit("")).alias(c) for c in columns])


# --- ISO 2709 -------------------------------------------------------------------

def _digits(c: Column, n: int) -> Column:
    return c.rlike(f"^[0-9]{{{n}}}$")


def _utf8(latin1: Column) -> Column:
    """Bytes held as ISO-8859-1 characters, decoded as UTF-8."""
    return F.decode(F.encode(latin1, "ISO-8859-1"), "UTF-8")


def _whole_characters(latin1: Column) -> Column:
    return F.is_valid_utf8(F.encode(latin1, "ISO-8859-1"))


def _field_bytes(raw: Column, base: Column, entry: Column) -> Column:
    """What a directory entry points to, its terminator included."""
    length, start = F.substring(entry, 4, 4).try_cast("int"), F.substring(entry, 8, 5).try_cast("int")
    return F.substr(raw, base + start + 1, length)


def marc_binary_records(files: DataFrame, prefix: str = "dumps/unimarc/") -> DataFrame:
    """The records of stored ISO 2709 dumps, checked (see ``check_marc_records``)."""
    split = under(files, prefix).select(
        F.col("path").alias("file"),
        F.split(F.decode("content", "ISO-8859-1"), RECORD_END, -1).alias("parts"))
    pieces = split.select("file", F.posexplode("parts").alias("pos", "raw"), F.size("parts").alias("_n"))
    # The text after the last terminator is not a record when empty.
    pieces = pieces.filter(~((F.col("pos") == F.col("_n") - 1) & (F.col("raw") == "")))
    return check_marc_records(pieces.select("file", (F.col("pos") + 1).cast("long").alias("record_ord"), "raw"))


def check_marc_records(pieces: DataFrame) -> DataFrame:
    """Check ISO 2709 records: file, record_ord and raw (the bytes as ISO-8859-1 text, without the terminator).

    Adds base, entries (directory entries) and reason (NULL when the record is valid).
    """
    rec_len = F.length("raw") + 1
    base_txt = F.substring("raw", 13, 5)
    base = F.when(_digits(base_txt, 5), base_txt.try_cast("int"))
    dir_len = base - 25
    n_entries = F.when(dir_len >= 0, F.floor(dir_len / 12).try_cast("int"))
    entries = F.transform(
        F.sequence(F.lit(0), F.greatest(n_entries, F.lit(0)) - 1),
        lambda i: F.substring(F.col("raw"), i * 12 + 25, 12))
    entries = F.when(n_entries > 0, entries).otherwise(F.array().cast("array<string>"))
    checked = pieces.select(
        "file", "record_ord", "raw",
        base.alias("base"), entries.alias("entries"), rec_len.alias("rec_len"))
    data_len = F.col("rec_len") - 1 - F.col("base")
    entry_ok = F.forall("entries", lambda e: _digits(F.substring(e, 4, 9), 9) & (
        F.substring(e, 8, 5).try_cast("int") + F.substring(e, 4, 4).try_cast("int") <= data_len))
    head = F.substring("raw", 1, 5)
    reason = (F.when(~_digits(head, 5), F.lit("length not numeric"))
              .when(head.try_cast("int") != F.col("rec_len"), F.lit("length mismatch"))
              .when(F.col("base").isNull(), F.lit("base address not numeric"))
              .when((F.col("base") < 25) | (F.col("base") > F.col("rec_len") - 1)
                    | (F.substr(F.col("raw"), F.col("base"), F.lit(1)) != FIELD_END)
                    | ((F.col("base") - 25) % 12 != 0), F.lit("bad directory"))
              .when(~entry_ok, F.lit("directory entry outside data"))
              .when(~_whole_characters(F.col("raw")), F.lit("invalid UTF-8"))
              .when(~_whole_characters(F.substring("raw", 1, 24)) | F.exists("entries", lambda e: ~_whole_characters(
                  _field_bytes(F.col("raw"), F.col("base"), e))), F.lit("field ends inside a character")))
    return checked.withColumn("reason", reason)


def _field(raw: Column, base: Column, entry: Column) -> Column:
    tag = F.substring(entry, 1, 3)
    body = _utf8(F.regexp_replace(_field_bytes(raw, base, entry), FIELD_END + "$", ""))
    is_control = tag.rlike("^00[1-9]$")
    parts = F.split(F.substr(body, F.lit(3)), SUBFIELD_MARK, -1)
    pieces = F.slice(parts, F.lit(2), F.size(parts))
    subfields = F.transform(pieces, lambda p: F.struct(
        F.substring(p, 1, 1).alias("code"), F.substr(p, F.lit(2)).alias("value")))
    return F.struct(
        tag.alias("tag"),
        F.when(~is_control, F.substring(body, 1, 1)).alias("ind1"),
        F.when(~is_control, F.substring(body, 2, 1)).alias("ind2"),
        F.when(is_control, body).alias("data"),
        F.when(~is_control, subfields).alias("subfields"))


def parse_marc_binary(checked: DataFrame) -> DataFrame:
    """Valid records as file, record_ord, record_id, leader, fields."""
    valid = checked.filter(F.col("reason").isNull())
    fields = F.transform("entries", lambda e: _field(F.col("raw"), F.col("base"), e))
    parsed = valid.select("file", "record_ord", _utf8(F.substring("raw", 1, 24)).alias("leader"),
                          fields.alias("fields"))
    record_id = F.get(F.filter("fields", lambda f: f["tag"] == "001"), 0)["data"]
    return parsed.select("file", "record_ord", record_id.alias("record_id"), "leader", "fields")


def marc_binary_quarantine(checked: DataFrame) -> DataFrame:
    """Invalid records: file, record_ord, reason."""
    return checked.filter(F.col("reason").isNotNull()).select("file", "record_ord", "reason")


def read_marc_binary(files: DataFrame, prefix: str = "dumps/unimarc/") -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined invalid records) of the ISO 2709 dumps."""
    checked = marc_binary_records(files, prefix)
    return parse_marc_binary(checked), marc_binary_quarantine(checked)


# --- MARCXML --------------------------------------------------------------------

def marcxml_rows(files: DataFrame, prefix: str = "dumps/marcxml/") -> DataFrame:
    return (under(files, prefix).select("path", "content")
            .mapInArrow(parsers.marcxml_records, parsers.MARCXML_ROW_SCHEMA))


def read_marcxml(files: DataFrame, prefix: str = "dumps/marcxml/") -> tuple[DataFrame, DataFrame]:
    """(records, set-aside records or files with the parser error) of the MARCXML dumps.

    Records: file, record_ord, record_id (first 001), leader, fields in
    document order; entities decoded, values untrimmed.
    """
    return marcxml_parts(marcxml_rows(files, prefix))


def marcxml_parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows as (records, what was set aside)."""
    ok = rows.filter(F.col("error").isNull())
    record_id = F.get(F.filter("fields", lambda f: f["tag"] == "001"), 0)["data"]
    records = ok.select("file", "record_ord", record_id.alias("record_id"), "leader", "fields")
    return records, rows.filter(F.col("error").isNotNull()).select("file", "record_ord", "error")
