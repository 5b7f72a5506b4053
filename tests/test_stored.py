"""Stored-file readers, dump operators and fixity against brute-force Python."""

import csv
import hashlib
import io
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest


def stored(tdir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT path, content FROM '{os.path.join(tdir, 'stored_files.parquet')}'").fetchall()
    return {p: bytes(c) for p, c in rows}


def parse_iso2709(rec: bytes):
    """Straightforward reading of one record; None when invalid."""
    full = rec + b"\x1d"
    head = full[:5]
    if not head.isdigit() or int(head) != len(full):
        return None
    base_b = full[12:17]
    if not base_b.isdigit():
        return None
    base = int(base_b)
    if base < 25 or base > len(full) - 1 or full[base - 1:base] != b"\x1e" or (base - 25) % 12:
        return None
    fields = []
    for i in range(24, base - 1, 12):
        e = full[i:i + 12]
        if not e[3:12].isdigit():
            return None
        flen, start = int(e[3:7]), int(e[7:12])
        if start + flen > len(full) - 1 - base:
            return None
        fields.append((e[:3], full[base + start: base + start + flen]))
    try:
        full.decode("utf-8")
    except UnicodeDecodeError:
        return None
    out = []
    for tag, body in fields:
        text = body.decode("utf-8")
        if text.endswith("\x1e"):
            text = text[:-1]
        tag = tag.decode()
        if re.fullmatch("00[1-9]", tag):
            out.append((tag, None, None, text, None))
        else:
            subs = tuple((p[:1], p[1:]) for p in text[2:].split("\x1f")[1:])
            out.append((tag, text[:1], text[2 - 1:2], None, subs))
    rid = next((f[3] for f in out if f[0] == "001"), None)
    return rid, full[:24].decode("utf-8"), tuple(out)


def brute_marc(tdir):
    out = []
    for path, content in sorted(stored(tdir).items()):
        if not path.startswith("dumps/unimarc/"):
            continue
        parts = content.split(b"\x1d")
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        for i, rec in enumerate(parts, 1):
            parsed = parse_iso2709(rec)
            if parsed:
                out.append((path, i) + parsed)
    return out


def _clean_imprint(t):
    t = re.sub(r"[\[\]\\]", "", t)
    t = re.sub(r"c(?=[0-9])", "", t)
    t = re.sub(r"(?<=[0-9])[?!-]+$", "", t)
    return t.replace("stampa ", "")


def test_imprint_example(spark):
    from scriptorium.operators.dumps import clean_imprint
    df = spark.createDataFrame([("[Roma] Rossi c1999?",)], "t string")
    assert df.select(clean_imprint(df.t)).first()[0] == "Roma Rossi 1999"


def test_missing_required_header_fails(spark):
    from scriptorium.sources.stored import read_catalog_table
    files = spark.createDataFrame([("requests/a.tsv", b"pid\tnote\nP1\tx\n")], "path string, content binary")
    with pytest.raises(ValueError):
        read_catalog_table(files, "requests/", ["pid", "path"])


def brute_fixity(tdir):
    files = stored(tdir)
    out = []
    for mets, content in files.items():
        if not mets.endswith("/mets.xml"):
            continue
        try:
            root = ET.fromstring(content)
        except ET.ParseError:
            continue
        n = 0
        for el in root.iter():
            if el.tag.rsplit("}", 1)[-1] != "file":
                continue
            n += 1
            href = None
            for loc in el.iter():
                if loc.tag.rsplit("}", 1)[-1] == "FLocat":
                    href = next((v for k, v in loc.attrib.items() if k.rsplit("}", 1)[-1] == "href"), None)
                    break
            path = None
            if href is not None:
                href = re.sub(r"(^|/)(\./)+", r"\1", href)
                path = mets.rsplit("/", 1)[0] + "/" + href
            if path not in files:
                status = "missing"
            elif hashlib.md5(files[path]).hexdigest() == (el.get("CHECKSUM") or "").lower():
                status = "ok"
            else:
                status = "mismatch"
            out.append((mets, n, path, status))
    return out


def test_strip_markers_and_series(spark):
    from scriptorium.operators.dumps import drop_series_records, strip_nonsorting_markers
    from scriptorium.schemas import FIELDS_DDL
    df = spark.createDataFrame(
        [("f", 1, "00000nus a22", [("245", "1", "0", None, [("a", "HIl Iviaggio"), ("b", "HIl Iviaggio")])]),
         ("f", 2, None, [("245", "1", "0", None, [("a", "Hè Iperché")])])],
        f"file string, record_ord long, leader string, fields {FIELDS_DDL}")
    got = {r.record_ord: [s.value for s in r.fields[0].subfields] for r in strip_nonsorting_markers(df).collect()}
    assert got[1] == ["Il viaggio", "HIl Iviaggio"]
    assert got[2] == ["Hè Iperché"]
    assert [r.record_ord for r in drop_series_records(df).collect()] == [2]


def test_oai_batches_are_full(spark):
    from scriptorium.operators.dumps import oai_batches
    rows = [(f"f{i // 700}", i % 700 + 1, f"id{i}") for i in range(2001)]
    df = spark.createDataFrame(rows, "file string, record_ord long, record_id string")
    got = oai_batches(df, "2025-01-01").groupBy("batch").count().collect()
    assert sorted((r.batch, r["count"]) for r in got) == [("0000", 1000), ("0001", 1000), ("0002", 1)]
    seqs = sorted(r.seq for r in oai_batches(df, "2025-01-01").select("seq").collect())
    assert seqs == list(range(1, 2002))


def test_marcxml_bad_record_is_set_aside(spark):
    from scriptorium.sources.stored import read_marcxml
    # A made-up dump whose second record uses an entity XML does not define.
    doc = (b'<?xml version="1.0"?>\n<marc:collection xmlns:marc="http://www.loc.gov/MARC21/slim">\n'
           b'<marc:record><marc:leader>00000nam</marc:leader><marc:controlfield tag="001">A</marc:controlfield></marc:record>\n'
           b'<marc:record><marc:controlfield tag="001">B &egrave;</marc:controlfield></marc:record>\n'
           b'<marc:record><marc:controlfield tag="001">C</marc:controlfield></marc:record>\n</marc:collection>')
    files = spark.createDataFrame([("dumps/marcxml/x.xml", doc), ("dumps/marcxml/y.xml", b"not xml")],
                                  "path string, content binary")
    recs, bad = read_marcxml(files)
    assert sorted((r.record_ord, r.record_id) for r in recs.collect()) == [(1, "A"), (3, "C")]
    assert sorted((r.file, r.record_ord) for r in bad.collect()) == [("dumps/marcxml/x.xml", 2),
                                                                     ("dumps/marcxml/y.xml", 0)]


def test_quoted_cells_and_blank_lines(spark):
    from scriptorium.sources.stored import read_catalog_table
    # A made-up request table: a quoted note spanning two lines with a doubled
    # quote, an empty cell, and blank lines at the end.
    text = 'pid\tpath\tfid\tnote\nP1\ta/b.jpg\t\t"two\nlines, ""quoted"""\nP2\t\tF2\tplain\n\n\n'
    files = spark.createDataFrame([("requests/r.tsv", text.encode())], "path string, content binary")
    got = [tuple(r) for r in read_catalog_table(files, "requests/", ["pid", "path"],
                                                ["pid", "path", "fid", "note"]).orderBy("line").collect()]
    assert got == [("requests/r.tsv", 1, "P1", "a/b.jpg", None, 'two\nlines, "quoted"'),
                   ("requests/r.tsv", 2, "P2", None, "F2", "plain")]


def _iso2709(fields):
    """Encode (tag, body bytes) fields as one ISO 2709 record."""
    directory, data = b"", b""
    for tag, body in fields:
        body = body + b"\x1e"
        directory += tag.encode() + b"%04d%05d" % (len(body), len(data))
        data += body
    base = 24 + len(directory) + 1
    total = base + len(data) + 1
    leader = b"%05d" % total + b"nam0 22" + b"%05d" % base + b"   450 "
    return leader + directory + b"\x1e" + data + b"\x1d"


def test_marc_binary_reasons(spark):
    from scriptorium.sources.stored import read_marc_binary
    # Made-up records: one valid, then deliberately broken copies.
    good = _iso2709([("001", b"R1"), ("200", b"1 \x1faTitolo \xc3\xa8\x1ffAutore")])
    bad_len = b"99999" + good[5:]
    bad_utf8 = _iso2709([("001", b"R3"), ("200", b"  \x1faBad \xff byte")])
    outside = bytearray(_iso2709([("001", b"R4")]))
    outside[24 + 3:24 + 7] = b"0999"
    bad_dir = good[:12] + b"00030" + good[17:]
    dump = good + bad_len + bad_utf8 + bytes(outside) + bad_dir
    files = spark.createDataFrame([("dumps/unimarc/t.mrc", dump)], "path string, content binary")
    recs, bad = read_marc_binary(files)
    r = recs.collect()
    assert [(x.record_ord, x.record_id) for x in r] == [(1, "R1")]
    assert [(f.tag, f.ind1, f.ind2, f.data, f.subfields and [tuple(s) for s in f.subfields])
            for f in r[0].fields] == [("001", None, None, "R1", None),
                                      ("200", "1", " ", None, [("a", "Titolo è"), ("f", "Autore")])]
    reasons = {x.record_ord: x.reason for x in bad.collect()}
    assert reasons == {2: "length mismatch", 3: "invalid UTF-8", 4: "directory entry outside data",
                       5: "bad directory"}


def test_very_long_cells_are_read(spark):
    from scriptorium.functions import parsers
    content = ("pid\tnote\nP1\t" + "n" * 200_000 + "\n").encode()
    files = spark.createDataFrame([("requests/a.tsv", bytearray(content))], "path string, content binary")
    rows = files.mapInArrow(parsers.delimited_rows, parsers.DELIMITED_ROW_SCHEMA).collect()
    assert len(rows[1].cells[1]) == 200_000


def test_field_that_ends_inside_a_character_is_set_aside(spark):
    from scriptorium.sources.stored import read_marc_binary

    def record(length):  # made up: one field 'é', of which the directory names the first ``length`` bytes
        body = f"200{length:04d}00000".encode() + b"\x1e" + "1 \x1faé\x1e".encode() + b"\x1d"
        return f"{len(body) + 24:05d}nam  22{37:05d}   45  ".encode()[:24] + body
    files = spark.createDataFrame([("dumps/unimarc/a", bytearray(record(5) + record(7)))], "path string, content binary")
    good, bad = read_marc_binary(files)
    assert [(r.record_ord, r.fields[0].subfields[0].value) for r in good.collect()] == [(2, "é")]
    assert [(r.record_ord, r.reason) for r in bad.collect()] == [(1, "field ends inside a character")]
