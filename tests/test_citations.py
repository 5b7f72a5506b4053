"""Discovery-record parsing and citation helpers against Python readings."""

import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from scriptorium.plans import citations as P


def responses(tdir):
    con = duckdb.connect()
    return con.execute(f"SELECT id, xml FROM '{os.path.join(tdir, 'pnx_records.parquet')}'").fetchall()


def parsed(tdir):
    """id -> {section/element: text} of accepted responses."""
    out = {}
    for rid, xml in responses(tdir):
        if not xml.startswith("<?xml") or "<error" in xml:
            continue
        m = re.search(r"(?s)<(?:[\w.-]+:)?record\b.*</(?:[\w.-]+:)?record>", xml)
        body = re.sub(r"<(/?)[\w.-]+:", r"<\1", re.sub(r"\s+xmlns(?::[\w.-]+)?=\"[^\"]*\"", "", m.group(0)))
        root = ET.fromstring(body)
        out[rid] = {f"{sec.tag}/{el.tag}": (el.text or "") for sec in root for el in sec}
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_load_pnx(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    names = ["control/sourcerecordid", "control/recordid", "display/type", "display/title", "display/creator",
             "display/contributor", "display/publisher", "display/creationdate", "display/language"]
    want = [(rid,) + tuple(d.get(n) for n in names) for rid, d in parsed(tdir).items()]
    got = [tuple(r) for r in P.load_pnx(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    rejected = {r.id for r in P.pnx_quarantine(spark, tdir).collect()}
    assert rejected == {rid for rid, _ in responses(tdir)} - {w[0] for w in want}


TYPES = {"book": "book", "ebook": "book", "books": "book", "audio": "audioRecording",
         "video": "videoRecording", "article": "journalArticle", "newspaper_article": "newspaperArticle",
         "report": "report", "webpage": "webpage", "thesis": "thesis", "map": "map"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_item_types(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for rid, d in parsed(tdir).items():
        raw = d.get("display/type") or d.get("facets/rsrctype") or d.get("search/rsrctype")
        want.append((rid, TYPES.get(raw.lower(), "document") if raw else None, None if raw else "no type"))
    got = [tuple(r) for r in P.pnx_item_types(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def isbn_ok(t):
    if len(t) == 10 and re.fullmatch(r"[0-9]{9}[0-9Xx]", t):
        return sum((10 - i) * (10 if c in "Xx" else int(c)) for i, c in enumerate(t)) % 11 == 0
    if len(t) == 13 and t.isdigit():
        return sum((1 if i % 2 == 0 else 3) * int(c) for i, c in enumerate(t)) % 10 == 0
    return False


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_identifiers(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for rid, d in parsed(tdir).items():
        ident = d.get("display/identifier") or ""
        isbn = next((t for t in re.findall(r"[0-9]+[Xx]?", ident.replace("-", "")) if isbn_ok(t)), None)
        m = re.search(r"[0-9]{4}-[0-9]{3}[0-9X]", ident) or re.search(r"[0-9]{4}-[0-9]{3}[0-9X]",
                                                                      d.get("addata/issn") or "")
        want.append((rid, isbn, m.group(0) if m else None))
    got = [tuple(r) for r in P.pnx_identifiers(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_dates_and_languages(spark, request, tables):
    from scriptorium.operators.citations import three_to_two
    tdir = request.getfixturevalue(tables)
    table = three_to_two()
    want_d, want_l = [], []
    for rid, d in parsed(tdir).items():
        m = re.search(r"(?<![0-9])([0-9]{4})(?![0-9])(?:[-/]([0-9]{1,2})(?![0-9])(?:[-/]([0-9]{1,2})(?![0-9]))?)?",
                      d.get("display/creationdate") or "")
        date = None
        if m:
            date = m.group(1) + (f"-{int(m.group(2)):02d}" if m.group(2) else "") + \
                (f"-{int(m.group(3)):02d}" if m.group(2) and m.group(3) else "")
        want_d.append((rid, date))
        lang = d.get("display/language")
        code = lang.split(";")[0].strip(" ").lower() if lang is not None else None
        want_l.append((rid, table.get(code, code) if code is not None else None))
    assert sorted(tuple(r) for r in P.citation_dates(spark, tdir).collect()) == sorted(want_d, key=repr)
    assert sorted((tuple(r) for r in P.citation_languages(spark, tdir).collect()), key=repr) == \
        sorted(want_l, key=repr)


def test_render_keeps_first_assignment(spark):
    from pyspark.sql import functions as F

    from scriptorium.operators.citations import prop, render
    df = spark.range(1).select(F.array(prop("title", F.lit("A")), prop("date", F.lit("")),
                                       prop("title", F.lit("B")), prop("url", F.lit("u"))).alias("p"))
    assert df.select(render(F.lit("Cite book"), F.col("p"))).first()[0] == \
        "{{Cite book\r\n| title = A\r\n| url = u\r\n}}\r\n"


# Discovery records of three books, made up for this test.
GOLDEN = [
    ("g1", "<display><type>book</type><title>Statuti del porto.</title>"
           "<creator>Comune di Valdoro. Ufficio del porto.</creator><publisher>Valdoro</publisher>"
           "<creationdate>1871</creationdate><language>ita</language></display>",
     {"creators": [(None, "Comune di Valdoro. Ufficio del porto", "author", True)], "date": "1871",
      "publisher": "Valdoro", "place": None}),
    ("g2", "<display><type>book</type><title>Le mappe</title><creator>Serbelli, Ottavia.</creator>"
           "<publisher>Valdoro ; Montefosco : Edizioni della Torre, 1988.</publisher>"
           "<creationdate>1988</creationdate><format>ix, 214 p. ; 21 cm.</format><language>ita</language></display>",
     {"creators": [("Ottavia", "Serbelli", "author", False)], "date": "1988", "num_pages": "ix+214",
      "place": "Valdoro ; Montefosco", "publisher": "Edizioni della Torre"}),
    ("g3", "<display><type>book</type><title>Le carte</title><creator>Garbini, Ugo T.</creator>"
           "<contributor>Lanfri, Ida.</contributor><publisher>Montefosco : Orsa, 1964.</publisher>"
           "<creationdate>1964</creationdate><format>[6], 58, [2] c. : ill.</format><language>ita</language></display>"
           "<addata><cop>Montefosco</cop></addata>",
     {"creators": [("Ugo T.", "Garbini", "author", False), ("Ida", "Lanfri", "contributor", False)],
      "date": "1964", "num_pages": "6+58+2", "publisher": "Orsa", "place": "Montefosco"}),
]


def test_credits_by_type(spark):
    from pyspark.sql import functions as F

    from scriptorium.operators.citations import credits
    people = [("Anna", "Rossi", "author", False), ("Luca", "Bianchi", "author", False),
              (None, "Coro Alto", "contributor", True)]
    df = spark.createDataFrame([("book", people), ("videoRecording", people)],
                               "t string, c array<struct<first:string,last:string,role:string,single_field:boolean>>")
    got = [{p.key: p.value for p in r[0] if p.value} for r in df.select(credits(F.col("c"), F.col("t"))).collect()]
    assert got[0] == {"last": "Rossi", "first": "Anna", "coauthors": "Luca Bianchi"}
    assert got[1] == {"people": "Rossi, Anna (author); Bianchi, Luca (author); Coro Alto (contributor)"}


def test_page_range_and_access_date(spark, sf001):
    from pyspark.sql import functions as F

    from scriptorium.operators.citations import page_range
    df = spark.createDataFrame([("12-15",), ("12 - 15, 20-22",)], "p string")
    assert [r[0] for r in df.select(page_range(F.col("p"))).collect()] == ["12–15", "12–15, 20-22"]
    text = P.render_citations(spark, sf001).first().wikitext
    assert "| url = " in text and "| accessdate = " in text
