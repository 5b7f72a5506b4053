"""Citations of the article index, title-page anchors and credits by role."""

import datetime as dt
import html
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from scriptorium.operators import citations
from scriptorium.operators.pages import page_dom
from scriptorium.plans import citations as P

TYPES = {"article": "journalArticle", "newspaper_article": "newspaperArticle", "report": "report"}
TEMPLATES = {"journalArticle": "Cite journal", "newspaperArticle": "Cite news", "report": "Cite conference", "document": "Cite"}
LANGUAGES = {"ita": "it", "fre": "fr", "ger": "de", "eng": "en", "lat": "la", "spa": "es"}


def _cite(xml):
    """(template, properties) of an accepted response, or None without a type."""
    body = re.sub(r"<(/?)[\w.-]+:", r"<\1", re.sub(r"\s+xmlns(?::[\w.-]+)?=\"[^\"]*\"", "", re.search(r"(?s)<(?:[\w.-]+:)?record\b.*record>", xml)[0]))
    root = ET.fromstring(body)
    every = lambda path: [e.text or "" for e in root.findall(path)]
    one = lambda path: next(iter(every(path)), "")
    raw = one("display/type") or one("facets/rsrctype") or one("search/rsrctype")
    if not raw:
        return None
    kind = TYPES.get(raw.lower(), "document")
    clean = lambda names: [n for x in names for part in x.split(";") if (n := re.sub(r"\s*\([^()]*\)\s*$", "", part).strip())]
    inverted = {f"{a.split(',')[1].strip()} {a.split(',')[0].strip()}".lower(): a for a in clean(every("addata/au")) if a.count(",") == 1}
    people = []
    for name in clean(every("display/creator")) or clean(every("display/contributor")):
        last, _, first = (name if "," in name else inverted.get(name.lower(), name)).partition(",")
        people.append((first.strip(), last.strip()))
    pages = f"{one('addata/spage')}–{one('addata/epage')}" if one("addata/spage") and one("addata/epage") else (
        one("addata/pages") or one("addata/spage") or one("addata/epage"))
    date = re.search(r"(?<!\d)(\d{4})(?!\d)(?:[-/](0?[1-9]|1[0-2])(?!\d)(?:[-/](0?[1-9]|[12]\d|3[01])(?!\d))?)?", one("display/creationdate"))
    language = one("display/language").split(";")[0].strip().lower()
    issn = re.search(r"\d{4}-\d{3}[\dX]", "; ".join(every("display/identifier"))) or re.search(r"\d{4}-\d{3}[\dX]", "; ".join(every("addata/issn")))
    properties = [
        ("doi", one("addata/doi")), ("issn", issn and issn[0]), ("volume", one("addata/volume")), ("issue", one("addata/issue")),
        ("pages", re.sub(r"\D+", "–", pages, count=1)), ("language", LANGUAGES.get(language, language)),
        ("last", people and people[0][1]), ("first", people and people[0][0]),
        ("coauthors", ", ".join(" ".join(filter(None, p)) for p in people[1:])), ("title", html.unescape(one("display/title"))),
        ({"journalArticle": "journal", "report": "booktitle"}.get(kind, "work"), one("addata/jtitle")),
        ("series", one("addata/seriestitle")), ("date", date and "-".join(x.zfill(2) for x in date.groups() if x))]
    lines = "".join(f"\r\n| {name} = {value}" for name, value in properties if value)
    return TEMPLATES[kind], f"{{{{{TEMPLATES[kind]}{lines}\r\n}}}}"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_article_citations_equal_a_plain_reading(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    rows = duckdb.sql(f"SELECT id, xml FROM '{os.path.join(tdir, 'article_records.parquet')}'").fetchall()
    want = {rid: _cite(xml) for rid, xml in rows if xml.startswith("<?xml") and "<error" not in xml}
    got = {r.id: (r.template, r.wikitext) for r in P.article_citation_export(spark, tdir).collect()}
    assert got == {rid: cited for rid, cited in want.items() if cited}
    aside = {r.id: r.reason for r in P.articles_set_aside(spark, tdir).collect()}
    assert set(aside) == {rid for rid, _ in rows} - set(got)
    assert {rid for rid, reason in aside.items() if reason == "no type"} == {rid for rid, cited in want.items() if not cited}


def _records(spark, *bodies, **columns):
    """Made-up responses with ids 0, 1, 2..."""
    rows = [(str(i), f'<?xml version="1.0"?><record>{body}</record>') for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "id string, xml string")


def test_credits_of_every_role(spark):
    people = [("Anna", "Rossi", "author", False), ("Luca", "Bianchi", "author", False), ("Ida", "Lanfri", "editor", False),
              ("Ugo", "Neri", "editor", False), (None, "Coro Alto", "translator", True), ("Eva", "Conti", "interviewer", False),
              ("Leo", "Sarti", "interviewer", False), ("Pia", "Galli", "contributor", False)]
    kinds = ["book", "bookSection", "journalArticle", "encyclopediaArticle", "interview", "email", "tvBroadcast"]
    table = spark.createDataFrame([(kind, people) for kind in kinds],
                                  "t string, c array<struct<first:string,last:string,role:string,single_field:boolean>>")
    got = {r.t: {p.key: p.value for p in r.c if p.value} for r in table.select(
        "t", citations.credits(F.col("c"), F.col("t")).alias("c")).collect()}
    first = {"last": "Rossi", "first": "Anna"}
    authors = "Luca Bianchi, Eva Conti, Leo Sarti"
    editors, translator = "Ida Lanfri, Ugo Neri (eds.)", "Coro Alto (trans.)"
    assert got["book"] == first | {"coauthors": authors, "others": f"{editors}, {translator}"}
    assert got["bookSection"] == first | {"editors": editors, "coauthors": authors, "others": translator}
    assert got["journalArticle"] == first | {"coauthors": f"{authors}, {editors}, {translator}"}
    assert got["encyclopediaArticle"] == first | {"editors": editors, "coauthors": f"{authors}, {translator}"}
    assert got["interview"] == first | {"last2": "Bianchi", "first2": "Luca", "interviewer": "Eva Conti",
                                        "cointerviewers": "Leo Sarti, Coro Alto", "others": editors}
    assert got["email"] == {"author": "Rossi, Anna, Luca Bianchi"}
    assert got["tvBroadcast"]["credits"].startswith("Anna Rossi (author), Luca Bianchi (author), Ida Lanfri (editor)")
