"""Page extraction against independent regex readings of the same pages."""

import html
import os
import re

import duckdb
import pytest

from scriptorium.operators import pages as H
from scriptorium.plans import pages as P


def pages(tdir, prefix=""):
    con = duckdb.connect()
    return con.execute(f"SELECT id, html FROM '{os.path.join(tdir, 'page_snapshots.parquet')}' "
                       f"WHERE starts_with(id, '{prefix}')").fetchall()


def text(fragment):
    return html.unescape(re.sub(r"<[^>]*>", "", fragment))


def cells(row):
    return [text(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_metadata_rows(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for pid, page in pages(tdir, "PD"):
        m = re.search(r'<table class="meta">(.*?)</table>', page, re.S)
        if not m:
            continue
        label = code = None
        for i, row in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", m.group(1), re.S), 1):
            c = cells(row)
            if c and c[0] != "" and len(c) == 5:
                label, code = c[0], c[3]
                want.append((pid, i, c[0], c[3], c[4]))
            elif c and c[0] == "":
                want.append((pid, i, label, code, c[2] if len(c) > 2 else None))
            elif len(c) == 2:
                want.append((pid, i, c[0], None, c[1]))
            else:
                want.append((pid, i, None, None, None))
    got = [tuple(r) for r in P.metadata_rows(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_holdings(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for pid, page in pages(tdir, "ix"):
        parts = page.split("<h3>Holdings</h3>", 1)
        if len(parts) < 2:
            continue
        spans = re.findall(r'<div class="display-line"><span class="display-content">(.*?)</span>', parts[1], re.S)
        want += [(pid, i, html.unescape(s)) for i, s in enumerate(spans, 1)]
    got = [tuple(r) for r in P.holdings_export(spark, tdir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_manuscripts(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for pid, page in pages(tdir, "ms"):
        n = int(pid[2:])
        loc = shelf = None
        has_loc = has_ms = False
        for row in re.findall(r"<tr[^>]*>(.*?)</tr>", page, re.S):
            raw = re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)
            first = text(raw[0]) if raw else None
            if first == "LOCATION" and not has_loc:
                has_loc = True
                m = re.search(r"<a[^>]*><span[^>]*>(.*?)</span>", raw[1], re.S) if len(raw) > 1 else None
                loc = html.unescape(m.group(1)).strip() if m else None
            elif first == "MANUSCRIPT" and not has_ms:
                has_ms = True
                shelf = text(raw[1]) if len(raw) > 1 else None
        want.append((n, loc, shelf, None if has_loc and has_ms else "missing_label"))
    got = [tuple(r) for r in P.manuscript_list_export(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_search_hits(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for pid, page in pages(tdir, "sr"):
        kept, seen = [], set()
        for res in re.findall(r'<div class="result">(.*?)</div>', page, re.S):
            t = re.search(r'<h2[^>]*><a href="([^"]*)"[^>]*>(.*?)</a>', res, re.S)
            d = re.search(r'<a class="details" href="([^"]*)"', res)
            title = text(t.group(2)).strip() if t else ""
            url = html.unescape(d.group(1)) if d else (html.unescape(t.group(1)) if t else None)
            if not title or url in seen:
                continue
            seen.add(url)
            kept.append(("multiple", title, url))
        for rec in re.findall(r'<div class="record">(.*?)</div>', page, re.S):
            h = re.search(r"<h1[^>]*>(.*?)</h1>", rec, re.S)
            a = re.search(r'<a href="([^"]*)"', rec)
            kept.append(("single", text(h.group(1)).strip() if h else None,
                         html.unescape(a.group(1)) if a else None))
        for i, (kind, title, url) in enumerate(kept, 1):
            m = re.search(r"[?&](?:docId|doc)=([^&#]*)", url or "")
            want.append((pid, kind, i, title, url, m.group(1) if m and m.group(1) else None))
    got = [tuple(r) for r in P.catalog_search_hits(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_extract_links(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    want = []
    for pid, page in pages(tdir):
        anchors = re.findall(r'<a\b([^>]*)>(.*?)</a>', page, re.S)
        rank = 0
        for attrs, inner in anchors:
            m = re.search(r'href="([^"]*)"', attrs)
            if not m:
                continue
            rank += 1
            want.append((pid, rank, html.unescape(m.group(1)), text(inner).strip()))
    got = [tuple(r) for r in P.extract_links(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_page_elements_nesting(spark):
    from scriptorium.operators.pages import page_dom
    # A made-up page with tbody, void elements and an entity.
    df = spark.createDataFrame([("p", '<table class="meta"><tbody><tr><td>A &amp; B<br></td>'
                                      '<td><a href="x?a=1&amp;b=2">L</a></td></tr></tbody></table>')],
                               "id string, html string")
    rows = {(r.tag, r.node): r for r in page_dom(df).selectExpr("inline(elements)").collect()}
    tr = rows[("tr", 2)]
    assert tr.parent == 1
    assert rows[("td", 3)].text == "A & B"
    assert rows[("a", 6)].href == "x?a=1&b=2"


def test_nested_markup_is_found(spark):
    # Made-up pages whose links and spans sit deeper than in the stored ones.
    made = spark.createDataFrame([
        ("sr1", '<div class="result"><p><h2><b><a href="u?doc=7"> A <i>b</i></a></b></h2></p>'
                '<p><a class="details" href="v?docId=8&amp;x=1">more</a></p></div>'
                '<div class="result"><h2><a href="v?docId=8&amp;x=1">Again</a></h2></div>'),
        ("ix1", '<div><div class="display-line"><span class="display-content">before</span></div><h3>Holdings</h3>'
                '<div class="display-line"><p><span class="display-content">Town, Library</span></p></div></div>'),
        ("ms1", '<table><tr><td>LOCATION</td><td><p><a href="x"><b><span> Town </span></b></a></p></td></tr></table>'),
        ("ms2", None)], "id string, html string")
    dom = H.page_dom(made)
    assert [tuple(r) for r in H.search_hits(dom).collect()] == [
        ("sr1", "multiple", 1, "A b", "v?docId=8&x=1", "8")]
    assert [tuple(r) for r in H.holdings(dom).collect()] == [("ix1", 1, "Town, Library")]
    assert sorted(tuple(r) for r in H.manuscripts(dom).collect()) == [
        (1, "Town", None, "missing_label"), (2, None, None, "missing_label")]


def test_extractors_do_not_shuffle(spark, sf001):
    for job in (P.metadata_rows, P.catalog_search_hits, P.holdings_export, P.manuscript_list_export, P.extract_links):
        assert "Exchange" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
