"""Author linking and authority clusters against brute-force Python."""

import os
import re

import duckdb
import pytest

from scriptorium.plans import linking as P


def table(tdir, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{os.path.join(tdir, name + '.parquet')}'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def norm(s):
    return re.sub(" +", " ", re.sub(r"\W", " ", s).lower()).strip()


def keys(name):
    k1 = norm(name)
    k2 = norm(re.sub(r"\([^)]*\)", "", name))
    k3 = norm(re.sub(r"\d", "", k2))
    return [k1, k2, k3]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_link_names_cascade(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    index = table(tdir, "name_index")
    authors = P.cerl_authors(spark, tdir).collect()
    want = []
    for a in authors:
        hit = None
        for tier, k in enumerate(keys(a.author), 1):
            rows = [r for r in index if r["key"] == k]
            if rows:
                hit = [(a.file, a.line, a.author, tier, r["authority_id"], r["rank"]) for r in rows]
                break
        want += hit or [(a.file, a.line, a.author, None, None, None)]
    got = [tuple(r) for r in P.link_names_cascade(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_collect_name_variants(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    auth = {r["authority_id"]: r for r in table(tdir, "authorities")}
    links = P.link_names_cascade(spark, tdir).collect()
    by_line = {}
    for r in links:
        by_line.setdefault((r.file, r.line, r.author), [])
        if r.authority_id is not None:
            by_line[(r.file, r.line, r.author)].append((r.rank, r.authority_id))
    want = []
    for (f, ln, name), hits in by_line.items():
        ids = names = viaf = ""
        for _, aid in sorted(hits):
            ids += aid + "\n"
            a = auth.get(aid)
            if a:
                names += "".join(v.strip() + "\n" for v in (a["variants"] or []) if v.strip())
                if a["viaf"]:
                    viaf += a["viaf"][0] + "\n"
        want.append((f, ln, name, ids, names, viaf))
    got = [tuple(r) for r in P.collect_name_variants(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_link_first_biography(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    index = table(tdir, "name_index")
    want = []
    for a in P.dbi_authors(spark, tdir).collect():
        rows = sorted((r["rank"], r["href"], r["label"]) for r in index
                      if r["key"] == keys(a.author)[0] and r["href"].startswith("https://bio.example.org/"))
        if rows:
            want.append((a.file, a.line, a.author, rows[0][1], rows[0][2].strip()))
    got = [tuple(r) for r in P.link_first_biography(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_name_variant_clusters(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    rows = table(tdir, "authorities")
    parent = {r["authority_id"]: r["authority_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for r in rows:
        toks = ["n:" + v.strip().lower() for v in (r["variants"] or []) if v.strip()]
        toks += ["l:" + v for v in (r["viaf"] or []) if v is not None]
        for t in toks:
            if t in owner:
                a, b = find(owner[t]), find(r["authority_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[t] = r["authority_id"]
    comp = {}
    for a in parent:
        comp.setdefault(find(a), []).append(a)
    want = [(a, min(m), len(m)) for m in comp.values() for a in m]
    got = [tuple(r) for r in P.name_variant_clusters(spark, tdir).collect()]
    assert sorted(got) == sorted(want)


def test_first_biography_hit_and_drop(spark):
    from scriptorium.operators.linking import link_first_biography
    # Names and links below are made up for the test.
    authors = spark.createDataFrame([("a.tsv", 1, "Rossi, Anna (1801)"), ("a.tsv", 2, "Nobody, X")],
                                    "file string, line long, author string")
    index = spark.createDataFrame([
        ("rossi anna 1801", 2, "x1", "https://bio.example.org/entry/b", " Rossi, Anna "),
        ("rossi anna 1801", 2, "x2", "https://bio.example.org/entry/a", "Rossi, A."),
        ("rossi anna 1801", 1, "x3", "https://authority.example.org/record/x3", "Rossi"),
    ], "key string, rank int, authority_id string, href string, label string")
    got = [tuple(r) for r in link_first_biography(authors, index).collect()]
    assert got == [("a.tsv", 1, "Rossi, Anna (1801)", "https://bio.example.org/entry/a", "Rossi, A.")]
