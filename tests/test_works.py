"""Author works, missing issues and close headings against plain readings of the tested steps before them."""

import re
from collections import Counter, defaultdict

import pytest

from scriptorium.operators import works as K
from scriptorium.operators.spelling import close_headings
from scriptorium.plans import authorities, catalog, collection


def _values(record, tag, code):
    """First value of the subfield in each of the record's fields that have it, in order."""
    for field in record.fields:
        if field.tag == tag:
            yield next((s.value for s in field.subfields if s.code == code), None)


def _first(record, tag, code):
    return next((v for v in _values(record, tag, code) if v is not None), None)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def records(spark, request):
    tdir = request.getfixturevalue(request.param)
    return tdir, catalog.assemble_records(spark, tdir).collect()


def test_author_works(spark, records):
    tdir, assembled = records
    want = defaultdict(set)
    for r in assembled:
        links = [s.value for f in r.fields if f.tag == "856" for s in f.subfields if s.code == "u" and re.search("[?&]pid=", s.value)]
        if not links:
            continue
        year = re.search(r"(?<!\d)\d{4}(?!\d)", _first(r, "260", "c") or "")
        title = _first(r, "245", "a")
        year = int(year[0]) if year else None
        for f in r.fields:
            first = lambda code: next((s.value for s in f.subfields if s.code == code), None)
            if f.tag in ("100", "700") and (first("a") or "").strip() and (f.tag == "100" or first("4") in (None, "aut")):
                want[first("a").strip(), (first("d") or "").strip()].add(
                    (year is None, year or 0, title is None, title or "", r.control_number, year, title, links[0]))
    got = {(r.author, r.dates): [tuple(w) for w in r.works] for r in collection.author_works_export(spark, tdir).collect()}
    assert got == {author: [w[5:] for w in sorted(works)] for author, works in want.items()} and got


def test_issue_gaps(spark, records):
    tdir, assembled = records
    want = []
    for r in assembled:
        digits = [re.search("[0-9]+", v or "") for v in _values(r, "505", "g")]
        issues = sorted({int(d[0]) for d in digits if d and len(d[0]) <= 18})
        want += [(r.control_number, a + 1, b - 1, b - a - 1) for a, b in zip(issues, issues[1:]) if b > a + 1]
    assert sorted(map(tuple, collection.serial_issue_gaps(spark, tdir).collect())) == sorted(want)


def test_gaps_cross_stretches(spark):
    # Made-up contents notes of one periodical.
    numbers = ["fasc. 012", "n. 13", "250000", "3/4", "9" * 19, "x", "250001 bis"]
    rows = [(i, "s", None, "505", f"$g{n}", None, None) for i, n in enumerate(numbers)] + [(99, "s", None, "001", "s", None, None)]
    resolved = spark.createDataFrame(rows, "row_ord long, control_number string, level string, tag string, content string, ind1 string, ind2 string")
    assert sorted(map(tuple, K.issue_gaps(resolved).collect())) == [("s", 4, 11, 8), ("s", 14, 249_999, 249_986)]


def _close(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _pairs(uses):
    """All close pairs of {(group, heading): uses}, found by comparing every two."""
    for (g, a), n in uses.items():
        for (h, b), m in uses.items():
            if g == h and a < b and abs(len(a) - len(b)) < 2 and _close(a, b):
                yield g, a, b, n, m


def test_headings_one_error_apart(spark, odd):
    norm = lambda text: re.sub(" +", " ", re.sub(r"\W", " ", text).lower()).strip()
    uses = Counter()
    for r in authorities.authority_candidates(spark, odd).collect():
        heading = next((s.value for s in r.subfields or [] if s.code == "a"), None)
        if r.auth_tag != "153" and heading is not None and norm(heading):
            uses[r.auth_tag, norm(heading)] += 1
    assert sorted(map(tuple, authorities.heading_spelling_review(spark, odd).collect())) == sorted(_pairs(uses))


def test_close_headings_of_all_kinds(spark):
    # Made-up headings: runs of equal letters, swapped letters, accents, one letter.
    words = ["rossi", "rosi", "rosssi", "rosis", "ròssi", "rossi ", "rossi x", "a", "b", "ab", "aa", "𝔸a", "aaa", "bossi", "mario rossi", "maria rossi"]
    uses = {(g, w): i + 1 for g in ("100", "150") for i, w in enumerate(words if g == "100" else words[:3])}
    table = spark.createDataFrame([(g, w, n) for (g, w), n in uses.items()], "tag string, heading string, uses long")
    assert sorted(map(tuple, close_headings(table, "tag", "heading", "uses").collect())) == sorted(_pairs(uses))
