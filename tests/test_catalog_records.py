"""Record assembly, normalisation and record reports against reference SQL."""

import os

import pytest

from scriptorium.plans import catalog as P
from tests.oracle import assert_same_rows

CASES = [
    (P.structure_fields, P.STRUCTURED_FIELDS_SQL),
    (P.assemble_records, P.ASSEMBLED_RECORDS_SQL),
    (P.normalize_licence, P.NORMALIZED_LICENCE_SQL),
    (P.normalize_access, P.NORMALIZED_ACCESS_SQL),
    (P.normalize_reproduction, P.NORMALIZED_REPRODUCTION_SQL),
    (P.catalog_marcxml_export, P.CATALOG_EXPORT_SQL),
    (P.duplicate_title_groups, P.DUPLICATE_TITLE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tdir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tdir), sql, tdir)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_size_quantiles_within_rank_bound(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    sizes = {}
    for r in P.catalog_marcxml_export(spark, tdir).select("class", "fields").collect():
        sizes.setdefault(r["class"], []).append(len(r.fields))
    got = {r["class"]: r for r in P.record_size_quantiles(spark, tdir).collect()}
    assert set(got) == set(sizes)
    for cls, ns in sizes.items():
        ns.sort()
        n = len(ns)
        assert got[cls].records == n
        for q, v in ((0.5, got[cls].p50), (0.9, got[cls].p90), (0.99, got[cls].p99)):
            want_rank = max(1, -(-int(q * n * 1000) // 1000))
            lo = sum(1 for x in ns if x < v) + 1
            hi = sum(1 for x in ns if x <= v)
            assert lo - 0.01 * n - 1 <= want_rank <= hi + 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_host_chains(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    recs = P.assemble_records(spark, tdir).collect()
    ids = {r.control_number for r in recs}
    parent = {}
    for r in recs:
        for f in r.fields:
            if f.tag == "773":
                w = next((s.value for s in (f.subfields or []) if s.code == "w"), None)
                if w is not None:
                    if w in ids and w != r.control_number:
                        parent[r.control_number] = w
                    break
    want = []
    for c in ids:
        seen, cur = [], c
        while cur in parent:
            nxt = parent[cur]
            if nxt == c or nxt in seen:
                want.append((c, None, len(seen) + (1 if nxt == c else 0)))
                break
            seen.append(nxt)
            cur = nxt
        else:
            want.append((c, cur, len(seen)))
    got = [tuple(r) for r in P.host_component_tree(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_marcxml_round_trip(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from scriptorium.sources import stored as S
    from scriptorium.sources.sinks import write_marcxml
    records = P.catalog_marcxml_export(spark, sf001)
    out = str(tmp_path / "xml")
    write_marcxml(records, out, "class", "control_number")
    docs = []
    for cls in ("standalone", "host", "component"):
        d = os.path.join(out, f"class={cls}")
        if os.path.isdir(d):
            text = "".join(open(os.path.join(d, p), encoding="utf-8").read() for p in sorted(os.listdir(d))
                           if p.startswith("part-"))
            docs.append((f"dumps/marcxml/{cls}.xml", text.encode()))
    files = spark.createDataFrame(docs, "path string, content binary")
    back, bad = S.read_marcxml(files)
    assert bad.count() == 0
    got = sorted((r.record_id, r.leader, [tuple(f) for f in r.fields]) for r in
                 back.select("record_id", "leader",
                             F.transform("fields", lambda f: f.withField("subfields", f["subfields"]))
                             .alias("fields")).collect())
    want = sorted((r.record_id, r.leader, [tuple(f) for f in r.fields]) for r in
                  records.select("record_id", "leader", "fields").collect())
    assert len(got) == len(want) == records.count()
    assert got == want


def test_duplicate_titles_found(spark):
    from scriptorium.plans.catalog import title_keys
    # Made-up export rows: two records whose titles differ only in case,
    # punctuation and spacing, and a third with another year.
    rows = [(1, "A", "001", "A"), (2, "A", "245", "$aIl  Viaggio!$bx"), (3, "A", "260", "$aRoma$c 1900"),
            (4, "B", "001", "B"), (5, "B", "245", "$ail viaggio"), (6, "B", "260", "$c1900"),
            (7, "C", "001", "C"), (8, "C", "245", "$aIl viaggio"), (9, "C", "260", "$c1901"),
            (10, "D", "245", "$aIl viaggio"), (11, "D", "260", "$c1900")]
    df = spark.createDataFrame(rows, "row_ord long, control_number string, tag string, content string")
    keys = {r.control_number: r.key for r in title_keys(df).collect()}
    assert keys == {"A": "il viaggio|1900", "B": "il viaggio|1900", "C": "il viaggio|1901"}
