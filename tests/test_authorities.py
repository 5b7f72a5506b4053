"""Authority-file jobs against DuckDB reference SQL on the stored tables."""

import pytest

from scriptorium.plans import authorities as P
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (P.authority_candidates, P.AUTHORITY_CANDIDATES_SQL),
    (P.dedupe_by_fingerprint, P.DEDUPE_BY_FINGERPRINT_SQL),
    (P.dedupe_by_heading, P.DEDUPE_BY_HEADING_SQL),
    (P.clean_headings, P.CLEAN_HEADINGS_SQL),
    (P.expand_dewey_captions, P.EXPAND_DEWEY_CAPTIONS_SQL),
    (P.build_authority_records, P.AUTHORITY_RECORDS_SQL),
    (P.heading_usage_counts, P.HEADING_USAGE_COUNTS_SQL),
    (P.subject_heading_top_k, P.SUBJECT_HEADING_TOP_K_SQL),
    (P.authority_heading_variants, P.AUTHORITY_HEADING_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tdir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tdir), sql, tdir)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_heading_cardinality_within_bound(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    exact = dict(duckdb_rows(P.HEADING_CARDINALITY_EXACT_SQL, tdir))
    got = {r.auth_tag: r.headings_estimate for r in P.approx_heading_cardinality(spark, tdir).collect()}
    assert got.keys() == exact.keys()
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n


def _fields(spark, rows):
    from scriptorium.schemas import SUBFIELDS_DDL
    return spark.createDataFrame(rows, f"auth_tag string, fingerprint string, ord long, ind1 string, "
                                       f"ind2 string, subfields {SUBFIELDS_DDL}")


def test_dewey_caption_split(spark):
    from scriptorium.operators.authorities import expand_dewey_captions
    df = _fields(spark, [("153", "f", 1, " ", " ", [("a", "700"), ("9", "Arts. Painting. Portraits")]),
                         ("150", "g", 2, " ", " ", [("9", "Keep. Me")])])
    got = {r.auth_tag: [(s.code, s.value) for s in r.subfields] for r in expand_dewey_captions(df).collect()}
    assert got["153"] == [("a", "700"), ("j", "Portraits"), ("h", "Painting"), ("h", "Arts")]
    assert got["150"] == [("9", "Keep. Me")]


def test_fingerprint_ignores_order_and_spacing(spark):
    from scriptorium.operators.authorities import fingerprint
    from scriptorium.schemas import SUBFIELDS_DDL
    df = spark.createDataFrame([([("a", "Rossi"), ("d", "1900")],), ([("d", "1900 "), ("a", "Rossi")],)],
                               f"s {SUBFIELDS_DDL}")
    assert len({r.f for r in df.select(fingerprint(df.s).alias("f")).collect()}) == 1


def test_heading_variants(spark):
    from scriptorium.operators.authorities import dedupe_by_fingerprint, fingerprint, heading_variants
    from scriptorium.schemas import SUBFIELDS_DDL
    # Made-up headings: two spellings of one name, and one unrelated name.
    rows = [(1, "100", [("a", "Rossi, Mario"), ("d", "1900-1980")]),
            (2, "100", [("a", "ROSSI MARIO"), ("d", "1900 1980")]),
            (3, "100", [("a", "Bianchi, Anna")])]
    df = spark.createDataFrame(rows, f"ord long, auth_tag string, subfields {SUBFIELDS_DDL}")
    cands = df.withColumn("fingerprint", fingerprint(df.subfields))
    got = heading_variants(dedupe_by_fingerprint(cands)).collect()
    assert [(r.auth_tag, r.name, r.headings) for r in got] == [("100", "rossi mario 1900 1980", 2)]
