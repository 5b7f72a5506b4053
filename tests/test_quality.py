"""Catalogue quality reports against reference SQL."""

import pytest

from scriptorium.plans import quality as Q
from tests.oracle import assert_same_rows

CASES = [
    (Q.catalog_tag_usage, Q.CATALOG_TAG_USAGE_SQL),
    (Q.exclusion_flag_review, Q.EXCLUSION_FLAG_REVIEW_SQL),
    (Q.geocode_coverage, Q.GEOCODE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tdir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tdir), sql, tdir)
