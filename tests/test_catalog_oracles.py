"""Catalogue jobs against DuckDB reference SQL on the stored tables."""

import pytest

from scriptorium.plans import catalog
from tests.oracle import assert_same_rows

CASES = [
    (catalog.resolve_field_rows, catalog.RESOLVED_FIELD_ROWS_SQL),
    (catalog.classify_records, catalog.RECORD_CLASSES_SQL),
    (catalog.audit_records, catalog.AUDIT_ISSUES_SQL),
    (catalog.catalog_quality_summary, catalog.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tdir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tdir), sql, tdir)
