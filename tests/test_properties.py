"""Properties: idempotent normalisation and results independent of partitioning."""

from pyspark.sql import functions as F

from scriptorium.operators import records as R
from scriptorium.plans import catalog
from scriptorium.plans.authorities import authority_records
from scriptorium.sources.tables import load_table
from tests.oracle import spark_rows


def _records(spark, tdir):
    resolved = R.resolve_field_rows(load_table(spark, tdir, "field_rows"))
    return R.assemble_records(R.assemble_with_class(resolved))


def test_normalisation_is_idempotent(spark, sf001):
    recs = _records(spark, sf001)
    for fn in (R.normalize_licence, R.normalize_access, lambda d: R.normalize_reproduction(d, "XX")):
        a = fn(recs)
        assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(fn(a)), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    rows = load_table(spark, sf001, "field_rows")
    few = rows.repartition(2)
    many = rows.repartition(23, F.col("row_ord") % 7)
    for job in (lambda r: catalog.catalog_records(r)[0], lambda r: catalog.catalog_records(r)[1],
                authority_records):
        assert sorted(spark_rows(job(few)), key=repr) == sorted(spark_rows(job(many)), key=repr)
