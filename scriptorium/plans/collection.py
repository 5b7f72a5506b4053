"""Jobs that publish, link and reconcile the catalogue with other collections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.columns import xml_escape
from scriptorium.operators import collection as C
from scriptorium.operators import records as R
from scriptorium.operators import works as K
from scriptorium.plans.catalog import catalog_marcxml_export
from scriptorium.session import materialize
from scriptorium.sources.sinks import MARCXML_NS, marcxml_record, write_report
from scriptorium.sources.tables import load_table


def catalog_citation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki citation text for every catalogue record."""
    resolved = R.resolve_field_rows(R.check_export_columns(load_table(spark, tables_dir, "field_rows")))
    return C.cite_records(R.assemble_with_class(resolved).filter("has_001"))


def write_citations(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the citations as text, in order of control number."""
    catalog_citation_export(spark, tables_dir).orderBy("control_number").select("wikitext").write.text(out_dir)


def catalog_name_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with authority identifiers on unambiguous personal names."""
    records = materialize(catalog_marcxml_export(spark, tables_dir))
    return C.add_authority_ids(records, C.name_candidates(records, load_table(spark, tables_dir, "name_index")))


def ambiguous_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal names that may stand for several authorities, with their identifiers, for review."""
    records = catalog_marcxml_export(spark, tables_dir)
    return C.name_candidates(records, load_table(spark, tables_dir, "name_index")).filter("size(authority_ids) > 1")


def write_ambiguous_names(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the names to review, tab-separated, identifiers parted by spaces."""
    names = ambiguous_names(spark, tables_dir).withColumn("authority_ids", F.array_join("authority_ids", " "))
    write_report(names, out_dir, "tsv", order_by=["name"])


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = R.check_export_columns(load_table(spark, tables_dir, "field_rows"))
    before, after = (R.assemble_records(R.assemble_with_class(R.resolve_field_rows(state)))
                     for state in (C.before_corrections(rows), rows))
    return C.compare_records(before, after)


def catalog_changes_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that corrections and exclusions add, change or withdraw."""
    return _changes(spark, tables_dir).select("control_number", "status", "tags")


def write_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date) -> None:
    """Write one OAI-PMH record per line for harvesters; withdrawn records as deleted headers."""
    header = F.concat(F.lit("<identifier>"), xml_escape(F.col("control_number")),
                      F.lit(f"</identifier><datestamp>{as_of.isoformat()}</datestamp></header>"))
    record = F.replace(marcxml_record(F.col("leader"), F.col("fields")), F.lit("<record>"),
                       F.lit(f'<record xmlns="{MARCXML_NS}">'))
    line = F.when(F.col("status") == "withdrawn", F.concat(
        F.lit('<record><header status="deleted">'), header, F.lit("</record>"))).otherwise(F.concat(
            F.lit("<record><header>"), header, F.lit("<metadata>"), record, F.lit("</metadata></record>")))
    _changes(spark, tables_dir).orderBy("control_number").select(line.alias("line")).write.text(out_dir)


def digital_collection_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that are uncatalogued, undescribed or not stored show a 0 or false in one column."""
    resolved = R.resolve_field_rows(load_table(spark, tables_dir, "field_rows"))
    return C.reconcile_objects(resolved, load_table(spark, tables_dir, "stored_files"),
                               load_table(spark, tables_dir, "page_snapshots"))


def author_works_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's digitised works by year, with viewer links."""
    return K.author_works(R.resolve_field_rows(load_table(spark, tables_dir, "field_rows")))


def serial_issue_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of issues missing from each periodical's contents notes."""
    return K.issue_gaps(R.resolve_field_rows(load_table(spark, tables_dir, "field_rows")))
