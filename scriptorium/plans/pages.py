"""Jobs over stored HTML pages: metadata, links, holdings, manuscripts, search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import pages as H
from scriptorium.sources import stored as S
from scriptorium.sources.sinks import write_report
from scriptorium.sources.tables import load_table

# Page kinds by id prefix.
RECORD_PAGES = "PD"
INCUNABULA_PAGES = "ix"
MANUSCRIPT_PAGES = "ms"
SEARCH_PAGES = "sr"
# Where a digital object can be viewed, by PID.
VIEWER_URL = "https://digital.example.org/view?pid="


def _dom(spark, tables_dir, prefix: str | None = None) -> DataFrame:
    pages = load_table(spark, tables_dir, "page_snapshots")
    if prefix:
        pages = pages.filter(F.col("id").startswith(prefix))
    return H.page_dom(pages)


def metadata_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows of the catalogue record pages, in page order."""
    return H.metadata_rows(_dom(spark, tables_dir, RECORD_PAGES))


def descriptive_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One descriptive metadata row per catalogue record page."""
    return H.descriptive_metadata(metadata_rows(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str, rule: str = "") -> DataFrame:
    """Ordered links of every stored page whose href contains ``rule``."""
    return H.extract_links(_dom(spark, tables_dir), rule)


def holdings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding locations of each incunabula record."""
    return H.holdings(_dom(spark, tables_dir, INCUNABULA_PAGES))


def manuscript_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location and shelfmark of manuscripts 1-8636, flagging missing labels."""
    return H.manuscripts(_dom(spark, tables_dir, MANUSCRIPT_PAGES))


def catalog_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled, deduplicated hits of the stored catalogue search pages."""
    return H.search_hits(_dom(spark, tables_dir, SEARCH_PAGES))


def work_list_report(spark: SparkSession, tables_dir: str, viewer_url: str = VIEWER_URL) -> DataFrame:
    """Ten-column work list of the requested PIDs that have a record page.

    author, title, citation, subjects, subject_tree (both '; '-joined), pid,
    system_no, archive ('TRUE' or ''), record_url (the stored page's
    address) and viewer_url.
    """
    files = load_table(spark, tables_dir, "stored_files")
    pids = S.read_id_list(files, "ids/pids_")
    meta = descriptive_metadata(spark, tables_dir)
    urls = load_table(spark, tables_dir, "page_snapshots").select(F.col("id").alias("pid"), "url")
    j = (pids.join(meta, pids["id"] == meta["pid"]).join(urls, "pid"))
    return j.select(
        "file", "line", "author", "title", F.col("full_title").alias("citation"),
        F.array_join("subjects", "; ").alias("subjects"),
        F.array_join("subject_tree", "; ").alias("subject_tree"),
        "pid", "system_no",
        F.when(F.col("in_archive"), F.lit("TRUE")).otherwise(F.lit("")).alias("archive"),
        F.col("url").alias("record_url"),
        F.concat(F.lit(viewer_url), F.col("pid")).alias("viewer_url"))


def write_work_list(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    rows = work_list_report(spark, tables_dir).orderBy("file", "line").drop("file", "line")
    write_report(rows, out_dir, "tsv_quoted")


def write_holdings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_report(holdings_export(spark, tables_dir), out_dir, "tsv", order_by=["id", "pos"])


def write_manuscript_list(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_report(manuscript_list_export(spark, tables_dir), out_dir, "tsv", order_by=["n"])
