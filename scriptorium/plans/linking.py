"""Author-linking and authority-cluster jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import linking as L
from scriptorium.operators.graph import connected_components
from scriptorium.sources import stored as S
from scriptorium.sources.sinks import write_report
from scriptorium.sources.tables import load_table

CERL_COLUMNS = ["ID", "CERLid", "CERLnames", "VIAF"]
DBI_COLUMNS = ["ID", "DBIid", "DBInames"]


def _author_table(spark, tables_dir, columns: list[str]) -> DataFrame:
    """Author lines of the authors/ tables whose header names ``columns[1]``."""
    files = load_table(spark, tables_dir, "stored_files")
    table = S.read_catalog_table(files, "authors/", columns, columns, select_by=columns[1])
    return table.select("file", "line", F.col("ID").alias("author"))


def cerl_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _author_table(spark, tables_dir, CERL_COLUMNS)


def dbi_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _author_table(spark, tables_dir, DBI_COLUMNS)


def link_names_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authority hits of each author line by the first matching name key."""
    return L.link_names_cascade(cerl_authors(spark, tables_dir), load_table(spark, tables_dir, "name_index"))


def collect_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authority ids, variant names and cluster links filled for each author line."""
    authors = cerl_authors(spark, tables_dir)
    links = L.link_names_cascade(authors, load_table(spark, tables_dir, "name_index"))
    return L.collect_name_variants(authors, links, load_table(spark, tables_dir, "authorities"))


def author_authority_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CERL author tables with their three lookup columns filled."""
    return collect_name_variants(spark, tables_dir)


def write_author_authority_fill(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the filled table, tab-separated, with the input header."""
    write_report(author_authority_fill(spark, tables_dir).orderBy("file", "line").drop("file", "line"),
                 out_dir, "tsv", header=CERL_COLUMNS)


def link_first_biography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first biographical-dictionary hit of each author line."""
    return L.link_first_biography(dbi_authors(spark, tables_dir), load_table(spark, tables_dir, "name_index"))


def author_biography_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DBI author tables filled with dictionary links; unmatched authors dropped."""
    return link_first_biography(spark, tables_dir)


def write_author_biography_fill(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_report(author_biography_fill(spark, tables_dir).orderBy("file", "line").drop("file", "line"),
                 out_dir, "tsv", header=DBI_COLUMNS)


def name_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of authorities sharing a variant name or cluster link."""
    authorities = load_table(spark, tables_dir, "authorities")
    comps = connected_components(authorities.select("authority_id"), L.variant_memberships(authorities),
                                 "authority_id", "token")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        "authority_id", F.col("component").alias("cluster_id"), F.col("size").cast("long"))
