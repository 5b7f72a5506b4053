"""Dump files of any size, read from shared storage by byte ranges.

Spark's text source cuts a file into ranges and gives each separated piece to
the range in which it begins, with any separator.  So one file is read by many
tasks, from any storage Spark knows, and a record that spans ranges is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions import parsers
from scriptorium.sources.stored import RECORD_END, check_marc_records, marc_binary_quarantine, marcxml_parts, parse_marc_binary


def pieces(spark: SparkSession, path: str, separator: str, kept: Column | None = None) -> DataFrame:
    """file, record_ord (from 1, in file order) and value of the separated pieces of files.

    ``kept`` chooses among the pieces before they are numbered.  A value has
    the file's bytes, valid text or not.
    """
    lines = spark.read.option("lineSep", separator).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_range"), "value")
    if kept is not None:
        lines = lines.filter(kept)
    # Numbers grow within a range; each range's first place follows from the counts of those before it.
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy("file").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (lines.groupBy("file", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .select("file", "_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(ranges, ["file", "_range"]).select("file", place.alias("record_ord"), "value")


def read_marc_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined invalid records) of the ISO 2709 files at ``path``."""
    raw = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    checked = check_marc_records(pieces(spark, path, RECORD_END).select("file", "record_ord", raw.alias("raw")))
    return parse_marc_binary(checked), marc_binary_quarantine(checked)


def read_marcxml_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, records set aside with the parser's error) of the MARCXML files at ``path``.

    Each record element is parsed on its own, with its namespace prefix
    dropped, so a file need not be well-formed as a whole.  A record whose
    text holds 'record>' literally is set aside.
    """
    # Pieces end where a tag 'record' does; those of end tags hold a record's content.
    ends_record = F.col("value").rlike(r"</(?:[\w.-]+:)?\z")
    found = pieces(spark, path, "record>", ends_record).select("file", "record_ord", F.col("value").cast("binary").alias("content"))
    return marcxml_parts(found.mapInArrow(parsers.marcxml_contents, parsers.MARCXML_ROW_SCHEMA))
