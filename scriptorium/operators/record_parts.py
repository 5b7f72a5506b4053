"""Catalogue records in parts, so that a serial with millions of fields is never one row.

A part holds a stretch of a record's fields in export order.  Most records
have one part; the parts of a long one are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators import records as R
from scriptorium.operators.ordering import with_place

# Most rows of the export that one part is made of.
PART_ROWS = 10_000


def record_parts(resolved: DataFrame, agency: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Accepted, normalised records: control_number, class, part, starts, ends, leader and fields.

    The fields of a record's parts, put together in order of ``part``, are
    those of the assembled and normalised record.  ``starts`` and ``ends`` mark
    its first and last part; the fields that normalisation adds stand in the last.
    """
    tag = F.col("tag")
    level = F.coalesce(F.col("level"), F.lit(""))
    is_host = level.contains("Host")
    rows = resolved.filter("control_number is not null").withColumn("f", R.row_field())
    ordered = with_place(rows.select("control_number", "row_ord", "tag", "level", "content", "f"), ["control_number", "row_ord"])
    facts = ordered.groupBy("control_number").agg(
        F.max_by("content", F.when(tag == "LDR", F.col("row_ord"))).alias("leader"),
        F.max(F.when(tag == "001", F.col("row_ord"))).alias("last_001"),
        F.bool_or(F.coalesce((tag == "506") & R.open_access(F.col("f")), F.lit(False))).alias("open"),
        R.record_class(F.bool_or(~is_host & level.contains("Component")), F.bool_or(is_host)).alias("class"),
        F.min("place").alias("first_place"), F.max("place").alias("last_place")).filter("last_001 is not null")
    number = lambda place: F.floor(F.col(place) / part_rows)
    kept = F.col("f").isNotNull() & (tag != "540") & ~(F.col("open") & (tag == "506")) & (
        (tag != "001") | (F.col("row_ord") == F.col("last_001")))
    entry = F.when(kept, F.struct("row_ord", R.with_agency(F.col("f"), agency).alias("f")))
    none = F.array().cast(R.FIELDS_DDL)
    added = F.concat(F.when(R.is_music(F.col("leader")), none).otherwise(F.array(R.licence_field())),
                     F.when(F.col("open"), F.array(R.access_field())).otherwise(none))
    own = ["control_number", "class", "leader", "open", "first_place", "last_place"]
    parts = (ordered.join(facts, "control_number").withColumn("part", number("place"))
             .groupBy(*own, "part").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
             .withColumn("ends", F.col("part") == number("last_place")))
    fields = F.transform("entries", lambda e: e["f"])
    return parts.select("control_number", "class", "part", (F.col("part") == number("first_place")).alias("starts"), "ends", "leader",
                        F.when(F.col("ends"), F.concat(fields, added)).otherwise(fields).alias("fields"))
