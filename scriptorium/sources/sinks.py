"""Writers: MARCXML collections, OAI-PMH batches and delimited reports.

Every writer is distributed: documents are written as ordered text
datasets whose part files, read in name order, form the document.  Headers
and footers are rows that sort before and after the records, so no single
task ever holds a whole collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import xml_escape

MARCXML_NS = "http://www.loc.gov/MARC21/slim"
COLLECTION_HEADER = f'<?xml version="1.0" encoding="UTF-8"?>\n<collection xmlns="{MARCXML_NS}">'
COLLECTION_FOOTER = "</collection>"


def _attr(name: str, value: Column) -> Column:
    return F.concat(F.lit(f' {name}="'), xml_escape(F.coalesce(value, F.lit(""))), F.lit('"'))


def marcxml_record(leader: Column, fields: Column, starts: Column | None = None, ends: Column | None = None) -> Column:
    """One ``<record>`` element on a single line, or the part of one that ``starts`` and ``ends`` say."""
    def field_xml(f):
        subs = F.array_join(F.transform(
            F.coalesce(f["subfields"], F.array().cast("array<struct<code:string,value:string>>")),
            lambda s: F.concat(F.lit("<subfield"), _attr("code", s["code"]), F.lit(">"),
                               xml_escape(F.coalesce(s["value"], F.lit(""))), F.lit("</subfield>"))), "")
        control = F.concat(F.lit("<controlfield"), _attr("tag", f["tag"]), F.lit(">"),
                           xml_escape(F.coalesce(f["data"], F.lit(""))), F.lit("</controlfield>"))
        data = F.concat(F.lit("<datafield"), _attr("tag", f["tag"]), _attr("ind1", f["ind1"]),
                        _attr("ind2", f["ind2"]), F.lit(">"), subs, F.lit("</datafield>"))
        return F.when(f["subfields"].isNull(), control).otherwise(data)
    lead = F.when(leader.isNotNull(),
                  F.concat(F.lit("<leader>"), xml_escape(leader), F.lit("</leader>"))).otherwise(F.lit(""))
    start, end = F.concat(F.lit("<record>"), lead), F.lit("</record>")
    if starts is not None:
        start = F.when(starts, start).otherwise("")
    if ends is not None:
        end = F.when(ends, end).otherwise("")
    return F.concat(start, F.array_join(F.transform(fields, field_xml), ""), end)


def document_lines(body: DataFrame, group_cols: list[str], order_col: str,
                   header: Column, footer: Column, groups: DataFrame | None = None) -> DataFrame:
    """Add a header row before and a footer row after each group's lines.

    ``body`` has ``group_cols``, ``order_col`` and ``line``.  ``groups`` lists the
    groups to write, if those without lines count too.  Returns the
    same columns plus ``part`` (0 header, 1 body, 2 footer) for sorting.
    """
    groups = body.select(*group_cols).distinct() if groups is None else groups
    null_ord = F.lit(None).cast(body.schema[order_col].dataType)
    heads = groups.select(*group_cols, null_ord.alias(order_col), F.lit(0).alias("part"),
                          header.alias("line"))
    foots = groups.select(*group_cols, null_ord.alias(order_col), F.lit(2).alias("part"),
                          footer.alias("line"))
    lines = body.select(*group_cols, order_col, F.lit(1).alias("part"), "line")
    return heads.unionByName(lines).unionByName(foots)


def write_documents(lines: DataFrame, path: str, group_cols: list[str], order_col: str,
                    one_file: bool = False) -> None:
    """Write one text document per group (``group_cols`` become folders).

    A document may span several files, in name order, unless ``one_file`` is
    set, which is for groups of bounded size.
    """
    parted = (lines.repartition(*group_cols) if one_file
              else lines.repartitionByRange(*group_cols, "part", order_col))
    (parted.sortWithinPartitions(*group_cols, "part", order_col)
     .select(*group_cols, "line")
     .write.mode("overwrite").partitionBy(*group_cols).text(path))


def write_marcxml(records: DataFrame, path: str, by: str, order_col: str, values: list[str] | None = None) -> None:
    """MARCXML collections, one per value of ``by``, one record per line.

    With ``values``, each of them gets a collection, even one without records.
    """
    groups = records.sparkSession.createDataFrame([(v,) for v in values], f"{by} string") if values else None
    body = records.select(by, order_col, marcxml_record(F.col("leader"), F.col("fields")).alias("line"))
    write_documents(document_lines(body, [by], order_col, F.lit(COLLECTION_HEADER),
                                   F.lit(COLLECTION_FOOTER), groups), path, [by], order_col)


def write_marcxml_parts(parts: DataFrame, path: str, by: str) -> None:
    """MARCXML collections, one per value of ``by``, of records in parts (see ``record_parts``).

    A part is a line, so no row or task holds a long record as a whole.
    """
    line = marcxml_record(F.col("leader"), F.col("fields"), F.col("starts"), F.col("ends"))
    body = parts.select(by, F.struct("control_number", F.col("part").alias("number")).alias("place"), line.alias("line"))
    write_documents(document_lines(body, [by], "place", F.lit(COLLECTION_HEADER), F.lit(COLLECTION_FOOTER)), path, [by], "place")


REPORT_DIALECTS = {
    # tab-separated, quotes only where needed
    "tsv": {"sep": "\t", "quote": '"', "escape": '"', "quoteAll": False},
    # comma-separated
    "csv": {"sep": ",", "quote": '"', "escape": '"', "quoteAll": False},
    # tab-separated with every value quoted
    "tsv_quoted": {"sep": "\t", "quote": '"', "escape": '"', "quoteAll": True},
}


def write_report(df: DataFrame, path: str, dialect: str = "tsv", header: list[str] | None = None,
                 order_by: list[str] | None = None) -> None:
    """Headered delimited report or JSON Lines; empty means missing."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if header:
        out = out.toDF(*header)
    if dialect == "json":
        out.write.mode("overwrite").json(path)
        return
    opts = dict(REPORT_DIALECTS[dialect])
    (out.write.mode("overwrite")
     .option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .options(**{k: str(v).lower() if isinstance(v, bool) else v for k, v in opts.items()})
     .csv(path))
