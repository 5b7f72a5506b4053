"""Reports on the digital collection drawn from catalogue rows.

Both read rows, not assembled records: a serial with millions of fields adds
partial aggregates and no long list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import first_subfield
from scriptorium.operators.records import parse_subfields
from scriptorium.operators.skew import chunked_lag
from scriptorium.sources.stored import strip_whitespace

# Issue numbers are looked through in stretches of this many.
STRETCH = 100_000
MOST_DIGITS = 18


def _accepted(resolved: DataFrame) -> DataFrame:
    """Control numbers of the records that assembly accepts."""
    return resolved.filter("tag = '001' and control_number is not null").select("control_number").distinct()


def author_works(resolved: DataFrame) -> DataFrame:
    """author, dates and works (year, title, url) of everyone with a digitised record.

    A record is digitised if a link of it names a stored object.
    """
    rows = (resolved.filter(F.col("tag").isin("100", "245", "260", "700", "856"))
            .select("control_number", "row_ord", "tag", parse_subfields(F.col("content")).alias("s")))

    def first(tag: str, value: Column) -> Column:
        value = F.when(F.col("tag") == tag, value)
        return F.min_by(value, F.when(value.isNotNull(), F.col("row_ord")))

    links = F.filter("s", lambda s: (s["code"] == "u") & s["value"].rlike("[?&]pid="))
    digitised = (rows.groupBy("control_number").agg(
        first("856", F.get(links, 0)["value"]).alias("url"), first("245", first_subfield(F.col("s"), "a")).alias("title"),
        first("260", first_subfield(F.col("s"), "c")).alias("imprint"))
        .filter("url is not null").join(_accepted(resolved), "control_number", "left_semi"))
    relator = first_subfield(F.col("s"), "4")
    author = strip_whitespace(first_subfield(F.col("s"), "a"))
    dates = F.coalesce(strip_whitespace(first_subfield(F.col("s"), "d")), F.lit(""))
    authors = (rows.filter((F.col("tag") == "100") | ((F.col("tag") == "700") & F.coalesce(relator == "aut", F.lit(True))))
               .select("control_number", author.alias("author"), dates.alias("dates")).filter("author <> ''").distinct())
    year = F.nullif(F.regexp_extract("imprint", "(?<![0-9])[0-9]{4}(?![0-9])", 0), F.lit("")).cast("int")
    works = authors.join(digitised, "control_number").withColumn("year", year)
    # Missing years and titles come last.
    order = [F.col("year").isNull(), "year", F.col("title").isNull(), "title", "control_number", "url"]
    entry = F.struct(*[F.col(c).alias(f"k{i}") if isinstance(c, str) else c.alias(f"k{i}") for i, c in enumerate(order)])
    return works.groupBy("author", "dates").agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        "author", "dates", F.transform("entries", lambda e: F.struct(
            e["k1"].alias("year"), e["k3"].alias("title"), e["k5"].alias("url"))).alias("works"))


def issue_gaps(resolved: DataFrame) -> DataFrame:
    """control_number, first_missing, last_missing and missing of each run of issues that a periodical lacks.

    Issues are the first numbers in the contents notes.
    """
    digits = F.regexp_extract(first_subfield(parse_subfields(F.col("content")), "g"), "[0-9]+", 0)
    issues = (resolved.filter("tag = '505' and control_number is not null").select("control_number", digits.alias("digits"))
              .filter(F.length("digits").between(1, MOST_DIGITS))
              .select("control_number", F.col("digits").cast("long").alias("issue")).distinct()
              .join(_accepted(resolved), "control_number", "left_semi"))
    # A long-lived serial has very many issues: they are compared stretch by stretch.
    ordered = chunked_lag(issues, ["control_number"], ["issue"], "issue", F.floor(F.col("issue") / STRETCH), "before", "is_first")
    return ordered.filter("issue > before + 1").select(
        "control_number", (F.col("before") + 1).alias("first_missing"), (F.col("issue") - 1).alias("last_missing"),
        (F.col("issue") - F.col("before") - 1).alias("missing"))
