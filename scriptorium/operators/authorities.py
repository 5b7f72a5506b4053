"""Authority files derived from catalogue field rows.

Heading-bearing fields are routed to seven authority files, deduplicated
by a content fingerprint and then by their leading subfields, cleaned,
and finally wrapped into MARC authority records.  Every step is a
projection or a partial (map-side) aggregation keyed by
``(auth_tag, fingerprint)`` or ``(auth_tag, heading name)``, so a popular
heading costs one small partial row per input partition, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import dollar_text, drop_codes, marc_field, name_key, subfield_array
from scriptorium.schemas import FIELDS_DDL, SUBFIELDS_DDL

# Bibliographic tag -> authority file it feeds.
AUTHORITY_ROUTES = {
    "100": "100", "700": "100",
    "110": "110", "710": "110", "852": "110",
    "111": "111",
    "130": "130", "240": "130", "730": "130", "830": "130",
    "650": "150", "654": "150",
    "751": "151",
    "082": "153",
}
AUTHORITY_TAGS = ["100", "110", "111", "130", "150", "151", "153"]

# Subfields that do not belong in a heading, per authority file.
HEADING_DROPPED_CODES = {
    "110": ["4", "e", "n", "j"],
    "130": ["v", "n"],
    "150": ["2"],
    "151": ["2"],
    "153": ["2", "q"],
}


def route_tag(tag: Column) -> Column:
    """Authority file of a bibliographic tag (NULL when it feeds none)."""
    expr = None
    for src, dst in AUTHORITY_ROUTES.items():
        expr = (F.when(tag == src, F.lit(dst)) if expr is None
                else expr.when(tag == src, F.lit(dst)))
    return expr


def fingerprint(subfields: Column) -> Column:
    """MD5 of all trimmed codes and values, sorted together and concatenated.

    Pairing of codes with values is deliberately not part of the key.
    """
    codes = F.transform(subfields, lambda s: F.trim(s["code"]))
    values = F.transform(subfields, lambda s: F.trim(s["value"]))
    return F.md5(F.array_join(F.array_sort(F.concat(codes, values)), ""))


def authority_candidates(structured: DataFrame) -> DataFrame:
    """One candidate per routed data field, rejected records included.

    Columns: ord, source_tag, auth_tag, fingerprint, subfields, control_number.
    """
    auth = route_tag(F.col("tag"))
    subs = F.coalesce(F.col("subfields"), F.lit(None).cast(SUBFIELDS_DDL))
    return (structured
            .filter((F.col("kind") == "data") & auth.isNotNull())
            .select(
                F.col("row_ord").alias("ord"),
                F.col("tag").alias("source_tag"),
                auth.alias("auth_tag"),
                fingerprint(subs).alias("fingerprint"),
                F.when(auth == "130", drop_codes(subs, ["v", "n"])).otherwise(subs).alias("subfields"),
                "control_number",
            ))


def dedupe_by_fingerprint(candidates: DataFrame) -> DataFrame:
    """Per (auth_tag, fingerprint): subfields of the last candidate, first ord."""
    return (candidates.groupBy("auth_tag", "fingerprint")
            .agg(F.min("ord").alias("ord"),
                 F.max_by("subfields", "ord").alias("subfields")))


def heading_name(subfields: Column) -> Column:
    """Code and value of the first two subfields, concatenated untrimmed."""
    first_two = F.slice(subfields, 1, 2)
    return F.coalesce(
        F.array_join(F.transform(first_two, lambda s: F.concat(s["code"], s["value"])), ""),
        F.lit(""))


def dedupe_by_heading(deduped: DataFrame) -> DataFrame:
    """Drop $4, then keep the earliest row per (auth_tag, first-two-subfield name)."""
    no4 = deduped.select("auth_tag", "fingerprint", "ord",
                         drop_codes(F.col("subfields"), ["4"]).alias("subfields"))
    keep = F.struct("fingerprint", "ord", "subfields")
    return (no4.withColumn("name", heading_name(F.col("subfields")))
            .groupBy("auth_tag", "name")
            .agg(F.min_by(keep, "ord").alias("k"))
            .select("auth_tag", "k.fingerprint", "k.ord", "k.subfields"))


def clean_headings(headings: DataFrame) -> DataFrame:
    """Remove subfields foreign to each heading file; set heading indicators."""
    subs = F.col("subfields")
    cleaned = subs
    for tag, codes in HEADING_DROPPED_CODES.items():
        cleaned = F.when(F.col("auth_tag") == tag, drop_codes(subs, codes)).otherwise(cleaned)
    return headings.select(
        "auth_tag", "fingerprint", "ord",
        F.lit(" ").alias("ind1"),
        F.when(F.col("auth_tag") == "130", F.lit("0")).otherwise(F.lit(" ")).alias("ind2"),
        cleaned.alias("subfields"))


def expand_dewey_captions(headings: DataFrame) -> DataFrame:
    """Split the first $9 caption of Dewey headings into $j and nearest-first $h."""
    subs = F.col("subfields")
    caption = F.get(F.filter(subs, lambda s: s["code"] == "9"), 0)["value"]
    parts = F.split(caption, r"\. ", -1)
    n = F.size(parts)
    expanded = F.concat(
        drop_codes(subs, ["9"]),
        F.transform(F.reverse(parts), lambda p, i: F.struct(
            F.when(i == 0, F.lit("j")).otherwise(F.lit("h")).alias("code"), p.alias("value"))))
    hit = (F.col("auth_tag") == "153") & caption.isNotNull() & (n > 0)
    return headings.withColumn("subfields", F.when(hit, expanded).otherwise(subs))


def build_authority_records(headings: DataFrame, as_of: Column, agency: str) -> DataFrame:
    """MARC authority records: fixed control fields, the heading, a content-hash 001.

    ``as_of`` is a timestamp column (the record creation clock).
    """
    tag = F.col("auth_tag")
    is_dewey = tag == "153"
    record_id = F.md5(F.concat(tag, F.coalesce(dollar_text(F.col("subfields")), F.lit(""))))
    fixed_tail = (F.when(is_dewey, F.lit("aaaaaaba"))
                  .when(tag == "150", F.lit(" ||a|||||a||          ||a|||||| d"))
                  .otherwise(F.lit(" ||a||||a|||          ||a|||||| d")))
    control_005 = F.concat(F.date_format(as_of, "yyyyMMddHHmmss"), F.lit(".0"))
    control_008 = F.concat(F.date_format(as_of, "yyMMdd"), fixed_tail)
    dewey_084 = marc_field("084", "0", " ", None, subfield_array(
        ("a", "ddc"), ("c", "WebDewey"), ("q", agency), ("e", "ita")))
    cataloguing_040 = marc_field("040", " ", " ", None, subfield_array(
        ("a", agency), ("b", "ita"), ("c", agency), ("e", "reicat")))
    heading = marc_field(tag, F.col("ind1"), F.col("ind2"), None, F.col("subfields"))
    head = F.array(marc_field("003", data=F.lit(agency)),
                   marc_field("005", data=control_005),
                   marc_field("008", data=control_008))
    fields = F.concat(
        head,
        F.when(is_dewey, F.array(dewey_084)).otherwise(F.array().cast(FIELDS_DDL)),
        F.array(cataloguing_040, heading),
        F.array(marc_field("001", data=record_id)))
    return headings.select(
        "auth_tag", record_id.alias("record_id"), "ord",
        F.when(is_dewey, F.lit("00000nw  a2200000n  4500"))
         .otherwise(F.lit("00000nz  a2200000n  4500")).alias("leader"),
        fields.alias("fields"))


def heading_variants(deduped: DataFrame) -> DataFrame:
    """auth_tag, name, headings, fingerprints: distinct headings of one file whose
    values read the same once normalised (lower case, non-word characters as
    spaces).  A partial aggregation per (file, name)."""
    text = F.array_join(F.transform("subfields", lambda s: s["value"]), " ")
    keyed = deduped.select("auth_tag", "fingerprint", name_key(text).alias("name"))
    return (keyed.filter(F.col("name") != "")
            .groupBy("auth_tag", "name")
            .agg(F.count(F.lit(1)).alias("headings"),
                 F.array_sort(F.collect_list("fingerprint")).alias("fingerprints"))
            .filter(F.col("headings") > 1))


def authority_pipeline(structured: DataFrame) -> DataFrame:
    """Candidates -> fingerprint dedupe -> heading dedupe -> clean -> Dewey captions."""
    return expand_dewey_captions(clean_headings(dedupe_by_heading(
        dedupe_by_fingerprint(authority_candidates(structured)))))
