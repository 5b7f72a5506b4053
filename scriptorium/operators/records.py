"""Bibliographic records from a field-per-row catalogue export.

The export has one row per MARC field.  ``resolve_field_rows`` picks the
corrected or original cell values, ``structure_fields`` parses content into
subfields, and ``assemble_with_class`` groups rows into records and their
class in a single shuffle keyed by control number.  Reports that need only
flags (audit, quality summary) use ``record_flags``, which aggregates
booleans and never builds field arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import (blank_to_null, first_nonblank,
                                           marc_field, subfield_array,
                                           subfield_text)
from scriptorium.schemas import FIELDS_DDL

CONTROL_TAGS = ["001", "003", "005", "007", "008"]
# Tags whose stored backslashes stand for spaces (leader and control fields).
BACKSLASH_TAGS = ["LDR"] + CONTROL_TAGS

FIELD_ROW_COLUMNS = [
    "row_ord", "NumeroDiControllo", "Escludere", "LivelloBibliografico",
    "CodiceCampo", "CodiceCampoOriginale", "Sottocampi", "SottocampiOriginali",
    "Indicatore1", "Indicatore1Originale", "Indicatore2", "Indicatore2Originale",
]

UNIFORM_TITLE_TAGS = ["130", "240"]
SUBJECT_TAGS = ["654", "690", "854"]


def check_export_columns(rows: DataFrame) -> DataFrame:
    """Fail early when the catalogue export lacks an expected column."""
    missing = [c for c in FIELD_ROW_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"catalogue export lacks columns: {missing}")
    return rows


def _indicator(corrected: str, original: str) -> Column:
    v = F.translate(first_nonblank_raw(corrected, original), "\\", " ")
    return F.when(v.isNull() | (v == ""), F.lit(" ")).otherwise(v)


def first_nonblank_raw(corrected: str, original: str) -> Column:
    """Corrected value unless NULL or empty, else the original as stored."""
    c = F.col(corrected)
    return F.when(c.isNull() | (c == ""), F.col(original)).otherwise(c)


def resolve_field_rows(rows: DataFrame) -> DataFrame:
    """Drop excluded rows and pick effective tag, content and indicators.

    A row is excluded only when its flag is exactly '1'.  Backslashes mean
    spaces in the leader, control fields and indicators, not in data fields.
    """
    tag = first_nonblank("CodiceCampo", "CodiceCampoOriginale")
    content = first_nonblank_raw("Sottocampi", "SottocampiOriginali")
    return (rows
            .filter(~F.col("Escludere").eqNullSafe("1"))
            .select(
                "row_ord",
                blank_to_null("NumeroDiControllo").alias("control_number"),
                blank_to_null("LivelloBibliografico").alias("level"),
                tag.alias("tag"),
                F.when(tag.isin(*BACKSLASH_TAGS), F.translate(content, "\\", " "))
                 .otherwise(content).alias("content"),
                _indicator("Indicatore1", "Indicatore1Originale").alias("ind1"),
                _indicator("Indicatore2", "Indicatore2Originale").alias("ind2"),
            ))


def parse_subfields(content: Column) -> Column:
    """Split '$a...$b...' content into ordered (code, value) structs.

    Only '$' followed by [a-z0-9] starts a subfield; any other '$' is text.
    Text before the first marker is not a subfield and is left out.
    """
    parts = F.split(content, r"(?=\$[a-z0-9])")
    marked = F.filter(parts, lambda p: p.rlike(r"^\$[a-z0-9]"))
    return F.coalesce(
        F.transform(marked, lambda p: F.struct(
            F.substring(p, 2, 1).alias("code"),
            F.substr(p, F.lit(3)).alias("value"))),
        F.array().cast("array<struct<code:string,value:string>>"))


def field_kind(tag: Column) -> Column:
    return (F.when(tag == "LDR", "leader")
            .when(tag.isin(*CONTROL_TAGS), "control")
            .when(tag.isNotNull(), "data"))


def structure_fields(resolved: DataFrame) -> DataFrame:
    """Turn resolved rows into leader, control or data fields (rows with a tag)."""
    kind = field_kind(F.col("tag"))
    is_data = kind == "data"
    return (resolved
            .filter(F.col("tag").isNotNull())
            .select(
                "row_ord", "control_number", "tag", kind.alias("kind"),
                "ind1", "ind2",
                F.when(~is_data, F.col("content")).alias("data"),
                F.when(is_data, parse_subfields(F.col("content"))).alias("subfields"),
            ))


def _row_field(kind: Column) -> Column:
    """FIELD struct of one structured row (control fields without indicators)."""
    is_data = kind == "data"
    return marc_field(
        F.col("tag"),
        F.when(is_data, F.col("ind1")),
        F.when(is_data, F.col("ind2")),
        F.when(~is_data, F.col("content")),
        F.when(is_data, parse_subfields(F.col("content"))),
    )


def row_field() -> Column:
    """FIELD struct of a resolved row; null for leaders and rows without a tag."""
    kind = field_kind(F.col("tag"))
    return F.when(kind.isin("control", "data"), _row_field(kind))


def assemble_with_class(resolved: DataFrame) -> DataFrame:
    """One row per non-null control number with its record and class.

    Columns: control_number, record_id, leader, fields, has_001, class.
    ``has_001`` is false for control numbers rejected at assembly.  Fields are ordered by export line; only
    the last 001 row is kept, at its own position.  Rows are aggregated
    map-side before the shuffle, so a hot record only moves its partial
    lists.
    """
    kind = field_kind(F.col("tag"))
    level = F.coalesce(F.col("level"), F.lit(""))
    is_host = level.contains("Host")
    is_component = ~is_host & level.contains("Component")
    entry = F.struct(F.col("row_ord").alias("ord"), _row_field(kind).alias("f"))
    agg = (resolved
           .filter(F.col("control_number").isNotNull())
           .groupBy("control_number")
           .agg(
               F.max_by("content", F.when(F.col("tag") == "LDR", F.col("row_ord"))).alias("leader"),
               F.max_by("content", F.when(F.col("tag") == "001", F.col("row_ord"))).alias("record_id"),
               F.max(F.when(F.col("tag") == "001", F.col("row_ord"))).alias("last_001"),
               F.collect_list(F.when(kind.isin("control", "data"), entry)).alias("entries"),
               F.bool_or(is_component).alias("any_component"),
               F.bool_or(is_host).alias("any_host"),
           ))
    ordered = F.array_sort(F.col("entries"))
    kept = F.filter(ordered, lambda e: (e["f"]["tag"] != "001") | (e["ord"] == F.col("last_001")))
    return agg.select(
        "control_number", "record_id", "leader",
        F.transform(kept, lambda e: e["f"]).alias("fields"),
        F.col("last_001").isNotNull().alias("has_001"),
        record_class(F.col("any_component"), F.col("any_host")).alias("class"),
    )


def assemble_records(assembled: DataFrame) -> DataFrame:
    """Accepted records: control numbers with at least one 001 row."""
    return (assembled.filter("has_001")
            .select("control_number", "record_id", "leader", "fields"))


def classify_records(assembled: DataFrame) -> DataFrame:
    """Component beats host, which beats standalone, across a record's rows."""
    return assembled.filter("has_001").select("control_number", "class")


def record_class(any_component: Column, any_host: Column) -> Column:
    return (F.when(any_component, "component").when(any_host, "host").otherwise("standalone"))


def record_flags(resolved: DataFrame) -> DataFrame:
    """Per control number, the NULL one included as a group of its own:
    has_001, class, no_uniform_title, no_subject.  Only booleans are
    aggregated, so a huge record costs a few bytes per partition."""
    level = F.coalesce(F.col("level"), F.lit(""))
    is_host = level.contains("Host")
    agg = resolved.groupBy("control_number").agg(
        F.bool_or(F.col("tag") == "001").alias("has_001"),
        F.bool_or(~is_host & level.contains("Component")).alias("any_component"),
        F.bool_or(is_host).alias("any_host"),
        F.bool_or(F.col("tag").isin(*UNIFORM_TITLE_TAGS)).alias("has_uniform"),
        F.bool_or(F.col("tag").isin(*SUBJECT_TAGS)).alias("has_subject"))
    return agg.select(
        "control_number",
        F.coalesce(F.col("has_001"), F.lit(False)).alias("has_001"),
        record_class(F.col("any_component"), F.col("any_host")).alias("class"),
        F.coalesce(~F.col("has_uniform"), F.lit(True)).alias("no_uniform_title"),
        F.coalesce(~F.col("has_subject"), F.lit(True)).alias("no_subject"))


def is_rejected() -> Column:
    return F.col("control_number").isNull() | ~F.col("has_001")


def audit_records(flags: DataFrame) -> DataFrame:
    """Warnings for accepted non-component records, plus rejected numbers.

    Rows with a NULL control number give one (NULL, 'rejected') row.
    """
    ok = flags.filter(~is_rejected() & (F.col("class") != "component"))
    warnings = (ok.select("control_number", F.explode(F.array(
        F.when(F.col("no_uniform_title"), F.lit("no_uniform_title")),
        F.when(F.col("no_subject"), F.lit("no_subject")))).alias("issue"))
        .filter(F.col("issue").isNotNull()))
    rejected = flags.filter(is_rejected()).select("control_number", F.lit("rejected").alias("issue"))
    return warnings.unionByName(rejected)


def quality_summary(flags: DataFrame) -> DataFrame:
    """Records per class ('rejected' for rejected numbers) and warning counts."""
    cls = F.when(is_rejected(), F.lit("rejected")).otherwise(F.col("class"))
    warned = ~cls.isin("component", "rejected")
    return (flags.groupBy(cls.alias("class"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.when(warned & F.col("no_uniform_title"), 1).otherwise(0)).cast("long").alias("no_uniform_title"),
                 F.sum(F.when(warned & F.col("no_subject"), 1).otherwise(0)).cast("long").alias("no_subject")))


# --- normalisation of assembled records -------------------------------------

# Standard licence statement appended to every non-music record (540).
LICENCE_SUBFIELDS = [
    ("a", "Creative Commons Attribution ShareAlike 4.0"),
    ("f", "CC BY-SA 4.0"),
    ("2", "cc"),
    ("u", "https://creativecommons.org/licenses/by-sa/4.0"),
]

# Standard open-access restriction field (506, first indicator 0).
ACCESS_SUBFIELDS = [
    ("a", "No restrictions on access copy."),
    ("f", "Unrestricted online access"),
    ("2", "star"),
]


def licence_field() -> Column:
    return marc_field("540", " ", " ", None, subfield_array(*LICENCE_SUBFIELDS))


def access_field() -> Column:
    return marc_field("506", "0", " ", None, subfield_array(*ACCESS_SUBFIELDS))

OPEN_ACCESS_PHRASE = "Opera liberamente accessibile"
REPRODUCTION_PHRASE = "Electronic reproduction"


def is_music(leader: Column) -> Column:
    return F.coalesce(F.substring(leader, 7, 1) == "j", F.lit(False))


def open_access(f: Column) -> Column:
    return (f["tag"] == "506") & F.coalesce(
        subfield_text(f["subfields"]).contains(OPEN_ACCESS_PHRASE), F.lit(False))


def with_agency(f: Column, agency: str) -> Column:
    """An electronic-reproduction 533 with its first $c replaced by a final agency $c."""
    subs = f["subfields"]
    hit = (f["tag"] == "533") & F.coalesce(subfield_text(subs).contains(REPRODUCTION_PHRASE), F.lit(False))
    first_c = F.array_position(F.transform(subs, lambda s: s["code"]), "c")
    without = F.filter(subs, lambda s, i: (i + 1) != first_c)
    return F.when(hit, f.withField("subfields", F.concat(without, subfield_array(("c", agency))))).otherwise(f)


def normalize_licence(records: DataFrame) -> DataFrame:
    """Remove every 540 and append the CC BY-SA 4.0 licence, except on music
    recordings (leader offset 6 is 'j')."""
    kept = F.filter("fields", lambda f: f["tag"] != "540")
    return records.withColumn(
        "fields", F.when(is_music(F.col("leader")), kept).otherwise(F.concat(kept, F.array(licence_field()))))


def normalize_access(records: DataFrame) -> DataFrame:
    """If any 506 declares free access, replace all 506s with one standard field."""
    any_open = F.exists("fields", open_access)
    replaced = F.concat(F.filter("fields", lambda f: f["tag"] != "506"), F.array(access_field()))
    return records.withColumn("fields", F.when(any_open, replaced).otherwise(F.col("fields")))


def normalize_reproduction(records: DataFrame, agency: str) -> DataFrame:
    """On electronic-reproduction 533 fields, move the agency into a final $c."""
    return records.withColumn("fields", F.transform("fields", lambda f: with_agency(f, agency)))


def normalize_record_fields(records: DataFrame, agency: str) -> DataFrame:
    """Licence, then access, then reproduction normalisation, in one pass.

    Gives the same fields as applying the three in turn: 540s (and, when any
    506 declares free access, all 506s) are dropped while 533s are fixed in
    the same traversal, then the licence and access fields are appended in
    that order.  A record with a huge field list is walked twice, not six
    times.
    """
    music = is_music(F.col("leader"))
    # Decided once per record, then read inside the per-field lambda.
    any_open = F.col("_open")
    kept = F.filter("fields", lambda f: (f["tag"] != "540") & ~(any_open & (f["tag"] == "506")))
    fixed = F.transform(kept, lambda f: with_agency(f, agency))
    none = F.array().cast(FIELDS_DDL)
    tail_licence = F.when(music, none).otherwise(F.array(licence_field()))
    tail_access = F.when(any_open, F.array(access_field())).otherwise(none)
    return (records.withColumn("_open", F.exists("fields", open_access))
            .withColumn("fields", F.concat(fixed, tail_licence, tail_access))
            .drop("_open"))
