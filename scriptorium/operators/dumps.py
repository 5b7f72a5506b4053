"""Operators over records read from MARC dumps (ISO 2709 and MARCXML).

Cleaning, filtering, imprint and subject extraction are projections over
the nested record; the OAI-PMH export numbers the kept records with a
per-file window plus per-file offsets (one row per file), so no task
ever sees more than one file's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.columns import dollar_text, first_subfield

# Leftover non-sorting markers: 'H' before the article, 'I' after it.
NONSORTING_PATTERN = r"(?dU)H([A-Z0-9\[\]].*\W)I(\w)"
OAI_BATCH_SIZE = 1000


def strip_nonsorting_markers(records: DataFrame) -> DataFrame:
    """Remove 'H' ... 'I' marker pairs from every non-empty $a value."""
    def fix_sub(s):
        hit = (s["code"] == "a") & s["value"].isNotNull() & (s["value"] != "")
        return F.when(hit, s.withField("value", F.regexp_replace(s["value"], NONSORTING_PATTERN, "$1$2"))
                      ).otherwise(s)

    def fix_field(f):
        return F.when(f["subfields"].isNull(), f).otherwise(
            f.withField("subfields", F.transform(f["subfields"], fix_sub)))
    return records.withColumn("fields", F.transform("fields", fix_field))


def is_series(leader: Column) -> Column:
    """Leader offsets 6-7 are 'us' (unnumbered series); NULL or short is not."""
    return F.coalesce(F.substring(leader, 7, 2) == "us", F.lit(False))


def drop_series_records(records: DataFrame) -> DataFrame:
    return records.filter(~is_series(F.col("leader")))


def number_records(records: DataFrame, order: tuple[str, str] = ("file", "record_ord"),
                   out_col: str = "seq") -> DataFrame:
    """Add a 1-based sequence number by (file, position within file).

    Offsets come from per-file counts (one small row per file, ordered by
    a window over that table); positions within a file come from a window
    partitioned by file.  A file is parsed by one task anyway, so the
    per-file window adds no new hot spot.
    """
    file_col, pos_col = order
    within = records.withColumn("_k", F.row_number().over(Window.partitionBy(file_col).orderBy(pos_col)))
    counts = records.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(file_col, (F.sum("_n").over(Window.orderBy(file_col)) - F.col("_n")).alias("_off"))
    return (within.join(offsets, file_col)
            .withColumn(out_col, (F.col("_off") + F.col("_k")).cast("long"))
            .drop("_k", "_off"))


def oai_batches(records: DataFrame, as_of_date: str, size: int = OAI_BATCH_SIZE) -> DataFrame:
    """Number kept records and assign batches of ``size`` (names of at least four digits)."""
    numbered = number_records(records)
    return numbered.withColumns({
        "batch": F.format_string("%04d", F.floor((F.col("seq") - 1) / size).cast("long")),
        "identifier": F.coalesce(F.col("record_id"), F.lit("")),
        "datestamp": F.lit(as_of_date),
    })


def first_field(fields: Column, tag: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["tag"] == tag), 0)


def clean_imprint(text: Column) -> Column:
    """Imprint text without brackets, backslashes, 'c' before digits, a trailing
    '?!-' run after a digit, and the word 'stampa '."""
    t = F.regexp_replace(text, r"[\[\]\\]", "")
    t = F.regexp_replace(t, r"c(?=[0-9])", "")
    t = F.regexp_replace(t, r"(?<=[0-9])[?!-]+$", "")
    return F.replace(t, F.lit("stampa "), F.lit(""))


def extract_publishers(records: DataFrame) -> DataFrame:
    """Place, publisher, year and cleaned imprint of each record's first 210."""
    f210 = first_field(F.col("fields"), "210")
    subs = f210["subfields"]
    out = records.select(
        "file", "record_ord", "record_id",
        first_subfield(subs, "a").alias("city"),
        first_subfield(subs, "c").alias("publisher"),
        first_subfield(subs, "d").alias("year"),
        clean_imprint(F.array_join(F.transform(subs, lambda s: s["value"]), " ")).alias("imprint"))
    return out.filter(F.col("city").isNotNull() & F.col("publisher").isNotNull() & F.col("year").isNotNull())


def _numbered_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    return records.select(*keep, F.posexplode("fields").alias("_p", "f")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), "f")


def extract_subjects(records: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Subject fields 601-609 and 676 of the first record of each requested id."""
    ids = id_lines.select(F.col("id").alias("record_id")).distinct()
    wanted = records.join(ids, "record_id", "left_semi")
    # The first record of each id travels through a partial aggregation:
    # one candidate per id and partition, so many copies of one id cost
    # little and the dumps are decoded once.
    chosen = (wanted.groupBy("record_id")
              .agg(F.min_by("fields", F.struct("file", "record_ord")).alias("fields")))
    fields = _numbered_fields(chosen, ["record_id"])
    tag = F.col("f.tag")
    return (fields.filter(tag.rlike("^60[1-9]$") | (tag == "676"))
            .select(F.lit(None).cast("string").alias("inventory"),
                    F.col("record_id").alias("id"), "pos", tag.alias("tag"),
                    F.coalesce(dollar_text(F.col("f.subfields")), F.lit("")).alias("subfields")))


def subject_range_fields(records: DataFrame, id_lines: DataFrame,
                         low: str = "606", high: str = "676") -> DataFrame:
    """For each id line, every record with that id and its fields tagged low..high."""
    fields = _numbered_fields(
        records.select(F.col("file").alias("rec_file"), "record_ord", "record_id", "fields"),
        ["rec_file", "record_ord", "record_id"])
    tag = F.col("f.tag")
    in_range = fields.filter(tag.rlike("^[0-9]{3}$") & (tag >= low) & (tag <= high))
    lines = id_lines.select(F.col("file").alias("id_file"), F.col("line").alias("id_line"), "id")
    return (lines.join(in_range, lines["id"] == in_range["record_id"])
            .select("id_file", "id_line", "id", "rec_file", "record_ord", "pos", tag.alias("tag"),
                    F.col("f.ind1").alias("ind1"), F.col("f.ind2").alias("ind2"),
                    F.col("f.subfields").alias("subfields")))
