"""Upload manifests for digitised objects: routes, file names and descriptions.

Each upload request is joined to its resolved file and to the descriptive
metadata of its catalogue page; names and wiki descriptions are string
expressions over the joined row.  Nothing is uploaded here: the result is
the manifest an upload tool consumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.fixity import base_name

DEFAULT_PHOTOGRAPHER = "Archivio fotografico"
UNKNOWN_AUTHOR = "AAVV"
# Leader type codes of pictures (two-dimensional graphics and projected media).
PICTURE_TYPES = ["k", "g"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def route(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """pid, route ('missing_metadata', 'archive' or 'upload'), warning."""
    pids = requests.filter(F.col("pid").isNotNull()).select("pid").distinct()
    j = pids.join(metadata.select("pid", "title", "in_archive"), "pid", "left")
    missing = F.col("in_archive").isNull()
    return j.select(
        "pid",
        F.when(missing, F.lit("missing_metadata"))
         .when(F.col("in_archive"), F.lit("archive")).otherwise(F.lit("upload")).alias("route"),
        F.when(~missing & _blank(F.col("title")), F.lit("empty title")).alias("warning"))


def media_kind(leader: Column) -> Column:
    return F.when(F.substring(leader, 7, 1).isin(*PICTURE_TYPES), F.lit("photo")).otherwise(F.lit("book"))


def surname(author: Column) -> Column:
    """Author up to the first ',' or ' :'."""
    return F.trim(F.regexp_extract(author, r"^(.*?)(?:,| :|$)", 1))


def _safe(name: Column, keep_question: bool = False) -> Column:
    pattern = r"[<>\[\]{}|]" if keep_question else r"[<>\[\]{}|?]"
    return F.regexp_replace(name, pattern, "")


def book_filename(author: Column, title: Column, year: Column, basename: Column) -> Column:
    """'surname - title, year - basename', cleaned."""
    name = F.concat_ws(" - ", F.when(~_blank(author), surname(author)),
                       F.concat_ws(", ", title, year), basename)
    return _safe(name)


def photo_filename(photographer: Column, title: Column, place: Column, year: Column, pid: Column) -> Column:
    """'photographer - title (place, year) - pid', cleaned."""
    where = F.when(~_blank(place) & ~_blank(year), F.concat(F.lit(" ("), place, F.lit(", "), year, F.lit(")")))
    name = F.concat_ws(" - ", photographer, F.concat(F.coalesce(title, F.lit("")), F.coalesce(where, F.lit(""))),
                       pid)
    return _safe(name)


def archive_filename(author: Column, title: Column, year: Column) -> Column:
    """Archive transfer name: author (default 'AAVV') - title, year; '?' kept, no cap."""
    who = F.when(_blank(author), F.lit(UNKNOWN_AUTHOR)).otherwise(surname(author))
    return _safe(F.concat_ws(" - ", who, F.concat_ws(", ", title, year)), keep_question=True)


def _categories(m: Column) -> Column:
    """A category for each subject, then for each entry of the subject tree."""
    return F.array_join(F.transform(F.concat(m["subjects"], m["subject_tree"]), lambda s: F.concat(F.lit("[[Category:"), s, F.lit("]]"))), "\n")


def book_description(m: Column, pid: Column, note: Column) -> Column:
    lines = [("Author", m["author"]), ("Title", m["full_title"]), ("Date", m["year"]),
             ("Publisher", m["publisher"]), ("City", m["place"]), ("Language", m["language"]),
             ("Description", note), ("Source", pid)]
    body = F.concat_ws("\n", *[F.concat(F.lit(f"|{k}="), F.coalesce(v, F.lit(""))) for k, v in lines])
    return F.concat(F.lit("{{Book\n"), body, F.lit("\n}}\n"), _categories(m))


def photo_description(m: Column, pid: Column, note: Column, photographer: Column) -> Column:
    notes = F.array_join(F.transform(m["notes"], lambda n: F.concat(F.lit("* "), n)), "\n")
    lines = [("photographer", photographer), ("title", m["title"]), ("description", note),
             ("depicted place", m["geographic_name"]), ("date", F.coalesce(m["fixed_year"], m["year"])),
             ("medium", m["medium"]), ("dimensions", m["dimensions"]), ("notes", notes), ("source", pid)]
    body = F.concat_ws("\n", *[F.concat(F.lit(f"|{k}="), F.coalesce(v, F.lit(""))) for k, v in lines])
    return F.concat(F.lit("{{Photograph\n"), body, F.lit("\n}}\n"), _categories(m))


def upload_manifest(resolved: DataFrame, requests: DataFrame, metadata: DataFrame,
                    photographer: str = DEFAULT_PHOTOGRAPHER) -> DataFrame:
    """One row per request line: route, resolved file, file name and description."""
    meta = metadata.select("pid", F.struct(*metadata.columns).alias("m"))
    routes = route(requests, metadata)
    j = (resolved.join(requests.select("file", "line", "fid", "note"), ["file", "line"])
         .join(meta, "pid", "left").join(routes, "pid", "left"))
    m = F.col("m")
    kind = media_kind(m["leader"])
    base = base_name(F.col("resolved"))
    name = F.when(kind == "photo", photo_filename(F.lit(photographer), m["title"], m["geographic_name"],
                                                  m["fixed_year"], F.col("pid"))) \
        .otherwise(book_filename(m["author"], m["title"], m["year"], base))
    desc = F.when(kind == "photo", photo_description(m, F.col("pid"), F.col("note"), F.lit(photographer))) \
        .otherwise(book_description(m, F.col("pid"), F.col("note")))
    ready = (F.col("route") == "upload") & F.col("resolved").isNotNull()
    return j.select(
        "file", "line", "pid", "fid", "resolved", F.col("status").alias("resolution"),
        F.coalesce("route", F.lit("skipped")).alias("route"), "warning",
        F.when(m.isNotNull(), kind).alias("kind"),
        F.when(ready, name).alias("filename"), F.when(ready, desc).alias("description"))


def archive_description(m: Column, pid: Column) -> Column:
    """The archive's own description of a transferred book (author as catalogued)."""
    return F.concat(
        F.lit("{{Book\n|Author="), F.coalesce(m["author"], F.lit("")),
        F.lit("\n|Title="), F.coalesce(m["full_title"], F.lit("")),
        F.lit("\n|Date="), F.coalesce(m["year"], F.lit("")),
        F.lit("\n|Source={{IA|"), F.coalesce(m["archive_id"], F.lit("")), F.lit("}}\n}}\n"))


def rewrite_archive_description(description: Column, pid: Column) -> Column:
    """Add the PID to the source template, drop the author's dates, put the name
    in natural order and append an author category."""
    author = F.regexp_extract(description, r"\|Author=([^\n]*)", 1)
    no_dates = F.trim(F.regexp_replace(author, r",?\s*\(?[0-9]{3,4}\??\s*-\s*(?:[0-9]{3,4}\??)?\)?", ""))
    natural = F.when(no_dates.contains(","), F.concat_ws(
        " ", F.trim(F.regexp_replace(no_dates, r"^[^,]*,", "")), F.trim(F.substring_index(no_dates, ",", 1)))
    ).otherwise(no_dates)
    # Replaced as plain text: names and ids may hold characters that patterns give a meaning.
    text = F.replace(description, F.concat(F.lit("|Author="), author), F.concat(F.lit("|Author="), natural))
    source = F.regexp_extract(text, r"\{\{IA\|[^}]*\}\}", 0)
    text = F.when(source == "", text).otherwise(F.replace(text, source, F.concat_ws(" ", source, pid)))
    return F.concat(text, F.when(natural != "", F.concat(F.lit("[[Category:"), natural, F.lit("]]\n")))
                    .otherwise(F.lit("")))


def archive_transfers(metadata: DataFrame) -> DataFrame:
    """pid, archive_id, filename, description, rewritten of books held by the archive."""
    m = F.struct(*metadata.columns)
    held = metadata.filter(F.col("in_archive"))
    desc = archive_description(m, F.col("pid"))
    return held.select(
        "pid", "archive_id",
        archive_filename(F.col("author"), F.col("title"), F.col("year")).alias("filename"),
        desc.alias("description"),
        rewrite_archive_description(desc, F.col("pid")).alias("rewritten"))
