"""Work on assembled catalogue records: citing, linking names, comparing
two states of the catalogue, and matching records with the digital collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import blank_to_null, first_subfield
from scriptorium.operators.citations import template_text
from scriptorium.operators.linking import link_names_cascade
from scriptorium.operators.records import parse_subfields

NAME_TAGS = ("100", "700")
ORIGINAL_OF = {
    "CodiceCampo": "CodiceCampoOriginale", "Sottocampi": "SottocampiOriginali",
    "Indicatore1": "Indicatore1Originale", "Indicatore2": "Indicatore2Originale",
}


def _first_value(tag: str, code: str) -> Column:
    """The first subfield ``code`` of the record's fields ``tag``."""
    fields = F.filter("fields", lambda f: f["tag"] == tag)
    return first_subfield(F.flatten(F.transform(fields, lambda f: f["subfields"])), code)


def _full_name(c: Column) -> Column:
    return F.concat_ws(" ", blank_to_null(c["first"]), blank_to_null(c["last"]))


def _credited(role: str) -> Column:
    return F.transform(F.filter("creators", lambda c: c["role"] == role), _full_name)


def cite_records(records: DataFrame) -> DataFrame:
    """control_number, template and wikitext of records (control_number, class, fields).

    Components are cited as journal articles with their host's title, all
    others as books.  Creators are authors unless their first relator code
    names an editor or translator; contributors are left out.
    """
    def creator(f: Column) -> Column:
        name, relator = first_subfield(f["subfields"], "a"), first_subfield(f["subfields"], "4")
        comma = F.instr(name, ",")
        return F.struct(
            F.when(relator == "edt", "editor").when(relator == "trl", "translator")
             .when(relator == "ctb", "contributor").otherwise("author").alias("role"),
            F.trim(F.when(comma > 0, F.substr(name, F.lit(1), comma - 1)).otherwise(name)).alias("last"),
            F.when(comma > 0, F.trim(F.substr(name, comma + 1))).alias("first"))

    named = F.filter("fields", lambda f: f["tag"].isin(*NAME_TAGS) & (first_subfield(f["subfields"], "a") != ""))
    people = records.select(
        "control_number", (F.col("class") == "component").alias("is_article"), "fields",
        F.transform(named, creator).alias("creators")).select(
        "*", F.filter("creators", lambda c: c["role"] == "author").alias("authors"),
        _credited("editor").alias("editors"), _credited("translator").alias("translators"))

    def listed(names: str, one: str, several: str) -> Column:
        mark = F.when(F.size(names) > 1, several).otherwise(one)
        return F.when(F.size(names) > 0, F.concat(F.array_join(names, ", "), mark))

    others = blank_to_null(F.concat_ws(", ", listed("editors", " (ed.)", " (eds.)"),
                                       listed("translators", " (trans.)", " (trans.)")))
    further = blank_to_null(F.array_join(F.transform(F.slice("authors", 2, F.greatest(F.size("authors"), F.lit(1))),
                                                     _full_name), ", "))
    article = F.col("is_article")
    properties = [
        ("publisher", _first_value("260", "b")),
        ("last", F.get("authors", 0)["last"]),
        ("first", F.get("authors", 0)["first"]),
        ("coauthors", F.when(article, F.concat_ws(", ", further, others)).otherwise(further)),
        ("others", F.when(~article, others)),
        ("title", _first_value("245", "a")),
        ("journal", F.when(article, _first_value("773", "t"))),
        ("location", _first_value("260", "a")),
        ("date", _first_value("260", "c")),
    ]
    template = F.when(article, "Cite journal").otherwise("Cite book")
    return people.select("control_number", template.alias("template"), template_text(template, properties).alias("wikitext"))


def _names(records: DataFrame) -> DataFrame:
    """(control_number, name): the distinct personal names of each record."""
    fields = F.filter("fields", lambda f: f["tag"].isin(*NAME_TAGS))
    names = F.array_distinct(F.transform(fields, lambda f: first_subfield(f["subfields"], "a")))
    return records.select("control_number", F.explode(names).alias("name")).filter("name <> ''")


def name_candidates(records: DataFrame, index: DataFrame) -> DataFrame:
    """(name, authority_ids): the distinct authorities that a personal name may stand for."""
    names = _names(records).select("name").distinct()
    authors = names.select(F.col("name").alias("file"), F.lit(1).alias("line"), F.col("name").alias("author"))
    return (link_names_cascade(authors, index).filter(F.col("authority_id").isNotNull())
            .groupBy(F.col("author").alias("name")).agg(F.sort_array(F.collect_set("authority_id")).alias("authority_ids")))


def add_authority_ids(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Records with a $0 at the end of each name field whose name has a single candidate.

    A field that has the identifier already stays as it is.
    """
    certain = candidates.filter(F.size("authority_ids") == 1).select("name", F.get("authority_ids", 0).alias("id"))
    known = (_names(records).join(certain, "name").groupBy("control_number")
             .agg(F.map_from_entries(F.collect_list(F.struct("name", "id"))).alias("ids")))

    def linked(f: Column) -> Column:
        found = F.when(f["tag"].isin(*NAME_TAGS), F.try_element_at(F.col("ids"), first_subfield(f["subfields"], "a")))
        present = F.exists(f["subfields"], lambda s: (s["code"] == "0") & s["value"].eqNullSafe(found))
        added = F.concat(f["subfields"], F.array(F.struct(F.lit("0").alias("code"), found.alias("value"))))
        return F.when(found.isNull() | present, f).otherwise(f.withField("subfields", added))

    fields = F.when(F.col("ids").isNull(), F.col("fields")).otherwise(F.transform("fields", linked))
    return records.join(known, "control_number", "left").withColumn("fields", fields).select(*records.columns)


def before_corrections(rows: DataFrame) -> DataFrame:
    """The export as it was: no row excluded, and original cells before corrected ones."""
    swapped = {corrected: F.col(original) for corrected, original in ORIGINAL_OF.items()}
    swapped |= {original: F.col(corrected) for corrected, original in ORIGINAL_OF.items()}
    return rows.withColumns({**swapped, "Escludere": F.lit("")})


def compare_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """New, withdrawn and changed records between two states of the catalogue.

    Both have control_number, leader and fields.  Returns control_number,
    status, tags (those whose fields differ as a list; changed records only)
    and the later state's record_id, leader and fields.
    """
    old = before.select("control_number", F.struct("leader", "fields").alias("old"))
    new = after.select("control_number", F.struct("record_id", "leader", "fields").alias("new"))

    def of_tag(side: str, tag: Column) -> Column:
        return F.filter(F.col(side)["fields"], lambda f: f["tag"] == tag)

    tags = F.array_union(F.transform(F.col("old.fields"), lambda f: f["tag"]),
                         F.transform(F.col("new.fields"), lambda f: f["tag"]))
    differing = F.filter(tags, lambda t: ~of_tag("old", t).eqNullSafe(of_tag("new", t)))
    leader = F.when(F.col("old.leader").eqNullSafe(F.col("new.leader")), F.array().cast("array<string>")).otherwise(
        F.array(F.lit("LDR")))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    same = F.col("old.fields").eqNullSafe(F.col("new.fields"))
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    changed = F.when(both, F.sort_array(F.concat(leader, F.when(same, F.array().cast("array<string>"))
                                                 .otherwise(differing))))
    return (old.join(new, "control_number", "full")
            .select("control_number", status.alias("status"), changed.alias("tags"), "new.*")
            .filter("status <> 'changed' or size(tags) > 0"))


def reconcile_objects(resolved: DataFrame, files: DataFrame, pages: DataFrame) -> DataFrame:
    """Where each digital object is known: catalogue links, record pages and stored files.

    ``resolved`` are resolved catalogue rows; only accepted records count.
    No record is assembled for this: links are read row by row.
    """
    accepted = resolved.filter("tag = '001' and control_number is not null").select("control_number").distinct()
    links = F.filter(parse_subfields(F.col("content")), lambda s: s["code"] == "u")
    linked = (resolved.filter("tag = '856'").select("control_number", F.explode(F.transform(links, lambda s: s["value"])).alias("url"))
              .select("control_number", F.regexp_extract("url", r"[?&]pid=([^&#]*)", 1).alias("pid"))
              .filter(F.col("pid").rlike(r"^PD[0-9]+\z")).distinct().join(accepted, "control_number", "left_semi"))
    pid = F.regexp_extract("path", r"(?s)^objects/(PD[0-9]+)/.", 1)
    stored = files.select("path", pid.alias("pid")).filter("pid <> ''")
    is_manifest = F.col("path") == F.concat(F.lit("objects/"), F.col("pid"), F.lit("/mets.xml"))
    described = pages.filter(F.col("id").rlike(r"^PD[0-9]+\z"))

    def seen(rows: DataFrame, **marks: Column) -> DataFrame:
        names = ("catalogue_records", "pages", "manifests", "files")
        return rows.select("pid", *[marks.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    every = (seen(linked, catalogue_records=F.lit(1))
             .union(seen(described.withColumnRenamed("id", "pid"), pages=F.lit(1)))
             .union(seen(stored, manifests=is_manifest, files=~is_manifest)))
    return every.groupBy("pid").agg(
        F.sum("catalogue_records").alias("catalogue_records"), (F.sum("pages") > 0).alias("has_page"),
        (F.sum("manifests") > 0).alias("has_manifest"), F.sum("files").alias("files"))
