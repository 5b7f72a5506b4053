"""Citations of articles, reports and other items of the article index.

The index repeats an element for each author or subject, so authors are read
from the lists of values and not from joined text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import blank_to_null, xml_unescape_named
from scriptorium.operators import pnx as P
from scriptorium.operators.citations import page_range, template_of, template_text, two_letter_language

# The property that names what an item of this kind appears in; others use 'work'.
CONTAINERS = {"journalArticle": "journal", "report": "booktitle"}


def _names(values: Column) -> Column:
    """The names in a repeated element, which may itself hold several parted by semicolons."""
    parts = F.flatten(F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.split(v, ";")))
    return F.filter(F.transform(parts, lambda n: F.trim(F.regexp_replace(n, r"\s*\([^()]*\)\s*$", ""))), lambda n: n != "")


def _split_name(name: Column) -> Column:
    """first and last name, parted at the first comma; all is last name without one."""
    comma = F.instr(name, ",")
    return F.struct(
        F.when(comma > 0, F.trim(F.substr(name, comma + 1))).alias("first"),
        F.trim(F.when(comma > 0, F.substr(name, F.lit(1), comma - 1)).otherwise(name)).alias("last"))


def _full_name(person: Column) -> Column:
    return F.concat_ws(" ", blank_to_null(person["first"]), blank_to_null(person["last"]))


def authors(parsed: Column) -> Column:
    """Authors in order, as first and last names: the creators, or the contributors where there are none.

    A name without a comma is split as the record's inverted author forms show.
    """
    own = _names(parsed["display"]["creator"])
    named = F.when(F.size(own) > 0, own).otherwise(_names(parsed["display"]["contributor"]))
    inverted = F.filter(_names(parsed["addata"]["au"]), lambda n: F.size(F.split(n, ",")) == 2)
    known = F.transform(inverted, _split_name)

    def person(name: Column) -> Column:
        shown = F.get(F.filter(known, lambda k: F.lower(_full_name(k)) == F.lower(name)), 0)
        return F.when(name.contains(",") | shown.isNull(), _split_name(name)).otherwise(shown)
    return F.transform(named, person)


def cite_articles(records: DataFrame) -> DataFrame:
    """id, template and wikitext of parsed records (see ``pnx.parsed_records``) that state a type."""
    r = F.col("r")
    item_type = F.col("item_type")
    typed = P.with_texts(records).withColumn("item_type", P.item_type(r)[0]).filter(item_type.isNotNull())
    people = typed.withColumn("authors", authors(F.col("parsed")))
    container = F.col("r.addata.jtitle")
    first = F.get("authors", 0)
    further = F.slice("authors", F.lit(2), F.greatest(F.size("authors"), F.lit(1)))
    language = F.lower(F.trim(F.get(F.split(r["display"]["language"], ";"), 0)))
    template = template_of(item_type)
    properties = [
        ("doi", r["addata"]["doi"]),
        ("issn", P.identifiers(r)[1]),
        ("volume", r["addata"]["volume"]),
        ("issue", r["addata"]["issue"]),
        ("pages", page_range(P.part_pages(r))),
        ("language", two_letter_language(language)),
        ("last", first["last"]),
        ("first", first["first"]),
        ("coauthors", F.array_join(F.transform(further, _full_name), ", ")),
        ("title", xml_unescape_named(r["display"]["title"])),
        *[(name, F.when(item_type == kind, container)) for kind, name in CONTAINERS.items()],
        ("work", F.when(~item_type.isin(*CONTAINERS), container)),
        ("series", r["addata"]["seriestitle"]),
        ("date", P.citation_date(r["display"]["creationdate"])),
    ]
    return people.select("id", template.alias("template"), template_text(template, properties).alias("wikitext"))


def untyped(records: DataFrame) -> DataFrame:
    """id and reason of the parsed records that can't be cited because they state no type."""
    reason = P.item_type(F.col("r"))[1]
    return P.with_texts(records).select("id", reason.alias("reason")).filter("reason is not null")
