"""Linking author names to stored authority search hits.

The original workflow sent one search request per author; here the
stored hits (``name_index``: key, rank, authority_id, href, label) are
joined on normalised name keys.  Looser keys are tried only for authors
that the stricter keys do not match, decided with a semi join against the
distinct index keys, so hits of unused tiers are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.columns import name_key
from scriptorium.sources.stored import strip_whitespace

AUTHOR_LINE = ["file", "line"]
# Links of the biographical dictionary among the stored hits.
BIOGRAPHY_PREFIX = "https://bio.example.org/"


def name_keys(name: Column) -> list[Column]:
    """Strict, no-parentheses and no-digits search keys of a name."""
    k1 = name_key(name)
    k2 = name_key(F.regexp_replace(name, r"\([^)]*\)", ""))
    k3 = name_key(F.regexp_replace(k2, r"(?U)\d", ""))
    return [k1, k2, k3]


def link_names_cascade(authors: DataFrame, index: DataFrame) -> DataFrame:
    """file, line, author, tier, authority_id, rank: all hits of the first
    tier whose key occurs in the index; one NULL row for unmatched authors."""
    keys = authors.select(*AUTHOR_LINE, "author", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("tier"), k.alias("key")) for i, k in enumerate(name_keys(F.col("author")))
    ])).alias("k")).select(*AUTHOR_LINE, "author", "k.tier", "k.key")
    known = index.select("key").distinct()
    best = (keys.join(known, "key", "left_semi")
            .groupBy(*AUTHOR_LINE).agg(F.min("tier").alias("tier")))
    chosen = keys.join(best, [*AUTHOR_LINE, "tier"])
    hits = chosen.join(index.select("key", "authority_id", "rank"), "key").select(
        *AUTHOR_LINE, "author", F.col("tier").cast("int"), "authority_id", F.col("rank").cast("int"))
    misses = authors.join(best, AUTHOR_LINE, "left_anti").select(
        *AUTHOR_LINE, "author", F.lit(None).cast("int").alias("tier"),
        F.lit(None).cast("string").alias("authority_id"), F.lit(None).cast("int").alias("rank"))
    return hits.unionByName(misses)


def collect_name_variants(authors: DataFrame, links: DataFrame, authorities: DataFrame) -> DataFrame:
    """file, line, ID, CERLid, CERLnames, VIAF: newline-terminated authority
    ids, trimmed non-empty variant names and first cluster links, per author
    line, hits in (rank, authority_id) order; empty strings when unmatched."""
    variants = F.filter(F.transform(F.coalesce(F.col("variants"), F.array().cast("array<string>")),
                                    lambda v: strip_whitespace(v)), lambda v: v != "")
    auth = authorities.select(
        "authority_id",
        F.array_join(F.transform(variants, lambda v: F.concat(v, F.lit("\n"))), "").alias("names_txt"),
        F.when(F.size("viaf") > 0, F.concat(F.get(F.col("viaf"), 0), F.lit("\n"))).alias("viaf_txt"))
    hits = links.filter(F.col("authority_id").isNotNull()).join(auth, "authority_id", "left")
    piece = F.struct("rank", "authority_id",
                     F.concat(F.col("authority_id"), F.lit("\n")).alias("id_txt"),
                     F.coalesce("names_txt", F.lit("")).alias("names_txt"),
                     F.coalesce("viaf_txt", F.lit("")).alias("viaf_txt"))
    per_author = (hits.groupBy(*AUTHOR_LINE)
                  .agg(F.array_sort(F.collect_list(piece)).alias("p"))
                  .select(*AUTHOR_LINE,
                          F.array_join(F.transform("p", lambda x: x["id_txt"]), "").alias("CERLid"),
                          F.array_join(F.transform("p", lambda x: x["names_txt"]), "").alias("CERLnames"),
                          F.array_join(F.transform("p", lambda x: x["viaf_txt"]), "").alias("VIAF")))
    return (authors.select(*AUTHOR_LINE, F.col("author").alias("ID"))
            .join(per_author, AUTHOR_LINE, "left")
            .select(*AUTHOR_LINE, "ID",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("CERLid", "CERLnames", "VIAF")]))


def link_first_biography(authors: DataFrame, index: DataFrame,
                         prefix: str = BIOGRAPHY_PREFIX) -> DataFrame:
    """file, line, ID, DBIid, DBInames for authors whose strict key has a
    biographical-dictionary hit (smallest rank, then href); others dropped."""
    best = (index.filter(F.col("href").startswith(prefix))
            .groupBy("key")
            .agg(F.min_by(F.struct("href", "label"), F.struct("rank", "href")).alias("h")))
    keyed = authors.select(*AUTHOR_LINE, F.col("author").alias("ID"), name_keys(F.col("author"))[0].alias("key"))
    return keyed.join(best, "key").select(
        *AUTHOR_LINE, "ID", F.col("h.href").alias("DBIid"), strip_whitespace(F.col("h.label")).alias("DBInames"))


def variant_memberships(authorities: DataFrame) -> DataFrame:
    """(authority_id, token): lower-cased trimmed variants and exact cluster links."""
    names = authorities.select("authority_id", F.explode("variants").alias("v")).select(
        "authority_id", F.lower(strip_whitespace(F.col("v"))).alias("v")).filter(F.col("v") != "")
    links = authorities.select("authority_id", F.explode("viaf").alias("l")).filter(F.col("l").isNotNull())
    return (names.select("authority_id", F.concat(F.lit("name:"), F.col("v")).alias("token"))
            .unionByName(links.select("authority_id", F.concat(F.lit("link:"), F.col("l")).alias("token"))))
