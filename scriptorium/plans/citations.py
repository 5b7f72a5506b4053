"""Discovery-record import and citation export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import articles as A
from scriptorium.operators import citations as C
from scriptorium.operators import pnx as P
from scriptorium.operators.pages import page_dom
from scriptorium.sources.sinks import write_report
from scriptorium.sources.tables import load_table

# Where a discovery record can be viewed, by source record id.
VIEWER_URL = "https://search.example.org/search/display?docId="


def _responses(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "pnx_records")


def _accepted(spark, tables_dir) -> DataFrame:
    return P.accepted(_responses(spark, tables_dir))


def load_pnx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of the accepted discovery-record responses."""
    return P.load_pnx(_responses(spark, tables_dir))[0]


def pnx_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses with the reason."""
    return P.load_pnx(_responses(spark, tables_dir))[1]


def write_pnx_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_report(pnx_quarantine(spark, tables_dir), out_dir, "tsv", order_by=["id"])


def pnx_item_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation item type of each accepted record, or the error 'no type'."""
    t, err = P.item_type(F.col("r"))
    return _accepted(spark, tables_dir).select("id", t.alias("item_type"), err.alias("error"))


def pnx_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid ISBN and first ISSN of each accepted record."""
    isbn, issn = P.identifiers(F.col("r"))
    return _accepted(spark, tables_dir).select("id", isbn.alias("isbn"), issn.alias("issn"))


def citation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded YYYY[-MM[-DD]] of each accepted record's creation date."""
    return _accepted(spark, tables_dir).select("id", P.citation_date(F.col("r.display.creationdate")).alias("date"))


def citation_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-letter code of each record's first language where ISO 639-1 has one."""
    lang = F.lower(F.trim(F.get(F.split(F.col("r.display.language"), ";"), 0)))
    return _accepted(spark, tables_dir).select("id", C.two_letter_language(lang).alias("language"))


def pnx_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered creators with first and last names and roles."""
    return _accepted(spark, tables_dir).select("id", P.creators(F.col("r")).alias("creators"))


def pnx_imprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, publisher and date of each accepted record."""
    place, publisher, date = P.imprint(F.col("r"))
    return _accepted(spark, tables_dir).select("id", place.alias("place"), publisher.alias("publisher"),
                                               date.alias("date"))


def normalize_early_printers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers of items printed before 1831 with printer names in natural order."""
    imprints = pnx_imprints(spark, tables_dir)
    return imprints.select("id", "date", F.col("publisher").alias("publisher_raw"),
                           P.early_printer(F.col("publisher"), F.col("date")).alias("publisher"))


def pnx_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page counts and volumes of book records."""
    t, _ = P.item_type(F.col("r"))
    recs = _accepted(spark, tables_dir).withColumn("item_type", t)
    args = F.col("r"), F.col("item_type")
    return recs.select("id", "item_type", F.col("r.display.format").alias("extent"), P.extent(*args).alias("num_pages"),
                       P.volumes(*args).alias("volumes"), P.extent_range(*args).alias("page_range"))


def pnx_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation items of the accepted records, with viewer URLs that open at the title page."""
    pages = load_table(spark, tables_dir, "contents_pages")
    anchors = P.title_page_anchors(page_dom(pages), pages)
    return P.pnx_items(P.with_anchor(_accepted(spark, tables_dir), anchors), VIEWER_URL)


def pnx_item_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with type, creators, imprint, extent, identifiers and viewer URL."""
    return pnx_items(spark, tables_dir)


def citation_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template and ordered template properties of each item."""
    return C.citation_fields(pnx_items(spark, tables_dir))


def citation_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author, co-author and contributor credits of each item."""
    return pnx_items(spark, tables_dir).select(
        "item_id", C.credits(F.col("creators"), F.col("item_type")).alias("credits"))


def citation_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PubMed, PubMed Central and JSTOR identifiers of each item."""
    pmid, pmcid, jstor = C.identifiers_from_text(F.col("abstract"), F.col("url"))
    return pnx_items(spark, tables_dir).select("item_id", pmid.alias("pmid"), pmcid.alias("pmcid"),
                                               jstor.alias("jstor"))


def render_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki citation text of each item."""
    return C.render_citations(citation_fields(spark, tables_dir))


def pnx_citation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported discovery records as citation template text (see ``write_citations``)."""
    return render_citations(spark, tables_dir)


def _articles(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "article_records")


def article_citation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of the article index as wiki template text, with journal, volume, issue and pages."""
    return A.cite_articles(P.parsed_records(_articles(spark, tables_dir)))


def articles_set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and reason of responses of the article index that can't be cited."""
    responses = _articles(spark, tables_dir)
    return P.load_pnx(responses)[1].union(A.untyped(P.parsed_records(responses)))


def write_article_citations(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the citations as text, a blank line between items, and the list of responses set aside."""
    (article_citation_export(spark, tables_dir).orderBy("id").select("wikitext")
     .write.option("lineSep", "\r\n\r\n").text(f"{out_dir}/citations"))
    write_report(articles_set_aside(spark, tables_dir), f"{out_dir}/set_aside", "tsv", order_by=["id"])


def write_citations(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One text dataset of citation blocks in item order, blank line between items."""
    # Each text ends with CRLF; the line separator adds the blank line between items.
    (render_citations(spark, tables_dir).orderBy("item_id")
     .select(F.col("wikitext").alias("value"))
     .write.mode("overwrite").option("lineSep", "\r\n").text(out_dir))
