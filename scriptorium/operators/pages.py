"""Extraction from stored catalogue, incunabula, manuscript and search pages.

Each page is one row with the array of its elements (``functions.html``).
The extractors below are column expressions over that array, so they need no
shuffle: an element's descendants are the slice of the array after it, up to
its last descendant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions import html
from scriptorium.sources.stored import strip_whitespace

# Marker of books held by the external archive, found in any metadata cell.
ARCHIVE_MARK = "CaSfIA"


def page_dom(pages: DataFrame) -> DataFrame:
    """id and elements of each page (see ``functions.html``)."""
    return pages.select("id", "html").mapInArrow(html.page_elements, html.DOM_SCHEMA)


def has_class(element: Column, name: str) -> Column:
    return F.array_contains(element["classes"], name)


def inside(outer: Column) -> Column:
    """The descendants of an element, at any depth."""
    return F.slice(F.col("elements"), outer["node"] + 1, outer["last"] - outer["node"])


def within_any(element: Column, outer: Column) -> Column:
    """Whether the element is a descendant of one of the elements ``outer``."""
    return F.exists(outer, lambda o: (element["node"] > o["node"]) & (element["node"] <= o["last"]))


def tagged(elements: Column, tag: str) -> Column:
    return F.filter(elements, lambda e: e["tag"] == tag)


def cells(row: Column) -> Column:
    """The cells of a table row, without those of tables nested in it."""
    return F.filter(inside(row), lambda e: e["tag"].isin("td", "th") & (e["parent"] == row["node"]))


def metadata_rows(dom: DataFrame) -> DataFrame:
    """pid, ord, label, code, value of the rows of each page's first 'meta' table.

    Five-cell rows with a label start a field; rows with an empty first
    cell continue the previous field (value in the third cell); two-cell
    rows are control rows.
    """
    table = F.get(F.filter("elements", lambda e: (e["tag"] == "table") & has_class(e, "meta")), 0)
    tables = dom.withColumn("table", table).filter(F.col("table").isNotNull())
    trs = F.filter(inside(F.col("table")), lambda e: (e["tag"] == "tr") & (e["parent"] == F.col("table.node")))
    rows = tables.select("id", F.transform(trs, lambda row: F.transform(cells(row), lambda c: c["text"])).alias("rows"))

    def starts_field(c: Column) -> Column:
        return (F.get(c, 0) != "") & (F.size(c) == 5)
    starts = F.filter(F.transform("rows", lambda c, i: F.when(starts_field(c), i)), lambda i: i.isNotNull())
    each = (rows.withColumn("starts", starts)
            .select("id", "rows", "starts", F.posexplode("rows").alias("at", "c")))
    latest = F.array_max(F.filter("starts", lambda i: i <= F.col("at")))
    each = each.select("id", "at", "c", F.get("rows", latest).alias("field"))
    c, first = F.col("c"), F.get("c", 0)
    starts, cont = starts_field(c), first == ""
    control = (first != "") & (F.size(c) == 2)
    return each.select(
        F.col("id").alias("pid"), (F.col("at") + 1).alias("ord"),
        F.when(starts | control, first).when(cont, F.get("field", 0)).alias("label"),
        F.when(starts | cont, F.get("field", 3)).alias("code"),
        F.when(starts, F.get(c, 4)).when(cont, F.get(c, 2)).when(control, F.get(c, 1)).alias("value"))


def descriptive_metadata(rows: DataFrame) -> DataFrame:
    """One descriptive record per page from its labelled rows.

    Title falls back from uniform title to main uniform title to main
    title; the full title from the preferred citation to the title; the
    author from the personal name to the added personal name ($a).  Place,
    publisher and year are the imprint row and the next two rows;
    dimensions sit two rows after the physical description.
    """
    by_page = Window.partitionBy("pid").orderBy("ord")
    r = rows.withColumns({"next1": F.lead("value", 1).over(by_page),
                          "next2": F.lead("value", 2).over(by_page)})

    def first(label: str, col: str = "value", code: str | None = None) -> Column:
        hit = F.col("label") == label
        if code:
            hit = hit & (F.col("code") == code)
        return F.min_by(F.when(hit, F.col(col)), F.when(hit, F.col("ord")))

    def listed(*labels: str) -> Column:
        hit = F.col("label").isin(*labels) & F.col("value").isNotNull()
        return F.transform(F.array_sort(F.collect_list(F.when(hit, F.struct("ord", "value")))),
                           lambda x: x["value"])

    agg = r.groupBy("pid").agg(
        first("Uniform Title").alias("uniform_title"),
        first("Main Uni Title").alias("main_uniform_title"),
        first("Main Title").alias("main_title"),
        first("Pref. Cit. Note").alias("citation"),
        first("Language Code").alias("language"),
        first("Personal Name", code="a").alias("personal_name"),
        first("A.E. Pers. Name", code="a").alias("added_name"),
        first("Imprint").alias("place"),
        first("Imprint", "next1").alias("publisher"),
        first("Imprint", "next2").alias("year"),
        listed("Local subject", "Capt. Supp.Mat.").alias("subjects"),
        listed("Subject-Top.Trm", "Indx Term Unco").alias("subject_tree"),
        first("Fixed Data").alias("fixed_data"),
        first("751").alias("geographic_name"),
        first("Physical Des.").alias("medium"),
        first("Physical Des.", "next2").alias("dimensions"),
        listed("General Note").alias("notes"),
        first("System No.").alias("system_no"),
        first("Control No.").alias("control_no"),
        first("Other ID").alias("other_id"),
        first("LDR").alias("leader"),
        F.bool_or(F.coalesce(F.col("value").contains(ARCHIVE_MARK), F.lit(False))
                  | F.coalesce(F.col("label").contains(ARCHIVE_MARK), F.lit(False))).alias("in_archive"))
    title = F.coalesce("uniform_title", "main_uniform_title", "main_title")
    title = F.trim(F.regexp_replace(F.regexp_replace(title, r"[\r\n]+", ""), " +", " "))
    return agg.select(
        "pid", title.alias("title"), F.coalesce("citation", title).alias("full_title"), "language",
        F.coalesce("personal_name", "added_name").alias("author"), "place", "publisher", "year",
        "subjects", "subject_tree",
        F.nullif(F.regexp_extract("fixed_data", r"s([0-9]{4})", 1), F.lit("")).alias("fixed_year"),
        "geographic_name", "medium", "dimensions", "notes",
        F.coalesce("system_no", "control_no").alias("system_no"),
        "in_archive",
        F.when(F.col("in_archive"), F.trim(F.regexp_replace("other_id", ARCHIVE_MARK, ""))).alias("archive_id"),
        "leader")


def extract_links(dom: DataFrame, rule: str = "") -> DataFrame:
    """id, rank, href, text of each anchor whose href contains ``rule``."""
    anchors = F.filter("elements", lambda e: (e["tag"] == "a") & e["href"].contains(rule))
    return dom.select("id", F.posexplode(anchors).alias("at", "a")).select(
        "id", (F.col("at") + 1).alias("rank"), "a.href", strip_whitespace(F.col("a.text")).alias("text"))


def holdings(dom: DataFrame) -> DataFrame:
    """id, pos, location: display-content spans in display-line divs that follow
    a 'Holdings' h3 among its siblings."""
    heads = F.filter("elements", lambda e: (e["tag"] == "h3") & (e["text"] == "Holdings"))
    lines = F.filter("elements", lambda e: (e["tag"] == "div") & has_class(e, "display-line") & F.exists(
        "heads", lambda h: (h["parent"] == e["parent"]) & (h["node"] < e["node"])))
    spans = F.filter(tagged(F.col("elements"), "span"),
                     lambda e: has_class(e, "display-content") & within_any(e, F.col("lines")))
    return (dom.withColumn("heads", heads).withColumn("lines", lines)
            .select("id", F.posexplode(spans).alias("at", "span"))
            .select("id", (F.col("at") + 1).alias("pos"), F.col("span.text").alias("location")))


def manuscripts(dom: DataFrame, low: int = 1, high: int = 8636) -> DataFrame:
    """n, location, shelfmark, flag of the manuscript pages ms<low>..ms<high>."""
    n = F.regexp_extract("id", r"^ms([0-9]+)$", 1).try_cast("int")
    rows = F.transform(tagged(F.col("elements"), "tr"), cells)

    def labelled(label: str) -> Column:
        return F.get(F.filter("rows", lambda c: F.get(c, 0)["text"] == label), 0)
    found = (dom.select(n.alias("n"), "elements").filter(F.col("n").between(low, high))
             .withColumn("rows", rows)
             .select("n", "elements", labelled("LOCATION").alias("location"), labelled("MANUSCRIPT").alias("shelfmark")))
    content = inside(F.get("location", 1))
    linked = F.filter(tagged(content, "span"), lambda e: within_any(e, tagged(content, "a")))
    return found.select(
        "n", strip_whitespace(F.get(linked, 0)["text"]).alias("location"),
        F.get("shelfmark", 1)["text"].alias("shelfmark"),
        F.when(F.col("location").isNull() | F.col("shelfmark").isNull(), F.lit("missing_label")).alias("flag"))


def doc_id(url: Column) -> Column:
    return F.nullif(F.regexp_extract(url, r"[?&](?:docId|doc)=([^&#]*)", 1), F.lit(""))


def search_hits(dom: DataFrame) -> DataFrame:
    """id, page_kind, pos, title, url, doc_id of the titled, deduplicated hits."""
    def hit(kind: str, title: Column, url: Column) -> Column:
        return F.struct(F.lit(kind).alias("page_kind"), strip_whitespace(title).alias("title"), url.alias("url"))

    def result(e: Column) -> Column:
        links = tagged(inside(e), "a")
        title = F.get(F.filter(links, lambda a: within_any(a, tagged(inside(e), "h2"))), 0)
        details = F.get(F.filter(links, lambda a: has_class(a, "details")), 0)
        return hit("multiple", title["text"], F.coalesce(details["href"], title["href"]))

    def record(e: Column) -> Column:
        return hit("single", F.get(tagged(inside(e), "h1"), 0)["text"], F.get(tagged(inside(e), "a"), 0)["href"])

    results = F.transform(F.filter("elements", lambda e: has_class(e, "result")), result)
    records = F.transform(F.filter("elements", lambda e: has_class(e, "record")), record)
    found = dom.select("id", F.filter(results, lambda h: h["title"] != "").alias("results"), records.alias("records"))
    urls = F.col("results.url")
    firsts = F.filter("results", lambda h, i: h["url"].isNull() | (F.array_position(urls, h["url"]) == i + 1))
    return (found.select("id", F.posexplode(F.concat(firsts, "records")).alias("at", "hit"))
            .select("id", "hit.page_kind", (F.col("at") + 1).alias("pos"), "hit.title", "hit.url",
                    doc_id(F.col("hit.url")).alias("doc_id")))
