"""Catalogue quality reports for cataloguers.

``catalog_tag_usage`` shows, per effective tag, how many field rows and
records use it and how many rows carry a correction of the tag or the
content.  ``exclusion_flag_review`` lists every non-empty exclusion flag
value with its row count and whether it actually excludes rows (only '1'
does), so near-miss values such as ' 1' or 'si' are caught.
``geocode_coverage`` counts publishers per province and geocoding source.
Each is one scan and one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.columns import first_nonblank
from scriptorium.operators import publishers as L
from scriptorium.operators import records as R
from scriptorium.sources.tables import load_table


def _changed(corrected: str, original: str):
    c = F.col(corrected)
    return c.isNotNull() & (c != "") & ~c.eqNullSafe(F.col(original))


def catalog_tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tag, rows, records, corrected_tag, corrected_content over kept export rows."""
    rows = R.check_export_columns(load_table(spark, tables_dir, "field_rows"))
    kept = rows.filter(~F.col("Escludere").eqNullSafe("1"))
    tag = first_nonblank("CodiceCampo", "CodiceCampoOriginale")
    return (kept.filter(tag.isNotNull())
            .groupBy(tag.alias("tag"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.nullif("NumeroDiControllo", F.lit(""))).alias("records"),
                 F.count(F.when(_changed("CodiceCampo", "CodiceCampoOriginale"), 1)).alias("corrected_tag"),
                 F.count(F.when(_changed("Sottocampi", "SottocampiOriginali"), 1)).alias("corrected_content")))


def exclusion_flag_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flag, rows, excludes: every non-empty exclusion flag value."""
    rows = R.check_export_columns(load_table(spark, tables_dir, "field_rows"))
    return (rows.filter(F.col("Escludere").isNotNull() & (F.col("Escludere") != ""))
            .groupBy(F.col("Escludere").alias("flag"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("excludes", F.col("flag") == "1"))


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """provincia, source, publishers: how publishers were placed on the map."""
    pubs = load_table(spark, tables_dir, "publishers")
    coded = L.geocode(pubs, load_table(spark, tables_dir, "gazetteer"))
    series = L.yearly_series(pubs).select(F.col("name").alias("Editore"), "provincia")
    return (coded.join(series, "Editore")
            .groupBy("provincia", "source")
            .agg(F.count(F.lit(1)).alias("publishers")))


# --- DuckDB reference SQL ------------------------------------------------------

CATALOG_TAG_USAGE_SQL = """
SELECT coalesce(nullif(CodiceCampo, ''), nullif(CodiceCampoOriginale, '')) AS tag,
       count(*)::BIGINT AS rows,
       count(DISTINCT nullif(NumeroDiControllo, ''))::BIGINT AS records,
       count(*) FILTER (WHERE CodiceCampo IS NOT NULL AND CodiceCampo != ''
                        AND CodiceCampo IS DISTINCT FROM CodiceCampoOriginale)::BIGINT AS corrected_tag,
       count(*) FILTER (WHERE Sottocampi IS NOT NULL AND Sottocampi != ''
                        AND Sottocampi IS DISTINCT FROM SottocampiOriginali)::BIGINT AS corrected_content
FROM field_rows
WHERE Escludere IS DISTINCT FROM '1'
  AND coalesce(nullif(CodiceCampo, ''), nullif(CodiceCampoOriginale, '')) IS NOT NULL
GROUP BY 1"""

EXCLUSION_FLAG_REVIEW_SQL = """
SELECT Escludere AS flag, count(*)::BIGINT AS rows, Escludere = '1' AS excludes
FROM field_rows WHERE Escludere IS NOT NULL AND Escludere != '' GROUP BY Escludere"""


def geocode_coverage_sql() -> str:
    from scriptorium.plans.publishers import GEOCODE_CTE, PUBLISHER_YEARLY_SERIES_SQL
    return f"""WITH {GEOCODE_CTE}, series AS ({PUBLISHER_YEARLY_SERIES_SQL})
SELECT s.provincia, g.source, count(*)::BIGINT AS publishers
FROM geocoded g JOIN series s ON s.name = g.Editore GROUP BY s.provincia, g.source"""


GEOCODE_COVERAGE_SQL = geocode_coverage_sql()
