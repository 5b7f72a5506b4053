"""Publisher map jobs: yearly series, geocoding, totals and the nested JSON map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators import publishers as L
from scriptorium.sources.sinks import write_report
from scriptorium.sources.tables import load_table


def _tables(spark, tables_dir):
    return load_table(spark, tables_dir, "publishers"), load_table(spark, tables_dir, "gazetteer")


def publisher_yearly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per publisher with first-row attributes and its yearly series."""
    return L.yearly_series(load_table(spark, tables_dir, "publishers"))


def geocode_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each publisher by full address, street, or default point."""
    return L.geocode(*_tables(spark, tables_dir))


def publisher_output_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers and documents per town and year."""
    return L.output_totals(load_table(spark, tables_dir, "publishers"))


def publisher_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoded publisher map, one nested row per publisher."""
    return L.publisher_map(*_tables(spark, tables_dir))


def write_publisher_map(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the map as nested JSON Lines, ordered by name."""
    write_report(publisher_map_export(spark, tables_dir), out_path, "json", order_by=["name"])


# --- DuckDB reference SQL ------------------------------------------------------

PUBLISHER_YEARLY_SERIES_SQL = r"""
SELECT Editore AS name,
       arg_min(CAP, row_ord) AS cap,
       arg_min(CASE WHEN SiglaProvincia IS NULL OR SiglaProvincia = '' THEN 'MI' ELSE SiglaProvincia END, row_ord) AS provincia,
       arg_min(regexp_replace(Collegamento, '^https?://', ''), row_ord) AS catalogo,
       arg_min(SitoWeb, row_ord) AS sito,
       arg_min(Comune, row_ord) AS citta,
       arg_min(Indirizzo, row_ord) AS indirizzo,
       list({'anno': AnnoInizialeDiPubblicazione,
             'produzione': CASE WHEN Documenti IS NULL OR Documenti = '' THEN '0' ELSE Documenti END}
            ORDER BY row_ord) AS produzione
FROM publishers GROUP BY Editore"""

GEOCODE_CTE = r"""
firsts AS (
  SELECT Editore,
         arg_min(Indirizzo || ', ' || CAP || ', ' || Comune, row_ord) AS "full",
         arg_min(regexp_replace(Indirizzo, '[0-9,]', '', 'g') || ', ' || CAP || ', ' || Comune, row_ord) AS via
  FROM publishers GROUP BY Editore
),
points AS (
  SELECT address, longitude, latitude FROM (
    SELECT *, row_number() OVER (PARTITION BY address
                                 ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM gazetteer) WHERE rn = 1
),
coded AS (
  SELECT f.Editore,
         (g1.longitude IS NOT NULL AND g1.latitude IS NOT NULL AND g1.longitude != 0 AND g1.latitude != 0) AS ok1,
         (g2.longitude IS NOT NULL AND g2.latitude IS NOT NULL AND g2.longitude != 0 AND g2.latitude != 0) AS ok2,
         g1.longitude AS lon1, g1.latitude AS lat1, g2.longitude AS lon2, g2.latitude AS lat2
  FROM firsts f LEFT JOIN points g1 ON g1.address = f."full" LEFT JOIN points g2 ON g2.address = f.via
),
geocoded AS (
  SELECT Editore,
         CASE WHEN ok1 THEN lon1 WHEN ok2 THEN lon2 ELSE 9.2 END AS longitude,
         CASE WHEN ok1 THEN lat1 WHEN ok2 THEN lat2 ELSE 45.4 END AS latitude,
         CASE WHEN ok1 THEN 'full' WHEN ok2 THEN 'via' ELSE 'default' END AS source
  FROM coded
)"""

GEOCODE_PUBLISHERS_SQL = f"WITH {GEOCODE_CTE} SELECT * FROM geocoded"

PUBLISHER_OUTPUT_TOTALS_SQL = r"""
SELECT Comune, AnnoInizialeDiPubblicazione AS year, count(DISTINCT Editore)::BIGINT AS publishers,
       sum(CASE WHEN regexp_full_match(Documenti, '[0-9]+') THEN Documenti::BIGINT ELSE 0 END)::BIGINT AS documents
FROM publishers
WHERE AnnoInizialeDiPubblicazione IS NOT NULL AND AnnoInizialeDiPubblicazione != ''
GROUP BY Comune, AnnoInizialeDiPubblicazione"""

PUBLISHER_MAP_EXPORT_SQL = f"""WITH {GEOCODE_CTE}, series AS ({PUBLISHER_YEARLY_SERIES_SQL})
SELECT s.*, g.longitude, g.latitude FROM series s LEFT JOIN geocoded g ON g.Editore = s.name"""
