"""Publisher map: yearly output series and geocoded addresses.

Each publisher's rows are scattered through the source table; grouping by
name replaces the original sequential search.  Geocoding is an exact join
against a stored gazetteer snapshot, first on the full address, then on the
street without house numbers, then a default point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default point (longitude, latitude) for publishers the gazetteer misses.
DEFAULT_LONGITUDE = 9.2
DEFAULT_LATITUDE = 45.4
DEFAULT_PROVINCE = "MI"


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def yearly_series(publishers: DataFrame) -> DataFrame:
    """One row per publisher name: first-row attributes and the output series.

    The series keeps every row of the publisher in row_ord order; a missing
    count becomes '0'.
    """
    first = F.struct(
        F.col("CAP").alias("cap"),
        F.when(_empty(F.col("SiglaProvincia")), F.lit(DEFAULT_PROVINCE))
         .otherwise(F.col("SiglaProvincia")).alias("provincia"),
        F.regexp_replace("Collegamento", r"^https?://", "").alias("catalogo"),
        F.col("SitoWeb").alias("sito"),
        F.col("Comune").alias("citta"),
        F.col("Indirizzo").alias("indirizzo"))
    entry = F.struct(
        F.col("row_ord"),
        F.col("AnnoInizialeDiPubblicazione").alias("anno"),
        F.when(_empty(F.col("Documenti")), F.lit("0")).otherwise(F.col("Documenti")).alias("produzione"))
    agg = (publishers.groupBy(F.col("Editore").alias("name"))
           .agg(F.min_by(first, "row_ord").alias("a"),
                F.array_sort(F.collect_list(entry)).alias("series")))
    return agg.select(
        "name", "a.cap", "a.provincia", "a.catalogo", "a.sito", "a.citta", "a.indirizzo",
        F.transform("series", lambda e: F.struct(e["anno"].alias("anno"),
                                                 e["produzione"].alias("produzione"))).alias("produzione"))


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """One point per address: the entry with the largest latitude, then longitude."""
    point = F.struct("longitude", "latitude")
    return (gazetteer.groupBy("address")
            .agg(F.max_by(point, F.struct("latitude", "longitude")).alias("p"))
            .select("address", "p.longitude", "p.latitude"))


def _usable(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0)


def geocode(publishers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Editore, longitude, latitude, source ('full', 'via' or 'default')."""
    first = (publishers.groupBy("Editore")
             .agg(F.min_by(F.struct("Indirizzo", "CAP", "Comune"), "row_ord").alias("a")))
    tail = F.concat(F.lit(", "), F.col("a.CAP"), F.lit(", "), F.col("a.Comune"))
    keyed = first.select(
        "Editore",
        F.concat(F.col("a.Indirizzo"), tail).alias("full"),
        F.concat(F.regexp_replace(F.col("a.Indirizzo"), r"[0-9,]", ""), tail).alias("via"))
    points = gazetteer_points(gazetteer)
    full = points.select(F.col("address").alias("full"), F.col("longitude").alias("lon1"),
                         F.col("latitude").alias("lat1"))
    via = points.select(F.col("address").alias("via"), F.col("longitude").alias("lon2"),
                        F.col("latitude").alias("lat2"))
    j = keyed.join(full, "full", "left").join(via, "via", "left")
    use1 = _usable(F.col("lon1"), F.col("lat1"))
    use2 = _usable(F.col("lon2"), F.col("lat2"))
    return j.select(
        "Editore",
        F.when(use1, F.col("lon1")).when(use2, F.col("lon2"))
         .otherwise(F.lit(DEFAULT_LONGITUDE)).alias("longitude"),
        F.when(use1, F.col("lat1")).when(use2, F.col("lat2"))
         .otherwise(F.lit(DEFAULT_LATITUDE)).alias("latitude"),
        F.when(use1, F.lit("full")).when(use2, F.lit("via")).otherwise(F.lit("default")).alias("source"))


def output_totals(publishers: DataFrame) -> DataFrame:
    """Publishers and documents per (town, year); non-numeric counts are 0."""
    docs = F.when(F.col("Documenti").rlike(r"^[0-9]+$"), F.col("Documenti").try_cast("long")).otherwise(F.lit(0))
    return (publishers.filter(~_empty(F.col("AnnoInizialeDiPubblicazione")))
            .groupBy("Comune", F.col("AnnoInizialeDiPubblicazione").alias("year"))
            .agg(F.countDistinct("Editore").alias("publishers"),
                 F.sum(docs).cast("long").alias("documents")))


def publisher_map(publishers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Yearly series joined with coordinates, one row per publisher."""
    coords = geocode(publishers, gazetteer).select(
        F.col("Editore").alias("name"), "longitude", "latitude")
    return yearly_series(publishers).join(coords, "name", "left")
