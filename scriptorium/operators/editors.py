"""Editors over time: working sessions, active editors of any period, and whom to invite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A longer pause ends a session.
PAUSE = "interval 1 hour"
# Size of the sketches of distinct editors: 2^14 registers, a standard error of 0.8 %.
SKETCH_SIZE = 14
ACTIVE_DAYS = 30


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join the runs of each key that follow one another without a pause."""
    before = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") > reached + F.expr(PAUSE), F.lit(True))
    return (runs.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(before))
            .groupBy(*keys, "_run").agg(
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.sum("revisions").alias("revisions"), F.array_distinct(F.flatten(F.collect_set("sites"))).alias("sites"))
            .drop("_run"))


def editing_sessions(revisions: DataFrame) -> DataFrame:
    """user, started_at, ended_at, revisions and sites of each run of work without a pause of over an hour.

    Runs are found per day first.  A day has few of them, so even a bot with
    a large share of all revisions brings a short list to the second step.
    """
    single = (revisions.filter("user is not null").dropDuplicates(["site", "revid"])
              .select("user", F.to_date("ts").alias("_day"), F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
                      F.lit(1).cast("long").alias("revisions"), F.array("site").alias("sites")))
    whole = _merge_runs(_merge_runs(single, ["user", "_day"]).drop("_day"), ["user"])
    return whole.withColumn("sites", F.size("sites").cast("long"))


def daily_editors(revisions: DataFrame) -> DataFrame:
    """site, day and a mergeable sketch of the distinct editors of that day."""
    return (revisions.filter("user is not null").groupBy("site", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("user", SKETCH_SIZE).alias("editors")))


def editors_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """site and estimated distinct editors from the first to the last day, from daily summaries alone."""
    return (summaries.filter(F.col("day").between(first, last)).groupBy("site")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("editors")).cast("double").alias("editors_estimate")))


def active_editors(summaries: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """site, day and estimated distinct editors of the ``days`` days up to each day.

    Covers every day from a site's first to its last, with 0 where nobody was active.
    """
    ends = summaries.groupBy("site").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = ends.select("site", "last", F.explode(F.sequence("first", "last")).alias("day"))
    # Each day's summary counts for the days after it too.
    counted = summaries.select("site", "editors", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    estimate = counted.groupBy("site", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("editors")).alias("n"))
    return every.join(estimate, ["site", "day"], "left").select(
        "site", "day", F.coalesce("n", F.lit(0)).cast("double").alias("editors_estimate"))


def page_invitations(sitelinks: DataFrame, sites: DataFrame, revisions: DataFrame, blocks: DataFrame,
                     selected: DataFrame) -> DataFrame:
    """qid, dbname and editors to invite for each entity that a wiki lacks.

    ``selected`` are substantial revisions with their title.  An entity's
    authors can be invited to the wikis they have edited, unless blocked there.
    """
    wikis = sites.filter("not special").select("dbname", F.col("url").alias("site")).distinct()
    links = sitelinks.select("qid", "dbname", "title").distinct().join(wikis, "dbname")
    authors = links.join(selected.select("site", "title", "user").distinct(), ["site", "title"]).select("qid", "user").distinct()
    visible = F.col("user").isNotNull() & ~F.coalesce("userhidden", F.lit(False))
    active = (revisions.filter(visible).select("site", "user").distinct()
              .join(blocks.select("site", "user"), ["site", "user"], "left_anti").join(wikis, "site").select("user", "dbname"))
    return (authors.join(active, "user").join(links.select("qid", "dbname"), ["qid", "dbname"], "left_anti")
            .groupBy("qid", "dbname").agg(F.sort_array(F.collect_set("user")).alias("editors")))
