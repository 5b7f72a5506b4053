"""Global order and interval lookups for groups of any size.

A window over a group puts the whole group in one task.  Here rows are sorted
over range partitions instead, which cut a large group anywhere, and get their
place in the order from the partitions' row counts.  Places are plain numbers,
so later steps can meet by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.session import materialize

# Each level of an interval's pieces is so many times longer than the one below.
FAN_OUT = 16


def with_place(df: DataFrame, order: list[str], place: str = "place") -> DataFrame:
    """``df``, stored in the order of the columns ``order``, with each row's place in it from 0."""
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(in_order.withColumn("_at", F.monotonically_increasing_id()))
    # The number holds the partition above 33 bits for the row in it.
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    starts, total = [], 0
    for part, rows in sorted(map(tuple, stored.groupBy("_part").count().collect())):  # one row for each partition
        starts.append((part, total))
        total += rows
    starts = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (stored.join(starts, "_part").withColumn(place, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_at", "_start"))


def _pieces(first: Column, last: Column, levels: int) -> Column:
    """The interval's places in the fewest aligned pieces: structs of level and number."""
    def at_level(level: int) -> Column:
        size, above = FAN_OUT ** level, FAN_OUT ** (level + 1)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        high_start, high_end = F.ceil(first / above) * FAN_OUT, F.floor((last + 1) / above) * FAN_OUT
        longer = (high_start < high_end) if level + 1 < levels else F.lit(False)
        run = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
        numbers = F.when(longer, F.concat(run(start, high_start), run(high_end, end))).otherwise(run(start, end))
        return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("number")))
    return F.concat(*[at_level(level) for level in range(levels)])


def earliest_cover(points: DataFrame, intervals: DataFrame, value: str) -> DataFrame:
    """``points`` (with ``place``) inside some interval, with the smallest ``value`` of those around them.

    ``intervals`` have first, last and ``value``.  An interval is cut into
    aligned pieces, a few for each level of length, and a point looks up the
    piece around it at each level.  So rows grow with points and intervals and
    not with the pairs of both, however intervals nest or cross.
    """
    most = intervals.agg(F.max("last")).first()[0]
    levels = 1
    while FAN_OUT ** levels <= (most or 0):
        levels += 1
    pieces = (intervals.select(value, F.explode(_pieces(F.col("first"), F.col("last"), levels)).alias("p"))
              .groupBy("p.level", "p.number").agg(F.min(value).alias(value)))
    around = F.array(*[F.struct(F.lit(level).alias("level"), F.floor(F.col("place") / FAN_OUT ** level).alias("number"))
                       for level in range(levels)])
    found = (points.select("place", F.explode(around).alias("p")).select("place", "p.*").join(pieces, ["level", "number"])
             .groupBy("place").agg(F.min(value).alias(value)))
    return points.join(found, "place")
