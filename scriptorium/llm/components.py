"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes, a number of rounds that
    grows with the logarithm of the longest path: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Both are an aggregation and a join, so a node with very many links is
    split like any skewed key.  Nodes without links are absent.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = larger.filter("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select("b", "m").filter("b <> m").union(least.select("a", "m"))
        edges = materialize(smaller.toDF("a", "b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
