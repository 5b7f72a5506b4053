"""Pairs of headings that differ by one character.

Two such headings become equal when the right character is left out of the
longer one, or out of both at the same place.  So every heading is listed
under a key for each place left out, and close headings meet by equality of
keys.  No heading is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def close_headings(headings: DataFrame, group: str, text: str, count: str) -> DataFrame:
    """Pairs of ``text`` in the same ``group`` that one insertion, removal or replacement turns into each other.

    ``headings`` are distinct in group and text.  Returns group, text,
    other_text, count and other_count, the smaller text first.
    """
    named = headings.select(F.col(group).alias("g"), F.col(text).alias("t"), F.col(count).alias("n"))
    # Only keys travel; texts join again for the few pairs that are found.
    place = F.explode(F.sequence(F.lit(1), F.length("t"))).alias("at")
    without = F.concat(F.substr("t", F.lit(1), F.col("at") - 1), F.substr("t", F.col("at") + 1))
    of = F.xxhash64("g", "t")
    cut = named.select("g", "t", place).select("g", of.alias("id"), F.xxhash64("g", without).alias("key"), "at",
                                              # Leaving out any letter of a run gives the same text: once will do.
                                              (F.substr("t", F.col("at"), F.lit(1)) != F.substr("t", F.col("at") + 1, F.lit(1))).alias("ends_run"))
    whole = named.select("g", of.alias("id2"), of.alias("key"))
    longer = cut.filter("ends_run").join(whole, ["g", "key"]).select("g", "id", "id2")
    other = cut.select("g", "key", "at", F.col("id").alias("id2"))
    replaced = cut.join(other, ["g", "key", "at"]).filter("id < id2").select("g", "id", "id2")
    pairs = longer.union(replaced).distinct()
    left = named.select(of.alias("id"), "t", "n")
    right = named.select(of.alias("id2"), F.col("t").alias("t2"), F.col("n").alias("n2"))
    found = pairs.join(left, "id").join(right, "id2").filter(F.levenshtein("t", "t2") == 1)
    swapped = F.col("t2") < F.col("t")
    pick = lambda a, b: F.when(swapped, F.col(b)).otherwise(F.col(a))
    return found.select(F.col("g").alias(group), pick("t", "t2").alias(text), pick("t2", "t").alias(f"other_{text}"),
                        pick("n", "n2").alias(count), pick("n2", "n").alias(f"other_{count}"))
