"""Reverted revisions and the interval lookup below them."""

import datetime as dt
import random

import pytest

from scriptorium.operators.ordering import earliest_cover, with_place


def _undone(history):
    """revid -> (revid, user) of its first revert, for one page in order of (ts, revid)."""
    latest, found = {}, {}
    for i, (revid, user, sha1) in enumerate(history):
        if sha1 is not None:
            for undone, _, _ in history[latest.get(sha1, i) + 1:i]:
                found.setdefault(undone, (revid, user))
            latest[sha1] = i
    return found


def test_places_follow_the_order_over_all_partitions(spark):
    table = spark.range(5000).selectExpr("(id * 7919) % 5000 as a", "id % 3 as b").repartition(9)
    assert [r.place for r in with_place(table, ["a"]).orderBy("a").collect()] == list(range(5000))
    assert with_place(table.limit(0), ["a"]).collect() == []


def test_smallest_value_among_intervals_around_a_point(spark):
    rng = random.Random(2)
    spans = [(a := rng.randrange(5000), min(4999, a + rng.choice([0, 1, 15, 16, 300, 4999])), rng.randrange(1000)) for _ in range(80)]
    points = spark.range(5000).selectExpr("id as place")
    want = {p: min(v for a, b, v in spans if a <= p <= b) for p in range(5000) if any(a <= p <= b for a, b, _ in spans)}
    table = spark.createDataFrame(spans, "first long, last long, v long")
    assert {r.place: r.v for r in earliest_cover(points, table, "v").collect()} == want
    assert earliest_cover(points, table.limit(0), "v").collect() == []
