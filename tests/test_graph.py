"""Parent chains and connected components on small hand-built graphs."""

from scriptorium.operators.graph import connected_components, follow_parents


def test_parent_chains_with_cycles(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDEF"], "id string")
    # A -> B -> A is a cycle; C enters it; D -> E -> F is a plain chain.
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("C", "A"), ("D", "E"), ("E", "F")],
                                  "id string, parent string")
    got = {r.id: (r.top, r.depth) for r in follow_parents(nodes, edges, "id", "parent").collect()}
    assert got == {"A": (None, 2), "B": (None, 2), "C": (None, 2), "D": ("F", 2), "E": ("F", 1), "F": ("F", 0)}


def test_long_parent_chain(spark):
    from pyspark.sql import functions as F
    nodes = spark.range(12_001).select(F.col("id").cast("string").alias("id"))
    edges = spark.range(12_000).select(F.col("id").cast("string").alias("id"), (F.col("id") + 1).cast("string").alias("parent"))
    rows = follow_parents(nodes, edges, "id", "parent").collect()
    assert {r.top for r in rows} == {"12000"} and all(r.depth == 12_000 - int(r.id) for r in rows)


def test_components_through_shared_tokens(spark):
    nodes = spark.createDataFrame([(n,) for n in ["a1", "a2", "a3", "a4", "a5"]], "id string")
    links = spark.createDataFrame([("a1", "x"), ("a2", "x"), ("a2", "y"), ("a3", "y"), ("a5", "z")],
                                  "id string, token string")
    got = {r.id: r.component for r in connected_components(nodes, links, "id", "token").collect()}
    assert got == {"a1": "a1", "a2": "a1", "a3": "a1", "a4": "a4", "a5": "a5"}
