"""Distributed iterative graph steps: parent chains and connected components.

Both run as a short loop of joins and aggregations on the executors; the
driver only reads a row count per iteration to decide when to stop.  Each
iteration's state is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import materialize as _cut


def follow_parents(nodes: DataFrame, edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Walk each node's parent chain to its top.

    ``edges`` has at most one parent per node.  Returns (node_col, top,
    depth): top is the first ancestor without a parent and depth the number
    of steps; if the chain revisits a node, top is NULL and depth counts the
    distinct nodes visited after the start.

    Every node jumps to where its ancestor has already jumped, so a chain's
    walk doubles in each round.  Chains still open after as many rounds as
    the number of links needs lead into a cycle and are walked link by link.
    """
    links = _cut(edges.select(F.col(node_col).alias("_n"), F.col(parent_col).alias("_p")))
    start = nodes.select(F.col(node_col).alias("start")).distinct()
    inner = links.select(F.col("_n").alias("_inner"))
    jumps = _cut(links.join(inner, F.col("_p") == F.col("_inner"), "left").select(
        "_n", F.col("_p").alias("to"), F.lit(1).alias("steps"), F.col("_inner").isNull().alias("done")))
    rounds = links.count().bit_length()
    while rounds and jumps.filter("not done").limit(1).count():
        rounds -= 1
        ahead = jumps.select(F.col("_n").alias("via"), F.col("to").alias("to2"), F.col("steps").alias("steps2"),
                             F.col("done").alias("done2"))
        going = jumps.filter("not done").join(ahead, F.col("to") == F.col("via")).select(
            "_n", F.col("to2").alias("to"), (F.col("steps") + F.col("steps2")).alias("steps"), F.col("done2").alias("done"))
        jumps = _cut(jumps.filter("done").union(going))
    found = start.join(jumps, start["start"] == jumps["_n"], "left")
    out = found.filter(F.coalesce("done", F.lit(True))).select(
        F.col("start").alias(node_col), F.coalesce("to", "start").alias("top"),
        F.coalesce("steps", F.lit(0)).cast("int").alias("depth"))
    active = _cut(found.filter("not done").select("start").join(links, F.col("start") == F.col("_n"))
                  .select("start", F.col("_p").alias("cur"), F.array("_p").alias("visited")))
    while active.limit(1).count():
        ahead = active.join(links, F.col("cur") == F.col("_n"))
        again = F.array_contains("visited", F.col("_p"))
        out = out.union(ahead.filter(again).select("start", F.lit(None).cast(start.schema["start"].dataType),
                                                   F.size("visited")))
        active = _cut(ahead.filter(~again).select("start", F.col("_p").alias("cur"),
                                                  F.concat("visited", F.array("_p")).alias("visited")))
    return out


def connected_components(nodes: DataFrame, memberships: DataFrame, node_col: str,
                         token_col: str) -> DataFrame:
    """Connected components of nodes linked through shared tokens.

    ``memberships`` is (node, token): two nodes sharing a token are linked.
    Min-label propagation through the tokens: each pass takes, per token,
    the smallest label of its nodes and, per node, the smallest label of
    its tokens.  Aggregations are partial (map-side), so a token shared by
    a huge number of nodes costs one small partial row per partition.
    Returns (node_col, component) with component = smallest node id.
    """
    m = memberships.select(F.col(node_col).alias("n"), F.col(token_col).alias("t")).distinct()
    m = _cut(m)
    labels = _cut(nodes.select(F.col(node_col).alias("n")).distinct()
                  .withColumn("label", F.col("n")))
    while True:
        tok = m.join(labels, "n").groupBy("t").agg(F.min("label").alias("tl"))
        best = m.join(tok, "t").groupBy("n").agg(F.min("tl").alias("nl"))
        new = (labels.join(best, "n", "left")
               .select("n", F.least("label", F.coalesce("nl", "label")).alias("label2"),
                       (F.col("nl") < F.col("label")).alias("changed")))
        new = _cut(new)
        changed = new.filter("changed").limit(1).count()
        labels = new.select("n", F.col("label2").alias("label"))
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node_col), F.col("label").alias("component"))
