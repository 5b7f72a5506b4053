"""Near-duplicate vectors: all links of a cosine of 0.95 or more that binary codes find.

Vectors become binary codes by iterative quantisation: principal directions
of a bounded sample, turned until the signs of the coordinates lose least.
Pieces of several such codes are the keys of multi-index tables, where vectors
within a small Hamming distance meet by equality.  Vectors that meet are then
compared with their original values, so a link is never wrong.  The number of
tables follows from the piece's length and the recall asked for; the piece
grows with the logarithm of the number of vectors, so that a bucket holds few
strangers.

Equal vectors are compared once.  A bucket of very many different vectors is
cut into chunks, and every pair of chunks is a task of bounded size that
returns a count and a group for each vector, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.components import connected
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

LEAST_COSINE = 0.95
# Share of the pairs right at the least cosine that should meet in some table.
RECALL = 0.97
# The codes are learned from at most this many different vectors.
SAMPLE = 10_000
CODE_BITS = 64
TURNS = 20
# Different vectors of one bucket that are compared in one piece.
CHUNK = 2048

_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("label", pa.int64())])


def table_plan(vectors: int, least: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(bits of a key, number of tables) for so many vectors."""
    width = min(max(vectors, 2).bit_length() + 4, 31)
    same_side = 1 - math.acos(least) / math.pi  # chance that a random plane doesn't part two vectors
    return width, math.ceil(math.log(1 - recall) / math.log(1 - same_side ** width))


def learn_codes(sample: np.ndarray, codes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """(mean, projections): the signs of ``(x - mean) @ projection`` are a code.

    Each code starts from another random rotation.
    """
    rng = np.random.default_rng(7)
    mean = sample.mean(axis=0) if len(sample) > 1 else np.zeros(sample.shape[1])
    centred = sample - mean
    variances, directions = np.linalg.eigh(centred.T @ centred)
    telling = variances > 1e-9 * max(variances[-1], 1e-300)
    basis = directions[:, telling][:, -CODE_BITS:] if telling.any() else np.eye(sample.shape[1])[:, :CODE_BITS]
    reduced = centred @ basis
    projections = []
    for _ in range(codes):
        turn = np.linalg.qr(rng.normal(size=(basis.shape[1],) * 2))[0]
        for _ in range(TURNS):
            signs = np.where(reduced @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(reduced.T @ signs)
            turn = left @ right
        projections.append(basis @ turn)
    return mean, projections


def table_keys(vectors: np.ndarray, model: tuple[np.ndarray, list[np.ndarray]], width: int, tables: int) -> np.ndarray:
    """One key per vector and table: consecutive pieces of ``width`` bits of the codes."""
    mean, projections = model
    keys = []
    for projection in projections:
        bits = (vectors - mean) @ projection > 0
        size = min(width, bits.shape[1])
        for at in range(0, bits.shape[1] - size + 1, size):
            keys.append(bits[:, at:at + size] @ (np.int64(1) << np.arange(size, dtype=np.int64)))
    return np.stack(keys[:tables], axis=1).astype(np.int32)


def _classes(rows: DataFrame) -> DataFrame:
    """Different usable vectors: vec as stored, node (the smallest id) and copies (ids that have it)."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.forall("vec", number) & F.exists("vec", lambda x: x != 0)
    return (rows.filter(usable & F.col("vec_id").isNotNull())
            .groupBy("vec").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")))


def _unit(vec: str) -> F.Column:
    """The vector as doubles of length 1; the largest component is brought to 1 first, so no square overflows."""
    scaled = F.transform(F.array(F.array_max(F.transform(vec, lambda x: F.abs(x.cast("double"))))),
                         lambda most: F.transform(vec, lambda x: x.cast("double") / most))[0]
    return F.transform(F.array(scaled), lambda v: F.transform(F.array(F.sqrt(F.aggregate(
        v, F.lit(0.0), lambda total, x: total + x * x))), lambda size: F.transform(v, lambda x: x / size))[0])[0]


def _with_keys(classes: DataFrame, width: int, tables: int) -> DataFrame:
    """``classes`` (node, copies, unit) with dim and the table keys of each vector."""
    sample = classes.select("node", "unit").orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toArrow()
    lengths = pc.list_value_length(sample.column("unit")).to_numpy()
    codes = lambda dim: -(-tables // max(1, min(dim, CODE_BITS) // width))
    matrix = lambda column, dim: pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dim)
    # Few vectors don't show more directions than there are vectors, so pieces may be rarer than planned.
    models = {dim: learn_codes(matrix(sample.column("unit").combine_chunks().filter(pa.array(lengths == dim)), dim), codes(dim) * 2)
              for dim in np.unique(lengths).tolist()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("unit")).to_numpy(zero_copy_only=False)
            for dim in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == dim))
                if dim not in models:  # a length too rare for the sample
                    models[dim] = learn_codes(np.zeros((0, dim)), codes(dim) * 2)
                keys = table_keys(matrix(rows.column("unit"), dim), models[dim], width, tables)
                bounds = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.full(len(keys), dim, np.int32)), pa.ListArray.from_arrays(bounds, pa.array(keys.ravel()))],
                    [*rows.schema.names, "dim", "keys"])

    return classes.mapInArrow(encode, "node long, copies long, unit array<double>, dim int, keys array<int>")


def _grouped(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links a[i]-b[i] among ``size`` rows: the first row that a chain of links reaches from each."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(least: float):
    def compare(batch: pa.Table) -> pa.Table:
        """Links among the vectors that share a bucket; a pair counts in the first table where it meets only."""
        order = pc.sort_indices(batch, [(c, "ascending") for c in ("dim", "table", "key", "node")])
        batch = batch.take(order).combine_chunks()
        where = np.stack([batch.column(c).to_numpy() for c in ("dim", "table", "key")])
        starts = np.flatnonzero(np.concatenate(([True], (where[:, 1:] != where[:, :-1]).any(axis=0))))
        node, copies, chunk, a, b = (batch.column(c).to_numpy() for c in ("node", "copies", "chunk", "a", "b"))
        units, keys = batch.column("unit"), batch.column("keys")
        out = []
        for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            if last - first < 2:
                continue
            vectors = pc.list_flatten(units.slice(first, last - first)).to_numpy().reshape(last - first, -1)
            codes = pc.list_flatten(keys.slice(first, last - first)).to_numpy().reshape(last - first, -1)
            pairs = []
            for at in range(0, last - first, 1024):
                x, y = np.nonzero(vectors[at:at + 1024] @ vectors[at:].T >= least)
                pairs.append(np.stack((x, y))[:, x < y] + at)
            x, y = np.concatenate(pairs, axis=1)
            if a[first] != b[first]:  # two chunks of a large bucket: each has a task for its own pairs
                across = chunk[first + x] != chunk[first + y]
                x, y = x[across], y[across]
            for earlier in range(where[1, first]):
                new = codes[x, earlier] != codes[y, earlier]
                x, y = x[new], y[new]
            if len(x):
                size = last - first
                links = np.bincount(x, copies[first + y], size) + np.bincount(y, copies[first + x], size)
                linked = np.flatnonzero(links)
                out.append((node[first + linked], links[linked].astype(np.int64), node[first + _grouped(size, x, y)[linked]]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=_FOUND)
    return compare


def find_links(classes: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """node, links (copies of linked vectors) and label (a node of the same component) for ``classes``.

    ``classes`` are different vectors: node, copies and unit.  A node can have several rows.
    """
    count = classes.count()
    width, tables = table_plan(count, least, recall)
    coded = materialize(_with_keys(classes, width, tables))
    entries = coded.select("node", "dim", F.posexplode("keys").alias("table", "key"))
    bucket = ["dim", "table", "key"]
    shared = entries.groupBy(*bucket).agg(F.count("*").alias("size")).filter("size > 1")
    met = entries.join(shared, bucket).withColumn("chunks", F.ceil(F.col("size") / CHUNK))
    met = (met.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
           .withColumns({"a": F.least("chunk", "other"), "b": F.greatest("chunk", "other"),
                         "task": F.pmod(F.xxhash64(*bucket), F.lit(count // CHUNK + 1))}))
    return (met.join(coded.drop("dim"), "node")
            .select("task", "a", "b", "chunk", *bucket, "node", "copies", "unit", "keys")
            .groupBy("task", "a", "b").applyInArrow(_compare(least), "node long, links long, label long"))


def near_duplicates(rows: DataFrame, vector: str = "embedding", least: float = LEAST_COSINE,
                    recall: float = RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``rows`` (vec_id and a vector column).

    Vectors that are null, empty or zero or hold a null or a number that is
    not finite link with nothing, nor do rows without a vec_id or vectors of
    different lengths.  Rows that repeat an id and its vector count once as partners.
    """
    rows = rows.select("vec_id", F.col(vector).alias("vec"))
    classes = materialize(_classes(rows))
    found = materialize(find_links(classes.select("node", "copies", _unit("vec").alias("unit")), least, recall))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    known = (classes.join(links, "node", "left").join(components, "node", "left")
             .select("vec", "copies", "links", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    linked = F.when(F.col("vec_id").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    return rows.join(known, "vec", "left").select(
        "vec_id", F.coalesce(linked, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicates(load_table(spark, tables_dir, "embeddings"))
