"""Ranked search: the documents that match each query text best, exactly.

Documents are read once, into a sparse index of the queries' terms only.  Each
task then searches its part of the index with two trees.  A node of the
document tree has the largest impact of every term among its documents, a node
of the query tree the largest weight of every term among its queries.  The
product of the two bounds all scores between them, so a pair of nodes is left
as soon as that bound is below the weakest k-th score found so far by any query
in the node.  The tasks' best documents are merged by score.

Queries are handled in sets of bounded size, so what tasks receive doesn't
grow with either table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm.textbuffer import text_bytes, word_hashes
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

LISTED = 50
# Text of the queries that are searched for together.
QUERY_BYTES = 8 << 20

_HASHED_AT_ONCE = 1 << 20
_TREE_DOCS = 1024
_LEAF_DOCS = 32
_TREE_TERMS = 4096  # terms of the queries in one tree, unless a single query has more
_LEAF_QUERIES = 8
_FAN_OUT = 4
_SALTS = 64

_code = np.arange(256)
_IN_TERM = ((_code >= 0x30) & (_code < 0x3A)) | ((_code | 0x20) >= 0x61) & ((_code | 0x20) < 0x7B) | (_code >= 0x80)
_TERMS_ONLY = np.where(_IN_TERM, _code, 0x20).astype(np.uint8)

_INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A few texts at a time: the first one's number, all terms' hashes and their bounds per text.

    Terms are runs of ASCII letters and digits and all other characters
    beyond ASCII; A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _HASHED_AT_ONCE, "right")) - 1)
        at = offsets[first:last + 1]
        yield first, *word_hashes(_TERMS_ONLY[data[at[0]:at[-1]]], at - at[0])
        first = last


class Queries:
    """Query texts as sets of terms, numbered by their place in ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        per_text = [np.unique(hashes[a:b]) for _, hashes, bounds in _terms(texts) for a, b in zip(bounds[:-1], bounds[1:])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *per_text]))
        self.terms = [np.searchsorted(self.vocabulary, hashes) for hashes in per_text]


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (all terms, with repeats) and the vocabulary's terms in each document with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            for first, hashes, bounds in _terms(batch.column("text")):
                n = np.diff(bounds)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found = vocabulary[place] == hashes
                pairs = np.repeat(np.arange(len(n)), n)[found] * len(vocabulary) + place[found]
                pairs, counts = np.unique(pairs, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(n)), pa.array(n.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX)


class QueryNode:
    """Queries ``first`` to ``last`` of a tree, the terms that any of them has and their largest weights."""

    def __init__(self, weights: np.ndarray, first: int, last: int):
        self.first, self.last = first, last
        own = weights[first:last]
        self.terms = np.flatnonzero(own.max(axis=0))
        self.most = own[:, self.terms].max(axis=0)
        self.own = own[:, self.terms] if last - first <= _LEAF_QUERIES else None
        step = max(_LEAF_QUERIES, -(-(last - first) // _FAN_OUT))
        self.parts = [] if self.own is not None else [
            QueryNode(weights, at, min(at + step, last)) for at in range(first, last, step)]


class Search:
    """The best documents of each query so far, among those that ``add`` has seen."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, k: int):
        self.k = k
        self.scores = np.zeros((len(terms), k), np.int64)  # 0 is an empty place
        self.docs = np.full((len(terms), k), np.iinfo(np.int64).max)
        # Queries that share their commonest term, so those of one language, stand together.
        common = [int(t[np.argmin(weights[t])]) if len(t) else -1 for t in terms]
        self.trees = []
        chosen: list[int] = []
        columns: set[int] = set()
        for q in [*sorted((q for q in range(len(terms)) if len(terms[q])), key=lambda q: (common[q], q)), None]:
            if chosen and (q is None or len(columns | set(terms[q].tolist())) > _TREE_TERMS):
                used = np.array(sorted(columns))
                matrix = np.zeros((len(chosen), len(used)))
                for i, member in enumerate(chosen):
                    at = np.searchsorted(used, terms[member])
                    matrix[i, at] = weights[terms[member]]
                self.trees.append((np.array(chosen), used, QueryNode(matrix, 0, len(chosen))))
                chosen, columns = [], set()
            if q is not None:
                chosen.append(q)
                columns |= set(terms[q].tolist())

    def add(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents whose terms and impacts lie between ``bounds``."""
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        # Documents with the same heaviest term stand together: that parts languages and subjects.
        heaviest = np.full(len(ids), -1)
        last = np.lexsort((impacts, owner))[bounds[1:][np.diff(bounds) > 0] - 1]
        heaviest[owner[last]] = terms[last]
        order = np.argsort(heaviest, kind="stable")
        ids, row = ids[order], np.argsort(order)
        for queries, used, root in self.trees:
            place = np.minimum(np.searchsorted(used, terms), len(used) - 1)
            mine = used[place] == terms
            leaves = -(-len(ids) // _LEAF_DOCS)
            matrix = np.zeros((leaves * _LEAF_DOCS, len(used)))
            matrix[row[owner[mine]], place[mine]] = impacts[mine]
            levels = [matrix.reshape(leaves, _LEAF_DOCS, -1).max(axis=1)]
            while len(levels[-1]) > 1:
                levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FAN_OUT)))
            self._visit(root, len(levels) - 1, 0, levels, matrix, ids, queries)

    def _visit(self, node: QueryNode, level: int, at: int, levels: list, matrix: np.ndarray, ids: np.ndarray,
               queries: np.ndarray) -> None:
        members = queries[node.first:node.last]
        bound = levels[level][at, node.terms] @ node.most
        if bound < max(1, self.scores[members, -1].min()):
            return
        if node.parts:
            for part in node.parts:
                self._visit(part, level, at, levels, matrix, ids, queries)
        elif level:
            first = at * _FAN_OUT
            below = levels[level - 1][first:first + _FAN_OUT]
            # The most promising documents first: their scores rule out others.
            for child in np.argsort(-(below[:, node.terms] @ node.most)).tolist():
                self._visit(node, level - 1, first + child, levels, matrix, ids, queries)
        else:
            weakest = np.maximum(1, self.scores[members, -1])
            alive = np.flatnonzero(node.own @ levels[0][at, node.terms] >= weakest)
            if not len(alive):
                return
            docs = slice(at * _LEAF_DOCS, min((at + 1) * _LEAF_DOCS, len(ids)))
            # Whole numbers below 2^53, so these products are exact.
            scores = matrix[docs][:, node.terms] @ node.own[alive].T
            for column in np.flatnonzero(scores.max(axis=0) >= weakest[alive]).tolist():
                self._keep(members[alive[column]], ids[docs], scores[:, column].astype(np.int64))

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge documents into the query's best ones."""
        good = np.flatnonzero(scores >= max(1, self.scores[query, -1]))
        score = np.concatenate((self.scores[query], scores[good]))
        doc = np.concatenate((self.docs[query], ids[good]))
        best = np.lexsort((doc, -score))[:self.k]
        self.scores[query], self.docs[query] = score[best], doc[best]


def _search_set(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each task for a bounded set of items."""
    spark = docs.sparkSession
    table = items.toArrow()
    queries = Queries(table.column("text").combine_chunks())
    if not len(queries.vocabulary):
        return items.selectExpr("item_id", "0L as doc_id", "0L as score").limit(0)
    index = materialize(index_documents(docs, queries.vocabulary))
    count, length = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((queries.terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, k)
        for whole in batches:
            for at in range(0, whole.num_rows, _TREE_DOCS):
                batch = whole.slice(at, _TREE_DOCS)
                ids, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                size = np.repeat(50 + 50 * n * count // max(length, 1), sizes)
                impacts = 1_000_000_000 * counts // (1000 * counts + 20 * size)
                found.add(ids, bounds, terms, impacts)
        item, place = np.nonzero(found.scores)
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(found.docs[item, place]),
                                          pa.array(found.scores[item, place])], ["item", "doc_id", "score"])

    best = index.filter("n > 0 and doc_id is not null").mapInArrow(search, "item int, doc_id long, score long")
    names = spark.createDataFrame(pa.table({"item": pa.array(range(table.num_rows), pa.int32()), "item_id": table.column("item_id")}))
    return best.join(names, "item").select("item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = LISTED) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each of ``items`` (item_id, text).

    Documents that share no telling term with an item are not listed for it.
    Null texts have no terms.  Documents without a doc_id count in the
    statistics and are not listed.  Rows of ``items`` that repeat an item_id
    are one item with the terms of all of them.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    texts = materialize(texts)
    sets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = reduce(DataFrame.union, [
        _search_set(docs, texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == i), k) for i in range(sets)])
    order = [F.desc("score"), "doc_id"]
    # Every task has its own best documents: most are ruled out in parts, before an item's meet.
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))).orderBy(*order)
    whole = Window.partitionBy("item_id").orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def match_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
