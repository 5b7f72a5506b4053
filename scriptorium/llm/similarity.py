"""Join of documents whose word shingles overlap, and the groups it forms.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  The join is exact and works on a token-group
matrix:

1. Shingles are ordered from rare to common by their number of documents.
   Two linked documents share one of their rarest quarter (plus one), so
   only shared shingles of that part are tokens of the matrix.
2. Documents with equal sets count as one.  Each is compared with the leader
   of another group that it shares most tokens with; groups that link merge,
   and this is repeated until no document finds a link.
3. Groups and the documents that merely resemble them form families.  The
   matrix holds each family's token union.  The tokens that a document has in
   common with a family bound its overlap with every member, and only families
   that the bound can't rule out are opened.
4. The document is sent once to each bounded part of an opened family and
   compared there in arrays.  Rows thus follow documents, not pairs.

Copies are never paired with each other, and neither are documents that
already have a group in common.

Texts without words, null ones included, have no shingles and no links.
Rows that share a doc_id are taken together in its component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import exchange
from scriptorium.llm.components import connected
from scriptorium.llm.textbuffer import mix, shingle_hashes, text_bytes, word_hashes
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

WORDS = 5
PERCENT = 75  # least similarity
PART = 1 << 20  # shingles of a family's members, or of its visitors, that are compared in one piece

# Shingles are in order of rarity; n_tokens of them, after first_token, are tokens.
_SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, first_token int, n_tokens int, shingles array<long>")
# Frequencies only order the shingles, so keys of 48 bits and counts of 16 do.
_KEY_SHIFT = np.uint64(16)


def _shingle_sets(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, bounds): the sorted distinct shingle hashes of every text."""
    data, offsets = text_bytes(texts["text"])
    sets = []
    for a, b in exchange.slices(offsets):
        words, bounds = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        shingles, bounds = shingle_hashes(words, bounds, WORDS)
        sets += [np.unique(shingles[x:y]) for x, y in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _frequencies(texts: pa.Table) -> exchange.Statistics:
    keys = _shingle_sets(texts)[0] >> _KEY_SHIFT
    keys, counts = exchange.distinct(keys, np.ones(len(keys), np.uint32), np.add)
    return keys << _KEY_SHIFT, np.minimum(counts, 0xFFFF)


def _sketch(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Size and signature of each set; its tokens and whole set if it has tokens."""
    shingles, bounds = _shingle_sets(texts)
    frequency = exchange.read_answers(answers, "<u2")[exchange.numbered(shingles >> _KEY_SHIFT << _KEY_SHIFT)]
    rows = []
    for doc, a, b in zip(texts["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
        s, f, n = shingles[a:b], frequency[a:b], int(b - a)
        order = np.lexsort((s, f))
        first = int((f == 1).sum())  # shingles of this document alone come before the tokens
        tokens = max(0, n - (n * PERCENT + 99) // 100 + 1 - first) if n else 0
        rows.append((doc, n, int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                     first, tokens, s[order].view(np.int64) if tokens else None))
    types = (pa.int64(),) * 4 + (pa.int32(),) * 2 + (pa.list_(pa.int64()),)
    names = ("doc_id", "n_shingles", "set_a", "set_b", "first_token", "n_tokens", "shingles")
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), types)})


def _sizes_suit(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * PERCENT).select("a", "b"))


def _least_common(a: Column, b: Column) -> Column:
    """Tokens that two linked sets of sizes a and b have in common at least.

    They share 75/175 of their sizes' sum.  Outside the rare parts that the
    tokens come from, the sets can share no more than one of them has there.
    """
    needed = F.ceil((a + b) * PERCENT / (100 + PERCENT))
    return F.greatest(needed - F.ceil(F.greatest(a, b) * PERCENT / 100) + 1, F.lit(1))


def _nearest_leaders(members: DataFrame) -> DataFrame:
    """(a, b): each document and the leader of another group that it shares most tokens with.

    A token's leader is the first document of the first group that has it.
    """
    leader = F.min(F.struct("group", "doc", "n_shingles")).alias("leader")
    leaders = (members.groupBy("token").agg(leader, F.max("group").alias("last"))
               .filter(F.col("leader.group") < F.col("last")).select("token", "leader"))
    size = F.col("n_shingles")
    return (members.join(leaders, "token")
            .filter((F.col("group") != F.col("leader.group")) & _sizes_suit(size, F.col("leader.n_shingles")))
            .groupBy("doc", "n_shingles", F.col("leader.doc").alias("b"), F.col("leader.n_shingles").alias("size_b"))
            .agg(F.count("*").alias("common")).filter(F.col("common") >= _least_common(size, F.col("size_b")))
            .groupBy(F.col("doc").alias("a")).agg(F.max_by("b", F.struct("common", "b")).alias("b")))


def _families(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose token occurs in several groups, with each document's family.

    A token belongs to the group that has it most often, and a document to
    the family of the group that most of its tokens belong to.  So documents
    that are merely alike share a family with the group they resemble.
    """
    cells = members.groupBy("token", "group").agg(F.count("*").alias("holders"))
    owners = (cells.groupBy("token")
              .agg(F.max(F.struct("holders", (-F.col("group")).alias("first"))).alias("owner"), F.count("*").alias("groups"))
              .filter("groups > 1").select("token", (-F.col("owner.first")).alias("owner")))
    rows = materialize(members.join(owners, "token"))
    family = (rows.groupBy("doc", "owner").agg(F.count("*").alias("n"))
              .groupBy("doc").agg((-F.max(F.struct("n", (-F.col("owner")).alias("first")))["first"]).alias("family")))
    return rows.drop("owner").join(family, "doc")


def _visits(members: DataFrame) -> DataFrame:
    """(doc, family): the families that each document has to be compared with.

    Of two documents in different families the one in the later family visits
    the other.  Within a family, all but the group it is named for visit it.
    """
    matrix = members.groupBy("token", "family").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
        F.min("group").alias("first_group"), F.max("group").alias("last_group"))
    size, own = F.col("n_shingles"), F.col("own")
    # The bound is lowest at one end of the range of sizes that the family has and that suit the document,
    # give or take 1 for rounding.
    smallest = F.greatest(F.col("least"), F.ceil(size * PERCENT / 100))
    largest = F.least(F.col("most"), F.floor(size * 100 / PERCENT))
    needed = F.greatest(F.least(_least_common(size, smallest), _least_common(size, largest)) - 1, F.lit(1))
    held_by_others = (F.col("first_group") != F.col("group")) | (F.col("last_group") != F.col("group"))
    return (members.withColumnRenamed("family", "own").join(matrix, "token")
            .filter(((F.col("family") < own) | (F.col("family") == own) & (F.col("group") != own)) & held_by_others)
            .groupBy("doc", "n_shingles", "family")
            .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.count("*").alias("common"))
            .filter((smallest <= largest) & (F.col("common") >= needed)).select("doc", "family"))


def _compare(batch: pa.Table) -> pa.Table:
    """(a, b): groups that a link joins, from the visitors and members that meet in each part of a family."""
    batch = batch.sort_by([(c, "ascending") for c in ("family", "part", "visitor_part", "visitor", "n_shingles")]).combine_chunks()
    family, part, visitor_part, visitor, size, group = (
        batch[c].to_numpy() for c in ("family", "part", "visitor_part", "visitor", "n_shingles", "group"))
    ends = np.flatnonzero((np.diff(family) != 0) | (np.diff(part) != 0) | (np.diff(visitor_part) != 0)) + 1
    found = []
    for first, last in zip([0, *ends.tolist()], [*ends.tolist(), len(family)]):
        members = int((~visitor[first:last]).sum())  # they come before the visitors
        sizes, label = size[first:last], group[first:last].copy()
        at = np.concatenate(([0], np.cumsum(sizes)))
        shingles = np.unique(pc.list_flatten(batch["shingles"].slice(first, last - first)).to_numpy(), return_inverse=True)[1]
        marked = np.zeros(len(shingles), bool)
        for v in range(members, last - first):
            n = int(sizes[v])
            x, y = np.searchsorted(sizes[:members], (-(-n * PERCENT // 100), n * 100 // PERCENT + 1))
            if x == y or (label[x:y] == label[v]).all():
                continue
            own = shingles[at[v]:at[v + 1]]
            marked[own] = True
            both = np.add.reduceat(marked[shingles[at[x]:at[y]]], at[x:y] - at[x], dtype=np.int64)
            marked[own] = False
            joined = np.unique(np.append(label[x:y][both * 100 >= (n + sizes[x:y] - both) * PERCENT], label[v]))
            if len(joined) > 1:
                found += [(g, joined[0]) for g in joined[1:]]
                label[np.isin(label, joined)] = joined[0]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): groups that a link joins.  Documents visit each bounded part of a family once."""
    members = materialize(_families(members))
    visits = materialize(_visits(members))
    places = members.select("doc", "n_shingles", "group", "family").distinct()
    opened = visits.select("family").distinct()
    present = materialize(
        places.join(opened, "family").withColumn("visitor", F.lit(False))
        .unionByName(visits.join(places.drop("family"), "doc").withColumn("visitor", F.lit(True))))
    shingles = lambda who: F.coalesce(F.sum(F.when(who, F.col("n_shingles"))), F.lit(0))
    parts = present.groupBy("family").agg((F.floor(shingles(~F.col("visitor")) / PART) + 1).alias("parts"),
                                          (F.floor(shingles(F.col("visitor")) / PART) + 1).alias("visitor_parts"))
    tasks = (present.agg(F.sum("n_shingles")).first()[0] or 0) // PART + 1
    mine = lambda n: F.array(F.pmod(F.xxhash64("doc"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    return (present.join(parts, "family")
            .withColumn("part", F.explode(F.when(F.col("visitor"), every("parts")).otherwise(mine("parts"))))
            .withColumn("visitor_part", F.explode(F.when(F.col("visitor"), mine("visitor_parts")).otherwise(every("visitor_parts"))))
            .drop("parts", "visitor_parts")
            .withColumn("task", F.pmod(F.xxhash64("family", "part", "visitor_part"), F.lit(tasks)))
            .join(sets, "doc").groupBy("task").applyInArrow(_compare, "a long, b long"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that a chain of links reaches.
    """
    blocked, blocks = exchange.in_blocks(docs.select("doc_id", "text"))
    frequencies = exchange.gather(blocked, blocks, _frequencies, "<u2", np.add)
    sketch = materialize(exchange.finish(blocked, frequencies, _sketch, _SKETCH))

    shared = sketch.filter("n_tokens > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    copies = materialize(shared.groupBy(*same_set).agg(F.min("doc_id").alias("doc"), F.count("*").alias("n")))
    copy_links = (shared.join(copies.filter("n > 1"), same_set)
                  .select(F.col("doc_id").alias("a"), F.col("doc").alias("b")))
    sets = materialize(shared.join(copies.select(*same_set, "doc"), same_set).filter("doc_id = doc")
                       .dropDuplicates(["doc", *same_set]).drop("set_a", "set_b", "doc_id"))
    rows = sets.select("doc", "n_shingles", F.explode(F.slice("shingles", F.col("first_token") + 1, F.col("n_tokens"))).alias("token"))
    several = rows.groupBy("token").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most")
    rows = materialize(rows.join(several.select("token"), "token"))
    sets = sets.select("doc", "shingles")

    links = sets.select(F.col("doc").alias("a"), F.col("doc").alias("b")).limit(0)
    while True:
        group = connected(links).select(F.col("node").alias("doc"), F.col("component").alias("group"))
        members = materialize(rows.join(group, "doc", "left").withColumn("group", F.coalesce("group", "doc")))
        found = materialize(_linked(_nearest_leaders(members), sets))
        if found.isEmpty():
            break
        links = links.union(found)
    links = links.union(_links_across(members, sets)).union(copy_links)

    found = connected(links)
    return (sketch.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` left when one document of each group of similar ones stays.

    The one with the smallest doc_id stays.  Rows without a doc_id stay.
    """
    groups = similar_groups(docs)
    rest = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and similarity group of every document."""
    return similar_groups(load_table(spark, tables_dir, "documents"))
