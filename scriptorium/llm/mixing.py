"""Mix document sources to target weights in fixed-length blocks of words.

The words of each source, documents in a fixed order, are packed into
blocks of BLOCK words.  A source's target is its weight's share of all
words, at most 3 times the source's own size; what a capped source leaves
is shared among the others by weight.  The target gives the source a number
of slots.  Every slot draws its output shard at random, so the number of
slots a source has in the shards is multinomial and its total is exact.
A source's slots go through its blocks in a pseudorandom permutation,
another one for each pass over the source, and slots and blocks are joined
by index.  All draws are hashes of (seed, source, slot): reruns agree.

A null text has no words and a null source is a source of its own, last in
order.  Repeated rows are documents of their own.  An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm.columns import let, words_of
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

BLOCK = 64
MOST_PASSES = 3
WEIGHTS = (5, 2, 1)
SHARD_SLOTS = 100_000
_CHUNK_ROWS = 20_000


def _copy_number() -> Column:
    """Tells equal rows apart: 1, 2, ... within (doc_id, text_hash)."""
    return F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("source"))


def _place_documents(docs: DataFrame) -> DataFrame:
    """Size of each document and the number of its source's words before it.

    The running sum is taken in chunks of a source, so that a source with a
    large share of all rows spreads over many tasks.
    """
    sized = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                    F.size(words_of(F.col("text"))).cast("long").alias("size")))
    chunks = sized.count() // _CHUNK_ROWS + 1
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))
    within = (Window.partitionBy("source", "chunk").orderBy("doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("chunk_start")))
    return (sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
            .withColumn("start", F.col("start") + F.col("chunk_start"))
            .drop("s", "c", "chunk", "chunk_start"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, source_no, source_size and target (words) of every source.

    ``sizes`` has source and source_size.  Sources take the weights in turn,
    by code point.  A source stops at 3 times its size exactly when the fill
    level of the sources that are not full passes its size per weight, so
    one pass over the sources in that order finds the level.  There is one
    row per source here, never one per document.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(MOST_PASSES)
    by_fill = Window.orderBy("fill", "source_no")
    full_before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    not_full = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(full_before), F.lit(0.0)))
             / F.sum("weight").over(not_full))
    return (sizes.withColumn("source_no", number).withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("fill", F.col("cap") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
            .select("source", "source_no", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _draw_slots(sources: DataFrame, words: int, seed: int) -> DataFrame:
    """(source_no, block, draw, shard, most): the block every slot of the mix takes, and at most how many of its words.

    The shard says in which of the mix's output files the slot belongs.
    """
    shards = words // (BLOCK * SHARD_SLOTS) + 1
    step = F.lit(SHARD_SLOTS)
    runs = (sources.filter("slots > 0")
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, step.cast("long"))))
            .repartition("source_no", "first"))
    slots = runs.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + step, F.col("slots")) - 1)))
    turn = F.expr("slot div blocks")
    key = F.xxhash64(F.lit(seed), "source_no", turn)
    # x -> a x + b mod blocks visits every block once if a has no common factor
    # with blocks; a prime above every factor of blocks, or 1, has none.
    primes = (1_000_003, 7_368_787, 15_485_863, 32_452_843, 67_867_967)
    factor = F.lit(1)
    for p in primes:
        factor = F.when((F.pmod(key, F.lit(len(primes))) == primes.index(p)) & (F.col("blocks") % p != 0),
                        F.lit(p)).otherwise(factor)
    shift = F.pmod(F.xxhash64(key), F.col("blocks"))
    block = F.pmod(F.pmod(F.col("slot"), F.col("blocks")) * factor.cast("long") + shift, F.col("blocks"))
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), F.lit(shards))
    most = F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(F.col("length"))
    return slots.select("source_no", block.alias("block"), turn.alias("draw"), shard.alias("shard"), most.alias("most"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(pieces, documents) of the mix.

    ``pieces`` is the mix: one row per drawn block and document in it, with
    shard, draw (0 for the first pass over the source), doc_id, text_hash,
    copy, first_word and n_words.  ``documents`` has one row per document with
    its size, its source's size and target, and the same key.
    """
    placed = _place_documents(docs).withColumn("copy", _copy_number())
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Whole passes take every block; the rest of the target takes some of one more pass, the last only in part.
    sources = materialize(source_targets(totals, weights).filter("source_size > 0")
                          .withColumn("length", F.expr(f"greatest(1, least({BLOCK}, source_size div {BLOCK}))"))
                          .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
                          .withColumn("due", F.round("target").cast("long"))
                          .withColumn("rest", F.expr("due - due div source_size * source_size"))
                          .withColumn("slots", F.expr("due div source_size * blocks + ceil(rest / length)"))
                          .withColumn("last_words", F.expr("if(rest % length = 0, length, rest % length)")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    own = sources.select(F.col("source").alias("s"), "source_no", "source_size", "target", "length")
    placed = placed.join(own, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").fillna(0, ["source_size", "target"])
    packed = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.expr("start div length"), F.expr("(start + size - 1) div length"))))
              .withColumn("first_word", F.greatest(F.col("block") * F.col("length") - F.col("start"), F.lit(0)))
              .withColumn("n_words", F.least((F.col("block") + 1) * F.col("length") - F.col("start"), F.col("size"))
                          - F.col("first_word"))
              .withColumn("in_block", F.col("start") + F.col("first_word") - F.col("block") * F.col("length"))
              .select("source_no", "block", "doc_id", "text_hash", "copy", "first_word", "n_words", "in_block"))
    # Documents grow with the input: they meet slots and pieces by sorting, never by broadcast.
    pieces = (packed.join(_draw_slots(sources, words, seed).hint("merge"), ["source_no", "block"])
              .withColumn("n_words", F.least("n_words", F.col("most") - F.col("in_block"))).filter("n_words > 0").drop("most", "in_block"))
    return pieces, placed.drop("length")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mix as documents: a row per document and pass, holding the words drawn in that pass.

    Columns are those of ``docs`` (doc_id, text, source and others).  A
    document drawn whole keeps its text as it is; of others, the drawn
    pieces stand in text order, one per line.  n_chars, if present, follows
    the new text.
    """
    pieces, _ = mix_sources(docs.select("doc_id", "source", "text"), weights, seed)
    key = ["doc_id", "text_hash", "copy"]
    drawn = (pieces.groupBy(*key, "draw")
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("ranges"),
                  F.sum("n_words").alias("drawn_words")))
    own = (docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
           .withColumn("copy", _copy_number()).drop("source"))
    joined = own.alias("own").join(drawn.hint("merge").alias("drawn"), (
        F.col("own.doc_id").eqNullSafe(F.col("drawn.doc_id")) & (F.col("own.text_hash") == F.col("drawn.text_hash"))
        & (F.col("own.copy") == F.col("drawn.copy"))))

    def drawn_text(words: Column) -> Column:
        # Ranges that touch go on in the same line.
        parts = F.transform(F.col("ranges"), lambda r, i: F.concat(
            F.when(i == 0, "").when(F.get(F.col("ranges"), i - 1)["first_word"]
                                    + F.get(F.col("ranges"), i - 1)["n_words"] == r["first_word"], " ").otherwise("\n"),
            F.array_join(F.slice(words, (r["first_word"] + 1).cast("int"), r["n_words"].cast("int")), " ")))
        return F.when(F.col("drawn_words") == F.size(words), F.col("row.text")).otherwise(F.array_join(parts, ""))

    mixed = joined.select("row", let(words_of(F.col("row.text")), drawn_text).alias("mixed_text"))
    new = {"text": F.col("mixed_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("mixed_text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    pieces, placed = mix_sources(load_table(spark, tables_dir, "documents"))
    key = ["doc_id", "text_hash", "copy"]
    taken = pieces.groupBy(*key).agg(F.sum("n_words").alias("taken"))
    return (placed.join(taken.hint("merge"), key, "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
