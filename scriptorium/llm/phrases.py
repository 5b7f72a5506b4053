"""Collocations: the phrases of two to four words that stand out in each language.

Counting every phrase of a large corpus by its text would shuffle most of the
corpus several times.  So a first pass only finds out which phrases can be
frequent at all.  Hashed phrases are dealt into parts, and each part keeps a
Misra-Gries summary: a bounded table of counters that are all lowered together
when the table is full.  A part has more counters than its phrases' occurrences
divided by the threshold, so all lowering together stays below the threshold
and no frequent phrase can be lost.  Summaries of blocks of text are merged in
any order.  A second pass over the texts counts exactly, by text, the phrases
that survived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm.textbuffer import mix, text_bytes, word_hashes
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

MOST_WORDS = 4
LEAST_COUNT = 30
# A candidate goes if a longer one around it has at least this share of its occurrences.
PERCENT_INSIDE = 80
SCORE_SCALE = 2_000_000
LISTED = 2000

BLOCK_BYTES = 8 << 20  # text that one summary is made of
PART_BYTES = 16 << 20  # text whose phrases one part gets, about
_HASHED_AT_ONCE = 1 << 20
# Surviving phrases are marked in a filter of this many bits (8 MB), whatever the size of the corpus.
# A phrase marked by chance is counted too and then found to be rare.
FILTER_BITS = 26

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_SPACE = _ENDS_PIECE.copy()
_IS_SPACE[[0x20, 0x09]] = True
_SPACED = np.where(_IS_SPACE, 0x20, np.arange(256)).astype(np.uint8)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_SUMMARY = pa.schema([("part", pa.int32()), ("keys", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
_MARKS = pa.schema([("place", pa.int32()), ("marks", pa.int64())])
_COUNTED = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("a", pa.int64())])


class Words:
    """The words of some texts: hashes, the words left in each one's piece (itself included), and places."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, offsets = text_bytes(texts)
        coded = pc.fill_null(langs, "und").dictionary_encode()
        self.langs = coded.dictionary
        self.text_langs = coded.indices.to_numpy(zero_copy_only=False)
        names = pa.array([f"_{name}" for name in self.langs.to_pylist()], pa.string())
        seeds = np.add.reduceat(*_named(names)) if len(names) else np.zeros(0, np.uint64)
        hashes, room, starts, ends, owners = [], [], [], [], []
        first = 0
        while first < len(texts):  # a few texts at a time: hashing needs many bytes for each byte of text
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _HASHED_AT_ONCE, "right")) - 1)
            at = offsets[first:last + 1] - offsets[first]
            raw = self.data[offsets[first]:offsets[last]]
            spaced = _SPACED[raw]
            pieces = np.unique(np.concatenate((at, np.flatnonzero(_ENDS_PIECE[raw]))))
            found, bounds = word_hashes(spaced, pieces)
            room.append(np.minimum(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(found)), MOST_WORDS).astype(np.int8))
            word = spaced != 0x20
            begins, stops = word.copy(), word.copy()
            begins[1:] &= ~word[:-1]
            stops[:-1] &= ~word[1:]
            inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
            begins[inner] = word[inner]
            stops[inner - 1] = word[inner - 1]
            starts.append(np.flatnonzero(begins) + offsets[first])
            ends.append(np.flatnonzero(stops) + offsets[first] + 1)
            per_text = np.diff(bounds[np.searchsorted(pieces, at)])
            owner = np.repeat(self.text_langs[first:last], per_text)
            owners.append(owner)
            hashes.append(mix(found ^ seeds[owner]) if len(found) else found)
            first = last
        whole = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays]).astype(kind, copy=False)
        self.hashes, self.room = whole(hashes, np.uint64), whole(room, np.int8)
        self.starts, self.ends, self.lang = whole(starts, np.int64), whole(ends, np.int64), whole(owners, np.int32)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to MOST_WORDS words: their number, the phrases' first words and their hashes."""
        hashes = self.hashes
        for n in range(1, MOST_WORDS + 1):
            if n > 1:
                hashes = mix(hashes[:-1] * _FACTOR + self.hashes[n - 1:])
            at = np.flatnonzero(self.room[:len(hashes)] >= n)
            yield n, at, hashes[at]

    def text(self, first: int, last: int) -> str:
        """Words ``first`` to ``last`` in lower case, joined by single spaces."""
        raw = self.data[self.starts[first]:self.ends[last]].tobytes()
        return b" ".join(raw.lower().split()).decode("utf-8", "replace")


def _named(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(*text_bytes(names))
    return hashes, bounds[:-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Texts in blocks of about BLOCK_BYTES; a longer text is a block of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
            part = batch.slice(first, last - first)
            yield Words(part.column("text"), part.column("lang"))
            first = last


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A phrase's part in the upper half and its key within the part in the lower half."""
    return (hashes % np.uint64(parts)) << np.uint64(32) | hashes >> np.uint64(32)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True] * (len(ordered) > 0), ordered[1:] != ordered[:-1])))


def _filter_places(keys: np.ndarray) -> np.ndarray:
    return mix(keys) >> np.uint64(64 - FILTER_BITS)


class Summary:
    """Misra-Gries counters of one part's keys."""

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold = capacity, threshold
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lowered = 0  # how much any counter may be short of its key's true count

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counters of another summary of the same part."""
        most = np.int64((1 << 31) - 1)  # a key with so high a count survives in any case
        packed = np.concatenate((self.keys << np.uint64(32) | np.minimum(self.counts, most).astype(np.uint64),
                                 keys << np.uint64(32) | np.minimum(counts, most).astype(np.uint64)))
        packed.sort()
        at = _runs(packed >> np.uint64(32))
        self.keys = packed[at] >> np.uint64(32)
        self.counts = np.add.reduceat((packed & np.uint64(0xFFFFFFFF)).astype(np.int64), at) if len(at) else self.counts
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            # Never as much as the threshold in all: then the table grows instead.
            cut = min(cut, self.threshold - 1 - self.lowered)
            kept = self.counts > cut
            self.keys, self.counts = self.keys[kept], self.counts[kept] - cut
            self.lowered += cut

    def survivors(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.lowered >= self.threshold]


def _survivor_filter(docs: DataFrame, parts: int, capacity: int, least: int) -> np.ndarray:
    """The filter with a bit for every phrase that occurs ``least`` times or more."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            for _, _, hashes in words.phrases():
                keys = _keys(hashes, parts)
                keys.sort()
                at = _runs(keys)
                counts = np.diff(np.append(at, len(keys))).astype(np.int32)
                keys = keys[at]
                part = (keys >> np.uint64(32)).astype(np.int32)
                starts = _runs(part)
                bounds = pa.array(np.append(starts, len(keys)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[starts]), pa.ListArray.from_arrays(bounds, pa.array(keys.astype(np.uint32).view(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(counts))], schema=_SUMMARY)

    def merged(table: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(capacity, least)
        for batch in batches:
            for at in range(0, batch.num_rows, 32):
                rows = batch.slice(at, 32)
                keys = rows.column("keys").flatten().to_numpy().view(np.uint32).astype(np.uint64)
                summary.merge(keys, rows.column("counts").flatten().to_numpy().astype(np.int64))
        part = np.uint64(table[0].as_py())
        places = np.sort(_filter_places(part << np.uint64(32) | summary.survivors()))
        at = _runs(places >> np.uint64(6))
        bits = np.uint64(1) << (places & np.uint64(63))
        marks = np.bitwise_or.reduceat(bits, at) if len(at) else bits
        yield pa.RecordBatch.from_arrays([pa.array((places[at] >> np.uint64(6)).astype(np.int32)),
                                          pa.array(marks.view(np.int64))], schema=_MARKS)

    marks = (docs.mapInArrow(summarise, "part int, keys array<int>, counts array<int>")
             .groupBy("part").applyInArrow(merged, "place int, marks long")
             .groupBy("place").agg(F.bit_or("marks").alias("marks")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[marks.column("place").to_numpy()] = marks.column("marks").to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, words, phrase and count a of all phrases of 1 to MOST_WORDS words that occur ``least`` times or more.

    A row with words 0 and an empty phrase has the number of all words of its language.
    """
    docs = docs.select("text", "lang")
    size = (docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)
    parts = size // PART_BYTES + 1
    # Words take two bytes at least, and each begins at most MOST_WORDS phrases.
    capacity = size * MOST_WORDS // 2 // parts // least + 1
    bits = docs.sparkSession.sparkContext.broadcast(_survivor_filter(docs, parts, capacity, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            found = []
            for n, at, hashes in words.phrases():
                places = _filter_places(_keys(hashes, parts))
                kept = bits.value[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) > 0
                order = np.argsort(hashes[kept], kind="stable")
                at, hashes = at[kept][order], hashes[kept][order]
                runs = _runs(hashes)
                found.append((np.full(len(runs), n), at[runs], np.diff(np.append(runs, len(hashes)))))
            n, first, counts = (np.concatenate(column) for column in zip(*found))
            totals = np.bincount(words.lang, minlength=len(words.langs))
            lang = np.concatenate((words.lang[first], np.arange(len(totals))))
            texts = [words.text(a, b) for a, b in zip(first.tolist(), (first + n - 1).tolist())]
            yield pa.RecordBatch.from_arrays([
                words.langs.take(pa.array(lang)).cast(pa.string()), pa.array(np.concatenate((n, totals * 0)).astype(np.int32)),
                pa.array(texts + [""] * len(totals), pa.string()), pa.array(np.concatenate((counts, totals)).astype(np.int64))],
                schema=_COUNTED)

    return (docs.mapInArrow(count, "lang string, words int, phrase string, a long")
            .groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))
            .filter((F.col("a") >= least) | ((F.col("words") == 0) & (F.col("a") > 0))))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's first ``listed`` phrases.

    ``docs`` has text and lang; a null text is empty and a null lang is
    'und'.  A phrase that occurs a times is cut after each of its words, and
    the parts' counts l and r give the score of the weakest cut.  Phrases
    mostly found inside a longer one are left out.  A table without frequent
    phrases gives no rows.
    """
    counts = materialize(phrase_counts(docs, least))
    phrases = counts.filter("words > 1")
    exact = "cast({} as decimal(38, 0))".format
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).selectExpr(
        "*", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - words) as tail")
    known = counts.filter("words > 0")
    scored = (cuts.join(known.selectExpr("lang", "phrase as head", "a as l"), ["lang", "head"])
              .join(known.selectExpr("lang", "phrase as tail", "a as r"), ["lang", "tail"])
              .withColumn("score", F.expr(f"{exact('a')} * {SCORE_SCALE} div ({exact('l')} + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    around = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.join(around, ["lang", "phrase"], "left")
              .filter(f"longer is null or 100 * {exact('longer')} < {PERCENT_INSIDE} * {exact('a')}")
              .select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best).cast("long"))
              .filter(F.col("rank") <= listed))
    totals = counts.filter("words = 0").selectExpr("lang", "a as n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's strongest collocations in the documents."""
    return collocations(load_table(spark, tables_dir, "documents"))
