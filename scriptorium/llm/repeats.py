"""Removal of long passages that an earlier document already has.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller doc_id.  Strings are judged on the texts as given,
in UTF-8, and never span documents.

Every 50-byte string has an anchor: the smallest hash of the 16-byte pieces
in it.  Texts that share such a string share its anchor, so only stretches
whose anchor occurs in two documents are looked at more closely.  They meet
in one bucket by anchor, equal stretches once.  If all stretches with an
anchor are equal, their first document is known at once.  The others get a
suffix array: their suffixes are sorted by ever longer beginnings, a suffix
that no other equals so far is dropped, and the sort stops at 50 bytes.
What is left are the repeated strings, with the first document of each.

Null and empty texts have no bytes.  Rows that share a doc_id don't remove
each other's text.  A row without a doc_id counts as last.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scriptorium.llm import exchange
from scriptorium.llm.textbuffer import mix, text_bytes
from scriptorium.sources.tables import load_table

LENGTH = 50
PIECE = 16
_LAST = np.iinfo(np.int64).max
_BUCKETS_PER_BLOCK = 6  # keeps a bucket's suffixes, of some 100 bytes each while sorted, in little memory
_KEY_SHIFT = np.uint64(16)  # anchors only select candidates, so 48 bits do


class _Stretches:
    """Runs of places in a block's texts whose 50-byte strings have the same anchor."""

    def __init__(self, texts: pa.Table) -> None:
        data, offsets = text_bytes(texts["text"])
        self.data, self.offsets = data, offsets
        self.docs = texts["doc_id"].fill_null(_LAST).to_numpy()
        anchors, starts, runs, owners = [], [], [], []
        for a, b in exchange.slices(offsets, 1 << 17):
            lo, hi = offsets[a], offsets[b]
            places = hi - lo - LENGTH + 1
            if places <= 0:
                continue
            anchor = self._smallest_pieces(data[lo:hi])[:places]
            owner = np.repeat(np.arange(a, b), np.diff(offsets[a:b + 1]))[:places]
            fits = np.arange(lo, lo + places) + LENGTH <= offsets[owner + 1]
            begins = fits.copy()
            begins[1:] &= (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(begins)
            if len(first) == 0:
                continue
            ends = np.minimum(np.append(first[1:], places), offsets[owner[first] + 1] - lo - LENGTH + 1)
            # Smallest hashes crowd near 0; mixed once more they spread over all buckets.
            anchors.append(mix(anchor[first]) >> _KEY_SHIFT << _KEY_SHIFT)
            starts.append(first + lo)
            runs.append(ends - first)
            owners.append(owner[first])
        none = np.zeros(0, np.int64)
        self.anchors = np.concatenate(anchors) if anchors else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else none  # first byte of the run's first string
        self.runs = np.concatenate(runs) if runs else none        # number of strings in the run
        self.owners = np.concatenate(owners) if owners else none  # row of the text

    @staticmethod
    def _smallest_pieces(data: np.ndarray) -> np.ndarray:
        """For each place, the smallest hash of the pieces within the next LENGTH bytes."""
        raw = data.tobytes()
        n = len(raw) - PIECE + 1
        half = np.ndarray((n + PIECE // 2,), "<u8", raw, strides=(1,))
        low = mix(half[:n] * np.uint64(0x9E3779B97F4A7C15) + half[PIECE // 2:])
        width, done = LENGTH - PIECE + 1, 1
        while 2 * done <= width:
            low = np.minimum(low[:-done], low[done:])
            done *= 2
        rest = width - done
        return np.minimum(low[:-rest], low[rest:]) if rest else low

    def documents_per_anchor(self) -> exchange.Statistics:
        order = np.lexsort((self.docs[self.owners], self.anchors))
        anchors, docs = self.anchors[order], self.docs[self.owners[order]]
        new = np.ones(len(order), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
        anchors, counts = exchange.distinct(anchors[new], np.ones(int(new.sum()), np.uint32), np.add)
        return anchors, np.minimum(counts, 0xFFFF)

    def shared(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Stretches whose anchor several documents have.

        Returns their places among all stretches, the number of each one's text,
        and the distinct texts in order of their anchors, after these anchors.
        """
        counts = documents[exchange.numbered(self.anchors)]
        at = np.flatnonzero(counts > 1)
        at = at[np.argsort(self.anchors[at])]
        raw = self.data.tobytes()
        texts = [raw[s:s + r + LENGTH - 1] for s, r in zip(self.starts[at].tolist(), self.runs[at].tolist())]
        anchor_of = dict(zip(texts, self.anchors[at].tolist()))
        known, anchors = list(anchor_of), np.array(list(anchor_of.values()), np.uint64)
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(known)]):
            if b - a > 1:
                known[a:b] = sorted(known[a:b])
        number = dict(zip(known, range(len(known))))
        return at, np.array([number[t] for t in texts], np.int64), anchors, known


def _count_anchors(texts: pa.Table) -> exchange.Statistics:
    return _Stretches(texts).documents_per_anchor()


def first_documents(texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes in each text, in order, the smallest doc of all texts that have it.

    A suffix array by doubling: suffixes are put in order by their first 8
    bytes, then those that still tie by twice as many, up to LENGTH.
    """
    lengths = np.array([len(t) for t in texts])
    n = int(lengths.sum())
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    left = (np.cumsum(lengths)[owner] - np.arange(n)).astype(np.int32)  # bytes up to the end of the text
    found = docs[owner]

    width = 8
    at = np.flatnonzero(left >= width).astype(np.int32)
    key = np.ndarray((n - width + 1,), ">u8", b"".join(texts), strides=(1,))[at].astype(np.uint64)
    rank, before = np.zeros(n, np.int64), np.zeros(len(at), np.int64)
    while True:
        order = np.argsort(key)
        at, key, before = at[order], key[order], before[order]
        starts = np.ones(len(at), bool)
        starts[1:] = key[1:] != key[:-1]
        if width == LENGTH:
            break
        # A group of ties is numbered by its first place; its parts keep to the numbers of the group.
        rows = np.arange(len(at))
        opens = np.ones(len(at), bool)
        opens[1:] = before[1:] != before[:-1]
        rank[at] = before + np.maximum.accumulate(rows * starts) - np.maximum.accumulate(rows * opens)
        step = min(width, LENGTH - width)
        width += step
        tied = ~starts
        tied[:-1] |= ~starts[1:]
        at = at[tied]
        at = at[left[at] >= width]
        before = rank[at]
        key = (before << 32 | rank[at + step]).view(np.uint64)
    if len(at):
        first = np.flatnonzero(starts)
        least = np.minimum.reduceat(docs[owner[at]], first)
        found[at] = np.repeat(least, np.diff(np.append(first, len(at))))
    return found[left >= LENGTH]


def _send_stretches(block: int, texts: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """The block's distinct shared stretches with their first document, by bucket."""
    stretches = _Stretches(texts)
    at, numbers, anchors, known = stretches.shared(exchange.read_answers(answers, "<u2", 1))
    first, lengths = np.full(len(known), _LAST), np.array([len(t) for t in known], np.int64)
    np.minimum.at(first, numbers, stretches.docs[stretches.owners[at]])
    cuts = [0, *exchange.bucket_cuts(anchors, buckets).tolist(), len(known)]
    rows = []
    for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
        if y > x:
            sizes = np.array([lengths[x:y], first[x:y], (anchors[x:y] >> _KEY_SHIFT).astype(np.int64)], "<i8")
            rows.append((b, block, sizes.tobytes(), b"".join(known[x:y])))
    return exchange.packed(rows)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _search_bucket(rows: pa.Table) -> pa.Table:
    """Answers to each block the first document of every string in its stretches."""
    number: dict[bytes, int] = {}  # of each distinct stretch
    asked, docs, anchors = [], [], []
    for keys, payload in zip(rows["keys"].to_pylist(), rows["payload"]):
        sizes, first, anchor = np.frombuffer(keys, "<i8").reshape(3, -1)
        payload = payload.as_py()
        ends = np.cumsum(sizes)
        asked.append(np.array([number.setdefault(payload[a:b], len(number))
                               for a, b in zip((ends - sizes).tolist(), ends.tolist())], np.int64))
        docs.append(first)
        anchors.append(anchor)
    every = np.concatenate(asked)
    first, anchor_of = np.full(len(number), _LAST), np.zeros(len(number), np.int64)
    np.minimum.at(first, every, np.concatenate(docs))
    anchor_of[every] = np.concatenate(anchors)
    _, same, stretches = np.unique(anchor_of, return_inverse=True, return_counts=True)
    differ = stretches[same] > 1
    runs = np.array([len(t) for t in number]) - LENGTH + 1
    begins = np.cumsum(runs) - runs
    answers = np.repeat(first, runs)
    if differ.any():
        answers[np.repeat(differ, runs)] = first_documents(list(compress(number, differ.tolist())), first[differ])
    return exchange.packed([
        (bucket, block, b"", exchange.pack_values(answers[_ranges(begins[of], runs[of])].astype("<i8")))
        for bucket, block, of in zip(rows["bucket"].to_pylist(), rows["block"].to_pylist(), asked)])


def _cut(texts: pa.Table, answers: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Remaining bytes, number of removed bytes and number of removed runs of every text."""
    stretches = _Stretches(texts)
    at, numbers, _, known = stretches.shared(exchange.read_answers(answers, "<u2", 1))
    first = exchange.read_answers(answers, "<i8", 2)
    answered = np.array([len(t) - LENGTH + 1 for t in known], np.int64)
    at_first = (np.cumsum(answered) - answered)[numbers]  # answer to a stretch's first string
    del known
    starts, runs, docs = stretches.starts[at], stretches.runs[at], stretches.docs[stretches.owners[at]]
    edge = np.zeros(len(stretches.data) + 1, np.int8)  # at most LENGTH strings cover a byte
    for x, y in exchange.slices(np.concatenate(([0], np.cumsum(runs)))):
        n = runs[x:y]
        earlier = first[_ranges(at_first[x:y], n)] < np.repeat(docs[x:y], n)
        repeated = _ranges(starts[x:y], n)[earlier]
        edge[repeated] += 1  # no place starts two strings
        edge[repeated + LENGTH] -= 1
    removed = np.cumsum(edge[:-1], dtype=np.int8) > 0
    kept, n_removed, n_spans = [], [], []
    for a, b in zip(stretches.offsets[:-1], stretches.offsets[1:]):
        gone = removed[a:b]
        kept.append(stretches.data[a:b][~gone].tobytes())
        n_removed.append(int(gone.sum()))
        n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    return kept, np.array(n_removed, np.int64), np.array(n_spans, np.int64)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, others) with the columns _kept (binary), _removed and _spans.

    ``_kept`` are the text's remaining bytes, joined.  ``_removed`` counts the
    removed bytes and ``_spans`` their runs.
    """
    blocked, blocks = exchange.in_blocks(docs)
    counted = exchange.gather(blocked, blocks, _count_anchors, "<u2", np.add).withColumn("step", F.lit(1))

    buckets = blocks * _BUCKETS_PER_BLOCK

    def send(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _send_stretches(key[0].as_py(), texts, answers, buckets) if texts.num_rows else exchange.packed([])

    def search(rows: pa.Table) -> pa.Table:
        return _search_bucket(rows)

    sent = (blocked.groupBy(exchange.BLOCK).cogroup(counted.groupBy("block")).applyInArrow(send, exchange.PACKED))
    searched = sent.groupBy("bucket").applyInArrow(search, exchange.PACKED).withColumn("step", F.lit(2))
    names = docs.columns

    def make(texts: pa.Table, answers: pa.Table) -> pa.Table:
        kept, removed, spans = _cut(texts, answers)
        return pa.table([*(texts[n] for n in names), pa.array(kept, pa.binary()), pa.array(removed), pa.array(spans)],
                        names=[*names, "_kept", "_removed", "_spans"])

    schema = StructType(list(docs.schema.fields)).add("_kept", "binary").add("_removed", "long").add("_spans", "long")
    return exchange.finish(blocked, counted.union(searched), make, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``.

    A character that lost some of its bytes is dropped.  n_chars, if present,
    follows the new text.
    """
    text = F.when(F.col("_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    cut = cut_repeats(docs).withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def digest_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed bytes, their runs and a digest of the rest, for every document."""
    cut = cut_repeats(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", (F.octet_length("_kept") + F.col("_removed")).cast("long").alias("n_bytes"),
                      F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"),
                      F.sha2("_kept", 256).alias("kept_sha256"))
