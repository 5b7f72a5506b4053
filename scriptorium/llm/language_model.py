"""Probabilistic suffix tree over words, trained and applied in one plan.

A state is a context of any number of preceding words.  A context is
retained if it was seen at least twice and its next words diverge from what
the shorter state predicts: the log-likelihood it gains over the training
texts must exceed PENALTY nats for each distinct next word.  A token is
scored by the longest retained state that ends before it, whose counts are
smoothed towards the next shorter state.  The empty context discounts every
known word a little and gives that mass to words never seen.

Words, pairs and contexts of one and two words are counted over the whole
corpus by hashed key, and each block of texts gets back just the counts that
it needs, so neither the vocabulary nor the tree is ever held in one place.
From three words on, the tokens after the same context meet in one bucket,
with some earlier words each, and that part of the tree is decided there.

Each of these rounds lengthens the contexts by more than half.  A token takes part
only while a longer context before it can still be retained: some next word
of its context must be able to gain more than PENALTY by itself.  That leaves
few tokens after the first rounds.  The tree ends before the first length, of
two words or more, at which no context is retained anywhere.

Tokens are words (A-Z lower-cased) and one end per text.  Null and empty
texts consist of the end alone.  Without any training text every token has
probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import exchange
from scriptorium.llm.textbuffer import mix, run_hashes, text_bytes, word_hashes
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

DISCOUNT = 0.75   # taken from each known word's count for unseen words
PRIOR = 2.0       # weight of the shorter state, in counts
PENALTY = 8.0     # nats that a context's divergence must gain per distinct next word
LEAST_SEEN = 2

BLOCK_BYTES = 4 << 20   # text that is counted at once
BUCKET_BYTES = 4 << 20   # tokens with their earlier words that are decided at once

_END, _START, _TOTAL, _WORDS = (np.uint64(x) for x in (0xE0D, 0x57A27, 0x707A1, 0xD157))
_SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double, n_contexts long")
# A text with its place in its block, its words, and the tokens whose longest context is still to be found.
_OPEN = _SCORED + f", {exchange.BLOCK} long, row int, words binary, places binary, chances binary, by_context binary"


def _pair(context: np.ndarray, word: np.ndarray, kind: int) -> np.ndarray:
    return mix(context * np.uint64(2 * kind + 1) + word * np.uint64(0x9E3779B97F4A7C15))


class _Tokens:
    """A block's tokens with the keys and counts of the states before them."""

    def __init__(self, texts: pa.Table, answers: pa.Table | None, steps: int) -> None:
        data, offsets = text_bytes(texts["text"])
        parts = []
        sizes = []
        for a, b in exchange.slices(offsets):
            words, bounds = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            parts.append(np.insert(words, bounds[1:], _END))
            sizes.append(np.diff(bounds) + 1)
        self.word = np.concatenate(parts)
        self.sizes = np.concatenate(sizes)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(~texts["held_out"].to_numpy(), self.sizes)

        self.place = np.arange(len(self.word)) - np.repeat(self.firsts, self.sizes)
        self.before = np.roll(self.word, 1)
        self.before[self.firsts] = _START
        self.depth = 1
        self.context = mix(self.before + np.uint64(1))
        self.scored_by_context = np.zeros(len(self.word), bool)
        if steps:
            self._read_counts(answers)
        for step in range(2, steps + 1):
            self._read_longer(answers, step)

    # First pass: how often every word, pair and start occurs in training texts.
    def _count_keys(self) -> np.ndarray:
        starts = np.full(len(self.firsts), _START)
        return np.concatenate([self.word, _pair(self.context, self.word, 3), starts, np.array([_TOTAL])])

    def counts(self) -> exchange.Statistics:
        n = self.learned.astype(np.int64)
        texts = np.add.reduceat(n, self.firsts) // self.sizes
        return exchange.distinct(self._count_keys(), np.concatenate([n, n, texts, [n.sum()]]), np.add)

    def _read_counts(self, answers: pa.Table) -> None:
        n = len(self.word)
        got = exchange.read_answers(answers, "<i8", 1)[exchange.numbered(self._count_keys())]
        self.count0, self.count, starts, self.total = got[:n], got[n:2 * n], got[2 * n], int(got[-1])
        self.seen = np.roll(self.count0, 1)  # times the context was followed by anything
        self.seen[self.firsts] = starts
        self.often = self.seen >= LEAST_SEEN
        self.chance = np.maximum(self.count0 - DISCOUNT, DISCOUNT) / max(self.total, 1)

    # Later passes: what the present contexts gain over the state they would replace, how often
    # each word follows the contexts one word longer, and in the second pass the vocabulary.
    def _lengthen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts one word longer, how often they were seen, and where that is often enough."""
        seen = np.roll(self.count, 1)
        return (_pair(np.roll(self.context, 1), self.before, 2), seen,
                (self.place >= self.depth) & (seen >= LEAST_SEEN))

    def _counted(self, often: np.ndarray) -> np.ndarray:
        """Where the words after the longer contexts are counted by key: only after two words."""
        return often if self.depth == 1 else np.zeros(len(often), bool)

    def _longer_keys(self, context: np.ndarray, often: np.ndarray) -> np.ndarray:
        return np.concatenate([_pair(context[often], self.word[often], 3), self.context[self.often],
                               np.array([_WORDS] * (self.depth == 1), np.uint64)])

    def longer(self) -> exchange.Statistics:
        """Gains, and counts as negative numbers, so that only a retained context has a positive sum."""
        context, _, often = self._lengthen()
        often, at = self._counted(often), self.often
        count = np.maximum(self.count[at], 1)
        gain = np.log(count / self.seen[at]) - np.log(self.chance[at]) - PENALTY / count
        known = np.where(self.learned, 1.0 / np.maximum(self.count0, 1), 0.0).sum()
        values = [-self.learned[often].astype(float), np.where(self.learned[at], gain, 0.0),
                  [-known] * (self.depth == 1)]
        return exchange.distinct(self._longer_keys(context, often), np.concatenate(values), np.add)

    def _read_longer(self, answers: pa.Table, step: int) -> None:
        context, seen, often = self._lengthen()
        counted = self._counted(often)
        got = exchange.read_answers(answers, "<f4", step)[exchange.numbered(self._longer_keys(context, counted))]
        n, m = int(counted.sum()), int(self.often.sum())
        if self.depth == 1:
            self.vocabulary = round(-got[-1])
            unseen = DISCOUNT * self.vocabulary / self.total if self.total else 1.0
            self.chance = np.where(self.count0 > 0, (self.count0 - DISCOUNT) / max(self.total, 1), unseen)
        keep = np.zeros(len(self.word), bool)
        keep[self.often] = got[n:n + m] > 0
        self.chance = np.where(keep, (self.count + PRIOR * self.chance) / (self.seen + PRIOR), self.chance)
        self.scored_by_context |= keep
        self.context, self.seen, self.often = context, seen, often
        self.count = np.zeros(len(self.word))
        self.count[counted] = -got[:n]
        self.depth += 1


def _short(sums: np.ndarray) -> np.ndarray:
    """Sums of ``longer`` as round numbers, which pack well: all that counts of a gain is whether it is positive."""
    return np.where(sums > 0, 1.0, np.round(sums))


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ``sizes`` numbers each as one binary value per text; null where there are none."""
    offsets = np.concatenate(([0], np.cumsum(sizes))) * values.dtype.itemsize
    empty = np.packbits(sizes > 0, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        pa.py_buffer(empty), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _numbers(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _short_words(words: np.ndarray, sizes: np.ndarray, needed: np.ndarray) -> pa.Array:
    """Each needed text's start and tokens in 32 bits; 0 stands for no word."""
    firsts = np.cumsum(sizes) - sizes
    words = np.maximum(np.insert(words, firsts, _START) >> np.uint64(32), np.uint64(1)).astype("<u4")
    return _binaries(words[np.repeat(needed, sizes + 1)], np.where(needed, sizes + 1, 0))


def _begin(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts with the scores of those tokens that no context of three words can improve."""
    texts = texts.sort_by([("doc_id", "ascending"), ("held_out", "ascending"), ("text", "ascending")])
    t = _Tokens(texts, answers, 3)
    base = np.log10((t.count0 + 0.1) / (t.total + 0.1 * (t.vocabulary + 1)))
    per_text = lambda x: np.add.reduceat(x, t.firsts)
    waiting = per_text(t.often.astype(np.int64))
    score = np.where(t.often, 0.0, np.log10(t.chance))
    return pa.table({
        "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(t.sizes.astype(np.int64)),
        "n_known": pa.array(per_text((t.count0 > 0).astype(np.int64))),
        "train_tokens": pa.array(np.full(len(t.sizes), t.total, np.int64)),
        "base_score": pa.array(per_text(base)), "score": pa.array(per_text(score)),
        "n_contexts": pa.array(per_text((t.scored_by_context & ~t.often).astype(np.int64))),
        exchange.BLOCK: texts[exchange.BLOCK], "row": pa.array(np.arange(len(t.sizes), dtype=np.int32)),
        "words": _short_words(t.word, t.sizes, waiting > 0),
        "places": _binaries(t.place[t.often].astype("<i4"), waiting),
        "chances": _binaries(t.chance[t.often].astype("<f4"), waiting),
        "by_context": _binaries(t.scored_by_context[t.often].astype(np.uint8), waiting)})


class _Waiting:
    """The tokens of a block whose longest context is still to be found, for contexts of ``depth`` words and more."""

    def __init__(self, texts: pa.Table, depth: int, buckets: int) -> None:
        self.texts = texts.sort_by("row")
        self.words, firsts = _numbers(self.texts["words"], "<u4")
        self.places, bounds = _numbers(self.texts["places"], "<i4")
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.first = firsts[self.text]
        self.at = self.first + 1 + self.places
        self.depth = depth
        self.context = run_hashes(self.words, self.at - depth, depth)
        bucket = ((self.context >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.cuts = np.searchsorted(bucket[self.order], np.arange(buckets + 1))

    def send(self, more: int) -> pa.Table:
        """For each bucket its tokens: context, ``more`` earlier words, next word, its chance so far, whether learned."""
        learned = ~self.texts["held_out"].to_numpy()[self.text]
        chances = _numbers(self.texts["chances"], "<f4")[0]
        block = self.texts[exchange.BLOCK][0].as_py()
        runs = np.lib.stride_tricks.sliding_window_view(np.insert(self.words, 0, np.zeros(more, "<u4")), more)
        rows = []
        for bucket in np.flatnonzero(np.diff(self.cuts)).tolist():
            of = self.order[self.cuts[bucket]:self.cuts[bucket + 1]]
            ends = self.at[of] - self.depth
            earlier = runs[ends][:, ::-1].T.copy()
            earlier[np.arange(more)[:, None] >= (ends - self.first[of])] = 0  # before the text
            rows.append((bucket, block, self.context[of].tobytes(), b"".join(x.tobytes() for x in (
                self.words[self.at[of]], chances[of], earlier, learned[of]))))
        return exchange.packed(rows)

    def receive(self, answers: pa.Table, more: int) -> pa.Table:
        """The texts with the scores of the tokens that are decided now, and the others waiting."""
        if len(self.at) == 0:
            return self.texts
        answers = answers.sort_by("bucket")
        chances, by_context, waits = np.zeros(len(self.at)), np.zeros(len(self.at), bool), np.zeros(len(self.at), bool)
        chances[self.order] = np.concatenate([np.frombuffer(x.as_buffer(), "<f4") for x in answers["keys"]])
        flags = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in answers["payload"]])
        by_context[self.order], waits[self.order] = flags & 1, flags & 2
        by_context |= _numbers(self.texts["by_context"], "u1")[0] > 0
        waits &= self.at - self.depth - more > self.first
        per_text = lambda x: np.bincount(self.text, x, self.texts.num_rows)
        waiting = per_text(waits).astype(np.int64)
        sizes = np.diff(_numbers(self.texts["words"], "<u4")[1])
        new = {"score": pa.array(self.texts["score"].to_numpy() + per_text(np.where(waits, 0.0, np.log10(chances)))),
               "n_contexts": pa.array(self.texts["n_contexts"].to_numpy() + per_text(by_context & ~waits).astype(np.int64)),
               "words": _binaries(self.words[np.repeat(waiting > 0, sizes)], np.where(waiting > 0, sizes, 0)),
               "places": _binaries(self.places[waits], waiting),
               "chances": _binaries(chances[waits].astype("<f4"), waiting),
               "by_context": _binaries(by_context[waits].astype(np.uint8), waiting)}
        return pa.table({name: new.get(name, self.texts[name]) for name in self.texts.column_names})


def _decide(rows: pa.Table, more: int, end: int | None) -> pa.Table:
    """The chance of each token of a bucket after contexts of up to ``more`` further words.

    Each comes with two flags: whether one of these contexts scores it, and
    whether a longer one might.  With ``end``, contexts of that many further
    words are not part of the tree.  ``retained`` has the numbers of further
    words at which a context was retained.
    """
    sizes = np.array([len(k.as_buffer()) // 8 for k in rows["keys"]])
    context = np.concatenate([np.frombuffer(k.as_buffer(), "<u8") for k in rows["keys"]])
    parts = []
    for n, data in zip(sizes.tolist(), rows["payload"]):
        data = data.as_buffer()
        parts.append((np.frombuffer(data, "<u4", n), np.frombuffer(data, "<f4", n, 4 * n),
                      np.frombuffer(data, "<u4", more * n, 8 * n).reshape(more, n),
                      np.frombuffer(data, bool, n, (8 + 4 * more) * n)))
    word, chances, earlier, learned = (np.concatenate(x, axis=-1) for x in zip(*parts))
    word, chances = word.astype(np.uint64), chances.astype(float)
    by_context, at, retained = np.zeros(len(word), bool), np.arange(len(word)), []
    for step in range(more + 1 if end is None else end):
        if step:
            added = earlier[step - 1, at]
            at, context = at[added > 0], _pair(context[added > 0], added[added > 0].astype(np.uint64), 2)
        group = exchange.numbered(context)
        often = (np.bincount(group, learned[at]) >= LEAST_SEEN)[group]
        at, context = at[often], context[often]
        if len(at) == 0:
            break
        group, pair, learns, chance = (exchange.numbered(context), exchange.numbered(_pair(context, word[at], 3)),
                                       learned[at], chances[at])
        seen, count = np.bincount(group, learns)[group], np.bincount(pair, learns)[pair]
        times = np.maximum(count, 1)
        gain = np.where(learns, np.log(times / seen) - np.log(chance) - PENALTY / times, 0.0)
        keep = (np.bincount(group, gain) > 0)[group]
        chance = np.where(keep, (count + PRIOR * chance) / (seen + PRIOR), chance)
        chances[at] = chance
        by_context[at] |= keep
        retained += [step] * bool(keep.any())
        # A longer context gains at most -count * log(chance) - PENALTY from a word.
        hopeful = (np.bincount(group, learns & (-count * np.log(chance) > PENALTY)) > 0)[group]
        at, context = at[hopeful], context[hopeful]
    flags = by_context.astype(np.uint8)
    flags[at] |= 2 * (end is None)
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({"bucket": rows["bucket"], "block": rows["block"],
                     "keys": pa.array([x.tobytes() for x in np.split(chances.astype("<f4"), cuts)], pa.binary()),
                     "payload": pa.array([x.tobytes() for x in np.split(flags, cuts)], pa.binary()),
                     "retained": pa.array([retained] + [[]] * (len(sizes) - 1), pa.list_(pa.int32()))})


def _retains(answers: DataFrame) -> bool:
    """Whether any context of two words is retained."""
    def positive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = any((exchange.unpack_values(x, "<f4") > 0).any() for x in batch.column(0))
            yield pa.RecordBatch.from_pydict({"found": [found]})
    return bool(answers.select("payload").mapInArrow(positive, "found boolean").agg(F.max("found")).first()[0])


def _decided(sent: DataFrame, more: int, end: int | None = None) -> DataFrame:
    """What ``_decide`` finds in every bucket, up to the length at which the tree ends."""
    found = materialize(sent.groupBy("bucket").applyInArrow(
        lambda rows: _decide(rows, more, end), exchange.PACKED + ", retained array<int>"))
    if end is None:
        retained = {r[0] for r in found.select(F.explode("retained")).distinct().collect()}
        missing = set(range(more + 1)) - retained
        if missing:
            return _decided(sent, more, min(missing))
    return found.drop("retained")


def _with_longer_contexts(texts: DataFrame, depth: int, more: int, tokens: int) -> DataFrame:
    """The waiting texts after contexts of ``depth`` to ``depth + more`` words."""
    buckets = tokens * (17 + 4 * more) // BUCKET_BYTES + 1
    sent = texts.groupBy(exchange.BLOCK).applyInArrow(
        lambda rows: _Waiting(rows, depth, buckets).send(more), exchange.PACKED)
    return exchange.finish(texts, _decided(sent, more),
                           lambda rows, got: _Waiting(rows, depth, buckets).receive(got, more), _OPEN)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, learning from the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word frequencies alone), score and n_contexts
    (tokens scored by a context of at least one word).
    """
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocked, blocks = exchange.in_blocks(marked, most=BLOCK_BYTES)
    answers = materialize(exchange.gather(blocked, blocks, lambda texts: _Tokens(texts, None, 0).counts(), "<i8", np.add)
                          .withColumn("step", F.lit(1)))
    for steps in (1, 2):
        longer = materialize(exchange.gather(
            blocked, blocks, lambda texts, got, read=steps: _Tokens(texts, got, read).longer(), "<f4", np.add, answers,
            _short).withColumn("step", F.lit(steps + 1)))
        answers = answers.union(longer)
    # Contexts of three and four words are decided before any text is stored, as they settle most tokens.
    sent = exchange.finish(blocked, answers, lambda texts, got: _Waiting(_begin(texts, got), 3, blocks).send(1),
                           exchange.PACKED)
    answers = answers.union(_decided(sent, 1, None if _retains(longer) else 0).withColumn("step", F.lit(4)))
    texts = materialize(exchange.finish(
        blocked, answers, lambda texts, got: _Waiting(_begin(texts, got), 3, blocks).receive(
            got.filter(pc.equal(got["step"], 4)), 1), _OPEN))
    columns = [c.split()[0] for c in _SCORED.split(", ")]
    scored, depth = texts.filter("places is null").select(columns), 5
    while tokens := texts.agg(F.sum(F.octet_length("places"))).first()[0]:
        more = depth * 3 // 2
        texts = materialize(_with_longer_contexts(texts.filter("places is not null"), depth, more, tokens // 4))
        scored = scored.union(texts.filter("places is null").select(columns))
        depth += more + 1
    return scored


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that a tenth of them, by checksum of the id, is held out from."""
    docs = load_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
