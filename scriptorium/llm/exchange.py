"""Corpus-wide statistics of hashed keys, for jobs that read texts in blocks.

Documents are dealt into blocks of bounded size.  A block sends each of its
distinct keys once, with a value; all values of a key are combined, and the
block gets the result back in the order in which it sent its keys.  Keys
travel as packed arrays and are pre-aggregated in the block, so a key that
occurs in every document costs one entry per block.

The steps form one plan.  Spark shuffles the texts once and reuses that
shuffle for each pass over the blocks, and a lost executor's part is
recomputed from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20

_PACKED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("payload", pa.binary())])
PACKED = "bucket int, block long, keys binary, payload binary"

BLOCK = "_block"  # the column that holds a text's block number

Statistics = tuple[np.ndarray, np.ndarray]  # sorted distinct uint64 keys, and a value for each


def in_blocks(docs: DataFrame, text: str = "text", most: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a block number each, and the number of blocks (about ``most`` bytes of text each)."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // most + 1
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("long")), blocks


def sorted_places(keys: np.ndarray) -> np.ndarray:
    """The places of hashed keys in ascending order of the keys.

    Numbers sort several times faster than places by numbers.  So each key
    gives its low bits to its place, and the few keys that differ only in
    those bits are put in order afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    marked = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    marked.sort()
    order = (marked & low).astype(np.int64)
    ordered = keys[order]
    wrong = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(wrong):
        high = marked & ~low
        runs = zip(np.searchsorted(high, high[wrong], "left").tolist(), np.searchsorted(high, high[wrong], "right").tolist())
        for a, b in set(runs):
            order[a:b] = order[a:b][np.argsort(ordered[a:b])]
    return order


def numbered(keys: np.ndarray) -> np.ndarray:
    """The number of each key among the sorted distinct keys."""
    order = sorted_places(keys)
    ordered = keys[order]
    numbers = np.zeros(len(keys), np.int64)
    numbers[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return numbers


def distinct(keys: np.ndarray, values: np.ndarray, combine: np.ufunc) -> Statistics:
    """Sorted distinct keys with the combined values of each."""
    order = sorted_places(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], combine.reduceat(values[order], first) if len(keys) else values


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where the sorted keys pass from one bucket to the next; a bucket is a range of keys."""
    width = (1 << 64) // buckets + 1
    return np.searchsorted(keys, np.array([width * b for b in range(1, buckets)], np.uint64))


def _narrow(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, in as many bytes each as the largest needs."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    width = max(1, (int(steps[1:].max(initial=0)).bit_length() + 7) // 8)
    return keys[:1].tobytes() + bytes([width]) + steps[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(data: memoryview) -> np.ndarray:
    width = data[8]
    steps = np.frombuffer(data[9:], np.uint8).reshape(-1, width)
    keys = np.zeros((len(steps) + 1, 8), np.uint8)
    keys[1:, :width] = steps
    keys[0] = np.frombuffer(data[:8], np.uint8)
    return np.cumsum(keys.view("<u8").ravel(), dtype=np.uint64)


def pack_values(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second bytes and so on.

    Most counts are small and most floats round, so all but a few of these runs
    are constant, and Spark's shuffle compression leaves next to nothing of them.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack_values(data: pa.Scalar, dtype: str) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def packed(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    """Rows of (bucket, block, keys, payload) as a table."""
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _PACKED)],
                                schema=_PACKED)


def _pack(block: int, statistics: Statistics, buckets: int) -> pa.Table:
    keys, values = statistics
    cuts = bucket_cuts(keys, buckets)
    return packed([(b, block, _narrow(k), pack_values(v))
                   for b, (k, v) in enumerate(zip(np.split(keys, cuts), np.split(values, cuts))) if len(k)])


def _combined(rows: pa.Table, dtype: str, combine: np.ufunc, answer: np.ufunc) -> pa.Table:
    """Each block's keys of a bucket, with the values combined over all blocks."""
    keys = [_widen(memoryview(k.as_buffer())) for k in rows["keys"]]
    every = np.concatenate(keys)
    values = np.concatenate([unpack_values(v, dtype) for v in rows["payload"]])
    found, values = distinct(every, values.astype(float) if dtype[1] == "f" else values, combine)
    if dtype[1] == "u":  # sums of small integers come in a wider type; large ones stay at the most that fits
        values = np.minimum(values, np.iinfo(dtype).max)
    values = answer(values).astype(dtype)
    answers = [pack_values(values[np.searchsorted(found, k)]) for k in keys]
    empty = pa.array([b""] * len(answers), pa.binary())
    return pa.Table.from_arrays([rows["bucket"], rows["block"], empty, pa.array(answers, pa.binary())], schema=_PACKED)


def read_answers(rows: pa.Table, dtype: str, step: int | None = None) -> np.ndarray:
    """The combined values a block got back, in the order of its keys."""
    if step is not None:
        rows = rows.filter(pc.equal(rows["step"], step))
    rows = rows.sort_by("bucket")
    parts = [unpack_values(a, dtype) for a in rows["payload"]]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def gather(blocked: DataFrame, blocks: int, statistics: Callable[..., Statistics], dtype: str, combine: np.ufunc,
           answers: DataFrame | None = None, answer: np.ufunc = np.positive) -> DataFrame:
    """Combine each key's values over all blocks; returns the answers to each block.

    ``statistics(texts)``, or ``statistics(texts, answers)`` when it builds on
    earlier answers, gives a block's keys and values.  ``answer`` is applied to
    the combined values before they are sent back.
    """
    buckets = blocks

    def send(key: tuple, texts: pa.Table, earlier: pa.Table | None = None) -> pa.Table:
        if texts.num_rows == 0:
            return _PACKED.empty_table()
        made = statistics(texts) if earlier is None else statistics(texts, earlier)
        return _pack(key[0].as_py(), (made[0], made[1].astype(dtype)), buckets)

    if answers is None:
        sent = blocked.groupBy(BLOCK).applyInArrow(lambda key, texts: send(key, texts), PACKED)
    else:
        sent = (blocked.groupBy(BLOCK).cogroup(answers.groupBy("block"))
                .applyInArrow(lambda key, texts, earlier: send(key, texts, earlier), PACKED))
    return sent.groupBy("bucket").applyInArrow(lambda rows: _combined(rows, dtype, combine, answer), PACKED)


def finish(blocked: DataFrame, answers: DataFrame, make: Callable[[pa.Table, pa.Table], pa.Table],
           schema: str) -> DataFrame:
    """The result rows that ``make(texts, answers)`` gives for each block."""
    def run(texts: pa.Table, got: pa.Table) -> pa.Table:
        return make(texts, got)
    return blocked.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def slices(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of texts with about ``most`` bytes each, at least one text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)
