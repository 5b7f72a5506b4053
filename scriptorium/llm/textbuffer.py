"""Vectorised word and shingle hashes over Arrow string columns.

A batch of texts is read as one byte buffer, so words are found and hashed
with a few passes of array arithmetic instead of a loop over words.  Words
are runs of bytes other than space and the control characters 9 to 13; A-Z
count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Random odd base and one random 64-bit value per byte; spaces weigh nothing.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WEIGHT = np.random.default_rng(20111).integers(1, 1 << 63, 256, dtype=np.uint64)
_WEIGHT[ord("A"):ord("Z") + 1] = _WEIGHT[ord("a"):ord("z") + 1]
_WEIGHT[_IS_SPACE] = 0

_KEPT_POWERS = 1 << 20
_POWERS: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # combine_chunks keeps very large columns apart
        column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of ``base``; up to _KEPT_POWERS of them are computed once."""
    known = _POWERS.get(int(base))
    if known is not None and n <= len(known):
        return known[:n]
    out = np.full(max(n, _KEPT_POWERS), base, dtype=np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if len(out) == _KEPT_POWERS:
        _POWERS[int(base)] = out
    return out[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i have ``hashes[bounds[i]:bounds[i + 1]]``."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_IS_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[firsts] = word[firsts]
    at = np.flatnonzero(start)
    if len(at) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    weighted = _WEIGHT[data]
    weighted *= _powers(_BASE, len(data))
    back = _powers(_BASE_INVERSE, len(data))[at]
    return mix(np.add.reduceat(weighted, at) * back), np.searchsorted(at, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their bounds per text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - width + 1, 0)
    sizes = np.where((counts > 0) & (full == 0), 1, full)
    out_bounds = np.concatenate(([0], np.cumsum(sizes)))
    n = len(words)
    if n == 0:
        return np.zeros(0, np.uint64), out_bounds
    every = np.zeros(n, np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        every[:n - k] += words[k:] * np.uint64(factor)
    every = mix(every)
    keep = np.zeros(n + 1, np.int64)
    np.add.at(keep, bounds[:-1][full > 0], 1)
    np.add.at(keep, (bounds[:-1] + full)[full > 0], -1)
    keep = np.cumsum(keep[:-1]) > 0
    short = np.flatnonzero((counts > 0) & (full == 0))
    for i in short:
        h = np.uint64(counts[i])
        for w in words[bounds[i]:bounds[i + 1]]:
            h = mix(np.array([h ^ w], np.uint64) * np.uint64(0xD6E8FEB86659FD93))[0]
        every[bounds[i]] = h
        keep[bounds[i]] = True
    return every[keep], out_bounds


def run_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words that begin at ``starts``."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        mix(words.astype(np.uint64)) * _powers(_BASE, len(words)), dtype=np.uint64)))
    return mix((sums[starts + width] - sums[starts]) * _powers(_BASE_INVERSE, len(words))[starts])
