"""Words of many texts as NumPy arrays, read straight from Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to this many bytes, which bounds the arrays' memory.
BLOCK_BYTES = 1 << 21
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory that a step's results take."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 1024), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text bounds of runs of rows; a null text is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, n)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separators, and each text's first run (n + 1)."""
    inside = ~separators[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    starts = inside & opens[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & opens[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = ends - starts
    reach = np.cumsum(lengths)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        done = reach[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(reach, done + BLOCK_BYTES, "right")))
        size = lengths[i:j]
        begin = np.cumsum(size) - size
        within = np.arange(size.sum()) - np.repeat(begin, size)
        values = (data[within + np.repeat(starts[i:j], size)].astype(np.uint64) + np.uint64(1)) * powers(int(size.max()))[within]
        out[i:j] = mix(np.add.reduceat(values, begin) + size.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        i = j
    return out
