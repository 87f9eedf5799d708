"""Columnar text kernels: words, hashes and rolling windows over a batch of texts at once.

A word is a maximal run of bytes other than the space and the control
characters 0x09 to 0x0D, which never occur inside a multi-byte UTF-8 letter.
All functions work on the concatenated UTF-8 bytes of many texts, so their cost
is a few array passes per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # working arrays take about 60 bytes for each byte of a chunk

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table[:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``chunk_bytes`` bytes.

    Yields (first row, row after the last, bytes, offsets): text ``i`` of a run
    is ``bytes[offsets[i]:offsets[i + 1]]``.  Null texts are empty; a text is
    never split, so a longer one makes a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin in them.

    The words of text ``i`` are ``first[i]:first[i + 1]``; a word never crosses texts.
    ``separators`` marks the bytes that are in no word.
    """
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` gets the hash of any range of ``values``."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges; equal ranges of values hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes.

    A long text is hashed in pieces, since this takes about 30 bytes of memory for each byte.
    """
    result, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        last = max(int(np.searchsorted(starts, starts[first] + CHUNK_BYTES)), first + 1)
        low, high = starts[first], ends[last - 1]
        result[first:last] = range_hashes(prefix_hashes(BYTE_CODES[data[low:high]]), starts[first:last] - low, ends[first:last] - low)
        first = last
    return result


def windows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` items inside one text, and the number in each text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ranges(first[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenation of ``start, start + 1, ...`` with ``count`` numbers for each start."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum()), dtype=np.int64) + np.repeat(starts - before, counts)


def order_within(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order that sorts 64-bit ``values`` among those of the same owner; owners ascend already.

    One sort of a joint key, which holds the leading bits of the value, is much
    faster than a sort by two keys.  That one is left for keys that tie.
    """
    bits = np.uint64(max(int(owner[-1]).bit_length(), 1) if len(owner) else 1)
    keys = owner.astype(np.uint64) << (np.uint64(64) - bits) | values >> bits
    order = np.argsort(keys)
    keys, values_in_order = keys[order], values[order]
    if np.any((keys[1:] == keys[:-1]) & (values_in_order[1:] != values_in_order[:-1])):
        return np.lexsort((values, owner))
    return order


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts as an Arrow string column."""
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.string())


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unicode code points of UTF-8 bytes and where each begins."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    heads = data[leads]
    points = heads.astype(np.int32)
    wide = np.concatenate([data, np.zeros(3, np.uint8)])
    for low, high, mask, tail in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0x100, 0x07, 3)):
        own = np.flatnonzero((heads >= low) & (heads < high)) if high < 0x100 else np.flatnonzero(heads >= low)
        value = (heads[own] & mask).astype(np.int32)
        for k in range(1, tail + 1):
            value = value << 6 | (wide[leads[own] + k] & 0x3F)
        points[own] = np.minimum(value, 0x10FFFF)
    return points, leads
