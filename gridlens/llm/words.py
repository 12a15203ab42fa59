"""Words and word shingles of many texts at once, as 64-bit hashes.

Texts arrive as Arrow string columns. Their UTF-8 bytes are hashed in place:
a word's hash comes from the difference of two running sums of byte values
times powers of an odd number, so no word is copied or decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and where each text begins and ends."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, text: str | int = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows into slices of about ``most_bytes`` of text, to bound memory."""
    _, at = utf8(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse modulo 2^64, from 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 21)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def words(data: np.ndarray, at: np.ndarray, fold: bool = True,
          outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their first and end bytes, and each text's first word.

    Words are runs of bytes for which ``outside`` is not set, by default of
    anything but white space; ``fold`` lower-cases A-Z.
    """
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _VALUES)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, at)


def shingles(word_hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hashes of each ``n`` successive words, by the position of the first.

    With a ``step``, only every so many of the ``n`` are used: enough where the
    hashes given are themselves of ``step`` words.
    """
    count = max(0, len(word_hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(0, n, step):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + word_hashes[k:k + count]
    return mix(total)
