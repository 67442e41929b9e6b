"""Words of text columns as 64-bit hashes, computed on Arrow's UTF-8 buffers without a Python loop per word.

Separators are ASCII in every word rule here, so a byte table decides exactly where words start and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_PIECE = 1 << 20


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
BETWEEN_SPACES = byte_table(WHITE_SPACE)
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = _FOLDED[97:123]  # hashes that ignore ASCII case
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, grown on demand."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, _PIECE)
        _powers[:] = [np.multiply.accumulate(np.full(size, factor, np.uint64))
                      for factor in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = values + _MIX
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Ranges:
    """Hashes of any ranges of a byte array, from running sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, start: int, table: np.ndarray) -> int:
    """The end of the piece from ``start``: about a megabyte, never inside a word."""
    end = start + _PIECE
    while end < len(data):
        gaps = np.flatnonzero(~table[data[end - min(_PIECE // 2, end - start):end]])
        if len(gaps):
            return end - min(_PIECE // 2, end - start) + int(gaps[-1]) + 1
        end += _PIECE // 2
    return len(data)


def hash_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and per row the index of its first word (one more at the end)."""
    data, offsets = utf8(column)
    hashes, counts, start = [], np.zeros(len(offsets), np.int64), 0
    while start < len(data):
        end = _cut(data, start, table)
        piece = data[start:end]
        inside = table[piece]
        low, high = np.searchsorted(offsets, [start, end])
        rows = offsets[low:high] - start
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        before[rows] = False
        after[rows[rows > 0] - 1] = False
        first = np.flatnonzero(inside & ~before)
        last = np.flatnonzero(inside & ~after)
        counts[low:] += np.searchsorted(first, offsets[low:] - start)
        hashes.append(Ranges(piece, _FOLDED)(first, last + 1))
        start = end
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, row borders ignored; empty if there are fewer words."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total *= _MIX
        total += words[k:k + count]
        total ^= total >> np.uint64(29)
    return mixed(total)


def row_of_each(first: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated ranges start, start + 1, ... of the given lengths."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def bounded(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text takes at most ``most`` bytes each (or one row that takes more)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Keys:
    """A set of 64-bit keys that finds its members in long arrays: a table of hash bits first, then the keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = min(24, max(12, int(len(self.keys)).bit_length() + 5))
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.keys >> self.shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and which key."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.table[values >> self.shift])
        key = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        same = self.keys[key] == values[at]
        return at[same], key[same]
