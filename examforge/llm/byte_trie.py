"""Prediction by partial matching: each byte is predicted from up to five bytes before it.

The longest context that training texts hold predicts the bytes seen after it, by how often each followed, and keeps a
share for the others: one count for each different byte. That share goes to the next shorter context, where the bytes
that the longer one has seen no longer take part, and so on down to no context at all. Texts begin in, and end with,
the byte 255, which UTF-8 never uses.

A prediction is one number: the context, nearest byte first, then the predicted byte. So all contexts with the same last
bytes are neighbours when sorted, and a part of the trie can be worked out on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from examforge.llm.words import utf8

LONGEST = 5
SHARED = 2
_END = 255
_PART = 1 << 20


def predictions(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts, and each text's end, with its context, and the row of each; in parts of bounded size."""
    data, offsets = utf8(column)
    rows = np.arange(len(column), dtype=np.int32)
    padded = np.full(len(data) + LONGEST * (len(column) + 1), _END, np.uint8)
    for row, start, end in zip(rows.tolist(), offsets.tolist(), offsets[1:].tolist()):
        padded[start + LONGEST * (row + 1):end + LONGEST * (row + 1)] = data[start:end]
    row_of = np.repeat(rows, np.diff(offsets) + LONGEST)
    wanted = np.ones(len(row_of), bool)
    for after in range(1, LONGEST):
        wanted[offsets[1:] + LONGEST * rows + after] = False
    for start in range(0, len(row_of), _PART):
        part = slice(start, min(start + _PART, len(row_of)))
        codes = np.zeros(part.stop - start, np.uint64)
        for k in (*reversed(range(LONGEST)), LONGEST):
            codes <<= np.uint64(8)
            codes |= padded[start + k:part.stop + k]
        yield codes[wanted[part]], row_of[part][wanted[part]]


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def shorter(codes: np.ndarray) -> np.ndarray:
    """The same predictions without the farthest byte of their contexts."""
    return codes >> np.uint64(16) << np.uint64(8) | codes & np.uint64(0xFF)


def _found(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of sorted keys for the wanted ones, 0 where there is none."""
    if not len(keys):
        return [np.zeros(len(wanted), np.int64) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [np.where(keys[at] == wanted, x[at], 0) for x in values]


class Level:
    """Counts of bytes after all contexts of one length."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts = codes, counts
        self.contexts, self.first = np.unique(codes >> np.uint64(8), return_index=True)
        self.totals, self.different = self.sums(counts), self.sums((counts > 0).astype(np.int64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else values

    def shorter(self) -> Level:
        return Level(*merged(shorter(self.codes), self.counts))


def levels(codes: np.ndarray, counts: np.ndarray, number: int) -> list[Level]:
    """The level of these predictions and the next shorter ones, ``number`` in all."""
    found = [Level(codes, counts)]
    while len(found) < number:
        found.append(found[-1].shorter())
    return found


def log_chances(codes: np.ndarray, counts: np.ndarray, short: list[Level]) -> np.ndarray:
    """log10 of the probability of each of the sorted predictions ``codes``, seen ``counts`` times (0 is fine).

    They hold all that was seen after contexts with the same last three bytes; ``short`` has the levels of contexts of
    two, one and no bytes, over everything.
    """
    trie = levels(codes, counts, LONGEST - SHARED) + short
    chance, still_open = np.ones(len(codes)), np.ones(len(codes), bool)
    seen_total = seen_different = np.zeros(len(codes), np.int64)  # what longer contexts have seen takes no part
    for level, below in zip(trie, [*trie[1:], None]):
        count, = _found(level.codes, codes, level.counts)
        again = _found(below.codes, shorter(level.codes), below.counts)[0] * (level.counts > 0) if below else level.counts
        total, different, again = _found(level.contexts, codes >> np.uint64(8), level.totals, level.different, level.sums(again))
        new = different - seen_different
        mass = total - seen_total + new
        share = np.where(count > 0, count, new) / np.maximum(mass, 1)
        chance = np.where(still_open & (mass > 0), chance * share, chance)
        still_open &= count == 0
        seen_total, seen_different, codes = again, different, shorter(codes)
    return np.log10(np.where(still_open, chance / (256 - seen_different), chance))
