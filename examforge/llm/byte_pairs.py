"""Byte-level BPE with a vocabulary's merge ranks: texts of any length to token ids, and back.

A pattern splits texts, and pairs of tokens merge within each match. All matches that a task hasn't seen before lie in one
long linked list of tokens, with borders between them. The pairs that can merge wait in one bucket per merge rank, as
positions in that list. A bitmap of two levels has a bit for each bucket in use; its first set bit names the next rank, and
the bucket's pairs merge together. Entries whose pair has changed since are stale and skipped. The number of steps is
bounded by the vocabulary, however long a match is.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.llm.words import bounded, ragged

# How these vocabularies split texts: contractions, words, numbers and other signs with a space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_KNOWN = 300_000
_AT_ONCE = 1 << 16
_BATCH_BYTES = 2 << 20
_LONG = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_level_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The same from a byte-level BPE file of the ``tokenizers`` library whose ids are in the order of merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
    letters = {chr(byte): byte for byte in shown}
    letters |= {chr(256 + i): byte for i, byte in enumerate(b for b in range(256) if b not in shown)}
    content = json.loads(tokenizer_json)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if token not in special}


def _stand_ins() -> dict[int, str]:
    """Characters that ``regex`` and ``tiktoken`` class differently, each with one that both put in tiktoken's class.

    The two libraries know different versions of Unicode.
    """
    every = np.concatenate([np.arange(128, 0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    single = {bytes([byte]): byte for byte in range(256)}
    kinds = [(kind, tiktoken.Encoding("class", pat_str=kind + "+", mergeable_ranks=single, special_tokens={}))
             for kind in (r"\p{L}", r"\p{N}")]
    table = {}
    for start in range(0, len(every), _AT_ONCE):
        part = every[start:start + _AT_ONCE].tobytes().decode("utf-32-le")
        (letters, own_letters), (digits, own_digits) = (
            (set(theirs.decode(theirs.encode_ordinary(part))), set(regex.findall(kind, part))) for kind, theirs in kinds)
        for character in letters ^ own_letters | digits ^ own_digits:
            table[ord(character)] = "é" if character in letters else "²" if character in digits else "¤"
    return table


class RankQueue:
    """Positions of pairs that wait to merge, lowest rank first."""

    def __init__(self, ranks: int):
        self.groups = [0] * (ranks // 256 + 1)
        self.used = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist() if len(ranks) else ()):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                self.groups[rank >> 8] |= 1 << (rank & 255)
                self.used |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order."""
        group = (self.used & -self.used).bit_length() - 1
        bits = self.groups[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.groups[group] = bits & (bits - 1)
        if not self.groups[group]:
            self.used &= self.used - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.sort(np.concatenate(found))


class _Numbers(dict):
    """Numbers matches in the order in which they first occur."""

    def __missing__(self, match: str) -> int:
        self[match] = number = len(self)
        return number


class Matches:
    """Encodes texts piece by piece, and remembers the pieces that it has seen.

    New pieces are encoded, and known ones looked up, a bounded number at a time, since both take many times the memory of
    the text.
    """

    def __init__(self):
        self.forget()

    def split(self, text: str) -> Iterable[str]:
        """The pieces of a text that are encoded apart, in order."""
        raise NotImplementedError

    def encode_new(self, matches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and the number of ids of each piece."""
        raise NotImplementedError

    def forget(self) -> None:
        self.numbers, self.first, self.ids = _Numbers(), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and for each text the index of its first id (one more at the end)."""
        if len(self.numbers) > _MOST_KNOWN:
            self.forget()
        known = len(self.numbers)
        own = [np.fromiter(map(self.numbers.__getitem__, self.split(text)), np.int32) for text in texts]
        new = islice(self.numbers, known, None)
        while part := list(islice(new, _AT_ONCE)):
            ids, counts = self.encode_new(part)
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        matches = np.concatenate([np.zeros(0, np.int32), *own])
        counts = np.diff(self.first)[matches]
        ends = np.concatenate([[0], np.cumsum(counts)])
        found = np.empty(ends[-1], np.uint32)
        for start in range(0, len(matches), _AT_ONCE):
            stop = min(start + _AT_ONCE, len(matches))
            found[ends[start]:ends[stop]] = self.ids[ragged(self.first[matches[start:stop]], counts[start:stop])]
        return found, ends[np.cumsum([0, *map(len, own)])]


class BytePairs(Matches):
    """Encodes texts by merge ranks; the pieces are the matches of a pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        super().__init__()
        self.pattern = regex.compile(pattern)
        self.stand_ins = _stand_ins()
        self.rare = frozenset(map(chr, self.stand_ins))
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.size = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if len(token) == 2 or max(left, right) < rank:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()] or [0], np.int32)

    def split(self, text: str) -> Iterable[str]:
        if not text.isascii() and not self.rare.isdisjoint(text):
            return (text[slice(*match.span())] for match in self.pattern.finditer(text.translate(self.stand_ins)))
        return self.pattern.findall(text) if len(text) < _LONG else (match[0] for match in self.pattern.finditer(text))

    def encode_new(self, matches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        contents = [match.encode() for match in matches]
        return self.merge(np.frombuffer(b"".join(contents), np.uint8), np.fromiter(map(len, contents), np.int64, len(contents)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs of ids; -1 for those that don't merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.merged) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1) if len(self.pairs) else np.full(len(left), -1)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of matches that lie one after the other in ``data``, and the number of ids of each match."""
        size = len(data)
        begins = np.zeros(size + 1, bool)
        begins[0] = begins[np.cumsum(lengths)] = True
        tokens, alive = self.single[data], np.ones(size, bool)
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        waiting = np.full(size, -1, np.int32)
        queue = RankQueue(self.size)
        changed = np.flatnonzero(~begins[1:]).astype(np.int32)
        while True:
            if len(changed):
                waiting[changed] = ranks = self._ranks(tokens[changed], tokens[after[changed]])
                can = ranks >= 0
                queue.push(changed[can], ranks[can])
            if not queue.used:
                break
            rank, start = queue.pop()
            start = start[waiting[start] == rank]
            gone = after[start]
            overlap = gone[:-1] == start[1:]
            if overlap.any():  # as in "aaa": the leftmost pair merges, the next one has lost its first token
                run = np.arange(len(start))
                run -= np.maximum.accumulate(np.where(np.concatenate([[False], overlap]), 0, run))
                start, gone = start[run % 2 == 0], gone[run % 2 == 0]
            end = after[gone]
            after[start], before[end], tokens[start] = end, start, rank
            alive[gone] = False
            waiting[gone] = waiting[start] = -1
            changed = np.concatenate([start[~begins[end]], before[start[~begins[start]]]])
            if len(changed) > 1:
                changed = np.unique(changed)
        places = np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], np.cumsum(lengths)])]
        return tokens[alive].astype(np.uint32), np.diff(places)


def _encode(shared, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value, pattern)
        for batch in bounded(batches, "text", _BATCH_BYTES):
            ids, first = pairs.encode([text or "" for text in batch.column("text").to_pylist()])
            packed = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(4 * first), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), packed.cast(pa.binary())],
                                             names=["doc_id", "n_tokens", "ids"])
    return encode


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """``doc_id``, number of tokens and ``ids`` of every ``text``, without special tokens.

    ``ids`` are unsigned 32-bit integers in one binary value, least byte first: the form in which trainers read token files.
    ``ranks`` must hold every single byte, and each longer token must rank behind those that it was merged from, as in every
    trained vocabulary. A null or empty text has no tokens; repeated rows are encoded each; other columns
    are not used.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_encode(shared, pattern), "doc_id bigint, n_tokens bigint, ids binary")


def _decode(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in bounded(batches, "ids", _BATCH_BYTES):
            contents = []
            for ids in batch.column("ids"):
                own = memoryview(ids.as_py() or b"")
                try:
                    contents.append(b"".join(map(tokens.__getitem__, own.cast("I"))) if ids.is_valid else None)
                except (KeyError, TypeError):  # an id outside the vocabulary, or a cut one
                    contents.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(contents, pa.binary())],
                                             names=["doc_id", "ids", "content"])
    return decode


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` as :func:`encode_texts` packs them, and ``content``, the bytes that they stand for.

    ``content`` is null where ``ids`` is null, holds an id that the vocabulary lacks, or is cut within an id. It is UTF-8 if
    the ids are those of whole texts. Repeated rows are decoded each; other columns are not used.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids").mapInArrow(
        _decode(shared), "doc_id bigint, ids binary, content binary")
