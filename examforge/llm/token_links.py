"""Links between the tokens that two vocabularies give the same texts, with counts over the whole corpus.

Both token sequences of a text are cut into groups where tokens of both end at the same byte. The tokens that end there are
linked. How often a pair of ids is linked in all texts is counted outside memory:

1. Blocks of documents are encoded. The links of a block are sorted by id pair, one side first, and dealt by that side into
   parts; each part is a compressed run.
2. A heap merges the runs of a part and adds up each pair, a bounded number of runs at a time, until one run per part is left.
   As it lies in the order of one side's ids, the highest count of each such id comes with it.
3. The counts stream back past the runs of the blocks, and each block adds them up for its documents.

So a pair that most documents hold is one record per block, never one group of documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.llm.byte_pairs import BytePairs, Matches
from examforge.llm.words import bounded
from examforge.sources.sinks import materialize

_ID_BITS = 20
_PART_BITS = 6
_RUNS_AT_ONCE = 64
_BLOCKS_PER_REPLY = 4096
_BLOCK_BYTES = 2 << 20
# A word with the spaces before it, and with those that end the text.
_SPACED = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")


class Pieces(Matches):
    """Encodes texts by a SentencePiece vocabulary, word by word if no piece goes on behind a space."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.apart = not any("▁" in name.lstrip("▁") for name in names)
        super().__init__()

    def split(self, text: str) -> list[str]:
        return _SPACED.findall(" " + text) if self.apart else [" " + text]

    def encode_new(self, matches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each match; none if they don't spell it, so that its text comes out too short."""
        found = [own if b"".join(map(self.tokens.__getitem__, own)) == match.encode() else []
                 for match, own in zip(matches, self.processor.encode([match[1:] for match in matches], num_threads=1))]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for own in found for i in own), np.uint32, int(counts.sum())), counts


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate(columns).tobytes())


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _packed_ids(ids: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones, which packs better than whole numbers."""
    return _packed(np.ascontiguousarray(ids.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).ravel())


def _unpacked_ids(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(_unpacked(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _run(keys: np.ndarray, values: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=0), values)


def _records(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, values = np.split(_unpacked(run), 2)
    return np.cumsum(steps), values


class Alignment:
    """The tokens of a block of texts by both vocabularies, texts one after the other, and where tokens of both end."""

    def __init__(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.a, self.b = a, b
        ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
        marks = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        self.last_a, self.last_b = marks[1, ends_a], marks[0, ends_b]

    def keys(self) -> np.ndarray:
        """Each link as one number: the id of the second vocabulary, spread over the parts, then that of the first."""
        side = self.b[self.last_b].astype(np.int64) * 0x9E375 & (1 << _ID_BITS) - 1
        return side << _ID_BITS | self.a[self.last_a]

    def codes(self) -> np.ndarray:
        """The tokens in the order of their groups, the first vocabulary's first: four times the id, and what follows it.

        What follows is 0 within a side, 1 between the sides and 2 behind a group.
        """
        end_a, end_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + np.concatenate([[0], end_b])[group_a]] = 4 * self.a.astype(np.int64) + self.last_a
        codes[np.arange(len(self.b)) + end_a[group_b]] = 4 * self.b.astype(np.int64) + 2 * self.last_b
        return codes


def _encode(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block of documents: their tokens, and the runs of their links."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        pairs, pieces = BytePairs(ranks), Pieces(model)
        sizes = [_sizes(ranks), np.fromiter(map(len, pieces.tokens), np.int64)]
        number = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, "text", _BLOCK_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            length = np.array([len(text.encode()) + 1 for text in texts])
            sides = [pairs.encode([" " + text for text in texts]), pieces.encode(texts)]
            good = length > 1
            for (ids, first), size in zip(sides, sizes):
                good &= np.diff(np.concatenate([[0], np.cumsum(size[ids])])[first]) == length
            counts = [np.where(good, np.diff(first), 0) for _, first in sides]
            a, b = (ids[np.repeat(good, np.diff(first))] for ids, first in sides)
            keys, times = np.unique(Alignment(a, b, *sizes).keys(), return_counts=True)
            cuts = np.searchsorted(keys, np.arange((1 << _PART_BITS) + 1) << 2 * _ID_BITS - _PART_BITS)
            yield pa.RecordBatch.from_pylist([{
                "block": number, "doc_id": batch.column("doc_id").to_pylist(), "n_a": counts[0].tolist(),
                "n_b": counts[1].tolist(), "a": _packed_ids(a), "b": _packed_ids(b),
                "runs": [{"part": part, "run": _run(keys[start:end], times[start:end])}
                         for part, (start, end) in enumerate(zip(cuts, cuts[1:])) if start < end],
            }], _BLOCK)
            number += 1
    return encode


_BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("a", pa.binary()), ("b", pa.binary()), ("runs", pa.list_(pa.struct([("part", pa.int32()), ("run", pa.binary())])))])
_BLOCKS = ("block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, a binary, b binary, "
           "runs array<struct<part:int,run:binary>>")


def _sizes(ranks: dict[bytes, int]) -> np.ndarray:
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return sizes


def _merged(table: pa.Table) -> pa.Table:
    """One run from the runs of a part."""
    runs = [zip(*map(np.ndarray.tolist, _records(run))) for run in table.column("run").to_pylist()]
    keys, totals = array("q"), array("q")
    for key, records in groupby(merge(*runs), itemgetter(0)):
        keys.append(key)
        totals.append(sum(map(itemgetter(1), records)))
    return pa.table({"part": table.column("part")[:1], "run": pa.array([_run(np.array(keys), np.array(totals))], pa.binary())})


def _reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of a block's run, twice its count, plus one if its second id has no higher one.

    The counts of a part come first, as block -1.
    """
    keys = answers = np.zeros(0, np.int64)
    for batch in batches:
        rows = []
        for block, part, run in zip(*(batch.column(name).to_pylist() for name in ("block", "part", "run"))):
            own, values = _records(run)
            if block < 0:
                keys, side = own, own >> _ID_BITS
                starts = np.flatnonzero(np.diff(side, prepend=-1))
                most = np.repeat(np.maximum.reduceat(values, starts), np.diff(np.append(starts, len(side))))
                answers = 2 * values + (values == most)
            else:
                rows.append({"block": block, "part": part, "reply": _packed(answers[np.searchsorted(keys, own)])})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("part", pa.int32()), ("reply", pa.binary())]))


def _finish(sizes: tuple[np.ndarray, np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The documents of a block, from its tokens and the replies for its runs."""
    shown: list[str] = []

    def finish(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        if not shown:
            shown.extend(f"{code >> 2}{',|;,'[code & 3]}" for code in range(4 * max(map(len, sizes))))
        block = {name: blocks.column(name).combine_chunks()[0] for name in blocks.column_names}
        found = Alignment(*(_unpacked_ids(block[side].as_py()) for side in "ab"), *sizes)
        _, place = np.unique(found.keys(), return_inverse=True)
        answers = [_unpacked(reply) for reply in replies.sort_by("part").column("reply").to_pylist()]
        answer = np.concatenate([np.zeros(0, np.int64), *answers])[place]
        n_a, n_b = (block[name].values.to_numpy() for name in ("n_a", "n_b"))
        first_a, first = np.cumsum(np.append(0, n_a)), np.cumsum(np.append(0, n_a + n_b))
        links = np.append(0, np.cumsum(found.last_a))[first_a]
        codes = found.codes()
        groups = ["".join(map(shown.__getitem__, codes[start:end].tolist()))[:-1] for start, end in zip(first, first[1:])]
        return pa.table({
            "doc_id": block["doc_id"].values, "n_a": n_a, "n_b": n_b, "n_links": np.diff(links),
            "n_best": np.diff(np.append(0, np.cumsum(answer & 1))[links]),
            "count_sum": np.diff(np.append(0, np.cumsum(answer >> 1))[links]), "groups": groups})
    return finish


def link_tokens(documents: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Per document, its tokens by two vocabularies in groups, and how common its links are in all documents.

    ``ranks`` are those of a byte-level BPE (see :mod:`examforge.llm.byte_pairs`), which encodes a space and the text;
    ``model`` is a SentencePiece model that puts the space there itself. Columns:

    * ``doc_id``, ``n_a`` and ``n_b``: the numbers of tokens,
    * ``n_links``: links, one for each group, between the tokens that end it,
    * ``n_best``: links whose pair is linked as often as any pair with the same ``model`` id, in all documents,
    * ``count_sum``: the sum, over the links, of how often their pairs are linked in all documents,
    * ``groups``: the ids, as in ``1,2|3;4|5,6``: groups apart by semicolons, the two sides by a bar.

    A text that is null or empty, or that the model's pieces don't spell, has no tokens. Repeated rows count each; other
    columns are not used. Both vocabularies have fewer than 1,048,576 ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = materialize(texts.mapInArrow(_encode(shared), _BLOCKS), "token-blocks")
    runs = blocks.select("block", F.inline("runs"))
    width = n_blocks = blocks.count()
    counts = runs.select("part", "run")
    while True:
        width = max(1, -(-width // _RUNS_AT_ONCE))
        share = F.pmod(F.xxhash64("run"), F.lit(width))
        counts = materialize(counts.groupBy("part", share).applyInArrow(_merged, "part int, run binary"), "pair-counts")
        if width == 1:
            break
    shares = n_blocks // _BLOCKS_PER_REPLY + 1
    share = F.pmod(F.xxhash64("block"), F.lit(shares))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share")
    both = counts.select(F.lit(-1).cast("long").alias("block"), "part", "run", copies)
    both = both.union(runs.select("block", "part", "run", share)).repartition("part", "share").sortWithinPartitions("part", "share", "block")
    replies = both.select("block", "part", "run").mapInArrow(_reply, "block bigint, part int, reply binary")
    # Block by block, since several at once take much memory outside the heap.
    return blocks.drop("runs").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _finish((_sizes(ranks), np.array([len(token) for token in Pieces(model).tokens]))),
        "doc_id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
