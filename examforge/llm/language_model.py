"""Language-model scores of documents: a model of bytes learned from the corpus, beside a smoothed word model.

Counts of words and of byte contexts cover the whole corpus and are never gathered in one place. Documents are packed into
blocks, and a block lists each of its words and contexts once. The lists go to buckets, which add them up over all blocks
and work out what each entry is worth; then every block gets the values of its own entries and scores its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.llm.byte_trie import LONGEST, SHARED, Level, levels, log_chances, merged, predictions, shorter
from examforge.llm.words import BETWEEN_SPACES, bounded, hash_words, mixed, row_of_each, utf8
from examforge.sources.sinks import materialize

_END_WORD = np.uint64(1)
_BLOCK_BYTES = 8 << 20
_LISTS_AT_ONCE = 64
_LIST = "bucket int, keys binary, counts binary"
_BLOCKS = "block long, doc_ids array<long>, trained array<boolean>, texts binary, edges binary, lists array<struct<bucket:int,keys:binary,counts:binary>>"
_ARROW = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())), ("texts", pa.binary()), ("edges", pa.binary()),
    ("lists", pa.list_(pa.struct([("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])))])


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers of 64 bits, all lowest bytes first, so that the empty high ones take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and its end, and where each text's tokens start."""
    words, first = hash_words(column, BETWEEN_SPACES)
    return np.insert(words, first[1:], np.full(len(column), _END_WORD)), first + np.arange(len(first))


def _counted(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and how often each is marked as trained."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for values, trained in parts:
        own, n = np.unique(values[trained], return_counts=True)
        other = np.unique(values[~trained])
        keys, counts = merged(np.concatenate([keys, own, other]), np.concatenate([counts, n, np.zeros(len(other), np.int64)]))
    return keys, counts


def _lists(keys: np.ndarray, counts: np.ndarray, bucket: np.ndarray, first: int) -> Iterator[dict]:
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for number, part in zip(found.tolist(), np.split(order, starts[1:])):
        yield {"bucket": first + number, "keys": _packed_keys(keys[part]), "counts": _packed(counts[part])}


def _blocks(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per block of documents, with lists of its words, for the first buckets, and of its contexts, for the others."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, "text", _BLOCK_BYTES):
            text, trained = batch.column("text"), batch.column("trained").to_numpy(zero_copy_only=False).astype(bool)
            tokens, first = _tokens(text)
            words, n_words = _counted([(tokens, trained[row_of_each(first)])])
            codes, n_codes = _counted((codes, trained[rows]) for codes, rows in predictions(text))
            last = mixed(codes >> np.uint64(8 * (LONGEST - SHARED)))  # contexts with the same last three bytes meet
            lists = [*_lists(words, n_words, words % np.uint64(buckets), 0), *_lists(codes, n_codes, last % np.uint64(buckets), buckets)]
            del tokens, words, codes, last
            whole = (pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("doc_id", "trained"))
            data, edges = utf8(text)
            packed = (pa.array([x], pa.binary()) for x in (zstandard.compress(data.tobytes(), 1), _packed(edges)))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *whole, *packed, pa.array([lists], _ARROW.field("lists").type)], schema=_ARROW)
            number += 1
    return blocks


def _add(table: pa.Table) -> pa.Table:
    """One list from those of a bucket."""
    keys = np.concatenate([_unpacked_keys(x) for x in table.column("keys").to_pylist()])
    keys, counts = merged(keys, np.concatenate([_unpacked(x) for x in table.column("counts").to_pylist()]))
    return pa.table({"bucket": table.column("bucket")[:1], "keys": pa.array([_packed_keys(keys)], pa.binary()),
                     "counts": pa.array([_packed(counts)], pa.binary())})


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of bytes after the last two bytes of the listed contexts."""
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            codes, counts = _unpacked_keys(keys), _unpacked(counts)
            codes, counts = codes[counts > 0], counts[counts > 0]
            for _ in range(LONGEST - SHARED):
                codes = shorter(codes)
            codes, counts = merged(codes, counts)
            yield pa.RecordBatch.from_pydict({"code": codes.astype(np.int64), "n": counts})


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [_unpacked(x) for x in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_pydict({"n": pa.array([int(x.sum()) for x in counts], pa.int64()),
                                          "v": pa.array([int((x > 0).sum()) for x in counts], pa.int64())})


def _worth(buckets: int, short) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each entry is worth: for a word its count, for a context the logarithm of the byte's probability."""
    def worth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below: list[Level] = []
        for batch in batches:
            for bucket, packed, counts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "keys", "counts"))):
                if bucket >= buckets:
                    below = below or levels(*short.value, SHARED + 1)
                    logs = log_chances(_unpacked_keys(packed), _unpacked(counts), below)
                    counts = _packed(logs.astype(np.float32).astype(np.float64))  # which leaves less to compress
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "keys": pa.array([packed], pa.binary()),
                                                  "worth": pa.array([counts], pa.binary())})
    return worth


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """The values of each list's entries."""
    keys, values = _unpacked_keys(model.column("keys")[0].as_py()), _unpacked(model.column("worth")[0].as_py())
    found = [_packed(values[np.searchsorted(keys, _unpacked_keys(x))]) for x in asked.column("keys").to_pylist()]
    return asked.append_column("worth", pa.array(found, pa.binary()))


class _Values:
    """Values of distinct keys, mostly found with one look at a table of hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(62 - len(keys).bit_length())
        self.table = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.table[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        at = self.table[self._slot(wanted)]
        missed = np.flatnonzero(self.keys[at] != wanted)
        at[missed] = np.searchsorted(self.keys, wanted[missed])
        return self.values[at]


def _score(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The documents of a block, scored by the values of its words and contexts."""
    def values(answers: pa.Table, kind: type) -> _Values:
        keys, worth = (answers.column(c).to_pylist() for c in ("keys", "worth"))
        return _Values(np.concatenate([_unpacked_keys(x) for x in keys]), np.concatenate([_unpacked(x, kind) for x in worth]))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, trained = (block.column(c).combine_chunks()[0].values for c in ("doc_ids", "trained"))
        data, edges = zstandard.decompress(block.column("texts")[0].as_py()), _unpacked(block.column("edges")[0].as_py())
        texts = pa.LargeStringArray.from_buffers(len(doc_ids), pa.py_buffer(edges), pa.py_buffer(data))
        is_word = np.less(answers.column("bucket").to_numpy(), buckets)
        tokens, first = _tokens(texts)
        own, first = values(answers.filter(pa.array(is_word)), np.int64)[tokens], first.astype(np.int64)
        contexts, scores = values(answers.filter(pa.array(~is_word)), np.float64), np.zeros(len(texts))
        for codes, rows in predictions(texts):
            scores += np.bincount(rows, weights=contexts[codes], minlength=len(texts))
        return pa.table({"doc_id": doc_ids, "trained": trained, "n_tokens": np.diff(first),
                         "n_known": np.add.reduceat(own > 0, first[:-1], dtype=np.int64),
                         "logs": np.add.reduceat(np.log10(own + 1), first[:-1]), "score": scores})
    return score


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every ``text`` of ``documents`` (``doc_id``, ``text``, ``trained``) by what texts with ``trained`` hold.

    ``score`` is the log10 probability of the text's bytes and its end, each predicted by up to five bytes before it (see
    :mod:`examforge.llm.byte_trie`); all contexts of training texts count. To score texts by a model of others, add those
    others as rows with ``trained``.
    ``base_score`` is that of a word model with add-one smoothing; its tokens are the words between white space, without
    ASCII case, and an end. ``n_known`` counts tokens that training texts hold, ``train_tokens`` all their tokens. A null
    or empty text has one token, its end; a null in ``trained`` means no; repeated rows are counted and scored each; other
    columns aren't used. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("trained", F.lit(False)).alias("trained"))
    # Lists and their sums both grow with the root of the input, so neither the number of rows nor their size explodes.
    buckets = max(32, isqrt((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) >> 20))
    blocks = materialize(texts.mapInArrow(_blocks(buckets), _BLOCKS), "text-blocks")
    lists = blocks.select("block", F.inline("lists"))
    counts, width = lists.drop("block"), blocks.count()
    shares = width // _LISTS_AT_ONCE + 1
    while True:  # add up a bounded number of lists at a time
        width = max(1, -(-width // _LISTS_AT_ONCE))
        counts = materialize(counts.groupBy("bucket", F.pmod(F.xxhash64("keys", "counts"), F.lit(width))).applyInArrow(_add, _LIST), "corpus-counts")
        if width == 1:
            break
    size = counts.where(F.col("bucket") < buckets).mapInArrow(_word_totals, "n long, v long").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in "nv")).first()
    short = (counts.where(F.col("bucket") >= buckets).mapInArrow(_short_contexts, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow())  # at most 2^24, by two bytes of context
    short = spark.sparkContext.broadcast((short.column("code").to_numpy().astype(np.uint64), short.column("n").to_numpy()))
    model = counts.mapInArrow(_worth(buckets, short), "bucket int, keys binary, worth binary")
    copies = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    share = F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int").alias("share")
    answers = (lists.select("block", "bucket", "keys", share).groupBy("bucket", "share")
               .cogroup(model.select("*", copies).groupBy("bucket", "share"))
               .applyInArrow(_answer, "block long, bucket int, keys binary, share int, worth binary"))
    scored = blocks.drop("lists").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(buckets), "doc_id long, trained boolean, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(size["n"] + size["v"] + 1)))
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(size["n"]).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")
