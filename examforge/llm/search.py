"""Ranked lexical search: the best documents of a corpus for each of a set of texts.

The corpus is indexed once, in blocks of documents. A block's posting lists carry range-maximum sparse tables of the score
that a term gives each document. A search starts with the whole block as one interval of documents. The highest scores of
the terms within an interval, added up, bound the score of every document in it. The intervals of the highest bound are
split at the document of the highest single score, which is scored itself, until no interval can hold a better document
than those found. Short intervals are scored whole. What a task has found in earlier blocks bounds the later ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examforge.llm.words import ALPHANUMERIC, bounded, hash_words, ragged, row_of_each
from examforge.sources.sinks import materialize

_BLOCK_BYTES = 8 << 20
_PLACE_BITS = 20
_SCATTER = 0x9E375
_GATHER = pow(_SCATTER, -1, 1 << _PLACE_BITS)
_AT_ONCE = 128
_SHORT = 48
_INDEX = ("doc_id array<bigint>, length array<bigint>, term array<bigint>, n_documents array<bigint>, "
          "place binary, times binary, n_texts bigint, n_words bigint")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", _BLOCK_BYTES):
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        words, first = hash_words(batch.column("text"), ALPHANUMERIC)
        terms, term = np.unique(words.view(np.int64), return_inverse=True)
        postings, times = np.unique(term * batch.num_rows + row_of_each(first), return_counts=True)
        term, place = np.divmod(postings, batch.num_rows)
        length = np.diff(first)
        yield pa.RecordBatch.from_pydict({
            "doc_id": _row(batch.column("doc_id").to_numpy()),
            "length": _row(length), "term": _row(terms), "n_documents": _row(np.bincount(term, minlength=len(terms))),
            "place": [place.astype(np.uint32).tobytes()], "times": [times.astype(np.uint32).tobytes()],
            "n_texts": [int((length > 0).sum())], "n_words": [len(words)]})


def _row(values: np.ndarray) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()))


def index_documents(documents: DataFrame) -> DataFrame:
    """An index of ``text`` by ``doc_id``, written once in the session's shared folder: a row per block of documents.

    Terms are runs of letters, digits and characters outside ASCII, compared without ASCII case and by 64-bit hashes. Null
    and empty texts have no terms. Rows without an id are left out; rows that repeat an id are documents of their own.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    return materialize(texts.mapInArrow(_index, _INDEX), "search-index")


class Queries(NamedTuple):
    """The different terms of a set of queries, in order, with their weights, and the terms of each query."""
    terms: np.ndarray
    weights: np.ndarray
    each: list[np.ndarray]
    n_texts: int
    n_words: int


class Block:
    """Posting lists of the queries' terms over the documents of one block."""

    def __init__(self, row: dict, queries: Queries):
        self.ids, length = row["doc_id"], row["length"]
        self.size = len(self.ids)
        _, own, wanted = np.intersect1d(row["term"], queries.terms, assume_unique=True, return_indices=True)
        first = np.cumsum(np.append(0, row["n_documents"]))
        count = first[own + 1] - first[own]
        posting = ragged(first[own], count)
        place, times = row["place"][posting].astype(np.int64), row["times"][posting].astype(np.int64)
        self.start, self.end = (np.zeros(len(queries.terms), np.int64) for _ in range(2))
        self.end[wanted] = np.cumsum(count)
        self.start[wanted] = self.end[wanted] - count
        self.keys = np.repeat(wanted, count) * self.size + place
        norm = 50 + 50 * length * queries.n_texts // max(1, queries.n_words)
        self.scores = np.repeat(queries.weights[wanted], count) * (10**9 * times // (1000 * times + 20 * norm[place]))
        # The document rides in the low bits, scattered so that equal scores split an interval at any place.
        tables = [self.scores << _PLACE_BITS | place * _SCATTER & (1 << _PLACE_BITS) - 1]
        while 2 ** len(tables) <= count.max(initial=0):
            step = 2 ** (len(tables) - 1)
            tables.append(np.maximum(tables[-1], np.append(tables[-1][step:], np.zeros(min(step, len(posting)), np.int64))))
        self.tables = np.array(tables)

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The highest score and its document in each range of postings; 0 for an empty range."""
        count = end - start
        some = np.maximum(count, 1)
        level = np.frexp(some.astype(float))[1] - 1
        last = self.tables.shape[1] - 1
        found = np.maximum(self.tables[level, np.minimum(start, last)], self.tables[level, np.minimum(end - (1 << level), last)])
        return np.where(count > 0, found, 0)

    def search(self, terms: np.ndarray, best: Best) -> None:
        terms = terms[self.end[terms] > self.start[terms]]
        if not len(terms):
            return
        low, high = np.zeros(1, np.int64), np.full(1, self.size)
        start, end = self.start[terms][None], self.end[terms][None]
        peaks = self.highest(start, end)
        bound, peak = (peaks >> _PLACE_BITS).sum(axis=1), peaks.max(axis=1)
        while True:
            open_ = best.may_enter(bound, self.ids[np.minimum(low, self.size - 1)])
            low, high, start, end, bound, peak = (x[open_] for x in (low, high, start, end, bound, peak))
            if not len(low):
                return
            chosen = np.zeros(len(low), bool)
            chosen[np.argpartition(-bound, _AT_ONCE)[:_AT_ONCE] if len(low) > _AT_ONCE else slice(None)] = True
            short = chosen & (high - low <= _SHORT)
            if short.any():
                self._score_whole(low[short], high[short], start[short], end[short], best)
            split = chosen & ~short
            middle = (peak[split] & (1 << _PLACE_BITS) - 1) * _GATHER & (1 << _PLACE_BITS) - 1
            at = np.searchsorted(self.keys, terms * self.size + middle[:, None])
            at = np.minimum(np.maximum(at, start[split]), end[split])
            holds = (at < end[split]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == terms * self.size + middle[:, None])
            best.add(self.ids[middle], np.where(holds, self.scores[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1))
            new_start, new_end = np.concatenate([start[split], at + holds]), np.concatenate([at, end[split]])
            peaks = self.highest(new_start, new_end)
            rest = ~chosen
            low = np.concatenate([low[rest], low[split], middle + 1])
            high = np.concatenate([high[rest], middle, high[split]])
            start, end = np.concatenate([start[rest], new_start]), np.concatenate([end[rest], new_end])
            bound = np.concatenate([bound[rest], (peaks >> _PLACE_BITS).sum(axis=1)])
            peak = np.concatenate([peak[rest], peaks.max(axis=1)])

    def _score_whole(self, low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray, best: Best) -> None:
        """Score all documents of some intervals that don't overlap."""
        counts = (end - start).ravel()
        posting = ragged(start.ravel(), counts)
        place = self.keys[posting] % self.size
        interval = np.repeat(np.repeat(np.arange(len(low)), start.shape[1]), counts)
        cells = interval * _SHORT + place - low[interval]
        totals = np.zeros(len(low) * _SHORT, np.int64)
        np.add.at(totals, cells, self.scores[posting])
        found = np.flatnonzero(totals)
        best.add(self.ids[low[found // _SHORT] + found % _SHORT], totals[found])


class Best:
    """The best documents found so far: higher scores first, then lower ids."""

    def __init__(self, most: int):
        self.most = most
        self.ids = self.scores = np.zeros(0, np.int64)

    def may_enter(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.most:
            return scores > 0
        return (scores > self.scores[-1]) | (scores == self.scores[-1]) & (ids < self.ids[-1])

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        new = self.may_enter(scores, ids)
        if new.any():
            ids, scores = np.append(self.ids, ids[new]), np.append(self.scores, scores[new])
            order = np.lexsort((ids, -scores))[:self.most]
            self.ids, self.scores = ids[order], scores[order]


def _search(shared, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        best = [Best(most) for _ in queries.each]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in ("doc_id", "length", "term", "n_documents")}
                row |= {name: np.frombuffer(batch.column(name)[i].as_py(), np.uint32) for name in ("place", "times")}
                block = Block(row, queries)
                for terms, own in zip(queries.each, best):
                    block.search(terms, own)
        nothing = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best)), [len(own.ids) for own in best]).astype(np.int64),
            "doc_id": np.concatenate([nothing, *(own.ids for own in best)]),
            "score": np.concatenate([nothing, *(own.scores for own in best)])})
    return search


def search(index: DataFrame, items: DataFrame, most: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``most`` best documents of an index for each item.

    ``index`` comes from :func:`index_documents`; ``items`` has ``item_id`` and ``text``. With N documents that have terms, L
    terms in all of them, and a term in df documents, its weight is floor(1000 ln((2N + 2) / (2 df + 1))). A document of n
    terms that holds it tf times gets the weight times 10^9 tf / (1000 tf + 20 (50 + 50 n N / L)), in whole numbers, for each
    different term of the item. Equal scores are ranked by id. Documents without a score are not returned, nor are items
    without terms. Each row of ``items`` is an item; other columns are not used. Results don't depend on ``block_bytes``, the
    text of items that is searched for at a time; each further block reads the index once more.
    """
    spark = index.sparkSession
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    totals = index.agg(F.sum("n_texts"), F.sum("n_words")).first()
    n_texts, n_words = totals[0] or 0, totals[1] or 0
    blocks = size // block_bytes + 1
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        words, first = hash_words(pa.array([row.text for row in rows], pa.string()), ALPHANUMERIC)
        terms, term = np.unique(words.view(np.int64), return_inverse=True)
        wanted = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))
        common = (index.select(F.inline(F.arrays_zip("term", "n_documents"))).join(wanted, "term").groupBy("term")
                  .agg(F.sum("n_documents").alias("n")).toArrow())
        held = np.zeros(len(terms), np.int64)
        held[np.searchsorted(terms, common.column("term").to_numpy())] = common.column("n").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        queries = Queries(terms, weights, [np.unique(term[a:b]) for a, b in zip(first, first[1:])], n_texts, n_words)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                      f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        own = index.drop("n_texts", "n_words").mapInArrow(_search(spark.sparkContext.broadcast(queries), most),
                                                          "query bigint, doc_id bigint, score bigint")
        order = F.desc("score"), F.asc("doc_id")
        some = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(16))).orderBy(*order)
        own = own.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= most)
        own = own.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = own if found is None else found.union(own)
    return found
