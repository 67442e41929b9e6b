"""Benchmark decontamination: find the words of documents that repeat passages of benchmark items.

A prefix-filtered set join. An item is cut into windows of ``window`` consecutive words (an item of fewer words is one
window). To contain a window, a document must contain all of its shingles, so joining on one of them is enough: the
one that fewest documents' positions hold, by a count over the whole corpus. A candidate must leave room for the
window within its document (bounds on length and position) and is then compared with the window word by word.

The benchmark is handled in blocks of bounded size, each broadcast to tasks that scan all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.llm.words import ALPHANUMERIC, Keys, bounded, hash_words, ragged, row_of_each, shingles
from examforge.sources.sinks import materialize

FOUND = ("doc_id bigint, text string, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Windows:
    """The distinct windows of a block of items, and the items that hold each."""

    def __init__(self, ids: list[str | None], texts: list[str], window: int, shingle: int):
        self.ids = ids
        self.words, first = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        lengths = np.diff(first)
        counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        start = ragged(first[:-1], counts)
        length = np.repeat(np.minimum(lengths, window), counts)
        item = np.repeat(np.arange(len(ids)), counts)
        content = np.zeros(len(start), np.uint64)
        for size in np.unique(length):
            content[length == size] = shingles(self.words, int(size))[start[length == size]]
        _, chosen, group = np.unique(content, return_index=True, return_inverse=True)
        order = np.argsort(group, kind="stable")
        self.start, self.length = start[chosen], length[chosen]
        self.items, self.item_count = item[order], np.bincount(group, minlength=len(chosen))
        self.item_start = np.cumsum(self.item_count) - self.item_count
        self.size = np.minimum(self.length, shingle)
        self.grams = {int(size): shingles(self.words, int(size)) for size in np.unique(self.size)}
        self.keys = {size: Keys(grams) for size, grams in self.grams.items()}

    def choose_prefixes(self, counts: dict[int, np.ndarray]) -> None:
        """Keep, of each window, only its rarest shingle; ``counts`` has each key's occurrences in the corpus."""
        self.prefixes = {}
        for size, grams in self.grams.items():
            own = np.flatnonzero(self.size == size)
            places = self.length[own] - size + 1
            window, at = np.repeat(own, places), ragged(self.start[own], places)
            rarity = counts[size][np.searchsorted(self.keys[size].keys, grams[at])]
            order = np.lexsort((grams[at], rarity, window))
            best = order[np.concatenate([[0], np.cumsum(places)[:-1]])]
            gram, offset = grams[at[best]], at[best] - self.start[own]
            order = np.argsort(gram, kind="stable")
            keys = Keys(gram)
            count = np.bincount(np.searchsorted(keys.keys, gram), minlength=len(keys.keys))
            self.prefixes[size] = (keys, own[order], offset[order], np.cumsum(count) - count, count)
        del self.grams, self.keys

    def matches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in rows of words: the position of the first word, and the window."""
        row_start, row_end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, window, offset, begin, count) in self.prefixes.items():
            at, key = keys.find(shingles(words, size))
            entry = ragged(begin[key], count[key])
            at = np.repeat(at, count[key])
            start, found = at - offset[entry], window[entry]
            fits = (start >= row_start[at]) & (start + self.length[found] <= row_end[at])
            start, found = start[fits], found[fits]
            for k in range(int(self.length.max(initial=0))):
                inside = k < self.length[found]
                same = ~inside
                same[inside] = words[start[inside] + k] == self.words[self.start[found[inside]] + k]
                start, found = start[same], found[same]
            starts.append(start)
            windows.append(found)
        return np.concatenate(starts), np.concatenate(windows)


def _count_keys(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per partition, how often its documents hold each shingle of the items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value.keys
        totals = {size: np.zeros(len(own.keys), np.int64) for size, own in keys.items()}
        for batch in bounded(batches, "text"):
            words, _ = hash_words(batch.column("text"), ALPHANUMERIC)
            for size, own in keys.items():
                totals[size] += np.bincount(own.find(shingles(words, size))[1], minlength=len(own.keys))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(seen), size, np.int32), "key": seen, "n": total[seen]})
    return count


def _mark(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the spans and items found in each document to those that it has."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in bounded(batches, "text"):
            words, first = hash_words(batch.column("text"), ALPHANUMERIC)
            row = row_of_each(first)
            start, window = block.matches(words, first)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + block.length[window], -1)
            known = batch.column("items").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    change[first[i] + span["start"]] += 1
                    change[first[i] + span["end"]] -= 1
            hit = np.cumsum(change[:-1]) > 0
            new_row = np.zeros(len(words) + 1, bool)
            new_row[first] = True
            begins = np.flatnonzero(hit & (new_row[:-1] | ~np.concatenate([[False], hit[:-1]])))
            ends = np.flatnonzero(hit & (new_row[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
            spans = pa.StructArray.from_arrays(
                [pa.array((x - first[row[begins]]).astype(np.int32)) for x in (begins, ends)], fields=list(SPANS.value_type))
            pairs = np.unique(row[start] * len(block.start) + window)
            for i, w in zip(*np.divmod(pairs, max(1, len(block.start)))):
                items = block.items[block.item_start[w]:block.item_start[w] + block.item_count[w]]
                known[i].extend(block.ids[k] for k in items if block.ids[k] is not None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text"), pa.array(np.diff(first)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, first).astype(np.int32)), spans),
                pa.array([sorted(set(x)) for x in known], pa.list_(pa.string())),
            ], names=["doc_id", "text", "n_words", "spans", "items"])
    return mark


def benchmark_passages(documents: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Per document (``doc_id``, ``text``): its words, the runs of words that occur in items, and those items.

    Words are runs of letters, digits and characters outside ASCII, compared without ASCII case. ``spans`` are ranges
    of word numbers, end exclusive. Every input row gives one row: a null or empty text has no words and no spans;
    repeated rows are answered each. Items without words are ignored; an item without an id marks words but isn't
    listed. Other columns of either table are not used. Results don't depend on ``block_bytes``, the text of items
    that one task holds at a time; each further block reads the documents once more.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = texts.selectExpr("doc_id", "text", "0L n_words", "cast(array() as array<struct<start:int,end:int>>) spans",
                             "cast(array() as array<string>) items")
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = Windows([r.item_id for r in rows], [r.text for r in rows], window, shingle)
        counts = {size: np.zeros(len(keys.keys), np.int64) for size, keys in block.keys.items()}
        totals = (texts.select("text").mapInArrow(_count_keys(spark.sparkContext.broadcast(block)), "size int, key long, n long")
                  .groupBy("size", "key").agg(F.sum("n").alias("n")))
        for row in totals.collect():
            counts[row["size"]][row["key"]] = row["n"]
        block.choose_prefixes(counts)
        if number:
            found = materialize(found, "passages")
        found = found.mapInArrow(_mark(spark.sparkContext.broadcast(block)), FOUND)
    return found
