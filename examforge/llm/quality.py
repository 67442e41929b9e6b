"""Text quality by nearest neighbours: labelled texts near a document vote on its label.

Texts are vectors of hashed byte trigrams, reduced to latent-semantic dimensions by a singular value decomposition of the
labelled texts. The labelled vectors, at most ``most_labelled``, are broadcast; every document is compared with all of
them in blocks of exact cosine products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examforge.llm.words import BETWEEN_SPACES, bounded, hash_words, utf8

_BITS = 11
_ROWS = 512


def trigram_profiles(column: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed byte trigrams; all zeros for texts without any.

    The first value is that of a term of its own: words that repeat the one before them.
    """
    data, offsets = utf8(column)
    codes = np.concatenate([data.astype(np.uint32), np.zeros(2, np.uint32)])
    codes = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    counts = np.zeros((len(column), 1 << _BITS), np.float32)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        if end - start > 2:
            counts[i] = np.bincount(codes[start:end - 2], minlength=1 << _BITS)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words, first = hash_words(column, BETWEEN_SPACES)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[:len(words)])])
    counts[:, 0] = (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(np.diff(first), 1)
    return np.sqrt(counts)


class Neighbours(NamedTuple):
    """Labelled texts in latent-semantic dimensions."""
    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, profiles: np.ndarray) -> np.ndarray:
        """Unit vectors of profiles; zero for an empty text."""
        vectors = (profiles * self.weight) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def votes(self, profiles: np.ndarray, nearest: int) -> np.ndarray:
        """Per profile, the share of label 1 among its nearest neighbours, weighted by similarity and class size."""
        share = np.clip(self.labels.mean(), 0.01, 0.99)
        scores = np.empty(len(profiles))
        for start in range(0, len(profiles), _ROWS):
            cosines = self.place(profiles[start:start + _ROWS]) @ self.vectors.T
            count = min(nearest, len(self.labels))
            near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 4 + 1e-6
            good = (weights * self.labels[near]).sum(axis=1)
            scores[start:start + _ROWS] = good / weights.sum(axis=1)
        scores[~profiles.any(axis=1)] = share
        return scores


def fit_neighbours(labelled: DataFrame, most_labelled: int = 4000, dimensions: int = 48) -> Neighbours:
    """Learn from ``text`` and ``label`` (0 or 1); of more rows than ``most_labelled``, take those of smallest text hash."""
    rows = (labelled.where("text is not null and label is not null").select("text", F.col("label").cast("int").alias("label"))
            .orderBy(F.xxhash64("text"), "label").limit(most_labelled))
    parts = rows.mapInArrow(_profiled, "profile binary, label int").toArrow()
    labels = np.array(parts.column("label").to_pylist(), np.float32)
    profiles = np.frombuffer(b"".join(parts.column("profile").to_pylist()), np.float16).reshape(-1, 1 << _BITS).astype(np.float32)
    if not len(labels):
        return Neighbours(np.ones(1 << _BITS, np.float32), np.zeros((1 << _BITS, 1), np.float32),
                          np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32))
    weight = np.log((1 + len(profiles)) / (1 + (profiles > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = profiles * weight
    values, axes = np.linalg.eigh(weighted.T @ weighted)
    model = Neighbours(weight, np.ascontiguousarray(axes[:, ::-1][:, :dimensions]), np.zeros(0), labels)
    return model._replace(vectors=model.place(profiles))


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        profiles = [row.astype(np.float16).tobytes() for row in trigram_profiles(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"profile": pa.array(profiles, pa.binary()), "label": batch.column("label")})


def _score(shared, nearest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for start in range(0, batch.num_rows, 2 * _ROWS):
                part = batch.slice(start, 2 * _ROWS)
                scores = shared.value.votes(trigram_profiles(part.column("text")), nearest)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "score"])
    return score


def score_quality(documents: DataFrame, model: Neighbours, nearest: int = 9) -> DataFrame:
    """The rows of ``documents`` with ``score``, from 0 to 1: how far the neighbours of ``text`` have label 1.

    Null and empty texts get the share of label 1 among the labelled. Repeated rows are scored each. Other columns stay
    and don't influence the score, except one named ``score``, which is replaced.
    """
    documents = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_score(shared, nearest), T.StructType([*documents.schema, T.StructField("score", T.DoubleType())]))
