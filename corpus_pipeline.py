"""From raw documents to training samples: filter by quality, drop near duplicates, cut benchmark passages, redact secrets,
and sample segmentations. Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm.jobs import GOOD_SCORE, quality_model, read
from examforge.llm.near_duplicates import near_duplicates
from examforge.llm.passages import benchmark_passages
from examforge.llm.quality import score_quality
from examforge.llm.secrets import find_secrets, redact
from examforge.llm.segmentations import sample_segmentations
from examforge.sources.sinks import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are good often enough."""
    return score_quality(docs, quality_model(spark, root)).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, the one with the least id.

    Documents without an id stay. Of rows that repeat both id and text, one stays.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi")
    return left.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no ten-word passage of the benchmark; shorter items alone don't remove a document.

    Texts are matched by hash, so documents without an id and different texts under one id are each judged by their own.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = (benchmark_passages(texts, read(spark, root, "benchmark"))
             .where(F.exists("spans", lambda span: span["end"] - span["start"] >= 10)).select(F.col("doc_id").alias("text_hash")))
    return docs.join(found.distinct(), F.xxhash64("text") == F.col("text_hash"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    clean = redact(find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sample_segmentations(docs, file.read())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("segmentations", segment),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written table of the one before."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"pipeline-{name}")
    return docs
