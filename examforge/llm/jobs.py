"""Corpus jobs over a folder of tables (``documents``, ``benchmark``, ``labels``, ``pages``), one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm.byte_pairs import byte_level_ranks, decode_ids, encode_texts, read_ranks
from examforge.llm.host_rules import judge_documents
from examforge.llm.language import fit_languages, page_languages
from examforge.llm.language_model import score_texts
from examforge.llm.near_duplicates import near_duplicates
from examforge.llm.passages import benchmark_passages
from examforge.llm.quality import Neighbours, fit_neighbours, score_quality
from examforge.llm.search import index_documents, search
from examforge.llm.secrets import find_secrets
from examforge.llm.segmentations import sample_segmentations
from examforge.llm.token_counts import count_tokens
from examforge.llm.token_links import link_tokens
from examforge.llm.warc import read_archives, with_revisits, write_archives
from examforge.session import new_output_folder
from examforge.sources.tables import table_path

LANGUAGES = ("de", "en", "es", "fr")
GOOD_SCORE = 0.3
MOST_TOKENS = 2048
MOST_LABELLED = 4000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def remainder(divisor: int) -> Column:
    """Deals documents out by the CRC-32 of their id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def joined_hash(parts: Column) -> Column:
    """SHA-256 of strings joined by commas."""
    return F.sha2(F.concat_ws(",", parts).cast("binary"), 256)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of the benchmark, and a digest of the items hit."""
    found = benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        joined_hash(F.col("items")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    folder = new_output_folder(spark, "warc")
    write_archives(with_revisits(read(spark, root, "pages")), folder)
    records = read_archives(spark, folder, keep_payload=False).where("damage is null")

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048.

    ``vocabulary`` is a file for the ``tokenizers`` library that drops white space, by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        counts = count_tokens(read(spark, root, "documents"), file.read(), words_apart=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def quality_model(spark: SparkSession, root: str) -> Neighbours:
    """Neighbours learned from labelled documents outside the held-out fifth.

    At most ``MOST_LABELLED`` labels are drawn, by a hash of the id, before any text is read, so that no other text moves.
    """
    labels = read(spark, root, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    drawn = labels.where(remainder(5) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    documents = read(spark, root, "documents").select("doc_id", "text")
    return fit_neighbours(documents.join(F.broadcast(drawn), "doc_id"), MOST_LABELLED)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by the labels of its nearest neighbours."""
    scored = score_quality(read(spark, root, "documents").select("doc_id", "text"), quality_model(spark, root))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, joined_hash(listed(of(*base))).alias("base_sha256"),
                        F.concat_ws(",", listed(F.col("secrets"))).alias("spans"))


def host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules on every document, with verdicts on its source."""
    judged = judge_documents(read(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "host_rate")


def detected_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page by text, markup, address and host; the text model learns from ``documents``."""
    model = fit_languages(read(spark, root, "documents"), LANGUAGES)
    return page_languages(read(spark, root, "pages"), model, LANGUAGES)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    documents = read(spark, root, "documents").select("doc_id", "text", (remainder(7) != 2).alias("trained"))
    return score_texts(documents).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)


def sampled_segmentations(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document.

    ``model`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sample_segmentations(read(spark, root, "documents"), file.read())


def round_trips(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the bytes that they decode to.

    ``vocabulary`` is a ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(read(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def linked_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document, and how common their links are.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default it is the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with (open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first,
          open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second):
        found = link_tokens(read(spark, root, "documents"), byte_level_ranks(first.read()), second.read())
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        groups.alias("groups_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(index_documents(read(spark, root, "documents")), read(spark, root, "benchmark"))
