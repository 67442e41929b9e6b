"""Language of web pages by Bayesian fusion of what the text, the markup and the address say.

The text's likelihood comes from byte trigrams counted per language over a labelled corpus. Priors are hierarchical: a
host's documents inform the prior of its pages, smoothed by that of its address suffix, smoothed by all pages; a page's
own text is left out of its prior. The language that the markup declares counts as a witness who is sometimes wrong.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.llm.words import bounded, utf8
from examforge.sources.sinks import materialize

_BITS = 14
_MARKUP = re.compile(r"(?is)<script\b.*?(?:</script\s*>|\Z)|<style\b.*?(?:</style\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>|&\w+;")
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of letters and spaces, and each row's range of them."""
    data, offsets = utf8(column)
    data = _LETTERS[data].astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - _BITS), np.minimum(offsets, max(0, len(codes)))


def _count(languages: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << _BITS), np.int64)
        for batch in bounded(batches, "text"):
            buckets, edges = _buckets(batch.column("text"))
            for lang, start, end in zip(batch.column("lang").to_pylist(), edges, edges[1:]):
                totals[languages.index(lang)] += np.bincount(buckets[start:end], minlength=1 << _BITS)
        language, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"language": language, "bucket": bucket, "n": totals[language, bucket]})
    return count


def fit_languages(documents: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probabilities of trigrams per language, from all documents whose ``lang`` is one of ``languages``."""
    rows = (documents.where(F.col("lang").isin(*languages)).select("text", "lang")
            .mapInArrow(_count(languages), "language long, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())  # at most languages x 2^14 rows
    counts = np.full((len(languages), 1 << _BITS), 0.5)
    counts[rows.column("language").to_numpy(), rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _visible(html: str) -> str:
    """A page's text without markup. A script, style or comment that isn't closed takes the rest, as in browsers.

    Every ``<`` that the pattern tries has a ``>`` behind it, so hostile pages take linear time too.
    """
    end = html.rfind(">") + 1
    return _MARKUP.sub(" ", html[:end]) + html[end:]


def _likelihoods(shared, most_trigrams: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch in bounded(batches, "html"):
            texts = pa.array([_visible(html or "") for html in batch.column("html").to_pylist()], pa.string())
            buckets, edges = _buckets(texts)
            sums = np.concatenate([np.zeros((len(logs), 1)), np.cumsum(logs[:, buckets], axis=1, dtype=np.float64)], axis=1)
            counts = np.diff(edges)
            # Neighbouring trigrams tell much the same, so long texts count as ``most_trigrams`` at most.
            own = (sums[:, edges[1:]] - sums[:, edges[:-1]]) * np.minimum(1, most_trigrams / np.maximum(counts, 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("host"), batch.column("declared"),
                pa.array((own - own.max(axis=0)).T.tolist(), pa.list_(pa.float64()))],
                names=["page_id", "host", "declared", "text_logs"])
    return weigh


def _shares(logs: list[Column]) -> list[Column]:
    most = F.greatest(*logs)
    total = sum((F.exp(x - most) for x in logs[1:]), F.exp(logs[0] - most))
    return [F.exp(x - most) / total for x in logs]


def page_languages(pages: DataFrame, model: np.ndarray, languages: tuple[str, ...], most_trigrams: int = 60,
                   declared_right: float = 0.9, prior_weight: float = 10.0) -> DataFrame:
    """Per page (``page_id``, ``url``, ``html``): its ``language`` and that choice's ``probability``.

    ``declared`` is the language code in the ``html`` tag and ``text_language`` what the text alone suggests, null without
    text. ``declared_right`` is how often a declaration is taken to be true, ``prior_weight`` how many pages a level's
    prior counts for on the next. Null or empty pages are judged by their host and declaration, ties go to the language
    named first, repeated rows are judged each, and other columns aren't used.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]{0,1000}?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.nullif(host, F.lit("")).alias("host"),
                        F.nullif(declared, F.lit("")).alias("declared"), "html")
    weighed = materialize(read.mapInArrow(_likelihoods(shared, most_trigrams),
                                          "page_id long, host string, declared string, text_logs array<double>"), "page-text")
    many = range(len(languages))
    logs = [F.col("text_logs")[i] for i in many]
    own = {f"own_{i}": share for i, share in enumerate(_shares(logs))}
    pages = weighed.withColumns(own | {"suffix": F.substring_index("host", ".", -1)})

    def summed(name: str, *keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(*[F.sum(f"host_{x}").alias(f"{name}_{x}") for x in ("n", *many)])

    hosts = pages.groupBy("host", "suffix").agg(F.count("*").alias("host_n"), *[F.sum(f"own_{i}").alias(f"host_{i}") for i in many])
    suffixes, everything = summed("suffix", "suffix"), summed("all")
    levels = (hosts.join(suffixes.withColumnRenamed("suffix", "of_suffix"), F.col("suffix").eqNullSafe(F.col("of_suffix")))
              .join(F.broadcast(everything)).drop("suffix", "of_suffix").withColumnRenamed("host", "of_host"))  # one row
    joined = pages.join(levels, F.col("host").eqNullSafe(F.col("of_host")))

    def prior(i: int) -> Column:
        """The share of language ``i`` before the page's text is read."""
        share = (F.col(f"all_{i}") + 1) / (F.col("all_n") + len(languages))
        for level in ("suffix", "host"):
            seen = F.greatest(F.col(f"{level}_{i}") - F.col(f"own_{i}"), F.lit(0.0))
            share = (seen + prior_weight * share) / (F.col(f"{level}_n") - 1 + prior_weight)
        return share

    def witness(i: int) -> Column:
        wrong = math.log((1 - declared_right) / max(1, len(languages) - 1))
        known = F.col("declared").isin(*languages)
        return F.when(known, F.when(F.col("declared") == languages[i], math.log(declared_right)).otherwise(wrong)).otherwise(0.0)

    fused = joined.withColumns({f"log_{i}": F.log(prior(i)) + F.col("text_logs")[i] + witness(i) for i in many})
    fused = fused.withColumn("shares", F.array(*_shares([F.col(f"log_{i}") for i in many])))
    names = F.array(*map(F.lit, languages))
    has_text = F.exists("text_logs", lambda x: x != 0)
    return fused.select(
        "page_id", "host", "declared",
        F.when(has_text, names[F.array_position("text_logs", F.array_max("text_logs")).cast("int") - 1]).alias("text_language"),
        names[F.array_position("shares", F.array_max("shares")).cast("int") - 1].alias("language"),
        F.array_max("shares").alias("probability"))
