"""Source documents and uploads: cut compiled sources into papers, admit and convert uploads.

Page ranges become (source_id, page_no) keys by exploding each range, capped
at the source's last page, so slicing is an equi-join on the page key: a source
with many pages or many slices never meets all of its pages times all of its
slices in one task, and overlapping ranges simply give a page to both slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.functions.text import normalize_newlines

MAX_UPLOAD_BYTES = 52_428_800   # 50 MiB; exactly this size is still accepted
ACCEPTED_SUFFIX = ".pdf"
UNSAFE_STEM = r"[^\p{L}\p{N}_-]"  # keep Unicode letters, digits, '_' and '-'
FALLBACK_STEM = "output"


def _valid(manifest: DataFrame) -> DataFrame:
    return manifest.filter((F.col("start_page") >= 1) & (F.col("start_page") <= F.col("end_page")))


def _last_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy("source_id").agg(F.max("page_no").alias("last_page"), F.count(F.lit(1)).alias("n_pages"))


def range_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """(slice_id, source_id, start_page, page_no) for every page a valid range covers."""
    bounded = _valid(manifest).join(_last_pages(pages).select("source_id", "last_page"), "source_id")
    upper = F.least(F.col("end_page"), F.col("last_page"))
    return (bounded.filter(upper >= F.col("start_page"))
            .select("slice_id", "source_id", "start_page",
                    F.explode(F.sequence(F.col("start_page"), upper)).alias("page_no")))


def slice_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pages of each slice, renumbered from 1; repeated manifest rows count once."""
    manifest = manifest.dropDuplicates()
    covered = range_pages(manifest, pages)
    distinct_pages = pages.dropDuplicates(["source_id", "page_no"])
    return covered.join(distinct_pages, ["source_id", "page_no"]).select(
        "slice_id", "source_id", "page_no", (F.col("page_no") - F.col("start_page") + 1).alias("slice_page"),
        "content")


def slice_texts(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """One document per slice with pages: their texts in page order, a line feed between two; pages without text add none."""
    own = slice_pages(pages, manifest).groupBy("slice_id", "source_id").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "content"))).alias("pages"))  # as long as one document
    texts = F.filter(F.transform("pages", lambda page: page["content"]), lambda text: text != "")
    return own.select("slice_id", "source_id", F.array_join(texts, "\n").alias("content"),
                      F.size("pages").cast("long").alias("n_pages"), F.size(texts).cast("long").alias("n_text_pages"))


def slice_files(texts: DataFrame) -> DataFrame:
    """The texts of slices as files named by slice; slashes in an id, which would make folders, become underscores."""
    return texts.select(F.concat(F.translate("slice_id", "/", "_"), F.lit(".md")).alias("name"), "content")


def rejected_slices(manifest: DataFrame) -> DataFrame:
    """Manifest rows that yield nothing, with the reason."""
    reason = (F.when(F.col("start_page") < 1, F.lit("start_below_1"))
              .when(F.col("start_page") > F.col("end_page"), F.lit("reversed_range")))
    return manifest.dropDuplicates().withColumn("reason", reason).filter(F.col("reason").isNotNull())


def compiled_papers(pages: DataFrame, slices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of compiled sources that hold whole papers, by the page range and paper of each slice.

    Documents have the columns of ``markdown_documents``, with the slice as ``path``. A slice that starts below page 1 or
    has no text is rejected, and so are all but the smallest slice_id of those that name one paper.
    """
    # The last page bounds a range, so a range that names far more pages than there are costs nothing.
    texts = slice_texts(pages, slices.select("slice_id", "source_id", "start_page", "end_page"))
    found = slices.dropDuplicates(["slice_id"]).join(texts.select("slice_id", "content"), "slice_id", "left")
    reason = (F.when(F.col("start_page") < 1, F.lit("start_below_1"))
              .when(F.coalesce("content", F.lit("")) == "", F.lit("no_text")))
    found = found.withColumn("reason", reason)
    first = found.where("reason is null").groupBy("academic_year", "code").agg(F.min("slice_id").alias("first_slice"))
    found = found.join(first, ["academic_year", "code"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("slice_id") != F.col("first_slice"), F.lit("duplicate_paper"))))
    docs = found.where("reason is null").select(
        F.col("slice_id").alias("path"), F.lit(True).alias("readable"), normalize_newlines(F.col("content")).alias("text"),
        "academic_year", "code")
    return docs, found.where("reason is not null").select("slice_id", "academic_year", "code", "reason")


def slice_coverage(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per source: pages, pages in no / several valid ranges, slices, invalid and overrunning ranges."""
    distinct_pages = pages.select("source_id", "page_no").distinct()
    per_page = range_pages(manifest, pages).groupBy("source_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    pages_cov = distinct_pages.join(per_page, ["source_id", "page_no"], "left").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("_n").isNull()).alias("n_uncovered"),
        F.count_if(F.col("_n") >= 2).alias("n_shared"))
    last = _last_pages(pages).select("source_id", "last_page")
    valid = (F.col("start_page") >= 1) & (F.col("start_page") <= F.col("end_page"))
    slices = manifest.join(last, "source_id").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & (F.col("end_page") > F.col("last_page"))).alias("n_overrun"))
    out = pages_cov.join(slices, "source_id", "left")
    return out.select("source_id", "n_pages", "n_uncovered", "n_shared",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_slices", "n_invalid", "n_overrun")])


def upload_admission(uploads: DataFrame) -> DataFrame:
    """Accept (200) a PDF of at most 50 MiB; reject other suffixes (400) and larger files (413).

    Decided from name and size only: the content column is never read.
    """
    df = uploads.select("upload_id", "file_name", "size_bytes").dropDuplicates(["upload_id"])
    name = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    suffix = F.lower(F.regexp_extract(name, r"(?s)^.+(\.[^.]*)$", 1))
    df = df.withColumn("_name", name).withColumn("suffix", suffix)
    stem = F.expr("substring(_name, 1, char_length(_name) - char_length(suffix))")
    safe = F.regexp_replace(stem, UNSAFE_STEM, "")
    df = df.withColumn("safe_stem", F.when(safe == "", F.lit(FALLBACK_STEM)).otherwise(safe))
    status = (F.when(F.col("suffix") != ACCEPTED_SUFFIX, F.lit(400))
              .when(F.col("size_bytes") > MAX_UPLOAD_BYTES, F.lit(413))
              .otherwise(F.lit(200)))
    df = df.withColumn("status_code", status)
    ok = F.col("status_code") == 200
    return df.select(
        "upload_id", "file_name", "suffix", "status_code", "safe_stem",
        F.when(ok, F.concat("safe_stem", F.lit(".md"))).alias("output_file"),
        F.when(ok, F.concat("safe_stem", F.lit("/"), "safe_stem", F.lit(".md"))).alias("location"))


CONVERSION_SCHEMA = "upload_id long, output_file string, location string, markdown string, error string"


def convert_uploads(uploads: DataFrame, make_converter: Callable[[], Callable[[bytes, str], str]]) -> DataFrame:
    """Convert each admitted upload's bytes to Markdown with a user-supplied converter.

    ``make_converter`` is called once per partition (a model is loaded once per
    task, not per file); the converter maps (bytes, file name) to Markdown. A
    failed load, a failed file or a body that was not retained gives an error
    row instead of failing the job.
    """
    admitted = upload_admission(uploads).filter(F.col("status_code") == 200).select(
        "upload_id", "output_file", "location")
    bodies = uploads.select("upload_id", "file_name", "content").dropDuplicates(["upload_id"])
    work = admitted.join(bodies, "upload_id")

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        converter, load_error = None, None
        for batch in batches:
            if converter is None and load_error is None:
                try:
                    converter = make_converter()
                except Exception as exc:
                    load_error = f"converter failed to load: {exc}"
            texts, errors = [], []
            for content, name in zip(batch["content"], batch["file_name"]):
                if load_error is not None:
                    texts.append(None)
                    errors.append(load_error)
                elif content is None:
                    texts.append(None)
                    errors.append("content not retained")
                else:
                    try:
                        texts.append(converter(bytes(content), name))
                        errors.append(None)
                    except Exception as exc:
                        texts.append(None)
                        errors.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({"upload_id": batch["upload_id"], "output_file": batch["output_file"],
                                "location": batch["location"], "markdown": texts, "error": errors})

    return work.mapInPandas(convert, CONVERSION_SCHEMA)


def conversion_manifest(converted: DataFrame) -> DataFrame:
    """What the client is told per upload: success with file and location, or the error text."""
    ok = F.col("error").isNull()
    return converted.select(
        "upload_id",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.col("output_file")).alias("file"),
        F.when(ok, F.col("location")).alias("location"),
        F.when(~ok, F.col("error")).alias("message"))
