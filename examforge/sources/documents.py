"""The document tree as DataFrames: Markdown documents and answer-key files.

The tree arrives as a binary file listing ``(path, modification_time, length,
content)``, the shape of ``spark.read.format("binaryFile")``. Everything here is
a narrow projection of that listing: no shuffle, and only the columns a caller
keeps are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.functions.text import is_valid_utf8, normalize_newlines, path_segment


# Files a bank load reads: documents and answer keys; figures are skipped by name.
LOAD_GLOB = "*.{md,csv,cdv}"


def scan_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a live document tree recursively as ``(path, modification_time, length, content)``.

    ``glob`` filters file names before any byte is read (``LOAD_GLOB`` keeps
    what a load needs, so figure bytes, most of a tree, are never read). Files
    whose names start with '_' or '.' are hidden from Spark's file sources.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def loadable_files(files: DataFrame) -> DataFrame:
    """Only the documents and answer-key files of a listing: what loads read, a small part of its bytes."""
    return files.where(F.col("path").rlike(r"\.md$|/result\.(csv|cdv)$"))


def markdown_documents(files: DataFrame) -> DataFrame:
    """Markdown documents with their decoded text.

    Columns: path, readable (content is valid UTF-8), text (newlines normalised;
    NULL when unreadable), academic_year and code (third- and second-last path
    segments).
    """
    md = files.filter(F.col("path").endswith(".md"))
    readable = is_valid_utf8(F.col("content"))
    return md.select(
        "path",
        readable.alias("readable"),
        F.when(readable, normalize_newlines(F.col("content").cast("string"))).alias("text"),
        path_segment(F.col("path"), 3).alias("academic_year"),
        path_segment(F.col("path"), 2).alias("code"),
    )


def readable_documents(files: DataFrame) -> DataFrame:
    """Readable Markdown documents only: (path, text, academic_year, code)."""
    return (markdown_documents(files).filter("readable")
            .select("path", "text", "academic_year", "code"))


def answer_key_files(files: DataFrame) -> DataFrame:
    """Answer-key files (``result.csv`` and the overriding ``result.cdv``)."""
    return (files.filter(F.col("path").endswith("/result.csv") | F.col("path").endswith("/result.cdv"))
            .select("path", "content"))
