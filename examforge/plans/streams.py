"""Streaming jobs over a folder of tables (run until the available input is processed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examforge.session import new_output_folder
from examforge.sources.tables import read_or_empty, read_table
from examforge.streaming import documents as stream_documents
from examforge.streaming import replies as stream_replies


def solver_error_rates_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Calls and errors per model and hour of request, counted continuously from the reply log.

    ``out`` holds the checkpoint and results; pass the same folder to resume.
    """
    out = out or new_output_folder(spark, "solver_error_rates_stream")
    return stream_replies.run_error_rates(spark, root, out)


def stream_apply_replies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply replies to the question bank as they arrive; returns the final question table.

    ``out`` holds the checkpoint and the change log; pass the same folder to resume.
    """
    out = out or new_output_folder(spark, "stream_apply_replies")
    return stream_replies.run_apply_replies(spark, root, read_table(spark, root, "questions"), out)


def stream_ingest_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load papers and questions incrementally from arriving files; returns the question table.

    ``out`` holds the checkpoint and the appended rows; pass the same folder to resume.
    """
    out = out or new_output_folder(spark, "stream_ingest_documents")
    _, questions = stream_documents.run_ingest(spark, root, read_or_empty(spark, root, "exam_papers"),
                                               read_or_empty(spark, root, "questions"), out)
    return questions
