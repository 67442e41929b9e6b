"""Explicit schemas of the bank's tables, so no job depends on inference."""

from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


EXAM_FILES = _schema(
    ("path", StringType(), False),
    ("modification_time", TimestampType(), False),
    ("length", LongType(), False),
    ("content", BinaryType(), False),
)

EXAM_PAPERS = _schema(
    ("id", LongType(), False),
    ("code", StringType(), False),
    ("academic_year", StringType(), True),
    ("total_questions", IntegerType(), True),
)

QUESTIONS = _schema(
    ("id", LongType(), False),
    ("paper_id", LongType(), True),
    ("question_number", IntegerType(), True),
    ("question_content", StringType(), False),
    ("options", StringType(), True),
    ("correct_answer", StringType(), True),
    ("ai_answer", StringType(), True),
    ("prompt", StringType(), True),
    ("answer_explanation", StringType(), True),
    ("difficulty_level", StringType(), True),
    ("category", StringType(), False),
    ("image_urls", StringType(), True),
)

SOLVER_REPLIES = _schema(
    ("reply_id", LongType(), False),
    ("question_id", LongType(), False),
    ("model_id", StringType(), False),
    ("attempt", IntegerType(), False),
    ("requested_at", TimestampType(), False),
    ("received_at", TimestampType(), False),
    ("reply", StringType(), True),
    ("error", StringType(), True),
)

SOURCE_PAGES = _schema(
    ("source_id", StringType(), False),
    ("page_no", IntegerType(), False),
    ("content", StringType(), True),
)

SLICE_MANIFEST = _schema(
    ("slice_id", StringType(), False),
    ("source_id", StringType(), False),
    ("start_page", IntegerType(), False),
    ("end_page", IntegerType(), False),
)

UPLOADS = _schema(
    ("upload_id", LongType(), False),
    ("file_name", StringType(), False),
    ("size_bytes", LongType(), False),
    ("received_at", TimestampType(), False),
    ("content", BinaryType(), True),
)

SOLVER_PROMPTS = _schema(
    ("reply_id", LongType(), False),
    ("prompt", StringType(), False),
)

COMPILED_PAGES = SOURCE_PAGES

PAPER_SLICES = _schema(
    *[(f.name, f.dataType, f.nullable) for f in SLICE_MANIFEST.fields],
    ("academic_year", StringType(), False),
    ("code", StringType(), False),
)

QUESTION_ENTRIES = _schema(
    ("entry_id", LongType(), False),
    ("entered_at", TimestampType(), False),
    ("entry", StringType(), False),
)

TABLES = {
    "exam_files": EXAM_FILES,
    "exam_papers": EXAM_PAPERS,
    "questions": QUESTIONS,
    "solver_replies": SOLVER_REPLIES,
    "source_pages": SOURCE_PAGES,
    "slice_manifest": SLICE_MANIFEST,
    "uploads": UPLOADS,
    "solver_prompts": SOLVER_PROMPTS,
    "compiled_pages": COMPILED_PAGES,
    "paper_slices": PAPER_SLICES,
    "question_entries": QUESTION_ENTRIES,
}

QUESTION_COLUMNS = [f.name for f in QUESTIONS.fields]
PAPER_COLUMNS = [f.name for f in EXAM_PAPERS.fields]

# The bank as published by year: question columns with typed options and figure lists.
PUBLISHED_BANK = _schema(
    ("id", LongType(), False),
    ("paper_id", LongType(), True),
    ("academic_year", StringType(), True),
    ("code", StringType(), True),
    ("question_number", IntegerType(), True),
    ("question_content", StringType(), False),
    ("options", MapType(StringType(), StringType()), True),
    ("correct_answer", StringType(), True),
    ("ai_answer", StringType(), True),
    ("answer_explanation", StringType(), True),
    ("difficulty_level", StringType(), True),
    ("category", StringType(), False),
    ("image_urls", ArrayType(StringType()), True),
)
