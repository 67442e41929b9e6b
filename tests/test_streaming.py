"""Streaming jobs: results equal the batch answer, also across a stop, a restart and re-delivery."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from examforge.operators import loading
from examforge.plans import checks, solver, streams
from examforge.sources.tables import read_table
from examforge.streaming import documents as stream_documents
from examforge.streaming import replies as stream_replies
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables


def test_error_rates_match_sql(spark):
    root = tables("sf0.01")
    assert_same_rows(streams.solver_error_rates_stream(spark, root), checks.statement("solver_error_rates_stream"), root)


def _arrivals(spark, root, scratch):
    """Split the reply log into two arrivals in a folder; the second also re-delivers some rows."""
    log = read_table(spark, root, "solver_replies")
    folder = os.path.join(scratch, "tables")
    target = os.path.join(folder, "solver_replies.parquet")
    first = log.filter(F.col("reply_id") % 2 == 0)
    second = log.filter(F.col("reply_id") % 2 == 1).unionByName(first.limit(20))
    read_table(spark, root, "questions").write.parquet(os.path.join(folder, "questions.parquet"))
    return folder, target, first, second


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_rates_resume_without_double_counting(spark, folder):
    root = tables(folder)
    scratch = tempfile.mkdtemp(prefix="stream-")
    folder_root, target, first, second = _arrivals(spark, root, scratch)
    out = os.path.join(scratch, "out")
    first.coalesce(1).write.parquet(os.path.join(target, "part=1"))
    stream_replies.run_error_rates(spark, folder_root, out)
    second.coalesce(1).write.parquet(os.path.join(target, "part=2"))
    result = stream_replies.run_error_rates(spark, folder_root, out)
    assert_same_rows(result.select("model_id", "window_start", "n_calls", "n_errors", "n_retryable"),
                     checks.statement("solver_error_rates_stream"), root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_apply_equals_batch_apply(spark, folder):
    root = tables(folder)
    scratch = tempfile.mkdtemp(prefix="stream-apply-")
    folder_root, target, first, second = _arrivals(spark, root, scratch)
    out = os.path.join(scratch, "out")
    questions = read_table(spark, root, "questions")
    first.coalesce(1).write.parquet(os.path.join(target, "part=1"))
    stream_replies.run_apply_replies(spark, folder_root, questions, out)
    second.coalesce(1).write.parquet(os.path.join(target, "part=2"))
    streamed = stream_replies.run_apply_replies(spark, folder_root, questions, out)
    batch = solver.apply_solver_replies(spark, root)
    cols = [c for c in streamed.columns if c != "prompt"]
    assert spark_rows(streamed.select(*cols), cols) == spark_rows(batch.select(*cols), cols)
    unchanged = streamed.join(questions.select("id", F.col("prompt").alias("old")), "id")
    assert unchanged.filter(~F.col("prompt").eqNullSafe(F.col("old"))).count() == 0


def described(questions, papers):
    """Questions by the names of their papers; ids follow the order of arrival."""
    named = questions.join(papers.select(F.col("id").alias("paper_id"), "academic_year", "code"), "paper_id", "left")
    return spark_rows(named, ["academic_year", "code", *[name for name in questions.columns if name not in ("id", "paper_id")]])


IS_KEY = "path rlike 'result[.]c[sd]v$'"


@pytest.mark.parametrize("folder, turn", [
    ("sf0.01", f"if({IS_KEY}, 2, pmod(xxhash64(path), 2))"),  # keys last
    ("sf0.01", "pmod(xxhash64(path, 7), 3)"),
    ("odd", f"if({IS_KEY}, 0, 2 - pmod(xxhash64(path), 2))"),  # keys first
])
def test_files_in_any_order_give_the_bank_of_one_load(spark, tmp_path, folder, turn):
    root = tables(folder)
    files, papers, questions = (read_table(spark, root, name) for name in ("exam_files", "exam_papers", "questions"))
    # Half of the papers and their questions are new, and the documents that name them come at different times.
    papers = papers.where("id % 2 = 0")
    questions = questions.join(papers.select(F.col("id").alias("paper_id")), "paper_id", "left_semi").select(questions.columns)
    out, arrived = str(tmp_path / "out"), str(tmp_path / "tables")
    for part in range(3):
        (files.withColumn("turn", F.expr(turn)).where(F.col("turn") == part).drop("turn").coalesce(1)
         .write.parquet(f"{arrived}/exam_files.parquet/part={part}"))
        papers_now, questions_now = stream_documents.run_ingest(spark, arrived, papers, questions, out)
    registered = loading.register_papers(files, papers).papers
    want = loading.load_questions(files, registered, questions).questions
    assert described(questions_now, papers_now) == described(want, registered)
    assert questions_now.select("id").distinct().count() == want.count() > questions.count()

    # The last batch once more, as after a stop before its end was recorded.
    last = max(row.batch_id for row in spark.read.parquet(f"{out}/files").select("batch_id").distinct().collect())
    stream_documents.load_batch(stream_documents.Arrivals(spark, out), spark.read.parquet(f"{arrived}/exam_files.parquet/part=2"),
                                last, papers, questions)
    after = stream_documents.Arrivals(spark, out)
    assert sorted(after.questions(questions).collect()) == sorted(questions_now.collect())
