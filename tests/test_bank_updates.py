"""Jobs that update the question bank, against plain versions, and run again on their own output."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from examforge.operators import documents as document_ops
from examforge.plans import loading, solver
from examforge.schemas import PAPER_SLICES
from examforge.sources.sinks import committed_table
from examforge.sources.tables import read_table
from tests import plain_bank as plain
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


def rows(spark, root, name):
    return [row.asDict() for row in read_table(spark, root, name).collect()]


def files(spark, root):
    return [(row.path, row.content) for row in read_table(spark, root, "exam_files").select("path", "content").collect()]


def with_values(questions) -> list:
    """Question rows in order of their ids, JSON text as values."""
    found = [row.asDict() if hasattr(row, "asDict") else row for row in questions]
    return sorted(([row["id"], *(plain.parsed(row[name]) if name in ("options", "image_urls") and isinstance(row[name], str)
                                 else row[name] for name in sorted(row))] for row in found), key=lambda row: row[0])


def folder_after(spark, root, out, names):
    """The tables of ``root``, with those that a job has written in place of the old ones."""
    folder = tempfile.mkdtemp(prefix="bank-after-")
    for table in os.listdir(root):
        if table.removesuffix(".parquet") not in names:
            os.symlink(os.path.join(root, table), os.path.join(folder, table))
    for name in names:
        committed_table(spark, out, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh(spark, folder, tmp_path):
    root, out = tables(folder), str(tmp_path / "out")
    questions = loading.refresh_exam_bank(spark, root, out).collect()
    want = plain.refreshed(files(spark, root), rows(spark, root, "exam_papers"), rows(spark, root, "questions"))
    assert with_values(questions) == with_values(want)
    again = loading.refresh_exam_bank(spark, folder_after(spark, root, out, ["questions"]))
    assert sorted(again.collect()) == sorted(questions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compiled_sources(spark, folder, tmp_path):
    root, out = tables(folder), str(tmp_path / "out")
    questions = loading.load_compiled_sources(spark, root, out).collect()
    papers, want = plain.compiled(*(rows(spark, root, name) for name in ("compiled_pages", "paper_slices")), files(spark, root),
                                  *(rows(spark, root, name) for name in ("exam_papers", "questions")))
    assert with_values(questions) == with_values(want)
    written = [row.asDict() for row in committed_table(spark, out, "exam_papers").collect()]
    assert sorted(p["id"] for p in written) == sorted(p["id"] for p in papers) and all(p in written for p in papers)
    again = loading.load_compiled_sources(spark, folder_after(spark, root, out, ["exam_papers", "questions"]))
    assert sorted(row.id for row in again.select("id").collect()) == sorted(row.id for row in questions)


def test_rejected_slices(spark):
    """Made-up ranges: below page 1, reversed, past the end, over empty pages, and two of one paper."""
    pages = spark.createDataFrame([("s", 1, "a\r\nb"), ("s", 2, None), ("s", 3, "c")], "source_id string, page_no int, content string")
    slices = spark.createDataFrame([(name, "s", start, end, "2019", code) for name, start, end, code in (
        ("1", 0, 2, "x"), ("2", 3, 1, "x"), ("3", 9, 12, "x"), ("4", 2, 2, "x"), ("6", 1, 900_000, "y"), ("5", 1, 2, "y"))],
        PAPER_SLICES)
    docs, rejects = document_ops.compiled_papers(pages, slices)
    assert [(row.path, row.text, row.code) for row in docs.collect()] == [("5", "a\nb", "y")]
    assert {row.slice_id: row.reason for row in rejects.collect()} == {
        "1": "start_below_1", "2": "no_text", "3": "no_text", "4": "no_text", "6": "duplicate_paper"}


def imported(found) -> dict:
    return {row.entry_id: row.reason or (row.id, row.paper_id, row.question_number, row.question_content, plain.parsed(row.options),
                                         row.correct_answer, row.category, plain.parsed(row.image_urls)) for row in found.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_entries(spark, folder, tmp_path):
    root, out = tables(folder), str(tmp_path / "out")
    found = imported(loading.import_question_entries(spark, root, out))
    assert found == plain.imported(*(rows(spark, root, name) for name in ("question_entries", "exam_papers", "questions")))
    after = committed_table(spark, out, "questions")
    assert after.count() == read_table(spark, root, "questions").count() + sum(isinstance(row, tuple) for row in found.values())
    again = loading.import_question_entries(spark, folder_after(spark, root, out, ["questions"]))
    assert again.where("reason is null").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_provenance(spark, folder, tmp_path):
    root, out = tables(folder), str(tmp_path / "out")
    traced = {row.id: row for row in solver.answer_provenance(spark, root, out).collect()}
    prompts = {row["reply_id"]: row["prompt"] for row in rows(spark, root, "solver_prompts")}
    calls = {row["reply_id"]: row for row in rows(spark, root, "solver_replies")}
    applied = {row.id: row for row in solver.apply_solver_replies(spark, root).collect()}
    before = {row["id"]: row for row in rows(spark, root, "questions")}
    for id_, row in traced.items():
        call = calls[row.reply_id]
        assert (call["question_id"], call["model_id"], call["requested_at"]) == (id_, row.model_id, row.requested_at)
        assert (row.prompt, row.ai_answer) == (prompts.get(row.reply_id), applied[id_].ai_answer)
    for row in committed_table(spark, out, "questions").collect():
        want = traced[row.id].prompt if row.id in traced else before[row.id]["prompt"]
        assert (row.prompt, row.ai_answer, row.answer_explanation) == (want, applied[row.id].ai_answer, applied[row.id].answer_explanation)
