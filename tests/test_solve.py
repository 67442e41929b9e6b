"""Solver calls with a scripted client: retries, waits, pacing, dead letters and the drain loop."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from examforge.operators import solve
from examforge.plans import solver
from examforge.sources.tables import read_table
from tests.conftest import tables


def scripted_client():
    """A made-up model for tests: fails by question text, otherwise answers 'B'."""
    calls = {}

    def client(prompt: str, images: list) -> str:
        calls[prompt] = calls.get(prompt, 0) + 1
        if "[quota]" in prompt and calls[prompt] == 1:
            raise RuntimeError("429 RESOURCE_EXHAUSTED. Please retry in 3.5s.")
        if "[busy]" in prompt:
            raise RuntimeError("503 UNAVAILABLE. The model is overloaded.")
        if "[bad]" in prompt:
            raise RuntimeError("400 INVALID_ARGUMENT")
        if "[empty]" in prompt:
            return ""
        return json.dumps({"correct_answer": "B", "answer_explanation": "x", "difficulty_level": "Dễ",
                           "category": "Hình học", "n_images": len(images)})
    return client


def test_retries_waits_and_pacing(spark):
    work = spark.createDataFrame(
        [(1, "ok", []), (2, "[quota]", []), (3, "[busy]", []), (4, "[bad]", []), (5, "[empty]", [])],
        "id long, prompt string, images array<struct<pos:int,name:string,path:string,content:binary>>")
    settings = solve.SolverSettings(model_id="m", run_tag="t", interval_s=10.0, workers=1)
    rows = {}
    for r in solve.solve_questions(work, scripted_client, settings, sleep=lambda s: None).collect():
        rows.setdefault(r.question_id, []).append(r)
    assert [r.attempt for r in rows[1]] == [0] and rows[1][0].error is None
    assert [(r.error is None, r.waited_s) for r in rows[2]] == [(False, 5.5), (True, 0.0)]
    assert [r.waited_s for r in rows[3]] == [120.0, 240.0, 0.0]
    assert len(rows[4]) == 1 and rows[4][0].error == "400 INVALID_ARGUMENT"
    assert len(rows[5]) == 1 and rows[5][0].error == "Empty reply from model"
    ids = [r.reply_id for rs in rows.values() for r in rs]
    assert len(set(ids)) == len(ids)
    again = {r.reply_id for r in solve.solve_questions(work, scripted_client, settings, sleep=lambda s: None).collect()}
    assert again == set(ids)


def test_the_rate_holds_for_any_number_of_workers(spark, tmp_path):
    work = spark.range(12).selectExpr("id", "'ok' prompt", "cast(array() as array<struct<content:binary>>) images")
    for workers in (1, 4):
        record = tmp_path / str(workers)
        record.mkdir()

        def sleep(seconds, record=record):
            with open(record / str(TaskContext.get().partitionId()), "a", encoding="utf-8") as file:
                file.write(f"{seconds}\n")

        settings = solve.SolverSettings(model_id="m", interval_s=10.0, workers=workers)
        assert solve.solve_questions(work, scripted_client, settings, sleep=sleep).count() == 12
        for task in record.iterdir():
            first, *pauses = map(float, task.read_text().split())
            assert first == 10 * int(task.name) and set(pauses) == {10.0 * workers}


def test_drain_backlog_applies_and_dead_letters(spark):
    root = tables("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="drain-"), "run")
    pending = read_table(spark, root, "questions").filter(F.col("ai_answer").isNull()).orderBy("id").collect()
    busy_texts = {q.question_content for q in pending[:3]}

    def make():
        inner = scripted_client()

        def client(prompt, images):
            return inner("[busy]" if any(t in prompt for t in busy_texts) else prompt, images)
        return client

    settings = solve.SolverSettings(model_id="m", run_tag="drain", interval_s=0.0)
    final = solver.drain_backlog(spark, root, make, settings, out, max_rounds=3, max_attempts=3,
                                 sleep=lambda s: None)
    papers = {r.id for r in read_table(spark, root, "exam_papers").collect()}
    start = {r.id: r for r in read_table(spark, root, "questions").collect()}
    busy_ids = {q.id for q in pending if q.question_content in busy_texts and q.paper_id in papers}
    got = {r.id: r for r in final.collect()}
    assert set(got) == set(start)
    for qid, q in start.items():
        if q.ai_answer is None and q.paper_id in papers and qid not in busy_ids:
            assert got[qid].ai_answer == "B" and got[qid].category == "Hình học"
            assert q.question_content in got[qid].prompt
        elif q.ai_answer is None:
            assert got[qid].ai_answer is None
        else:
            assert got[qid] == q
    from examforge.sources.sinks import committed_table
    dead = {r.question_id for r in committed_table(spark, out, "dead_letters").collect()}
    assert dead == busy_ids


def test_drain_resumes_without_calling_the_model_again(spark):
    root = tables("sf0.01")
    scratch = tempfile.mkdtemp(prefix="drain-resume-")
    out = os.path.join(scratch, "run")
    calls = os.path.join(scratch, "calls.txt")

    def make():
        inner = scripted_client()

        def client(prompt, images):
            # Python workers are separate processes: record each call in a file.
            with open(calls, "a", encoding="utf-8") as fh:
                fh.write("x\n")
            return inner(prompt, images)
        return client

    settings = solve.SolverSettings(model_id="m", run_tag="resume", interval_s=0.0)
    first = sorted(map(tuple, solver.drain_backlog(spark, root, make, settings, out, sleep=lambda s: None).collect()))
    with open(calls, encoding="utf-8") as fh:
        n_calls = len(fh.readlines())
    assert n_calls > 0
    again = sorted(map(tuple, solver.drain_backlog(spark, root, make, settings, out, sleep=lambda s: None).collect()))
    with open(calls, encoding="utf-8") as fh:
        assert len(fh.readlines()) == n_calls
    assert again == first
