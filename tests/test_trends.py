"""Answer history, accuracy over time, quota errors, families and fitting keys, against plain versions and SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from examforge.operators import trends
from examforge.plans import checks, loading, reports, solver
from examforge.sources.tables import read_table
from tests import plain_keys, plain_replies
from tests.compare import assert_same_rows
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def usable_replies(spark, root):
    """Distinct usable replies for known questions in order of arrival, with the values that they set."""
    known = {row.id for row in read_table(spark, root, "questions").select("id").collect()}
    found = []
    for row in {row.reply_id: row for row in read_table(spark, root, "solver_replies").collect()}.values():
        good, fields, category = plain_replies.usable(row.reply)
        if good and row.question_id in known:
            found.append((row, (fields["correct_answer"], fields["difficulty_level"], category)))
    return sorted(found, key=lambda own: (own[0].received_at, own[0].reply_id))


@pytest.mark.parametrize("folder", FOLDERS)
def test_answer_history(spark, folder):
    root = tables(folder)
    own, want = defaultdict(list), []
    for row, values in usable_replies(spark, root):
        own[row.question_id].append((row, values))
    for question, replies in own.items():
        runs = [list(run) for _, run in groupby(replies, key=lambda reply: reply[1])]
        for i, run in enumerate(runs):
            first = run[0][0]
            ends = runs[i + 1][0][0].received_at if i + 1 < len(runs) else None
            want.append((question, i + 1, first.received_at, ends, first.reply_id, first.model_id, *run[0][1], len(run)))
    got = solver.answer_history(spark, root).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == sorted(want, key=lambda row: row[:2])
    applied = {row.id: row for row in solver.apply_solver_replies(spark, root).collect()}
    assert all((row.ai_answer, row.difficulty_level, row.category) == (applied[row.id].ai_answer, applied[row.id].difficulty_level,
                                                                       applied[row.id].category) for row in got if row.valid_to is None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_accuracy_over_time(spark, folder):
    root = tables(folder)
    keys = {row.id: row.correct_answer for row in read_table(spark, root, "questions").collect()}
    answers, want = {}, {}
    for row, (answer, _, _) in usable_replies(spark, root):
        answers[row.question_id] = answer
        solved = [id_ for id_, given in answers.items() if given is not None]
        right = sum(answers[id_] == keys[id_] for id_ in solved)
        want[row.received_at.astimezone(UTC).date()] = (len(solved), right, pytest.approx(100 * right / len(solved) if solved else 0))
    assert {row.day: tuple(row)[1:] for row in solver.accuracy_over_time(spark, root).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", [solver.quota_errors_by_load, reports.question_families])
def test_matches_sql(spark, job, folder):
    assert_same_rows(job(spark, tables(folder)), checks.statement(job.__name__), tables(folder))


def test_calls_around_the_borders_of_parts(spark):
    """Made-up calls at exact minutes, at one moment and across the parts into which time is cut."""
    start = dt.datetime(2024, 1, 1, 12, 9, tzinfo=UTC)
    offsets = [0, 0, 59.999999, 60, 61, 119.999999, 120, 179.5, 180, 3600]
    calls = [(start + dt.timedelta(seconds=s), "429" if i % 2 else None) for i, s in enumerate(offsets)]
    log = spark.createDataFrame([(i, "m", *call) for i, call in enumerate(calls)],
                                "reply_id long, model_id string, requested_at timestamp, error string")
    loads = [sum(0 <= s - other < 60 - 1e-9 for other in offsets) for s in offsets]
    want = {load: (n, sum(i % 2 for i, own in enumerate(loads) if own == load)) for load, n in Counter(loads).items()}
    for part in (60, 600):
        found = trends.quota_errors_by_load(log, part_s=part).collect()
        assert {row.calls_per_minute: (row.n_calls, row.n_quota_errors) for row in found} == want


def test_family_text(spark):
    """Made-up stems that differ in digits and white space only, and one that differs in case."""
    stems = ["Tìm 12  \n số", " Tìm 7 số ", "tìm 7 số", "٣ số"]
    rows = [(i, 1, stem, "A", "A" if i else None) for i, stem in enumerate(stems)]
    table = spark.createDataFrame(rows, "id long, paper_id long, question_content string, correct_answer string, ai_answer string")
    found = {row.family: tuple(row)[1:] for row in reports.report.question_families(table).collect()}
    assert found == {"Tìm # số": (0, 2, 1, 1, 1, 100.0), "tìm # số": (2, 1, 1, 1, 1, 100.0), "٣ số": (3, 1, 1, 1, 1, 100.0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_fitting_keys(spark, folder):
    root = tables(folder)
    files = [(row.path, row.content) for row in read_table(spark, root, "exam_files").select("path", "content").collect()]
    keys = plain_keys.dedupe(plain_keys.read_keys(files)[0])
    solved = defaultdict(list)
    for row in read_table(spark, root, "questions").where("ai_answer is not null").collect():
        solved[row.paper_id].append((row.question_number, row.ai_answer))
    want = {}
    for paper in read_table(spark, root, "exam_papers").collect():
        if paper.id in solved:
            fits = Counter(code for (year, code, number), answer in keys.items() if answer and year == paper.academic_year
                           for own in solved[paper.id] if own == (number, answer))
            best = min(fits, key=lambda code: (-fits[code], code != paper.code, code), default=None)
            want[paper.id] = (paper.academic_year, paper.code, len(solved[paper.id]), fits[paper.code], best, fits[best])
    assert {row.paper_id: tuple(row)[1:] for row in loading.best_fitting_keys(spark, root).collect()} == want
