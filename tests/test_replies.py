"""Reply parsing, routing and applying against plain single-machine rules."""

from __future__ import annotations

import pytest

from examforge.operators import replies as ops
from examforge.plans import checks, solver
from examforge.sources.tables import read_table
from tests import plain_replies as plain
from tests.compare import assert_same_rows
from tests.conftest import tables

# Made-up model replies covering each locating rule and each repair.
REPLY_CASES = [
    ("Xong:\n```json\n{\"correct_answer\": \"A\"}\n```", "strict", "A", None),
    ("Vì x^{2} nên {\"correct_answer\": \"B\"}", "strict", "B", None),
    ("{\"category\": \"Đại số\", \"correct_answer\": \"C\"}", "strict", "C", None),
    ("{\"correct_answer\": \"D\", \"answer_explanation\": \"\\sqrt 2\"}", "backslashes", "D", "\\sqrt 2"),
    ("{\"correct_answer\": \"A\", \"answer_explanation\": \"\\frac 1 2\"}", "strict", "A", "\frac 1 2"),
    ("{'correct_answer': 'B', 'answer_explanation': 'ok'}", "quotes", "B", "ok"),
    ("{'correct_answer': 'B', 'answer_explanation': 'f'(x)'}", "error", None, None),
    ("{\"correct_answer\": \"A\", \"answer_explanation\": \"\\underline x\"}", "error", None, None),
    ("```text\nghi chú\n``` {\"correct_answer\": \"A\"}", "error", None, None),
    ("Đáp án là A", "error", None, None),
    ("{\"correct_answer\": \"C\", \"answer_explanation\": \"\\\\alpha \\sqrt 2\"}", "backslashes", "C", "\\alpha \\sqrt 2"),
    ("{\"correct_answer\": \"A\"} vì {x}", "strict", "A", None),
    ("", "error", None, None),
    ("[1, 2]", "error", None, None),
    ("{\"error\": \"x\", \"correct_answer\": \"A\"}", "strict", "A", None),
]


def test_reply_cases(spark):
    df = spark.createDataFrame([(i, 1, "m", 0, r, None) for i, (r, *_rest) in enumerate(REPLY_CASES)],
                               "reply_id long, question_id long, model_id string, attempt int, reply string, error string")
    got = {r.reply_id: (r.outcome, r.correct_answer, r.answer_explanation) for r in ops.parse_replies(df).collect()}
    for i, (reply, outcome, answer, explanation) in enumerate(REPLY_CASES):
        assert got[i] == (outcome, answer, explanation), reply
        want = plain.parse(reply)
        assert (want[0], want[1]["correct_answer"], want[1]["answer_explanation"]) == got[i], reply


def _log(spark, root):
    rows = read_table(spark, root, "solver_replies").collect()
    return {r.reply_id: r for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parse_matches_plain(spark, folder):
    root = tables(folder)
    log = _log(spark, root)
    got = {r.reply_id: r for r in solver.parse_solver_replies(spark, root).collect()}
    assert set(got) == {k for k, r in log.items() if r.reply is not None}
    for reply_id, r in got.items():
        outcome, fields, has_cat, has_err, flagged = plain.parse(log[reply_id].reply)
        assert (r.outcome, r.has_category, r.has_error_key, r.flagged) == (outcome, has_cat, has_err, flagged), reply_id
        assert {f: r[f] for f in plain.FIELDS} == fields, reply_id


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_route_and_locate(spark, folder):
    root = tables(folder)
    log = _log(spark, root)
    routes = {r.reply_id: (r.route, r.reason) for r in solver.route_solver_results(spark, root).collect()}
    assert set(routes) == set(log)
    for reply_id, row in log.items():
        if row.error is not None:
            want = "call_error"
        elif row.reply is None or plain.parse(row.reply)[0] == "error":
            want = "parse_error"
        elif plain.parse(row.reply)[3]:
            want = "error_key"
        else:
            want = None
        assert routes[reply_id] == ("ok" if want is None else "failed", want)
    located = {r.reply_id: (r.method, r.candidate) for r in solver.locate_reply_json(spark, root).collect()}
    for reply_id, (method, cand) in located.items():
        assert plain.locate(log[reply_id].reply) == (method, cand)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_apply_matches_plain(spark, folder):
    root = tables(folder)
    log = _log(spark, root)
    questions = {r.id: r.asDict() for r in read_table(spark, root, "questions").collect()}
    best = {}
    for r in log.values():
        if r.question_id not in questions:
            continue
        ok, fields, stored = plain.usable(r.reply)
        if ok and (r.question_id not in best or (r.received_at, r.reply_id) > best[r.question_id][0]):
            best[r.question_id] = ((r.received_at, r.reply_id), fields, stored)
    got = {r.id: r.asDict() for r in solver.apply_solver_replies(spark, root).collect()}
    assert set(got) == set(questions)
    for qid, row in got.items():
        old = questions[qid]
        if qid in best:
            _, fields, stored = best[qid]
            assert (row["ai_answer"], row["answer_explanation"], row["difficulty_level"], row["category"]) == (
                fields["correct_answer"], fields["answer_explanation"], fields["difficulty_level"], stored)
            assert row["prompt"] is not None
        else:
            assert row == old
        for c in ("paper_id", "question_number", "question_content", "options", "correct_answer", "image_urls"):
            assert row[c] == old[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["latest_reply_per_question", "classify_solver_errors", "solver_daily_usage"])
def test_matches_sql(spark, folder, name):
    root = tables(folder)
    assert_same_rows(getattr(solver, name)(spark, root), checks.statement(name), root)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_latency_quantiles_within_tolerance(spark, folder):
    root = tables(folder)
    log = _log(spark, root)
    per_model = {}
    for r in log.values():
        per_model.setdefault(r.model_id, []).append((r.received_at - r.requested_at).total_seconds())
    for row in solver.solver_latency_quantiles(spark, root).collect():
        values = sorted(per_model[row.model_id])
        assert row.n == len(values) and row.max_s == pytest.approx(values[-1])
        for q, v in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            share = sum(1 for x in values if x <= v + 1e-9) / len(values)
            assert abs(share - q) <= 0.01 + 1.0 / len(values)


def test_apply_rerun_in_the_same_folder_reuses_the_result(spark):
    import os
    import tempfile
    root = tables("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="apply-"), "run")
    first = sorted(map(tuple, solver.apply_solver_replies(spark, root, out).collect()))
    again = sorted(map(tuple, solver.apply_solver_replies(spark, root, out).collect()))
    assert first == again
    dead = sorted(map(tuple, solver.solver_dead_letters(spark, root, out).collect()))
    assert sorted(map(tuple, solver.solver_dead_letters(spark, root, out).collect())) == dead
