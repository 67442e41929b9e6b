"""Reply-log analytics against plain single-machine computations."""

from __future__ import annotations

import pytest

from examforge.operators.replies import accuracy_by_model, model_agreement, parse_replies
from examforge.plans import solver
from examforge.sources.tables import read_table
from tests import plain_replies as plain
from tests.conftest import tables

RETRYABLE = ("429", "RESOURCE_EXHAUSTED", "503", "UNAVAILABLE", "high demand")


def _state(spark, root):
    log = {r.reply_id: r for r in read_table(spark, root, "solver_replies").collect()}
    questions = {r.id: r for r in read_table(spark, root, "questions").collect()}
    return log, questions


def _latest_usable(log, questions, by_model):
    best = {}
    for r in log.values():
        if r.question_id not in questions:
            continue
        ok, fields, stored = plain.usable(r.reply)
        if not ok:
            continue
        key = (r.question_id, r.model_id) if by_model else r.question_id
        if key not in best or (r.received_at, r.reply_id) > best[key][0]:
            best[key] = ((r.received_at, r.reply_id), fields, stored)
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_accuracy_by_model_and_agreement(spark, folder):
    root = tables(folder)
    log, questions = _state(spark, root)
    best = _latest_usable(log, questions, by_model=True)
    want = {}
    for (qid, model), (_, fields, _) in best.items():
        n, c = want.get(model, (0, 0))
        want[model] = (n + 1, c + int(fields["correct_answer"] is not None
                                      and fields["correct_answer"] == questions[qid].correct_answer))
    got = {r.model_id: (r.n_answered, r.n_correct) for r in solver.accuracy_by_model(spark, root).collect()}
    assert got == want
    pairs = {}
    by_q = {}
    for (qid, model), (_, fields, _) in best.items():
        by_q.setdefault(qid, {})[model] = fields["correct_answer"]
    for qid, models in by_q.items():
        for a in models:
            for b in models:
                if a < b:
                    agree = models[a] is not None and models[a] == models[b]
                    pairs[(qid, a, b)] = (models[a], models[b], agree, questions[qid].correct_answer)
    got_pairs = {(r.question_id, r.model_a, r.model_b): (r.answer_a, r.answer_b, r.agree, r.correct_answer)
                 for r in solver.model_agreement(spark, root).collect()}
    assert got_pairs == pairs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_label_drift(spark, folder):
    root = tables(folder)
    log, questions = _state(spark, root)
    best = _latest_usable(log, questions, by_model=False)
    want = {}
    for qid, (_, fields, stored) in best.items():
        q = questions[qid]
        if q.ai_answer is None:
            continue
        if q.difficulty_level != fields["difficulty_level"] or q.category != stored:
            want[qid] = (q.difficulty_level, fields["difficulty_level"], q.category, stored)
    got = {r.id: (r.old_difficulty, r.new_difficulty, r.old_category, r.new_category)
           for r in solver.label_drift(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_dead_letters_and_retry_accounting(spark, folder):
    root = tables(folder)
    log, questions = _state(spark, root)
    per_q = {}
    for r in log.values():
        if r.question_id in questions:
            per_q.setdefault(r.question_id, []).append(r)
    want = {}
    for qid, rows in per_q.items():
        if len(rows) >= 3 and not any(plain.usable(r.reply)[0] for r in rows):
            last = max(rows, key=lambda r: (r.received_at, r.reply_id))
            want[qid] = (len(rows), sum(r.error is not None for r in rows),
                         min(r.requested_at for r in rows), max(r.received_at for r in rows), last.error)
    got = {r.question_id: (r.n_attempts, r.n_errors, r.first_requested_at, r.last_received_at, r.last_error)
           for r in solver.solver_dead_letters(spark, root).collect()}
    assert got == want

    acct = {}
    for r in log.values():
        k = (r.question_id, r.model_id)
        a = acct.setdefault(k, [0, 0, 0, 0, 0.0])
        a[0] += 1
        if r.error is not None:
            retry = any(m in r.error for m in RETRYABLE)
            a[1 if retry else 2] += 1
            if retry and r.attempt < 2:
                import re
                hint = re.search(r"retry in (\d+\.?\d*)s", r.error)
                wait = float(hint.group(1)) + 2 if hint else (
                    120.0 * (r.attempt + 1) if ("503" in r.error or "UNAVAILABLE" in r.error) else 60.0)
                a[4] += wait
        elif r.reply is not None:
            outcome, _, _, has_err, _ = plain.parse(r.reply)
            a[3] += int(outcome != "error" and not has_err)
    got = {(r.question_id, r.model_id): [r.n_attempts, r.n_retryable, r.n_fatal, r.n_ok, round(r.waited_s, 6)]
           for r in solver.solver_retry_accounting(spark, root).collect()}
    assert got == {k: v[:4] + [round(v[4], 6)] for k, v in acct.items()}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_project_answer_updates(spark, folder):
    root = tables(folder)
    log, _ = _state(spark, root)
    got = {r.reply_id: r for r in solver.project_answer_updates(spark, root).collect()}
    for reply_id, r in log.items():
        if r.error is not None or r.reply is None:
            assert reply_id not in got
            continue
        outcome, fields, has_cat, has_err, _ = plain.parse(r.reply)
        if outcome == "error" or has_err:
            assert reply_id not in got
            continue
        u = got[reply_id]
        cat = fields["category"] if has_cat else "Đại số"
        rules = []
        if fields["correct_answer"] is not None and len(fields["correct_answer"]) > 1:
            rules.append("ai_answer_length")
        if cat is None:
            rules.append("category_null")
        elif cat.lower() not in ("đại số", "hình học"):
            rules.append("category_value")
        if fields["difficulty_level"] is not None and len(fields["difficulty_level"]) > 50:
            rules.append("difficulty_length")
        if fields["answer_explanation"] is not None and len(fields["answer_explanation"].encode()) > 65535:
            rules.append("explanation_bytes")
        assert (u.ai_answer, u.category, list(u.violations)) == (fields["correct_answer"], cat, rules)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_reply_parse_outcomes(spark, folder):
    root = tables(folder)
    log, _ = _state(spark, root)
    want = {}
    for r in log.values():
        if r.reply is None:
            continue
        outcome, _, _, _, flagged = plain.parse(r.reply)
        n, f = want.get((r.model_id, outcome), (0, 0))
        want[(r.model_id, outcome)] = (n + 1, f + int(flagged))
    got = {(r.model_id, r.outcome): (r.n, r.n_flagged) for r in solver.reply_parse_outcomes(spark, root).collect()}
    assert got == want


def test_a_repeated_key_keeps_its_last_value(spark):
    # An invented reply whose model corrected itself.
    reply = '{"correct_answer": "A", "difficulty_level": "easy", "correct_answer": "B"}'
    row = parse_replies(spark.createDataFrame([(reply,)], "reply string")).first()
    assert (row.outcome, row.correct_answer, row.difficulty_level) == ("strict", "B", "easy")


def test_replies_are_aggregated_before_they_meet_questions(spark):
    log = spark.createDataFrame([], "reply_id string, question_id long, model_id string, received_at timestamp, usable boolean, "
                                    "correct_answer string, answer_explanation string, difficulty_level string, stored_category string")
    questions = spark.createDataFrame([(1, "A")], "id long, correct_answer string")
    for job in (accuracy_by_model, model_agreement):
        plan = job(log, questions)._jdf.queryExecution().analyzed().toString()
        assert "LeftSemi" not in plan and plan.rindex("Aggregate") > plan.index("Join")
