"""Column functions on hand-derived cases: retry waits, percent labels, grading and empty reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from examforge.functions.json_columns import parse_names, parse_options
from examforge.functions.retry import is_retryable, retry_wait, wait_seconds
from examforge.operators import report
from examforge.schemas import QUESTIONS

# Made-up client error texts in the shapes a hosted model service returns.
RETRY_CASES = [("429 quota", 0, 60.0), ("high demand", 2, 60.0), ("503 UNAVAILABLE", 1, 240.0),
               ("503, retry in 7.5s", 2, 9.5), ("400 bad request, retry in 5s", 0, None),
               ("RESOURCE_EXHAUSTED retry in 12s", 1, 14.0)]


def test_retry_rules_agree_in_both_forms(spark):
    df = spark.createDataFrame([(m, a) for m, a, _ in RETRY_CASES], "error string, attempt int")
    got = [(r.retryable, r.wait) for r in df.select(
        is_retryable(F.col("error")).alias("retryable"), retry_wait(F.col("error"), F.col("attempt")).alias("wait")).collect()]
    assert got == [(w is not None, w) for _, _, w in RETRY_CASES]
    assert [wait_seconds(m, a) for m, a, _ in RETRY_CASES] == [w for _, _, w in RETRY_CASES]


def test_percent_labels(spark):
    df = spark.createDataFrame([(6.25,), (62.5,), (0.0,), (100.0,), (33.333333,)], "x double")
    got = [r[0] for r in df.select(report.format_percent(F.col("x"))).collect()]
    assert got == ["6.3%", "62.5%", "0.0%", "100.0%", "33.3%"]


def _questions(spark, pairs):
    rows = [(i, 1, i, f"q{i}", None, key, model, None, None, None, "Đại số", None)
            for i, (key, model) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, QUESTIONS)


def test_grading_example(spark):
    q = _questions(spark, [("A", "A"), ("B", "C"), (None, "A"), ("A", "a"), ("D", None)])
    summary = report.accuracy_summary(q).collect()[0]
    assert (summary.total_solved, summary.n_correct, summary.accuracy_pct, summary.accuracy_label) == (4, 1, 25.0, "25.0%")
    assert {r.is_correct_str: r.n for r in report.status_counts(q).collect()} == {"Đúng": 1, "Sai": 3}
    assert sum(r.n for r in report.confusion_matrix(q).collect()) == 3
    graded = {r.id: r.is_correct for r in report.grade_answers(q).collect()}
    assert graded == {1: True, 2: False, 3: False, 4: False}


def test_empty_report_is_zero(spark):
    summary = report.accuracy_summary(_questions(spark, [])).collect()[0]
    assert (summary.total_solved, summary.n_algebra, summary.n_geometry, summary.n_correct,
            summary.accuracy_pct, summary.accuracy_label) == (0, 0, 0, 0, 0.0, "0.0%")


def test_level_order(spark):
    df = spark.createDataFrame([("Khó",), ("Medium",), ("Dễ",), ("Rất khó",), ("Trung bình",), ("Khó ",)], "difficulty_level string")
    assert [r[0] for r in report.order_by_levels(df).collect()] == ["Dễ", "Trung bình", "Khó", "Rất khó", "Khó ", "Medium"]


def test_json_columns_reject_text_behind_the_value(spark):
    df = spark.createDataFrame([('{"A":"x"}', '["a.png"]'), ('{"A":"x"} junk', '["a.png"] junk')], "o string, n string")
    rows = df.select(parse_options(F.col("o")).alias("o"), parse_names(F.col("n")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [({"A": "x"}, ["a.png"]), (None, None)]
