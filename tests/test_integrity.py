"""Integrity operators: defaults, uniqueness, column rules, dense ids and cascading deletes."""

from __future__ import annotations

import os
import tempfile

from examforge.operators import integrity
from examforge.plans import reports
from examforge.sources.catalog import create_tables
from examforge.sources.tables import read_table
from tests.conftest import tables


def test_defaults_keep_explicit_nulls(spark):
    df = spark.createDataFrame([("101", None)], "code string, academic_year string")
    out = integrity.apply_defaults(df, integrity.PAPER_DEFAULTS).collect()[0]
    assert out.academic_year is None and out.total_questions == 50


def test_check_unique_within_batch_and_against_table(spark):
    existing = spark.createDataFrame([(1, "101", "2019")], "id long, code string, academic_year string")
    new = spark.createDataFrame([(2, "101", "2019"), (3, "102", "2019"), (4, "102", "2019"), (5, "103", None),
                                 (6, "103", None)], "id long, code string, academic_year string")
    got = sorted((r.id, r.reason) for r in integrity.check_unique(new, existing, ["code", "academic_year"]).collect())
    assert got == [(2, "exists"), (3, "duplicate_in_batch"), (4, "duplicate_in_batch")]


def test_check_unique_ignoring_case_and_accents(spark):
    new = spark.createDataFrame([(1, "Mã A"), (2, "MA a"), (3, "mb")], "id long, k string")
    got = sorted(r.id for r in integrity.check_unique(new, None, ["k"], "UNICODE_CI_AI").collect())
    assert got == [1, 2]


def test_paper_rules(spark):
    papers = spark.createDataFrame([(1, "101", "2019"), (2, "x" * 51, "2019"), (3, "101", "2019"), (4, "105", "y" * 21)],
                                   "id long, code string, academic_year string")
    got = {r.id: list(r.violations) for r in integrity.paper_column_violations(papers).collect()}
    assert got == {1: ["key_duplicate"], 2: ["code_length"], 3: ["key_duplicate"], 4: ["year_length"]}
    assert reports.paper_column_violations(spark, tables("sf0.01")).count() == 0


def test_dense_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 1000).selectExpr("cast(id * 7 % 1000 as long) as k", "cast(id % 3 as string) as g")
    out = integrity.assign_dense_ids(df, ["g", "k"], 41, partitions=7).collect()
    ordered = sorted(out, key=lambda r: (r.g, r.k))
    assert [r.id for r in ordered] == list(range(42, 1042))


def test_cascade_and_create_tables(spark):
    root = tables("sf0.01")
    papers = read_table(spark, root, "exam_papers")
    questions = read_table(spark, root, "questions")
    doomed = papers.limit(1).selectExpr("id as paper_id")
    pid = doomed.collect()[0].paper_id
    new_papers, new_questions = integrity.delete_cascade(papers, questions, doomed)
    assert new_papers.filter(f"id = {pid}").count() == 0
    assert new_questions.filter(f"paper_id = {pid}").count() == 0
    assert new_questions.count() == questions.filter(f"paper_id is null or paper_id != {pid}").count()
    folder = tempfile.mkdtemp(prefix="catalog-")
    assert create_tables(spark, folder) == ["exam_papers", "questions"]
    assert create_tables(spark, folder) == []
    assert read_table(spark, folder, "questions").count() == 0 and os.path.isdir(os.path.join(folder, "questions.parquet"))
