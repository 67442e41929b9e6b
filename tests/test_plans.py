"""Physical plans: extraction, parsing, audits and reports stay in the JVM and never pair all rows."""

from __future__ import annotations

import pytest

from examforge.plans import documents, loading, reports, solver
from tests.conftest import tables

JVM_ONLY = {
    "extract_questions": documents.extract_questions,
    "extract_paper_headers": documents.extract_paper_headers,
    "load_answer_keys": documents.load_answer_keys,
    "answer_key_rejects": documents.answer_key_rejects,
    "slice_coverage": documents.slice_coverage,
    "upload_admission": documents.upload_admission,
    "question_column_violations": loading.question_column_violations,
    "image_references": loading.image_references,
    "figure_inventory": loading.figure_inventory,
    "duplicate_documents": loading.duplicate_documents,
    "duplicate_paper_keys": loading.duplicate_paper_keys,
    "parse_solver_replies": solver.parse_solver_replies,
    "locate_reply_json": solver.locate_reply_json,
    "route_solver_results": solver.route_solver_results,
    "classify_solver_errors": solver.classify_solver_errors,
    "attach_images": solver.attach_images,
    "resolve_asset_paths": solver.resolve_asset_paths,
    "accuracy_report": reports.accuracy_report,
    "accuracy_by_year": reports.accuracy_by_year,
    "question_number_gaps": reports.question_number_gaps,
    "option_anomalies": reports.option_anomalies,
    "answer_letter_bias": reports.answer_letter_bias,
}
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_plan_has_no_python_and_no_pairing(spark, name):
    df = JVM_ONLY[name](spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_report_scan_reads_only_needed_columns(spark):
    plan = reports.accuracy_by_year(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "questions.parquet" in line]
    assert scans and all("question_content" not in s and "prompt" not in s for s in scans)
    assert any("isnotnull(ai_answer" in s for s in scans)


# Only global aggregates over partial results or per-category rows may meet in one partition.
ONE_PARTITION_ALLOWED = {"accuracy_report", "category_share"}


@pytest.mark.parametrize("name", sorted(set(JVM_ONLY) - ONE_PARTITION_ALLOWED))
def test_row_level_jobs_never_meet_in_one_partition(spark, name):
    plan = JVM_ONLY[name](spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_latest_reply_is_combined_before_the_shuffle(spark):
    from examforge.operators import replies
    from examforge.sources.tables import read_table
    log = replies.parsed_log(read_table(spark, tables("sf0.01"), "solver_replies"))
    plan = replies.latest_usable_per(log, ["question_id"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
