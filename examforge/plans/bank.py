"""Jobs over the whole question bank: the changes that bring it up to date, and the bank written back as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.operators import audits, integrity, printing
from examforge.operators.changes import table_changes
from examforge.plans import loading, solver
from examforge.session import new_output_folder
from examforge.sources.files import write_files
from examforge.sources.sinks import committed_or_build, committed_table, write_new
from examforge.sources.tables import read_or_empty, read_table


def bank_change_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The inserts, updates and deletes that bring the question bank up to date with replies, documents and retired papers.

    Applies the latest answers, loads new documents and retires papers without a file, each on the tables that the step before
    left. Commits ``<out>/paper_changes``, to be applied first since new questions refer to new papers, and
    ``<out>/question_changes``, which is returned. The old tables stay as they are; the same ``out`` resumes a stopped run.
    """
    out = out or new_output_folder(spark, "bank_change_set")
    old_papers, old_questions = (read_or_empty(spark, root, name) for name in ("exam_papers", "questions"))
    solver.answer_provenance(spark, root, f"{out}/answered")
    answered = committed_table(spark, f"{out}/answered", "questions")
    files = read_table(spark, root, "exam_files")
    loaded = loading.load_tables(spark, loading.slim_files(spark, root), old_papers, answered, f"{out}/loaded")
    papers = committed_table(spark, f"{out}/loaded", "exam_papers")
    papers, questions = integrity.delete_cascade(papers, loaded, audits.missing_paper_files(files, papers))
    committed_or_build(spark, out, "paper_changes", lambda: table_changes(old_papers, papers))
    return committed_or_build(spark, out, "question_changes", lambda: table_changes(old_questions, questions))


def render_exam_papers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The bank as Markdown papers and answer-key files, in the layout that the loads read.

    Writes the files under ``<out>/tree`` (one per paper, and ``result.csv`` per year), ``<out>/left_out`` (papers and questions
    that aren't printed, with the reason) and ``<out>/papers``, which is returned: each paper's text, and the ids of questions
    that a load of it would not give back unchanged. ``out`` must be new.
    """
    out = out or new_output_folder(spark, "render_exam_papers")
    questions, papers = read_table(spark, root, "questions"), read_table(spark, root, "exam_papers")
    printed = write_new(printing.printed_papers(questions, papers), f"{out}/printed")
    documents = write_new(printing.paper_documents(questions, printed), f"{out}/texts")
    write_files(documents.select(F.col("path").alias("name"), "content")
                .unionByName(printing.key_files(questions, printed)), f"{out}/tree")
    write_new(printing.left_out(questions, papers, printed), f"{out}/left_out")
    changed = documents.join(printing.changed_questions(documents, questions), "paper_id", "left")
    return write_new(changed.withColumn("changed_ids", F.coalesce("changed_ids", F.array().cast("array<long>"))), f"{out}/papers")
