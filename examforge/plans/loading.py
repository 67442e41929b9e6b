"""Loading jobs: register papers, load questions, the resumable bank load and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.operators import answer_keys, audits, documents, entries, integrity, loading, refresh
from examforge.session import new_output_folder
from examforge.sources.catalog import read_or_create
from examforge.sources.documents import LOAD_GLOB, answer_key_files, loadable_files, scan_tree
from examforge.sources.sinks import committed_or_build, materialize, write_new
from examforge.sources.tables import read_or_empty, read_table


def slim_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that a load reads several times, written once without the figures beside them."""
    return materialize(loadable_files(read_table(spark, root, "exam_files")), "load-files")


def load_exam_papers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register every paper named by the documents, appending new keys to the paper table.

    Writes ``<out>/exam_papers`` (the new table) and ``<out>/paper_rejects``
    (unreadable documents, unknown codes, already-registered keys); returns the
    new paper table as written.
    """
    out = out or new_output_folder(spark, "load_exam_papers")
    result = loading.register_papers(read_table(spark, root, "exam_files"),
                                     read_or_empty(spark, root, "exam_papers"))
    write_new(result.rejects, f"{out}/paper_rejects")
    return write_new(result.papers, f"{out}/exam_papers")


def load_questions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the questions of registered papers' documents, appending whole valid papers.

    Writes ``<out>/questions`` and ``<out>/question_rejects`` (rejected papers
    and unregistered documents); returns the new question table as written.
    """
    out = out or new_output_folder(spark, "load_questions")
    result = loading.load_questions(slim_files(spark, root),
                                    read_or_empty(spark, root, "exam_papers"),
                                    read_or_empty(spark, root, "questions"))
    write_new(result.rejects, f"{out}/question_rejects")
    return write_new(result.questions, f"{out}/questions")


def load_exam_bank(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register papers, then load their questions; resumable in a stable ``out`` folder.

    Each stage commits its table under ``out`` before the next starts, and a
    committed stage is reused, so running again after a stop at any point gives
    the same tables as one uninterrupted run. Absent input tables are created, empty, under ``out``.
    Returns the final question table.
    """
    out = out or new_output_folder(spark, "load_exam_bank")
    return load_tables(spark, slim_files(spark, root), *_bank_tables(spark, root, out), out)


def _bank_tables(spark: SparkSession, root: str, out: str) -> list[DataFrame]:
    return [read_or_create(spark, root, out, name) for name in ("exam_papers", "questions")]


def load_tables(spark: SparkSession, files: DataFrame, papers_in: DataFrame, questions_in: DataFrame, out: str) -> DataFrame:
    """Commit papers, questions and the summary of a load on the given bank in turn; returns the questions."""
    papers = committed_or_build(spark, out, "exam_papers",
                                lambda: loading.register_papers(files, papers_in).papers)
    questions = committed_or_build(spark, out, "questions",
                                   lambda: loading.load_questions(files, papers, questions_in).questions)
    added = questions.join(questions_in.select("id"), "id", "left_anti")
    committed_or_build(spark, out, "load_summary", lambda: loading.load_summary(files, papers, added))
    return questions


def load_tree(spark: SparkSession, tree: str, root: str, out: str | None = None) -> DataFrame:
    """``load_exam_bank`` reading documents and answer keys straight from a live file tree.

    ``tree`` is scanned recursively for Markdown and key files only; the bank
    tables come from ``root`` (absent tables start empty).
    """
    out = out or new_output_folder(spark, "load_tree")
    return load_tables(spark, scan_tree(spark, tree, LOAD_GLOB), *_bank_tables(spark, root, out), out)


def load_compiled_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load whole papers from the page texts of compiled sources: cut by page range, register, extract, attach keys, append.

    Commits ``<out>/exam_papers`` (before any question is loaded), ``<out>/questions``, and ``<out>/rejected_slices`` and
    ``<out>/question_rejects`` with the reason for each slice and paper that was left out. Returns the question table.
    """
    out = out or new_output_folder(spark, "load_compiled_sources")
    docs, rejects = documents.compiled_papers(read_table(spark, root, "compiled_pages"), read_table(spark, root, "paper_slices"))
    docs = committed_or_build(spark, out, "documents", lambda: docs)
    committed_or_build(spark, out, "rejected_slices", lambda: rejects)
    papers_in = read_or_empty(spark, root, "exam_papers")
    questions_in = read_or_empty(spark, root, "questions")
    papers = committed_or_build(spark, out, "exam_papers", lambda: papers_in.unionByName(loading.new_papers(docs, papers_in)))
    keys = loading.tree_keys(read_table(spark, root, "exam_files"))

    def load() -> DataFrame:
        accepted, left_out = loading.screen_documents(docs, keys, papers, questions_in)
        committed_or_build(spark, out, "question_rejects", lambda: left_out)
        return loading.append_questions(accepted, left_out, questions_in).questions

    return committed_or_build(spark, out, "questions", load)


def refresh_exam_bank(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring stored questions up to date with corrected documents and answer keys; changed ones wait for the solver again.

    Commits ``<out>/questions`` and ``<out>/refresh_rejects`` (documents that change nothing, with the reason); returns the
    new question table. Running it on its own output changes nothing.
    """
    out = out or new_output_folder(spark, "refresh_exam_bank")

    def build() -> DataFrame:
        result = refresh.refresh_questions(slim_files(spark, root), read_table(spark, root, "exam_papers"),
                                           read_table(spark, root, "questions"))
        committed_or_build(spark, out, "refresh_rejects", lambda: result.rejects)
        return result.questions

    return committed_or_build(spark, out, "questions", build)


def import_question_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add hand-entered questions to the bank; fields left out of the form take the tables' defaults.

    Commits ``<out>/entries`` (what became of each entry; those with a reason are quarantined) and ``<out>/questions``, the
    new question table. Returns the entries. On a bank that has them already, every entry is a duplicate.
    """
    out = out or new_output_folder(spark, "import_question_entries")
    questions = read_or_empty(spark, root, "questions")
    imported = committed_or_build(spark, out, "entries", lambda: entries.import_entries(
        read_table(spark, root, "question_entries"), read_or_empty(spark, root, "exam_papers"), questions))
    committed_or_build(spark, out, "questions", lambda: questions.unionByName(
        imported.where("reason is null").select(*entries.IMPORTED), allowMissingColumns=True))
    return imported.select("entry_id", "reason", *entries.IMPORTED)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Markdown document: whether and how its questions load against the given tables."""
    files = slim_files(spark, root)
    papers = read_table(spark, root, "exam_papers")
    accepted, _ = loading.screen_questions(files, papers, read_table(spark, root, "questions"))
    return loading.load_summary(files, papers, accepted)


def question_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Candidate question rows that break the bank's column rules."""
    return loading.question_column_violations(read_table(spark, root, "exam_files"),
                                              read_table(spark, root, "exam_papers"))


def unregistered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose folders name no registered paper."""
    return audits.unregistered_documents(read_table(spark, root, "exam_files"),
                                         read_table(spark, root, "exam_papers"))


def header_path_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose header and folders disagree on year or code."""
    return audits.header_path_mismatch(read_table(spark, root, "exam_files"))


def duplicate_paper_keys(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose header key is registered already or repeated in the batch."""
    return audits.duplicate_paper_keys(read_table(spark, root, "exam_files"),
                                       read_table(spark, root, "exam_papers"))


def duplicate_question_keys(spark: SparkSession, root: str) -> DataFrame:
    """Extracted questions that would break the one-number-per-paper rule."""
    return audits.duplicate_question_keys(read_table(spark, root, "exam_files"),
                                          read_table(spark, root, "exam_papers"),
                                          read_table(spark, root, "questions"))


def image_references(spark: SparkSession, root: str) -> DataFrame:
    """Every figure reference of the documents and whether its file exists."""
    return audits.image_references(read_table(spark, root, "exam_files"))


def figure_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per document counts of figure references, files, remote names and unreferenced figures."""
    return audits.figure_inventory(read_table(spark, root, "exam_files"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Files that are byte-identical copies of a Markdown document."""
    return audits.duplicate_documents(read_table(spark, root, "exam_files"))


def answer_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per paper, answer-key entries against the questions in the bank."""
    files = read_table(spark, root, "exam_files")
    keys = answer_keys.dedupe_answer_keys(answer_keys.answer_key_rows(answer_key_files(files)))
    return audits.answer_key_coverage(keys, read_table(spark, root, "exam_papers"),
                                      read_table(spark, root, "questions"))


def best_fitting_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per paper, the answer keys of its year that fit the model's answers best, to find keys under a wrong code."""
    return audits.best_fitting_keys(loading.tree_keys(read_table(spark, root, "exam_files")), read_table(spark, root, "exam_papers"),
                                    read_table(spark, root, "questions"))


def retire_missing_papers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete papers whose Markdown file is gone, cascading to their questions.

    Writes the new ``<out>/exam_papers`` and ``<out>/questions`` tables and
    returns one row per retired paper with the number of questions deleted.
    """
    out = out or new_output_folder(spark, "retire_missing_papers")
    papers = read_table(spark, root, "exam_papers")
    questions = read_table(spark, root, "questions")
    missing = audits.missing_paper_files(read_table(spark, root, "exam_files"), papers)
    new_papers, new_questions = integrity.delete_cascade(papers, questions, missing)
    write_new(new_papers, f"{out}/exam_papers")
    write_new(new_questions, f"{out}/questions")
    deleted = questions.groupBy("paper_id").agg(F.count(F.lit(1)).alias("n_questions_deleted"))
    return (missing.join(deleted, "paper_id", "left")
            .select("paper_id", "academic_year", "code",
                    F.coalesce("n_questions_deleted", F.lit(0)).cast("long").alias("n_questions_deleted")))
