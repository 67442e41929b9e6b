"""Evaluation reports over the question bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examforge.operators import bank, integrity, report
from examforge.session import new_output_folder
from examforge.sources.sinks import write_new
from examforge.sources.tables import read_table


def accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers: solved, per category, correct, accuracy and its label."""
    return report.accuracy_summary(read_table(spark, root, "questions"))


def accuracy_by_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy at each difficulty level the model assigned."""
    return report.accuracy_by_difficulty(read_table(spark, root, "questions"))


def accuracy_by_paper(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per exam paper, to spot bad keys or bad extraction."""
    return report.accuracy_by_paper(read_table(spark, root, "questions"),
                                    read_table(spark, root, "exam_papers"))


def accuracy_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per academic year of the paper."""
    return report.accuracy_by_year(read_table(spark, root, "questions"),
                                   read_table(spark, root, "exam_papers"))


def difficulty_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Solved questions per difficulty level, with the level's display rank."""
    return report.difficulty_distribution(read_table(spark, root, "questions"))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of solved questions per category."""
    return report.category_share(read_table(spark, root, "questions"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Answer-key letters against model letters over solved questions."""
    return report.confusion_matrix(read_table(spark, root, "questions"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Solved questions graded right and wrong."""
    return report.status_counts(read_table(spark, root, "questions"))


def grade_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each solved question graded against its key, with display labels."""
    return report.grade_answers(read_table(spark, root, "questions"))


def question_details(spark: SparkSession, root: str) -> DataFrame:
    """Row-level listing of the model's work on solved questions."""
    return report.question_details(read_table(spark, root, "questions"))


def answer_letter_bias(spark: SparkSession, root: str) -> DataFrame:
    """Letter frequencies in the keys and in the model's answers."""
    return report.answer_letter_bias(read_table(spark, root, "questions"))


def backlog_by_paper(spark: SparkSession, root: str) -> DataFrame:
    """Answered and pending questions per paper."""
    return bank.backlog_by_paper(read_table(spark, root, "questions"),
                                 read_table(spark, root, "exam_papers"))


def pending_questions(spark: SparkSession, root: str) -> DataFrame:
    """The solver's work queue: unanswered questions of registered papers."""
    return bank.pending_questions(read_table(spark, root, "questions"),
                                  read_table(spark, root, "exam_papers"))


def next_batch(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The next ``n`` pending questions by id."""
    return bank.next_batch(pending_questions(spark, root), n)


def orphan_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions that belong to no registered paper."""
    return bank.orphan_questions(read_table(spark, root, "questions"),
                                 read_table(spark, root, "exam_papers"))


def decode_question_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed options and figure lists from the bank's JSON text."""
    return bank.decode_question_json(read_table(spark, root, "questions"))


def question_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Declared against present question numbers per paper."""
    return bank.question_number_gaps(read_table(spark, root, "questions"),
                                     read_table(spark, root, "exam_papers"))


def option_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose options are not exactly four non-empty choices A to D."""
    return bank.option_anomalies(read_table(spark, root, "questions"))


def copied_options(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of questions of one paper with identical option sets."""
    return bank.copied_options(read_table(spark, root, "questions"))


def option_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Questions sharing their option set with another question of the paper, with the group's first id."""
    return bank.option_copy_groups(read_table(spark, root, "questions"))


def export_bank_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the bank joined to its papers, with typed options and figure lists, by academic year.

    Writes Parquet partitioned by academic_year under ``<out>/bank`` (a NULL year
    gets its own partition) and returns the published rows.
    """
    out = out or new_output_folder(spark, "export_bank_by_year")
    published = bank.published_bank(read_table(spark, root, "questions"), read_table(spark, root, "exam_papers"))
    # Every task writes its own rows of each year: no year is funnelled through one task.
    write_new(published.sortWithinPartitions("academic_year"), f"{out}/bank", partition_by=["academic_year"])
    return published


def paper_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Registered papers that break the paper table's column or key rules."""
    return integrity.paper_column_violations(read_table(spark, root, "exam_papers"))


def question_families(spark: SparkSession, root: str) -> DataFrame:
    """Questions that differ only in their numbers, as groups with the model's accuracy."""
    return report.question_families(read_table(spark, root, "questions"))
