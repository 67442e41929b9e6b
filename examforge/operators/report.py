"""Evaluation report: grade solved questions and aggregate accuracy.

Every aggregate is a plain hash aggregation with map-side partial aggregation;
grouping keys are low-cardinality labels, papers or years, so the shuffle carries
partial counts only. Joins to the paper table happen after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, ExamFormat


def solved_questions(questions: DataFrame) -> DataFrame:
    """Questions the model has answered, across all papers."""
    return questions.filter(F.col("ai_answer").isNotNull())


def fill_unclassified(df: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """A missing difficulty or category reads as unclassified; other text is kept exactly."""
    return df.withColumns({
        "difficulty_level": F.coalesce(F.col("difficulty_level"), F.lit(fmt.unclassified)),
        "category": F.coalesce(F.col("category"), F.lit(fmt.unclassified)),
    })


def is_correct(answer: Column | None = None, key: Column | None = None) -> Column:
    """Exact, case-sensitive match; a missing key or answer is wrong, never NULL."""
    answer = F.col("ai_answer") if answer is None else answer
    key = F.col("correct_answer") if key is None else key
    return F.coalesce(answer == key, F.lit(False))


def verdict_label(correct: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    return F.when(correct, F.lit(fmt.right_label)).otherwise(F.lit(fmt.wrong_label))


def graded(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Solved questions with labels filled and ``is_correct`` / ``is_correct_str`` added."""
    df = fill_unclassified(solved_questions(questions), fmt)
    return (df.withColumn("is_correct", is_correct())
              .withColumn("is_correct_str", verdict_label(F.col("is_correct"), fmt)))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double") * 100.0, denominator), F.lit(0.0))


def format_percent(value: Column) -> Column:
    """One decimal, rounded half away from zero, followed by '%'."""
    return F.format_string("%.1f%%", F.round(value, 1))


def _accuracy_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_solved"),
            F.count_if(F.col("is_correct")).alias("n_correct")]


def accuracy_summary(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """One row: solved count, per-category counts, correct count and accuracy."""
    g = graded(questions, fmt)
    row = g.agg(
        F.count(F.lit(1)).alias("total_solved"),
        F.count_if(F.col("category") == fmt.algebra).alias("n_algebra"),
        F.count_if(F.col("category") == fmt.geometry).alias("n_geometry"),
        F.count_if(F.col("is_correct")).alias("n_correct"),
    )
    pct = percent(F.col("n_correct"), F.col("total_solved"))
    return row.withColumn("accuracy_pct", pct).withColumn("accuracy_label", format_percent(pct))


def accuracy_by(graded_rows: DataFrame, *keys: str) -> DataFrame:
    """Solved and correct counts and accuracy per key."""
    agg = graded_rows.groupBy(*keys).agg(*_accuracy_aggs())
    return agg.withColumn("accuracy_pct", percent(F.col("n_correct"), F.col("total_solved")))


def accuracy_by_difficulty(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    return accuracy_by(graded(questions, fmt), "difficulty_level")


def accuracy_by_paper(questions: DataFrame, papers: DataFrame,
                      fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Accuracy per paper id (NULL is one group), with the paper's year and code."""
    per_paper = accuracy_by(graded(questions, fmt), "paper_id")
    names = papers.select(F.col("id").alias("paper_id"), "academic_year", "code")
    return (per_paper.join(names, "paper_id", "left")
            .select("paper_id", "academic_year", "code", "total_solved", "n_correct", "accuracy_pct"))


def accuracy_by_year(questions: DataFrame, papers: DataFrame,
                     fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Accuracy per academic year of registered papers (NULL year is one group)."""
    g = graded(questions, fmt).filter(F.col("paper_id").isNotNull())
    # Partial counts per paper first: the join then sees one row per paper.
    per_paper = g.groupBy("paper_id").agg(*_accuracy_aggs())
    years = papers.select(F.col("id").alias("paper_id"), "academic_year")
    per_year = (per_paper.join(years, "paper_id", "inner")
                .groupBy("academic_year")
                .agg(F.sum("total_solved").alias("total_solved"), F.sum("n_correct").alias("n_correct")))
    return per_year.withColumn("accuracy_pct", percent(F.col("n_correct"), F.col("total_solved")))


def level_rank(level: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """1-based display rank of a difficulty level; NULL for unlisted values."""
    levels = F.array(*[F.lit(v) for v in fmt.difficulty_levels])
    return F.nullif(F.array_position(levels, level), F.lit(0)).cast("int")


def difficulty_distribution(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    counts = fill_unclassified(solved_questions(questions), fmt).groupBy("difficulty_level").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("level_rank", level_rank(F.col("difficulty_level"), fmt))


def order_by_levels(df: DataFrame, column: str = "difficulty_level",
                    fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Display order: ranked levels first, then the rest by value."""
    return df.orderBy(level_rank(F.col(column), fmt).asc_nulls_last(), F.col(column))


def category_share(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Solved count and share of all solved rows per category."""
    counts = fill_unclassified(solved_questions(questions), fmt).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped rows (one per category), not the questions.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def confusion_matrix(questions: DataFrame) -> DataFrame:
    """Observed (key, model answer) pairs; rows without a key are left out."""
    return (solved_questions(questions).filter(F.col("correct_answer").isNotNull())
            .groupBy("correct_answer", "ai_answer").agg(F.count(F.lit(1)).alias("n")))


def status_counts(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    return graded(questions, fmt).groupBy("is_correct_str").agg(F.count(F.lit(1)).alias("n"))


def grade_answers(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    return graded(questions, fmt).select(
        "id", "paper_id", "question_number", "difficulty_level", "category",
        "correct_answer", "ai_answer", "is_correct", "is_correct_str")


def question_details(questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    return graded(questions, fmt).select(
        "id", "question_number", "difficulty_level", "category", "correct_answer", "ai_answer",
        "question_content", "answer_explanation", "prompt", "is_correct_str")


def answer_letter_bias(questions: DataFrame) -> DataFrame:
    """How often each letter is the key, the model's answer, and both."""
    solved = solved_questions(questions)
    both = (F.col("ai_answer") == F.col("correct_answer")).cast("int")
    occurrences = solved.select(F.explode(F.array(
        F.struct(F.col("correct_answer").alias("letter"), F.lit(1).alias("k"),
                 F.lit(0).alias("m"), F.coalesce(both, F.lit(0)).alias("c")),
        F.struct(F.col("ai_answer").alias("letter"), F.lit(0).alias("k"),
                 F.lit(1).alias("m"), F.lit(0).alias("c")),
    )).alias("o")).select("o.*").filter(F.col("letter").isNotNull())
    return occurrences.groupBy("letter").agg(
        F.sum("k").cast("long").alias("n_key"),
        F.sum("m").cast("long").alias("n_model"),
        F.sum("c").cast("long").alias("n_correct_model"))


def question_families(questions: DataFrame) -> DataFrame:
    """Per text with its numbers left out: its questions and papers, and how many the model solved and got right.

    Parallel papers of one exam ask the same questions with other numbers. Accuracy is NULL where none is solved.
    """
    text = F.regexp_replace(F.regexp_replace("question_content", "[0-9]+", "#"), r"(?U)\s+", " ")
    solved = F.col("ai_answer").isNotNull()
    return questions.groupBy(F.trim(text).alias("family")).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_questions"), F.countDistinct("paper_id").alias("n_papers"),
        F.count_if(solved).alias("n_solved"), F.count_if(is_correct()).alias("n_correct"),
    ).withColumn("accuracy_pct", F.try_divide(F.col("n_correct") * 100.0, "n_solved"))
