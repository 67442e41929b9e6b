"""Bring stored questions up to date with corrected documents and answer keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, ExamFormat
from examforge.functions.json_columns import names_to_json, options_to_json, parse_names, parse_options
from examforge.operators import integrity, loading
from examforge.schemas import QUESTION_COLUMNS
from examforge.sources.documents import markdown_documents
from examforge.sources.sinks import materialize


@dataclass
class Refresh:
    questions: DataFrame   # the new question table
    rejects: DataFrame     # (paper_id, path, reason) of documents that change nothing


def _entries(options: Column) -> Column:
    """A map in a form that compares by content."""
    return F.array_sort(F.map_entries(options))


def refresh_questions(files: DataFrame, papers: DataFrame, questions: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> Refresh:
    """The question table with the text, options, figures and answer keys that documents and key files now give.

    A question whose text, options or figures changed loses the model's answer and labels, so the solver takes it up again.
    Numbers that the bank lacks are added. A document without questions, with a repeated number or with a row that breaks
    a column rule changes nothing and is reported. Applying the same files twice changes nothing more.
    """
    docs = markdown_documents(files)
    chosen = loading.first_document_per_paper(loading.registered_documents(docs, papers))
    keys = loading.tree_keys(files).withColumn("_keyed", F.lit(True))
    blocks = materialize(loading.candidate_questions(chosen, keys, fmt), "document-questions")
    numbers = blocks.groupBy("paper_id", "question_number").agg(
        F.count("*").alias("_n"), F.max(F.size("violations") > 0).alias("_bad"))
    reason = F.when(F.max("_n") > 1, F.lit("duplicate_number")).when(F.max("_bad"), F.lit("column_violation"))
    judged = numbers.groupBy("paper_id").agg(reason.alias("reason"))
    rejects = (chosen.select("paper_id", "path").join(judged.withColumn("_found", F.lit(True)), "paper_id", "left")
               .withColumn("reason", F.when(F.col("_found").isNull(), F.lit("no_questions")).otherwise(F.col("reason")))
               .where("reason is not null").drop("_found"))
    sound = blocks.join(judged.where("reason is null"), "paper_id", "left_semi")

    now = sound.select("paper_id", "question_number", F.lit(True).alias("_hit"), "_keyed",
                       *[F.col(name).alias(f"_{name}") for name in ("question_content", "options", "image_urls", "correct_answer")])
    # Empty maps and lists are stored as NULL.
    now = now.withColumns({name: F.when(F.size(name) > 0, F.col(name)) for name in ("_options", "_image_urls")})
    both = questions.join(now, ["paper_id", "question_number"], "left")
    hit = F.coalesce("_hit", F.lit(False))
    # Text that can't be parsed has no value to compare, but it isn't NULL either.
    unreadable = ((F.col("options").isNotNull() & parse_options(F.col("options")).isNull())
                  | (F.col("image_urls").isNotNull() & parse_names(F.col("image_urls")).isNull()))
    same = (F.col("question_content").eqNullSafe(F.col("_question_content"))
            & _entries(parse_options(F.col("options"))).eqNullSafe(_entries(F.col("_options")))
            & parse_names(F.col("image_urls")).eqNullSafe(F.col("_image_urls")) & ~unreadable)
    both = both.withColumn("_changed", hit & ~same)
    changed = F.col("_changed")
    values = {
        "question_content": F.when(changed, F.col("_question_content")).otherwise(F.col("question_content")),
        "options": F.when(changed, options_to_json(F.col("_options"))).otherwise(F.col("options")),
        "image_urls": F.when(changed, names_to_json(F.col("_image_urls"))).otherwise(F.col("image_urls")),
        "correct_answer": F.when(F.col("_keyed"), F.col("_correct_answer")).otherwise(F.col("correct_answer")),
        "category": F.when(changed, F.lit(fmt.algebra)).otherwise(F.col("category")),
        **{name: F.when(~changed, F.col(name)) for name in ("ai_answer", "prompt", "answer_explanation", "difficulty_level")},
    }
    kept = both.withColumns(values).select(*QUESTION_COLUMNS)

    new = sound.join(questions.where("paper_id is not null"), ["paper_id", "question_number"], "left_anti")
    return Refresh(loading.append_questions(new, rejects, questions, fmt).added.unionByName(kept), rejects)
