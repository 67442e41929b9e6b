"""Bank questions as Markdown papers and answer-key files, in the layout that the loads read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.functions.json_columns import parse_names, parse_options
from examforge.functions.text import normalize_newlines, strip
from examforge.operators import extract

_KEY_HEADER = "ma_de,cau_hoi,dap_an\n"


def printed_papers(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Papers that can be printed, as (paper_id, academic_year, code): with a year and a numbered question, one per year and code."""
    numbered = questions.where("question_number is not null").select(F.col("paper_id").alias("id"))
    return (papers.where("academic_year is not null").join(numbered, "id", "left_semi")
            .groupBy("academic_year", "code").agg(F.min("id").alias("paper_id")))


def _options(options: Column) -> Column:
    """Label and text pairs in ascending order of the labels."""
    return F.array_sort(F.map_entries(parse_options(options)))


def _question_text() -> Column:
    """A question with its options, and those of its figures that its text doesn't show."""
    options = F.coalesce(_options(F.col("options")), F.array().cast("array<struct<key:string,value:string>>"))
    lines = F.transform(options, lambda option: F.concat(option["key"], F.lit(". "), F.coalesce(option["value"], F.lit("")), F.lit("\n")))
    texts = F.concat(F.array("question_content"), F.transform(options, lambda option: option["value"]))
    shown = lambda name: F.exists(texts, lambda text: F.coalesce(F.contains(text, F.concat(F.lit("]("), name, F.lit(")"))), F.lit(False)))
    figures = F.filter(parse_names(F.col("image_urls")), lambda name: name.isNotNull() & ~shown(name))
    figures = F.transform(figures, lambda name: F.concat(F.lit("\n![]("), name, F.lit(")\n")))
    return F.concat(F.lit("\nCâu "), F.col("question_number").cast("string"), F.lit(". "), F.col("question_content"), F.lit("\n"),
                    F.array_join(lines, ""), F.coalesce(F.array_join(figures, ""), F.lit("")))


def _joined(rows: DataFrame, keys: list[str], order: list[str], text: Column) -> DataFrame:
    """The texts of each group in order, with their number."""
    own = F.array_sort(F.collect_list(F.struct(*order, text.alias("_text"))))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(own, lambda row: row["_text"]), "").alias("text"),
                                   F.count("*").alias("n_questions"))


def paper_documents(questions: DataFrame, printed: DataFrame) -> DataFrame:
    """One Markdown document per printed paper: (paper_id, path, content, n_questions)."""
    texts = _joined(questions.where("question_number is not null"), ["paper_id"], ["question_number", "id"], _question_text())
    header = F.concat(F.lit("NĂM "), "academic_year", F.lit("\nMÃ ĐỀ "), "code", F.lit("\n"))
    return printed.join(texts, "paper_id").select(
        "paper_id", F.concat("academic_year", F.lit("/"), "code", F.lit("/"), "code", F.lit(".md")).alias("path"),
        F.concat(header, "text").alias("content"), "n_questions")


def changed_questions(documents: DataFrame, questions: DataFrame) -> DataFrame:
    """Ids of printed questions that a load of the documents would not give back as they are: (paper_id, changed_ids)."""
    blocks = extract.question_blocks(documents.select("paper_id", "path", normalize_newlines(F.col("content")).alias("text")),
                                     keep=("paper_id",))
    found = blocks.select("paper_id", "question_number", strip(F.col("question_content")).alias("_content"),
                          F.array_sort(F.map_entries("options")).alias("_options"), F.col("image_urls").alias("_names"))
    stored = (questions.where("question_number is not null").join(documents, "paper_id", "left_semi").select(
        "id", "paper_id", "question_number", strip(F.col("question_content")).alias("content"),
        _options(F.col("options")).alias("options"), parse_names(F.col("image_urls")).alias("names")))
    same = ((stored["paper_id"] == found["paper_id"]) & (stored["question_number"] == found["question_number"])
            & (stored["content"] == found["_content"]) & stored["options"].eqNullSafe(found["_options"])
            & stored["names"].eqNullSafe(found["_names"]))
    return (stored.join(found, same, "left_anti").groupBy("paper_id")
            .agg(F.array_sort(F.collect_list("id")).alias("changed_ids")))


def key_files(questions: DataFrame, printed: DataFrame) -> DataFrame:
    """One answer-key file per year of printed papers, as (name, content)."""
    answers = (questions.where("question_number is not null and correct_answer is not null").join(printed, "paper_id")
               .withColumn("line", F.to_csv(F.struct("code", "question_number", "correct_answer"), {"escape": '"'})))
    papers = _joined(answers, ["academic_year", "code"], ["question_number", "id"], F.concat("line", F.lit("\n")))
    return _joined(papers, ["academic_year"], ["code"], F.col("text")).select(
        F.concat("academic_year", F.lit("/result.csv")).alias("name"), F.concat(F.lit(_KEY_HEADER), "text").alias("content"))


def left_out(questions: DataFrame, papers: DataFrame, printed: DataFrame) -> DataFrame:
    """Papers (``id`` NULL) and questions that aren't printed, with the reason: (paper_id, id, reason)."""
    numbered = questions.where("question_number is not null").select("paper_id", F.lit(True).alias("_numbered")).distinct()
    missing = papers.select(F.col("id").alias("paper_id"), "academic_year").join(printed, "paper_id", "left_anti")
    reason = (F.when(F.col("academic_year").isNull(), "no_year").when(F.col("_numbered").isNull(), "no_numbered_question")
              .otherwise("repeated_paper"))
    own = missing.join(numbered, "paper_id", "left").select("paper_id", F.lit(None).cast("long").alias("id"), reason.alias("reason"))
    shown = printed.select("paper_id", F.lit(True).alias("_printed"))
    rest = questions.select("paper_id", "id", "question_number").join(shown, "paper_id", "left")
    why = F.when(F.col("_printed").isNull(), "no_printed_paper").when(F.col("question_number").isNull(), "no_number")
    return own.unionByName(rest.select("paper_id", "id", why.alias("reason")).where("reason is not null"))
