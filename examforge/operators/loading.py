"""Loading the bank from the document tree: register papers, then load questions.

Both loads append to existing tables and are idempotent: keys already present
add nothing, so a second run on the same input changes nothing. Documents of
unregistered papers are dropped by a join *before* their text is exploded
into questions, so their text is never parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, ExamFormat
from examforge.functions.json_columns import names_to_json, options_to_json
from examforge.functions.questions import is_block, split_blocks
from examforge.operators import answer_keys, extract, integrity
from examforge.schemas import PAPER_COLUMNS, QUESTION_COLUMNS
from examforge.sources.documents import answer_key_files, markdown_documents
from examforge.sources.sinks import materialize


@dataclass
class PaperLoad:
    papers: DataFrame      # the new paper table: existing rows plus new ones
    added: DataFrame       # the new rows only
    rejects: DataFrame     # (path, code, academic_year, reason)


@dataclass
class QuestionLoad:
    questions: DataFrame   # the new question table
    added: DataFrame       # the new rows only
    rejects: DataFrame     # (paper_id, path, reason) for rejected papers and unregistered documents


def register_papers(files: DataFrame, papers: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> PaperLoad:
    """Register every (code, academic_year) named by a document header and not yet known.

    New ids continue from the largest existing id in ascending (academic_year,
    code) order; total_questions is the declared default.
    """
    docs = markdown_documents(files)
    unreadable = (docs.filter(~F.col("readable"))
                  .select("path", F.lit(None).cast("string").alias("code"),
                          F.lit(None).cast("string").alias("academic_year"), F.lit("unreadable").alias("reason")))
    headers = extract.paper_headers(docs.filter("readable"), fmt)
    unknown = (headers.filter(F.col("code") == fmt.unknown_code)
               .select("path", "code", "academic_year", F.lit("unknown_code").alias("reason")))
    named = headers.filter(F.col("code") != fmt.unknown_code)
    existing_keys = papers.select("code", "academic_year").filter(F.col("academic_year").isNotNull())
    known = (named.join(existing_keys, ["code", "academic_year"], "left_semi")
             .select("path", "code", "academic_year", F.lit("already_registered").alias("reason")))
    added = new_papers(named, papers, fmt)
    return PaperLoad(papers=papers.select(*PAPER_COLUMNS).unionByName(added), added=added,
                     rejects=unreadable.unionByName(unknown).unionByName(known))


def new_papers(named: DataFrame, papers: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """A numbered paper row for each distinct (code, academic_year) that ``papers`` lacks, compared as exact strings."""
    missing = named.select("code", "academic_year").distinct().join(papers, ["code", "academic_year"], "left_anti")
    added = integrity.assign_dense_ids(missing, ["academic_year", "code"], integrity.max_id(papers))
    return added.withColumn("total_questions", F.lit(fmt.default_total_questions).cast("int")).select(*PAPER_COLUMNS)


def paper_keys(papers: DataFrame) -> DataFrame:
    return papers.select(F.col("id").alias("paper_id"), "academic_year", "code")


def registered_documents(docs: DataFrame, papers: DataFrame) -> DataFrame:
    """Readable documents whose path names a registered paper (exact strings), with paper_id."""
    return docs.filter("readable").join(paper_keys(papers), ["academic_year", "code"], "inner")


def first_document_per_paper(registered: DataFrame) -> DataFrame:
    """Of several documents naming one paper, only the smallest path."""
    first = registered.groupBy("paper_id").agg(F.min("path").alias("path"))
    return registered.join(first, ["paper_id", "path"], "left_semi")


def candidate_questions(docs: DataFrame, keys: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Question blocks of registered documents with their answer key and rule violations."""
    blocks = extract.question_blocks(docs, fmt, keep=("paper_id", "academic_year", "code"))
    with_key = blocks.join(keys, ["academic_year", "code", "question_number"], "left")
    return with_key.withColumn("violations", integrity.question_rules(with_key))


def tree_keys(files: DataFrame) -> DataFrame:
    """The answer keys of a file listing, one answer per (academic_year, code, question_number)."""
    return answer_keys.dedupe_answer_keys(answer_keys.answer_key_rows(answer_key_files(files)))


def screen_questions(files: DataFrame, papers: DataFrame, questions: DataFrame,
                     fmt: ExamFormat = DEFAULT_FORMAT) -> tuple[DataFrame, DataFrame]:
    """``screen_documents`` for the documents and answer keys of a file listing."""
    return screen_documents(markdown_documents(files), tree_keys(files), papers, questions, fmt)


def screen_documents(docs: DataFrame, keys: DataFrame, papers: DataFrame, questions: DataFrame,
                     fmt: ExamFormat = DEFAULT_FORMAT) -> tuple[DataFrame, DataFrame]:
    """(accepted candidate rows, rejects) of a question load, before ids are assigned.

    ``docs`` has the columns of ``markdown_documents``. A paper is rejected whole
    when its document yields no question, repeats a number, reuses a number
    already in the bank, or has a row that breaks a column rule.
    """
    registered = registered_documents(docs, papers)
    chosen = first_document_per_paper(registered)
    # Candidates feed four branches (numbers, rules, empty papers, accepted rows):
    # write them once so the text extraction runs once.
    cands = materialize(candidate_questions(chosen, keys, fmt), "question-candidates")

    # Only the bank rows of papers being loaded matter; an incremental load never shuffles the whole bank.
    loading_papers = cands.select("paper_id").distinct()
    in_bank = (questions.filter(F.col("paper_id").isNotNull()).select("paper_id", "question_number")
               .join(loading_papers, "paper_id", "left_semi")
               .distinct().withColumn("_in_bank", F.lit(1)))
    per_number = (cands.groupBy("paper_id", "question_number").agg(F.count(F.lit(1)).alias("_n"))
                  .join(in_bank, ["paper_id", "question_number"], "left"))
    flags = (per_number.groupBy("paper_id").agg(
                F.max((F.col("_n") > 1).cast("int")).alias("_dup"),
                F.max(F.coalesce("_in_bank", F.lit(0))).alias("_exists"))
             .join(cands.groupBy("paper_id").agg(F.max((F.size("violations") > 0).cast("int")).alias("_bad")),
                   "paper_id", "inner"))
    reason = (F.when(F.col("_dup") == 1, F.lit("duplicate_number"))
              .when(F.col("_exists") == 1, F.lit("existing_number"))
              .when(F.col("_bad") == 1, F.lit("column_violation")))
    paper_reasons = flags.select("paper_id", reason.alias("reason"))
    rejected = paper_reasons.filter(F.col("reason").isNotNull())
    empty = (chosen.select("paper_id", "path")
             .join(cands.select("paper_id").distinct(), "paper_id", "left_anti")
             .withColumn("reason", F.lit("no_questions")))
    unreadable = docs.filter(~F.col("readable")).select(
        F.lit(None).cast("long").alias("paper_id"), "path", F.lit("unreadable").alias("reason"))
    unregistered = (docs.filter("readable").join(paper_keys(papers), ["academic_year", "code"], "left_anti")
                    .select(F.lit(None).cast("long").alias("paper_id"), "path", F.lit("unregistered").alias("reason")))
    rejects = (rejected.join(chosen.select("paper_id", "path"), "paper_id", "inner")
               .select("paper_id", "path", "reason")
               .unionByName(empty.select("paper_id", "path", "reason"))
               .unionByName(unreadable)
               .unionByName(unregistered))

    return cands.join(rejected.select("paper_id"), "paper_id", "left_anti"), rejects


def load_questions(files: DataFrame, papers: DataFrame, questions: DataFrame,
                   fmt: ExamFormat = DEFAULT_FORMAT) -> QuestionLoad:
    """Append whole valid papers' questions to the bank (see ``screen_questions``).

    New ids continue from the largest id in (paper_id, question_number) order.
    """
    return append_questions(*screen_questions(files, papers, questions, fmt), questions, fmt)


def append_questions(accepted: DataFrame, rejects: DataFrame, questions: DataFrame,
                     fmt: ExamFormat = DEFAULT_FORMAT) -> QuestionLoad:
    """The bank with accepted candidate rows numbered and appended."""
    numbered = integrity.assign_dense_ids(
        accepted.select("paper_id", "question_number", "question_content", "options",
                        "image_urls", "correct_answer"),
        ["paper_id", "question_number"], integrity.max_id(questions))
    added = unsolved_rows(numbered, fmt)
    return QuestionLoad(questions=questions.select(*QUESTION_COLUMNS).unionByName(added),
                        added=added, rejects=rejects)


def unsolved_rows(numbered: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Extracted questions with an ``id`` as rows of the question table that wait for the solver."""
    return numbered.select(
        "id", "paper_id", "question_number", "question_content",
        options_to_json(F.col("options")).alias("options"),
        "correct_answer",
        F.lit(None).cast("string").alias("ai_answer"),
        F.lit(None).cast("string").alias("prompt"),
        F.lit(None).cast("string").alias("answer_explanation"),
        F.lit(None).cast("string").alias("difficulty_level"),
        F.lit(fmt.algebra).alias("category"),
        names_to_json(F.col("image_urls")).alias("image_urls"),
    )


def question_column_violations(files: DataFrame, papers: DataFrame,
                               fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Candidate rows of every registered document that break a column rule."""
    docs = registered_documents(markdown_documents(files), papers)
    return (candidate_questions(docs, tree_keys(files), fmt).filter(F.size("violations") > 0)
            .select("path", "block_index", "question_number", "violations"))


def load_summary(files: DataFrame, papers: DataFrame, added: DataFrame,
                 fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Per Markdown document: readability, paper, block count, load status and rows added.

    ``added`` holds the question rows a load appends (``QuestionLoad.added``, or
    the accepted rows of ``screen_questions``; only their paper_id is used).
    A registered first document with questions that added no row was rejected,
    since an accepted paper adds every one of its blocks.
    """
    docs = markdown_documents(files)
    blocks = F.size(F.filter(split_blocks(F.col("text"), fmt), lambda piece: is_block(piece, fmt)))
    counted = docs.select("path", "readable", "academic_year", "code", F.when(F.col("readable"), blocks).alias("_blocks"))
    with_paper = counted.join(paper_keys(papers), ["academic_year", "code"], "left")
    first = (with_paper.filter(F.col("readable") & F.col("paper_id").isNotNull())
             .groupBy("paper_id").agg(F.min("path").alias("_first")))
    loaded = added.groupBy("paper_id").agg(F.count(F.lit(1)).cast("int").alias("_loaded"))
    df = with_paper.join(first, "paper_id", "left").join(loaded, "paper_id", "left")
    n_questions = F.coalesce("_blocks", F.lit(0)).cast("int")
    n_loaded = F.coalesce("_loaded", F.lit(0))
    status = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(F.col("paper_id").isNull(), F.lit("unregistered"))
              .when(F.col("path") != F.col("_first"), F.lit("duplicate_file"))
              .when(n_questions == 0, F.lit("no_questions"))
              .when(n_loaded == 0, F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    return df.select(
        "path", "readable", "academic_year", "code", "paper_id", n_questions.alias("n_questions"),
        status.alias("status"),
        F.when(status == "loaded", n_loaded).otherwise(F.lit(0)).cast("int").alias("n_loaded"))
