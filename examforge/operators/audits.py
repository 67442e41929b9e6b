"""Audits of the document tree against the bank: what would load where, and what is missing.

Every audit is a join or aggregation keyed by paths or natural keys; none
gathers a document's or a paper's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, ExamFormat
from examforge.functions.text import file_name, header_code, header_year, parent_folder, path_segment
from examforge.operators import extract
from examforge.operators.loading import paper_keys, registered_documents
from examforge.sources.documents import markdown_documents

REMOTE_PATTERN = r"^https?://"


def unregistered_documents(files: DataFrame, papers: DataFrame) -> DataFrame:
    """Markdown documents whose path names no registered (academic_year, code)."""
    docs = markdown_documents(files).select("path", "academic_year", "code")
    return docs.join(paper_keys(papers), ["academic_year", "code"], "left_anti")


def header_path_mismatch(files: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Documents whose header names another year or code than their folders."""
    docs = markdown_documents(files).filter("readable")
    df = docs.select("path", F.col("academic_year").alias("path_year"), F.col("code").alias("path_code"),
                     header_year(F.col("text"), fmt).alias("header_year"), header_code(F.col("text"), fmt).alias("header_code"))
    differs = ~F.col("header_year").eqNullSafe(F.col("path_year")) | ~F.col("header_code").eqNullSafe(F.col("path_code"))
    return df.filter(differs).select("path", "path_year", "path_code", "header_year", "header_code")


def duplicate_paper_keys(files: DataFrame, papers: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Documents whose header key is already registered (ignoring case and accents) or repeated in the batch."""
    headers = (extract.paper_headers(markdown_documents(files).filter("readable"), fmt)
               .filter(F.col("code") != fmt.unknown_code))
    in_batch = headers.groupBy("code", "academic_year").agg(F.count(F.lit(1)).alias("n_in_batch"))
    existing = papers.filter(F.col("academic_year").isNotNull()).select(
        F.col("id").alias("existing_id"),
        F.collate("code", "UNICODE_CI_AI").alias("_code"),
        F.collate("academic_year", "UNICODE_CI_AI").alias("_year"))
    keyed = headers.join(in_batch, ["code", "academic_year"]).withColumns({
        "_code": F.collate("code", "UNICODE_CI_AI"), "_year": F.collate("academic_year", "UNICODE_CI_AI")})
    matched = keyed.join(existing, ["_code", "_year"], "left")
    return (matched.filter(F.col("existing_id").isNotNull() | (F.col("n_in_batch") > 1))
            .select("path", "code", "academic_year", "existing_id", "n_in_batch"))


def duplicate_question_keys(files: DataFrame, papers: DataFrame, questions: DataFrame,
                            fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Extracted (path, question_number) repeated in its document or already in the bank."""
    docs = registered_documents(markdown_documents(files), papers)
    blocks = extract.question_blocks(docs, fmt, keep=("paper_id",))
    per_number = blocks.groupBy("path", "question_number", "paper_id").agg(
        F.count(F.lit(1)).alias("n_in_document"))
    bank = (questions.filter(F.col("paper_id").isNotNull())
            .select("paper_id", "question_number").distinct().withColumn("in_bank", F.lit(True)))
    out = per_number.join(bank, ["paper_id", "question_number"], "left").withColumn(
        "in_bank", F.coalesce("in_bank", F.lit(False)))
    return (out.filter((F.col("n_in_document") > 1) | F.col("in_bank"))
            .select("path", "question_number", "paper_id", "n_in_document", "in_bank"))


def _file_paths(files: DataFrame) -> DataFrame:
    return files.select(F.col("path").alias("_file"))


def image_references(files: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Every figure reference of every question block, remote or not, and whether its file exists."""
    blocks = extract.question_blocks(markdown_documents(files).filter("readable"), fmt)
    refs = blocks.select("path", "block_index", "question_number",
                         F.posexplode("image_urls").alias("pos", "name"))
    refs = refs.withColumn("remote", F.col("name").rlike(REMOTE_PATTERN)).withColumn(
        "_target", F.concat_ws("/", parent_folder(F.col("path")), F.col("name")))
    joined = refs.join(_file_paths(files), F.col("_target") == F.col("_file"), "left")
    return joined.select(
        "path", "block_index", F.col("pos").cast("int").alias("pos"), "question_number", "name", "remote",
        (~F.col("remote") & F.col("_file").isNotNull()).alias("file_exists"))


def figure_inventory(files: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Per document: references, distinct names, names with files, remote names, unreferenced figures."""
    docs = markdown_documents(files).filter("readable")
    blocks = extract.question_blocks(docs, fmt)
    refs = blocks.select("path", F.explode("image_urls").alias("name"))
    counts = refs.groupBy("path").agg(F.count(F.lit(1)).alias("n_refs"))
    names = refs.distinct().withColumn("_folder", parent_folder(F.col("path")))
    names = names.join(_file_paths(files), F.concat_ws("/", "_folder", "name") == F.col("_file"), "left")
    per_name = names.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count("_file").alias("n_found"),
        F.count_if(F.col("name").rlike(REMOTE_PATTERN)).alias("n_remote"))
    figures = (files.filter(F.col("path").endswith(".png"))
               .select(parent_folder(F.col("path")).alias("_folder"), file_name(F.col("path")).alias("name")))
    doc_folders = docs.select("path", parent_folder(F.col("path")).alias("_folder"))
    unreferenced = (doc_folders.join(figures, "_folder")
                    .join(names.select("path", "name"), ["path", "name"], "left_anti")
                    .groupBy("path").agg(F.count(F.lit(1)).alias("n_unreferenced")))
    out = docs.select("path").join(counts, "path", "left").join(per_name, "path", "left").join(unreferenced, "path", "left")
    return out.select("path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ["n_refs", "n_distinct", "n_found", "n_remote", "n_unreferenced"]])


def duplicate_documents(files: DataFrame) -> DataFrame:
    """Files byte-identical to another file in a group that holds a Markdown document.

    Content is compared through (length, SHA-256). Only files whose length equals
    a non-empty Markdown document's are hashed, so most figures are skipped, and
    the shuffle carries digests, never file contents.
    """
    non_empty = files.filter(F.col("length") > 0)
    md_lengths = non_empty.filter(F.col("path").endswith(".md")).select("length").distinct()
    hashed = (non_empty.join(md_lengths, "length", "left_semi")
              .select("path", "length", F.sha2("content", 256).alias("digest")))
    groups = hashed.groupBy("length", "digest").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.when(F.col("path").endswith(".md"), F.col("path"))).alias("original"))
    groups = groups.filter((F.col("n_copies") >= 2) & F.col("original").isNotNull())
    return hashed.join(groups, ["length", "digest"]).select("path", "original", "n_copies")


def answer_key_coverage(keys: DataFrame, papers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per paper: keyed entries against questions in the bank and solved questions without a key."""
    key_counts = (keys.filter(F.col("correct_answer").isNotNull())
                  .groupBy("academic_year", "code").agg(F.count(F.lit(1)).alias("n_keys")))
    q = (questions.filter(F.col("paper_id").isNotNull()).groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count("correct_answer").alias("n_with_key"),
        F.count_if(F.col("ai_answer").isNotNull() & F.col("correct_answer").isNull()).alias("n_solved_without_key")))
    out = paper_keys(papers).join(key_counts, ["academic_year", "code"], "left").join(q, "paper_id", "left")
    return out.select("paper_id", "academic_year", "code",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["n_keys", "n_questions", "n_with_key", "n_solved_without_key"]])


def missing_paper_files(files: DataFrame, papers: DataFrame) -> DataFrame:
    """Registered papers (non-NULL year) whose ``<year>/<code>/<code>.md`` file is gone."""
    present = (files.filter(F.col("path").endswith(".md"))
               .select(path_segment(F.col("path"), 3).alias("academic_year"),
                       path_segment(F.col("path"), 2).alias("code"),
                       path_segment(F.col("path"), 1).alias("_name"))
               .filter(F.col("_name") == F.concat(F.col("code"), F.lit(".md")))
               .select("academic_year", "code").distinct())
    return (papers.filter(F.col("academic_year").isNotNull())
            .join(present, ["academic_year", "code"], "left_anti")
            .select(F.col("id").alias("paper_id"), "academic_year", "code"))


def best_fitting_keys(keys: DataFrame, papers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per paper with solved questions: how many answers its own keys match, and which keys of its year match most.

    Keys filed under the wrong code show as papers that another code fits better. On a tie the paper's own code wins, then the
    smallest. ``keys`` has one answer per (academic_year, code, question_number).
    """
    names = papers.select(F.col("id").alias("paper_id"), "academic_year", "code")
    solved = questions.where("ai_answer is not null").select("paper_id", "question_number", "ai_answer").join(names, "paper_id")
    totals = solved.groupBy("paper_id").agg(F.count("*").alias("n_solved"))
    given = keys.select("academic_year", "question_number", F.col("correct_answer").alias("ai_answer"), F.col("code").alias("key_code"))
    hits = (solved.join(given, ["academic_year", "question_number", "ai_answer"])
            .groupBy("paper_id", "code", "key_code").agg(F.count("*").alias("n")))
    other = F.col("key_code") != F.col("code")
    best = hits.groupBy("paper_id").agg(
        F.min(F.struct((-F.col("n")).alias("n"), other.alias("other"), "key_code")).alias("best"), F.sum(F.when(~other, F.col("n"))).alias("n_own"))
    return names.join(totals, "paper_id").join(best, "paper_id", "left").select(
        "paper_id", "academic_year", "code", "n_solved", F.coalesce("n_own", F.lit(0)).alias("n_own"),
        F.col("best.key_code").alias("best_code"), F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_best"))
