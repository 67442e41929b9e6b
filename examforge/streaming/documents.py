"""Incremental loading: register papers and load questions as files arrive in the tree, in any order.

Documents and key files are kept as they arrive, so a document waits for its paper, and a question for its answer key, until
they come. Each micro-batch finds the papers that it touches: those of its documents, those that its key files answer,
and those that its headers register. Only these are loaded again, from all of their files so far, and their new version
replaces the one before. So the bank is always that of one load of all files up to now, whatever their order; only the
numbers of ids follow it.

Everything is appended under ``out`` with the number of its batch. A batch that is replayed after a stop reads only what
earlier batches wrote, and so writes the same rows again, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.functions.text import path_segment
from examforge.operators import answer_keys, integrity, loading
from examforge.schemas import EXAM_FILES, EXAM_PAPERS, PAPER_COLUMNS, QUESTION_COLUMNS, QUESTIONS
from examforge.sources.documents import answer_key_files, markdown_documents
from examforge.sources.sinks import materialize
from examforge.sources.tables import read_appended
from examforge.streaming.sources import stream_table

FILE_COLUMNS = [field.name for field in EXAM_FILES.fields]


class Arrivals:
    """The tables that the batches have appended under a folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def append(self, df: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self.out}/{name}")

    def read(self, name: str, columns: str, before: int | None) -> DataFrame:
        """What batches before ``before`` appended (all, if None)."""
        rows = read_appended(self.spark, f"{self.out}/{name}", f"{columns}, batch_id long")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def papers(self, start: DataFrame, before: int | None = None) -> DataFrame:
        added = self.read("papers_added", _columns(EXAM_PAPERS), before).dropDuplicates(["id"])
        return start.select(*PAPER_COLUMNS).unionByName(added.select(*PAPER_COLUMNS))

    def files(self, upto: int) -> DataFrame:
        """The newest version of each file, with the year that its folders name."""
        files = self.read("files", f"{_columns(EXAM_FILES)}, academic_year string", upto + 1)
        newest = files.groupBy("path").agg(F.max(F.struct("modification_time", "batch_id")).alias("_newest"))
        current = files.withColumn("_newest", F.struct("modification_time", "batch_id"))
        return current.join(newest, ["path", "_newest"], "left_semi").dropDuplicates(["path"]).drop("_newest")

    def versions(self, before: int | None = None) -> DataFrame:
        """The questions of every version of a paper."""
        return self.read("questions_added", _columns(QUESTIONS), before).dropDuplicates(["batch_id", "id"])

    def questions(self, start: DataFrame) -> DataFrame:
        """The start table and the last version of each paper that was loaded since."""
        last = self.read("papers_loaded", "paper_id long", None).groupBy("paper_id").agg(F.max("batch_id").alias("batch_id"))
        added = self.versions().join(last, ["paper_id", "batch_id"], "left_semi")
        return start.select(*QUESTION_COLUMNS).unionByName(added.select(*QUESTION_COLUMNS))


def _columns(schema) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema.fields)


def load_batch(arrived: Arrivals, batch: DataFrame, batch_id: int, papers: DataFrame, questions: DataFrame) -> None:
    """Load what the files of one batch make possible or change; ``papers`` and ``questions`` are the start tables."""
    is_document = F.col("path").endswith(".md")
    relevant = batch.where(is_document | F.col("path").endswith("/result.csv") | F.col("path").endswith("/result.cdv"))
    year = F.when(is_document, path_segment(F.col("path"), 3)).otherwise(path_segment(F.col("path"), 2))
    arrived.append(relevant.select(*FILE_COLUMNS, year.alias("academic_year")), "files", batch_id, "academic_year")
    stored = arrived.read("files", f"{_columns(EXAM_FILES)}, academic_year string", batch_id + 1)
    new = stored.where(F.col("batch_id") == batch_id)

    before = arrived.papers(papers, batch_id)
    added = materialize(loading.register_papers(new.select(*FILE_COLUMNS), before).added, "papers-added")
    arrived.append(added, "papers_added", batch_id)

    # Rows that a key file had in an earlier version count too: the new one may have dropped them.
    keyed = answer_keys.answer_key_rows(answer_key_files(stored.join(new.select("path").distinct(), "path", "left_semi")))
    paper = ["academic_year", "code"]
    touched = (markdown_documents(new).select(*paper).union(keyed.select(*paper)).union(added.select(*paper)).distinct())
    touched = materialize(before.unionByName(added).join(touched, paper, "left_semi"), "papers-touched")
    years = touched.select("academic_year").distinct()
    files = arrived.files(batch_id).join(years, "academic_year", "left_semi")
    docs = markdown_documents(files).join(touched, paper, "left_semi")
    accepted, _ = loading.screen_documents(docs, loading.tree_keys(files), touched, questions)

    # A question keeps its id from version to version.
    number = ["paper_id", "question_number"]
    earlier = arrived.versions(batch_id)
    ids = earlier.select(*number, "id").distinct()
    last_id = max(integrity.max_id(questions), integrity.max_id(earlier))
    accepted = materialize(accepted.join(ids, number, "left"), "questions-accepted")
    fresh = integrity.assign_dense_ids(accepted.where("id is null").drop("id"), number, last_id)
    arrived.append(loading.unsolved_rows(accepted.where("id is not null").unionByName(fresh)), "questions_added", batch_id)
    arrived.append(touched.select(F.col("id").alias("paper_id")), "papers_loaded", batch_id)


def run_ingest(spark: SparkSession, root: str, papers: DataFrame, questions: DataFrame, out: str,
               max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest every file available now; return the (papers, questions) tables afterwards."""
    arrived = Arrivals(spark, out)
    query = (stream_table(spark, root, "exam_files", max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: load_batch(arrived, batch, batch_id, papers, questions))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return arrived.papers(papers), arrived.questions(questions)
