"""Streaming jobs over the reply log: hourly call and error counts, and applying replies.

Both de-duplicate by ``reply_id`` in the stream's state, so a copy delivered
later, even days later, is never counted or applied twice, and no row is
dropped for being late (there is no watermark: every reply counts). Progress
and state live in the checkpoint folder; rerunning with the same folder
resumes where the last run stopped. The state store provider is the
session's; on a cluster RocksDB keeps the id set out of the JVM heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.functions.retry import is_retryable
from examforge.operators import replies as ops
from examforge.schemas import QUESTION_COLUMNS
from examforge.sources.sinks import commit_table
from examforge.streaming.sources import stream_table


def unique_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id across the whole stream: every id stays in state, however late a copy comes."""
    return replies.dropDuplicates(["reply_id"])


def hourly_error_counts(replies: DataFrame) -> DataFrame:
    """Calls, errors and retryable errors per model and UTC hour of request (a streaming aggregate)."""
    unique = unique_replies(replies)
    return (unique.groupBy("model_id", F.window("requested_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count("error").alias("n_errors"),
                 F.count_if(F.col("error").isNotNull() & is_retryable(F.col("error"))).alias("n_retryable"))
            .select("model_id", F.col("w.start").alias("window_start"), "n_calls", "n_errors", "n_retryable"))


def run_error_rates(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly counts over every reply available now; return the latest complete result.

    Each micro-batch appends the complete table tagged with its batch id to
    ``<out>/counts``; a replayed batch appends identical rows, so the result is
    the distinct rows of the greatest batch id.
    """
    counts = hourly_error_counts(stream_table(spark, root, "solver_replies", max_files_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/counts")

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_counts(spark, out)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    written = spark.read.parquet(f"{out}/counts")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.filter(F.col("batch_id") == last).drop("batch_id").distinct()


UPDATE_COLUMNS = ["question_id", "received_at", "reply_id", "correct_answer", "answer_explanation",
                  "difficulty_level", "stored_category"]


def run_apply_replies(spark: SparkSession, root: str, questions: DataFrame, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply replies to the bank as they arrive; return the question table after the stream.

    Each micro-batch keeps, per question, its newest usable reply
    and appends it to the change log ``<out>/changes``. The table is the start
    bank overlaid with the newest change per question, so applying a reply
    again (a replay after a restart) changes nothing.
    """
    stream = unique_replies(stream_table(spark, root, "solver_replies", max_files_per_trigger))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        latest = ops.latest_usable_per(ops.parsed_log(batch), ["question_id"])
        (latest.select(*UPDATE_COLUMNS).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(f"{out}/changes"))

    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return bank_after_changes(spark, questions, out)


def bank_after_changes(spark: SparkSession, questions: DataFrame, out: str) -> DataFrame:
    """The start bank with the newest change per question applied, committed under ``<out>``."""
    try:
        changes = spark.read.parquet(f"{out}/changes")
    except AnalysisException:
        return questions.select(*QUESTION_COLUMNS)
    newest = changes.groupBy("question_id").agg(
        F.max_by(F.struct(*UPDATE_COLUMNS[1:]), F.struct("received_at", "reply_id")).alias("_c"))
    latest = newest.select("question_id", *[F.col("_c")[c].alias(c) for c in UPDATE_COLUMNS[1:]])
    return commit_table(ops.apply_updates(questions.select(*QUESTION_COLUMNS), latest), out, "questions")
