"""Solver jobs: the reply log parsed, routed and applied, figures for pending questions,
and the call statistics used to tune pacing and retries."""

from __future__ import annotations

import time
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.functions.prompt import build_prompt
from examforge.functions.retry import is_retryable
from examforge.operators import assets, replies, solve, trends
from examforge.operators import bank as bank_ops
from examforge.session import new_output_folder
from examforge.sources.sinks import committed_or_build, committed_table, materialize
from examforge.sources.tables import read_table


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.distinct_replies(read_table(spark, root, "solver_replies"))


def _parsed(spark: SparkSession, root: str, explanations: bool = True) -> DataFrame:
    return replies.parsed_log(_replies(spark, root), explanations=explanations)


def _parsed_with_copies(spark: SparkSession, root: str, explanations: bool = True) -> DataFrame:
    # Identical copies of a reply cannot change "the latest usable reply", so jobs
    # that only use it skip the de-duplication shuffle of the whole log.
    return replies.parsed_log(read_table(spark, root, "solver_replies"), explanations=explanations)


def parse_solver_replies(spark: SparkSession, root: str) -> DataFrame:
    """Each stored reply parsed into answer, explanation, difficulty and category."""
    return replies.parse_replies(_replies(spark, root)).select(
        "reply_id", "question_id", "model_id", "outcome", "correct_answer", "answer_explanation",
        "difficulty_level", "category", "has_category", "has_error_key", "flagged")


def locate_reply_json(spark: SparkSession, root: str) -> DataFrame:
    """The rule that found each reply's JSON candidate, and the candidate text."""
    return replies.locate_reply_json(_replies(spark, root))


def route_solver_results(spark: SparkSession, root: str) -> DataFrame:
    """Attempts split into usable results and failures with a reason."""
    return replies.route_solver_results(_replies(spark, root))


def project_answer_updates(spark: SparkSession, root: str) -> DataFrame:
    """The bank update each usable reply implies, with the column rules it breaks."""
    return replies.project_answer_updates(_parsed(spark, root))


def classify_solver_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed calls classified retryable or fatal, with the wait before the next attempt."""
    return replies.classify_solver_errors(_replies(spark, root))


def solver_retry_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, errors, usable replies and seconds waited per question and model."""
    return replies.solver_retry_accounting(_parsed(spark, root, explanations=False))


def latest_reply_per_question(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered attempt per question and model."""
    return replies.latest_reply_per_question(_replies(spark, root))


def reply_parse_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How replies were parsed, per model."""
    return replies.reply_parse_outcomes(_replies(spark, root))


def solver_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile and maximum call latency per model."""
    return replies.solver_latency_quantiles(_replies(spark, root))


def accuracy_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Models compared by how often their latest usable answer matches the key."""
    log = _parsed_with_copies(spark, root, explanations=False)
    return replies.accuracy_by_model(log, read_table(spark, root, "questions"))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether two models' latest usable answers to a question agree."""
    log = _parsed_with_copies(spark, root, explanations=False)
    return replies.model_agreement(log, read_table(spark, root, "questions"))


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels against the latest usable reply's labels."""
    return replies.label_drift(_parsed_with_copies(spark, root, explanations=False), read_table(spark, root, "questions"))


def solver_dead_letters(spark: SparkSession, root: str, out: str | None = None,
                        max_attempts: int = 3) -> DataFrame:
    """Questions the solver keeps failing on, committed apart from the bank as ``<out>/dead_letters``."""
    out = out or new_output_folder(spark, "solver_dead_letters")
    return committed_or_build(spark, out, "dead_letters", lambda: replies.solver_dead_letters(
        _parsed(spark, root, explanations=False), read_table(spark, root, "questions"), max_attempts))


def apply_solver_replies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the latest usable reply of each question into a new question table.

    Parses the stored raw replies (no model is called). Commits
    ``<out>/unusable_replies`` (replies not applied, with the reason) and
    ``<out>/questions`` (the full new table); returns the new table. Rerunning
    with the same ``out`` reuses what a previous run committed.
    """
    out = out or new_output_folder(spark, "apply_solver_replies")
    questions = read_table(spark, root, "questions")

    parsed_once: dict[str, DataFrame] = {}

    def parsed() -> DataFrame:
        # Parsed (and written) at most once, and only if an output still has to be built.
        if "log" not in parsed_once:
            parsed_once["log"] = _parsed_with_copies(spark, root)
        return parsed_once["log"]

    def new_table() -> DataFrame:
        latest = replies.latest_usable_per(parsed(), ["question_id"])
        prompt = build_prompt(F.col("question_content"), F.col("options"), F.col("image_urls").isNotNull())
        return replies.apply_updates(questions, latest, prompt)

    committed_or_build(spark, out, "unusable_replies",
                       lambda: replies.unusable_replies(parsed()).dropDuplicates(["reply_id"]))
    return committed_or_build(spark, out, "questions", new_table)


def answer_provenance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The call behind each applied answer, with the prompt sent with it.

    Commits ``<out>/provenance`` and ``<out>/questions``, the question table with the answers applied and these prompts in its
    prompt column; returns one row per answered question.
    """
    out = out or new_output_folder(spark, "answer_provenance")
    questions = read_table(spark, root, "questions")
    traced = committed_or_build(spark, out, "provenance", lambda: replies.answer_provenance(
        replies.latest_usable_per(_parsed_with_copies(spark, root), ["question_id"]),
        read_table(spark, root, "solver_prompts"), questions))
    committed_or_build(spark, out, "questions", lambda: replies.apply_updates(questions, traced))
    return traced.select(F.col("question_id").alias("id"), "reply_id", "model_id", "requested_at",
                         F.col("correct_answer").alias("ai_answer"), F.col("prompt_sent").alias("prompt"))


def pending_figure_inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "questions"), read_table(spark, root, "exam_papers"),
            read_table(spark, root, "exam_files"))


def attach_images(spark: SparkSession, root: str) -> DataFrame:
    """Each pending question with its figure files' bytes in reference order."""
    return assets.attach_images(*pending_figure_inputs(spark, root))


def missing_images(spark: SparkSession, root: str) -> DataFrame:
    """Figure references of pending questions that have no file."""
    return assets.missing_images(*pending_figure_inputs(spark, root))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The model prompt of each pending question."""
    return assets.build_prompts(*pending_figure_inputs(spark, root))


def resolve_asset_paths(spark: SparkSession, root: str, data_root: str = "/data/processed") -> DataFrame:
    """Normalised figure paths under ``data_root`` and whether each stays inside it."""
    return assets.resolve_asset_paths(read_table(spark, root, "questions"),
                                      read_table(spark, root, "exam_papers"), data_root)


def solve_pending_questions(spark: SparkSession, root: str, make_client, settings, out: str | None = None,
                            sleep=None) -> DataFrame:
    """Send each pending question with its figures to the model; log the raw reply or error per attempt.

    ``make_client`` builds a client (prompt, figure bytes) -> reply text once per
    task. The raw log is committed once as ``<out>/replies`` and returned as
    written; everything downstream parses that log. Rerunning with the same
    ``out`` returns the committed log without calling the model.
    """
    out = out or new_output_folder(spark, "solve_pending_questions")
    return committed_or_build(
        spark, out, "replies",
        lambda: solve.solve_questions(assets.solver_inputs(*pending_figure_inputs(spark, root)),
                                      make_client, settings, sleep or time.sleep))


def drain_backlog(spark: SparkSession, root: str, make_client, settings, out: str | None = None,
                  max_rounds: int = 3, max_attempts: int = 3, sleep=None) -> DataFrame:
    """Fetch, solve and apply in rounds until nothing is pending or ``max_rounds`` is reached.

    Each round solves every pending question (the whole queue, not a fixed-size
    batch), commits its raw attempts as ``<out>/round-<n>/replies`` and the bank
    with the latest usable replies applied as ``<out>/round-<n>/questions``.
    A question whose last error is fatal leaves the queue at once; one that failed
    for an outage stays until the last round. Those without a usable reply in the
    end, after a fatal error or ``max_attempts`` replies, are committed as
    ``<out>/dead_letters``.
    Rerunning with the same ``out`` after a stop reuses every committed round,
    so the model is never asked again for a finished round. Returns the final
    question table.
    """
    out = out or new_output_folder(spark, "drain_backlog")
    start, papers, files = pending_figure_inputs(spark, root)
    index = None
    bank = start
    dead = None
    logs = []
    for n in range(max_rounds):
        pending_bank = bank if dead is None else bank.join(
            dead.select(F.col("question_id").alias("id")), "id", "left_anti")
        if committed_table(spark, out, f"round-{n}/replies") is None:
            if bank_ops.pending_questions(pending_bank, papers).isEmpty():
                break
            # The figure index depends on the file listing only: built once for all rounds.
            index = index if index is not None else materialize(assets.figure_index(files), "figure-index")
        round_settings = replace(settings, run_tag=f"{settings.run_tag}/{n}")
        logs.append(committed_or_build(
            spark, out, f"round-{n}/replies",
            lambda: solve.solve_questions(assets.solver_inputs(pending_bank, papers, files, index),
                                          make_client, round_settings, sleep or time.sleep)))
        log = replies.parsed_log(reduce(DataFrame.unionByName, logs))
        latest = replies.latest_usable_per(log, ["question_id"])
        sent = log.select("reply_id", F.col("prompt").alias("prompt_sent"))
        bank = committed_or_build(spark, out, f"round-{n}/questions",
                                  lambda: replies.apply_updates(start, latest.join(sent, "reply_id", "left")))
        failed = replies.solver_dead_letters(log, start, 1)
        fatal = F.col("last_error").isNotNull() & ~is_retryable(F.col("last_error"))
        dead = failed.filter(fatal)
    if dead is not None:
        committed_or_build(spark, out, "dead_letters", lambda: failed.filter(fatal | (F.col("n_attempts") >= max_attempts)))
    return bank


def solver_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls, errors, retry waits and questions per model and day, to budget the model quota."""
    return replies.solver_daily_usage(_replies(spark, root))


def answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each question's model answer and labels, with the time it held."""
    return trends.answer_versions(_parsed(spark, root, explanations=False), read_table(spark, root, "questions"))


def accuracy_over_time(spark: SparkSession, root: str) -> DataFrame:
    """The model's accuracy at the end of each day, as answers arrived and replaced earlier ones."""
    return trends.accuracy_over_time(_parsed_with_copies(spark, root, explanations=False), read_table(spark, root, "questions"))


def quota_errors_by_load(spark: SparkSession, root: str) -> DataFrame:
    """How often calls met the quota at each number of calls a minute, to choose the solver's pace."""
    return trends.quota_errors_by_load(_replies(spark, root))
