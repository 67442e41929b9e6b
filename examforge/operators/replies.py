"""The reply log: parse, route and apply model replies, and analyse the solver's calls.

The log is delivered at least once. Jobs that count or list replies first keep
one row per ``reply_id`` (a shuffle on the id; copies are identical, any one
will do); jobs that only take the latest usable reply skip that shuffle, since
identical copies cannot change it. "Latest" always means the greatest (received_at, reply_id), computed with
``max_by`` so partial aggregation combines rows map-side, which keeps a
question that fills a large share of the log from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, DEFAULT_REPLY_FORMAT, DEFAULT_RETRY_POLICY, ExamFormat
from examforge.functions import replies as r
from examforge.functions.retry import is_retryable, retry_wait
from examforge.operators.integrity import rule_names
from examforge.sources.sinks import materialize


def distinct_replies(log: DataFrame) -> DataFrame:
    """One row per reply_id (at-least-once copies are identical)."""
    return log.dropDuplicates(["reply_id"])


def locate_reply_json(replies: DataFrame) -> DataFrame:
    """Which rule found the JSON candidate in each non-NULL reply, and the candidate."""
    df = replies.filter(F.col("reply").isNotNull()).withColumn("method", r.locate_method(F.col("reply")))
    return df.select("reply_id", "method", r.locate_candidate(F.col("reply"), F.col("method")).alias("candidate"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each non-NULL reply: outcome, the four fields, key flags and control-character flag.

    Keeps every input column and adds outcome, correct_answer,
    answer_explanation, difficulty_level, category, has_category,
    has_error_key and flagged.
    """
    return parse_all(replies).filter(F.col("reply").isNotNull())


def parse_all(replies: DataFrame) -> DataFrame:
    """``parse_replies`` for every row; a NULL reply gets outcome 'error'."""
    fields = DEFAULT_REPLY_FORMAT.fields
    df = replies.withColumn("_method", r.locate_method(F.col("reply")))
    df = df.withColumn("_cand", r.locate_candidate(F.col("reply"), F.col("_method")))
    df = df.withColumn("_p1", r.parse_object(F.col("_cand")))
    df = df.withColumn("_bs", F.when(~r.parsed_ok(F.col("_p1")), r.repair_backslashes(F.col("_cand"))))
    df = df.withColumn("_p2", F.when(~r.parsed_ok(F.col("_p1")), r.parse_object(F.col("_bs"))))
    df = df.withColumn("_qt", F.when(~r.parsed_ok(F.col("_p1")) & ~r.parsed_ok(F.col("_p2")),
                                     r.repair_quotes(F.col("_bs"))))
    df = df.withColumn("_p3", F.when(F.col("_qt").isNotNull(), r.parse_object(F.col("_qt"))))
    outcome = (F.when(F.col("_cand").isNull(), F.lit("error"))
               .when(r.parsed_ok(F.col("_p1")), F.lit("strict"))
               .when(r.parsed_ok(F.col("_p2")), F.lit("backslashes"))
               .when(r.parsed_ok(F.col("_p3")), F.lit("quotes"))
               .otherwise(F.lit("error")))
    df = df.withColumn("outcome", outcome)
    chosen = (F.when(F.col("outcome") == "strict", F.col("_p1"))
              .when(F.col("outcome") == "backslashes", F.col("_p2"))
              .when(F.col("outcome") == "quotes", F.col("_p3")))
    df = df.withColumn("_obj", chosen)
    df = df.withColumns({f: r.last_value(F.col("_obj"), f) for f in fields})
    flagged = F.lit(False)
    for f in fields:
        flagged = flagged | r.has_control_char(F.col(f))
    df = df.withColumns({
        "has_category": F.coalesce(F.map_contains_key("_obj", "category"), F.lit(False)),
        "has_error_key": F.coalesce(F.map_contains_key("_obj", "error"), F.lit(False)),
        "flagged": flagged,
    })
    return df.drop("_method", "_cand", "_p1", "_bs", "_p2", "_qt", "_p3", "_obj")


def update_category(fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Category an update stores: the parsed one if the key is present, else the default."""
    return F.when(F.col("has_category"), F.col("category")).otherwise(F.lit(fmt.algebra))


def canonical_category(category: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """The stored spelling of a category matched ignoring case; NULL when unknown."""
    low = F.lower(category)
    return (F.when(low == F.lower(F.lit(fmt.algebra)), F.lit(fmt.algebra))
            .when(low == F.lower(F.lit(fmt.geometry)), F.lit(fmt.geometry)))


def update_violations(fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Column rules an update breaks, ascending (on a parsed frame with ``new_category``)."""
    cat = F.col("new_category")
    return rule_names({
        "ai_answer_length": F.coalesce(F.length("correct_answer") > 1, F.lit(False)),
        "category_null": cat.isNull(),
        "category_value": cat.isNotNull() & canonical_category(cat, fmt).isNull(),
        "difficulty_length": F.coalesce(F.length("difficulty_level") > 50, F.lit(False)),
        "explanation_bytes": F.coalesce(F.octet_length("answer_explanation") > 65535, F.lit(False)),
    })


def with_usability(parsed: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """Add new_category, violations and usable (parses, no error key, no rule broken)."""
    df = parsed.withColumn("new_category", update_category(fmt))
    df = df.withColumn("violations", update_violations(fmt))
    usable = (F.col("outcome") != "error") & ~F.col("has_error_key") & (F.size("violations") == 0)
    return df.withColumn("usable", usable)


def _route_reason() -> Column:
    return (F.when(F.col("error").isNotNull(), F.lit("call_error"))
            .when(~F.col("has_reply") | (F.col("outcome") == "error"), F.lit("parse_error"))
            .when(F.col("has_error_key"), F.lit("error_key")))


def parsed_log(replies: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT, explanations: bool = True) -> DataFrame:
    """The reply log with every parse, routing and usability column, materialised once.

    Filters on derived columns (usable, route, reason) would otherwise be pushed
    below the parse and inline its regular expressions and JSON parses many
    times over; writing the parse once as a table (in the session's shared
    folder) fixes it and cuts the lineage. The raw reply text is not kept, nor,
    without ``explanations``, the answers' explanations, which are most of the rest.
    """
    df = with_usability(parse_all(replies).withColumn("has_reply", F.col("reply").isNotNull()), fmt)
    df = df.withColumns({
        "stored_category": canonical_category(F.col("new_category"), fmt),
        "reason": _route_reason(),
    }).withColumn("route", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed")))
    return materialize(df.drop("reply", *([] if explanations else ["answer_explanation"])), "parsed-replies")


def route_solver_results(replies: DataFrame) -> DataFrame:
    """Each attempt routed ok or failed with the first reason that applies."""
    return parse_all(replies).withColumn("has_reply", F.col("reply").isNotNull()).select(
        "reply_id", "question_id",
        F.when(_route_reason().isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("route"),
        _route_reason().alias("reason"))


def project_answer_updates(log: DataFrame) -> DataFrame:
    """The bank update each ok-routed reply implies, with the column rules it breaks (on ``parsed_log``)."""
    return log.filter(F.col("route") == "ok").select(
        "reply_id", "question_id", F.col("correct_answer").alias("ai_answer"),
        "answer_explanation", "difficulty_level", F.col("new_category").alias("category"), "violations")


def unusable_replies(log: DataFrame) -> DataFrame:
    """Replies that are not applied, with the reason (on ``parsed_log``)."""
    reason = (F.when(F.col("outcome") == "error",
                     F.when(F.col("error").isNotNull(), F.lit("call_error")).otherwise(F.lit("parse_error")))
              .when(F.col("has_error_key"), F.lit("error_key"))
              .when(F.size("violations") > 0, F.concat(F.lit("rule:"), F.array_join("violations", ","))))
    return log.filter(~F.col("usable")).select("reply_id", "question_id", "model_id", reason.alias("reason"))


def _latest(cols: list[str]) -> Column:
    return F.max_by(F.struct(*cols), F.struct("received_at", "reply_id"))


def latest_usable_per(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the usable reply with the greatest (received_at, reply_id) and its fields (on ``parsed_log``)."""
    cols = ["reply_id", "received_at", "requested_at", "model_id", "correct_answer", "answer_explanation",
            "difficulty_level", "stored_category"]
    cols = [c for c in cols if c in log.columns]
    latest = log.filter("usable").groupBy(*keys).agg(_latest(cols).alias("_l"))
    return latest.select(*keys, *[F.col("_l")[c].alias(c) for c in cols if c not in keys])


def apply_updates(questions: DataFrame, latest: DataFrame, prompt: Column | None = None) -> DataFrame:
    """Overwrite answer, explanation, difficulty and category of questions with an update.

    ``latest`` is keyed by question_id. Rows without an update, and all other
    columns, are unchanged; no row is added or removed. The prompt of updated
    rows becomes ``latest.prompt_sent`` when present, else ``prompt`` (an
    expression over the question row) when given.
    """
    extra = [F.col("prompt_sent").alias("_prompt")] if "prompt_sent" in latest.columns else []
    upd = latest.select(F.col("question_id").alias("id"), F.lit(True).alias("_hit"),
                        F.col("correct_answer").alias("_ai"), F.col("answer_explanation").alias("_expl"),
                        F.col("difficulty_level").alias("_diff"), F.col("stored_category").alias("_cat"), *extra)
    df = questions.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = {
        "ai_answer": F.when(hit, F.col("_ai")).otherwise(F.col("ai_answer")),
        "answer_explanation": F.when(hit, F.col("_expl")).otherwise(F.col("answer_explanation")),
        "difficulty_level": F.when(hit, F.col("_diff")).otherwise(F.col("difficulty_level")),
        "category": F.when(hit, F.col("_cat")).otherwise(F.col("category")),
    }
    if extra:
        new["prompt"] = F.when(hit, F.col("_prompt")).otherwise(F.col("prompt"))
    elif prompt is not None:
        new["prompt"] = F.when(hit, prompt).otherwise(F.col("prompt"))
    return df.withColumns(new).select(*questions.columns)


def answer_provenance(latest: DataFrame, prompts: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question, the call whose answer the bank stores, and the prompt sent with exactly that call.

    ``latest`` holds one reply per question_id (see ``latest_usable_per``), ``prompts`` one prompt per reply_id. The other
    columns of ``latest`` stay, so that ``apply_updates`` can store the answers with their prompts.
    """
    known = questions.select(F.col("id").alias("question_id"))
    sent = prompts.select("reply_id", F.col("prompt").alias("prompt_sent"))
    return latest.join(known, "question_id", "left_semi").join(sent, "reply_id", "left")


def latest_reply_per_question(replies: DataFrame) -> DataFrame:
    """The latest delivered attempt per (question_id, model_id), all columns unchanged."""
    cols = ["reply_id", "attempt", "requested_at", "received_at", "reply", "error"]
    latest = replies.groupBy("question_id", "model_id").agg(_latest(cols).alias("_l"))
    return latest.select("question_id", "model_id", *[F.col("_l")[c].alias(c) for c in cols])


def classify_solver_errors(replies: DataFrame) -> DataFrame:
    """Each failed call: retryable or fatal, and the wait before the next attempt."""
    failed = replies.filter(F.col("error").isNotNull())
    return failed.select("reply_id", "question_id", "attempt",
                         is_retryable(F.col("error")).alias("retryable"),
                         retry_wait(F.col("error"), F.col("attempt")).alias("wait_s"))


def solver_retry_accounting(log: DataFrame) -> DataFrame:
    """Per (question_id, model_id): attempts, retryable and fatal errors, ok replies, seconds waited."""
    df = log.withColumns({
        "_retry": is_retryable(F.col("error")),
        "_wait": retry_wait(F.col("error"), F.col("attempt")),
    })
    last_attempt = DEFAULT_RETRY_POLICY.max_attempts - 1
    return df.groupBy("question_id", "model_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("error").isNotNull() & F.col("_retry")).alias("n_retryable"),
        F.count_if(F.col("error").isNotNull() & ~F.col("_retry")).alias("n_fatal"),
        F.count_if(F.col("route") == "ok").alias("n_ok"),
        F.coalesce(F.sum(F.when(F.col("_retry") & (F.col("attempt") < last_attempt), F.col("_wait"))),
                   F.lit(0.0)).alias("waited_s"))


def reply_parse_outcomes(replies: DataFrame) -> DataFrame:
    """Per (model_id, outcome): replies and flagged replies."""
    return parse_replies(replies).groupBy("model_id", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("n_flagged"))


def latency_seconds() -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("requested_at")).cast("double") / 1e6


def solver_latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: exact count and maximum, and p50/p95/p99 latency within 1/accuracy in rank."""
    df = replies.withColumn("latency_s", latency_seconds())
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    out = df.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("latency_s").alias("max_s"))
    return out.select("model_id", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                      F.col("_q")[2].alias("p99_s"), "max_s")


def solver_dead_letters(log: DataFrame, questions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Bank questions with at least ``max_attempts`` replies and none usable (on ``parsed_log``)."""
    agg = log.withColumn("_usable", F.col("usable").cast("int")).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count("error").alias("n_errors"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("received_at").alias("last_received_at"),
        F.max_by("error", F.struct("received_at", "reply_id")).alias("last_error"),
        F.max(F.coalesce("_usable", F.lit(0))).alias("_any_usable"))
    return (agg.filter((F.col("n_attempts") >= max_attempts) & (F.col("_any_usable") == 0))
            .drop("_any_usable")
            .join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi"))


def model_answers(log: DataFrame) -> DataFrame:
    """Per (question_id, model_id) the latest usable answer.

    Questions outside the bank go when the answers join it: by then, a question has one row per model.
    """
    return latest_usable_per(log, ["question_id", "model_id"]).select(
        "question_id", "model_id", F.col("correct_answer").alias("answer"))


def accuracy_by_model(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Per model: questions answered by a latest usable reply, how many match the key, accuracy."""
    answers = model_answers(log)
    keys = questions.select(F.col("id").alias("question_id"), "correct_answer")
    df = answers.join(keys, "question_id")
    out = df.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_answered"),
        F.count_if(F.coalesce(F.col("answer") == F.col("correct_answer"), F.lit(False))).alias("n_correct"))
    return out.withColumn("accuracy_pct", F.col("n_correct").cast("double") * 100.0 / F.col("n_answered"))


def model_agreement(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question and pair of models that both answered it: both answers and whether they agree.

    Each side holds one row per (question, model), so a question pairs at most
    its models with each other.
    """
    answers = model_answers(log)
    a = answers.select("question_id", F.col("model_id").alias("model_a"), F.col("answer").alias("answer_a"))
    b = answers.select("question_id", F.col("model_id").alias("model_b"), F.col("answer").alias("answer_b"))
    keys = questions.select(F.col("id").alias("question_id"), "correct_answer")
    pairs = a.join(b, "question_id").filter(F.col("model_a") < F.col("model_b"))
    return pairs.join(keys, "question_id").select(
        "question_id", "model_a", "model_b", "answer_a", "answer_b",
        F.coalesce(F.col("answer_a") == F.col("answer_b"), F.lit(False)).alias("agree"), "correct_answer")


def label_drift(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Answered questions whose stored labels differ from the latest usable reply's (on ``parsed_log``)."""
    latest = latest_usable_per(log, ["question_id"])
    solved = questions.filter(F.col("ai_answer").isNotNull()).select(
        "id", F.col("difficulty_level").alias("old_difficulty"), F.col("category").alias("old_category"))
    df = solved.join(latest.select(F.col("question_id").alias("id"),
                                   F.col("difficulty_level").alias("new_difficulty"),
                                   F.col("stored_category").alias("new_category")), "id")
    drift = (~F.col("old_difficulty").eqNullSafe(F.col("new_difficulty"))
             | ~F.col("old_category").eqNullSafe(F.col("new_category")))
    return df.filter(drift).select("id", "old_difficulty", "new_difficulty", "old_category", "new_category")


def solver_daily_usage(replies: DataFrame) -> DataFrame:
    """Per model and UTC day of request: calls, errors, retryable errors, seconds waited and questions."""
    last_attempt = DEFAULT_RETRY_POLICY.max_attempts - 1
    df = replies.withColumns({
        "day": F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86_400).cast("int")),
        "_retry": F.col("error").isNotNull() & is_retryable(F.col("error")),
        "_wait": retry_wait(F.col("error"), F.col("attempt")),
    })
    return df.groupBy("model_id", "day").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("error").alias("n_errors"),
        F.count_if("_retry").alias("n_retryable"),
        F.coalesce(F.sum(F.when(F.col("_retry") & (F.col("attempt") < last_attempt), F.col("_wait"))),
                   F.lit(0.0)).alias("waited_s"),
        F.countDistinct("question_id").alias("n_questions"))
