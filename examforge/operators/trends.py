"""How stored answers, accuracy and quota errors develop over time, from the reply log.

No question, model or day meets all of its rows in one task: rows are combined per day or per ten minutes first, and only
what is left of them is ordered over longer times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_RETRY_POLICY, RetryPolicy
from examforge.operators.replies import latest_usable_per
from examforge.operators.report import is_correct, percent

_SECOND = 1_000_000


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge successive rows with equal ``values`` under the same keys; ``run`` counts from 1."""
    order = Window.partitionBy(*keys).orderBy("first")
    new = ~F.lag("values").over(order).eqNullSafe(F.col("values"))
    numbered = rows.withColumn("_new", new.cast("int")).withColumn("run", F.sum("_new").over(order).cast("int"))
    return numbered.groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.min_by("values", "first").alias("values"), F.sum("n_replies").alias("n_replies"))


def answer_versions(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Every version of a question's model answer and labels, with the time it held (on ``parsed_log`` of distinct replies).

    A version lasts while successive usable replies, in order of arrival, set the same answer, difficulty and category.
    ``valid_to`` is NULL for the version that holds now.
    """
    known = questions.select(F.col("id").alias("question_id"))
    rows = log.where("usable").join(known, "question_id", "left_semi").select(
        "question_id", utc_day(F.col("received_at")).alias("day"), F.struct("received_at", "reply_id", "model_id").alias("first"),
        F.struct(F.col("correct_answer").alias("ai_answer"), "difficulty_level", F.col("stored_category").alias("category"))
        .alias("values"), F.lit(1).cast("long").alias("n_replies"))
    versions = _runs(_runs(rows, ["question_id", "day"]), ["question_id"])
    following = F.lead("first.received_at").over(Window.partitionBy("question_id").orderBy("run"))
    return versions.select(
        F.col("question_id").alias("id"), F.col("run").alias("version"), F.col("first.received_at").alias("valid_from"),
        following.alias("valid_to"), "first.reply_id", "first.model_id", "values.*", "n_replies")


def accuracy_over_time(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Solved and correct questions at the end of each UTC day with a usable reply (on ``parsed_log``).

    A question counts by its latest usable reply so far, of any model; one without an answer takes an earlier answer away.
    """
    daily = latest_usable_per(log.withColumn("day", utc_day(F.col("received_at"))), ["question_id", "day"])
    keys = questions.select(F.col("id").alias("question_id"), F.col("correct_answer").alias("key"))
    states = daily.join(keys, "question_id").select(
        "question_id", "day", F.col("correct_answer").isNotNull().cast("int").alias("solved"),
        is_correct(F.col("correct_answer"), F.col("key")).cast("int").alias("correct"))
    before = Window.partitionBy("question_id").orderBy("day")
    changes = states.select("day", *[(F.col(name) - F.lag(name, 1, 0).over(before)).alias(name) for name in ("solved", "correct")])
    # One row per day is left to be summed in order.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.groupBy("day").agg(F.sum("solved").alias("solved"), F.sum("correct").alias("correct"))
    return (totals.select("day", F.sum("solved").over(so_far).alias("n_solved"), F.sum("correct").over(so_far).alias("n_correct"))
            .withColumn("accuracy_pct", percent(F.col("n_correct"), F.col("n_solved"))))


def quota_errors_by_load(replies: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY, part_s: int = 600) -> DataFrame:
    """Per model and number of calls in the minute up to a call: such calls, and how many of them met the quota.

    ``replies`` are distinct. Time is cut into parts of ``part_s`` seconds, at least 60; calls of a part's last minute are also
    given to the next part, so that parts are counted apart from each other.
    """
    quota = reduce(Column.__or__, [F.col("error").contains(marker) for marker in policy.quota_markers])
    moments = replies.groupBy("model_id", F.unix_micros("requested_at").alias("at")).agg(
        F.count("*").alias("n"), F.count_if(quota).alias("n_quota"))
    part, minute = F.lit(part_s * _SECOND), 60 * _SECOND
    own, last = (time - F.pmod(time, part) for time in (F.col("at"), F.col("at") + minute - 1))
    dealt = moments.withColumn("own", own).withColumn("part", F.explode(F.array_distinct(F.array(own, last))))
    recent = Window.partitionBy("model_id", "part").orderBy("at").rangeBetween(1 - minute, 0)
    return (dealt.withColumn("calls_per_minute", F.sum("n").over(recent)).where("own = part")
            .groupBy("model_id", "calls_per_minute").agg(F.sum("n").alias("n_calls"), F.sum("n_quota").alias("n_quota_errors")))
