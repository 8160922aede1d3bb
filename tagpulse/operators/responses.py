"""First answers and per-question response latency over a whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import SLA_MS
from tagpulse.functions.times import latency_ms
from tagpulse.operators.percentiles import exact_percentiles
from tagpulse.operators.posts import valid_answers, valid_questions


def first_answers(answers: DataFrame) -> DataFrame:
    """Earliest answer per parent id (ties to the lowest answer id), with the answer count.

    Aggregates before any join, so each question later meets one row.
    Parents with no question in the log are kept.
    """
    first = F.min(F.struct("answered_at", "answer_id", "user_id")).alias("f")
    return answers.groupBy("parent_id").agg(first, F.count("*").alias("answer_count")).select(
        "parent_id",
        F.col("f.answer_id").alias("answer_id"),
        F.col("f.answered_at").alias("answered_at"),
        F.col("f.user_id").alias("user_id"),
        "answer_count",
    )


def responses_from(questions: DataFrame, answers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Join questions to their first answer; every question is kept. ``carry`` names further question columns to keep."""
    fa = first_answers(answers).select(
        F.col("parent_id").alias("question_id"),
        F.col("answer_id").alias("first_answer_id"),
        "answered_at",
    )
    return questions.join(fa, "question_id", "left").select(
        "question_id",
        "tag_key",
        "asked_at",
        "first_answer_id",
        "answered_at",
        latency_ms("asked_at", "answered_at").alias("latency_ms"),
        F.col("first_answer_id").isNotNull().alias("is_answered"),
        *carry,
    )


def question_responses(posts: DataFrame) -> DataFrame:
    """One row per valid question: tag key, first answer and absolute latency in ms."""
    return responses_from(valid_questions(posts), valid_answers(posts))


def sla_class(sla_ms: int = SLA_MS):
    """'in_time' (latency <= SLA, inclusive), 'late', or 'unanswered'."""
    lat = F.col("latency_ms")
    return F.when(lat.isNull(), "unanswered").when(lat <= sla_ms, "in_time").otherwise("late")


def classify_sla(responses: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    return responses.select("question_id", "tag_key", "latency_ms", sla_class(sla_ms).alias("sla_class"))


def pending_questions(posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid questions with no answer anywhere, as their own earliest post rows."""
    open_ids = responses.where(~F.col("is_answered")).select(F.col("question_id").alias("post_id"))
    q = valid_questions(posts)
    return q.join(open_ids, q.question_id == open_ids.post_id, "left_semi").select(
        F.col("question_id").alias("post_id"),
        F.lit(0).cast("int").alias("post_type"),
        F.col("asked_at").alias("created_at"),
        "tags",
        "user_id",
        F.col("first_batch").alias("batch_end"),
    )


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and mean latency per tag key."""
    counts = responses.groupBy("tag_key").agg(F.count("latency_ms").alias("answered"), F.avg("latency_ms").alias("avg_response_ms"))
    found = exact_percentiles(responses, ["tag_key"], "latency_ms", {"median_ms": 0.5, "p90_ms": 0.9})
    return counts.join(found, "tag_key", "left").select("tag_key", "answered", "median_ms", "p90_ms", "avg_response_ms")


def accepted_answer_times(questions: DataFrame, answers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per tag key: time to the first and to the accepted answer, and how often they are the same one.

    ``accepted`` has ``question_id`` and ``answer_id``; a choice that is no answer
    to its question counts as none. Both medians are over questions with an
    accepted answer.
    """
    chosen = answers.withColumnRenamed("parent_id", "question_id").join(accepted, ["question_id", "answer_id"])
    chosen = chosen.select("question_id", F.col("answer_id").alias("accepted_id"), F.col("answered_at").alias("accepted_at"))
    both = responses_from(questions, answers).join(chosen, "question_id", "left").select(
        "tag_key",
        "accepted_id",
        F.coalesce(F.col("accepted_id") == F.col("first_answer_id"), F.lit(False)).alias("is_first"),
        F.when(F.col("accepted_id").isNotNull(), F.col("latency_ms")).alias("first_ms"),
        latency_ms("asked_at", "accepted_at").alias("accepted_ms"),
    )
    out = both.groupBy("tag_key").agg(
        F.count("*").alias("questions"), F.count("accepted_id").alias("accepted"), F.count_if("is_first").alias("first_accepted")
    )
    for time in ("first_ms", "accepted_ms"):
        out = out.join(exact_percentiles(both, ["tag_key"], time, {f"median_{time}": 0.5}), "tag_key", "left")
    return out


def answerer_activity(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per answerer: valid answers, first answers to valid questions, and median response time in ms."""
    asked = questions.select(F.col("question_id").alias("parent_id"), "asked_at")
    written = answers.where(F.col("user_id").isNotNull()).join(asked, "parent_id", "left")
    times = written.select("user_id", latency_ms("asked_at", "answered_at").alias("response_ms"))
    medians = exact_percentiles(times, ["user_id"], "response_ms", {"median_response_ms": 0.5})
    per_user = times.groupBy("user_id").agg(F.count("*").alias("answers")).join(medians, "user_id", "left")
    firsts = first_answers(answers).join(asked, "parent_id", "left_semi").groupBy("user_id").agg(F.count("*").alias("first_answers"))
    out = per_user.join(firsts, "user_id", "left")
    return out.select("user_id", "answers", F.coalesce("first_answers", F.lit(0)).cast("bigint").alias("first_answers"), "median_response_ms")


def tag_set_trend(responses: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """Per tag key and day of asking: questions, those answered in time, and their share."""
    in_time = F.count_if(F.col("latency_ms") <= sla_ms)
    out = responses.groupBy("tag_key", F.to_date("asked_at").alias("day")).agg(F.count("*").alias("questions"), in_time.alias("in_time"))
    return out.withColumn("in_time_rate", F.col("in_time").cast("double") / F.col("questions"))


def responses_within(questions: DataFrame, answers: DataFrame, before: str, after: str | None = None) -> DataFrame:
    """Each question with its earliest answer from ``before`` the question until ``after`` it (or at any later time)."""
    found = questions.select(F.col("question_id").alias("parent_id"), "asked_at").join(answers, "parent_id")
    found = found.where(F.col("answered_at") >= F.col("asked_at") - F.expr(f"INTERVAL {before}"))
    if after:
        found = found.where(F.col("answered_at") <= F.col("asked_at") + F.expr(f"INTERVAL {after}"))
    return responses_from(questions, found.drop("asked_at"))
