"""What to do for a quicker answer: whom to ask, which tag to add, and how far the shown chance can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import SLA_MS
from tagpulse.functions.keys import KEY_SEP
from tagpulse.operators.responses import first_answers

ADVISERS = 6
"""People suggested per open question."""


def added_tag_gain(responses: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """Per tag set and each of its tags: the in-time rate with the tag and without it.

    Only pairs of tag sets that both have questions appear. Questions are
    counted per tag set first, so the join meets one row per tag set.
    """
    rates = responses.groupBy("tag_key").agg(
        F.count("*").alias("questions"),
        (F.count_if(F.col("latency_ms") <= sla_ms) / F.count("*")).alias("in_time_rate"),
    )
    tags = F.array_remove(F.split("tag_key", KEY_SEP, -1), "")
    extended = rates.withColumn("tags", tags).withColumn("added_tag", F.explode(F.array_distinct("tags")))
    place = F.array_position("tags", F.col("added_tag"))
    rest = F.filter("tags", lambda tag, i: i + 1 != place)
    extended = extended.select(
        F.array_join(rest, KEY_SEP).alias("base_key"),
        "added_tag",
        F.col("tag_key").alias("extended_key"),
        F.col("questions").alias("extended_questions"),
        F.col("in_time_rate").alias("extended_in_time_rate"),
    )
    base = rates.select(
        F.col("tag_key").alias("base_key"), F.col("questions").alias("base_questions"), F.col("in_time_rate").alias("base_in_time_rate")
    )
    return extended.join(base, "base_key").select(
        "base_key",
        "added_tag",
        "extended_key",
        "base_questions",
        "extended_questions",
        "base_in_time_rate",
        "extended_in_time_rate",
        (F.col("extended_in_time_rate") - F.col("base_in_time_rate")).alias("gain"),
    )


def latest_batch(asked: DataFrame, batches: list[int]) -> DataFrame:
    """Add ``window_end``, the last of ``batches`` (epoch microseconds) at or before ``asked_at``.

    Each day of asking keeps only the batches that can matter to it; so a
    question is compared with one or two batches, however long the history is.
    """
    every = F.array(*[F.timestamp_micros(F.lit(b)) for b in batches]).cast("array<timestamp>")
    begin = F.date_trunc("day", "asked_at")
    days = asked.select(begin.alias("day")).distinct()
    before = F.array_max(F.filter(every, lambda end: end <= F.col("day")))
    during = F.filter(every, lambda end: (end > F.col("day")) & (end < F.col("day") + F.expr("INTERVAL 1 DAY")))
    days = days.select("day", F.concat(F.array(before), during).alias("ends"))
    found = asked.withColumn("day", begin).join(F.broadcast(days), "day")
    return found.withColumn("window_end", F.array_max(F.filter("ends", lambda end: end <= F.col("asked_at")))).drop("day", "ends")


def chance_backtest(responses: DataFrame, windows: DataFrame, batches: list[int], sla_ms: int = SLA_MS) -> DataFrame:
    """Per percentage shown to askers, how many questions were answered in time.

    The shown percentage comes from the window that was current at the time of
    asking. Questions are counted per window and tag set before the join.
    """
    asked = latest_batch(responses.select("tag_key", "asked_at", "latency_ms"), batches)
    counted = asked.groupBy("window_end", "tag_key").agg(
        F.count("*").alias("questions"), F.count_if(F.col("latency_ms") <= sla_ms).alias("in_time")
    )
    shown = F.expr("CASE WHEN window_in_time + window_missed <> 0 THEN 100 * window_in_time div (window_in_time + window_missed) END")
    out = counted.join(windows, ["window_end", "tag_key"], "left").groupBy(shown.alias("shown_percent"))
    out = out.agg(F.sum("questions").alias("questions"), F.sum("in_time").alias("in_time"))
    return out.withColumn("in_time_rate", F.col("in_time") / F.col("questions"))


def route_open_questions(questions: DataFrame, answers: DataFrame, people: int = ADVISERS) -> DataFrame:
    """For each unanswered question, the people who most often answered its tag set first.

    The asker is never suggested. So ``people`` + 1 candidates per tag set are
    enough for all its questions, and only those meet the questions.
    """
    firsts = first_answers(answers).select("parent_id", F.col("user_id").alias("first_user"))
    keys = questions.select(F.col("question_id").alias("parent_id"), "tag_key")
    helped = answers.where(F.col("user_id").isNotNull()).select("parent_id", "user_id").distinct()
    helped = helped.join(keys, "parent_id").join(firsts, "parent_id")
    ranked = helped.groupBy("tag_key", "user_id").agg(
        F.count_if(F.col("user_id") == F.col("first_user")).alias("first_answers"), F.count("*").alias("answered")
    )
    order = Window.partitionBy("tag_key").orderBy(F.desc("first_answers"), F.desc("answered"), "user_id")
    best = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= people + 1)
    best = best.groupBy("tag_key").agg(F.array_sort(F.collect_list(F.struct("place", "user_id", "first_answers", "answered"))).alias("best"))

    waiting = questions.select("question_id", "tag_key", F.col("user_id").alias("asker"))
    waiting = waiting.join(firsts, waiting.question_id == firsts.parent_id, "left_anti").join(best, "tag_key")
    others = F.slice(F.filter("best", lambda one: ~one["user_id"].eqNullSafe(F.col("asker"))), 1, people)
    found = waiting.select("question_id", "tag_key", F.posexplode(others).alias("at", "one"))
    return found.select("question_id", (F.col("at") + 1).alias("rank"), "tag_key", "one.user_id", "one.first_answers", "one.answered")
