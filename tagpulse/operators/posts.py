"""Validity of typed posts, and one copy per post id.

A post may arrive more than once (in the same or a later batch). Statistics use
one copy per ``post_id``: the one with the earliest ``batch_end``.
A valid question has type 0, a creation time and a (possibly empty) tag list.
A valid answer has type 1, a creation time and a parent id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.keys import tag_key


def is_valid_question() -> Column:
    return (F.col("post_type") == 0) & F.col("created_at").isNotNull() & F.col("tags").isNotNull()


def is_valid_answer() -> Column:
    return (F.col("post_type") == 1) & F.col("created_at").isNotNull() & F.col("parent_id").isNotNull()


def invalid_reason() -> Column:
    """First failing check for a row, or NULL when the row is a valid question or answer."""
    return (
        F.when(~F.coalesce(F.col("post_type").isin(0, 1), F.lit(False)), "type")
        .when(F.col("created_at").isNull(), "time")
        .when((F.col("post_type") == 0) & F.col("tags").isNull(), "tags")
        .when((F.col("post_type") == 1) & F.col("parent_id").isNull(), "parent")
    )


def invalid_posts(posts: DataFrame) -> DataFrame:
    """Every row (repeats included) that statistics must ignore, with the first reason."""
    return posts.select("post_id", "post_type", "batch_end", invalid_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def earliest_copy(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the smallest ``order``.

    Few rows are copies, so rows are sorted only once they are spread by ``key``: a task
    that reads a large file holds none of them back, and columns that nobody uses are not sent.
    """
    copies = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    first = rows.withColumn("_earlier", F.lag(F.lit(True)).over(copies)).where(F.col("_earlier").isNull())
    return first.select(key, *columns, order)


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the copy with the earliest ``batch_end``, which decides validity."""
    return earliest_copy(posts, "post_id", "batch_end", ["post_type", "parent_id", "created_at", "tags", "user_id"])


def valid_questions(posts: DataFrame) -> DataFrame:
    """``question_id, tag_key, asked_at, tags, user_id, first_batch``: one row per valid question."""
    return questions_among(dedupe_posts(posts))


def questions_among(firsts: DataFrame) -> DataFrame:
    """``valid_questions`` of posts that have one row per ``post_id`` already."""
    q = firsts.where(is_valid_question())
    return q.select(
        F.col("post_id").alias("question_id"),
        tag_key("tags").alias("tag_key"),
        F.col("created_at").alias("asked_at"),
        "tags",
        "user_id",
        F.col("batch_end").alias("first_batch"),
    )


def valid_answers(posts: DataFrame) -> DataFrame:
    """``answer_id, parent_id, answered_at, user_id, first_batch``: one row per valid answer."""
    return answers_among(dedupe_posts(posts))


def answers_among(firsts: DataFrame) -> DataFrame:
    """``valid_answers`` of posts that have one row per ``post_id`` already."""
    a = firsts.where(is_valid_answer())
    return a.select(
        F.col("post_id").alias("answer_id"),
        "parent_id",
        F.col("created_at").alias("answered_at"),
        "user_id",
        F.col("batch_end").alias("first_batch"),
    )


def answer_deliveries(posts: DataFrame) -> DataFrame:
    """``answer_id, parent_id, answered_at, user_id, batch_end``: each valid answer once per batch it arrived in."""
    arrivals = posts.select(F.col("post_id").alias("answer_id"), "batch_end").distinct()
    return valid_answers(posts).drop("first_batch").join(arrivals, "answer_id")
