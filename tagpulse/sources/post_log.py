"""The post log as text: six comma-separated fields per line, one folder per batch.

A line is ``id,type,parent,time,tags,user`` with no header and no quoting.
Times are ``yyyy_MM_dd_HH_mm_ss`` in UTC, tags are joined by ';', parent is 0
for questions and tags are empty for answers. Batch folders and files are named
after the batch end in the same time format.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.keys import KEY_SEP, WHITE_SPACE, key_from_parts, trim_ws
from tagpulse.functions.times import format_log_time, parse_log_time

POSTS_SCHEMA = (
    "post_id bigint, post_type int, parent_id bigint, created_at timestamp, "
    "tags array<string>, user_id bigint, slot_end timestamp"
)

_INTEGER = r"^-?[0-9]+$"


def _is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(file_name, line)`` rows once; add typed fields and ``reason``, after the columns of ``keep``.

    ``reason`` is NULL for a valid line, else the first failing check:
    'fields', 'id', 'type', 'parent', 'time' or 'user'.
    """
    parts = F.split(F.col("line"), ",", -1)
    n = F.size(parts)
    fld = [trim_ws(F.get(parts, i)) for i in range(6)]
    id_s, type_s, parent_s, time_s, tags_s, user_s = fld
    created = parse_log_time(time_s)
    has_user = (n == 6) & (user_s != "")
    reason = (
        F.when(~n.isin(5, 6), "fields")
        .when(~_is_integer(id_s), "id")
        .when(~type_s.isin("0", "1"), "type")
        .when(~_is_integer(parent_s), "parent")
        .when(created.isNull(), "time")
        .when(has_user & ~_is_integer(user_s), "user")
    )
    is_question = type_s == "0"
    return lines.select(
        *keep,
        "file_name",
        "line",
        reason.alias("reason"),
        id_s.try_cast("bigint").alias("post_id"),
        type_s.try_cast("int").alias("post_type"),
        F.when(~is_question, parent_s.try_cast("bigint")).alias("parent_id"),
        created.alias("created_at"),
        F.when(is_question, F.array_remove(F.split(tags_s, KEY_SEP, -1), "")).alias("tags"),
        F.when(has_user, user_s.try_cast("bigint")).alias("user_id"),
        parse_log_time(F.col("file_name")).alias("slot_end"),
    )


def parse_post_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed posts and rejected lines (with the first reason)."""
    classified = classify_lines(lines)
    good = classified.where(F.col("reason").isNull()).select(
        "post_id", "post_type", "parent_id", "created_at", "tags", "user_id", "slot_end"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return good, rejected


def read_post_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text batches laid out as ``<path>/<batch name>/part-*``.

    Returns ``(file_name, line)`` where ``file_name`` is the batch folder name.
    """
    raw = spark.read.text(path).withColumn("_file", F.input_file_name())
    folder = F.element_at(F.split(F.col("_file"), "/"), -2)
    name = F.regexp_replace(folder, "^[^=]*=", "")
    return raw.select(F.url_decode(name).alias("file_name"), F.col("value").alias("line"))


def format_post_line(posts: DataFrame, batch_col: str = "batch_end", keep: tuple[str, ...] = ()) -> DataFrame:
    """Posts as ``(slot_name, line)`` in the six-field log form, one row per input row.

    ``keep`` names input columns to carry in front of the two output columns.

    Missing parents print as 0 for questions and empty otherwise; other missing
    fields print empty. Integers are plain decimals.
    """
    def s(c: str) -> Column:
        return F.col(c).cast("string")

    parent = F.when(F.col("parent_id").isNotNull(), s("parent_id")).when(F.col("post_type") == 0, "0").otherwise("")
    fields = [
        s("post_id"),
        s("post_type"),
        parent,
        F.coalesce(format_log_time("created_at"), F.lit("")),
        F.coalesce(F.array_join("tags", KEY_SEP), F.lit("")),
        F.coalesce(s("user_id"), F.lit("")),
    ]
    return posts.select(
        *keep,
        format_log_time(batch_col).alias("slot_name"),
        F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"),
    )


def pending_lines(questions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Open questions as ``(slot_name, line)`` after the columns of ``keep``, in a form that keeps each tag key.

    The tags of a line are the parts of the key. A part that a plain line would
    change (outer white space, a separator, a line end) is percent-encoded, and
    so is any with a '%'; every reader of the post log accepts such lines.
    """
    parts = F.split("tag_key", KEY_SEP, -1)
    parts = F.when(key_from_parts(parts) == F.col("tag_key"), parts).otherwise(F.array("tag_key"))
    fragile = rf"^{WHITE_SPACE}|{WHITE_SPACE}$|[%,;\r\n]"
    tags = F.transform(parts, lambda tag: F.when(tag.rlike(fragile), F.replace(F.url_encode(tag), F.lit("+"), F.lit("%20"))).otherwise(tag))
    posts = questions.select(
        F.col("question_id").alias("post_id"),
        F.lit(0).alias("post_type"),
        F.lit(None).cast("bigint").alias("parent_id"),
        F.col("asked_at").alias("created_at"),
        tags.alias("tags"),
        "user_id",
        "first_batch",
        *keep,
    )
    return format_post_line(posts, "first_batch", keep)


def read_pending_lines(lines: DataFrame) -> DataFrame:
    """Open questions (``question_id, tag_key, asked_at, user_id, first_batch``) from lines of ``pending_lines``."""
    posts, _ = parse_post_lines(lines)
    tags = F.transform("tags", lambda tag: F.when(tag.contains("%"), F.url_decode(tag)).otherwise(tag))
    key = F.when(F.size(tags) == 1, tags[0]).otherwise(key_from_parts(tags))
    return posts.select(F.col("post_id").alias("question_id"), key.alias("tag_key"), F.col("created_at").alias("asked_at"), "user_id", F.col("slot_end").alias("first_batch"))


def write_post_log_text(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(slot_name, line)`` rows as text, one folder per slot name; a large slot gets several files.

    Any further columns become folders above those.
    """
    folders = [c for c in lines.columns if c not in ("slot_name", "line")] + ["slot_name"]
    lines.hint("rebalance", *map(F.col, folders)).write.mode(mode).partitionBy(*folders).text(path)


def daily_lines(posts: DataFrame) -> DataFrame:
    """Add ``slot_name`` (the end of the day of ``created_at``), ``line`` and ``reason`` to typed posts.

    ``reason`` says why the log cannot carry a post: 'time', 'tags' or 'parent'
    is missing, or 'changed' if reading the line gives other values. It is NULL
    for all others.
    """
    fields = ["post_id", "post_type", "parent_id", "created_at", "tags", "user_id"]
    ended = posts.withColumn("day_end", F.date_trunc("day", "created_at") + F.expr("INTERVAL 1 DAY")).withColumn("post", F.struct(*fields))
    written = format_post_line(ended, "day_end", keep=("post",)).withColumnRenamed("slot_name", "file_name")
    back = classify_lines(written, keep=("post",))
    same = reduce(and_, [F.col(f"post.{name}").eqNullSafe(F.col(name)) for name in fields])
    reason = (
        F.when(F.col("post.created_at").isNull(), "time")
        .when((F.col("post.post_type") == 0) & F.col("post.tags").isNull(), "tags")
        .when((F.col("post.post_type") == 1) & F.col("post.parent_id").isNull(), "parent")
        .when(F.col("reason").isNotNull() | F.col("line").rlike("[\\r\\n]") | ~same, "changed")
    )
    return back.select("post.*", F.col("file_name").alias("slot_name"), "line", reason.alias("reason"))
