"""Streaming ingest, publish, responses, answer rates and the periodic update.

Responses and answer rates count every row, however late, and do not depend on
arrival order or micro-batch sizes; each delivery costs what it touches (see
``tagpulse.sources.threads``).
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse import SLA_MS
from tagpulse.operators.responses import responses_within
from tagpulse.operators.walk import batch_calendar
from tagpulse.plans.update import apply_batches, read_versions
from tagpulse.session import new_run_dir, prepare
from tagpulse.sources import tables
from tagpulse.sources.ledger import RANGE_BITS
from tagpulse.sources.post_log import classify_lines, format_post_line
from tagpulse.sources.store import VERSION_COLUMN, StateStore
from tagpulse.sources.threads import ThreadResult, current, fold_in

POSTS_SCHEMA = (
    "post_id bigint, post_type int, parent_id bigint, created_at timestamp, "
    "tags array<string>, user_id bigint, batch_end timestamp"
)
LINES_SCHEMA = "file_name string, line string"


def stream_path(path: str) -> str:
    """A pattern that matches just this table; file streams accept a single file only as a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an AvailableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, out: str, partition_by: str | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.trigger(availableNow=True).start(f"{out}/data")


# -- ingest ------------------------------------------------------------------------------------

def ingest_lines_stream(lines: DataFrame, out: str) -> list[StreamingQuery]:
    """Land typed posts partitioned by ``slot_end`` and rejected lines with reasons, exactly once."""
    parsed = classify_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select(
        "post_id", "post_type", "parent_id", "created_at", "tags", "user_id", "slot_end"
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return [_file_sink(good, f"{out}/posts", "slot_end"), _file_sink(bad, f"{out}/rejected")]


def stream_ingest_posts(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Stream the raw post log into typed posts (and a quarantine); return the landed posts."""
    prepare(spark)
    out = out or new_run_dir(spark, "stream_ingest")
    lines = read_stream(spark, tables.table_path(data_dir, "post_lines"), LINES_SCHEMA, max_files)
    for q in ingest_lines_stream(lines, out):
        run_to_end(q)
    return spark.read.parquet(f"{out}/posts/data").select(
        "post_id", "post_type", "parent_id", "created_at", "tags", "user_id", "slot_end"
    )


# -- publish ---------------------------------------------------------------------------------

def publish_messages(posts: DataFrame) -> DataFrame:
    """Posts as messages: key = post id text, value = the six-field line, topic_slot = batch name."""
    lines = format_post_line(posts, keep=("post_id",))
    return lines.select(
        F.col("post_id").cast("string").alias("key"), F.col("line").alias("value"), F.col("slot_name").alias("topic_slot")
    )


def publish_stream(posts: DataFrame, sink_format: str, checkpoint: str, options: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Send every posts row as one message to a sink (a message bus format, or files)."""
    w = publish_messages(posts).writeStream.format(sink_format).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.outputMode("append").trigger(availableNow=True)
    return w.start(path) if path else w.start()


def stream_publish_posts(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Publish the post log as messages into a file sink; return the delivered messages."""
    prepare(spark)
    out = out or new_run_dir(spark, "stream_publish")
    posts = read_stream(spark, tables.table_path(data_dir, "posts"), POSTS_SCHEMA, max_files)
    run_to_end(publish_stream(posts, "parquet", f"{out}/_checkpoint", path=f"{out}/data"))
    return spark.read.parquet(f"{out}/data").select("key", "value", "topic_slot")


# -- responses and answer rates ----------------------------------------------------------------

def first_responses(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Each question's earliest answer from an hour before it until a day after it."""
    found = responses_within(questions, answers, "1 HOUR", "1 DAY").drop("is_answered")
    return found.join(questions.select("question_id", VERSION_COLUMN), "question_id")


def answers_by_day(questions: DataFrame, answers: DataFrame, sla_ms: int) -> DataFrame:
    """Per UTC day of asking and tag set: questions answered in time and missed, for each range of ids."""
    found = responses_within(questions, answers, "1 HOUR").select("question_id", "latency_ms")
    in_time = F.coalesce(F.col("latency_ms") <= sla_ms, F.lit(False))
    day = F.window("asked_at", "1 day").start.alias("day")
    return questions.join(found, "question_id").groupBy(VERSION_COLUMN, day, "tag_key").agg(
        F.count_if(in_time).alias("in_time"), F.count_if(~in_time).alias("missed")
    )


RESPONSES = ThreadResult(
    "responses",
    "question_id bigint, tag_key string, asked_at timestamp, first_answer_id bigint, answered_at timestamp, latency_ms bigint",
    first_responses,
)


def day_counts(sla_ms: int) -> ThreadResult:
    schema = "day timestamp, tag_key string, in_time bigint, missed bigint"
    return ThreadResult(f"answers within {sla_ms} ms", schema, partial(answers_by_day, sla_ms=sla_ms))


def thread_stream(posts: DataFrame, store: StateStore, result: ThreadResult, checkpoint: str, range_bits: int = RANGE_BITS) -> StreamingQuery:
    """Keep a result on questions and their answers current (a repeated delivery changes nothing)."""
    return (
        posts.writeStream.foreachBatch(lambda rows, _: fold_in(store, rows, result, range_bits))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _follow(spark: SparkSession, data_dir: str, job: str, result: ThreadResult, max_files: int | None, out: str | None) -> DataFrame:
    prepare(spark)
    out = out or new_run_dir(spark, job)
    store = StateStore(spark, f"{out}/state")
    posts = read_stream(spark, tables.table_path(data_dir, "posts"), POSTS_SCHEMA, max_files)
    run_to_end(thread_stream(posts, store, result, f"{out}/_checkpoint"))
    return current(store, result)


def stream_responses(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Earliest answer per question within [asked - 1 hour, asked + 1 day], from the live stream."""
    return _follow(spark, data_dir, "stream_responses", RESPONSES, max_files, out)


def _windows(days: DataFrame, start: Column) -> DataFrame:
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("in_time", "missed")]
    return days.withColumn("window_start", start).groupBy("window_start", "tag_key").agg(*totals)


def stream_slot_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None, sla_ms: int = SLA_MS) -> DataFrame:
    """Per UTC day of asking and tag set: questions answered in time and missed, each once."""
    return _windows(_follow(spark, data_dir, "stream_slot_counts", day_counts(sla_ms), max_files, out), F.col("day"))


def stream_sliding_sla(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None, sla_ms: int = SLA_MS) -> DataFrame:
    """Per two-day window sliding by a day: in time, missed and the chance of an answer in time."""
    days = _follow(spark, data_dir, "stream_sliding_sla", day_counts(sla_ms), max_files, out)
    counts = _windows(days, F.explode(F.array("day", F.col("day") - F.expr("INTERVAL 1 DAY"))))
    return counts.withColumn("probability", F.col("in_time").cast("double") / (F.col("in_time") + F.col("missed")).cast("double"))


# -- periodic update -------------------------------------------------------------------------

def update_stream(spark: SparkSession, posts: DataFrame, store: StateStore, prior_state: DataFrame, checkpoint: str) -> StreamingQuery:
    """Fold arriving rows into the statistics with the periodic job (idempotent on replay).

    Rows are kept as they arrive. If part of a daily batch comes later than the
    rest, that batch and those after it are computed again from all their rows.
    """

    def apply(rows: DataFrame, delivery: int) -> None:
        touched = batch_calendar(rows)
        if touched:
            stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
            store.keep_arrivals(stream, delivery, rows.withColumn(VERSION_COLUMN, F.unix_micros("batch_end")))
            apply_batches(spark, store.arrivals(POSTS_SCHEMA, touched[0]), store, prior_state)

    return (
        posts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_update_stats(spark: SparkSession, data_dir: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Keep statistics current as daily batches stream in; return the state after the last batch."""
    prepare(spark)
    out = out or new_run_dir(spark, "stream_update")
    store = StateStore(spark, f"{out}/state")
    posts = read_stream(spark, tables.table_path(data_dir, "posts"), POSTS_SCHEMA, max_files)
    run_to_end(update_stream(spark, posts, store, tables.prior_state(spark, data_dir), f"{out}/_checkpoint"))
    last = store.latest("stats")
    if last is None:
        return tables.prior_state(spark, data_dir)
    return read_versions(store, [last]).drop("version")
