"""Streams over several micro-batches, with a stop and restart, equal the batch results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tagpulse.sources import threads
from tagpulse.sources.store import StateStore
from tagpulse.streaming import jobs

from compare import diff, spark_rows


@pytest.fixture(scope="module")
def split_dir(spark, data_root):
    """A copy of sf0.001 with posts and post lines as one file per batch (two halves landed apart)."""
    src = os.path.join(data_root, "sf0.001")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name not in ("posts.parquet", "post_lines.parquet"):
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    return src, dst


def _land(spark, df, folder, order_col):
    for i, row in enumerate(df.select(order_col).distinct().orderBy(order_col).collect()):
        part = df.where(F.col(order_col) == row[0]).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/part{i:04d}")


def test_a_batch_in_two_parts_counts_as_one(spark, data_root):
    posts = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet")
    ends = sorted(row[0] for row in posts.select("batch_end").distinct().collect())[:3]
    whole = posts.where(F.col("batch_end").isin(ends))
    late = (F.col("batch_end") == ends[-1]) & (F.col("post_id") % 2 == 0)
    results = []
    for parts in ([whole], [whole.where(~late), whole.where(late)]):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.read.parquet(f"{data_root}/sf0.001/prior_stats.parquet").write.parquet(f"{folder}/prior_stats.parquet")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
            state = jobs.stream_update_stats(spark, folder, out=f"{folder}/out")
        results.append(spark_rows(state))
    assert diff(*results) is None, diff(*results)


def _posts(spark, rows):
    """Made-up posts: (id, type, parent, minute, tags, batch day)."""
    start = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (i, kind, parent, start + dt.timedelta(minutes=minute), tags, 7, start + dt.timedelta(days=day))
        for i, kind, parent, minute, tags, day in rows
    ]
    return spark.createDataFrame(full, jobs.POSTS_SCHEMA)


def test_a_delivery_writes_only_the_ranges_it_touches(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Ranges of 16 ids: questions 1, 20 and 40 lie in ranges 0, 1 and 2.
    first = _posts(spark, [(1, 0, 0, 0, ["a"], 1), (20, 0, 0, 0, ["b"], 1), (40, 0, 0, 0, ["c"], 1), (21, 1, 20, 30, None, 1)])
    threads.fold_in(store, first, jobs.RESPONSES, bits=4)
    before = store.versions("responses")
    threads.fold_in(store, _posts(spark, [(50, 1, 20, 5, None, 2)]), jobs.RESPONSES, bits=4)
    after = store.versions("responses")
    assert {v for v in after if after[v] != before[v]} == {1}
    latency = {row["question_id"]: row["latency_ms"] for row in threads.current(store, jobs.RESPONSES).collect()}
    assert latency == {1: None, 20: 300_000, 40: None}


def test_an_earlier_copy_moves_an_answer_to_another_question(spark):
    rows = [
        _posts(spark, [(1, 0, 0, 0, ["a"], 1), (20, 0, 0, 0, ["b"], 1), (33, 1, 1, 5, None, 3)]),
        _posts(spark, [(33, 1, 20, 7, None, 2)]),
    ]
    for order in (rows, rows[::-1], [*rows, *rows]):
        store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for delivery in order:
            threads.fold_in(store, delivery, jobs.RESPONSES, bits=4)
        latency = {row["question_id"]: row["latency_ms"] for row in threads.current(store, jobs.RESPONSES).collect()}
        assert latency == {1: None, 20: 420_000}
