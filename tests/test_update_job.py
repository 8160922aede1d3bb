"""The periodic job: batch-by-batch runs, reruns and one run agree."""

import os
import tempfile

from pyspark.sql import functions as F

from tagpulse.operators.walk import batch_calendar, state_history
from tagpulse.plans.update import apply_batches, read_versions
from tagpulse.sources import tables
from tagpulse.sources.store import StateStore

from compare import diff, spark_rows


def _store(spark):
    return StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")


def test_chunked_runs_and_reruns_equal_one_run(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    posts = tables.posts(spark, data_dir)
    prior = tables.prior_state(spark, data_dir)
    cal = batch_calendar(posts)

    one = _store(spark)
    versions = apply_batches(spark, posts, one, prior)
    assert versions == cal
    expected = spark_rows(read_versions(one, cal))

    chunked = _store(spark)
    cuts = [cal[0], cal[5], cal[6], cal[20], cal[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        part = posts.where((F.unix_micros("batch_end") >= lo) & (F.unix_micros("batch_end") < hi))
        apply_batches(spark, part, chunked, prior)
    assert diff(spark_rows(read_versions(chunked, cal)), expected) is None

    # Rerun two middle batches: they start from the version before them and give the same rows.
    again = posts.where((F.unix_micros("batch_end") >= cal[6]) & (F.unix_micros("batch_end") <= cal[7]))
    assert apply_batches(spark, again, chunked, prior) == cal[6:8]
    assert diff(spark_rows(read_versions(chunked, cal)), expected) is None


def test_history_repeats_a_state_until_its_next_change(spark):
    day = 86_400_000_000
    versions = [day, 2 * day, 3 * day]
    at = F.timestamp_micros(F.col("v")).alias("slot_end")
    start = spark.createDataFrame([("old", 5, 1, 0, 1, 0)], "tag_key string, total_latency_ms long, answered long, unanswered long, window_in_time long, window_missed long")
    life = spark.createDataFrame([(2 * day, "new", 7, 1, 0)], "v long, tag_key string, latency_delta long, answered_delta long, unanswered_delta long")
    window = spark.createDataFrame([(2 * day, "new", 1, 0), (3 * day, "old", -1, 0)], "v long, tag_key string, delta_in_time long, delta_missed long")
    rows = state_history(spark, start, life.select(at, "*"), window.select(at, "*"), versions)
    found = sorted((r.tag_key, r.version // day, r.answered, r.window_in_time) for r in rows.withColumn("version", F.unix_micros("version")).collect())
    assert found == [("new", 2, 1, 1), ("new", 3, 1, 1), ("old", 1, 1, 1), ("old", 2, 1, 1), ("old", 3, 1, 0)]
