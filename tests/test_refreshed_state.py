"""Jobs that keep or correct stored state, over several runs, and the forecast's quality."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tagpulse import session
from tagpulse.plans import forecast, profiles, reconcile
from tagpulse.plans.bootstrap import PROFILES_SCHEMA, run_bootstrap
from tagpulse.plans.update import STATS_SCHEMA, apply_batches
from tagpulse.sources.store import StateStore
from tagpulse.streaming.jobs import POSTS_SCHEMA



START = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def _store(spark):
    return StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _posts(spark, rows):
    """Made-up posts: (id, type, parent, minute, tags, user, batch day)."""
    full = [(i, k, p, START + dt.timedelta(minutes=m), t, u, START + dt.timedelta(days=b)) for i, k, p, m, t, u, b in rows]
    return spark.createDataFrame(full, POSTS_SCHEMA)


def test_profiles_follow_batches_in_any_order(spark):
    first = _posts(spark, [(1, 0, 0, 0, ["a"], 5, 1), (2, 1, 1, 3, None, 7, 1), (3, 1, 9, 3, None, 8, 1)])
    second = _posts(spark, [(9, 0, 0, 1, ["b"], 5, 2), (4, 1, 1, 50, None, 8, 2), (2, 1, 1, 3, None, 7, 2)])
    for order in ([first, second], [second, first], [first, second, second], [first.unionByName(second)]):
        store = _store(spark)
        for batch in order:
            members = profiles.refresh(batch, store)
        growth = {(r["tag_key"], r["new_answerers"], r["audience"]) for r in profiles.audience_growth(members).collect()}
        assert growth == {("a", 1, 1), ("a", 1, 2), ("b", 1, 1)}
        stored = store.read("profiles", store.latest("profiles"), PROFILES_SCHEMA)
        assert {r["user_id"]: r["tag_keys"] for r in stored.collect()} == {7: ["a"], 8: ["a", "b"]}


def test_the_periodic_job_goes_on_from_corrected_statistics(spark):
    store, prior = _store(spark), spark.createDataFrame([], STATS_SCHEMA)
    # The answer to question 1 arrives a batch before it, so the periodic job leaves the question open.
    history = _posts(spark, [(2, 1, 1, 3, None, 7, 1), (1, 0, 0, 0, ["a"], 5, 2)])
    apply_batches(spark, history, store, prior)
    drifted = reconcile.reconcile(history, store, prior).collect()
    assert [tuple(r) for r in drifted] == [("a", 0, 180_000, 0, 1, 1, 0)]
    assert reconcile.reconcile(history, store, prior).count() == 0
    later = _posts(spark, [(3, 1, 1, 9, None, 8, 3)])
    apply_batches(spark, later, store, prior)
    after = store.read("stats", store.latest("stats"), STATS_SCHEMA).first()
    assert (after["total_latency_ms"], after["answered"], after["unanswered"]) == (180_000, 1, 0)


def test_more_posts_are_spread_over_more_tasks(spark, monkeypatch):
    setting, write, found = "spark.sql.shuffle.partitions", StateStore.write, []
    monkeypatch.setattr(StateStore, "write", lambda *args: (found.append(int(spark.conf.get(setting))), write(*args)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    usual, posts, prior = int(spark.conf.get(setting)), _posts(spark, [(i, 0, 0, i, ["a"], 5, 1) for i in range(1, 31)]), spark.createDataFrame([], STATS_SCHEMA)
    store = _store(spark)
    jobs = [lambda: apply_batches(spark, posts, store, prior), lambda: reconcile.reconcile(posts, store, prior), lambda: run_bootstrap(spark, posts, _store(spark))]
    for job in jobs:
        found.clear()
        job()
        assert usual < 15 and set(found) == {15}
        assert int(spark.conf.get(setting)) == usual


def _log_loss(rows, chance):
    p = F.greatest(F.lit(0.001), F.least(F.lit(0.999), chance))
    return rows.agg(F.avg(-F.log(F.when(F.col("in_time"), p).otherwise(1 - p)))).first()[0]


def test_forecasts_are_no_worse_than_the_overall_rate(spark, data_root):
    rows = forecast.forecast_answer_chance(spark, os.path.join(data_root, "sf0.01")).cache()
    assert rows.where("chance is null or chance < 0 or chance > 1").count() == 0
    rate = rows.agg(F.avg(F.col("in_time").cast("double"))).first()[0]
    assert _log_loss(rows, F.col("chance")) <= 1.01 * _log_loss(rows, F.lit(rate))


def test_a_tag_that_decides_is_learned(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    asked = spark.range(2400).withColumn("quick", F.col("id") % 2 == 0)
    at = F.timestamp_seconds(F.lit(1420070400) + F.when(F.col("id") < 2000, 0).otherwise(86400 * 9) + F.col("id"))
    tags = F.array(F.when(F.col("quick"), "quick").otherwise("slow"), F.concat(F.lit("t"), F.pmod(F.xxhash64("id"), F.lit(50)).cast("string")))
    common = [F.lit(1).cast("bigint").alias("user_id"), F.timestamp_seconds(F.lit(1421000000)).alias("batch_end")]
    questions = asked.select((F.col("id") * 2).alias("post_id"), F.lit(0).alias("post_type"), F.lit(0).cast("bigint").alias("parent_id"), at.alias("created_at"), tags.alias("tags"), *common)
    answers = asked.where("quick").select((F.col("id") * 2 + 1).alias("post_id"), F.lit(1).alias("post_type"), (F.col("id") * 2).alias("parent_id"), (at + F.expr("INTERVAL 1 MINUTE")).alias("created_at"), F.lit(None).cast("array<string>").alias("tags"), *common)
    questions.unionByName(answers).write.parquet(f"{folder}/posts.parquet")
    rows = forecast.forecast_answer_chance(spark, folder)
    ends = rows.agg(F.min(F.when(F.col("in_time"), F.col("chance"))), F.max(F.when(~F.col("in_time"), F.col("chance"))), F.count("*")).first()
    assert ends[0] > ends[1] and ends[2] == 400


def test_a_forecast_without_history_is_even(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _posts(spark, [(1, 0, 0, 0, ["a"], 5, 1)]).write.parquet(f"{folder}/posts.parquet")
    assert [tuple(r) for r in forecast.forecast_answer_chance(spark, folder).collect()] == [(1, "a", 0.5, False)]
