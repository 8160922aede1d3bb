"""The bootstrap job: turn a whole post history into stored state.

One run writes, under fresh folders of a ``StateStore``:

* ``quarantine`` - every post row statistics ignore, with the first reason;
* ``stats``      - per-tag-set totals, upserted into the latest stored version
  (keys the history produces are replaced, all others kept);
* ``profiles``   - per-answerer tag sets, upserted by ``user_id``;
* the ledger of posts (``tagpulse.sources.ledger``), from which the periodic job
  continues: repeated posts count once, and later answers reach old questions;
* open questions as post-log text, one folder per batch, readable by the
  post-log reader.

Everything is committed after all files are written. The history's responses
are written once because several outputs read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import graph as G
from tagpulse.operators import posts as P
from tagpulse.operators import responses as R
from tagpulse.operators import stats as S
from tagpulse.operators.walk import batch_calendar, batch_sizes
from tagpulse.session import new_run_dir, prepare, small_tasks, written
from tagpulse.sources import tables
from tagpulse.sources.ledger import FOLDERS, SEEN_SCHEMA, as_questions, closing_tables, seen_posts
from tagpulse.sources.store import VERSION_COLUMN, StateStore
from tagpulse.sources.tables import STATE_FIELDS
from tagpulse.plans.update import STATS_SCHEMA, write_pending

PROFILES_SCHEMA = "user_id bigint, tag_keys array<string>, n_tag_keys bigint"


def _latest(store: StateStore, kind: str, schema: str) -> DataFrame | None:
    v = store.latest(kind)
    return None if v is None else store.read(kind, v, schema).drop(VERSION_COLUMN)


def run_bootstrap(spark: SparkSession, posts: DataFrame, store: StateStore) -> int:
    """Write quarantine, statistics, profiles and pending text for the history; return its version."""
    sizes = batch_sizes(posts)
    version = max(sizes, default=0)
    with small_tasks(spark, sum(sizes.values())):
        _write_history(posts, store, version)
    return version


def _write_history(posts: DataFrame, store: StateStore, version: int) -> None:
    v = F.lit(version).cast("long").alias(VERSION_COLUMN)
    run_id = store.new_run_id()
    # The ledger has one row per post, so all that follows reads it instead of the history.
    seen = seen_posts(P.dedupe_posts(posts)).withColumn("first_batch", F.timestamp_micros(VERSION_COLUMN)).withColumn(VERSION_COLUMN, v)
    store.write("seen", seen, run_id, FOLDERS["seen"])
    seen = store.read_run("seen", run_id, f"{SEEN_SCHEMA}, first_batch timestamp", f", {FOLDERS['seen']} bigint")
    answers = seen.where("parent_id is not null").select(
        F.col("post_id").alias("answer_id"), "parent_id", F.col("created_at").alias("answered_at"), "user_id"
    )
    responses = R.responses_from(as_questions(seen), answers, ("user_id", "first_batch"))
    responses = written(responses.drop("first_answer_id", "answered_at"), "responses")

    new_stats = S.tag_stats(responses)
    old_stats = _latest(store, "stats", STATS_SCHEMA)
    stats = new_stats if old_stats is None else S.upsert_stats(old_stats, new_stats)

    writer = F.when(F.col("parent_id").isNotNull(), F.col("user_id")).alias("user_id")
    threads = seen.select(F.coalesce("parent_id", "post_id").alias("thread"), F.col("tag_key").alias("asked"), writer)
    new_profiles = G.answerer_profiles(G.thread_memberships(threads))
    old_profiles = _latest(store, "profiles", PROFILES_SCHEMA)
    profiles = new_profiles
    if old_profiles is not None:
        profiles = old_profiles.join(new_profiles.select("user_id"), "user_id", "left_anti").unionByName(new_profiles)

    outputs = {
        "quarantine": P.invalid_posts(posts).select("*", v),
        "stats": stats.select("tag_key", *STATE_FIELDS, v),
        "profiles": profiles.select("user_id", "tag_keys", "n_tag_keys", v),
        **closing_tables(seen.drop("first_batch"), responses.where("is_answered").select("question_id", v)),
    }
    waiting = responses.where(~F.col("is_answered")).select("question_id", "tag_key", "asked_at", "user_id", "first_batch")
    store.write_all(outputs, run_id, lambda: write_pending(store, waiting.withColumn(VERSION_COLUMN, v), run_id), **FOLDERS)
    store.commit([(kind, version) for kind in ("seen", *outputs, "pending_text")], run_id)


def _fresh(spark: SparkSession, data_dir: str, job: str) -> tuple[StateStore, DataFrame]:
    prepare(spark)
    return StateStore(spark, new_run_dir(spark, job)), tables.posts(spark, data_dir)


def bootstrap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bootstrap job on a fresh store; return the statistics it saved."""
    store, posts = _fresh(spark, data_dir, "bootstrap")
    version = run_bootstrap(spark, posts, store)
    return store.read("stats", version, STATS_SCHEMA).drop(VERSION_COLUMN)


def answerer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bootstrap job; return the answerer profiles it saved (keyed by user)."""
    store, posts = _fresh(spark, data_dir, "bootstrap")
    version = run_bootstrap(spark, posts, store)
    return store.read("profiles", version, PROFILES_SCHEMA).drop(VERSION_COLUMN)


def _seeded_with_prior(spark: SparkSession, data_dir: str, job: str) -> tuple[StateStore, DataFrame, int]:
    """A fresh store whose first committed version holds the stored (prior) statistics."""
    store, posts = _fresh(spark, data_dir, job)
    run_id = store.new_run_id()
    store.write("stats", tables.prior_state(spark, data_dir).select("*", F.lit(0).cast("long").alias(VERSION_COLUMN)), run_id)
    store.commit([("stats", 0)], run_id)
    return store, posts, run_id


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history's totals into the stored statistics as a new version; return it."""
    store, posts, _ = _seeded_with_prior(spark, data_dir, "upsert_stats")
    version = run_bootstrap(spark, posts, store)
    return store.read("stats", version, STATS_SCHEMA).drop(VERSION_COLUMN)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the history's totals to the stored statistics and save the sum as a new version."""
    store, posts, _ = _seeded_with_prior(spark, data_dir, "merge_stats")
    calendar = batch_calendar(posts)
    version = calendar[-1] if calendar else 1
    stored = store.read("stats", 0, STATS_SCHEMA).drop(VERSION_COLUMN)
    merged = S.merge_stats(stored, S.tag_stats(R.question_responses(posts)))
    run_id = store.new_run_id()
    store.write("stats", merged.select("*", F.lit(version).cast("long").alias(VERSION_COLUMN)), run_id)
    store.commit([("stats", version)], run_id)
    return store.read("stats", version, STATS_SCHEMA).drop(VERSION_COLUMN)
