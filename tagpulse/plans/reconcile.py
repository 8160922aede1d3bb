"""Correct the periodic job's statistics by the whole post history.

The periodic job matches a question with answers that arrive in its batch or
later, and keeps the first one that it sees. So statistics drift when posts
arrive late or out of order. This job compares them with the history and saves
corrected ones, from which the periodic job goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import responses as R
from tagpulse.operators import stats as S
from tagpulse.operators.walk import batch_sizes
from tagpulse.plans.update import STATS_SCHEMA, apply_batches
from tagpulse.session import new_run_dir, prepare, small_tasks
from tagpulse.sources import tables
from tagpulse.sources.ledger import FOLDERS, PostLedger, id_range
from tagpulse.sources.store import VERSION_COLUMN, StateStore

LIFETIME = {"total_latency_ms": "latency_ms", "answered": "answered", "unanswered": "unanswered"}


def drift(stored: DataFrame, correct: DataFrame) -> DataFrame:
    """The tag sets whose lifetime counters differ, with both values of each."""
    left = stored.select("tag_key", *[F.col(c).alias(f"stored_{name}") for c, name in LIFETIME.items()])
    right = correct.select("tag_key", *[F.col(c).alias(f"correct_{name}") for c, name in LIFETIME.items()])
    pairs = [f"{side}_{name}" for name in LIFETIME.values() for side in ("stored", "correct")]
    both = left.join(right, "tag_key", "full").fillna(0, pairs)
    return both.where(" or ".join(f"stored_{name} <> correct_{name}" for name in LIFETIME.values())).select("tag_key", *pairs)


def _write_corrected(posts: DataFrame, store: StateStore, prior_state: DataFrame, last: int) -> DataFrame:
    """Write and commit the version after ``last``; return the statistics of ``last``."""
    responses = R.question_responses(posts).checkpoint(eager=True)
    stored = store.read("stats", last, STATS_SCHEMA).drop(VERSION_COLUMN)
    lifetime = S.merge_stats(prior_state, S.tag_stats(responses)).select("tag_key", *LIFETIME)
    windows = stored.select("tag_key", "window_in_time", "window_missed")
    version = F.lit(last + 1).cast("long").alias(VERSION_COLUMN)
    answered = PostLedger(store, last).all_open_questions().join(responses.where("is_answered"), "question_id", "left_semi")

    run_id = store.new_run_id()
    outputs = {
        "stats": S.sum_states(lifetime, windows).select("*", version),
        "answered": answered.select("question_id", id_range("question_id").alias(FOLDERS["answered"]), version),
    }
    store.write_all(outputs, run_id, answered=FOLDERS["answered"])
    store.commit([(kind, last + 1) for kind in outputs], run_id)
    return stored


def reconcile(posts: DataFrame, store: StateStore, prior_state: DataFrame) -> DataFrame | None:
    """Save corrected statistics right after the latest version; return what differed (None without a version).

    ``posts`` is the history since ``prior_state``. Window counters stay as they
    are. Questions that turn out to be answered are closed in the ledger too, so
    a later answer doesn't count them again.
    """
    last = store.latest("stats")
    if last is None:
        return None
    with small_tasks(store.spark, sum(batch_sizes(posts).values())):
        stored = _write_corrected(posts, store, prior_state, last)
    return drift(stored, store.read("stats", last + 1, STATS_SCHEMA))


def reconcile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic job over every batch, correct its result, and return the tag sets that had drifted."""
    posts, prior = tables.posts(prepare(spark), data_dir), tables.prior_state(spark, data_dir)
    store = StateStore(spark, new_run_dir(spark, "reconcile"))
    apply_batches(spark, posts, store, prior)
    found = reconcile(posts, store, prior)
    return drift(prior, prior) if found is None else found
