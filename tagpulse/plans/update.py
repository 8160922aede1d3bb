"""The periodic update job: fold daily batches into versioned statistics.

State lives in a ``StateStore``, shared with the bootstrap job. For every batch
end ``b`` a run writes:

* ``stats`` - the full statistics after ``b`` (tag_key + five counters);
* ``slots`` - the slot counters of ``b`` (in time, missed), keyed by slot end;
* what the ledger of posts needs (``tagpulse.sources.ledger``): the posts first
  seen at ``b`` and the questions answered at ``b``. So the questions open after
  any batch can be told, but each is stored once, however long it stays open.

A run starts from the latest complete ``stats`` version before its first
batch (or from the given prior statistics), so rerunning a batch starts from
the version before it and yields the same versions. Of the past it reads only
the posts that its batches repeat or answer, and the questions asked within the
last period. All batches of a run are computed together as set operations (no
loop over batches) and committed after every file is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import DAY_SECONDS, SLA_MS
from tagpulse.operators import walk as W
from tagpulse.operators.posts import dedupe_posts
from tagpulse.session import new_run_dir, prepare, small_tasks
from tagpulse.sources import tables
from tagpulse.sources.ledger import FOLDERS, KINDS, SEEN_SCHEMA, PostLedger, as_questions, closing_tables, seen_posts
from tagpulse.sources.post_log import pending_lines, read_pending_lines, write_post_log_text
from tagpulse.sources.store import VERSION_COLUMN, StateStore
from tagpulse.sources.tables import STATE_FIELDS

SLOTS_SCHEMA = "tag_key string, in_time bigint, missed bigint"
STATS_SCHEMA = "tag_key string, " + ", ".join(f"{c} bigint" for c in STATE_FIELDS)


def _us(col: str) -> F.Column:
    return F.unix_micros(F.col(col))


def apply_batches(
    spark: SparkSession,
    posts: DataFrame,
    store: StateStore,
    prior_state: DataFrame,
    window_s: int = W.WINDOW_SECONDS,
    period_s: int = DAY_SECONDS,
    sla_ms: int = SLA_MS,
    pending_text: bool = False,
) -> list[int]:
    """Apply every batch in ``posts`` after the latest version before them; return the versions written.

    By default the ledger finds the open questions that matter to the batches.
    With ``pending_text``, open questions travel as post-log text instead: those
    left by the batch before this run are read back, and those open after each
    batch of it are written.
    """
    sizes = W.batch_sizes(posts)
    v0 = store.latest_before("stats", min(sizes)) if sizes else None
    versions = [b for b in sizes if v0 is None or b > v0]
    if versions:
        with small_tasks(spark, sum(sizes.values())):
            _write_versions(spark, posts, store, prior_state, v0, versions, window_s, period_s, sla_ms, pending_text)
    return versions


def _write_versions(
    spark: SparkSession,
    posts: DataFrame,
    store: StateStore,
    prior_state: DataFrame,
    v0: int | None,
    versions: list[int],
    window_s: int,
    period_s: int,
    sla_ms: int,
    pending_text: bool,
) -> None:
    """Write and commit ``versions``, which follow the stored version ``v0`` (None: ``prior_state``)."""
    run_id = store.new_run_id()

    # Posts first seen in this run decide their own validity; for older ids the ledger does.
    arrived = posts if v0 is None else posts.where(F.unix_micros("batch_end") > F.lit(v0))
    fresh, known = seen_posts(dedupe_posts(arrived)), None
    if v0 is None:
        start = prior_state.select("tag_key", *STATE_FIELDS)
    else:
        start = store.read("stats", v0, STATS_SCHEMA).drop(VERSION_COLUMN)
        ledger = PostLedger(store, v0)
        known = ledger.posts(arrived, "post_id")
        fresh = fresh.join(known.select("post_id"), "post_id", "left_anti")
    store.write("seen", fresh, run_id, FOLDERS["seen"])
    fresh = store.read_run("seen", run_id, SEEN_SCHEMA, f", {FOLDERS['seen']} bigint")
    answers = (fresh if known is None else fresh.unionByName(known)).where(F.col("parent_id").isNotNull())
    deliveries = arrived.select("post_id", "batch_end").distinct().join(answers, "post_id").select(
        F.col("post_id").alias("answer_id"), "parent_id", F.col("created_at").alias("answered_at"), "batch_end"
    )
    questions = as_questions(fresh).drop("ids").withColumn("first_batch", F.timestamp_micros(VERSION_COLUMN)).drop(VERSION_COLUMN)
    if v0 is not None:
        if pending_text:
            waiting = read_pending(store, v0)
        else:
            waiting = ledger.open_questions(deliveries, versions[0] - period_s * 1_000_000, versions[-1])
            waiting = waiting.withColumn("first_batch", F.timestamp_micros(F.lit(v0)))
        questions = questions.unionByName(waiting)

    walk = W.walk_responses(questions, deliveries, carry=("user_id",)).checkpoint(eager=True)
    batches = W.calendar_frame(spark, versions).select("batch_end")
    lifetime = W.lifetime_delta(walk)
    if v0 is not None:
        lifetime = lifetime.where(F.unix_micros("slot_end") > F.lit(v0))
    store.write("slots", W.slot_counts(walk, batches, sla_ms, period_s).withColumn(VERSION_COLUMN, _us("slot_end")).drop("slot_end"), run_id)

    def by_slot(slots: DataFrame) -> DataFrame:
        return slots.select(F.timestamp_micros(F.col(VERSION_COLUMN)).alias("slot_end"), "tag_key", "in_time", "missed")

    new_slots = by_slot(store.read_run("slots", run_id, SLOTS_SCHEMA))
    old_slot_ends = [] if v0 is None else [s for s in store.versions("slots") if v0 - window_s * 1_000_000 < s <= v0]
    old_slots = by_slot(store.read_many("slots", old_slot_ends, SLOTS_SCHEMA))
    leaving = W.leave_batches(spark, old_slot_ends + versions, versions, window_s)
    window = W.window_delta(new_slots, leaving, old_slots)
    history = W.state_history(spark, start, lifetime, window, versions)

    answered = walk.where(F.col("answered_batch").isNotNull()).select("question_id", _us("answered_batch").alias(VERSION_COLUMN))
    stats = history.select("tag_key", *STATE_FIELDS, _us("version").alias(VERSION_COLUMN))
    kinds, texts = ["stats", "slots", *KINDS], []
    if pending_text:
        kinds.append("pending_text")
        texts.append(lambda: write_pending(store, open_after_each(spark, walk, versions), run_id))
    store.write_all({"stats": stats, **closing_tables(fresh, answered)}, run_id, *texts, **FOLDERS)
    store.commit([(kind, v) for v in versions for kind in kinds], run_id)


def open_after_each(spark: SparkSession, walk: DataFrame, versions: list[int]) -> DataFrame:
    """The questions of a run once for each batch (``v``) after which they were open."""
    batches = W.calendar_frame(spark, versions)
    opened = F.broadcast(batches.select(F.col("batch_end").alias("first_batch"), F.col("ordinal").alias("opened")))
    closed = F.broadcast(batches.select(F.col("batch_end").alias("answered_batch"), F.col("ordinal").alias("closed")))
    first, last = F.coalesce("opened", F.lit(0)), F.coalesce(F.col("closed") - 1, F.lit(len(versions) - 1))
    held = walk.join(opened, "first_batch", "left").join(closed, "answered_batch", "left").where(first <= last)
    after = F.slice(F.array(*map(F.lit, versions)), first + 1, last - first + 1)
    return held.select("question_id", "tag_key", "asked_at", "user_id", "first_batch", F.explode(after).alias(VERSION_COLUMN))


def write_pending(store: StateStore, questions: DataFrame, run_id: str) -> None:
    """Write open questions (with ``v``) as post-log text, one folder per version and first batch."""
    write_post_log_text(pending_lines(questions, keep=(VERSION_COLUMN,)), store.run_path("pending_text", run_id))


def read_pending(store: StateStore, version: int) -> DataFrame:
    """The questions that were open after a version, from the text its run wrote."""
    path = store.run_path("pending_text", store.versions("pending_text")[version])
    lines = store.spark.read.schema(f"line string, {VERSION_COLUMN} long, slot_name string").text(path).where(F.col(VERSION_COLUMN) == version)
    return read_pending_lines(lines.select(F.col("slot_name").alias("file_name"), "line"))


def read_versions(store: StateStore, versions: list[int]) -> DataFrame:
    """Stored statistics of the given versions, with ``version`` as a timestamp."""
    df = store.read_many("stats", versions, STATS_SCHEMA)
    return df.select(F.timestamp_micros(F.col(VERSION_COLUMN)).alias("version"), "tag_key", *STATE_FIELDS)


def _run(spark: SparkSession, data_dir: str) -> tuple[StateStore, list[int]]:
    prepare(spark)
    store = StateStore(spark, new_run_dir(spark, "periodic_update"))
    versions = apply_batches(spark, tables.posts(spark, data_dir), store, tables.prior_state(spark, data_dir))
    return store, versions


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic job over every batch from the stored statistics; return the last version."""
    store, versions = _run(spark, data_dir)
    if not versions:
        return tables.prior_state(spark, data_dir)
    return read_versions(store, versions[-1:]).drop("version")


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic job; return every written version of the statistics."""
    store, versions = _run(spark, data_dir)
    return read_versions(store, versions)
