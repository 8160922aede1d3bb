"""The periodic job's counters over the post history, batch by batch.

The query functions here compute the batch walk in closed form over the whole
log (see ``tagpulse.operators.walk``). ``tagpulse.plans.update`` runs the same
logic as a job that writes versioned state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import advice as A
from tagpulse.operators import responses as R
from tagpulse.operators import walk as W
from tagpulse.session import new_run_dir, prepare
from tagpulse.sources import tables
from tagpulse.sources.store import VERSION_COLUMN, StateStore


class HistoryWalk:
    """The batch walk of one post log, built once and shared by the queries below."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.posts = tables.posts(spark, data_dir)
        self.calendar = W.batch_calendar(self.posts)
        self.batches = W.calendar_frame(spark, self.calendar).select("batch_end")
        self.walk = W.carry_forward_responses(self.posts)

    def slots(self) -> DataFrame:
        return W.slot_counts(self.walk, self.batches)

    def lifetime(self) -> DataFrame:
        return W.lifetime_delta(self.walk)

    def window_delta(self) -> DataFrame:
        leave = W.leave_batches(self.spark, self.calendar, self.calendar, W.WINDOW_SECONDS)
        return W.window_delta(self.slots(), leave)

    def windows(self, ends: list[int] | None = None) -> DataFrame:
        members = W.window_members(self.spark, self.calendar, self.calendar if ends is None else ends, W.WINDOW_SECONDS)
        return W.window_sums(self.slots(), members)

    def final_state(self) -> DataFrame:
        base = tables.prior_state(self.spark, self.data_dir)
        last = self.calendar[-1:] if self.calendar else []
        return W.final_state(base, self.lifetime(), self.windows(last), self.slots())

    def history(self) -> DataFrame:
        base = tables.prior_state(self.spark, self.data_dir)
        return W.state_history(self.spark, base, self.lifetime(), self.window_delta(), self.calendar)


def carry_forward_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses as the periodic job observes them, batch by batch.

    Each question is stored once, with the batches between which it was open:
    the open questions after a batch are those with ``first_batch`` up to it and
    no ``answered_batch`` up to it.
    """
    w = W.carry_forward_responses(tables.posts(prepare(spark), data_dir))
    out = f"{new_run_dir(spark, 'carry_forward')}/questions"
    w = w.select("question_id", "tag_key", "asked_at", "first_batch", "answered_batch", "first_answer_id", "latency_ms")
    w.write.parquet(out)
    return spark.read.schema(w.schema).parquet(out)


def slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counters of each daily slot (answered within ten minutes, and missed) and return them."""
    history = HistoryWalk(spark, data_dir)
    store = StateStore(spark, new_run_dir(spark, "slot_counts"))
    run_id = store.new_run_id()
    store.write("slots", history.slots().select("tag_key", "in_time", "missed", F.unix_micros("slot_end").alias(VERSION_COLUMN)), run_id)
    store.commit([("slots", slot) for slot in history.calendar], run_id)
    stored = store.read_run("slots", run_id, "tag_key string, in_time bigint, missed bigint")
    return stored.select(F.timestamp_micros(F.col(VERSION_COLUMN)).alias("slot_end"), "tag_key", "in_time", "missed")


def lifetime_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and tag set: change to the latency sum, answered and unanswered counts."""
    return HistoryWalk(spark, data_dir).lifetime()


def window_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and tag set: entering slot minus the slots leaving the two-slot window."""
    return HistoryWalk(spark, data_dir).window_delta()


def sliding_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window of two daily slots: in-time and missed totals and the answer chance."""
    return W.sliding_sla(HistoryWalk(spark, data_dir).windows())


def answer_chance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the shown chance of an answer within ten minutes came true, per percentage shown."""
    history = HistoryWalk(spark, data_dir)
    return A.chance_backtest(R.question_responses(history.posts), history.windows(), history.calendar)


def incremental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics after folding in every batch (computed, no files written)."""
    return HistoryWalk(spark, data_dir).final_state()


def stats_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics after each batch (computed, no files written)."""
    return HistoryWalk(spark, data_dir).history()


