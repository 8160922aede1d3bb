"""The periodic job's view of the log, batch by batch, computed in closed form.

The periodic job applies daily batches in ascending ``batch_end``. A question
is *open* from its first batch until a batch delivers an answer to it; answers
delivered before the question's first batch are never matched. Per batch ``b``:

* lifetime deltas: latency sum and answered count of questions answered at
  ``b``; unanswered delta = questions first seen at ``b`` minus questions
  answered at ``b`` (so the running sum is the number of open questions);
* slot counts: in time / late among questions answered at ``b``, plus open
  questions asked in ``[b - period, b)`` counted as missed;
* the window holds the slots in ``(b - window, b]``: a slot enters at its own
  batch and leaves at the first batch at or after ``slot + window``.

Instead of looping over batches, each quantity is one set-oriented plan over
the whole log. Only the batch calendar (one timestamp per batch) is collected
to the driver, to build tiny slot-to-batch mapping tables.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse import DAY_SECONDS, SLA_MS, WINDOW_SLOTS
from tagpulse.functions.times import latency_ms
from tagpulse.operators.posts import answer_deliveries, valid_questions
from tagpulse.operators.stats import sum_states
from tagpulse.sources.tables import STATE_FIELDS

_US = 1_000_000


def batch_sizes(posts: DataFrame) -> dict[int, int]:
    """Rows of each batch by its end in epoch microseconds, ascending (one small row per batch)."""
    rows = posts.groupBy(F.unix_micros("batch_end").alias("b")).agg(F.count("*").alias("n")).where(F.col("b").isNotNull()).collect()
    return dict(sorted((int(r["b"]), int(r["n"])) for r in rows))


def batch_calendar(posts: DataFrame) -> list[int]:
    """Distinct batch ends as sorted epoch microseconds."""
    return list(batch_sizes(posts))


def _ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def calendar_frame(spark: SparkSession, calendar: list[int]) -> DataFrame:
    """``batch_end, ordinal`` for each batch; a local relation sized by the calendar."""
    rows = [(b, i) for i, b in enumerate(calendar)] or [(0, -1)]
    df = spark.createDataFrame(rows, "b long, ordinal int").where(F.col("ordinal") >= 0)
    return df.select(_ts(F.col("b")).alias("batch_end"), "ordinal")


def walk_responses(questions: DataFrame, deliveries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per question: the first batch at or after its first batch that delivers an answer.

    ``questions``: question_id, tag_key, asked_at, first_batch.
    ``deliveries``: answer_id, parent_id, answered_at, batch_end (one row per answer per batch).
    Among the answers of that batch the earliest wins, ties to the lowest id.
    ``carry`` names further question columns to keep.
    """
    per_batch = deliveries.groupBy("parent_id", "batch_end").agg(
        F.min(F.struct("answered_at", "answer_id")).alias("_m")
    )
    joined = questions.join(per_batch, questions.question_id == per_batch.parent_id, "left")
    usable = F.when(
        F.col("batch_end") >= F.col("first_batch"),
        F.struct(F.col("batch_end"), F.col("_m.answered_at").alias("answered_at"), F.col("_m.answer_id").alias("answer_id")),
    )
    best = joined.groupBy("question_id", "tag_key", "asked_at", "first_batch", *carry).agg(F.min(usable).alias("_w"))
    return best.select(
        "question_id",
        "tag_key",
        "asked_at",
        "first_batch",
        *carry,
        F.col("_w.batch_end").alias("answered_batch"),
        F.col("_w.answer_id").alias("first_answer_id"),
        F.col("_w.answered_at").alias("answered_at"),
        latency_ms("asked_at", F.col("_w.answered_at")).alias("latency_ms"),
    )


def carry_forward_responses(posts: DataFrame) -> DataFrame:
    q = valid_questions(posts).select("question_id", "tag_key", "asked_at", "first_batch")
    return walk_responses(q, answer_deliveries(posts))


def _bucket(ts: Column, period_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(period_s * _US)).cast("long")


def slot_counts(
    walk: DataFrame, batches: DataFrame, sla_ms: int = SLA_MS, period_s: int = DAY_SECONDS
) -> DataFrame:
    """Per batch and tag set: answered in time, and missed (late, or still open for its slot).

    ``batches``: one ``batch_end`` row per batch at which open questions are counted
    (a daily batch adds one row, so it is always broadcast).
    The open-question test joins on a period bucket (an equi-join), then checks
    ``asked_at`` in ``[b - period, b)`` exactly.
    """
    lat = F.col("latency_ms")
    answered = (
        walk.where(F.col("answered_batch").isNotNull())
        .groupBy(F.col("answered_batch").alias("slot_end"), "tag_key")
        .agg(F.count_if(lat <= sla_ms).alias("in_time"), F.count_if(lat > sla_ms).alias("missed"))
    )
    b0 = _bucket(F.col("asked_at"), period_s)
    cand = walk.select(
        "tag_key", "asked_at", "first_batch", "answered_batch", F.explode(F.array(b0, b0 + 1)).alias("_bk")
    )
    cal = batches.select(F.col("batch_end").alias("slot_end"), _bucket(F.col("batch_end"), period_s).alias("_bk"))
    period = F.expr(f"INTERVAL {period_s} SECONDS")
    still_open = (
        cand.join(F.broadcast(cal), "_bk")
        .where(
            (F.col("asked_at") >= F.col("slot_end") - period)
            & (F.col("asked_at") < F.col("slot_end"))
            & (F.col("first_batch") <= F.col("slot_end"))
            & (F.col("answered_batch").isNull() | (F.col("answered_batch") > F.col("slot_end")))
        )
        .groupBy("slot_end", "tag_key")
        .agg(F.lit(0).cast("bigint").alias("in_time"), F.count("*").alias("missed"))
    )
    both = answered.unionByName(still_open)
    out = both.groupBy("slot_end", "tag_key").agg(
        F.sum("in_time").cast("bigint").alias("in_time"), F.sum("missed").cast("bigint").alias("missed")
    )
    return out.where((F.col("in_time") != 0) | (F.col("missed") != 0))


def lifetime_delta(walk: DataFrame) -> DataFrame:
    """Per batch and tag set: latency, answered and unanswered deltas (non-zero rows only)."""
    seen = walk.select(
        F.col("first_batch").alias("slot_end"),
        "tag_key",
        F.lit(0).cast("bigint").alias("latency_delta"),
        F.lit(0).cast("bigint").alias("answered_delta"),
        F.lit(1).cast("bigint").alias("unanswered_delta"),
    )
    answered = walk.where(F.col("answered_batch").isNotNull()).select(
        F.col("answered_batch").alias("slot_end"),
        "tag_key",
        F.col("latency_ms").cast("bigint").alias("latency_delta"),
        F.lit(1).cast("bigint").alias("answered_delta"),
        F.lit(-1).cast("bigint").alias("unanswered_delta"),
    )
    cols = ["latency_delta", "answered_delta", "unanswered_delta"]
    out = seen.unionByName(answered).groupBy("slot_end", "tag_key").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return out.where(" OR ".join(f"{c} != 0" for c in cols))


def _pairs_frame(spark: SparkSession, pairs: list[tuple[int, int]], a: str, b: str) -> DataFrame:
    rows = pairs or [(0, 0)]
    df = spark.createDataFrame(rows, f"{a} long, {b} long")
    if not pairs:
        df = df.where(F.lit(False))
    return df.select(_ts(F.col(a)).alias(a), _ts(F.col(b)).alias(b))


def leave_batches(spark: SparkSession, slots: list[int], calendar: list[int], window_s: int) -> DataFrame:
    """``slot_end -> leave_batch``: the first batch at or after slot + window."""
    pairs = []
    for s in slots:
        i = bisect_left(calendar, s + window_s * _US)
        if i < len(calendar):
            pairs.append((s, calendar[i]))
    return _pairs_frame(spark, pairs, "slot_end", "leave_batch")


def window_members(spark: SparkSession, slots: list[int], ends: list[int], window_s: int) -> DataFrame:
    """``slot_end -> window_end`` for every window end e with slot in (e - window, e]."""
    pairs = []
    ss = sorted(slots)
    for e in ends:
        lo = bisect_right(ss, e - window_s * _US)
        hi = bisect_right(ss, e)
        pairs.extend((s, e) for s in ss[lo:hi])
    return _pairs_frame(spark, pairs, "slot_end", "window_end")


def window_delta(slots: DataFrame, leave: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Per batch and tag set: entering slot minus the slots leaving at that batch.

    Slots of ``held`` are in the window already, so they only leave it.
    """
    entering = slots.select("slot_end", "tag_key", F.col("in_time").alias("d_in"), F.col("missed").alias("d_miss"))
    inside = slots if held is None else slots.unionByName(held)
    leaving = inside.join(F.broadcast(leave), "slot_end").select(
        F.col("leave_batch").alias("slot_end"), "tag_key", (-F.col("in_time")).alias("d_in"), (-F.col("missed")).alias("d_miss")
    )
    return (
        entering.unionByName(leaving)
        .groupBy("slot_end", "tag_key")
        .agg(F.sum("d_in").cast("bigint").alias("delta_in_time"), F.sum("d_miss").cast("bigint").alias("delta_missed"))
    )


def window_sums(slots: DataFrame, members: DataFrame) -> DataFrame:
    """``window_end, tag_key, window_in_time, window_missed`` summed over each window's slots."""
    return (
        slots.join(F.broadcast(members), "slot_end")
        .groupBy("window_end", "tag_key")
        .agg(F.sum("in_time").cast("bigint").alias("window_in_time"), F.sum("missed").cast("bigint").alias("window_missed"))
    )


def sliding_sla(window: DataFrame) -> DataFrame:
    d = F.col("window_in_time") + F.col("window_missed")
    prob = F.when(d != 0, F.col("window_in_time").cast("double") / d.cast("double"))
    return window.select("window_end", "tag_key", "window_in_time", "window_missed", prob.alias("probability"))


def final_state(base: DataFrame, lifetime: DataFrame, last_window: DataFrame, slot_keys: DataFrame) -> DataFrame:
    """State after the last batch: base + all lifetime deltas + the last window's sums.

    ``base`` is the starting state with the window sums it already holds removed.
    """
    life = lifetime.select(
        "tag_key",
        F.col("latency_delta").alias("total_latency_ms"),
        F.col("answered_delta").alias("answered"),
        F.col("unanswered_delta").alias("unanswered"),
    )
    win = last_window.select("tag_key", "window_in_time", "window_missed")
    return sum_states(base, life, win, slot_keys.select("tag_key"))


def state_history(
    spark: SparkSession, start: DataFrame, lifetime: DataFrame, window: DataFrame, versions: list[int]
) -> DataFrame:
    """State after every batch in ``versions`` (epoch micros, ascending).

    ``lifetime`` and ``window`` hold the changes that each batch makes. A key appears from
    its first change (keys of ``start`` from the first version) and stays in every later
    version. Counters are running sums of the changes; a state is repeated for the batches
    until the next change only after they are summed, so no step holds all versions of many keys.
    """
    cal = calendar_frame(spark, versions)
    life = lifetime.select(
        "tag_key",
        F.col("slot_end").alias("batch_end"),
        F.col("latency_delta").alias("total_latency_ms"),
        F.col("answered_delta").alias("answered"),
        F.col("unanswered_delta").alias("unanswered"),
    )
    win = window.select(
        "tag_key", F.col("slot_end").alias("batch_end"), F.col("delta_in_time").alias("window_in_time"), F.col("delta_missed").alias("window_missed")
    )
    changes = life.unionByName(win, allowMissingColumns=True).join(F.broadcast(cal), "batch_end").drop("batch_end")
    changes = start.select("tag_key", *STATE_FIELDS, F.lit(0).alias("ordinal")).unionByName(changes).fillna(0, subset=STATE_FIELDS)
    changes = changes.groupBy("tag_key", "ordinal").agg(*[F.sum(c).cast("bigint").alias(c) for c in STATE_FIELDS])
    by_key = Window.partitionBy("tag_key").orderBy("ordinal")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.lead("ordinal").over(by_key), F.lit(len(versions))) - 1
    states = changes.select("tag_key", "ordinal", last.alias("last"), *[F.sum(c).over(upto).cast("bigint").alias(c) for c in STATE_FIELDS])
    after = states.select("tag_key", *STATE_FIELDS, F.explode(F.sequence("ordinal", "last")).alias("ordinal"))
    return after.join(F.broadcast(cal), "ordinal").select(F.col("batch_end").alias("version"), "tag_key", *STATE_FIELDS)


WINDOW_SECONDS = WINDOW_SLOTS * DAY_SECONDS
