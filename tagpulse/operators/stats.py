"""Per-tag-set statistics: totals, derived rates, merges, upserts and patches.

State rows carry ``tag_key`` and five 64-bit counters (``STATE_FIELDS``):
the SUM of first-answer latencies, answered, unanswered, and the sliding-window
in-time and missed counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import SLA_MS
from tagpulse.operators.ranking import global_row_number
from tagpulse.sources.tables import STAT_FIELDS, STATE_FIELDS


def tag_stats(responses: DataFrame) -> DataFrame:
    """Totals per tag set from question responses; window counters start at 0."""
    return responses.groupBy("tag_key").agg(
        F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("bigint").alias("total_latency_ms"),
        F.count_if(F.col("is_answered")).cast("bigint").alias("answered"),
        F.count_if(~F.col("is_answered")).cast("bigint").alias("unanswered"),
        F.lit(0).cast("bigint").alias("window_in_time"),
        F.lit(0).cast("bigint").alias("window_missed"),
    )


def average_response(state: DataFrame) -> DataFrame:
    """Average first-answer time in ms and minutes; NULL when nothing was answered."""
    ms = F.try_divide(F.col("total_latency_ms").cast("double"), F.col("answered").cast("double"))
    ms = F.when(F.col("answered") != 0, ms)
    return state.select("tag_key", ms.alias("avg_response_ms"), (ms / 60000.0).alias("avg_response_min"))


def answer_probability(state: DataFrame) -> DataFrame:
    """Chance of an answer within the SLA over the window, and its truncated percentage."""
    inn, miss = F.col("window_in_time"), F.col("window_missed")
    d = inn + miss
    prob = F.when(d != 0, inn.cast("double") / d.cast("double"))
    pct = F.when(d != 0, F.expr("(window_in_time * 100) div (window_in_time + window_missed)"))
    return state.select("tag_key", prob.alias("probability"), pct.cast("bigint").alias("percent"))


def merge_stats(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Counter-by-counter sum by exact key; a missing side counts 0."""
    both = stored.select("tag_key", *STATE_FIELDS).unionByName(added.select("tag_key", *STATE_FIELDS))
    return both.groupBy("tag_key").agg(*[F.sum(c).cast("bigint").alias(c) for c in STATE_FIELDS])


def upsert_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keys in ``new`` take all counters from it; other stored keys stay as they are."""
    new = new.select("tag_key", *STATE_FIELDS)
    kept = stored.select("tag_key", *STATE_FIELDS).join(new.select("tag_key"), "tag_key", "left_anti")
    return kept.unionByName(new)


def apply_stat_patches(stored: DataFrame, patches: DataFrame) -> DataFrame:
    """Set single counters of stored rows (``tags`` + ``STAT_FIELDS``) from keyed patches.

    A patch applies when its key and field name match exactly and its value is
    not NULL; per key and field the latest ``patched_at`` wins, ties to the
    highest ``patch_id``. Unknown keys and fields change nothing.
    """
    usable = patches.where(F.col("field").isin(*STAT_FIELDS) & F.col("value").isNotNull())
    latest = usable.groupBy("tag_key", "field").agg(
        F.max_by("value", F.struct("patched_at", "patch_id")).alias("value")
    )
    wide = latest.groupBy("tag_key").pivot("field", STAT_FIELDS).agg(F.first("value"))
    wide = wide.select(F.col("tag_key").alias("tags"), *[F.col(c).alias(f"_p_{c}") for c in STAT_FIELDS])
    joined = stored.join(wide, "tags", "left")
    return joined.select(
        "tags", *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast("bigint").alias(c) for c in STAT_FIELDS]
    )


def fastest_tag_sets(stats: DataFrame) -> DataFrame:
    """Tag sets ranked by average first-answer time (NULLs last, then key)."""
    avg = F.when(F.col("answered") != 0, F.col("total_latency_ms").cast("double") / F.col("answered").cast("double"))
    base = stats.select("tag_key", "answered", "unanswered", avg.alias("avg_response_ms"))
    return global_row_number(base, [F.col("avg_response_ms").asc_nulls_last(), F.col("tag_key").asc()])


def tag_dashboard(responses: DataFrame, audience: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """One row per tag set: counts, average latency, in-time rate and distinct answerers."""
    lat = F.col("latency_ms")
    per_key = responses.groupBy("tag_key").agg(
        F.count("*").alias("questions"),
        F.count_if(F.col("is_answered")).alias("answered"),
        F.sum(lat).alias("_lat"),
        F.count_if(lat <= sla_ms).alias("in_time"),
    )
    avg = F.when(F.col("answered") != 0, F.col("_lat").cast("double") / F.col("answered").cast("double"))
    return per_key.join(audience, "tag_key", "left").select(
        "tag_key",
        F.col("questions").cast("bigint"),
        F.col("answered").cast("bigint"),
        avg.alias("avg_response_ms"),
        F.col("in_time").cast("bigint"),
        (F.col("in_time").cast("double") / F.col("questions").cast("double")).alias("in_time_rate"),
        F.coalesce(F.col("audience"), F.lit(0)).cast("bigint").alias("audience"),
    )


def batch_manifest(posts: DataFrame) -> DataFrame:
    """Per batch: last post time, next free post id and row count, over all rows."""
    return posts.groupBy("batch_end").agg(
        F.max("created_at").alias("last_created_at"),
        (F.max("post_id") + 1).cast("bigint").alias("next_post_id"),
        F.count("*").cast("bigint").alias("row_count"),
    )


def zero_state(keys: DataFrame) -> DataFrame:
    """State rows with all counters 0 for the given ``tag_key`` rows."""
    return keys.select("tag_key", *[F.lit(0).cast("bigint").alias(c) for c in STATE_FIELDS])


def sum_states(*parts: DataFrame) -> DataFrame:
    """Sum any number of state-shaped frames by key (missing columns count 0)."""
    filled = [
        p.select("tag_key", *[(F.col(c) if c in p.columns else F.lit(0)).cast("bigint").alias(c) for c in STATE_FIELDS])
        for p in parts
    ]
    both = reduce(DataFrame.unionByName, filled)
    return both.groupBy("tag_key").agg(*[F.sum(c).cast("bigint").alias(c) for c in STATE_FIELDS])
