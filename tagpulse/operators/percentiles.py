"""Exact percentiles and waiting times of large groups.

A popular tag set can hold a large part of all rows. So its values are counted
per hour first, and only the hour that holds the answer is looked into: no task
sees more of a group than one hour of it, or one row for each hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import DAY_SECONDS
from tagpulse.functions.times import latency_ms

HOUR_MS = 3_600_000


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float], width: int = HOUR_MS) -> DataFrame:
    """``keys`` and one column per entry of ``shares``: the percentile, interpolated between neighbours.

    Null values are left out; a group of nulls only has no row.
    """
    block = F.floor(F.col(value) / width).alias("block")
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, block, F.col(value).alias("value")).agg(F.count("*").alias("n"))

    group = Window.partitionBy(*keys)
    blocks = counted.groupBy(*keys, "block").agg(F.sum("n").alias("held"))
    blocks = blocks.withColumn("total", F.sum("held").over(group)).withColumn("before", F.sum("held").over(group.orderBy("block")) - F.col("held"))
    place = {name: F.lit(share) * (F.col("total") - 1) for name, share in shares.items()}
    holds = [(F.col("before") <= F.ceil(at)) & (F.col("before") + F.col("held") > F.floor(at)) for at in place.values()]
    near = counted.join(blocks.where(reduce(Column.__or__, holds)).drop("held"), [*keys, "block"])

    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "block").orderBy("value"))
    near = near.withColumn("upto", upto)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("value")))

    found = near.groupBy(*keys, "total").agg(
        *[value_at(F.floor(at)).alias(f"low_{name}") for name, at in place.items()],
        *[value_at(F.ceil(at)).alias(f"high_{name}") for name, at in place.items()],
    )
    between = {name: at - F.floor(at) for name, at in place.items()}
    return found.select(*keys, *[((1 - part) * F.col(f"low_{name}") + part * F.col(f"high_{name}")).alias(name) for name, part in between.items()])


def expected_wait(responses: DataFrame, now: Column, width: int = HOUR_MS) -> DataFrame:
    """Per tag set, how long questions really wait for an answer, counting those still open at ``now``.

    This is the product-limit estimate: at each wait, the share of the questions
    that waited at least as long and were answered then is taken off. An average
    over answered questions alone would look too good.
    """
    wait = F.coalesce("latency_ms", latency_ms("asked_at", now)).alias("wait")
    counted = responses.select("tag_key", "latency_ms", wait).groupBy("tag_key", F.floor(F.col("wait") / width).alias("block"), "wait")
    counted = counted.agg(F.count("latency_ms").alias("answered"), F.count("*").alias("questions"))

    tag, in_block = Window.partitionBy("tag_key"), Window.partitionBy("tag_key", "block")
    blocks = counted.groupBy("tag_key", "block").agg(F.sum("questions").alias("held"))
    later = F.sum("held").over(tag.orderBy(F.desc("block"))) - F.col("held")
    waited = F.col("later") + F.sum("questions").over(in_block.orderBy(F.desc("wait")))
    stay = counted.join(blocks.select("tag_key", "block", later.alias("later")), ["tag_key", "block"])
    stay = stay.withColumn("stay", 1 - F.col("answered") / waited)

    per_block = stay.groupBy("tag_key", "block").agg(
        F.sum("questions").alias("questions"),
        F.sum("answered").alias("answered"),
        F.product("stay").alias("stay_block"),
        F.product(F.when(F.col("wait") <= DAY_SECONDS * 1000, F.col("stay"))).alias("stay_day"),
    )
    totals = per_block.groupBy("tag_key").agg(
        F.sum("questions").alias("questions"),
        F.sum("answered").alias("answered"),
        (1 - F.coalesce(F.product("stay_day"), F.lit(1.0))).alias("day_chance"),
    )
    half = 0.5 + 1e-9
    until = tag.orderBy("block")
    before = F.coalesce(F.product("stay_block").over(until.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    middle = per_block.select("tag_key", "block", "stay_block", before.alias("before"))
    middle = middle.where((F.col("before") > half) & (F.col("before") * F.col("stay_block") <= half)).drop("stay_block")
    waiting = F.col("before") * F.product("stay").over(in_block.orderBy("wait"))
    median = stay.join(middle, ["tag_key", "block"]).withColumn("waiting", waiting).where((F.col("waiting") <= half) & (F.col("answered") > 0))
    median = median.groupBy("tag_key").agg(F.min("wait").alias("median_wait_ms"))
    return totals.join(median, "tag_key", "left").select("tag_key", "questions", "answered", "median_wait_ms", "day_chance")
