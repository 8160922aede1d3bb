"""Both statistics jobs in sequence, from landed text batches of the post log.

The first batch is bootstrapped; the periodic job folds in the later ones, a few
in each run. Questions that nobody has answered yet pass from run to run as
post-log text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.plans.bootstrap import run_bootstrap
from tagpulse.plans.update import STATS_SCHEMA, apply_batches, read_versions
from tagpulse.session import new_run_dir, prepare
from tagpulse.sources import tables
from tagpulse.sources.post_log import classify_lines
from tagpulse.sources.store import StateStore

LANDED_SCHEMA = "post_id bigint, post_type int, parent_id bigint, created_at timestamp, tags array<string>, user_id bigint, batch_end timestamp"

BATCHES_PER_RUN = 8
"""A run costs some seconds however small its batches are, so a backlog is folded in by several at a time."""


def land_lines(lines: DataFrame, out: str) -> list[int]:
    """Write posts of valid lines by batch, and refused lines with file name and reason; return the batches in order.

    A batch holds a post once: of lines that share an id, the lowest counts.
    A line whose file name is no batch end is refused with reason 'file'.
    """
    read = classify_lines(lines)
    reason = F.coalesce("reason", F.when(F.col("slot_end").isNull(), "file")).alias("reason")
    refused = read.select("file_name", "line", reason).where("reason is not null")
    refused.write.parquet(f"{out}/refused")
    fields = ["post_type", "parent_id", "created_at", "tags", "user_id"]
    posts = read.where("reason is null and slot_end is not null").withColumn("batch", F.unix_micros("slot_end"))
    posts = posts.groupBy("post_id", "batch").agg(F.min_by(F.struct(*fields, F.col("slot_end").alias("batch_end")), "line").alias("post"))
    posts = posts.select("post_id", "post.*", "batch")
    posts.hint("rebalance", F.col("batch")).write.partitionBy("batch").parquet(f"{out}/posts")
    return sorted(row["batch"] for row in landed(lines.sparkSession, out).select("batch").distinct().collect())


def landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{LANDED_SCHEMA}, batch long").parquet(f"{out}/posts")


def posts_of(spark: SparkSession, out: str, batches: list[int]) -> DataFrame:
    return landed(spark, out).where(F.col("batch").isin(batches)).drop("batch")


def replay_lines(spark: SparkSession, lines: DataFrame, out: str, batches_per_run: int = BATCHES_PER_RUN) -> tuple[StateStore, list[int]]:
    """Bootstrap the first batch and fold in the later ones, with empty statistics at first; return the batches."""
    batches, store = land_lines(lines, out), StateStore(spark, f"{out}/state")
    nothing = spark.createDataFrame([], STATS_SCHEMA)
    if batches:
        run_bootstrap(spark, posts_of(spark, out, batches[:1]), store)
    for start in range(1, len(batches), batches_per_run):
        apply_batches(spark, posts_of(spark, out, batches[start : start + batches_per_run]), store, nothing, pending_text=True)
    return store, batches


def replay_post_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Statistics after the last batch of the landed text log, batch by batch from nothing."""
    prepare(spark)
    out = out or new_run_dir(spark, "replay")
    store, batches = replay_lines(spark, tables.post_lines(spark, data_dir), out)
    return read_versions(store, batches[-1:]).drop("version")
