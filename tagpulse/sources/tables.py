"""Load the forum's Parquet tables with stable, explicit column lists.

Each loader selects named columns so the scan reads only what a query uses
(Catalyst prunes further) and casts counters to 64-bit where the stored type
is narrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS_COLUMNS = ["post_id", "post_type", "parent_id", "created_at", "tags", "user_id", "batch_end"]

STAT_FIELDS = ["ave_time", "no_aws", "no_no_aws", "part_aws_in_num", "part_aws_no_in_num"]
"""Counter columns of stored statistics, in stored order."""

STATE_FIELDS = ["total_latency_ms", "answered", "unanswered", "window_in_time", "window_missed"]
"""Our names for the same counters: a latency SUM, answered, unanswered, window in-time, window missed."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post log: one row per arrival of a post (copies included)."""
    return load(spark, data_dir, "posts").select(*POSTS_COLUMNS)


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "post_lines").select("file_name", "line")


def forum_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forum_export")


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tag_vocabulary").select("tag_name")


def prior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics with counters widened to 64-bit."""
    df = load(spark, data_dir, "prior_stats")
    return df.select("tags", *[F.col(c).cast("bigint").alias(c) for c in STAT_FIELDS])


def prior_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics under our names: ``tag_key`` and the five ``STATE_FIELDS``."""
    return stored_to_state(prior_stats(spark, data_dir))


def stored_to_state(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("tags").alias("tag_key"),
        *[F.col(s).cast("bigint").alias(d) for s, d in zip(STAT_FIELDS, STATE_FIELDS)],
    )


def stat_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stat_patches").select("patch_id", "tag_key", "field", "value", "patched_at")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "search_requests").select("request_id", "requested_at", "user_id", "query_text")


def explore_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "explore_requests").select(
        "request_id", "requested_at", "start_key", "sample_size", "size", "min_doc_count"
    )


def compare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "compare_requests").select("request_id", "requested_at", "source_key", "target_key")
