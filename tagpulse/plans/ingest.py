"""Ingest and publish: raw post-log lines, forum exports and the text log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.session import new_run_dir, prepare
from tagpulse.sources import tables
from tagpulse.sources.forum_export import normalize_export
from tagpulse.sources.post_log import POSTS_SCHEMA, daily_lines, format_post_line, parse_post_lines, read_post_log_text, write_post_log_text


def ingest_post_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write typed posts by ``slot_end``, and refused lines with their reason, to ``out``; return the posts."""
    good, rejected = parse_post_lines(tables.post_lines(prepare(spark), data_dir))
    out = out or new_run_dir(spark, "ingest_post_log")
    good.write.partitionBy("slot_end").parquet(f"{out}/posts")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.schema(POSTS_SCHEMA).parquet(f"{out}/posts")


def rejected_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the post-log reader refuses, with the first failing check."""
    _, rejected = parse_post_lines(tables.post_lines(prepare(spark), data_dir))
    return rejected


def ingest_forum_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 22-field forum export normalised to typed posts."""
    return normalize_export(tables.forum_export(prepare(spark), data_dir))


def publish_post_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every posts row as a six-field log line to ``out``, one text folder per batch; return the lines."""
    lines = format_post_line(tables.posts(prepare(spark), data_dir))
    write_post_log_text(lines, out or f"{new_run_dir(spark, 'publish_post_log')}/lines")
    return lines


def export_as_post_log(spark: SparkSession, export: DataFrame, out: str | None = None) -> DataFrame:
    """Write an export to ``out`` as daily text batches of the post log; return the written lines.

    Posts that a line cannot carry go to ``out/refused`` with the reason.
    """
    out = out or new_run_dir(prepare(spark), "export_as_post_log")
    lines = daily_lines(normalize_export(export))
    write_post_log_text(lines.where("reason IS NULL").select("slot_name", "line"), f"{out}/lines")
    lines.where("reason IS NOT NULL").drop("slot_name", "line").write.parquet(f"{out}/refused")
    return read_post_log_text(spark, f"{out}/lines").select(F.col("file_name").alias("slot_name"), "line")


def export_to_post_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forum export as daily text batches, from which both statistics jobs can start."""
    return export_as_post_log(spark, tables.forum_export(prepare(spark), data_dir))
