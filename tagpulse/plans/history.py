"""Queries over the whole post history: responses, totals and derived rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import advice as A
from tagpulse.operators import graph as G
from tagpulse.operators import percentiles
from tagpulse.operators import posts as P
from tagpulse.operators import responses as R
from tagpulse.operators import stats as S
from tagpulse.session import new_run_dir, prepare, written
from tagpulse.sources import tables
from tagpulse.sources.forum_export import normalize_export
from tagpulse.sources.post_log import format_post_line, write_post_log_text


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.posts(prepare(spark), data_dir)


def question_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid question with its first answer and absolute latency."""
    return R.question_responses(_posts(spark, data_dir))


def first_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest valid answer per parent id, whether or not the question exists."""
    return R.first_answers(P.valid_answers(_posts(spark, data_dir)))


def classify_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid question labelled in_time, late or unanswered against the 10-minute SLA."""
    return R.classify_sla(question_responses(spark, data_dir))


def invalid_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the rows that statistics ignore, with the first failing check, to a quarantine table; return it."""
    out = out or f"{new_run_dir(spark, 'invalid_posts')}/quarantine"
    rows = P.invalid_posts(_posts(spark, data_dir))
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: last post time, next free post id and row count."""
    return S.batch_manifest(_posts(spark, data_dir))


def pending_questions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write valid questions that nobody answered as lines of the post log, for later retries; return them."""
    posts = _posts(spark, data_dir)
    pending = written(R.pending_questions(posts, R.question_responses(posts)), "pending")
    lines = format_post_line(pending.withColumn("parent_id", F.lit(None).cast("bigint")))
    write_post_log_text(lines, out or f"{new_run_dir(spark, 'pending_questions')}/lines")
    return pending


def tag_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile time to first answer per tag set, next to the average they correct."""
    return R.latency_percentiles(question_responses(spark, data_dir))


def answerer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who makes tag sets fast: answers, first answers and median response time per answerer."""
    posts = _posts(spark, data_dir)
    return R.answerer_activity(P.valid_questions(posts), P.valid_answers(posts))


def tag_set_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions asked and answered in time per tag set and day, to see whether a tag set is getting faster."""
    return R.tag_set_trend(question_responses(spark, data_dir))


def expected_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a question with a tag set will really wait, counting the questions that are still open."""
    posts = _posts(spark, data_dir)
    valid = P.dedupe_posts(posts).where(P.is_valid_question() | P.is_valid_answer())
    return percentiles.expected_wait(R.question_responses(posts), valid.agg(F.max("created_at")).scalar())


def added_tag_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which one tag to add to a tag set for quicker answers: the ten-minute answer rate with and without it."""
    return A.added_tag_gain(question_responses(spark, data_dir))


def route_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unanswered question, up to six people who most often answered its tag set first."""
    posts = _posts(spark, data_dir)
    return A.route_open_questions(P.valid_questions(posts), P.valid_answers(posts))


def bootstrap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag-set totals of the whole history (no files written)."""
    return S.tag_stats(question_responses(spark, data_dir))


def fastest_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag set ranked by average time to first answer."""
    return S.fastest_tag_sets(bootstrap_totals(spark, data_dir))


def tag_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, average latency, in-time rate and distinct answerers per tag set."""
    posts = _posts(spark, data_dir)
    audience = G.audience_sizes(G.answerer_memberships(posts))
    return S.tag_dashboard(R.question_responses(posts), audience)


def _export_posts(export: DataFrame) -> DataFrame:
    return normalize_export(export).withColumn("batch_end", F.timestamp_seconds(F.lit(0)))


def export_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag-set totals computed from a forum export instead of the post log."""
    return S.tag_stats(R.question_responses(_export_posts(tables.forum_export(prepare(spark), data_dir))))


def accepted_times_of_export(export: DataFrame) -> DataFrame:
    """Whether fast answers are good ones: time to the first and to the accepted answer per tag set."""
    # Text files are parsed once, and the bodies of posts are left behind.
    fields = ("id", "post_type_id", "accepted_answer_id", "parent_id", "creation_date", "owner_user_id", "tags")
    export = written(export.select(*fields), "export")
    posts = _export_posts(export)
    accepted = export.where("accepted_answer_id <> 0").select(F.col("id").alias("question_id"), F.col("accepted_answer_id").alias("answer_id"))
    return R.accepted_answer_times(P.valid_questions(posts), P.valid_answers(posts), accepted.distinct())


def accepted_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``accepted_times_of_export`` for the stored export table."""
    return accepted_times_of_export(tables.forum_export(prepare(spark), data_dir))


def average_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average first-answer time per stored tag set, from the stored latency sum."""
    return S.average_response(tables.prior_state(prepare(spark), data_dir))


def answer_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chance of an answer within ten minutes, from the window counters."""
    return S.answer_probability(tables.prior_state(prepare(spark), data_dir))


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics plus the history's totals, counter by counter (no files written)."""
    return S.merge_stats(tables.prior_state(prepare(spark), data_dir), bootstrap_totals(spark, data_dir))


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics with every key the history produces replaced (no files written)."""
    return S.upsert_stats(tables.prior_state(prepare(spark), data_dir), bootstrap_totals(spark, data_dir))


def apply_stat_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics with keyed manual single-field updates applied."""
    prepare(spark)
    return S.apply_stat_patches(tables.prior_stats(spark, data_dir), tables.stat_patches(spark, data_dir))
