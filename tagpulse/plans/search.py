"""Search, exact lookup and key encodings over the stored statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import graph as G
from tagpulse.operators import search as Q
from tagpulse.operators import stats as S
from tagpulse.plans.audience import saved_members
from tagpulse.session import prepare, written
from tagpulse.sources import tables
from tagpulse.sources.vocabulary import clean_vocabulary


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.prior_state(prepare(spark), data_dir).select("tag_key")


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term statistics of the search index over stored tag keys."""
    return Q.tag_terms(_keys(spark, data_dir))


def _hits(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    keys = _keys(spark, data_dir)
    return Q.search_tag_sets(tables.search_requests(spark, data_dir), Q.tag_terms(keys), keys.count(), k)


def _with_rates(keys: DataFrame, state: DataFrame) -> DataFrame:
    avg = S.average_response(state).select("tag_key", "avg_response_ms")
    prob = S.answer_probability(state).select("tag_key", "probability")
    return keys.join(avg, "tag_key", "left").join(prob, "tag_key", "left")


def _scored(spark: SparkSession, data_dir: str, k: int = Q.SEARCH_HITS) -> DataFrame:
    return _with_rates(_hits(spark, data_dir, k), tables.prior_state(prepare(spark), data_dir))


def search_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scoring stored tag sets per search request, with their rates."""
    return _scored(spark, data_dir).select("request_id", "rank", "tag_key", "score", "avg_response_ms", "probability")


def best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top search hit per request."""
    return (
        _scored(spark, data_dir, k=1)
        .select("request_id", "tag_key", "score", "avg_response_ms", "probability")
    )


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search text turned into exact tag-set keys."""
    return Q.request_keys(tables.search_requests(prepare(spark), data_dir))


def vocabulary_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, distinct known tag names."""
    return clean_vocabulary(tables.tag_vocabulary(prepare(spark), data_dir))


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tokens per request that are not known tag names."""
    prepare(spark)
    return Q.unknown_tags(tables.search_requests(spark, data_dir), vocabulary_tags(spark, data_dir))


def lookup_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lookup of typed combinations in the stored statistics."""
    prepare(spark)
    return Q.lookup_tag_sets(
        tables.search_requests(spark, data_dir),
        vocabulary_tags(spark, data_dir),
        tables.prior_state(spark, data_dir),
    )


def corrected_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches with misspelt tags corrected to known ones, with the statistics of the corrected tag set."""
    state = tables.prior_state(prepare(spark), data_dir)
    asked = Q.corrected_keys(tables.search_requests(spark, data_dir), vocabulary_tags(spark, data_dir), state)
    stored = state.withColumn("found", F.lit(True)).select("tag_key", "found")
    out = _with_rates(asked.withColumnRenamed("corrected_key", "tag_key").join(stored, "tag_key", "left"), state)
    found = F.coalesce("found", F.lit(False)).alias("found")
    return out.select("request_id", F.col("tag_key").alias("corrected_key"), "edits", found, "avg_response_ms", "probability")


def graph_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys encoded as graph tokens and back, flagging keys that do not round-trip."""
    return Q.graph_terms(_keys(spark, data_dir))


def folded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose-match form of each stored key, with collision counts."""
    return Q.folded_keys(_keys(spark, data_dir))


def suggest_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, take the best hit, and suggest up to six alternatives with overlap and chances."""
    prepare(spark)
    # Saved, since several steps below read the seeds and would each search again.
    seeds = written(_hits(spark, data_dir, k=1).select("request_id", F.col("tag_key").alias("seed_key")), "seeds")
    members = saved_members(spark, data_dir)
    recs = G.alternatives(seeds, members)
    prob = S.answer_probability(tables.prior_state(spark, data_dir))
    out = G.with_overlap_and_chances(recs, members, prob)
    return out.select(
        "request_id",
        "rank",
        "seed_key",
        "alternative_key",
        "shared_users",
        "relevancy",
        "seed_probability",
        "alternative_probability",
    )
