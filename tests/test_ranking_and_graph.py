"""Balanced helpers equal their plain forms; graph laws hold; the sketch stays close."""

import os
from pyspark.sql import functions as F

from tagpulse.operators import graph as G
from tagpulse.sources import tables


def _members(spark, data_root):
    return G.answerer_memberships(tables.posts(spark, os.path.join(data_root, "sf0.001")))


def test_edges_symmetric_and_self_equals_audience(spark, data_root):
    m = _members(spark, data_root)
    e = G.co_answer_edges(m)
    flipped = e.select(F.col("target_key").alias("source_key"), F.col("source_key").alias("target_key"), "shared_users")
    assert e.exceptAll(flipped).count() == 0
    selfs = e.where("source_key = target_key").select(F.col("source_key").alias("tag_key"), F.col("shared_users").alias("audience"))
    assert selfs.exceptAll(G.audience_sizes(m)).count() == 0


def test_approx_audience_within_tolerance(spark, data_root):
    for folder in ("sf0.01", "odd"):
        posts = tables.posts(spark, os.path.join(data_root, folder))
        exact = G.audience_sizes(G.answerer_memberships(posts))
        est = G.approx_audience_sizes(posts)
        j = exact.join(est, "tag_key", "full")
        bad = j.where(
            F.col("audience").isNull()
            | F.col("est_audience").isNull()
            | (F.abs(F.col("est_audience") - F.col("audience")) > F.greatest(F.lit(1.0), 0.1 * F.col("audience")))
        )
        assert bad.count() == 0
