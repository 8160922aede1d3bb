"""Keep the answerer profiles current as batches arrive, and tell how audiences grow.

An answerer belongs to a tag set's audience from the first batch by which a
question with that tag set and the answer to it are both known, whichever came
first. What a batch changes is found through the threads that it touches
(``tagpulse.sources.threads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import graph as G
from tagpulse.operators.walk import batch_calendar
from tagpulse.session import new_run_dir, prepare
from tagpulse.sources import tables
from tagpulse.sources.store import VERSION_COLUMN, StateStore
from tagpulse.sources.threads import ThreadResult, current, fold_in


def first_memberships(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per range of question ids: each answerer and tag set, with the batch ``since`` which both are known."""
    known = answers.where("user_id is not null").select(F.col("parent_id").alias("question_id"), "user_id", F.col("first_batch").alias("answer_batch"))
    since = F.min(F.greatest("first_batch", "answer_batch")).alias("since")
    return questions.join(known, "question_id").groupBy(VERSION_COLUMN, "user_id", "tag_key").agg(since)


MEMBERS = ThreadResult("members", "user_id bigint, tag_key string, since timestamp", first_memberships)


def refresh(posts: DataFrame, store: StateStore) -> DataFrame:
    """Fold batches into the stored profiles; return ``user_id, tag_key, since`` of all memberships so far.

    The store must have had all earlier batches. Any batch may come again, or late.
    """
    batches = batch_calendar(posts)
    fold_in(store, posts, MEMBERS)
    members = current(store, MEMBERS).groupBy("user_id", "tag_key").agg(F.min("since").alias("since"))
    if batches:
        version = max(batches[-1], store.latest("profiles") or 0)
        run_id = store.new_run_id()
        store.write("profiles", G.answerer_profiles(members).withColumn(VERSION_COLUMN, F.lit(version).cast("long")), run_id)
        store.commit([("profiles", version)], run_id)
    return members


def audience_growth(members: DataFrame) -> DataFrame:
    """Per batch and tag set with new answerers: how many are new, and the audience so far."""
    new = members.groupBy(F.col("since").alias("slot_end"), "tag_key").agg(F.count("*").alias("new_answerers"))
    return new.withColumn("audience", F.sum("new_answerers").over(Window.partitionBy("tag_key").orderBy("slot_end")))


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored profiles up to the last batch; return how each tag set's audience grew."""
    posts = tables.posts(prepare(spark), data_dir)
    return audience_growth(refresh(posts, StateStore(spark, new_run_dir(spark, "profiles"))))
