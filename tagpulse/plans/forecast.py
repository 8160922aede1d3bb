"""Estimate the chance of an answer in time, also for tag sets that nobody has used before.

A logistic regression over single tags learns from questions before a cut, so a
new combination is judged by its tags. Questions with the same tag set are
counted first: training reads one row per tag set and outcome.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import SLA_MS
from tagpulse.operators.posts import answers_among, dedupe_posts, questions_among
from tagpulse.operators.responses import responses_from
from tagpulse.session import new_run_dir, prepare, written
from tagpulse.sources import tables

TAG_SLOTS = 2**16
"""Tags are told apart by a hash of this many values."""

CAUTION = 100.0
"""A tag's weight is held back as if by this many questions, so rare tags say little."""

FORECAST_DAYS = 6


def _in_time(questions: DataFrame, answers: DataFrame, sla_ms: int) -> DataFrame:
    single = F.array_distinct(F.array_remove(F.array_compact("tags"), "")).alias("single_tags")
    in_time = F.coalesce(F.col("latency_ms") <= sla_ms, F.lit(False)).alias("in_time")
    return responses_from(questions, answers, ("tags",)).select("question_id", "tag_key", single, in_time)


def learn_chances(labelled: DataFrame) -> PipelineModel | None:
    """A model of ``in_time`` from ``single_tags``; None if there is nothing to learn from."""
    counted = labelled.groupBy("tag_key", F.col("in_time").cast("double").alias("label")).agg(
        F.first("single_tags").alias("single_tags"), F.count("*").cast("double").alias("questions")
    )
    counted = written(counted, "forecast")
    total = counted.agg(F.sum("questions")).first()[0]
    if not total:
        return None
    tags = HashingTF(numFeatures=TAG_SLOTS, binary=True, inputCol="single_tags", outputCol="features")
    regression = LogisticRegression(weightCol="questions", regParam=CAUTION / total, standardization=False, tol=1e-4)
    return PipelineModel([tags, regression.fit(tags.transform(counted))])


def forecast_answer_chance(spark: SparkSession, data_dir: str, sla_ms: int = SLA_MS) -> DataFrame:
    """Learn from questions before the last days, save the model, and forecast each question since."""
    # Written once, since the cut, the training and the forecast read the posts in turn.
    firsts = written(dedupe_posts(tables.posts(prepare(spark), data_dir)), "forecast")
    questions, answers = questions_among(firsts), answers_among(firsts)
    last_day = F.date_trunc("day", F.max("asked_at"))
    cut = F.lit(questions.agg(last_day - F.make_dt_interval(F.lit(FORECAST_DAYS))).first()[0]).cast("timestamp")
    model = learn_chances(_in_time(questions.where(F.col("asked_at") < cut), answers.where(F.col("answered_at") < cut), sla_ms))
    asked = _in_time(questions.where(F.col("asked_at") >= cut), answers, sla_ms)
    if model is None:
        return asked.select("question_id", "tag_key", F.lit(0.5).alias("chance"), "in_time")
    path = f"{new_run_dir(spark, 'forecast')}/model"
    model.save(path)
    chance = vector_to_array("probability")[1].alias("chance")
    return PipelineModel.load(path).transform(asked).select("question_id", "tag_key", chance, "in_time")
