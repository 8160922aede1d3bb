"""The tag vocabulary: known tag names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.keys import trim_ws


def clean_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Distinct names with surrounding white space removed; empty names dropped; case kept."""
    name = trim_ws("tag_name")
    return vocabulary.select(name.alias("tag_name")).where(F.col("tag_name") != "").distinct()


def read_vocabulary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``TagName`` column of a vocabulary CSV with a header, wherever it stands."""
    df = spark.read.option("header", True).csv(path)
    return df.select(F.col("TagName").alias("tag_name"))
