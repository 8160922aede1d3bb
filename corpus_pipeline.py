"""Prepare a corpus for training: filter, deduplicate, mix and tokenise ``documents``.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last one returns the token ids. Between stages the
documents are written to the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.byte_pairs import encode_documents
from tagpulse.llm.mixing import mix_sources, repeat_documents
from tagpulse.llm.near_duplicates import one_per_group
from tagpulse.llm.quality_rules import judge_quality
from tagpulse.llm.repeated_spans import remove_repeated_spans
from tagpulse.llm.tables import written
from tagpulse.sources.tables import load


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, load(spark, data_dir, "labels")).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return one_per_group(docs)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; texts left without words go."""
    left = remove_repeated_spans(docs).filter("n_words > n_removed")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return repeat_documents(mix_sources(docs)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, with ``n_tokens``."""
    encoded = encode_documents(docs).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated spans", drop_repeated_spans),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
