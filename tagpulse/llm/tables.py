"""Intermediate tables in the shared folder, and the bounded training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.session import written

__all__ = ["fold", "labelled_sample", "written"]


def fold(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, label), the same ones on each run.

    They are the first by a hash of the id, so they are spread evenly over the
    labelled rows. Only a classifier's training uses this sample.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label is not null and doc_id is not null")
    chosen = known.dropDuplicates(["doc_id"]).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The chosen ids are few by construction, so the texts need not be shuffled to meet them.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
