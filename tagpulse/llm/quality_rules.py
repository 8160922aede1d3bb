"""Drop junk documents by fixed rules and by boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import labelled_sample
from tagpulse.llm.text_stats import SHARES, with_text_stats
from tagpulse.llm.trees import boosted_score, boosted_trees

ONLY_LOWERS = {"symbol_share", "duplicate_line_share", "repeat_share", "exclamation_share"}
"""More of these never makes a text better."""

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def judge_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000, least_score: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with text statistics, ``quality_score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated
    8-word windows. Other documents are kept if the trees give them a chance of
    at least ``least_score`` to be labelled good. The trees learn from at most
    ``training_rows`` labelled documents; without labels only the fixed rules
    decide. Null and empty texts fail.
    """
    sample = with_text_stats(labelled_sample(docs, labels, "quality", training_rows)).select("label", *SHARES).toPandas()
    directions = np.array([-1 if name in ONLY_LOWERS else 0 for name in SHARES])
    start, trees = boosted_trees(sample[SHARES].to_numpy(float), sample["label"].to_numpy(float), directions)

    scored = with_text_stats(docs.drop("base_failed", "kept"), quality_score=lambda rows: boosted_score(rows, start, trees))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= least_score))
