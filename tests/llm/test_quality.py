import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.quality_rules import judge_quality
from tagpulse.llm.rule_ensemble import score_quality
from tagpulse.llm.tables import fold
from tagpulse.llm.text_stats import COUNTS, with_text_stats
from tagpulse.llm.trees import boosted_score, boosted_trees


def counts_by_force(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    in_repeats = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(in_repeats)]


def test_counts_match_brute_force(make_docs, sentence):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(0, 60), 12) + "\n" + rng.choice(["a b\na b\n \n \n", "é|ß\x1cx #1 ", ""]) for _ in range(40)]
    texts += ["x y z " * 30, ""]
    for row in with_text_stats(make_docs(texts)).collect():
        assert [row[name] for name in COUNTS] == counts_by_force(texts[row.doc_id])


def test_scores_follow_the_given_directions():
    random_rows = np.random.default_rng(0)
    rows = random_rows.random((2_000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) + 0.2 * random_rows.random(2_000) > 0.7).astype(float)
    start, trees = boosted_trees(rows, labels, np.array([1, -1, 0]))
    steps = np.linspace(0, 1, 50)
    for other in rows[:40]:
        for feature, way in ((0, 1), (1, -1)):
            line = np.tile(other, (50, 1))
            line[:, feature] = steps
            assert (way * np.diff(boosted_score(line, start, trees)) >= -1e-12).all()


def accuracy(rows):
    """Area under the curve: how often a good text scores above a bad one."""
    good = np.array([row.score for row in rows if row.label == 1])
    bad = np.array([row.score for row in rows if row.label == 0])
    return float((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_quality(docs.filter(held_out), docs.filter(~held_out), labels)
    rows = scored.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").select("score", "label").collect()
    assert accuracy(rows) > 0.97
    judged = judge_quality(docs, labels.filter(~held_out)).filter(held_out)
    kept = judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    shares = {row.quality: row.share for row in kept}
    assert shares[1] > 0.95 and shares[0] < 0.2


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows(spark, odd_docs, no_docs, labelled):
    labels = spark.createDataFrame([(1, 0), (5, 1), (7, None), (99, 1)] if labelled else [], "doc_id long, quality int")
    rows = judge_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(not row.kept for row in rows if not (row.text or "").strip())
    scored = score_quality(odd_docs, odd_docs, labels)
    assert scored.filter("score between 0 and 1").count() == odd_docs.count()
    assert judge_quality(no_docs, labels).count() == score_quality(no_docs, no_docs, labels).count() == 0
