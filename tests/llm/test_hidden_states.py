import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.hidden_states import Model, expected_counts, log10_likelihood, score_texts, with_filler


def small_model():
    random = np.random.default_rng(1)
    emits = random.random((5, 3))
    steps = random.random((3, 3))
    return Model(np.array([0.5, 0.3, 0.2]), steps / steps.sum(axis=1, keepdims=True), with_filler(emits / emits.sum(axis=0)))


def packed(symbols):
    return np.array(symbols, "<u2").tobytes()


def test_likelihood_equals_the_sum_over_all_paths():
    model = small_model()
    for length in (1, 2, 5):
        symbols = list(np.random.default_rng(length).integers(0, 5, length))
        total = 0.0
        for path in product(range(3), repeat=length):
            chance = model.start[path[0]] * model.emits[symbols[0], path[0]]
            for t in range(1, length):
                chance *= model.steps[path[t - 1], path[t]] * model.emits[symbols[t], path[t]]
            total += chance
        assert log10_likelihood(model, [packed(symbols)])[0] == pytest.approx(math.log10(total))


def test_long_texts_equal_the_plain_recursion():
    model, symbols = small_model(), np.random.default_rng(2).integers(0, 5, 1_000)
    state, total = model.start * model.emits[symbols[0]], 0.0
    for symbol in symbols[1:]:
        total += math.log10(state.sum())
        state = (state / state.sum()) @ model.steps * model.emits[symbol]
    total += math.log10(state.sum())
    scores = log10_likelihood(model, [packed(symbols[:3]), packed(symbols), packed(symbols[:64])])
    assert scores[1] == pytest.approx(total)


def test_expected_counts_add_up():
    symbols = [np.random.default_rng(n).integers(0, 5, n) for n in (1, 64, 130)]
    start, steps, emits = np.split(expected_counts(small_model(), [packed(s) for s in symbols]), [3, 12])
    assert start.sum() == pytest.approx(3, rel=1e-4)
    assert emits.sum() == pytest.approx(195, rel=1e-4)
    assert emits.reshape(5, 3).sum(axis=1) == pytest.approx(np.bincount(np.concatenate(symbols), minlength=5), rel=1e-4)


def test_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows = score_texts(docs).collect()
    texts = {row.doc_id: [*(row.text or "").encode().lower().split(), b"\n"] for row in docs.collect()}
    counts: dict[bytes, int] = {}
    for row in rows:
        for word in [] if row.held_out else texts[row.doc_id]:
            counts[word] = counts.get(word, 0) + 1
    tokens = sum(counts.values())
    for row in rows:
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (tokens + 0.5 * (len(counts) + 1))) for w in texts[row.doc_id])
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(texts[row.doc_id]), tokens)
        assert row.n_known == sum(w in counts for w in texts[row.doc_id])
    held = [row for row in rows if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_odd_rows(odd_docs, no_docs):
    scored = score_texts(odd_docs.withColumn("held_out", F.lit(False)), rounds=1)
    assert scored.filter("score < 0 and n_tokens >= 1").count() == odd_docs.count()
    assert score_texts(odd_docs.withColumn("held_out", F.lit(True)), rounds=1).filter("n_known = 0").count() == odd_docs.count()
    assert score_texts(no_docs.withColumn("held_out", F.lit(False)), rounds=1).count() == 0
