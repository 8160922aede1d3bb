"""Searches return the best tag sets however the index and the requests are cut."""

import numpy as np

from tagpulse.operators import best_matches as B
from tagpulse.operators.search import search_tag_sets, tag_terms


def test_ranges_of_the_index_give_the_same_hits(spark, monkeypatch):
    keys = spark.createDataFrame([(f"java;x{n}",) for n in range(40)] + [("java",), ("python;java",)], "tag_key string")
    requests = spark.createDataFrame([(1, "Java"), (2, "java x7"), (3, "nothing"), (4, None), (5, "java")], "request_id bigint, query_text string")

    def hits():
        rows = search_tag_sets(requests, tag_terms(keys), 42, 3).collect()
        return sorted((r.request_id, r["rank"], r.tag_key, r.score) for r in rows)

    whole = hits()
    monkeypatch.setattr(B, "POSTINGS_PER_TASK", 20)
    assert hits() == whole
    assert [row[:3] for row in whole if row[0] == 1] == [(1, 1, "java"), (1, 2, "java;x0"), (1, 3, "java;x1")]
    assert [row[2] for row in whole if row[0] == 2][0] == "java;x7"
    assert [row[1:] for row in whole if row[0] == 5] == [row[1:] for row in whole if row[0] == 1]
    assert {row[0] for row in whole} == {1, 2, 5}


def test_tag_sets_that_cannot_win_are_not_scored(spark, monkeypatch):
    common, rare = np.arange(1, 1001, dtype=np.int32), np.array([7, 2000], np.int32)
    postings = {"java": (common, np.full(1000, 1.0), 1.0), "x7": (rare, np.array([5.0, 4.0]), 5.0)}
    scored, scores_of = [], B._scores_of
    monkeypatch.setattr(B, "_scores_of", lambda found, *rest: scored.append(len(found)) or scores_of(found, *rest))
    found, scores = B._score(["java", "x7"], postings, 1)
    assert (found.tolist(), scores.tolist(), sum(scored)) == ([7], [6 * B.SCORE_UNIT], 2)
    # Asked for more than the rare term has, the common one fills up by number.
    found, scores = B._score(["java", "x7"], postings, 4)
    assert found.tolist() == [7, 2000, 1, 2]
    assert scores.tolist() == [6_000_000, 2_000_000, 500_000, 500_000]
