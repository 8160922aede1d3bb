"""Find the best matches of many requests in an index of weighted terms.

A request matches every tag set that has one of its terms, so there are far more
matches than requests and tag sets, and they are never shuffled. Requests are dealt
into blocks and tag sets into ranges; one task scores one block against one range and
returns the best few of each request as packed lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.shared_users import BLOCKS, largest

POSTINGS_PER_TASK = 4_000_000
REQUESTS_PER_TASK = 200_000
"""What one task holds at most (apart from uneven hashing)."""

SCORE_UNIT = 1_000_000
"""Scores are whole numbers of millionths, so that equal ones tie."""

_FOUND = "terms array<string>, key_nos array<int>, scores array<bigint>"


Posting = tuple[np.ndarray, np.ndarray, float]
"""The tag sets that have a term, in ascending order, their weights, and the largest weight."""


def _scores_of(found: np.ndarray, met: list[Posting], n_terms: int) -> np.ndarray:
    """Scores of the given tag sets."""
    total, times = np.zeros(len(found)), np.zeros(len(found), np.int64)
    for keys, weights, _ in met:
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        has = keys[at] == found
        total += weights[at] * has
        times += has
    return np.floor(total * times / n_terms * SCORE_UNIT + 0.5).astype(np.int64)


def _score(terms: list[str], postings: dict[str, Posting], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best tag sets for one set of terms, best first, and their scores.

    Tag sets with the rarest terms are scored first. Those that have only the other
    terms are left out as soon as even the largest weights could not bring them among the best.
    """
    met = [postings[term] for term in terms if term in postings]
    rarest = sorted(met, key=lambda posting: len(posting[0]))
    found, scores, best = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    for taken, (keys, _, _) in enumerate(rarest, 1):
        new = np.setdiff1d(keys, found, assume_unique=True) if taken > 1 else keys
        found, scores = np.concatenate([found, new]), np.concatenate([scores, _scores_of(new, met, len(terms))])
        if taken > 1:
            by_key = np.argsort(found)
            found, scores = found[by_key], scores[by_key]
        best = largest(found, scores, k)
        rest = rarest[taken:]
        # One unit more than the bound, since sums are rounded.
        if len(best) == k and scores[best].min() > sum(top for _, _, top in rest) * len(rest) / len(terms) * SCORE_UNIT + 1:
            break
    best = best[np.lexsort((found[best], -scores[best]))]
    return found[best], scores[best]


def _lists(arrays: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, kind), *arrays]).astype(kind)))


def _score_block(requests: pa.Table, index: pa.Table, k: int) -> pa.Table:
    postings = {}
    for row, term in enumerate(index["term"].to_pylist()):
        keys, weights = index["key_nos"][row].values.to_numpy(), index["weights"][row].values.to_numpy()
        order = np.argsort(keys)
        postings[term] = keys[order], weights[order], float(weights.max())
    asked, key_nos, scores = [], [], []
    for terms in requests["terms"].to_pylist():
        found, score = _score(terms, postings, k)
        if len(found):
            asked.append(terms), key_nos.append(found), scores.append(score)
    return pa.table({"terms": pa.array(asked, pa.list_(pa.string())), "key_nos": _lists(key_nos, np.int32), "scores": _lists(scores, np.int64)})


def best_matches(requests: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``request_id, rank, key_no, score``: the ``k`` best tag sets of each request, equal ones by number.

    ``requests`` has ``request_id`` and distinct ``terms`` (at least one), ``index`` has
    ``term, key_no, weight``. A score is the sum of the weights of the terms found, times the
    share of terms found. Requests with the same terms are scored once.
    """
    requests = requests.select("request_id", F.array_sort("terms").alias("terms"))
    ranges = index.count() // POSTINGS_PER_TASK + 1
    blocks = max(-(-BLOCKS // ranges), requests.count() // REQUESTS_PER_TASK + 1)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_b")
    every_range = F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("_r")
    postings = index.groupBy("term", F.pmod("key_no", F.lit(ranges)).cast("int").alias("_r")).agg(F.collect_list(F.struct("key_no", "weight")).alias("_p"))
    postings = postings.select("term", "_r", F.col("_p.key_no").alias("key_nos"), F.col("_p.weight").alias("weights"), every_block)
    # A fixed number: the rows are few for the work they cause, and would otherwise be merged into one task.
    tasks = 2 * blocks * ranges
    asked = requests.select("terms").distinct().select("terms", F.pmod(F.xxhash64("terms"), F.lit(blocks)).cast("int").alias("_b"), every_range)
    left = asked.repartition(tasks, "_b", "_r").groupBy("_b", "_r")
    right = postings.repartition(tasks, "_b", "_r").groupBy("_b", "_r")

    def scored(block: pa.Table, index: pa.Table) -> pa.Table:
        return _score_block(block, index, k)

    found = left.cogroup(right).applyInArrow(scored, _FOUND)
    hits = F.arrays_zip(F.transform("scores", lambda s: -s).alias("less"), F.col("key_nos").alias("key_no"))
    found = found.select("terms", hits.alias("hits"))
    if ranges > 1:
        found = found.groupBy("terms").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))
    found = requests.join(found, "terms").select("request_id", F.posexplode("hits").alias("at", "hit"))
    return found.select(
        "request_id", (F.col("at") + 1).alias("rank"), "hit.key_no", (-F.col("hit.less") / F.lit(float(SCORE_UNIT))).alias("score")
    )
