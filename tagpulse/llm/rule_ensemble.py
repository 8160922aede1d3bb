"""Score quality with a sparse set of rules that runs as plain column expressions.

The paths of small boosted trees over text statistics become rules such as
"few symbols and long lines". A lasso logistic regression gives most of them
the weight 0; the rest are compiled into one Spark expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.text_stats import SHARES, with_text_stats
from tagpulse.llm.tables import labelled_sample
from tagpulse.llm.trees import Tree, boosted_trees

Rule = tuple[tuple[int, bool, float], ...]
"""Conditions (feature, whether it must be at most the threshold, threshold), all of which must hold."""


def rules_of(tree: Tree) -> list[Rule]:
    """One rule for each node below the root: the conditions on the way to it."""
    rules: list[Rule] = []

    def walk(node: int, path: Rule) -> None:
        if path:
            rules.append(path)
        if tree.feature[node] >= 0:
            condition = int(tree.feature[node]), float(tree.threshold[node])
            walk(tree.left[node], (*path, (condition[0], True, condition[1])))
            walk(tree.right[node], (*path, (condition[0], False, condition[1])))

    walk(0, ())
    return rules


def holds(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(and_, [(rows[:, f] <= t) == at_most for f, at_most, t in rule])


def lasso_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights by accelerated proximal gradient steps."""
    n = len(labels)
    design = np.column_stack([np.ones(n), inputs])
    rate = 4 * n / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    shrink = np.full(len(weights), rate * penalty)
    shrink[0] = 0
    for step in range(1, steps + 1):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - labels) / n
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead, weights = new + (step - 1) / (step + 2) * (new - weights), new
    return float(weights[0]), weights[1:]


def learn_rules(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.002) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules; no rows give a score of one half."""
    if not len(rows):
        return 0.0, []
    _, trees = boosted_trees(rows, labels, np.zeros(rows.shape[1]), trees=30)
    rules = list(dict.fromkeys(rule for tree in trees for rule in rules_of(tree)))
    if not rules:
        share = np.clip(labels.mean(), 0.01, 0.99)
        return float(np.log(share / (1 - share))), []
    inputs = np.column_stack([holds(rule, rows) for rule in rules]).astype(float)
    intercept, weights = lasso_logistic(inputs, labels, penalty)
    return intercept, [(float(w), rule) for w, rule in zip(weights, rules) if w != 0]


def rule_column(rule: Rule) -> Column:
    return reduce(and_, [F.col(SHARES[f]) <= t if at_most else F.col(SHARES[f]) > t for f, at_most, t in rule])


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """All columns of ``docs`` with text statistics, ``score`` (0 to 1, higher is better) and ``predicted``.

    The rules learn from at most ``training_rows`` rows of ``labelled`` that
    ``labels.quality`` marks. Null and empty texts are scored like any other.
    """
    sample = with_text_stats(labelled_sample(labelled, labels, "quality", training_rows)).select("label", *SHARES).toPandas()
    intercept, rules = learn_rules(sample[SHARES].to_numpy(float), sample["label"].to_numpy(float))
    # The weights are summed as an array: one long chain of additions would be too deep to compile.
    parts = F.array(F.lit(intercept), *[F.when(rule_column(rule), F.lit(weight)).otherwise(F.lit(0.0)) for weight, rule in rules])
    total = F.aggregate(parts, F.lit(0.0), lambda sum_so_far, part: sum_so_far + part)
    scored = with_text_stats(docs.drop("score", "predicted")).withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
