"""Answer times kept current as posts stream in, at a cost that follows the new posts.

Which copy of a post counts, and which answer is first, can change with any
later row. So every row counts, however late, and three kinds of tables of a
``StateStore`` hold what is needed to correct a result:

* ``copies``  - the copy of each post that counts, by range of post ids;
* ``threads`` - each valid question and its valid answers, by range of question ids;
* results     - what a job derives from the threads, by the same ranges.

The version of a table is its range of ids: a delivery writes the ranges that
it touches anew, and all others stay as they are. The tables of one delivery
become visible together, and delivering rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.keys import tag_key
from tagpulse.operators.posts import is_valid_answer, is_valid_question
from tagpulse.sources.ledger import RANGE_BITS, id_range
from tagpulse.sources.store import VERSION_COLUMN, StateStore

COPIES_SCHEMA = (
    "post_id bigint, question_id bigint, created_at timestamp, tag_key string, user_id bigint, batch_end timestamp, "
    "is_new boolean, old_question_id bigint"
)
"""``question_id`` is null for invalid posts, ``tag_key`` for all but questions.

``is_new``: the copy came with the delivery that wrote the row; the copy it replaced belonged to ``old_question_id``.
"""

THREADS_SCHEMA = "question_id bigint, post_id bigint, created_at timestamp, tag_key string, user_id bigint, batch_end timestamp"

Derive = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ThreadResult:
    """A result that is derived range by range.

    ``derive`` takes questions (``question_id, tag_key, asked_at, first_batch, v``) and answers
    (``answer_id, parent_id, answered_at, user_id, first_batch``) and returns rows with ``v``.
    """

    kind: str
    schema: str
    derive: Derive


def arriving_copies(rows: DataFrame) -> DataFrame:
    """Streamed posts as rows of ``copies``; several copies of a post may remain."""
    return rows.select(
        "post_id",
        F.when(is_valid_question(), F.col("post_id")).when(is_valid_answer(), F.col("parent_id")).alias("question_id"),
        "created_at",
        F.when(is_valid_question(), tag_key("tags")).alias("tag_key"),
        "user_id",
        "batch_end",
        F.lit(True).alias("is_new"),
    )


def counting_copies(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The earliest copy of each post; of copies from the same batch, the known one stays."""
    both = known.withColumn("is_new", F.lit(False)).unionByName(arrived)
    values = ["question_id", "created_at", "tag_key", "user_id", "batch_end", "is_new"]
    best = F.min_by(F.struct(*values), F.struct("batch_end", "is_new")).alias("best")
    old = F.max(F.when(~F.col("is_new"), F.col("question_id"))).alias("old_question_id")
    return both.groupBy("post_id").agg(best, old).select("post_id", *[f"best.{c}" for c in values], "old_question_id")


def changed_threads(known: DataFrame, changed: DataFrame) -> DataFrame:
    """Threads after the posts in ``changed`` (rows of ``copies``) left their old thread and joined their new one."""
    left = changed.select(F.col("old_question_id").alias("question_id"), "post_id").where("question_id is not null")
    joined = changed.where("question_id is not null").select("question_id", "post_id", "created_at", "tag_key", "user_id", "batch_end")
    return known.join(left, ["question_id", "post_id"], "left_anti").unionByName(joined)


def _ranges(ids: DataFrame) -> list[int]:
    """The distinct values of a column of range numbers: one for each 2 ** bits ids."""
    return [row[0] for row in ids.distinct().collect() if row[0] is not None]


def fold_in(store: StateStore, rows: DataFrame, result: ThreadResult, bits: int = RANGE_BITS) -> None:
    """Take one delivery of posts into the tables, reading and writing only the ranges of ids that it touches.

    A store keeps one result: only threads that change are derived again.
    """
    run_id = store.new_run_id()
    touched = _ranges(rows.select(id_range("post_id", bits)))
    if not touched:
        return
    known = store.read_many("copies", touched, COPIES_SCHEMA).drop(VERSION_COLUMN, "old_question_id")
    copies = counting_copies(known, arriving_copies(rows))
    store.write("copies", copies.withColumn(VERSION_COLUMN, id_range("post_id", bits)), run_id)

    changed = store.read_run("copies", run_id, COPIES_SCHEMA).where("is_new").drop(VERSION_COLUMN)
    askers = changed.select(F.explode(F.array("question_id", "old_question_id")).alias("question_id"))
    moved = _ranges(askers.select(id_range("question_id", bits)))
    if moved:
        threads = changed_threads(store.read_many("threads", moved, THREADS_SCHEMA).drop(VERSION_COLUMN), changed)
        store.write("threads", threads.withColumn(VERSION_COLUMN, id_range("question_id", bits)), run_id)
        threads = store.read_run("threads", run_id, THREADS_SCHEMA)
        threads = threads.withColumnRenamed("batch_end", "first_batch")
        questions = threads.where("tag_key is not null").withColumnRenamed("created_at", "asked_at").drop("post_id", "user_id")
        answers = threads.where("tag_key is null").drop("tag_key", VERSION_COLUMN)
        answers = answers.withColumnsRenamed({"post_id": "answer_id", "question_id": "parent_id", "created_at": "answered_at"})
        store.write(result.kind, result.derive(questions, answers), run_id)
    store.commit([("copies", v) for v in touched] + [(kind, v) for kind in ("threads", result.kind) for v in moved], run_id)


def current(store: StateStore, result: ThreadResult) -> DataFrame:
    """The result over all deliveries so far."""
    return store.read_many(result.kind, store.versions(result.kind), result.schema).drop(VERSION_COLUMN)
