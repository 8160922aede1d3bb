"""Every post that the statistics jobs have seen, written once and found again by id.

A batch repeats old posts, answers old questions, and leaves others open. To
look them up, a job must not read its whole past. So three tables of a
``StateStore`` hold it in folders that a later batch can pick from:

* ``seen``     - each post with what its earliest copy says, by range of ids;
* ``asked``    - each valid question once more, by day of asking;
* ``answered`` - ids of questions at the batch that answered them, by range of ids.

The questions open after any batch are those seen by then and not yet answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse import DAY_SECONDS
from tagpulse.functions.keys import tag_key
from tagpulse.operators.posts import is_valid_answer, is_valid_question
from tagpulse.sources.store import VERSION_COLUMN, StateStore

SEEN_SCHEMA = "post_id bigint, parent_id bigint, created_at timestamp, tag_key string, user_id bigint"
"""``parent_id`` is set for valid answers only, ``tag_key`` for valid questions only."""

ASKED_SCHEMA = "question_id bigint, tag_key string, asked_at timestamp, user_id bigint"
ANSWERED_SCHEMA = "question_id bigint"

RANGE_BITS = 20
"""A range holds 2 ** 20 ids."""

MOST_RANGES = 10_000
"""If a batch touches more ranges than this, all are read: naming them would not pay."""

KINDS = ("seen", "asked", "answered")
FOLDERS = {"seen": "ids", "asked": "day", "answered": "ids"}


def id_range(post_id: Column | str, bits: int = RANGE_BITS) -> Column:
    return F.shiftright(post_id, bits).cast("bigint")


def day_of(time: Column | str) -> Column:
    return F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("bigint")


def seen_posts(earliest: DataFrame) -> DataFrame:
    """Ledger rows of posts (one row per id), with ``v`` from their ``batch_end``."""
    return earliest.select(
        "post_id",
        F.when(is_valid_answer(), F.col("parent_id")).alias("parent_id"),
        "created_at",
        F.when(is_valid_question(), tag_key("tags")).alias("tag_key"),
        "user_id",
        F.unix_micros("batch_end").alias(VERSION_COLUMN),
        id_range("post_id").alias("ids"),
    )


def as_questions(seen: DataFrame) -> DataFrame:
    """``question_id, tag_key, asked_at, user_id`` and the remaining columns of the valid questions among ledger rows."""
    return seen.where("tag_key is not null").drop("parent_id").withColumnsRenamed({"post_id": "question_id", "created_at": "asked_at"})


def closing_tables(seen: DataFrame, answered: DataFrame) -> dict[str, DataFrame]:
    """The tables ``asked`` and ``answered`` of a run; ``answered`` has ``question_id`` and ``v``."""
    asked = as_questions(seen).drop("ids").withColumn("day", day_of("asked_at"))
    return {"asked": asked, "answered": answered.withColumn("ids", id_range("question_id"))}


class PostLedger:
    """The ledger as it was after version ``upto``."""

    def __init__(self, store: StateStore, upto: int):
        self.store, self.upto = store, upto

    def _read(self, kind: str, schema: str) -> DataFrame:
        versions = [v for v in self.store.versions(kind) if v <= self.upto]
        return self.store.read_many(kind, versions, schema, f", {FOLDERS[kind]} bigint")

    def _in_ranges_of(self, table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
        rows = ids.select(id_range(column).alias("ids")).distinct().limit(MOST_RANGES + 1).collect()
        return table if len(rows) > MOST_RANGES else table.where(F.col("ids").isin([row["ids"] for row in rows if row["ids"] is not None]))

    def posts(self, ids: DataFrame, column: str) -> DataFrame:
        """Ledger rows of the posts named in a column, from the files of their id ranges."""
        near = self._in_ranges_of(self._read("seen", SEEN_SCHEMA), ids, column)
        return near.join(ids.select(F.col(column).alias("post_id")), "post_id", "left_semi")

    def open_questions(self, parents: DataFrame, since: int, until: int) -> DataFrame:
        """Open questions that ``parents.parent_id`` names, or that were asked between two times (in microseconds)."""
        named = as_questions(self.posts(parents, "parent_id")).drop(VERSION_COLUMN, "ids")
        days = F.col("day").between(*[t // (DAY_SECONDS * 1_000_000) for t in (since, until)])
        recent = self._read("asked", ASKED_SCHEMA).where(days).drop(VERSION_COLUMN, "day")
        found = named.unionByName(recent).dropDuplicates(["question_id"])
        closed = self._in_ranges_of(self._read("answered", ANSWERED_SCHEMA), found, "question_id")
        return found.join(closed, "question_id", "left_anti")

    def all_open_questions(self) -> DataFrame:
        """Every question that was open after version ``upto``."""
        asked = self._read("asked", ASKED_SCHEMA).drop(VERSION_COLUMN, "day")
        return asked.join(self._read("answered", ANSWERED_SCHEMA), "question_id", "left_anti")
