"""Look up facts about very many keys (words, windows of words) block by block.

Rows for each key would be far more costly to shuffle than the texts they come
from. So documents are dealt into blocks of a few megabytes. A block asks about
each of its distinct keys once, in one packed array per bucket of keys; a
bucket gathers the arrays of all blocks, and answers with one value per key in
the same order. A key that a third of all documents hold costs one entry per
block, not one per document, and no key's documents ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.words import in_small_batches

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20

ASKS = "block long, bucket long, keys binary, values binary"
ANSWERS = "block long, bucket long, answers binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a ``block`` number each, and the number of buckets for their keys.

    Both counts grow with the text; small inputs still get one of each per task.
    """
    docs = in_small_batches(docs)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(tasks, total // BLOCK_BYTES + 1)
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))), max(tasks, total // BUCKET_BYTES + 1)


def ask(block: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the block's keys (sorted, distinct) and what it tells about each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    found, starts = np.unique(bucket, return_index=True)
    pieces = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
    return pa.table(
        {
            "block": pa.array([block] * len(found), pa.int64()),
            "bucket": pa.array(found.astype(np.int64)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()),
            "values": pa.array([values[a:b].tobytes() for a, b in pieces], pa.binary()),
        }
    )


def gather(table: pa.Table, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All of a bucket's asks: distinct keys, each ask's place among them, and the values told."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    values = np.frombuffer(b"".join(table.column("values").to_pylist()), dtype)
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, values


def answer(table: pa.Table, answers: np.ndarray) -> pa.Table:
    """Return one answer per key to each block that asked."""
    sizes = [len(keys) // 8 for keys in table.column("keys").to_pylist()]
    ends = np.cumsum(sizes)
    packed = [answers[end - size : end].tobytes() for size, end in zip(sizes, ends)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "answers": pa.array(packed, pa.binary())})


def answers_in_order(table: pa.Table, dtype: np.dtype | str) -> np.ndarray:
    """A block's answers in the order of its sorted keys."""
    rows = table.select(["bucket", "answers"]).sort_by("bucket")
    return np.frombuffer(b"".join(rows.column("answers").to_pylist()), dtype)


def ask_all(blocks: DataFrame, question: Callable[[pa.Table], pa.Table], reply: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Answers to what each block asks about its own documents."""
    return blocks.groupBy("block").applyInArrow(question, ASKS).groupBy("bucket").applyInArrow(reply, ANSWERS)
