"""Write token sequences in training order as fixed-stride binary shards.

Encoded documents are packed into sequences of equal length. A keyed Feistel
permutation gives each sequence its global slot, so the order looks random, is
the same on each run over the same files, and needs neither a sort by random numbers nor a shuffle
buffer. Slots are cut into ranges, one shard file each, in which record k
begins at byte k * stride: a reader resumes at any slot with one seek.

A record is the sequence as little-endian 16-bit ids and a closing line feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagpulse.llm.byte_pairs import encode_in_one_call
from tagpulse.llm.tables import written
from tagpulse.llm.words import mix, small_batches, with_columns
from tagpulse.session import new_run_dir

END_OF_TEXT = 50_256
"""The id that the 50k vocabularies leave free."""

LARGEST_ID = 65_535

ROUNDS = 4

NO_ID = np.iinfo(np.int64).min
"""Stands for a null doc_id while sequences are packed."""


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slot of each index: a bijection of 0 .. size - 1 chosen by the key.

    A Feistel network permutes the next power of four; results outside the
    range are permuted again until they fall inside (cycle-walking).
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = index.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[todo] = (left << half) | right
        todo = todo[slots[todo] >= np.uint64(size)]
    return slots.astype(np.int64)


def pack_sequences(encoded: DataFrame, length: int) -> DataFrame:
    """Sequences of ``length`` ids from all documents of a task, each ended by END_OF_TEXT.

    Only the last sequence of a task is filled up, with END_OF_TEXT. ``doc_ids``
    lists the documents that a sequence holds a part of. Write the result before
    using ``part``: the number of the task is fixed only then.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, owners = np.empty(0, "<u2"), np.empty(0, np.int64)
        for batch in small_batches(batches):
            texts = [np.append(np.frombuffer(x or b"", "<u4"), END_OF_TEXT) for x in batch.column("ids").to_pylist()]
            if max(text.max() for text in texts) > LARGEST_ID:
                raise ValueError("the shards hold ids of 16 bits; this vocabulary has larger ones")
            names = np.array([NO_ID if name is None else name for name in batch.column("doc_id").to_pylist()], np.int64)
            ids = np.concatenate([ids, np.concatenate(texts).astype("<u2")])
            owners = np.concatenate([owners, np.repeat(names, [len(x) for x in texts])])
            full = len(ids) // length
            yield sequences(part, number, ids[: full * length], owners[: full * length])
            ids, owners, number = ids[full * length :], owners[full * length :], number + full
        if len(ids):
            missing = length - len(ids)
            yield sequences(part, number, np.append(ids, np.full(missing, END_OF_TEXT, "<u2")), np.append(owners, np.repeat(owners[-1:], missing)))

    def sequences(part: int, first: int, ids: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        count = len(ids) // length
        held = [[None if name == NO_ID else name for name in np.unique(row).tolist()] for row in owners.reshape(count, length)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part] * count, pa.int32()),
                pa.array(range(first, first + count), pa.int64()),
                pa.array(held, pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in ids.reshape(count, length)], pa.binary()),
            ],
            names=["part", "number", "doc_ids", "tokens"],
        )

    return encoded.select("doc_id", "ids").mapInArrow(pack, "part int, number long, doc_ids array<long>, tokens binary")


def in_training_order(packed: DataFrame, key: int) -> DataFrame:
    """The columns of a written table of sequences with ``slot``, the place of each in the training order."""
    counts = packed.groupBy("part").count()
    # One row per task that packed sequences.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    size = packed.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.column("index").to_numpy(zero_copy_only=False)
            yield batch.append_column("slot", pa.array(permute(index, size, key), pa.int64()))

    numbered = packed.withColumn("part_", F.col("part")).join(F.broadcast(offsets.withColumnRenamed("part", "part_")), "part_")
    numbered = numbered.select(*packed.columns, (F.col("offset") + F.col("number")).alias("index"))
    return numbered.mapInArrow(place, StructType([*numbered.schema.fields, StructField("slot", LongType())])).drop("index")


def recoded(sequences: DataFrame, shrink: bool) -> DataFrame:
    """``sequences`` with each ``tokens`` compressed by itself, or restored.

    A shuffle mixes sequences of unlike texts, and then its own compression
    finds little. Shrunk beforehand, they take a sixth less disk on the way.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=9)
        for batch in batches:
            rows = batch.column("tokens").to_pylist()
            if shrink:
                rows = [len(row).to_bytes(4, "little") + codec.compress(row, asbytes=True) for row in rows]
            else:
                rows = [codec.decompress(row[4:], int.from_bytes(row[:4], "little"), asbytes=True) for row in rows]
            yield with_columns(batch, {"tokens": pa.array(rows, pa.binary())})

    return sequences.mapInArrow(work, sequences.schema)


def write_training_order(docs: DataFrame, folder: str, length: int = 1_024, per_shard: int = 2_048, key: int = 20_240, ranks_path: str | None = None) -> DataFrame:
    """Encode, pack and order all documents, write the shards, and return where each sequence lies.

    Returns ``slot``, ``shard``, ``byte_offset`` and ``doc_ids``. The shard files
    are ``folder/shard=<number>/part-*``; Spark commits them, so a lost task
    leaves no half-written shard. Null and empty texts add only an end token.
    Texts are packed as the input's splits hold them, so the order is the same
    for the same files and settings.
    """
    encoded = encode_in_one_call(docs.select("doc_id", "text"), ranks_path)
    packed = written(pack_sequences(encoded, length), "training-sequences")
    shard = F.floor(F.col("slot") / per_shard)
    ordered = in_training_order(packed.drop("doc_ids"), key).select(shard.alias("shard"), "slot", "tokens")
    (
        recoded(recoded(ordered, shrink=True).repartition("shard"), shrink=False)
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("tokens").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .text(folder)
    )
    place = (F.col("slot") % per_shard) * stride(length)
    return in_training_order(packed.drop("tokens"), key).select("slot", shard.alias("shard"), place.alias("byte_offset"), "doc_ids")


def stride(length: int) -> int:
    """Bytes from one record of a shard to the next."""
    return 2 * length + 1


def read_training_order(spark: SparkSession, folder: str, length: int, per_shard: int, first_slot: int = 0) -> DataFrame:
    """The sequences (``slot``, ``ids`` array) from a slot on; earlier shards are not opened."""
    shards = spark.read.format("binaryFile").load(folder).filter(F.col("shard") >= first_slot // per_shard).select("shard", "content")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            shard, content = batch.column("shard")[0].as_py(), batch.column("content")[0].as_py()
            rows = np.frombuffer(content, np.uint8).reshape(-1, stride(length))[:, :-1]
            slots = shard * per_shard + np.arange(len(rows))
            ids = [row.tobytes() for row in rows[slots >= first_slot]]
            values = [np.frombuffer(row, "<u2").astype(np.int32) for row in ids]
            yield pa.RecordBatch.from_arrays([pa.array(slots[slots >= first_slot], pa.int64()), pa.array(values, pa.list_(pa.int32()))], names=["slot", "ids"])

    return shards.mapInArrow(records, "slot long, ids array<int>")


def new_folder(spark: SparkSession) -> str:
    return f"{new_run_dir(spark, 'training-order')}/shards"
