"""Session settings the jobs rely on, and where jobs keep their written state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: log times and batch names are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


ROWS_PER_TASK = 400_000
BYTES_PER_TASK = "16m"


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Spread work on so many rows that the memory of one task does not grow with them.

    A session's number of shuffle partitions is fixed, so its tasks would sort ever
    larger shares, and spill them. Applies to what runs inside the block; the session's own
    settings come back afterwards.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    # Small partitions are merged again, by default up to 64 MB, which unpack to a gigabyte when sorted.
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    Jobs never fall back to a machine-local folder: an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tagpulse/{job}/{uuid.uuid4().hex}"


def written(table: DataFrame, job: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The folder stays, since the result may be read at any later time;
    so it is packed more tightly than Spark does by default.
    """
    path = f"{new_run_dir(table.sparkSession, job)}/table"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
