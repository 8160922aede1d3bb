"""Words of a text as 64-bit hashes, and hashes of windows of words, in numpy.

Words are split on ASCII white space only (space and 0x09-0x0D), which is what
``bytes.split()`` does. Hashes are stable across machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
"""One word, as a regular expression for Spark and for Python."""

BATCH_BYTES = 4 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def texts_as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; equal runs have equal hashes.

    A polynomial over the word hashes taken from running sums, so the cost does
    not depend on the width.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:count]) * powers(BASE_INVERSE, count))


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that begins at a flagged start."""
    edges = np.zeros(length + 1, np.int32)
    begins = np.flatnonzero(starts)
    edges[begins] = 1
    edges[np.minimum(begins + width, length)] -= 1
    return np.cumsum(edges[:-1]) > 0


def with_columns(batch: pa.RecordBatch | pa.Table, columns: dict[str, pa.Array]):
    """The batch with columns added, or replaced where the name exists."""
    for name, values in columns.items():
        at = batch.schema.get_field_index(name)
        batch = batch.append_column(name, values) if at < 0 else batch.set_column(at, name, values)
    return batch


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents; their session now hands rows to Python by the few megabytes.

    By default a batch may hold 64 MB, which every running task buffers both in
    the JVM and in Python.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a task holds the results of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
