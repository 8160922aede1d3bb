"""Statistics of a text that tell prose from junk: counts, and shares derived from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tagpulse.llm.words import covered, hash_windows, hash_words, in_small_batches, small_batches, texts_as_bytes, with_columns

REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
"""Words, code points in words, characters of ``#*$%&|<>``, lines equal to an earlier one, words in repeated 8-word windows."""

SHARES = [
    "log_words",
    "word_length",
    "symbol_share",
    "duplicate_line_share",
    "repeat_share",
    "distinct_word_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "punctuation_share",
    "words_per_line",
]
"""Inputs of the quality models."""

SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
CAPITALS = np.arange(65, 91)
SMALL = np.arange(97, 123)
DIGITS = np.arange(48, 58)
PUNCTUATION = np.frombuffer(b".,;:?'\"()-", np.uint8)
CONTINUATION = np.arange(128, 192)


def measure(text: bytes) -> list[float]:
    """The counts and then the shares of one text."""
    words = text.split()
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces = int(bytes_of[SPACES].sum())
    n_words = len(words)
    word_chars = len(text) - int(bytes_of[CONTINUATION].sum()) - spaces
    n_symbols = int(bytes_of[SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = 0
    if n_words > REPEAT_WINDOW:
        windows = hash_windows(hash_words(words), REPEAT_WINDOW)
        values, index, times = np.unique(windows, return_inverse=True, return_counts=True)
        if len(values) < len(windows):
            n_repeat_words = int(covered(times[index] > 1, REPEAT_WINDOW, n_words).sum())
    per_word, per_char, per_line = max(n_words, 1), max(word_chars, 1), max(len(lines), 1)
    letters = max(int(bytes_of[CAPITALS].sum() + bytes_of[SMALL].sum()), 1)
    return [
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        float(np.log1p(n_words)),
        word_chars / per_word,
        n_symbols / per_char,
        n_dup_lines / per_line,
        n_repeat_words / per_word,
        len(set(words)) / per_word,
        int(bytes_of[CAPITALS].sum()) / letters,
        int(bytes_of[DIGITS].sum()) / per_char,
        int(bytes_of[33]) / per_word,
        int(bytes_of[PUNCTUATION].sum()) / per_char,
        n_words / per_line,
    ]


def with_text_stats(docs: DataFrame, text_col: str = "text", **models: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """All columns of ``docs`` with ``COUNTS`` (long) and ``SHARES`` (double) of its whole texts.

    Each of ``models`` adds a column of its name: what it makes of the rows of
    ``SHARES``. It runs in the same Python worker, so a task needs only one.
    """
    docs = in_small_batches(docs.drop(*COUNTS, *SHARES, *models))
    fields = [StructField(name, LongType()) for name in COUNTS] + [StructField(name, DoubleType()) for name in [*SHARES, *models]]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = np.array([measure(text) for text in texts_as_bytes(batch.column(text_col))]).reshape(-1, len(COUNTS) + len(SHARES))
            rows = np.column_stack([rows, *[model(rows[:, len(COUNTS) :]) for model in models.values()]])
            types = [pa.int64()] * len(COUNTS) + [pa.float64()] * (len(SHARES) + len(models))
            yield with_columns(batch, {f.name: pa.array(rows[:, i]).cast(types[i]) for i, f in enumerate(fields)})

    return docs.mapInArrow(add, StructType([*docs.schema.fields, *fields]))
