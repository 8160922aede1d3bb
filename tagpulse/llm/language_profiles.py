"""Tell the language of a text by the order of its most frequent letter groups.

A language's profile lists its groups of one to three characters by frequency.
A text has such a list too. For each of the text's groups, the places in both
lists are compared; the language whose list is least out of place wins.

Words are runs of letters, in lower case, with one blank on each side, so a
group may show how words begin and end. Profiles count every training text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tagpulse.llm.tables import written
from tagpulse.llm.words import in_small_batches, small_batches, with_columns

PROFILE = 400
"""Letter groups in a profile. One that a profile lacks counts as this far out of place."""

MOST_LANGUAGES = 1_000
"""Languages that can be learned: those with most text. This bounds what is sent to each task."""

UNKNOWN = "und"

BITS = 21
"""Bits of a code point; three fit into one 64-bit number."""


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point: itself if it is a letter or a mark on one, else 0."""
    return np.array([code if unicodedata.category(chr(code))[0] in "LM" else 0 for code in range(0x110000)], np.int64)


def letter_groups(text: str) -> np.ndarray:
    """All groups of one to three characters, as numbers; blanks are 0 and never stand alone."""
    codes = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]  # runs of other characters become one blank
    if len(codes) < 3:
        return codes[codes > 0]
    pairs = (codes[:-1] << BITS) | codes[1:]
    return np.concatenate([codes[codes > 0], pairs, (pairs[:-1] << BITS) | codes[2:]])


def most_frequent(groups: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The distinct groups that occur most often, most frequent first, ties by number."""
    found, times = np.unique(groups, return_counts=True)
    return found[np.argsort(-times, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """``lang, letters, place``: the most frequent letter groups of each language, from 0.

    Rows without a language or without letters teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                own = [letter_groups(text) for text, of in zip(texts, langs) if of == lang]
                found, times = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(times)], names=["lang", "letters", "times"])

    known = in_small_batches(docs.select("text", "lang").where("text is not null and lang is not null"))
    counts = known.mapInArrow(count, "lang string, letters long, times long").groupBy("lang", "letters").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "letters"))
    return counts.withColumn("place", place - 1).where(F.col("place") < size)


class Profiles:
    """The learned lists as one table: a row per letter group, a column per language, places as values."""

    def __init__(self, learned: pa.Table, size: int = PROFILE):
        self.size = size
        self.langs = sorted(set(learned.column("lang").to_pylist()))
        column = np.searchsorted(np.array(self.langs, object), np.array(learned.column("lang").to_pylist(), object)) if self.langs else np.empty(0, int)
        self.groups, row = np.unique(learned.column("letters").to_numpy(), return_inverse=True)
        self.places = np.full((len(self.groups) + 1, len(self.langs)), size, np.int16)
        self.places[row, column] = learned.column("place").to_numpy()
        self.known = np.append(self.places[:-1] < size, np.zeros((1, len(self.langs)), bool), axis=0)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language that fits best and how clearly it does; unknown without a letter or a profile."""
        own = most_frequent(letter_groups(text or ""), self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        row = np.searchsorted(self.groups, own)
        row[self.groups[np.minimum(row, len(self.groups) - 1)] != own] = len(self.groups)
        apart = np.abs(self.places[row] - np.arange(len(own))[:, None])
        distance = np.where(self.known[row], apart, self.size).sum(axis=0)
        best = int(np.argmin(distance))
        second = np.delete(distance, best).min(initial=self.size * len(own))
        return self.langs[best], float(1 - distance[best] / second) if second else 0.0


def identify_languages(docs: DataFrame, learned: DataFrame, size: int = PROFILE) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` for each whole text.

    ``learned`` comes from ``learn_profiles``; of its languages, at most
    ``MOST_LANGUAGES`` are used. ``score`` runs from 0 to 1: how much less the
    best language is out of place than the next one. Where two are equal, the
    first by name wins, with score 0. A null text and one without a letter get
    ``und`` and 0, as does every text if nothing was learned. Rows are judged
    one by one, so repeated rows and null ids make no difference.
    """
    learned = written(learned, "language-profiles")
    most = learned.groupBy("lang").agg(F.sum("times").alias("text")).orderBy(F.desc("text"), "lang").limit(MOST_LANGUAGES)
    profiles = Profiles(learned.join(F.broadcast(most), "lang").select("lang", "letters", "place").toArrow(), size)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    docs = in_small_batches(docs.drop("lang_pred", "score"))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            guesses = [shared.value.guess(text) for text in batch.column("text").to_pylist()]
            langs, scores = zip(*guesses) if guesses else ((), ())
            yield with_columns(batch, {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.mapInArrow(identify, schema)
