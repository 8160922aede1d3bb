"""Find toxic texts with a small convolutional network over hashed words.

A word is the sum of two learned vectors, one for the whole word and one for
its first bytes, both found by hashing. Filters one, two and three words wide
run over the whole text; the strongest response of each filter feeds a logistic
output. The output is shifted per language, so that 0.5 is the best threshold
in each. The language is guessed from the text itself, by its common words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tagpulse.llm.tables import labelled_sample
from tagpulse.llm.words import in_small_batches, small_batches, texts_as_bytes, with_columns

SLOTS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIX_BYTES = 6

WIDTH_OF_PART = np.repeat(np.arange(len(WIDTHS)), WIDTHS)
SHIFT_OF_PART = np.concatenate([np.arange(width) for width in WIDTHS])
FIRST_PART = np.cumsum(WIDTHS) - WIDTHS
"""A filter of several words has one part per word."""

COMMON_WORDS = {
    "en": "the of and to in is was for that with on are this",
    "de": "der die das und ist von mit den zu ein für auf nicht",
    "fr": "le les des et est une dans que pour du la un pas",
    "es": "el los las y es una por con que del de la en",
}
"""Frequent function words, to guess a text's language."""

LANGUAGES = list(COMMON_WORDS)
LANGUAGE_BITS = {
    word.encode(): sum(1 << i for i, words in enumerate(COMMON_WORDS.values()) if word in words.split())
    for word in " ".join(COMMON_WORDS.values()).split()
}

TO_WORDS = bytes.maketrans(
    bytes(range(65, 91)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~",
    bytes(range(97, 123)) + b" " * 32,
)
"""Lower-cases ASCII letters and turns ASCII punctuation into white space."""


def hash_slots(words: list[bytes], seed: int = 0) -> np.ndarray:
    return (np.fromiter((xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words)) & np.uint64(SLOTS - 1)).astype(np.int64)


def language_slots() -> np.ndarray:
    """Per slot, the languages (as bits) of the common word that falls into it."""
    table = np.zeros(SLOTS, np.int64)
    table[hash_slots(list(LANGUAGE_BITS))] = list(LANGUAGE_BITS.values())
    return table


LANGUAGE_OF_SLOT = language_slots()
HAS_LANGUAGE = np.arange(1 << len(LANGUAGES))[:, None] >> np.arange(len(LANGUAGES)) & 1


def encode(text: bytes) -> tuple[np.ndarray, int]:
    """Two slots per word of the text (one filler word if it has none), and its likeliest language."""
    words = text.translate(TO_WORDS).split() or [b""]
    slots = np.stack([hash_slots(words), hash_slots([word[:PREFIX_BYTES] for word in words], 1)])
    votes = np.bincount(LANGUAGE_OF_SLOT[slots[0]], minlength=len(HAS_LANGUAGE)) @ HAS_LANGUAGE
    return slots, int(np.argmax(votes))


@dataclass
class Network:
    vectors: np.ndarray
    kernels: np.ndarray
    """FILTERS x SIZE weights for each word of each filter width, one width after the other."""
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    shifts: np.ndarray
    """Per language, the log-odds at which a text counts as toxic."""

    def respond(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors, pooled responses (never below 0), and where each filter responded most."""
        vectors = self.vectors.take(slots[0], axis=0) + self.vectors.take(slots[1], axis=0)
        missing = max(WIDTHS) - len(vectors)
        if missing > 0:
            vectors = np.vstack([vectors, np.zeros((missing, SIZE), np.float32)])
        parts = (self.kernels.reshape(-1, SIZE) @ vectors.T).reshape(-1, FILTERS, len(vectors))
        pooled, places = np.empty((len(WIDTHS), FILTERS), np.float32), np.empty((len(WIDTHS), FILTERS), np.int64)
        for k, width in enumerate(WIDTHS):
            count = len(vectors) - width + 1
            response = parts[FIRST_PART[k], :, :count]
            for j in range(1, width):
                response = response + parts[FIRST_PART[k] + j, :, j : j + count]
            places[k] = response.argmax(axis=1)
            pooled[k] = response[np.arange(FILTERS), places[k]]
        return vectors, np.maximum(pooled + self.offsets, 0), places

    def log_odds(self, slots: np.ndarray) -> float:
        return float((self.respond(slots)[1] * self.weights).sum() + self.bias)


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 0.05) -> Network:
    """Train by AdaGrad, one text at a time; toxic texts weigh as much in total as the others."""
    random = np.random.default_rng(3)
    net = Network(
        vectors=random.normal(0, 0.1, (SLOTS, SIZE)).astype(np.float32),
        kernels=random.normal(0, 0.4, (sum(WIDTHS), FILTERS, SIZE)).astype(np.float32),
        offsets=np.zeros((len(WIDTHS), FILTERS), np.float32),
        weights=random.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32),
        bias=0.0,
        shifts=np.zeros(len(LANGUAGES)),
    )
    if not len(labels) or labels.min() == labels.max():
        net.bias = 4.0 if len(labels) and labels[0] else -4.0
        net.weights[:] = 0
        return net
    past = Network(*[np.full_like(values, 1e-3) for values in (net.vectors, net.kernels, net.offsets, net.weights)], 1e-3, net.shifts)
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def step(name: str, slope: np.ndarray, at=slice(None)) -> None:
        sums = getattr(past, name)
        sums[at] += slope * slope
        getattr(net, name)[at] -= rate * slope / np.sqrt(sums[at])

    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            slots = texts[i]
            vectors, pooled, places = net.respond(slots)
            chance = 1 / (1 + np.exp(-np.clip((pooled * net.weights).sum() + net.bias, -30, 30)))
            error = float((chance - labels[i]) * importance[i])
            if abs(error) < 1e-3:
                continue
            slope = np.where(pooled > 0, error * net.weights, 0)
            # The word under each part of each filter where it responded most.
            at = (places[WIDTH_OF_PART] + SHIFT_OF_PART[:, None]).ravel()
            part_slope = slope[WIDTH_OF_PART].ravel()[:, None]
            to_words = part_slope * net.kernels.reshape(-1, SIZE)
            step("kernels", (part_slope * vectors[at]).reshape(net.kernels.shape))
            step("weights", error * pooled)
            step("offsets", slope)
            past.bias += error * error
            net.bias -= rate * error / np.sqrt(past.bias)
            real = at < slots.shape[1]
            for own in slots:
                rows, place = np.unique(own[at[real]], return_inverse=True)
                total = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(total, place, to_words[real])
                step("vectors", total, rows)
    return net


def best_threshold(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that give the best F1, midway between the two texts they part."""
    order = np.argsort(-odds)
    odds, hits = odds[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(odds) + 1) + labels.sum())
    f1[:-1][odds[:-1] == odds[1:]] = 0
    k = int(f1.argmax())
    return float((odds[k] + odds[k + 1]) / 2) if k + 1 < len(odds) else float(odds[k] - 1)


def calibrate(net: Network, texts: list[np.ndarray], languages: np.ndarray, labels: np.ndarray, least: int = 20) -> None:
    """Set the shift of each language from texts the network did not learn from.

    A language with fewer than ``least`` toxic or other texts uses the shift of all.
    """
    odds = np.array([net.log_odds(slots) for slots in texts])
    if not len(labels) or labels.min() == labels.max():
        return
    net.shifts[:] = best_threshold(odds, labels)
    for language in range(len(LANGUAGES)):
        own = languages == language
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= least:
            net.shifts[language] = best_threshold(odds[own], labels[own])


def learn(texts: list[bytes], labels: np.ndarray) -> Network:
    """Train on three quarters of the texts and set the thresholds on the rest."""
    encoded = [encode(text) for text in texts]
    held = np.arange(len(texts)) % 4 == 3
    net = fit([e[0] for e, h in zip(encoded, held) if not h], labels[~held])
    calibrate(net, [e[0] for e, h in zip(encoded, held) if h], np.array([e[1] for e in encoded])[held] if len(encoded) else np.empty(0), labels[held])
    return net


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, training_rows: int = 5_000) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    The network learns from at most ``training_rows`` rows of ``labelled`` that
    ``labels.toxic`` marks, whole texts included. Null and empty texts get the
    score of a text without known words.
    """
    sample = labelled_sample(labelled, labels, "toxic", training_rows).select("text", "label").toPandas()
    net = learn([(text or "").encode() for text in sample["text"]], sample["label"].to_numpy(float))
    docs = in_small_batches(docs.drop("score", "predicted"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [encode(text) for text in texts_as_bytes(batch.column("text"))]
            odds = np.array([net.log_odds(words) - net.shifts[language] for words, language in found], float)
            yield with_columns(batch, {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())})

    scored = docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
