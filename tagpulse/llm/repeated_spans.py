"""Remove passages that an earlier document already has.

A passage counts as repeated from 50 words on. Looking up every window of 50
words would cost one key per word. Instead, short windows are hashed only where
a word's position modulo 31 is in a difference cover: for any two positions
there is a shift below 31 that takes both into the cover. So two equal windows
of 50 words always share a short window (an anchor) at the same offset. Only
around anchors that several documents share are the full windows compared.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagpulse.llm.blocks import ANSWERS, ASKS, answer, answers_in_order, ask, ask_all, gather, in_blocks
from tagpulse.llm.words import WORD_PATTERN, covered, hash_windows, hash_words, texts_as_bytes, with_columns

SPAN = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
"""Each difference from 1 to 30 modulo 31 occurs once between two members."""

ANCHOR = SPAN - PERIOD + 1
"""The longest window that fits a span after any shift below the period."""

WORD = re.compile(WORD_PATTERN.encode())
LAST = np.iinfo(np.int64).max


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; none if it is shorter than a span."""
    if len(hashes) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    count = len(hashes) - ANCHOR + 1
    at = np.sort((np.arange(0, count, PERIOD)[:, None] + np.array(COVER)).ravel())
    at = at[at < count]
    return at, hash_windows(hashes, ANCHOR)[at]


class Block:
    """The documents of one block: ids (null sorts last), word hashes, anchors and their distinct keys."""

    def __init__(self, table: pa.Table):
        self.number = table.column("block")[0].as_py()
        self.ids = table.column("doc_id").fill_null(LAST).to_pylist()
        self.texts = texts_as_bytes(table.column("text"))
        self.hashes = [hash_words(text.split()) for text in self.texts]
        self.anchors = [anchors(hashes) for hashes in self.hashes]
        own = [np.unique(keys) for _, keys in self.anchors]
        self.keys, self.documents = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)

    def spans(self, shared: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per document the starts and hashes of full windows that hold a shared anchor."""
        found = []
        for hashes, (at, keys) in zip(self.hashes, self.anchors):
            flags = shared[np.searchsorted(self.keys, keys)] > 0 if len(keys) else np.empty(0, bool)
            if not flags.any():
                found.append((np.empty(0, np.int64), np.empty(0, np.uint64)))
                continue
            marks = np.zeros(len(hashes), bool)
            marks[at[flags]] = True
            near = covered(marks, PERIOD, len(hashes) + PERIOD - 1)[PERIOD - 1 :][: len(hashes) - SPAN + 1]
            starts = np.flatnonzero(near)
            found.append((starts, hash_windows(hashes, SPAN)[starts]))
        return found

    def first_owners(self, spans: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct window hashes and the smallest id that holds each within this block."""
        keys = np.concatenate([np.empty(0, np.uint64), *[k for _, k in spans]])
        owners = np.concatenate([np.empty(0, np.int64), *[np.full(len(k), i, np.int64) for i, (_, k) in zip(self.ids, spans)]])
        order = np.lexsort((owners, keys))
        distinct, first = np.unique(keys[order], return_index=True)
        return distinct, owners[order][first]


def remove_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the flagged words and the white space after each."""
    starts = [match.start() for match in WORD.finditer(text)]
    starts[0] = 0
    flags = np.concatenate([[False], gone, [False]])
    turns = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
    edges = [*starts, len(text)]
    kept, last = [], 0
    for begin, end in zip(turns[::2], turns[1::2]):
        kept.append(text[last : edges[begin]])
        last = edges[end]
    return b"".join([*kept, text[last:]])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of 50 words that also occurs in a document
    with a smaller ``doc_id``. All texts are judged as they came. Texts that
    lose nothing stay as they are, byte for byte; a null text becomes empty.
    Documents with a null id come after all others.
    """
    docs = docs.drop("n_words", "n_removed", "block")
    blocks, buckets = in_blocks(docs)

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = Block(table)
        return ask(block.number, block.keys, (block.documents > 1).astype(np.uint8), buckets)

    def answer_anchors(table: pa.Table) -> pa.Table:
        _, place, several = gather(table, np.uint8)
        return answer(table, (np.bincount(place, 1 + several)[place] > 1).astype(np.uint8))

    shared = ask_all(blocks, ask_anchors, answer_anchors)

    def ask_spans(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ask(0, np.empty(0, np.uint64), np.empty(0, np.int64), buckets)
        block = Block(table)
        keys, owners = block.first_owners(block.spans(answers_in_order(shared, np.uint8)))
        return ask(block.number, keys, owners, buckets)

    def answer_spans(table: pa.Table) -> pa.Table:
        distinct, place, owners = gather(table, np.int64)
        first = np.full(len(distinct), LAST)
        np.minimum.at(first, place, owners)
        return answer(table, (first[place] < owners).astype(np.uint8))

    by_block = blocks.groupBy("block")
    earlier = by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_spans, ASKS).groupBy("bucket").applyInArrow(answer_spans, ANSWERS)
    answers = shared.withColumn("about", F.lit("anchors")).unionByName(earlier.withColumn("about", F.lit("spans")))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return with_columns(table.drop_columns(["block"]), {name: pa.array([], pa.int64()) for name in ("n_words", "n_removed")})
        block = Block(table)
        about = answers.column("about").to_numpy(zero_copy_only=False)
        spans = block.spans(answers_in_order(answers.filter(pa.array(about == "anchors")), np.uint8))
        keys, owners = block.first_owners(spans)
        elsewhere = answers_in_order(answers.filter(pa.array(about == "spans")), np.uint8) > 0
        texts, removed = block.texts, []
        for i, (starts, own) in enumerate(spans):
            place = np.searchsorted(keys, own)
            repeated = starts[elsewhere[place] | (owners[place] < block.ids[i])] if len(own) else starts
            n_words = len(block.hashes[i])
            flags = np.zeros(n_words, bool)
            flags[repeated] = True
            gone = covered(flags, SPAN, n_words)
            removed.append(int(gone.sum()))
            if removed[-1]:
                texts[i] = remove_words(texts[i], gone)
        new = {
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array([len(h) for h in block.hashes], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        }
        return with_columns(table.drop_columns(["block"]), new)

    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
