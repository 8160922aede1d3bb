"""A hidden Markov language model: the exact log probability of each text.

A text is a run of hidden states; each state emits symbols. Frequent words are
symbols of their own. All other words share one symbol per group of endings,
and are told apart within it by their smoothed counts. The probabilities of all
known words, and one unknown word per group, sum to 1.

Word counts are looked up block by block. Baum-Welch then runs over the written
symbol sequences: every task adds up its expected counts, Spark sums them, and
the driver holds only the model, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagpulse.llm.blocks import ASKS, answers_in_order, ask, gather, in_blocks
from tagpulse.llm.tables import written
from tagpulse.llm.words import hash_words, small_batches, texts_as_bytes

END = b"\n"
"""Closes every text and counts as a token; no word can equal it."""

HEAD_SHARE = 1 / 2_000
"""A word with this share of all training tokens is a symbol of its own; so there are at most 2,000."""

ENDINGS = 512
"""Symbols for all other words, by a hash of their last three bytes."""

STATES = 8
SEGMENT = 64
ROUNDS = 6


@dataclass
class Vocabulary:
    """Bounded facts about the training tokens: totals, frequent words, and counts per group of endings."""

    tokens: int
    words: int
    head: np.ndarray
    group_tokens: np.ndarray
    group_words: np.ndarray

    @property
    def symbols(self) -> int:
        return len(self.head) + ENDINGS


@dataclass
class Model:
    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray
    """Rows are symbols, the last one a neutral filler; columns are states."""


class BlockTokens:
    """All tokens of a block, its distinct words sorted by hash, and where each document ends."""

    def __init__(self, table: pa.Table):
        lists = [[*text.lower().split(), END] for text in texts_as_bytes(table.column("text"))]
        words = [word for tokens in lists for word in tokens]
        self.ends = np.cumsum([len(tokens) for tokens in lists])
        self.keys, first, self.place = np.unique(hash_words(words), return_index=True, return_inverse=True)
        self.groups = np.fromiter((xxh3_64_intdigest(words[i][-3:]) % ENDINGS for i in first), np.int64, len(first))
        learns = np.repeat(~table.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(self.ends, prepend=0))
        self.counts = np.bincount(self.place[learns], minlength=len(self.keys))

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum over the tokens of each document; every document has at least one."""
        return np.add.reduceat(per_word[self.place], np.concatenate([[0], self.ends[:-1]]))


def read_vocabulary(counted: DataFrame) -> Vocabulary:
    """Collect the bounded part of the counts."""
    groups = counted.filter("kind = 'group'").groupBy("key").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).toPandas()
    group_tokens, group_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    group_tokens[groups["key"]] = groups["tokens"]
    group_words[groups["key"]] = groups["words"]
    tokens, words = int(group_tokens.sum()), int(group_words.sum())
    head = counted.filter("kind = 'head'").filter(F.col("tokens") >= max(tokens * HEAD_SHARE, 1)).select("key", "tokens", "words").toPandas()
    keys = head["key"].to_numpy(np.int64).view(np.uint64)
    np.subtract.at(group_tokens, head["words"].to_numpy(np.int64), head["tokens"].to_numpy(np.int64))
    np.subtract.at(group_words, head["words"].to_numpy(np.int64), 1)
    return Vocabulary(tokens, words, np.sort(keys), group_tokens, group_words)


def to_sequences(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """One row per document with its symbols and the parts of the scores that counts alone decide."""
    blocks, buckets = in_blocks(docs.select("doc_id", "text", "held_out"))

    def ask_counts(table: pa.Table) -> pa.Table:
        block = BlockTokens(table)
        values = np.column_stack([block.counts, block.groups])
        return ask(table.column("block")[0].as_py(), block.keys, values, buckets)

    def answer_counts(table: pa.Table) -> pa.Table:
        keys, place, values = gather(table, np.int64)
        values = values.reshape(-1, 2)
        totals = np.bincount(place, values[:, 0], len(keys)).astype(np.int64)
        groups = np.zeros(len(keys), np.int64)
        groups[place] = values[:, 1]
        known = totals > 0
        often = totals >= max(totals.sum() * HEAD_SHARE, 1)
        sizes = np.cumsum([len(k) // 8 for k in table.column("keys").to_pylist()])
        packed = [part.tobytes() for part in np.split(totals[place], sizes[:-1])]
        count, n_head = len(packed), int(often.sum())
        return pa.table(
            {
                "kind": ["answer"] * count + ["group"] * ENDINGS + ["head"] * n_head,
                "block": pa.array(table.column("block").to_pylist() + [None] * (ENDINGS + n_head), pa.int64()),
                "bucket": pa.array(table.column("bucket").to_pylist() + [None] * (ENDINGS + n_head), pa.int64()),
                "answers": pa.array(packed + [None] * (ENDINGS + n_head), pa.binary()),
                "key": pa.array([None] * count + list(range(ENDINGS)) + keys[often].view(np.int64).tolist(), pa.int64()),
                "tokens": pa.array([None] * count + np.bincount(groups, totals, ENDINGS).astype(np.int64).tolist() + totals[often].tolist(), pa.int64()),
                "words": pa.array([None] * count + np.bincount(groups, known, ENDINGS).astype(np.int64).tolist() + groups[often].tolist(), pa.int64()),
            }
        )

    layout = "kind string, block long, bucket long, answers binary, key long, tokens long, words long"
    asks = blocks.groupBy("block").applyInArrow(ask_counts, ASKS)
    counted = written(asks.groupBy("bucket").applyInArrow(answer_counts, layout), "word-counts")
    vocabulary = read_vocabulary(counted)

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], schema=SEQUENCES)
        block, v = BlockTokens(table), vocabulary
        counts = answers_in_order(answers, np.int64)
        base = np.log10((counts + 0.5) / (v.tokens + 0.5 * (v.words + 1)))
        within = np.log10((counts + 0.5) / (v.group_tokens + 0.5 * (v.group_words + 1))[block.groups])
        symbols = len(v.head) + block.groups
        if len(v.head):
            at = np.minimum(np.searchsorted(v.head, block.keys), len(v.head) - 1)
            frequent = v.head[at] == block.keys
            symbols, within = np.where(frequent, at, symbols), np.where(frequent, 0.0, within)
        sequence = np.split(symbols[block.place].astype("<u2"), block.ends[:-1])
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "held_out": table.column("held_out"),
                "n_tokens": pa.array(np.diff(block.ends, prepend=0), pa.int64()),
                "n_known": pa.array(block.sums((counts > 0).astype(np.int64)), pa.int64()),
                "base_score": block.sums(base),
                "within": block.sums(within),
                "symbols": pa.array([part.tobytes() for part in sequence], pa.binary()),
            },
            schema=SEQUENCES,
        )

    answers = counted.filter("kind = 'answer'").select("block", "bucket", "answers")
    layout = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, symbols binary"
    return written(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(encode, layout), "symbol-sequences"), vocabulary


SEQUENCES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("within", pa.float64()), ("symbols", pa.binary())]
)


def segments(packed: list[bytes], filler: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences cut into columns of SEGMENT symbols, filled up at the end, and each sequence's number of columns."""
    columns = np.array([-(-len(p) // 2 // SEGMENT) for p in packed])
    table = np.full((int(columns.sum()), SEGMENT), filler, np.int32)
    flat, at = table.reshape(-1), np.cumsum(columns) - columns
    for begin, p in zip((at * SEGMENT).tolist(), packed):
        flat[begin : begin + len(p) // 2] = np.frombuffer(p, "<u2")
    return table.T.copy(), columns


def expected_counts(model: Model, packed: list[bytes]) -> np.ndarray:
    """Baum-Welch counts of some sequences: start (states), steps (states x states), emits (symbols x states).

    Segments are treated as sequences of their own; one inside a text begins
    with the average shares of the states.
    """
    filler, states = len(model.emits) - 1, len(model.start)
    seen, columns = segments(packed, filler)
    count = seen.shape[1]
    shares = np.linalg.matrix_power(model.steps, 64)[0]
    ahead = np.empty((SEGMENT, count, states), np.float32)
    scale = np.empty((SEGMENT, count, 1), np.float32)
    steps, emits = model.steps.astype(np.float32), model.emits.astype(np.float32)
    state = np.tile(shares.astype(np.float32), (count, 1))
    first = np.cumsum(columns) - columns
    state[first] = model.start
    for t in range(SEGMENT):
        state = (state if t == 0 else state @ steps) * emits[seen[t]]
        scale[t] = state.sum(axis=1, keepdims=True)
        state = state / scale[t]
        ahead[t] = state
    moves, behind = np.zeros((states, states)), np.ones((count, states), np.float32)
    sums = np.zeros((filler + 1, states))
    for t in range(SEGMENT - 1, -1, -1):
        weight = ahead[t] * behind
        for k in range(states):
            sums[:, k] += np.bincount(seen[t], weight[:, k], filler + 1)
        if t == 0:
            begins = weight[first].sum(axis=0)
            break
        back = emits[seen[t]] * behind / scale[t]
        real = (seen[t] != filler)[:, None]
        moves += ahead[t - 1].T @ (back * real)
        behind = back @ steps.T
    return np.concatenate([begins, (moves * model.steps).ravel(), sums[:-1].ravel()])


def log10_likelihood(model: Model, packed: list[bytes]) -> np.ndarray:
    """Exact log10 probability of each whole sequence by the scaled forward recursion.

    Each segment is taken through the recursion from every state at once, which
    gives its transfer matrix. The matrices of a text are then applied in turn.
    """
    filler, states = len(model.emits) - 1, len(model.start)
    seen, columns = segments(packed, filler)
    count, logs = seen.shape[1], np.zeros(seen.shape[1])
    matrix = np.tile(np.eye(states), (count, 1, 1))
    first = np.cumsum(columns) - columns
    for t in range(SEGMENT):
        live = np.flatnonzero(seen[t] != filler)
        moved = (matrix[live].reshape(-1, states) @ model.steps).reshape(-1, states, states)
        if t == 0:
            moved[first] = np.eye(states)  # no step leads into the first symbol of a text
        moved *= model.emits[seen[t][live]][:, None, :]
        size = moved.max(axis=(1, 2))
        matrix[live] = moved / size[:, None, None]
        logs[live] += np.log10(size)
    state = np.tile(model.start, (len(packed), 1))
    total = np.zeros(len(packed))
    for turn in range(int(columns.max(initial=0))):
        live = np.flatnonzero(columns > turn)
        at = first[live] + turn
        moved = np.einsum("ns,nst->nt", state[live], matrix[at])
        size = moved.sum(axis=1)
        state[live] = moved / size[:, None]
        total[live] += np.log10(size) + logs[at]
    return total


def first_model(vocabulary: Vocabulary, states: int) -> Model:
    """States that stay for long and lean to different symbols; Baum-Welch turns the leanings into topics."""
    random = np.random.default_rng(7)
    emits = random.gamma(2.0, size=(vocabulary.symbols, states))
    steps = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(steps, 0.98)
    return Model(np.full(states, 1 / states), steps, with_filler(emits / emits.sum(axis=0)))


def with_filler(emits: np.ndarray) -> np.ndarray:
    return np.vstack([emits, np.ones(emits.shape[1])])


def train(sequences: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all training sequences."""
    model = first_model(vocabulary, states)
    learning = sequences.filter("not held_out").select("symbols")
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + vocabulary.symbols * states)
            for batch in small_batches(batches, 1_024):
                if batch.num_rows:
                    total += expected_counts(model, batch.column("symbols").to_pylist())
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], names=["place", "amount"])

        sums = learning.mapInArrow(add_up, "place int, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
        total = np.zeros(states + states * states + vocabulary.symbols * states)
        total[sums["place"]] = sums["amount"]
        start, steps, emits = np.split(total, [states, states + states * states])
        start, steps, emits = start + 0.1, steps.reshape(states, states) + 0.1, emits.reshape(-1, states)
        # A little of the overall shares keeps every symbol possible in every state.
        overall = emits.sum(axis=1, keepdims=True) + 0.5
        emits = emits + 10 * overall / overall.sum()
        model = Model(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), with_filler(emits / emits.sum(axis=0)))
    return model


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``, ``held_out``) after learning from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (log10 by smoothed word shares alone) and
    ``score`` (log10 by the model). An empty text is one end token.
    """
    sequences, vocabulary = to_sequences(docs)
    model = train(sequences, vocabulary, states, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1_024):
            if batch.num_rows:
                found = log10_likelihood(model, batch.column("symbols").to_pylist()) + batch.column("within").to_numpy(zero_copy_only=False)
                yield batch.drop_columns(["symbols", "within"]).append_column("score", pa.array(found))

    scored = sequences.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
