"""Find passages that repeat themselves with a fixed period, and collapse them to one period.

A run is a stretch of at least 12 words whose smallest period fits it twice.
Each of its words therefore occurs twice within it. So a text is split at every
word that occurs once in its segment, which makes other words rare in the
smaller segments, and so on until nothing changes. Most prose is gone by then.

In what is left, every lag is scanned, but in strides: a run with a long period
holds a long window that recurs one period later, so the longer the lag, the
fewer positions have to be compared. Only where such a window recurs is the
stretch followed word by word in both directions.

All texts of a batch are handled together in arrays. Windows are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tagpulse.llm.repeated_spans import remove_words
from tagpulse.llm.words import BASE, BASE_INVERSE, in_small_batches, mix, powers, small_batches, texts_as_bytes, with_columns

SHORTEST = 12
"""Words in the shortest run."""

STRIDE = 3
"""First window: a run of 12 words with a period up to 10 has one that starts at a multiple of 3 and recurs."""

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def neighbours(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where each word occurs before and after, within its text (-1 and the end of all if nowhere)."""
    key = text_of * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    before, after = np.full(len(key), -1), np.full(len(key), len(key))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def split_at_rare_words(starts: np.ndarray, ends: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments in which every word occurs at least twice; no run reaches outside them."""
    stable = [(starts[:0], ends[:0])]
    while True:
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts
        segment = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(segment)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        rare = (before[at] < starts[segment]) & (after[at] >= ends[segment])
        changed = np.bincount(segment[rare], minlength=len(starts)) > 0
        stable.append((starts[~changed], ends[~changed]))
        cuts = at[rare]
        starts, ends = np.sort(np.concatenate([starts[changed], cuts + 1])), np.sort(np.concatenate([cuts, ends[changed]]))
    starts, ends = (np.concatenate(part) for part in zip(*stable))
    order = np.argsort(starts)
    return starts[order], ends[order]


class Windows:
    """Hashes of any stretch of a sequence, from running sums."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * powers(BASE, self.size), out=self.sums[1:])
        self.scale = powers(BASE_INVERSE, self.size + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.scale[starts]

    def agreement(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from two places on (or before them) are equal in turn, by bisection."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            equal = self.hashes(left - back, middle) == self.hashes(right - back, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def scan_lags(values: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence as rows of start, length and period; none is longer than ``longest``."""
    windows, found = Windows(values), [np.empty((0, 3), np.int64)]
    width, first = STRIDE, 1
    while 2 * first <= longest:
        lags = 4 * width - 2 - first + 1
        hashes = windows.hashes(np.arange(windows.size - width + 1), width)
        at = np.arange(0, len(hashes), width)
        padded = np.concatenate([hashes, np.zeros(first + lags, np.uint64)])
        recurs = sliding_window_view(padded, lags)[at + first] == hashes[at][:, None]
        begins = recurs.copy()
        begins[1:] &= ~recurs[:-1]  # the window before belongs to the same stretch
        place, lag = np.nonzero(begins)
        left, period = at[place], lag + first
        inside = left + period + width <= windows.size
        left, period = left[inside], period[inside]
        right = left + period
        back = windows.agreement(left, right, left, forward=False)
        ahead = windows.agreement(left, right, windows.size - right, forward=True)
        length = back + ahead + period
        found.append(np.column_stack([left - back, length, period])[length >= np.maximum(SHORTEST, 2 * period)])
        width, first = 2 * width, 4 * width - 1
    runs = np.concatenate(found)
    # A run is also found at multiples of its period; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([np.ones(min(len(runs), 1), bool), ~repeated])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts (start, length, period; starts count over all words of all texts), and where texts begin."""
    bounds = np.cumsum([0, *map(len, texts)])
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, bounds[-1])
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts, ends = split_at_rare_words(bounds[:-1], bounds[1:], *neighbours(words, text_of))
    if not len(starts):
        return np.empty((0, 3), np.int64), bounds
    # Segments are laid end to end, each followed by a value that occurs nowhere else.
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    shift = np.repeat(starts - offsets, sizes)
    values = np.append(words, 0)[np.arange(sizes.sum()) + shift]
    values[offsets + sizes - 1] = len(numbers) + np.arange(len(sizes))
    runs = scan_lags(mix(values.astype(np.uint64) + np.uint64(1)), int(sizes.max()) - 1)
    runs[:, 0] += shift[runs[:, 0]]
    return runs, bounds


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, each run in ``text`` cut to its first period, with ``n_words`` and ``runs``.

    ``runs`` lists start (word number from 0), length and period in words, by
    start and period; ``n_words`` counts the words before the cut. Runs may
    overlap; a word goes if it lies behind the first period of any. Texts
    without runs stay as they are, byte for byte; a null text counts as empty
    and becomes empty. Rows are judged one by one, so repeated rows and null
    ids make no difference.
    """
    docs = in_small_batches(docs.drop("n_words", "runs"))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("runs", ArrayType(RUN))])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = texts_as_bytes(batch.column("text"))
            runs, bounds = find_runs([text.split() for text in texts])
            edges = np.zeros(bounds[-1] + 1, np.int32)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            gone = np.cumsum(edges[:-1]) > 0
            first_runs = np.searchsorted(runs[:, 0], bounds)
            for i in np.flatnonzero(np.diff(first_runs)):
                texts[i] = remove_words(texts[i], gone[bounds[i] : bounds[i + 1]])
            own = runs[:, 0] - np.repeat(bounds[:-1], np.diff(first_runs))
            items = pa.StructArray.from_arrays([pa.array(own), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=RUN.names)
            new = {
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(first_runs, pa.int32()), items),
            }
            yield with_columns(batch, new)

    return docs.mapInArrow(collapse, schema)
