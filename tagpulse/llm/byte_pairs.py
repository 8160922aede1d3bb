"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into overlapping chunks that are split into pre-tokens in
parallel. A chunk that begins inside a pre-token splits wrongly at first, but
soon meets a boundary that the chunk before it has as well; from there on both
agree, since the split pattern never looks back. The chunks are joined at such
a boundary, and each pre-token is encoded by itself. Decoding joins the raw
bytes of the ids.

Ids are held as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tagpulse.llm.words import in_small_batches, small_batches, with_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pre-tokens of the public byte-level vocabularies."""

LOOK_AHEAD = 4
"""A pre-token is settled when it ends this many characters before its chunk does."""

AFTER_CHUNKS = 2**31 - 1
"""Sorts the rows that share a text behind its chunks."""

CACHED_PIECES = 200_000
"""Distinct pre-tokens a worker remembers before it starts afresh."""


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class PieceIds(dict):
    """Pre-token -> packed ids, filled on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = packed(self.encoding.encode_ordinary(piece))
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def piece_ids(ranks_file: bytes) -> PieceIds:
    return PieceIds(parse_ranks(ranks_file))


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


SPLIT = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=1)
def known_letters() -> tuple[frozenset[str], regex.Pattern]:
    """Characters that the tokenizer's own pattern engine classes by another version of Unicode, and the split pattern as it reads it."""
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    pattern, disputed = SPLIT_PATTERN, frozenset()
    for name in (r"\p{L}", r"\p{N}"):
        # With single bytes as its only tokens, it returns the bytes of exactly what the pattern matches.
        probe = tiktoken.Encoding("probe", pat_str=name, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        matched = bytes(probe.encode_ordinary(everything)).decode()
        disputed |= frozenset(matched) ^ frozenset(regex.findall(name, everything))
        codes = np.array(sorted(map(ord, matched)))
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        ranges = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
        pattern = pattern.replace(f"[^\\s{name}", f"[^\\s{ranges}").replace(f"{name}]+", f"{ranges}]+").replace(name, f"[{ranges}]")
    return disputed, regex.compile(pattern)


def splitter(text: str) -> regex.Pattern:
    """The pattern that splits a text into pre-tokens as the tokenizer would."""
    if text.isascii():
        return SPLIT
    disputed, exact = known_letters()
    return SPLIT if disputed.isdisjoint(text) else exact


def encode_pieces(text: str, bounds: list[int], ids: PieceIds) -> bytes:
    """Ids of a text whose pre-tokens end at ``bounds``."""
    return b"".join([ids[text[a:b]] for a, b in zip([0, *bounds[:-1]], bounds)])


def piece_ends(text: str) -> np.ndarray:
    return np.cumsum([0, *map(len, splitter(text).findall(text))])[1:]


def join_chunks(text: str, chunks: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """Ends of the pre-tokens of a whole text, from chunks of (start, end, ends of pre-tokens).

    Where two chunks share no settled boundary (a pre-token longer than their
    overlap), the text is split on from the last settled boundary until it
    meets one of the next chunk.
    """
    settled = np.zeros(1, np.int64)
    for number, (start, end, ends) in enumerate(chunks):
        last = number == len(chunks) - 1
        ends = ends if last else ends[ends <= end - LOOK_AHEAD]
        if number == 0:
            settled = np.concatenate([settled, ends])
            continue
        # A chunk's own start is a boundary only if the chunk before has it too.
        own = np.concatenate([[start], ends])
        shared = np.intersect1d(settled, own)
        if len(shared):
            meeting = shared[0]
        else:
            own_ends, more, meeting = set(own.tolist()), [], None
            for match in splitter(text).finditer(text, int(settled[-1])):
                more.append(match.end())
                if match.end() in own_ends:
                    meeting = match.end()
                    break
                if not last and match.end() > end:
                    break
            if meeting is None and not last:
                continue  # the pre-token reaches into a later chunk
            settled = np.concatenate([settled, np.array(more, np.int64)])
            if meeting is None:
                break
        settled = np.concatenate([settled[settled <= meeting], own[own > meeting]])
    return settled[1:]


def encode_chunks(chunks: list[dict], chunk_chars: int, ids: PieceIds) -> tuple[str, bytes]:
    """A whole text and its ids, from its chunks in order."""
    text = "".join(chunk["piece"][:chunk_chars] for chunk in chunks)
    placed = []
    for number, chunk in enumerate(chunks):
        start = number * chunk_chars
        ends = start + np.cumsum(np.frombuffer(zlib.decompress(chunk["lengths"]), "<u4"), dtype=np.int64)
        placed.append((start, start + len(chunk["piece"]), ends))
    return text, encode_pieces(text, join_chunks(text, placed).tolist(), ids)


def distinct_chunks(keyed: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each distinct text, however many rows share its ``row_key``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in small_batches(batches, 1):
            key = batch.column("row_key")[0].as_py()
            if key in done:
                continue
            done.add(key)
            text = batch.column("text")[0].as_py()
            for number, start in enumerate(range(0, len(text), chunk_chars)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key]), pa.array([number], pa.int32()), pa.array([text[start : start + chunk_chars + overlap]])],
                    names=["row_key", "chunk", "piece"],
                )

    # A task cuts a text once; what several tasks have cut is dropped where the chunks are spread.
    chunks = keyed.select("row_key", "text").mapInArrow(cut, "row_key string, chunk int, piece string")
    return chunks.dropDuplicates(["row_key", "chunk"])


def encode_documents(docs: DataFrame, ranks_path: str | None = None, chunk_chars: int = 16_384, overlap: int = 256) -> DataFrame:
    """All columns of ``docs`` with ``ids``, the byte-level BPE ids of ``text``.

    ``ranks_path`` names a rank file that the driver can read (by default the
    multilingual one in TOKENIZER_DIR); its content, under a few megabytes,
    travels to the executors. Texts of more than ``chunk_chars`` characters are
    split chunk by chunk in separate tasks and joined per document. Null and
    empty texts give empty ids. Repeated rows are kept.
    """
    with open(ranks_path or default_ranks_path(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = in_small_batches(docs.drop("ids"))
    schema = StructType([*docs.schema.fields, StructField("ids", BinaryType())])
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = piece_ids(ranks.value)
        for batch in small_batches(batches):
            # A text of one chunk has nothing to join; its pre-tokens are encoded as they are found.
            found = [b"".join(map(ids.__getitem__, splitter(text).findall(text))) for text in batch.column("text").fill_null("").to_pylist()]
            yield with_columns(batch, {"ids": pa.array(found, pa.binary())})

    short = docs.filter(~is_long).mapInArrow(encode, schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16):
            lengths = [np.diff(piece_ends(text), prepend=0).astype("<u4") for text in batch.column("piece").to_pylist()]
            yield with_columns(batch, {"lengths": pa.array([zlib.compress(found.tobytes(), 1) for found in lengths], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = piece_ids(ranks.value)
        key, chunks, text, found = None, [], None, None
        for batch in small_batches(batches, 64):
            for at, row in enumerate(batch.select(["row_key", "chunk", "piece", "lengths"]).to_pylist()):
                if row["row_key"] != key:
                    key, chunks, text = row["row_key"], [], None
                if row["chunk"] != AFTER_CHUNKS:
                    chunks.append(row)
                    continue
                if text is None:
                    text, found = encode_chunks(chunks, chunk_chars, ids)
                    chunks = []
                document = pa.RecordBatch.from_struct_array(batch.column("row").slice(at, 1))
                yield with_columns(document, {"text": pa.array([text]), "ids": pa.array([found], pa.binary())})

    # Chunks of a text come first, then all rows that have it; so neither texts nor ids travel once more.
    long, row_key = docs.filter(is_long), F.sha2("text", 256).alias("row_key")
    chunks = distinct_chunks(long.select(row_key, "text"), chunk_chars, overlap)
    chunks = chunks.mapInArrow(split, "row_key string, chunk int, piece string, lengths binary")
    others = [F.lit(None).cast("string").alias(name) if name == "text" else F.col(name) for name in docs.columns]
    rows = long.select(row_key, F.lit(AFTER_CHUNKS).alias("chunk"), F.struct(*others).alias("row"))
    together = chunks.unionByName(rows, allowMissingColumns=True).repartition("row_key").sortWithinPartitions("row_key", "chunk")
    return short.unionByName(together.mapInArrow(join, schema))


def encode_in_one_call(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The same result as ``encode_documents``, each text split and encoded whole by one call in one task.

    This takes less processor time where words rarely recur, but a text of
    hundreds of megabytes must fit into its task several times.
    """
    with open(ranks_path or default_ranks_path(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = in_small_batches(docs.drop("ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = piece_ids(ranks.value).encoding
        for batch in small_batches(batches):
            found = [packed(encoding.encode_ordinary(text)) for text in batch.column("text").fill_null("").to_pylist()]
            yield with_columns(batch, {"ids": pa.array(found, pa.binary())})

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("ids", BinaryType())]))


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """All columns of ``encoded`` with ``decoded``, the raw bytes that ``ids`` stand for."""
    with open(ranks_path or default_ranks_path(), "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks.value)
        for batch in small_batches(batches):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield with_columns(batch, {"decoded": pa.array(texts, pa.binary())})

    return encoded.mapInArrow(decode, schema)


@lru_cache(maxsize=2)
def token_bytes(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks_file).items()}
