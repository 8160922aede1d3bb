"""Group documents whose sets of five-word shingles are at least 80% alike.

1. Documents with equal sets form a class; only one of each class goes on.
2. Classes that agree in one band of MinHash values meet in a bucket. Their
   signatures are compared a few values at a time. A pair is dropped as soon as
   the probability that it reaches the threshold is negligible.
3. What is left links classes to clusters. Within each cluster the similarities
   are computed exactly, which gives the links and the final groups.

Pairs exist only inside a task, as numpy arrays: tasks return links per document
and one edge per member. Large buckets and clusters are cut into squares of
CHUNK x CHUNK members that run in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagpulse.llm.tables import written
from tagpulse.llm.words import hash_windows, hash_words, in_small_batches, mix, small_batches, texts_as_bytes

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 32, 4
"""A pair at the threshold misses all bands with a probability of 5 in 100 million."""

TOLERANCE = 1e-6
STEP = 16
CHUNK = 256
COLUMNS = 1 << 15
UNIT_BYTES = 8 << 20
"""Signatures or shingle sets that small groups bring into one unit, on average at most."""

SALTS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    hashes = hash_words(text.split())
    return np.unique(hash_windows(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def signature(members: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    low, best = members.astype(np.uint32), np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), 2_048):
        turned = (low[start : start + 2_048] ^ SALTS[: BANDS * ROWS, None]) * (SALTS[BANDS * ROWS :, None] | np.uint32(1))
        np.minimum(best, turned.min(axis=1), out=best)
    return best


def least_matches() -> np.ndarray:
    """By number of compared values, the fewest matches with which a pair stays.

    With all similarities equally likely at first, the probability of at least
    the threshold after m matches in n values is P(Binomial(n + 1, threshold) <= m).
    """
    fewest = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chances = np.cumsum([comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m) for m in range(n + 1)])
        fewest.append(int(np.searchsorted(chances, TOLERANCE)))
    return np.array(fewest)


LEAST_MATCHES = least_matches()


def likely_pairs(left: np.ndarray, right: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (as indexes into ``values``) that no step drops."""
    matches = np.zeros(len(left), np.int32)
    for step, fewest in enumerate(LEAST_MATCHES):
        part = values[:, step * STEP : (step + 1) * STEP]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        stay = matches >= fewest
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def stars(count: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join linked members: each member that has a link, and the first member it is connected to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(count))
    return linked, root[linked]


def squares(members: DataFrame, group: str, size: str, total: int) -> DataFrame:
    """Deal the members of groups into units of bounded work: ``unit``, ``side`` (0 both, 1 left, 2 right).

    Small groups share units, whose number grows with ``total``, the bytes that
    all members hold at most. A group of more than CHUNK members is cut into
    chunks, and each pair of chunks is a unit.
    """
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = max(4 * tasks, total // UNIT_BYTES + 1)
    chunks = F.ceil(F.col(size) / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), chunks).cast("int")

    def pair(other: Column) -> Column:
        unit = F.xxhash64(F.col(group), F.least(mine, other), F.greatest(mine, other))
        return F.struct(unit.alias("unit"), F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side"))

    alone = F.array(F.struct(F.pmod(F.xxhash64(group), F.lit(units)).alias("unit"), F.lit(0).alias("side")))
    places = F.when(chunks <= 1, alone).otherwise(F.transform(F.sequence(F.lit(0), chunks - 1), pair))
    return members.withColumn("place", F.explode(places)).select("*", "place.unit", "place.side").drop("place")


def pairs_within(groups: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs to compare in a unit whose rows are sorted by group, in arrays of bounded length."""
    starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1 if len(groups) else 0))
    ends = np.append(starts[1:], len(groups))
    lefts, rights, held = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        own = np.arange(start, end)
        if sides[start:end].any():
            left, right = own[sides[start:end] == 1], own[sides[start:end] == 2]
            left, right = np.repeat(left, len(right)), np.tile(right, len(left))
        else:
            left, right = np.triu_indices(end - start, 1)
            left, right = left + start, right + start
        lefts.append(left)
        rights.append(right)
        held += len(left)
        if held > 1 << 19:
            yield np.concatenate(lefts), np.concatenate(rights)
            lefts, rights, held = [], [], 0
    if held:
        yield np.concatenate(lefts), np.concatenate(rights)


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each ``doc_id`` with ``root``, the smallest id it reaches.

    Neighbours are moved to the smallest neighbour in turn until nothing changes
    (large-star and small-star steps). Each round is written to the shared folder.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.filter("a <> b").distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = written(small.filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("root"))
        state = now


def describe(docs: DataFrame) -> DataFrame:
    """Per document with words: a key of its shingle set and the set's size, its signature (low bytes) and its bands."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text"))):
                members = shingles(text)
                if not len(members):
                    continue
                values, packed = signature(members), members.tobytes()
                bands = [xxh3_64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(values.reshape(BANDS, ROWS))]
                key = [xxh3_64_intdigest(packed, seed) - (1 << 63) for seed in (0, 1)]
                rows.append({"doc_id": doc_id, "key": key, "signature": values.astype(np.uint8).tobytes(), "bands": bands, "set_bytes": len(packed)})
            yield pa.RecordBatch.from_pylist(rows, schema=DESCRIBED)

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(work, "doc_id long, key array<long>, signature binary, bands array<long>, set_bytes long")


DESCRIBED = pa.schema(
    [("doc_id", pa.int64()), ("key", pa.list_(pa.int64())), ("signature", pa.binary()), ("bands", pa.list_(pa.int64())), ("set_bytes", pa.int64())]
)


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges between classes whose signatures leave a chance of enough similarity."""
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").count().filter("count > 1")
    members = banded.join(sizes, "bucket").join(classes.select("doc_id", "signature"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        ids = table.column("doc_id").to_numpy()
        # A document may be in several buckets of a unit; its links are joined by id.
        distinct, place = np.unique(ids, return_inverse=True)
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for left, right in pairs_within(table.column("bucket").to_numpy(), table.column("side").to_numpy()):
            left, right = likely_pairs(left, right, values)
            linked, root = stars(len(distinct), place[left], place[right])
            lefts.append(linked)
            rights.append(root)
        return pa.table({"a": distinct[np.concatenate(lefts)], "b": distinct[np.concatenate(rights)]})

    total = classes.count() * BANDS * BANDS * ROWS  # a signature for each band
    return squares(members, "bucket", "count", total).groupBy("unit").applyInArrow(compare, "a long, b long")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets, by products of 0/1 matrices a slice of members at a time."""
    both = [*left, *right]
    lengths = [len(s) for s in both]
    distinct, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), lengths)
    counts = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, len(distinct), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        table = np.zeros((len(both), min(COLUMNS, len(distinct) - start)), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        counts += table[: len(left)] @ table[len(left) :].T
    return counts


def exact_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per class and unit, how many documents it is linked to, and one edge (``b``) where it has a link."""
    sizes = clusters.groupBy("root").count()
    members = docs.select("doc_id", "text").join(clusters.join(sizes, "root"), "doc_id").dropDuplicates(["doc_id"])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(text).tobytes() for text in texts_as_bytes(batch.column("text"))]
            yield batch.drop_columns(["text"]).append_column("members", pa.array(sets, pa.binary()))

    members = members.select("doc_id", "root", "count", "copies", "text").mapInArrow(to_sets, "doc_id long, root long, count long, copies long, members binary")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("root")
        ids, copies, sides = (table.column(name).to_numpy() for name in ("doc_id", "copies", "side"))
        roots = table.column("root").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("members").to_pylist()]
        sizes, links, edge = np.array([len(s) for s in sets]), np.zeros(len(ids), np.int64), np.arange(len(ids))
        starts = np.flatnonzero(np.diff(roots, prepend=roots[0] - 1))
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            own = np.arange(start, end)
            left, right = (own[sides[own] == 1], own[sides[own] == 2]) if sides[own].any() else (own, own)
            if not len(left) or not len(right):
                continue
            shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
            alike = shared >= THRESHOLD * (sizes[left][:, None] + sizes[right] - shared) - 1e-6
            alike &= left[:, None] != right
            links[left] += alike @ copies[right]
            if left is not right:
                links[right] += copies[left] @ alike
            at_left, at_right = np.nonzero(alike)
            linked, root = stars(len(ids), left[at_left], right[at_right])
            edge[linked] = root
        return pa.table({"doc_id": ids, "links": links, "b": ids[edge]})

    total = clusters.agg(F.sum("set_bytes")).first()[0] or 0
    return squares(members, "root", "count", total).groupBy("unit").applyInArrow(compare, "doc_id long, links long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``): its group and its links.

    ``class_id`` is the smallest ``doc_id`` that a chain of links reaches,
    ``same_as`` the smallest with an equal shingle set, and ``n_links`` the
    number of other documents with a similarity of at least 0.8. Documents
    without words are alone in their group. Rows that repeat an id count as
    documents of their own, whether they repeat its text or not. So do rows
    without an id; a group has no id if none of its members has one.
    """
    if ids_are_distinct(docs):
        return group_rows(docs)
    rows = written(docs.select("doc_id", "text").withColumn("key_", F.monotonically_increasing_id()), "numbered-rows")
    rows = with_made_ids(rows, F.col("key_"))
    groups = written(group_rows(rows.select(F.col("row_id_").alias("doc_id"), "text")), "groups")
    groups = groups.join(rows.select(F.col("row_id_"), F.col("doc_id").alias("given")), F.col("row_id_") == groups["doc_id"])
    for name in ("class_id", "same_as"):
        smallest = groups.groupBy(name).agg(F.min("given").alias("smallest"))
        groups = groups.join(smallest, name).withColumn(name, F.col("smallest")).drop("smallest")
    return groups.select(F.col("given").alias("doc_id"), "class_id", "same_as", "n_links")


def group_rows(docs: DataFrame) -> DataFrame:
    """Groups and links of documents whose ids are distinct and not null."""
    described = written(describe(in_small_batches(docs)), "signatures")
    grouped = described.groupBy("key").agg(F.min("doc_id").alias("same_as"), F.count("*").alias("copies"))
    classes = written(
        described.join(grouped, "key").filter("doc_id = same_as").dropDuplicates(["doc_id"]).select("doc_id", "copies", "signature", "bands", "set_bytes"), "classes"
    )
    clusters = connect(candidate_edges(classes))
    every = clusters.unionByName(clusters.select(F.col("root").alias("doc_id"), "root").distinct())
    every = written(every.join(classes.select("doc_id", "copies", "set_bytes"), "doc_id"), "clusters")
    links = written(exact_links(docs, every), "links")
    groups = connect(links.select(F.col("doc_id").alias("a"), "b"))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = grouped.join(linked.withColumnRenamed("doc_id", "same_as"), "same_as", "left").join(groups.withColumnRenamed("doc_id", "same_as"), "same_as", "left")
    found = described.select("doc_id", "key").join(found, "key")
    found = found.select(
        "doc_id",
        F.coalesce("root", "same_as").alias("class_id"),
        "same_as",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = docs.filter("not coalesce(text, '') rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return found.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("same_as"), F.lit(0).cast("long").alias("n_links")))


def ids_are_distinct(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty()


def with_made_ids(rows: DataFrame, made: Column) -> DataFrame:
    """Add ``row_id_``: ``doc_id`` for the row with its smallest ``key_``, and ``made`` plus a number above all usual ids for other rows."""
    firsts = rows.filter("doc_id is not null").groupBy("doc_id").agg(F.min("key_").alias("first_"))
    made = made + F.lit(1 << 62)
    return rows.join(firsts, "doc_id", "left").withColumn("row_id_", F.when(F.col("key_") == F.col("first_"), F.col("doc_id")).otherwise(made))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for each row (``row_id_``); rows that repeat an id and its text count once.

    That is ``doc_id`` where there is one. Rows without an id, and further texts
    under the same id, get one made from their text.
    """
    if ids_are_distinct(docs):
        return docs.withColumn("row_id_", F.col("doc_id"))
    rows = written(docs.dropDuplicates(["doc_id", "text"]).withColumn("key_", F.xxhash64("doc_id", "text")), "distinct-rows")
    return with_made_ids(rows, F.shiftrightunsigned("key_", 2))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays, or one without an id if none has any."""
    rows = with_row_ids(docs)
    groups = group_rows(rows.select(F.col("row_id_").alias("doc_id"), "text"))
    extra = groups.filter("doc_id <> class_id").select(F.col("doc_id").alias("row_id_")).distinct()
    return rows.join(extra, "row_id_", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
