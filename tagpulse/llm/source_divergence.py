"""Compare the word use of sources, per language.

Identical texts of a language are first brought together with the number of
copies that each source has of them, so that each is cut into terms once.
Terms then get weighted counts per source. Two sources are compared over all
terms of their language, but only terms that a source really uses are ever
rows: the others all have the same share, so their number is enough.

A term's share is counted in billionths, smoothed by two occurrences. All
arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import written
from tagpulse.llm.words import in_small_batches, small_batches, texts_as_bytes

FEWEST_DOCUMENTS = 10
"""A language keeps the terms that occur in at least so many of its documents."""

TOP_TERMS = 10

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Byte table that lower-cases A-Z and blanks all other ASCII characters that are no letters."""

USES = "lang string, source string, term string, documents long, times long"


def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per language, source and term of distinct texts: documents that hold it, and its occurrences, copies included."""
    terms: defaultdict[bytes, int] = defaultdict()
    terms.default_factory = terms.__len__
    groups: defaultdict[tuple[str, str], int] = defaultdict()
    groups.default_factory = groups.__len__
    texts = [text.translate(LETTERS).split() for text in texts_as_bytes(batch.column("text"))]
    numbers = np.fromiter((terms[term] for text in texts for term in text), np.int64, sum(map(len, texts)))
    width = max(len(terms), 1)
    used, times = np.unique(np.repeat(np.arange(len(texts)), list(map(len, texts))) * width + numbers, return_counts=True)
    copies = [[(groups[lang, copy["source"]], copy["copies"]) for copy in held] for lang, held in zip(*(batch.column(c).to_pylist() for c in ("lang", "held")))]
    # One entry per text and source, next to the terms of the text.
    first = np.searchsorted(used, np.arange(len(texts) + 1) * width)
    text_of = np.repeat(np.arange(len(texts)), list(map(len, copies)))
    group, weight = np.array([pair for held in copies for pair in held], np.int64).reshape(-1, 2).T
    sizes = np.diff(first)[text_of]
    at = np.arange(sizes.sum()) + np.repeat(first[text_of] - np.cumsum(sizes) + sizes, sizes)
    key, place = np.unique(np.repeat(group, sizes) * width + used[at] % width, return_inverse=True)
    documents, total = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    np.add.at(documents, place, np.repeat(weight, sizes))
    np.add.at(total, place, np.repeat(weight, sizes) * times[at])
    names, owner = pa.array(list(terms), pa.binary()).cast(pa.string()), key // width
    langs, sources = (pa.array([name[i] for name in groups], pa.string()) for i in (0, 1))
    columns = [langs.take(pa.array(owner)), sources.take(pa.array(owner)), names.take(pa.array(key % width)), pa.array(documents), pa.array(total)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "documents", "times"])


def term_uses(docs: DataFrame) -> DataFrame:
    """``lang, source, term, documents, times``: how many documents of each source hold a term, and how often."""
    # Copies are counted by digest and texts reduced to one per digest in each task, so a text
    # moves once at most per task, however many copies there are.
    keyed = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("held"))
    distinct = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"]).drop("digest")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(count_terms, small_batches([batch], 2048))

    counted = in_small_batches(distinct).mapInArrow(count, USES)
    return counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"))


def share(times: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths, at least 1."""
    billionths = F.call_function("div", (times + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), (total + 2 * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, 1 + billionths)


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far sources are apart, and which terms set each apart.

    In part ``pair`` the items of a source are all other sources of its
    language and ``value`` their distance. In part ``term`` they are the terms
    that the source uses more than its language does, at most ``top_terms``.
    Ranks count from 1, greatest value first, then by item.

    Null text, language and source count as empty strings. A source without any
    kept term still has its rows; where a language keeps no term, all distances
    are 0. Repeated rows count as documents of their own. The result has a row
    for each pair of sources of a language, so its size grows with their square.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # A term has one row per source here, so these windows are no longer than a language has sources.
    term = Window.partitionBy("lang", "term")
    uses = term_uses(docs).withColumns({"in_documents": F.sum("documents").over(term), "lang_times": F.sum("times").over(term), "first": F.min("source").over(term)})
    used = written(uses.where(F.col("in_documents") >= fewest_documents).drop("documents", "in_documents"), "divergence-terms")
    langs = used.groupBy("lang").agg(F.count_if(F.col("source") == F.col("first")).alias("n_terms"), F.sum("times").alias("lang_total"))

    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"), F.count("*").alias("n_used"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    unused = F.coalesce(share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0))
    sources = written(sources.withColumn("unused", unused), "divergence-sources")
    shares = used.join(sources, ["lang", "source"]).withColumn("p", share(F.col("times"), F.col("total"), F.col("n_terms")))

    typical = shares.withColumn("q", share(F.col("lang_times"), F.col("lang_total"), F.col("n_terms"))).where("p > q")
    terms = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top_terms)
    pairs = source_distances(sources, shares).withColumn("rank", F.row_number().over(ranking))
    return pairs.unionByName(top)


def source_distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Distance of each source to every other one of its language, summed over all terms of the language."""
    other = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"), F.col("n_used").alias("other_used"))
    # Terms with the same share are alike here, and a source has few distinct shares.
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    as_if_alone = levels.join(other, "lang").where("source != item")
    as_if_alone = as_if_alone.select("lang", "source", "item", (F.col("terms") * distance(F.col("p"), F.col("other_unused"))).alias("value"), F.lit(0).alias("both"))
    ours = shares.select("lang", "term", "source", "p", "unused")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("other_unused"))
    p, q = F.col("p"), F.col("q")
    change = distance(p, q) - distance(p, F.col("other_unused")) - distance(q, F.col("unused"))
    shared = ours.join(theirs, ["lang", "term"]).where("source < item").select("lang", "source", "item", change.alias("value"), F.lit(1).alias("both"))
    # Each pair once: what each source has alone, corrected for the terms that both use.
    alone = as_if_alone.withColumns({"source": F.least("source", "item"), "item": F.greatest("source", "item")})
    summed = alone.unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("both").alias("both"))
    pairs = sources.join(other, "lang").where("source < item").join(summed, ["lang", "source", "item"], "left").fillna(0)
    neither = F.col("n_terms") - F.col("n_used") - F.col("other_used") + F.col("both")
    value = F.col("value") + F.when(neither > 0, neither * distance(F.col("unused"), F.col("other_unused"))).otherwise(0)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    return pairs.unionByName(pairs.withColumns({"source": F.col("item"), "item": F.col("source")}))
