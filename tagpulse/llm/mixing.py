"""Mix sources to target weights by repeating or thinning their documents.

Word totals per source give each source a target and so a repetition rate.
A document is taken floor(rate) times, and once more if a draw seeded by its
hash falls below the fraction. The draw has several seeds; each source uses the
seed whose total comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import written
from tagpulse.llm.words import word_count

SEEDS = 32


def draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on the key and the seed alone."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.pmod(F.xxhash64(key, seed.cast("int")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The sources, in order of code points with null last, get the weights in
    turn. The targets share the sum of all sizes by weight; none exceeds
    ``cap`` times its source's size, and what is left over goes to the others
    by weight. The windows run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(cap)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their cap in the order of most / weight. "level" is the target per unit
    # of weight if exactly the sources before this one are at their cap: it rises while
    # sources are capped and falls afterwards, so the largest level is the right one.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """All columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts words; ``copies`` says how often the mix takes the document.
    Null is a source of its own. A source without words has target 0 and its
    documents are left out. Equal rows get equal draws.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    key = F.xxhash64("doc_id", "text")
    sizes = written(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")), "mixing-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, cap), "mixing-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("times", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))

    again = rates.withColumnRenamed("source", "of")
    drawn = sizes.join(again, F.col("source").eqNullSafe(F.col("of")))
    sums = [F.sum(F.when(draw(F.col("key"), s) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"sum_{s}") for s in range(SEEDS)]
    sums = drawn.groupBy("of").agg(*sums, F.first("fraction").alias("part"), F.first("source_size").alias("whole"))
    misses = [F.struct(F.abs(F.col(f"sum_{s}") - F.col("part") * F.col("whole")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    seeds = sums.select("of", F.least(*misses).getField("seed").alias("seed"))
    plan = again.join(seeds.withColumnRenamed("of", "seed_of"), F.col("of").eqNullSafe(F.col("seed_of"))).drop("seed_of")
    plan = written(plan, "mixing-plan")

    # The document travels as one value, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"), key.alias("key"), F.col("source").alias("from"))
    mixed = rows.join(plan, F.col("from").eqNullSafe(F.col("of")))
    extra = (draw(F.col("key"), F.col("seed")) < F.col("fraction")).cast("int")
    return mixed.select("doc.*", "size", "source_size", "target", (F.col("times") + extra).cast("int").alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` says."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mixed.select("*", times.alias("taken_once")).drop("taken_once")
