"""Fingerprint texts by what follows their common words.

Function words (articles, prepositions, forms of "to be") occur evenly in prose
but hardly in menus or tables. Each run of them is an anchor; the next three
content words form a signature. A fingerprint is the set of a text's
signatures, and likeness is the Jaccard similarity of two sets. Everything here
is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import written

COMMON_WORDS = (
    "the of and to in is was for that with on are this a an be by as at from or it "
    "der die das und ist von mit den zu ein eine für auf nicht im dem des sich "
    "le la les et est un une dans que pour du pas au par sur qui "
    "el los las y es una por con del de en se lo no"
)
"""Frequent function words of English, German, French and Spanish."""

ANCHOR = "\u0001"
NOT_A_WORD = "[^\\p{L}\\p{N}]+"
ONE_COMMON_WORD = f" (?:{'|'.join(dict.fromkeys(COMMON_WORDS.split()))})(?= )"
ANCHOR_RUN = f" {ANCHOR}[{ANCHOR} ]*"
"""Neither pattern repeats a group: Java would recurse once per repetition and overflow on long runs."""

CHAIN = 3


def content_words(text: Column) -> Column:
    """Lower-cased words without the common ones; a word that followed some begins with ANCHOR."""
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), NOT_A_WORD, " "), F.lit(" "))
    marked = F.regexp_replace(F.regexp_replace(spaced, " +", " "), ONE_COMMON_WORD, f" {ANCHOR}")
    marked = F.regexp_replace(marked, ANCHOR_RUN, f" {ANCHOR}")
    return F.split(F.trim(marked), " ")


def chains(words: Column, only_anchored: bool) -> Column:
    """Sorted distinct hashes of each word and the next two; fewer at the end of the text."""

    def chain(word: Column, at: Column) -> Column:
        key = F.xxhash64(word, *[F.get(words, at + i) for i in range(1, CHAIN)])
        return F.when(word.startswith(ANCHOR), key) if only_anchored else key

    return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, chain))))


def with_signatures(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the signature set of a text column as an array of long.

    A text without common words uses the chains from every word, so each text
    has a signature; an empty or null text has that of the empty word.
    """
    found = docs.withColumn("content_words_", content_words(F.coalesce(F.col(text_col), F.lit(""))))
    found = found.withColumn(name, chains(F.col("content_words_"), True))
    found = found.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(chains(F.col("content_words_"), False)))
    return found.drop("content_words_")


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: equal sets give equal fingerprints."""
    return F.array_join(F.transform(signatures, F.hex), " ")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1.

    The sizes bound it from above; pairs that cannot reach ``least`` get 0
    without a comparison of their members.
    """
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    return F.when(small < least * large, 0.0).otherwise(shared / (F.size(left) + F.size(right) - shared))


def similar_texts(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Find all texts whose signature sets have a likeness of at least ``least`` (above 0, below 1).

    Returns two tables. ``members`` names for each ``doc_id`` the smallest id
    with the same signature set (``same_as``). ``pairs`` holds the similar sets
    once each, by those ids: ``left_id`` (the set with fewer members),
    ``right_id`` and ``likeness``. So copies are not expanded into pairs.
    Documents with a null id are left out; repeated rows count once.

    Sets are partitioned by length, so that similar ones are in the same
    partition or in neighbouring ones. Within them, two similar sets share one
    of the rarest signatures of each; only such pairs are compared.
    """
    signed = with_signatures(docs.filter("doc_id is not null").select("doc_id", "text"), "text", "spots")
    signed = written(signed, "signatures")
    sets = written(signed.groupBy("spots").agg(F.min("doc_id").alias("id")).withColumn("length", F.size("spots")), "signature-sets")
    members = signed.join(sets, "spots").select("doc_id", F.col("id").alias("same_as")).distinct()

    single = sets.select("id", "length", F.explode("spots").alias("spot"))
    shared = single.groupBy("spot").count()
    by_rarity = Window.partitionBy("id", "length").orderBy("count", "spot")
    ranked = single.join(shared, "spot").withColumn("rank", F.row_number().over(by_rarity))
    # A set that misses more than its first (1 - least) share of signatures cannot be similar.
    rare = ranked.filter((F.col("count") > 1) & (F.col("rank") <= F.col("length") - F.ceil(F.col("length") * least - 1e-9) + 1))
    rare = rare.withColumn("part", F.floor(F.log("length") / F.log(F.lit(1 / least)) + 1e-9)).select("id", "length", "spot", "part")

    left = rare.select(F.col("id").alias("left_id"), F.col("length").alias("left_length"), "spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    right = rare.select(F.col("id").alias("right_id"), F.col("length").alias("right_length"), "spot", "part")
    ordered = F.struct("left_length", "left_id") < F.struct(F.col("right_length").alias("left_length"), F.col("right_id").alias("left_id"))
    met = left.join(right, ["part", "spot"]).filter(ordered & (F.col("left_length") >= F.col("right_length") * least - 1e-9))
    met = met.select("left_id", "right_id").distinct()
    compared = met.join(sets.select(F.col("id").alias("left_id"), F.col("spots").alias("left_spots")), "left_id")
    compared = compared.join(sets.select(F.col("id").alias("right_id"), F.col("spots").alias("right_spots")), "right_id")
    pairs = compared.select("left_id", "right_id", likeness(F.col("left_spots"), F.col("right_spots")).alias("likeness"))
    return members.select("doc_id", "same_as"), pairs.filter(F.col("likeness") >= least)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``; the last one is followed by the first.

    Ids are cut into ranges of about equal size, one window each. The first row
    of each range is copied to the end of the range above it, so no window spans
    more than one range. Rows with a null id come last.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]

    def below(bounds: Column) -> Column:
        return F.coalesce(F.size(F.filter(bounds, lambda bound: bound <= F.col("doc_id"))), F.lit(0))

    if cuts:
        # First the group of cuts, then the place within it.
        group = below(F.array(*[F.lit(g[0]) for g in groups]))
        inner = F.get(F.array(*[F.array(*[F.lit(cut) for cut in g]) for g in groups]), group - 1)
        part = F.when(F.col("doc_id").isNull() | (group == 0), 0).otherwise((group - 1) * width + below(inner))
    else:
        part = F.lit(0)
    placed = docs.withColumn("range_", part.cast("int"))
    firsts = placed.groupBy("range_").agg(F.max("doc_id").alias("first_")).orderBy(F.desc("range_")).collect()
    above = [firsts[-1], *firsts[:-1]] if firsts else []
    edges = spark.createDataFrame([(row["first_"], other["range_"]) for row, other in zip(firsts, above)], "first_ long, also_ int")
    copied = placed.join(F.broadcast(edges), F.col("doc_id").eqNullSafe(F.col("first_")), "left")
    homes = F.array_compact(F.array(F.struct(F.col("range_").alias("range"), F.lit(False).alias("copy")), F.when(F.col("also_").isNotNull(), F.struct(F.col("also_").alias("range"), F.lit(True).alias("copy")))))
    spread = copied.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(homes).alias("home_"))
    order = Window.partitionBy("home_.range").orderBy("home_.copy", F.desc_nulls_last("doc_id"), *[F.col(c) for c in columns[:1]])
    followed = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.filter("not home_.copy").drop("home_")
