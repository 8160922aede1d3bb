"""Search over stored tag sets, request parsing and exact lookups.

Terms follow a simple analyzer: ASCII letters lower-cased, then maximal runs of
``[a-z0-9_]`` optionally joined by single '.' or ':'. Scores are TF-IDF:

    idf(t) = 1 + ln(N / (df(t) + 1))
    score  = (matched terms / request terms) * sum(sqrt(tf) * idf^2) / sqrt(length)

rounded to 6 decimals before ranking so ties are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.keys import (
    KEY_SEP,
    decode_graph_term,
    folded_key,
    graph_term,
    key_from_parts,
    plain_form,
    request_tokens,
    terms,
)
from tagpulse.operators.best_matches import best_matches
from tagpulse.operators.shared_users import numbered_keys, with_names
from tagpulse.session import written

SEARCH_HITS = 10


def tag_terms(keys: DataFrame) -> DataFrame:
    """``tag_key, term, tf, length, df`` for every key (one document per row of ``keys``)."""
    t = keys.select("tag_key", terms("tag_key").alias("_t"))
    t = t.select("tag_key", F.size("_t").cast("bigint").alias("length"), F.explode("_t").alias("term"))
    tf = t.groupBy("tag_key", "term", "length").agg(F.count("*").cast("bigint").alias("tf"))
    df = tf.groupBy("term").agg(F.count("*").cast("bigint").alias("df"))
    return tf.join(df, "term").select("tag_key", "term", "tf", "length", "df")


def search_tag_sets(requests: DataFrame, index: DataFrame, n_docs: int, k: int = SEARCH_HITS) -> DataFrame:
    """Best ``k`` stored tag sets per request: ``request_id, rank, tag_key, score``."""
    index = written(index, "terms")
    keys = numbered_keys(index)
    idf = F.lit(1.0) + F.log(F.lit(float(n_docs)) / (F.col("df") + 1).cast("double"))
    weight = F.sqrt(F.col("tf").cast("double")) * idf * idf / F.sqrt(F.col("length").cast("double"))
    weighted = index.join(keys, "tag_key").select("term", "key_no", weight.alias("weight"))
    asked = requests.select("request_id", F.array_distinct(terms("query_text")).alias("terms")).where(F.size("terms") > 0)
    return with_names(best_matches(asked, weighted, k), keys).select("request_id", "rank", "tag_key", "score")


def request_keys(requests: DataFrame) -> DataFrame:
    """Typed text to an exact key: tokens sorted by code point and joined by ';'."""
    t = requests.select("request_id", request_tokens("query_text").alias("_tok")).where(F.size("_tok") > 0)
    return t.select("request_id", key_from_parts("_tok").alias("request_key"), F.size("_tok").cast("int").alias("n_tokens"))


def unknown_tags(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per request, each distinct typed token that is not a known tag name (case matters)."""
    tok = requests.select("request_id", F.explode(F.array_distinct(request_tokens("query_text"))).alias("tag"))
    return tok.join(vocabulary, tok.tag == vocabulary.tag_name, "left_anti").select("request_id", "tag")


def lookup_tag_sets(requests: DataFrame, vocabulary: DataFrame, state: DataFrame) -> DataFrame:
    """Exact lookup of typed combinations: 'found', 'unknown_tag' or 'unknown_combination'."""
    keys = request_keys(requests)
    stats = state.select(
        F.col("tag_key").alias("request_key"),
        F.col("answered").alias("_answered"),
        F.when(F.col("answered") != 0, F.col("total_latency_ms").cast("double") / F.col("answered").cast("double")).alias("_avg"),
        F.when(
            (F.col("window_in_time") + F.col("window_missed")) != 0,
            F.col("window_in_time").cast("double") / (F.col("window_in_time") + F.col("window_missed")).cast("double"),
        ).alias("_prob"),
        F.lit(True).alias("_found"),
    )
    unknown = unknown_tags(requests, vocabulary).select("request_id").distinct().withColumn("_unknown", F.lit(True))
    out = keys.join(stats, "request_key", "left").join(unknown, "request_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    outcome = F.when(found, "found").when(F.col("_unknown"), "unknown_tag").otherwise("unknown_combination")
    return out.select(
        "request_id",
        "request_key",
        outcome.alias("outcome"),
        F.when(found, F.col("_answered")).cast("bigint").alias("answered"),
        F.when(found, F.col("_avg")).alias("avg_response_ms"),
        F.when(found, F.col("_prob")).alias("probability"),
    )


NAMES_PER_BLOCK = 1_000
BROADCAST_NAMES = 100_000
"""Largest vocabulary that is sent to every task."""


def nearest_names(tokens: DataFrame, vocabulary: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct ``token``: the known name (``tag``) with the fewest edits, and their number.

    Case and full-width forms don't count as edits. Of equally near names, the one
    in more stored keys wins, then the first by code point. Every token meets every
    name, in blocks of names: one row per token and block, however many names there are.
    """
    n_names = vocabulary.count()
    n_blocks = n_names // NAMES_PER_BLOCK + 1
    tags = keys.select(F.explode(F.array_distinct(F.split("tag_key", KEY_SEP))).alias("tag_name"))
    names = vocabulary.join(tags.groupBy("tag_name").agg(F.count("*").alias("uses")), "tag_name", "left")
    name = F.struct(plain_form("tag_name").alias("plain"), (-F.coalesce("uses", F.lit(0))).alias("rarity"), "tag_name")
    blocks = names.groupBy(F.pmod(F.xxhash64("tag_name"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(name).alias("names"))
    if n_names <= BROADCAST_NAMES:
        blocks = F.broadcast(blocks)
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block")
    # A fixed number: tokens are small but take long to compare, and would otherwise be merged into one task.
    tasks = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = tokens.repartition(tasks, "token").select("token", plain_form("token").alias("typed"), every_block)
    edits = F.transform("names", lambda n: F.struct(F.levenshtein("typed", n["plain"]).alias("edits"), n["rarity"], n["tag_name"].alias("tag")))
    best = asked.join(blocks, "block").select("token", F.array_min(edits).alias("best"))
    return best.groupBy("token").agg(F.min("best").alias("best")).select("token", "best.tag", "best.edits")


def corrected_keys(requests: DataFrame, vocabulary: DataFrame, keys: DataFrame) -> DataFrame:
    """``request_id, corrected_key, edits``: typed text with each unknown tag replaced by the nearest known one.

    Tokens without a letter or digit are dropped. Without any known names, tokens stay as typed.
    """
    words = F.filter(request_tokens("query_text"), lambda t: t.rlike(r"[\p{L}\p{Nd}]"))
    typed = requests.select("request_id", F.explode(words).alias("token"))
    unknown = typed.select("token").distinct().join(vocabulary, F.col("token") == F.col("tag_name"), "left_anti")
    fixed = typed.join(nearest_names(unknown, vocabulary, keys), "token", "left")
    return fixed.groupBy("request_id").agg(
        key_from_parts(F.collect_set(F.coalesce("tag", "token"))).alias("corrected_key"),
        F.coalesce(F.sum("edits"), F.lit(0)).alias("edits"),
    )


def graph_terms(keys: DataFrame) -> DataFrame:
    enc = graph_term("tag_key")
    dec = decode_graph_term(enc)
    return keys.select("tag_key", enc.alias("graph_term"), dec.alias("decoded_key"), (dec == F.col("tag_key")).alias("round_trips"))


def folded_keys(keys: DataFrame) -> DataFrame:
    """Loose-match form of each key and how many keys share it (itself included)."""
    f = keys.select("tag_key", folded_key("tag_key").alias("folded_key"))
    n = f.groupBy("folded_key").agg(F.count("*").cast("bigint").alias("collisions"))
    return f.join(n, "folded_key").select("tag_key", "folded_key", "collisions")
