"""Answerer audiences and the co-answer graph between tag sets.

``members`` rows are distinct ``(user_id, tag_key)``: the user wrote at least
one valid answer to a valid question with that tag key. Everything here is
computed from ``members`` with joins and aggregations; seed-based queries
restrict the work to the seeds' audiences before pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.keys import seed_key, tag_key
from tagpulse.operators.posts import earliest_copy, is_valid_answer, is_valid_question, valid_answers, valid_questions
from tagpulse.operators.ranking import split_group_rank
from tagpulse.operators.shared_users import count_shared, numbered_keys, with_names
from tagpulse.session import written

DEFAULT_SAMPLE_SIZE = 2000
DEFAULT_GRAPH_SIZE = 100
DEFAULT_MIN_DOC_COUNT = 1
ALTERNATIVES = 6
APPROX_RSD = 0.02
"""Relative standard deviation asked of the distinct-count sketch (about 1.6% in practice)."""


def _answer_pairs(posts: DataFrame) -> DataFrame:
    """``(user_id, tag_key)`` for each answer with a known writer to a valid question (not distinct)."""
    q = valid_questions(posts).select("question_id", "tag_key")
    a = valid_answers(posts).where(F.col("user_id").isNotNull()).select("parent_id", "user_id")
    return a.join(q, a.parent_id == q.question_id).select("user_id", "tag_key")


def answerer_memberships(posts: DataFrame) -> DataFrame:
    """Distinct ``(user_id, tag_key)``; the posts are read and spread by id only once."""
    rows = posts.select(
        "post_id",
        "batch_end",
        F.when(is_valid_question(), F.col("post_id")).when(is_valid_answer(), F.col("parent_id")).alias("thread"),
        F.when(is_valid_question(), tag_key("tags")).alias("asked"),
        F.when(is_valid_answer(), F.col("user_id")).alias("user_id"),
    )
    return thread_memberships(earliest_copy(rows, "post_id", "batch_end", ["thread", "asked", "user_id"]))


def thread_memberships(posts: DataFrame) -> DataFrame:
    """Memberships from one row per post: ``thread`` (the question's id), ``asked`` (a question's tag key) and ``user_id`` (an answer's writer)."""
    posts = posts.where("thread is not null and (asked is not null or user_id is not null)")
    answered = posts.select("asked", "user_id", F.max("asked").over(Window.partitionBy("thread")).alias("tag_key"))
    return answered.where("asked is null and tag_key is not null").select("user_id", "tag_key").distinct()


def answerer_profiles(members: DataFrame) -> DataFrame:
    """Per user: their distinct tag keys sorted by code point, and how many."""
    return members.groupBy("user_id").agg(
        F.array_sort(F.collect_list("tag_key")).alias("tag_keys"),
        F.count("*").cast("bigint").alias("n_tag_keys"),
    )


def audience_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("tag_key").agg(F.count("*").cast("bigint").alias("audience"))


def approx_audience_sizes(posts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct answerers per tag set from a HyperLogLog++ sketch, skipping the exact distinct shuffle."""
    return (
        _answer_pairs(posts)
        .groupBy("tag_key")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("est_audience"))
    )


def _named(counted: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per counted tag set: ``group, label, tag_key, key_no, users``."""
    pairs = counted.select("group", "label", F.explode(F.arrays_zip("key_nos", "counts")).alias("_p"))
    pairs = pairs.select("group", "label", F.col("_p.key_nos").alias("key_no"), F.col("_p.counts").cast("bigint").alias("users"))
    return with_names(pairs, keys)


def _best(counted: DataFrame, keys: DataFrame, k: int) -> DataFrame:
    """``group, key_no, tag_key, users, rank``: the ``k`` largest counts of each group, equal ones by code point of the key."""
    order = Window.partitionBy("group").orderBy(F.col("users").desc(), F.col("tag_key"))
    return _named(counted, keys).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("label")


def co_answer_edges(members: DataFrame) -> DataFrame:
    """Shared answerers for every ordered pair of tag sets (self pairs give the audience)."""
    keys = numbered_keys(members)
    counted = count_shared(members.select(F.col("tag_key").alias("group"), "user_id"), members, keys)
    return _named(counted, keys).select(F.col("group").alias("source_key"), F.col("tag_key").alias("target_key"), F.col("users").alias("shared_users"))


def explore_seeds(requests: DataFrame) -> DataFrame:
    """Explore requests with their seed key and parameters (defaults filled in)."""
    return requests.select(
        "request_id",
        seed_key("start_key").alias("seed_key"),
        F.coalesce("sample_size", F.lit(DEFAULT_SAMPLE_SIZE)).alias("sample_size"),
        F.coalesce("size", F.lit(DEFAULT_GRAPH_SIZE)).alias("size"),
        F.coalesce("min_doc_count", F.lit(DEFAULT_MIN_DOC_COUNT)).alias("min_doc_count"),
    )


def _ranked_audience(seeds: DataFrame, members: DataFrame) -> DataFrame:
    """``seed_key, user_id, sample_rank``: each seed's answerers in MD5 order, up to the largest sample asked for."""
    limits = seeds.groupBy("seed_key").agg(F.max("sample_size").alias("_limit"))
    aud = members.join(limits, members.tag_key == limits.seed_key).select("seed_key", "user_id", "_limit")
    return split_group_rank(
        aud,
        "seed_key",
        F.md5(F.col("user_id").cast("string")),
        "user_id",
        limit=F.col("_limit"),
        name="sample_rank",
    )


def seed_audience(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Per request: the seed's answerers in MD5 order of their id text, up to the sample size."""
    seeds = explore_seeds(requests)
    return (
        seeds.join(_ranked_audience(seeds, members), "seed_key")
        .where(F.col("sample_rank") <= F.col("sample_size"))
        .select("request_id", "seed_key", "user_id", "sample_rank")
    )


def _sample() -> Column:
    """Names the sample of a request: requests with the same seed and sample size share it."""
    return F.concat_ws(":", "sample_size", "seed_key")


def _sample_vertices(seeds: DataFrame, members: DataFrame, keys: DataFrame) -> DataFrame:
    """``group, key_no, tag_key, users, rank``: tag sets most common in each sample, as many as any request asks for."""
    samples = seeds.select("seed_key", "sample_size", _sample().alias("group")).distinct()
    users = samples.join(_ranked_audience(seeds, members), "seed_key").where(F.col("sample_rank") <= F.col("sample_size"))
    most = seeds.agg(F.max("size")).first()[0] or 0
    return _best(count_shared(users.select("group", "user_id"), members, keys, keep=max(most, 0)), keys, most)


def top_vertices(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Per request: tag sets most common among the sampled answerers of its seed.

    Ranks fall with the number of users, so a request's limits only cut the end of its sample's list.
    """
    seeds = explore_seeds(requests)
    ranked = _sample_vertices(seeds, members, numbered_keys(members))
    return (
        seeds.select("request_id", "size", "min_doc_count", _sample().alias("group"))
        .join(ranked, "group")
        .where((F.col("users") >= F.col("min_doc_count")) & (F.col("rank") <= F.col("size")))
        .select("request_id", "tag_key", "users", F.col("rank").cast("int"))
    )


def explore_neighbourhood(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Per request: co-answer edges among its top vertices, the strongest of each source first.

    A request has at most ``size`` vertices, so no source has more than ``size`` edges to
    cut. Requests with the same seed and limits share one graph, whose edges stay packed
    in a list per source until they are returned.
    """
    seeds = explore_seeds(requests).withColumn("group", _sample()).withColumn("label", F.concat_ws(":", "size", "min_doc_count", "group"))
    keys = numbered_keys(members)
    graphs = seeds.select("group", "label", "size", "min_doc_count").distinct()
    vertices = (
        graphs.join(_sample_vertices(seeds, members, keys), "group")
        .where((F.col("users") >= F.col("min_doc_count")) & (F.col("rank") <= F.col("size")))
        .select("label", "tag_key", "key_no")
    )
    vertices = written(vertices, "vertices")
    lists = vertices.groupBy("label").agg(F.collect_list("key_no").alias("key_nos"))
    wanted = vertices.select("label", F.col("tag_key").alias("group")).join(lists, "label")
    among = members.join(vertices.select("tag_key").distinct(), "tag_key", "left_semi")
    counted = count_shared(among.select(F.col("tag_key").alias("group"), "user_id"), among, keys, wanted=wanted)
    strongest = F.array_sort(F.flatten(F.collect_list(F.arrays_zip(F.transform("counts", lambda n: -n).alias("less"), F.col("key_nos").alias("key_no")))))
    edges = counted.groupBy("group", "label").agg(strongest.alias("edges"))
    out = edges.join(seeds.select("request_id", "label"), "label").select("request_id", "group", F.posexplode("edges").alias("at", "edge"))
    out = out.select("request_id", F.col("group").alias("source_key"), F.col("edge.key_no").alias("key_no"), (-F.col("edge.less")).cast("bigint").alias("shared_users"), (F.col("at") + 1).alias("edge_rank"))
    named = vertices.select("key_no", F.col("tag_key").alias("target_key")).distinct()
    return out.join(F.broadcast(named), "key_no").select("request_id", "source_key", "target_key", "shared_users", "edge_rank")


def alternatives(seeds: DataFrame, members: DataFrame, k: int = ALTERNATIVES) -> DataFrame:
    """For ``(request_id, seed_key)`` rows: up to ``k`` other tag sets sharing the most answerers."""
    keys = numbered_keys(members)
    users = members.join(seeds.select(F.col("seed_key").alias("tag_key")).distinct(), "tag_key")
    # One more than asked for, since the seed itself is among its best.
    best = _best(count_shared(users.select(F.col("tag_key").alias("group"), "user_id"), members, keys, keep=k + 1), keys, k + 1)
    order = Window.partitionBy("group").orderBy("rank")
    top = best.where(F.col("group") != F.col("tag_key")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    top = top.select(
        F.col("group").alias("seed_key"),
        F.col("rank").cast("int"),
        F.col("tag_key").alias("alternative_key"),
        F.col("users").alias("shared_users"),
    )
    return seeds.select("request_id", "seed_key").join(top, "seed_key")


def recommend_alternatives(requests: DataFrame, members: DataFrame) -> DataFrame:
    seeds = explore_seeds(requests).select("request_id", "seed_key")
    return alternatives(seeds, members).select("request_id", "seed_key", "rank", "alternative_key", "shared_users")


def audience_overlap(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Per compare request: both audience sizes, shared answerers and shared / source size."""
    pairs = requests.select(
        "request_id",
        seed_key("source_key").alias("source_key"),
        seed_key("target_key").alias("target_key"),
    )
    keys = numbered_keys(members)
    targets = pairs.select(F.col("source_key").alias("group"), F.col("target_key").alias("tag_key")).distinct().join(keys, "tag_key")
    wanted = targets.groupBy("group").agg(F.collect_list("key_no").alias("key_nos")).withColumn("label", F.lit(None).cast("string"))
    sources = members.join(pairs.select(F.col("source_key").alias("tag_key")).distinct(), "tag_key", "left_semi")
    counted = count_shared(sources.select(F.col("tag_key").alias("group"), "user_id"), members, keys, wanted=wanted)
    shared = _named(counted, keys).select(F.col("group").alias("source_key"), F.col("tag_key").alias("target_key"), F.col("users").alias("shared_users"))
    sizes = audience_sizes(members)
    s_src = sizes.select(F.col("tag_key").alias("source_key"), F.col("audience").alias("source_size"))
    s_tgt = sizes.select(F.col("tag_key").alias("target_key"), F.col("audience").alias("target_size"))
    out = pairs.join(shared, ["source_key", "target_key"], "left").join(s_src, "source_key", "left").join(
        s_tgt, "target_key", "left"
    )
    src_size = F.coalesce("source_size", F.lit(0)).cast("bigint")
    shared_users = F.coalesce("shared_users", F.lit(0)).cast("bigint")
    return out.select(
        "request_id",
        "source_key",
        "target_key",
        src_size.alias("source_size"),
        F.coalesce("target_size", F.lit(0)).cast("bigint").alias("target_size"),
        shared_users.alias("shared_users"),
        F.when(src_size != 0, shared_users.cast("double") / src_size.cast("double")).alias("relevancy"),
    )


def with_overlap_and_chances(recs: DataFrame, members: DataFrame, probability: DataFrame) -> DataFrame:
    """Add the seed's audience size, relevancy and both sides' answer probability."""
    sizes = audience_sizes(members).select(
        F.col("tag_key").alias("seed_key"), F.col("audience").alias("seed_audience_size")
    )
    p_seed = probability.select(F.col("tag_key").alias("seed_key"), F.col("probability").alias("seed_probability"))
    p_alt = probability.select(
        F.col("tag_key").alias("alternative_key"), F.col("probability").alias("alternative_probability")
    )
    out = recs.join(sizes, "seed_key", "left").join(p_seed, "seed_key", "left").join(p_alt, "alternative_key", "left")
    return out.withColumn(
        "relevancy", F.col("shared_users").cast("double") / F.col("seed_audience_size").cast("double")
    )
