"""Column expressions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tagpulse.functions import (
    decode_graph_term,
    folded_key,
    graph_term,
    parse_log_time,
    request_tokens,
    seed_key,
    tag_key,
    terms,
)


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_tag_key_sorts_by_code_point_and_drops_empty(spark):
    assert _one(spark, tag_key, ["spark", "", "Python", "python", " a"], "x array<string>") == " a;Python;python;spark"
    assert _one(spark, tag_key, [], "x array<string>") == ""
    assert _one(spark, tag_key, None, "x array<string>") is None
    assert _one(spark, tag_key, ["b", "a", "b"], "x array<string>") == "a;b;b"


def test_request_tokens_split_on_unicode_white_space(spark):
    text = "spark java\tc# ,  　x "
    assert _one(spark, request_tokens, text) == ["spark", "java", "c#", ",", "x"]
    assert _one(spark, request_tokens, "   ") == []


def test_seed_key_decodes_and_sorts(spark):
    assert _one(spark, seed_key, "sql_server:c#") == "c#;sql-server"
    assert _one(spark, seed_key, ";spark;python") == "python;spark"
    assert _one(spark, seed_key, "a_b;c") == "a_b;c"


def test_graph_term_round_trip(spark):
    assert _one(spark, graph_term, "sql-server;c#") == "sql_server:c#"
    assert _one(spark, lambda c: decode_graph_term(graph_term(c)), "my_tag;x") == "my-tag;x"


def test_terms_fold_ascii_only(spark):
    assert _one(spark, terms, "C# c++ SQL-server vb.net Ää x:y") == ["c", "c", "sql", "server", "vb.net", "x:y"]


def test_folded_key_keeps_letters_and_digits(spark):
    assert _one(spark, folded_key, "lum.js;vor-3") == "lumjsvor3"
    assert _one(spark, folded_key, "Äb_c") == "Äbc"


def test_parse_log_time_hour_24_and_bad_values(spark):
    rows = spark.createDataFrame(
        [("2014_12_31_24_32_03",), ("2015_01_06_00_05_00",), ("2015-01-06 00:05:00",), ("2015_02_30_00_00_00",), ("",)],
        "x string",
    )
    got = [r["y"] for r in rows.select(F.unix_micros(parse_log_time("x")).alias("y")).collect()]
    utc = dt.timezone.utc
    assert got[0] == int(dt.datetime(2015, 1, 1, 0, 32, 3, tzinfo=utc).timestamp() * 1_000_000)
    assert got[1] == int(dt.datetime(2015, 1, 6, 0, 5, 0, tzinfo=utc).timestamp() * 1_000_000)
    assert got[2:] == [None, None, None]
