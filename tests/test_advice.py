"""Advice and export lines on small posts made up for the tests, with results worked out by hand."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tagpulse.operators import advice
from tagpulse.sources.post_log import daily_lines


def at(day, hour=0):
    return datetime(2015, 1, day, hour, tzinfo=timezone.utc)


def test_gain_of_a_tag(spark):
    rows = [("a", 600_000), ("a", None), ("a;b", 1), ("b;c", 1), ("", 700_000)]
    gains = advice.added_tag_gain(spark.createDataFrame(rows, "tag_key string, latency_ms long")).collect()
    assert {(r.base_key, r.added_tag, r.extended_key, r.gain) for r in gains} == {("a", "b", "a;b", 0.5), ("", "a", "a", 0.5)}


def test_asker_is_left_out_before_ranking(spark):
    questions = spark.createDataFrame([(1, "a", 50), (2, "a", 50), (3, "a", 7), (4, "a", None), (5, "b", 7)], "question_id long, tag_key string, user_id long")
    answers = [(10, 1, at(1, 1), 7), (11, 1, at(1, 2), 8), (12, 1, at(1, 3), 8), (13, 2, at(1, 1), None), (14, 2, at(1, 2), 8)]
    found = advice.route_open_questions(questions, spark.createDataFrame(answers, "answer_id long, parent_id long, answered_at timestamp, user_id long"))
    assert sorted(tuple(r) for r in found.collect()) == [(3, 1, "a", 8, 0, 2), (4, 1, "a", 7, 1, 1), (4, 2, "a", 8, 0, 2)]


def test_latest_batch_at_or_before_asking(spark):
    asked = spark.createDataFrame([(at(1),), (at(2),), (at(2, 5),), (at(9, 1),)], "asked_at timestamp")
    ends = [int(at(2).timestamp() * 1e6), int(at(3, 12).timestamp() * 1e6)]
    found = advice.latest_batch(asked, ends).select("asked_at", F.unix_micros("window_end").alias("end")).orderBy("asked_at")
    assert [r.end for r in found.collect()] == [None, ends[0], ends[0], ends[1]]
    assert advice.latest_batch(asked, []).where("window_end IS NULL").count() == 4


def test_posts_that_a_line_cannot_carry(spark):
    posts = [
        (1, 0, None, at(5), ["a", "c d"], -1),
        (2, 0, None, None, ["a"], 1),
        (3, 0, None, at(5, 1), None, 1),
        (4, 1, None, at(5, 1), None, 1),
        (5, 0, None, at(5, 1), ["a,b"], 1),
        (6, 0, None, at(5, 1), ["a", "b "], 1),
        (7, 0, None, at(5, 1), ["a\nb"], 1),
        (8, 1, 1, at(5, 1), None, None),
    ]
    lines = daily_lines(spark.createDataFrame(posts, "post_id long, post_type int, parent_id long, created_at timestamp, tags array<string>, user_id long"))
    found = {r.post_id: r for r in lines.collect()}
    assert {k: r.reason for k, r in found.items()} == {1: None, 2: "time", 3: "tags", 4: "parent", 5: "changed", 6: "changed", 7: "changed", 8: None}
    assert (found[1].slot_name, found[1].line) == ("2015_01_06_00_00_00", "1,0,0,2015_01_05_00_00_00,a;c d,-1")
