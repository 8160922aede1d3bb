"""Text log: parsing rules on made-up lines, and publish-then-read round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from tagpulse.sources.post_log import (
    format_post_line,
    parse_post_lines,
    read_post_log_text,
    write_post_log_text,
)
from tagpulse.plans.ingest import publish_post_log


def test_line_rules(spark):
    # Lines made up for this test, one per rule.
    lines = [
        ("2015_01_07_00_00_00", "1,0,0,2015_01_06_00_00_00,spark;python,10"),
        ("2015_01_07_00_00_00", " 2 ,1,1,2015_01_06_00_05_00,,20\r"),
        ("2015_01_07_00_00_00", "3,0,0,2015_01_05_24_00_00,;a;;b,"),
        ("2015_01_07_00_00_00", "4,0,0,2015_01_06_13_00_00"),
        ("2015_01_07_00_00_00", ""),
        ("2015_01_07_00_00_00", "5,0,0,2015_01_06_13_00_00,a,b,7"),
        ("2015_01_07_00_00_00", "6x,0,0,2015_01_06_13_00_00,a,7"),
        ("2015_01_07_00_00_00", "7,2,0,2015_01_06_13_00_00,a,7"),
        ("2015_01_07_00_00_00", "8,1,p,2015_01_06_13_00_00,,7"),
        ("2015_01_07_00_00_00", "9,1,1,2015-01-06 13:00:00,,7"),
        ("2015_01_07_00_00_00", "10,1,1,2015_01_06_13_00_00,,u7"),
    ]
    good, rejected = parse_post_lines(spark.createDataFrame(lines, "file_name string, line string"))
    g = {r["post_id"]: r for r in good.collect()}
    assert sorted(g) == [1, 2, 3]
    assert g[1]["tags"] == ["spark", "python"] and g[1]["parent_id"] is None and g[1]["user_id"] == 10
    assert g[2]["parent_id"] == 1 and g[2]["tags"] is None and g[2]["user_id"] == 20
    assert g[3]["tags"] == ["a", "b"] and g[3]["user_id"] is None
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == sorted(["fields", "fields", "fields", "id", "type", "parent", "time", "user"])


def test_publish_then_ingest_round_trip(spark, data_root):
    posts = spark.read.parquet(os.path.join(data_root, "sf0.001", "posts.parquet"))
    clean = posts.where(
        (F.col("post_type") == 0)
        & F.col("created_at").isNotNull()
        & F.col("tags").isNotNull()
        & ~F.exists("tags", lambda t: (t == "") | t.contains(",") | t.contains(";") | (F.trim(t) != t))
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    write_post_log_text(format_post_line(clean), folder)
    good, rejected = parse_post_lines(read_post_log_text(spark, folder))
    assert rejected.count() == 0
    cols = ["post_id", "post_type", "created_at", "tags", "user_id"]
    back = good.select(*cols)
    assert back.exceptAll(clean.select(*cols)).count() == 0
    assert clean.select(*cols).exceptAll(back).count() == 0


def test_publish_keeps_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert publish_post_log(spark, data_dir).count() == spark.read.parquet(f"{data_dir}/posts.parquet").count()
