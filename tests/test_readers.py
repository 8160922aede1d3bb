"""Exports and vocabularies are read by column name; large versions are written by several tasks."""

import json

from pyspark.sql import functions as F

from tagpulse.session import new_run_dir
from tagpulse.sources.forum_export import EXPORT_SOURCE_NAMES, normalize_export, read_export_csv, read_export_json
from tagpulse.sources.store import StateStore
from tagpulse.sources.vocabulary import read_vocabulary_csv

# One question made up for the test; 0 stands for a missing value.
RECORD = {name: "0" for name in EXPORT_SOURCE_NAMES} | {
    "Id": "77",
    "PostTypeId": "1",
    "CreationDate": "2015-01-05 10:00:00",
    "Body": 'two\nlines, "quoted"',
    "Tags": "<c++><spark>",
}


def check(export):
    assert export.select("id", "post_type_id", "body", "deletion_date").first()[:] == (77, 1, RECORD["Body"], "0")
    post = normalize_export(export).first()
    assert (post.post_id, post.post_type, post.tags, post.parent_id, post.user_id) == (77, 0, ["c++", "spark"], None, None)


def test_csv_columns_in_any_order(spark, tmp_path):
    names = ["Extra", *reversed(EXPORT_SOURCE_NAMES)]
    quoted = ",".join('"' + (RECORD | {"Extra": "x"})[name].replace('"', '""') + '"' for name in names)
    (tmp_path / "export.csv").write_text(",".join(names) + "\n" + quoted + "\n")
    check(read_export_csv(spark, str(tmp_path / "export.csv")))


def test_json_array(spark, tmp_path):
    (tmp_path / "export.json").write_text(json.dumps([RECORD | {"Id": 77, "Extra": 1}]))
    check(read_export_json(spark, str(tmp_path / "export.json")))


def test_vocabulary_by_name(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("Id,TagName,Count\n1,scala,5\n2,c#,9\n")
    assert sorted(row.tag_name for row in read_vocabulary_csv(spark, str(tmp_path / "tags.csv")).collect()) == ["c#", "scala"]


def test_a_large_version_gets_several_files(spark):
    store = StateStore(spark, new_run_dir(spark, "test_store"))
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("tag_key"), (F.col("id") % 1_000 == 0).cast("long").alias("v"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        store.write("stats", rows, "one")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    stored = store.read_run("stats", "one", "tag_key string")
    assert stored.count() == 200_000
    assert stored.where("v = 0").select(F.input_file_name()).distinct().count() > 1
