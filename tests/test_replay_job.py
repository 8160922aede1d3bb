"""Both statistics jobs in sequence, from text batches, equal a plain walk over the batches."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from tagpulse.functions.keys import tag_key
from tagpulse.plans.replay import replay_lines
from tagpulse.plans.update import SLOTS_SCHEMA, read_pending, read_versions
from tagpulse.sources import tables
from tagpulse.sources.post_log import classify_lines

from compare import diff, spark_rows

# Made up for the test: three batches with repeated tags, ties, late answers and a broken line.
LOG = {
    "2015_01_07_00_00_00": """1,0,0,2015_01_06_00_00_00,spark;python,10
2,1,1,2015_01_06_00_05_00,,20
3,1,1,2015_01_06_00_30_00,,30
4,0,0,2015_01_06_01_00_00,python;spark,11
5,1,4,2015_01_06_01_10_00,,30
6,0,0,2015_01_06_02_00_00,sql-server;c#;.net,12
7,1,6,2015_01_06_02_10_01,,20
8,1,6,2015_01_06_02_10_01,,-40
9,0,0,2015_01_06_03_00_00,java,13
10,1,9,2015_01_06_03_00_00,,30
11,1,999,2015_01_06_04_00_00,,50
12,0,0,2015_01_06_23_58_00,java,14
13,0,0,2015_01_06_12_00_00,c++,15
14,0,0,2015_01_06_13_00_00""",
    "2015_01_08_00_00_00": """15,1,12,2015_01_07_00_03_00,,20
16,1,17,2015_01_07_08_58_00,,-40
17,0,0,2015_01_07_09_00_00,python;spark,10
18,1,1,2015_01_07_10_00_00,,60""",
    "2015_01_09_00_00_00": """19,0,0,2015_01_08_06_00_00,java,13
20,1,19,2015_01_08_07_00_00,,70
13,0,0,2015_01_06_12_00_00,c++,15""",
}


def walk(posts, sla=timedelta(minutes=10), day=timedelta(days=1)):
    """Statistics by tag key after the last batch, going through the batches one by one.

    ``posts`` are (batch, id, type, parent, created, tag key), each id with one set of values.
    """
    batches = sorted({post[0] for post in posts})
    stats, slots, waiting, seen = {}, {}, {}, set()

    def add(key, latency, answered, unanswered):
        row = stats.setdefault(key, [0, 0, 0])
        for i, change in enumerate((latency, answered, unanswered)):
            row[i] += change

    for batch in batches:
        here = [post for post in posts if post[0] == batch]
        for _, post_id, kind, _, created, key in here:
            if kind == 0 and post_id not in seen:
                waiting[post_id] = (key, created)
                add(key, 0, 0, 1)
            seen.add(post_id)
        answers = {}
        for _, post_id, kind, parent, created, _ in here:
            if kind == 1 and parent in waiting:
                answers[parent] = min(answers.get(parent, created), created)
        slot = slots.setdefault(batch, {}) if batch != batches[0] else {}
        for question, answered in answers.items():
            key, asked = waiting.pop(question)
            latency = abs(answered - asked)
            add(key, latency // timedelta(milliseconds=1), 1, -1)
            slot.setdefault(key, [0, 0])[latency > sla] += 1
        for key, asked in waiting.values():
            if batch - day <= asked < batch:
                slot.setdefault(key, [0, 0])[1] += 1
    window = [slot for end, slot in slots.items() if end > batches[-1] - 2 * day]
    return {(key, *row, *(sum(slot.get(key, (0, 0))[i] for slot in window) for i in (0, 1))) for key, row in stats.items()}


def in_new_folder(spark, lines, **how):
    return replay_lines(spark, lines, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out", **how)


def test_worked_log(spark):
    lines = spark.createDataFrame([(name, line) for name, text in LOG.items() for line in text.split("\n")], "file_name string, line string")
    store, batches = in_new_folder(spark, lines, batches_per_run=1)
    assert len(batches) == 3
    expected = {
        ("python;spark", 1020000, 3, 0, 1, 0),
        (".net;c#;sql-server", 601000, 1, 0, 0, 0),
        ("java", 3900000, 3, 0, 1, 1),
        ("c++", 0, 0, 1, 0, 0),
    }
    assert set(spark_rows(read_versions(store, batches[-1:]).drop("version"))) == expected
    waiting = [{row.question_id for row in read_pending(store, batch).collect()} for batch in batches]
    assert waiting == [{12, 13}, {13}, {13}]
    slots = store.read_many("slots", batches, SLOTS_SCHEMA)
    assert set(spark_rows(slots)) == {("python;spark", 1, 0, batches[1]), ("java", 1, 0, batches[1]), ("java", 0, 1, batches[2])}


@pytest.mark.parametrize("batches_per_run", [3, 50])
def test_replay_equals_a_plain_walk(spark, data_root, batches_per_run):
    lines = tables.post_lines(spark, os.path.join(data_root, "sf0.001"))
    names = sorted(row[0] for row in lines.select("file_name").distinct().collect())[:10]
    lines = lines.where(lines.file_name.isin(names))
    typed = classify_lines(lines).where("reason is null and slot_end is not null").withColumn("key", tag_key("tags")).collect()
    first = {}
    for row in sorted(typed, key=lambda row: (row.slot_end, row.line)):
        first.setdefault(row.post_id, (row.post_type, row.parent_id, row.created_at, row.key))
    posts = [(end, post_id, *first[post_id]) for end, post_id in {(row.slot_end, row.post_id) for row in typed}]
    store, batches = in_new_folder(spark, lines.unionByName(lines), batches_per_run=batches_per_run)
    got = spark_rows(read_versions(store, batches[-1:]).drop("version"))
    assert diff(got, list(walk(posts))) is None
