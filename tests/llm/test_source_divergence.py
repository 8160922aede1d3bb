import os
from pathlib import Path

import pytest

import tagpulse.llm
from compare import diff, duck_for, other_rows, spark_rows
from tagpulse.llm.queries import source_audit
from tagpulse.llm.source_divergence import source_divergence

REFERENCE = (Path(tagpulse.llm.__file__).parent / "source_divergence.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = other_rows(duck_for(path).execute(REFERENCE).fetchall())
    assert diff(spark_rows(source_audit(spark, path)), expected) is None


def test_copies_count_each_and_unused_terms_count_too(spark):
    texts = [("en", "a", "Red red apple")] * 12 + [("en", "b", "red pear")] * 11 + [("en", "c", "rare")] + [(None, None, None)]
    docs = spark.createDataFrame(texts, "lang string, source string, text string")
    rows = {(row.lang, row.source, row.part, row["item"]): row for row in source_divergence(docs).collect()}
    # red, apple and pear are kept: 24, 12 and 0 occurrences in a; 11, 0 and 11 in b; none in c.
    share = lambda times, total: 1 + 10**9 * (times + 2) // (total + 6)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    a, b, c = [share(n, 36) for n in (24, 12, 0)], [share(n, 22) for n in (11, 0, 11)], [share(0, 0)] * 3
    assert rows["en", "a", "pair", "b"].value == rows["en", "b", "pair", "a"].value == sum(map(apart, a, b))
    assert rows["en", "c", "pair", "a"].value == sum(map(apart, a, c))
    assert rows["en", "b", "term", "pear"].rank == 1
    assert not [key for key in rows if key[0] == ""]  # a language with one source has no pairs, and no kept term


def test_odd_rows(odd_docs, no_docs):
    assert source_divergence(odd_docs.withColumnRenamed("score", "copies")).count() > 0
    assert source_divergence(no_docs).count() == 0
