import os
from collections import Counter

import pytest

from tagpulse.llm.language_profiles import identify_languages, learn_profiles, letter_groups, most_frequent
from tagpulse.llm.queries import languages


def groups_by_force(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f" {' '.join(words)} " if words else ""
    found = Counter(padded[i : i + size] for size in (1, 2, 3) for i in range(len(padded) - size + 1))
    return Counter({group: times for group, times in found.items() if group != " "})


def named(number):
    return "".join(chr(number >> shift & 0x1FFFFF) for shift in (42, 21, 0)).replace("\0", " ")


@pytest.mark.parametrize("text", ["", "a", "A  b-c", "42!", "\n Über, über 9 Straßen ", "漢字 \U0001f600x"])
def test_letter_groups_equal_brute_force(text):
    found, expected = Counter(letter_groups(text).tolist()), groups_by_force(text)
    assert sum(found.values()) == sum(expected.values())
    assert Counter(named(number).strip() for number in found.elements()) == Counter(group.strip() for group in expected.elements())


def test_most_frequent_first():
    assert most_frequent(letter_groups("aab aab"), 1).tolist() == [ord("a")]


def test_held_out_accuracy(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{path}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held_out = languages(spark, path).where("held_out").join(truth, "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 0
    assert all(0 <= row.score <= 1 for row in held_out)


def test_odd_rows(spark, odd_docs, no_docs, make_docs):
    learned = learn_profiles(make_docs(["the cat sat on the mat"]).unionByName(odd_docs.drop("score"), allowMissingColumns=True))
    found = identify_languages(odd_docs, learned)
    assert found.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score"]
    rows = {row.doc_id: row for row in found.collect()}
    assert found.count() == odd_docs.count()
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[6].lang_pred == "en"
    assert identify_languages(no_docs, learned).count() == 0
    assert {row.lang_pred for row in identify_languages(odd_docs, learn_profiles(no_docs)).collect()} == {"und"}
