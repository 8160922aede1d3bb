import random
from itertools import combinations

import pytest

from tagpulse.llm import near_duplicates
from tagpulse.llm.near_duplicates import group_near_duplicates, one_per_group


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_force(texts):
    sets = [shingle_set(text) for text in texts]
    links, root = [0] * len(texts), list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (find(i), links[i]) for i in range(len(texts))}


@pytest.mark.parametrize("chunk", [256, 8])
def test_matches_brute_force(make_docs, sentence, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(3, 200)) for _ in range(40)]
    for base in texts[:12] + [sentence(rng, 150)] * 40:
        words = base.split()
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0], None, "", "one two", "one two"]
    rows = group_near_duplicates(make_docs(texts)).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == groups_by_force(texts)
    assert len(rows) == len(texts)


def test_units_stay_small_as_the_input_grows(make_docs, sentence, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT_BYTES", 2_000, raising=False)
    dealt, squares = [], near_duplicates.squares

    def keep(*args):
        dealt.append(squares(*args))
        return dealt[-1]

    monkeypatch.setattr(near_duplicates, "squares", keep)
    rng = random.Random(4)
    texts = [sentence(rng, 100, 5_000) for _ in range(600)]
    rows = group_near_duplicates(make_docs([text + end for text in texts for end in ("", " end")])).collect()
    assert {(row.class_id, row.n_links) for row in rows} == {(2 * i, 1) for i in range(600)}
    # About 100 shingles of 8 bytes a document: two or three documents fill a unit.
    sizes = [row["count"] for row in dealt[1].groupBy("unit").count().collect()]
    assert sum(sizes) == 1_200 and max(sizes) <= 20


def test_odd_rows(odd_docs, no_docs):
    rows = group_near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sorted(row.n_links for row in rows)[-2:] == [1, 1]
    assert one_per_group(odd_docs).columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in one_per_group(odd_docs).collect()) == list(range(8))
    assert group_near_duplicates(no_docs).count() == 0


def test_one_row_stays_of_repeated_ids_and_rows_without_id(spark, sentence):
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 100, 5_000) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a + " end"), (None, b), (None, b), (None, b + " end"), (3, c), (3, d), (4, d)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert (1, a) in kept and (3, c) in kept
    assert {row.text.removesuffix(" end") for row in kept} == {a, b, c, d}


def test_an_id_with_two_texts_keeps_the_links_of_both(spark, sentence):
    rng = random.Random(6)
    first, second = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, first), (1, second), (1, second), (2, first), (3, second), (None, second), (None, sentence(rng, 60))]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.class_id or 0, row.n_links) for row in found) == [(0, 0, 0), (0, 1, 3), (1, 1, 1), (1, 1, 3), (1, 1, 3), (2, 1, 1), (3, 1, 3)]
