import random

from pyspark.sql import functions as F

from tagpulse.llm.spot_signatures import fingerprint, likeness, similar_texts, with_next, with_signatures


def test_chains_follow_common_words(make_docs):
    docs = with_signatures(make_docs(["Read the Old, grey book of spells.", "read old the grey book: of spells"]), "text", "spots")
    parts = {row.doc_id: row.spots for row in docs.collect()}
    assert len(parts[0]) == len(parts[1]) == 2
    assert len(set(parts[0]) & set(parts[1])) == 1  # "spells" after "of" is in both


def test_likeness_bears_edits(make_docs, sentence):
    rng = random.Random(6)
    texts = ["".join(f"the {word} " if rng.random() < 0.3 else word + " " for word in sentence(rng, 300).split()) for _ in range(2)]
    docs = make_docs([texts[0], texts[0], texts[0][:1_200] + " changed", texts[1], "", None])
    rows = {row.doc_id: row for row in with_signatures(docs, "text", "spots").withColumn("print", fingerprint(F.col("spots"))).collect()}
    assert rows[0].print == rows[1].print and rows[4].print == rows[5].print != ""
    table = with_signatures(docs, "text", "spots").select("doc_id", "spots")
    first = table.filter("doc_id = 0").select(F.col("spots").alias("other"))
    found = {row.doc_id: row for row in table.crossJoin(first).select("doc_id", likeness(F.col("spots"), F.col("other")).alias("a"), likeness(F.col("spots"), F.col("other"), 0.9).alias("b")).collect()}
    assert found[1].a == 1.0 and 0.5 < found[2].a < 1 and found[3].a < 0.2
    assert found[2].b in (0.0, found[2].a)


def test_long_runs_of_common_words(make_docs):
    docs = with_signatures(make_docs(["the " * 200_000 + "end", "The end"]), "text", "spots")
    assert docs.select("spots").distinct().count() == 1


def test_next_document(spark, odd_docs, no_docs):
    rng = random.Random(7)
    for count in (1, 2, 3, 500):
        ids = rng.sample(range(-(10**12), 10**12), count)
        docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
        order = sorted(ids, reverse=True)
        expected = dict(zip(order, [*order[1:], order[0]]))
        assert {row.doc_id: row.next_text for row in with_next(docs, ["text"]).collect()} == {i: f"t{n}" for i, n in expected.items()}
    assert with_next(odd_docs, ["text"]).count() == odd_docs.count()
    assert with_next(no_docs, ["text"]).count() == 0


def test_similar_texts_match_brute_force(make_docs, odd_docs, no_docs):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"the w{rng.randrange(10_000)} x{rng.randrange(50)}" for _ in range(rng.randrange(5, 60))]
        texts.append(" ".join(words))
        for edits in (0, 1, 3, 8):
            changed = [f"the new{rng.randrange(99)}" if rng.random() < edits / len(words) else word for word in words]
            texts.append(" ".join(changed[: rng.randrange(len(words) * 3 // 4, len(words) + 1)] if edits else words))
    docs = make_docs([*texts, "", None])
    sets = {row.doc_id: frozenset(row.spots) for row in with_signatures(docs, "text", "spots").collect()}
    first = {}
    for doc_id in sorted(sets):
        first.setdefault(sets[doc_id], doc_id)
    for least in (0.5, 0.8):
        members, pairs = similar_texts(docs, least)
        assert dict(map(tuple, members.collect())) == {doc_id: first[spots] for doc_id, spots in sets.items()}
        expected = {frozenset((i, j)) for a, i in first.items() for b, j in first.items() if i < j and len(a & b) >= least * len(a | b)}
        rows = pairs.collect()
        assert expected and len(rows) == len(expected) and {frozenset(row[:2]) for row in rows} == expected
    assert similar_texts(odd_docs)[0].count() == 7
    assert similar_texts(no_docs)[1].count() == 0
