import pytest

from tagpulse.llm.mixing import mix_sources, repeat_documents, source_targets


def targets_by_force(sizes, weights=(5, 2, 1), cap=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(cap * sizes[n] for n in capped)
        rest = sum(weight[n] for n in names if n not in capped)
        over = {n for n in names if n not in capped and left * weight[n] / rest > cap * sizes[n]}
        if not over:
            return {n: cap * sizes[n] if n in capped else left * weight[n] / rest for n in names}
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 1000, None: 50}, {"a": 5, "b": 5, "c": 5}, {"a": 1, "b": 2, "B": 900, "é": 40, "z": 1}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in source_targets(table).collect()}
    assert found == pytest.approx(targets_by_force(sizes))


def test_mix_comes_near_its_targets_and_repeats(make_docs):
    texts = [" ".join(["w"] * (i % 37 + 1)) + f" {i}" for i in range(900)]
    docs = make_docs(texts, ["big"] * 600 + ["mid"] * 250 + ["rare"] * 50)
    mixed = mix_sources(docs)
    rows = mixed.collect()
    for source in ("big", "mid", "rare"):
        own = [row for row in rows if row.source == source]
        assert sum(row.size * row.copies for row in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(0 <= row.copies <= 3 for row in own)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    assert repeat_documents(mixed).count() == sum(row.copies for row in rows)


def test_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == [*odd_docs.columns, "size", "source_size", "target", "copies"]
    assert mixed.count() == odd_docs.count()
    assert mix_sources(no_docs).count() == 0


def test_columns_may_have_any_names(make_docs):
    docs = make_docs(["a b", "c"]).withColumnsRenamed({"lang": "seed", "n_chars": "fraction"})
    assert mix_sources(docs.withColumnRenamed("seed", "doc")).count() == mix_sources(docs).count() == 2
