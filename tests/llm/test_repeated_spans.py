import random

from tagpulse.llm.repeated_spans import COVER, PERIOD, SPAN, remove_repeated_spans


def removed_by_force(rows):
    """(doc_id, text) -> kept words, from all windows of all documents."""
    first = {}
    for doc_id, text in rows:
        words = text.split()
        for i in range(len(words) - SPAN + 1):
            key = tuple(words[i : i + SPAN])
            first[key] = min(first.get(key, doc_id), doc_id)
    kept = {}
    for doc_id, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - SPAN + 1):
            if first[tuple(words[i : i + SPAN])] < doc_id:
                gone.update(range(i, i + SPAN))
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_brute_force(make_docs, sentence):
    rng = random.Random(2)
    passages = [sentence(rng, n) for n in (49, 50, 51, 80, 120)]
    texts = [sentence(rng, 90)]
    for _ in range(60):
        parts = [sentence(rng, rng.randrange(0, 70)) for _ in range(3)]
        texts.append("\n".join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    texts += [texts[3], texts[4][30:], "same " * 200, "same " * 120]
    rows = remove_repeated_spans(make_docs(texts)).collect()
    kept = removed_by_force(list(enumerate(texts)))
    assert any(row.n_removed for row in rows)
    for row in rows:
        assert row.text.split() == kept[row.doc_id]
        assert row.n_words == len(texts[row.doc_id].split())
        assert row.n_removed == row.n_words - len(kept[row.doc_id])
        if not row.n_removed:
            assert row.text == texts[row.doc_id]


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeated_spans(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(row.n_removed == 0 for row in rows)
    assert remove_repeated_spans(no_docs).count() == 0
