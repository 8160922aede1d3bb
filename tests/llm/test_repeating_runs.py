import hashlib
import random

from tagpulse.llm.queries import repetition_report
from tagpulse.llm.repeating_runs import collapse_runs, find_runs


def runs_by_force(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looped_words(rng, size, vocabulary):
    words = [b"w%d" % rng.randrange(vocabulary) for _ in range(size)]
    start, end = sorted(rng.randrange(size + 1) for _ in range(2))
    period = rng.randint(1, max(1, (end - start) // 2))
    for i in range(start, end):
        words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_brute_force():
    rng, total = random.Random(3), 0
    for _ in range(400):
        texts = [looped_words(rng, rng.choice([0, 11, 12, 13, 40, 160]), rng.choice([1, 2, 3, 9, 300])) for _ in range(rng.randint(1, 4))]
        runs, bounds = find_runs(texts)
        expected = [(start + bounds[i], length, period) for i, words in enumerate(texts) for start, length, period in runs_by_force(words)]
        assert list(map(tuple, runs.tolist())) == sorted(expected, key=lambda run: (run[0], run[2]))
        total += len(expected)
    assert total > 200


def test_a_very_long_text_of_one_word_is_one_run():
    runs, _ = find_runs([[b"word"] * 200_000])
    assert runs.tolist() == [[0, 200_000, 1]]


def test_report_and_collapsed_text(make_docs):
    # Made up for the test: a line that somebody pasted five times.
    docs = make_docs(["first\tsome words\n" + "a b c " * 5 + "end", "no run\n here", None])
    rows = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert rows[0].text == "first\tsome words\na b c end" and rows[1].text == "no run\n here" and rows[2].text == ""
    assert rows[0].n_words == 19 and [tuple(run) for run in rows[0].runs] == [(3, 15, 3)]
    report = {row.doc_id: row for row in repetition_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[0]) == (0, 1, 3, 15, 3, 5000, sha("3,15,3\n"), sha("first some words a b c end"))
    assert tuple(report[2]) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_odd_rows(odd_docs, no_docs):
    clashing = odd_docs.withColumnRenamed("score", "runs")
    found = collapse_runs(clashing)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_words", "runs"]
    assert sorted(row.text for row in found.where("doc_id = 6").collect()) == ["word ", "word "]
    assert found.count() == odd_docs.count() and collapse_runs(no_docs).count() == 0
