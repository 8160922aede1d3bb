import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def random_words(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(words))


@pytest.fixture(scope="session")
def sentence():
    """Makes a text of so many random words, some of them frequent."""
    return random_words


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts; ids count up from 0."""

    def make(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null values in each column, empty and blank texts, repeated rows, and columns named like results."""
    rng = random.Random(5)
    rows = [
        (1, None, None, None, 7),
        (2, "", "en", "a", 7),
        (3, " \n\t ", "en", "a", 7),
        (None, random_words(rng, 80), "en", "b", 7),
        (4, "x", "en", None, None),
        (5, random_words(rng, 5_000), "en", "b", 7),
        (6, "word " * 300, "en", "a", 7),
        (6, "word " * 300, "en", "a", 7),
        (7, "é ß 漢字 \U0001f600\x1c", "de", "c", 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
