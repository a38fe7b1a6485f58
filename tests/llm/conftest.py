"""Small tables of documents for the operators on texts."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for columns of their own.
CLASHING = ("row", "id", "size", "source_size", "window", "key", "kept", "spans", "start", "n_words", "score", "class_id", "body", "doc", "__text")


def words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up prose: n words from a vocabulary in which some are far more frequent."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def documents(spark, texts, sources=None, ids=None):
    sources = sources or ["web"] * len(texts)
    ids = ids or range(len(texts))
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture()
def odd_documents(spark):
    """Rows with a null in each column, empty, blank, repeated and very long texts, and columns with names that operators use."""
    rng = random.Random(5)
    long = words(rng, 60_000, 5000)
    prose = words(rng, 80)
    rows = [
        (None, prose, None, None, None), (1, None, "en", "web", None), (2, "", "en", "web", 0), (3, " \n\t ", None, "web", 4),
        (4, long, "en", "books", len(long)), (5, prose, "en", "web", len(prose)), (5, prose, "en", "web", len(prose)),
        (6, "x" * 50_000, "de", None, 50_000), (7, "Größe 😀 naïve text with \x00 odd characters", "de", "web", 40),
        (8, "one two three", "en", "news", 13), (9, "<|endoftext|> is plain text", "en", "news", 27),
    ]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"'taken' AS `{name}`")
    return docs
