"""Small made-up tables that hold the awkward rows every corpus operator must take."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, position double, node long"


def words(n, seed=0, step=7):
    """Invented words that repeat seldom."""
    return " ".join(f"w{chr(97 + (seed + i * step) % 26)}{chr(97 + (seed * 3 + i) % 26)}{(seed + i) % 11}" for i in range(n))


@pytest.fixture(scope="session")
def rows():
    long_text = words(60_000, 5)
    made_up = [
        (1, "The cat and the dog of the house in the garden. " * 3, "en", "a", 1), (2, None, "en", "a", None), (3, "", None, None, 0),
        (4, " \n\t ", "de", "b", 4), (5, long_text, "en", "a", 1), (6, long_text, "en", "b", 1), (7, words(40), "en", None, 1),
        (8, words(40), "en", "a", 1), (9, words(40) + " Tail, end", "fr", "b", 1), (10, "a\u00a0b \U0001f600 é\x0b|# <|endoftext|> X", "xx", "c", 1),
        (11, "word", "en", "a", 1), (12, "same same same same same same\nsame\nsame", "en", "a", 1), (13, words(500, 9), "es", "c", 1),
    ]
    return [(*r, 0, "x", 0.5, 9) for r in made_up]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
