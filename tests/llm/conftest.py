import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key long, root string, rows int, score double"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows, and columns whose names operators could use themselves."""
    rng = random.Random(1)
    long, plain = "\n".join(sentence(rng, 12) for _ in range(5000)), sentence(rng, 40)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "Short text"), (5, long), (5, long), (6, plain), (7, plain), (None, plain), (None, None), (8, "¿? 123 — …"), (9, "x" * 300_000)]
    return spark.createDataFrame([(i, t, None, None if k % 2 else "site", None, k, None, 1, None) for k, (i, t) in enumerate(rows)], DOCUMENT).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
