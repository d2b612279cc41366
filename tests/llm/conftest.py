"""Made-up documents with awkward rows, shared by the tests of this folder."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, words: int) -> list[str]:
    """Invented words that hardly repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ste", "ru", "Ón", "fa"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def rows():
    base, shared = prose(1, 300), prose(2, 60)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t ", "one", "One", "a b c d e f", "A b c d e f",
             " ".join(prose(3, 90) + shared + prose(4, 80)), " ".join(prose(5, 20) + shared), "\n".join(prose(6, 5000)),
             "x " * 80, " ".join(prose(7, 40))]
    return [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
