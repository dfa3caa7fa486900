from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, node long, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from texts, with extra columns whose names the operators use themselves."""
    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, None, 7, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Random words, made up for the tests."""
    import random
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary):x}a" for _ in range(words))
