"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

DOCS = "doc_id long, text string, lang string, source string, size int, score int"


def prose(seed: int, count: int) -> list[str]:
    """Invented words that depend on the seed alone."""
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioulnrstdmhb") for _ in range(draw.randint(2, 9))) for _ in range(count)]


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Nulls in every column, blank and very long texts, copies, repeated rows and clashing column names."""
    base = prose(1, 200)
    changed = [w if k % 67 else "changed" for k, w in enumerate(base)]
    rows = [
        (1, " ".join(base), "en", "a", 1, 1),
        (2, " ".join(changed), "en", "a", 1, 1),
        (3, " ".join(base).upper(), "en", None, 1, 1),
        (4, None, None, None, None, None),
        (5, "", "en", "b", 1, 1),
        (6, " \t\n ", "en", "b", 1, 1),
        (7, "one two", "en", "b", 1, 1),
        (8, "One  two", "en", "b", 1, 1),
        (9, " ".join(prose(2, 20_000)), "en", "b", 1, 1),
        (10, " ".join(prose(3, 60)), None, "c", 1, 1),
        (10, " ".join(prose(3, 60)), None, "c", 1, 1),
        (None, " ".join(prose(4, 60)), "en", "c", 1, 1),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], DOCS)
