"""A table of odd documents, all made up for the tests."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark


def prose(seed: int, n: int) -> str:
    """``n`` made-up words, some of them frequent function words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ki lo mu na pe ri so tu ve".split()
    return " ".join(rng.choice(("the", "of", "and", "to")) if rng.random() < 0.3 else
                    "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    long = prose(1, 400)
    return [
        (1, long, "en"), (2, long, "en"), (2, long, "en"), (3, long.replace("the", "THE"), None),
        (4, None, "en"), (5, "", None), (6, " \t\n\x0b\f\r ", "en"), (7, "one two", "en"),
        (8, "Grüße aus Köln 😀 — naïve", "de"), (9, prose(2, 30_000), "en"),
        (10, "x" * 20_000, None), (11, "same line here\n" * 40, "en"), (12, prose(3, 60) + "\n" + prose(4, 60), "en"),
        (None, prose(5, 80), "en"), (None, None, None),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """Columns named like those the operators use inside."""
    return spark.createDataFrame([(*r, "a", 1) for r in odd_rows],
                                 "doc_id long, text string, lang string, words string, id int")
