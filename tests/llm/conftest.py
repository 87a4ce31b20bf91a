"""Small document tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random
from string import ascii_lowercase

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, size long, shard string, key string, part int, "
          "component string")
WORDS = "the river runs past old mill where two boats wait for morning light and nobody speaks of rain".split()


def sentence(seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(ascii_lowercase) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and ids, and extra
    columns whose names the operators use themselves."""
    extra = (7, "x", "y", 3, "z")
    rows = [(i, sentence(i), "en" if i % 2 else "fr", f"s{i % 3}", *extra) for i in range(30)]
    rows += [(40, None, "en", "s0", *extra), (41, "", None, None, *extra), (42, " \t\n ", "en", "s1", *extra),
             (43, "word", "fr", "s1", *extra), (44, "Ünï çödé 🙂 " * 5, None, "s2", *extra), (None, sentence(3), None, None, *extra),
             (45, sentence(99, 60_000), "en", "s0", *extra), (46, sentence(5), "en", None, *extra)]
    return spark.createDataFrame(rows + rows[:3] + rows[30:32], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
