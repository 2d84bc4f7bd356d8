"""Corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Turn texts, or (text, lang, source), into a documents table with ids from 0."""
    def build(rows, first: int = 0):
        rows = [r if isinstance(r, tuple) else (r, "en", "web") for r in rows]
        return spark.createDataFrame(
            [(first + i, t, lang, source, len(t) if t is not None else None)
             for i, (t, lang, source) in enumerate(rows)], DOCUMENTS)
    return build


@pytest.fixture()
def prose():
    """A maker of random prose from invented words."""
    rng = random.Random(7)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vel", "or", "ist", "un"]

    def write(n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    return write
