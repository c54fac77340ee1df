"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns named like those that operators add or use on the way.
CLASHING = "score double, predicted int, rep long, family long, kind string, label int, words string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"

WORDS = {"en": "the and house river water green stone walk with from long light over under between".split(),
         "de": "der und haus fluß wasser grün stein gehen mit von lang licht über unter zwischen".split()}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Random words of one language, as a sentence."""
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS[lang]) + chosen.choice(["", "", "s", "er", "en"]) for _ in range(n)) + "."


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A documents table with clashing extra columns from (id, text) pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, "en", None, None if t is None else len(t), 9.0, 9, i, 9, "x", 9, None) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple]:
    """Null, empty, blank, very long, repeated and non-Latin texts, and a row without an id."""
    long = prose(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "a"), (6, "語 😀 é"), (7, "x" * 60_000),
            (8, prose(2, 60)), (8, prose(2, 60)), (None, prose(3, 60)), (10, "12345 !!! ???")]
