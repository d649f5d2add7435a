"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n_words: int, letters: str = "aeiou,bcdfgklmnprst") -> str:
    """Made-up words in lines of ten, the same for the same seed."""
    pick = random.Random(seed)
    vowels, others = letters.split(",")
    words = ["".join(pick.choice(others) + pick.choice(vowels)
                     for _ in range(pick.randint(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n_words, 10))


def documents(spark: SparkSession, texts: list, lang: str | None = "xx",
              source: str | None = "web") -> DataFrame:
    """A documents table of ``texts``, numbered from 0."""
    return spark.createDataFrame(
        [(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and long texts, repeated rows and odd white space."""
    long = prose(1, 30_000)
    same = (7, prose(2, 80), "xx", "web", 400)
    rows = [(0, None, None, None, None), (None, prose(3, 60), "xx", "web", 300),
            (2, "", "yy", "", 0), (3, " \n\t ", None, "web", 4), (4, "x" * 300_000, "yy", "web", 1),
            (5, long, "yy", None, len(long)), same, same, same,
            (8, same[1], "xx", "other", 400), (9, "été \U0001f600 \x00\x1f 12", "xx", "web", 9),
            (None, None, None, None, None), (10, "one", "yy", "web", 3), (10, "two", "yy", "web", 3)]
    return spark.createDataFrame(rows, SCHEMA)
