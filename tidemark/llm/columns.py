"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab and the line-break controls.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may name it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*keys: Column) -> Column:
    """A repeatable pseudo-random number in (0, 1) for each distinct key."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """Rename all columns but ``used``, so that added ones cannot clash with them."""
    return docs.toDF(*[n if n in used else f"_{i}" for i, n in enumerate(docs.columns)])


def put_back(docs: DataFrame, names: list[str], used: list[str]) -> DataFrame:
    """Select the columns that ``set_aside`` renamed, under their ``names`` before it."""
    return docs.select(*[F.col(n if n in used else f"_{i}").alias(n)
                         for i, n in enumerate(names)])
