"""Key checks: uniqueness and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.row_checks import _where


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows, with ``occurrences``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def duplicate_combinations(df: DataFrame, columns: list[str],
                           ignore_nulls: str = "none") -> DataFrame:
    """Key combinations occurring in two or more rows, with ``occurrences``.

    ``ignore_nulls``: ``none`` groups NULLs as ordinary values, ``all`` skips
    rows whose keys are all NULL, ``any`` skips rows with any NULL key.
    """
    if ignore_nulls == "all":
        df = df.filter(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns]))
    elif ignore_nulls == "any":
        df = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    elif ignore_nulls != "none":
        raise ValueError(f"unknown ignore_nulls {ignore_nulls!r}")
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str,
            child_where=None, parent_where=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (one row per child row).

    Parent keys are de-duplicated before the anti join so only distinct keys
    are shuffled.
    """
    keys = (_where(parent, parent_where).select(F.col(field).alias("_parent_key"))
            .filter(F.col("_parent_key").isNotNull()).distinct())
    kids = _where(child, child_where).filter(F.col(column).isNotNull())
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti")
