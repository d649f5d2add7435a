"""Places and ranks of rows among all rows of a table.

Spark's own ranking windows over a whole table sort it in one task.  These give the
same numbers from running totals over ranges of the sort key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_total


def row_numbers(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place in the order, from 1."""
    return running_total(df.withColumn("_one", F.lit(1)), order_cols, "_one", name).drop("_one")


def ntile(place: Column, rows: int, groups: int) -> Column:
    """Number of the group that a place falls in, when ``rows`` are cut into ``groups``.

    Sizes differ by at most one, larger groups come first.
    """
    size, larger = divmod(rows, groups)
    in_larger = F.floor((place - 1) / (size + 1)) + 1
    later = F.floor((place - 1 - larger) / max(size, 1)) + 1
    return F.when(place <= larger * (size + 1), in_larger).otherwise(later).cast("int")


def value_ranks(df: DataFrame, column: str, percent_rank: str, cume_dist: str) -> DataFrame:
    """Add the share of other rows with a smaller value, and that of rows with none larger.

    Values are counted before they are ordered, so a frequent one is one row.  NULL
    counts as the smallest value.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
    ranked = running_total(counts, ["_value"], "_n", "_upto")
    rows = df.count()
    ranked = ranked.select("_value", *[share.alias(name) for name, share in (
        (percent_rank, (F.col("_upto") - F.col("_n")) / F.lit(float(max(1, rows - 1)))),
        (cume_dist, F.col("_upto") / F.lit(float(max(1, rows)))))])
    return df.join(ranked, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
