"""Skew-safe outer joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(left: DataFrame, right: DataFrame, left_key: str,
                           right_key: str) -> DataFrame:
    """Left join on an integer key that is often NULL, without a NULL hot spot.

    A shuffle join sends every NULL key to one reduce task.  Here such a row is
    joined on a hash of itself instead, which spreads these rows, and on a mark
    that no row of ``right`` has, so they match nothing.  ``right`` must already
    carry just the wanted columns, named apart from ``left``'s; ``right_key`` is
    dropped.
    """
    anonymous = F.col(left_key).isNull()
    marked = left.withColumns({
        "_key": F.when(anonymous, F.xxhash64(*left.columns)).otherwise(
            F.col(left_key).cast("bigint")),
        "_anonymous": anonymous})
    keyed = right.filter(F.col(right_key).isNotNull()).withColumns({
        "_key": F.col(right_key).cast("bigint"), "_anonymous": F.lit(False)})
    return marked.join(keyed, ["_key", "_anonymous"], "left").drop(
        "_key", "_anonymous", right_key)
