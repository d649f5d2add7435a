"""Aggregate checks: statistics per group (or table) compared with bounds.

All statistics are built-in aggregates, so Spark combines them map-side
before the shuffle; a hot group costs one partial buffer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.reshape import percentiles
from tidemark.operators.row_checks import _where


def outside_bounds(value: Column, min_value=None, max_value=None,
                   strictly: bool = False) -> Column:
    """True when ``value`` breaks a bound; NULL values never fail."""
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((value <= min_value) if strictly else (value < min_value))
    if max_value is not None:
        bad = bad | ((value >= max_value) if strictly else (value > max_value))
    return F.coalesce(bad, F.lit(False))


def _grouped(df: DataFrame, by: list[str] | None, *aggs: Column) -> DataFrame:
    return df.groupBy(*(by or [])).agg(*aggs)


STATISTICS = {"min": F.min, "max": F.max, "sum": F.sum, "mean": F.avg, "avg": F.avg}


def statistic_out_of_bounds(df: DataFrame, column: str, statistic: str = "mean",
                            by: list[str] | None = None, min_value=None, max_value=None,
                            strictly: bool = False, where=None) -> DataFrame:
    """Groups whose min, max, sum or mean is outside bounds, with ``statistic``."""
    stats = _grouped(_where(df, where), by, STATISTICS[statistic](column).alias("statistic"))
    return stats.filter(outside_bounds(F.col("statistic"), min_value, max_value, strictly))


def stdev_out_of_bounds(df: DataFrame, column: str, by: list[str] | None = None,
                        min_value=None, max_value=None, strictly: bool = False,
                        where=None) -> DataFrame:
    """Groups whose sample standard deviation is outside bounds, with ``stdev``."""
    stats = _grouped(_where(df, where), by, F.stddev_samp(column).alias("stdev"))
    return stats.filter(outside_bounds(F.col("stdev"), min_value, max_value, strictly))


def quantile_out_of_bounds(df: DataFrame, column: str, quantile: float = 0.5,
                           by: list[str] | None = None, min_value=None, max_value=None,
                           strictly: bool = False, where=None) -> DataFrame:
    """Groups whose exact, linearly interpolated quantile is outside bounds."""
    stats = percentiles(_where(df, where), column, [quantile], by, ["quantile_value"])
    return stats.filter(outside_bounds(F.col("quantile_value"), min_value, max_value, strictly))


def distinct_count_out_of_bounds(df: DataFrame, column: str, by: list[str] | None = None,
                                 min_value=None, max_value=None, equal_to=None,
                                 greater_than=None, less_than=None, where=None) -> DataFrame:
    """Groups whose exact count of distinct non-NULL values breaks a bound."""
    stats = _grouped(_where(df, where), by, F.count_distinct(column).alias("distinct_count"))
    n = F.col("distinct_count")
    if equal_to is not None:
        bad = n != equal_to
    elif greater_than is not None:
        bad = n <= greater_than
    elif less_than is not None:
        bad = n >= less_than
    else:
        bad = outside_bounds(n, min_value, max_value)
    return stats.filter(bad)


def unique_share(df: DataFrame, column: str, min_value=None, max_value=None,
                 by: list[str] | None = None) -> DataFrame:
    """Share of distinct values among non-NULL values (1 with no values) and ``passed``."""
    stats = _grouped(df, by, F.count_distinct(column).alias("_d"), F.count(column).alias("_n"))
    share = F.when(F.col("_n") == 0, F.lit(1.0)).otherwise(
        F.col("_d").cast("double") / F.col("_n"))
    return stats.select(*(by or []), share.alias("proportion")).withColumn(
        "passed", ~outside_bounds(F.col("proportion"), min_value, max_value))


def row_count_check(df: DataFrame, by: list[str] | None = None, min_value=None,
                    max_value=None, equal_to=None) -> DataFrame:
    """Row count per group (one table-wide row without ``by``) and ``passed``."""
    stats = _grouped(df, by, F.count(F.lit(1)).alias("row_count"))
    n = F.col("row_count")
    ok = (n == equal_to) if equal_to is not None else ~outside_bounds(n, min_value, max_value)
    return stats.withColumn("passed", ok)


def multicolumn_total(df: DataFrame, left: list[Column], right: list[Column]) -> DataFrame:
    """Table-wide column totals: sum of ``left`` sums against sum of ``right`` sums.

    Each sum skips NULLs and an all-NULL sum counts as 0.
    """
    def total(cols):
        parts = [F.coalesce(F.sum(c), F.lit(0)) for c in cols]
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out
    return (df.agg(total(left).alias("left_total"), total(right).alias("right_total"))
            .withColumn("difference", F.col("left_total") - F.col("right_total"))
            .withColumn("passed", F.col("difference") == 0))


def not_null_share(df: DataFrame, column: str, by: list[str] | None = None,
                   at_least: float = 0.0, at_most: float = 1.0) -> DataFrame:
    """Share of non-NULL values per group and whether it lies within bounds."""
    share = (F.count(column).cast("double") / F.count(F.lit(1))).alias("not_null_share")
    return _grouped(df, by, share).withColumn(
        "passed", (F.col("not_null_share") >= at_least) & (F.col("not_null_share") <= at_most))


def groups_without_values(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups in which every value of ``column`` is NULL.

    Without ``by`` one row is returned when the column is entirely NULL or
    the table is empty.
    """
    return _grouped(df, by, F.count(column).alias("_n")).filter(F.col("_n") == 0).drop("_n")


def constant_groups(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values are exactly one distinct value (``only_value``)."""
    stats = _grouped(df, by, F.count_distinct(column).alias("_d"),
                     F.min(column).alias("only_value"))
    return stats.filter(F.col("_d") == 1).drop("_d")


def distinct_values_set_check(df: DataFrame, column: str, values: list,
                              mode: str = "equal_set") -> DataFrame:
    """Observed values outside a set (``unexpected``) and set values never seen (``missing``).

    ``in_set`` reports only unexpected values, ``contain_set`` only missing
    ones, ``equal_set`` both.  NULL is always unexpected for in_set/equal_set.
    """
    spark = df.sparkSession
    observed = df.select(F.col(column).cast("string").alias("value")).distinct()
    expected = spark.createDataFrame([(str(v),) for v in values], "value string")
    parts = []
    if mode in ("in_set", "equal_set"):
        parts.append(observed.join(expected, observed["value"].eqNullSafe(expected["value"]),
                                   "left_anti").withColumn("problem", F.lit("unexpected")))
    if mode in ("contain_set", "equal_set"):
        parts.append(expected.join(observed, "value", "left_anti")
                     .withColumn("problem", F.lit("missing")))
    if not parts:
        raise ValueError(f"unknown mode {mode!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_at_frequency_rank(df: DataFrame, column: str, values: list, top_n: int = 1,
                            where=None) -> DataFrame:
    """The value at frequency rank exactly ``top_n`` (ties by smaller value) and
    whether it belongs to ``values``.  Only a top-k is sorted, never the table.
    """
    counts = (_where(df, where).filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
    ranked = counts.orderBy(F.col("occurrences").desc(), F.col("value").asc()).limit(top_n)
    picked = ranked.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("occurrences").desc(),
                                                    F.col("value").asc())))
    return (picked.filter(F.col("_rank") == top_n).drop("_rank")
            .withColumn("passed", F.col("value").isin(list(values))))


def inconsistent_casing(df: DataFrame, column: str, summary: bool = False) -> DataFrame:
    """Distinct values whose lower-case form is shared with another distinct value.

    ``summary`` returns one row with the number of such lower-case groups.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    groups = (values.groupBy(F.lower("value").alias("lower_value"))
              .agg(F.count(F.lit(1)).alias("_variants")).filter(F.col("_variants") > 1))
    if summary:
        return groups.agg(F.count(F.lit(1)).alias("inconsistent_groups"))
    return (values.withColumn("lower_value", F.lower("value"))
            .join(groups.select("lower_value"), "lower_value").select("value", "lower_value"))
