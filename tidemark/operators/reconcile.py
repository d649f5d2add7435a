"""Source-to-target reconciliation and table comparisons.

Two-sided comparisons are written as one ``unionByName`` followed by one
``groupBy`` instead of a full outer join: both sides are pre-aggregated
map-side, a single shuffle brings matching groups together, and NULL group
keys match each other without null-safe join conditions.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, FloatType, TimestampNTZType,
                               TimestampType)

from tidemark.functions.literals import ntz

MONEY = "decimal(38,4)"


def _to_date(value) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value))


def date_window(df: DataFrame, column: str | None, start=None, end=None) -> DataFrame:
    """Rows whose date lies from ``start`` to ``end`` inclusive (all rows without a column).

    Timestamps are compared with half-open literal bounds so the filter
    reaches the Parquet scan instead of wrapping the column in a function.
    """
    if not column or (start is None and end is None):
        return df
    start, end = _to_date(start), _to_date(end)
    dtype = df.schema[column].dataType
    c = F.col(column)
    cond = F.lit(True)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        def bound(d: _dt.date) -> Column:
            text = ntz(d)
            return text if isinstance(dtype, TimestampNTZType) else text.cast("timestamp")
        if start is not None:
            cond = cond & (c >= bound(start))
        if end is not None:
            cond = cond & (c < bound(end + _dt.timedelta(days=1)))
    else:
        d = c if isinstance(dtype, DateType) else F.to_date(c)
        if start is not None:
            cond = cond & (d >= F.lit(start))
        if end is not None:
            cond = cond & (d <= F.lit(end))
    return df.filter(cond)


def render_key(c: Column, dtype) -> Column:
    """Group value as text; integral floating or decimal values lose their decimals."""
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def count_reconciliation(source: DataFrame, target: DataFrame, date_column: str | None = None,
                         target_date_column: str | None = None, start=None,
                         end=None) -> DataFrame:
    """One row with both counts when they differ within the date window, else none."""
    s = date_window(source, date_column, start, end).select(
        F.lit(1).alias("s"), F.lit(0).alias("t"))
    t = date_window(target, target_date_column, start, end).select(
        F.lit(0).alias("s"), F.lit(1).alias("t"))
    counts = s.unionByName(t).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_count"))
    return counts.filter(F.col("source_count") != F.col("target_count"))


def reconcile_aggregates(source: DataFrame, target: DataFrame, group_columns: list[str],
                         target_group_columns: list[str] | None, measure_columns: list[str],
                         target_measure_columns: list[str] | None = None,
                         date_column: str | None = None, target_date_column: str | None = None,
                         start=None, end=None, threshold: float = 0.0,
                         text_keys: bool = False) -> DataFrame:
    """Failing (group, measure pair) rows of a grouped sum comparison.

    Lists pair by position.  A pair passes when
    ``abs(source_sum - target_sum) <= threshold * abs(target_sum)``; a group
    missing on one side sums to 0 there.  Keys come out under the source
    names; with ``text_keys`` (or when key types differ) they are rendered
    as text.
    """
    tgroups = target_group_columns or group_columns
    tmeasures = target_measure_columns or measure_columns
    if len(tgroups) != len(group_columns) or len(tmeasures) != len(measure_columns):
        raise ValueError("source and target column lists must pair by position")
    src = date_window(source, date_column, start, end)
    tgt = date_window(target, target_date_column, start, end)
    as_text = text_keys or any(
        src.schema[a].dataType != tgt.schema[b].dataType for a, b in zip(group_columns, tgroups))

    def keys(df, names):
        return [(render_key(F.col(n), df.schema[n].dataType) if as_text else F.col(n)).alias(g)
                for n, g in zip(names, group_columns)]

    zero = F.lit(None).cast(MONEY)
    s = src.select(*keys(src, group_columns),
                   *[F.col(m).cast(MONEY).alias(f"_s{j}") for j, m in enumerate(measure_columns)],
                   *[zero.alias(f"_t{j}") for j in range(len(measure_columns))])
    t = tgt.select(*keys(tgt, tgroups),
                   *[zero.alias(f"_s{j}") for j in range(len(measure_columns))],
                   *[F.col(m).cast(MONEY).alias(f"_t{j}") for j, m in enumerate(tmeasures)])
    n = len(measure_columns)
    sums = s.unionByName(t).groupBy(*group_columns).agg(
        *[F.coalesce(F.sum(f"_s{j}"), F.lit(0)).cast(MONEY).alias(f"_s{j}") for j in range(n)],
        *[F.coalesce(F.sum(f"_t{j}"), F.lit(0)).cast(MONEY).alias(f"_t{j}") for j in range(n)])
    pairs = F.array(*[F.struct(F.lit(m).alias("measure_column"),
                               F.lit(tm).alias("target_measure_column"),
                               F.col(f"_s{j}").alias("source_sum"),
                               F.col(f"_t{j}").alias("target_sum"))
                      for j, (m, tm) in enumerate(zip(measure_columns, tmeasures))])
    long = sums.select(*group_columns, F.inline(pairs))
    diff = F.col("source_sum") - F.col("target_sum")
    ok = F.abs(diff).cast("double") <= F.lit(float(threshold)) * F.abs(
        F.col("target_sum")).cast("double")
    return (long.filter(~ok)
            .withColumn("difference", diff.cast(MONEY)))


def _side_counts(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    sa = a.select(*by, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    sb = b.select(*by, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    return sa.unionByName(sb).groupBy(*by).agg(
        F.sum("_a").cast("bigint").alias("count_a"), F.sum("_b").cast("bigint").alias("count_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Groups whose row counts differ, with ``difference = abs(count_a - count_b)``."""
    counts = _side_counts(a, b, by or [])
    return (counts.filter(F.col("count_a") != F.col("count_b"))
            .withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))))


def fewer_rows_than(a: DataFrame, b: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts per group and ``failures``: 0 when a < b, 1 when equal, else the excess."""
    counts = _side_counts(a, b, by or [])
    if not by:
        counts = counts.select(F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
                               F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"))
    a_, b_ = F.col("count_a"), F.col("count_b")
    return counts.withColumn("failures", F.when(a_ < b_, F.lit(0)).when(a_ == b_, F.lit(1))
                             .otherwise(a_ - b_).cast("bigint"))


def equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
             exclude_columns: list[str] | None = None,
             precision: int | None = None) -> DataFrame:
    """Symmetric set difference tagged ``a_minus_b`` / ``b_minus_a``.

    Repeats are ignored and NULL equals NULL.  With ``precision`` numeric
    columns are rounded first.
    """
    cols = compare_columns or [c for c in a.columns if c not in (exclude_columns or [])]

    def prep(df):
        out = []
        for c in cols:
            dtype = df.schema[c].dataType
            numeric = isinstance(dtype, (DoubleType, FloatType, DecimalType))
            out.append(F.round(F.col(c), precision).alias(c) if precision is not None and numeric
                       else F.col(c))
        return df.select(*out)

    sides = (prep(a).withColumn("_in_a", F.lit(True)).withColumn("_in_b", F.lit(False))
             .unionByName(prep(b).withColumn("_in_a", F.lit(False))
                          .withColumn("_in_b", F.lit(True))))
    seen = sides.groupBy(*cols).agg(F.max("_in_a").alias("_in_a"), F.max("_in_b").alias("_in_b"))
    return (seen.filter(F.col("_in_a") != F.col("_in_b"))
            .select(F.when(F.col("_in_a"), F.lit("a_minus_b")).otherwise(F.lit("b_minus_a"))
                    .alias("which_diff"), *cols))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """Values whose number of occurrences differs between ``a.column`` and ``b.field``."""
    counts = _side_counts(a.select(F.col(column).alias("value")),
                          b.select(F.col(field).alias("value")), ["value"])
    return counts.filter(F.col("count_a") != F.col("count_b"))


def aggregate_equality(a: DataFrame, expression: str | Column, b: DataFrame,
                       compare_expression: str | Column | None = None,
                       by: list[str] | None = None, tolerance: float = 0.0,
                       tolerance_percent: float | None = None) -> DataFrame:
    """Compare one aggregate across two tables.

    With ``tolerance_percent`` the allowed gap is that fraction of the left
    value and a zero, negative or NULL left value always passes; otherwise an
    absolute ``tolerance`` applies.
    """
    def agg_col(e):
        return F.expr(e) if isinstance(e, str) else e
    by = by or []
    left = a.groupBy(*by).agg(agg_col(expression).alias("left_value"))
    right = b.groupBy(*by).agg(agg_col(expression if compare_expression is None else compare_expression).alias("right_value"))
    both = (left.withColumn("right_value", F.lit(None).cast(right.schema["right_value"].dataType))
            .unionByName(right.withColumn(
                "left_value", F.lit(None).cast(left.schema["left_value"].dataType)))
            .groupBy(*by).agg(F.max("left_value").alias("left_value"),
                              F.max("right_value").alias("right_value")))
    lv, rv = F.col("left_value"), F.col("right_value")
    gap = F.abs(lv - rv)
    if tolerance_percent is not None:
        ok = lv.isNull() | (lv <= 0) | (gap.cast("double") <= F.lit(tolerance_percent)
                                         * lv.cast("double"))
    else:
        ok = gap.cast("double") <= F.lit(float(tolerance))
    return both.withColumn("difference", lv - rv).withColumn("passed", F.coalesce(ok, F.lit(False)))


def distinct_count_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                            factor: float = 1, mode: str = "distinct") -> DataFrame:
    """One row: count_a, count_b and ``passed = count_a == count_b * factor``.

    ``mode='row_count'`` compares plain row counts instead of distinct values.
    """
    if mode == "distinct":
        ca = a.agg(F.count_distinct(column).alias("count_a"))
        cb = b.agg(F.count_distinct(field).alias("count_b"))
    elif mode == "row_count":
        ca = a.agg(F.count(F.lit(1)).alias("count_a"))
        cb = b.agg(F.count(F.lit(1)).alias("count_b"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    both = (ca.withColumn("count_b", F.lit(None).cast("bigint"))
            .unionByName(cb.withColumn("count_a", F.lit(None).cast("bigint")))
            .agg(F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b")))
    return both.withColumn("passed", F.col("count_a") == F.col("count_b") * F.lit(factor))


def union_frames(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)
