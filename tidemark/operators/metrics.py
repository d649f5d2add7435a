"""Monitoring metrics over tumbling time buckets.

A run measures complete, half-open buckets ``[start, end)`` aligned to
``as_of - days_back``.  Every metric is computed by ``groupBy(bucket)`` on
rows filtered with literal time bounds (pushed to the Parquet scan), and a
spine of bucket numbers (bounded by the window, never by the data) supplies
zeros for empty buckets.  All column metrics of a table come from one
aggregation, i.e. one scan, and are unpivoted into the long metric layout.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, NumericType, StringType,
                               TimestampNTZType, TimestampType)

from tidemark.functions.literals import ntz
from tidemark.operators.ordering import with_previous_in_order
from tidemark.operators.reshape import deduplicate
from tidemark.operators.row_checks import _where

_UNIT_HOURS = {"hour": 1, "day": 24, "week": 168}


@dataclass(frozen=True)
class BucketGrid:
    """Complete buckets of ``count`` x ``period`` from ``start`` ending by ``as_of``."""
    start: _dt.datetime
    as_of: _dt.datetime
    period: str = "day"
    count: int = 1

    @property
    def unit(self) -> str:
        return self.period.upper()

    def bucket_end(self, i: int) -> _dt.datetime:
        if self.period == "month":
            m = self.start.month - 1 + (i + 1) * self.count
            year, month = self.start.year + m // 12, m % 12 + 1
            day = min(self.start.day, calendar.monthrange(year, month)[1])
            return self.start.replace(year=year, month=month, day=day)
        return self.start + _dt.timedelta(hours=_UNIT_HOURS[self.period] * self.count * (i + 1))

    @property
    def size(self) -> int:
        n = 0
        while self.bucket_end(n) <= self.as_of:
            n += 1
        return n

    @property
    def end(self) -> _dt.datetime:
        return self.bucket_end(self.size - 1) if self.size else self.start

    @property
    def duration_hours(self) -> int | None:
        return None if self.period == "month" else _UNIT_HOURS[self.period] * self.count

    def index(self, ts: Column) -> Column:
        """Bucket number of ``ts`` (negative before the grid)."""
        start = ntz(self.start)
        if self.period == "month":
            # Buckets start on the month's last day where it lacks the grid's day.
            months = (F.year(ts) - self.start.year) * 12 + F.month(ts) - self.start.month
            begun = months - (ts < F.timestamp_add("MONTH", months, start)).cast("int")
            return F.floor(begun / self.count).cast("bigint")
        micros = _UNIT_HOURS[self.period] * self.count * 3600 * 1_000_000
        return F.floor(F.timestamp_diff("MICROSECOND", start, ts) / micros).cast("bigint")

    def start_of(self, idx: Column) -> Column:
        return F.timestamp_add(self.unit, idx * self.count, ntz(self.start))

    def end_of(self, idx: Column) -> Column:
        return self.start_of(idx + 1)

    def within(self, ts: Column, lead: _dt.timedelta = _dt.timedelta(0)) -> Column:
        """Literal bounds ``[start - lead, end)``, so Parquet can skip row groups."""
        return ((ts >= ntz(self.start - lead))
                & (ts < ntz(self.end)))

    def spine(self, spark: SparkSession) -> DataFrame:
        return spark.range(0, self.size).select(
            F.col("id").alias("_bucket"), self.start_of(F.col("id")).alias("bucket_start"),
            self.end_of(F.col("id")).alias("bucket_end"))


def bucket_grid(as_of: _dt.datetime, days_back: int = 14, period: str = "day",
                count: int = 1) -> BucketGrid:
    """Buckets aligned to ``as_of - days_back`` that end at or before ``as_of``."""
    return BucketGrid(as_of - _dt.timedelta(days=days_back), as_of, period, count)


def _bucketed(df: DataFrame, ts: str, grid: BucketGrid, where=None) -> DataFrame:
    c = F.col(ts)
    return (_where(df, where).filter(grid.within(c))
            .withColumn("_bucket", grid.index(c)))


# ---------------------------------------------------------------- table metrics

def volume_metric(df: DataFrame, ts: str | None, grid: BucketGrid | None,
                  where=None) -> DataFrame:
    """``row_count`` per bucket, 0 for empty buckets; one whole-table row without ``ts``."""
    if ts is None or grid is None:
        return _where(df, where).agg(F.count(F.lit(1)).alias("row_count")).select(
            ntz(None).alias("bucket_start"),
            ntz(None).alias("bucket_end"), "row_count")
    counts = _bucketed(df, ts, grid, where).groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("row_count"))
    return (grid.spine(df.sparkSession).join(counts, "_bucket", "left")
            .select("bucket_start", "bucket_end",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def _seconds(a: Column, b: Column) -> Column:
    """Seconds from ``a`` to ``b`` as a double."""
    return F.timestamp_diff("MICROSECOND", a, b).cast("double") / 1e6


FRESHNESS_HISTORY = _dt.timedelta(days=7)


def freshness_metric(df: DataFrame, ts: str, grid: BucketGrid, where=None) -> DataFrame:
    """Longest silence per bucket, in seconds.

    For bucket ``[s, e)`` over the distinct update times U (read from 7 days
    before the grid): the largest gap ``u - previous(u)`` for u in the
    bucket, or ``e`` minus the latest update before ``e``; NULL when no
    update precedes ``e``.  The previous-update lookup runs on range
    partitions, and the bucket-level carry-over works on one row per bucket.
    """
    spark = df.sparkSession
    c = F.col(ts)
    updates = (_where(df, where).filter(c.isNotNull() & grid.within(c, FRESHNESS_HISTORY))
               .select(c.alias("_u")).distinct())
    gaps = with_previous_in_order(updates, ["_u"], ["_u"])
    per_bucket = (gaps.withColumn("_bucket", F.greatest(grid.index(F.col("_u")), F.lit(-1)))
                  .groupBy("_bucket")
                  .agg(F.max(_seconds(F.col("previous__u"), F.col("_u"))).alias("_gap"),
                       F.max("_u").alias("_last")))
    history = spark.range(1).select(F.lit(-1).cast("bigint").alias("_bucket"),
                                    ntz(None).alias("bucket_start"),
                                    ntz(None).alias("bucket_end"))
    table = history.unionByName(grid.spine(spark)).join(per_bucket, "_bucket", "left")
    carried = F.last("_last", ignorenulls=True).over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    table = table.withColumn("_latest", carried)
    freshness = F.greatest(F.col("_gap"), _seconds(F.col("_latest"), F.col("bucket_end")))
    return (table.filter(F.col("_bucket") >= 0)
            .select("bucket_start", "bucket_end", freshness.alias("freshness_seconds")))


def event_freshness_metric(df: DataFrame, event_ts: str, update_ts: str | Column | None,
                           grid: BucketGrid, where=None) -> DataFrame:
    """Largest ``update - event`` delay per bucket of the update time, in seconds;
    an empty bucket scores its own length.  Without ``update_ts`` one row with
    ``as_of - max(event_ts)``."""
    rows = _where(df, where)
    if update_ts is None:
        latest = rows.agg(F.max(event_ts).alias("_m"))
        return latest.select(ntz(None).alias("bucket_start"),
                             ntz(grid.as_of).alias("bucket_end"),
                             _seconds(F.col("_m"), ntz(grid.as_of))
                             .alias("event_freshness_seconds"))
    upd = F.col(update_ts) if isinstance(update_ts, str) else update_ts
    lags = (rows.withColumn("_upd", upd)
            .filter(F.col("_upd").isNotNull() & F.col(event_ts).isNotNull()
                    & grid.within(F.col("_upd")))
            .groupBy(grid.index(F.col("_upd")).alias("_bucket"))
            .agg(F.max(_seconds(F.col(event_ts), F.col("_upd"))).alias("_lag")))
    length = _seconds(F.col("bucket_start"), F.col("bucket_end"))
    return (grid.spine(df.sparkSession).join(lags, "_bucket", "left")
            .select("bucket_start", "bucket_end",
                    F.coalesce(F.col("_lag"), length).alias("event_freshness_seconds")))


def dimension_value(dimensions: list[str]) -> Column:
    """Dimension values joined by '; ', NULL rendered as the text NULL."""
    return F.concat_ws("; ", *[F.coalesce(F.col(d).cast("string"), F.lit("NULL"))
                               for d in dimensions])


def dimension_metric(df: DataFrame, dimensions: list[str], ts: str, grid: BucketGrid,
                     where=None) -> DataFrame:
    """Row counts per bucket and dimension value, zero-filled from each value's
    first bucket with rows to the last bucket.  Counts are not capped."""
    counts = (_bucketed(df, ts, grid, where).withColumn("dimension_value",
                                                        dimension_value(dimensions))
              .groupBy("dimension_value", "_bucket").agg(F.count(F.lit(1)).alias("row_count")))
    first = counts.groupBy("dimension_value").agg(F.min("_bucket").alias("_first"))
    cells = first.select("dimension_value", F.explode(
        F.sequence(F.col("_first"), F.lit(grid.size - 1).cast("bigint"))).alias("_bucket"))
    return (cells.join(counts, ["dimension_value", "_bucket"], "left")
            .select(grid.start_of(F.col("_bucket")).alias("bucket_start"),
                    grid.end_of(F.col("_bucket")).alias("bucket_end"), "dimension_value",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


# ---------------------------------------------------------------- column metrics

ANY_METRICS = ["null_count", "null_percent", "not_null_percent"]
NUMERIC_METRICS = ["min", "max", "average", "sum", "standard_deviation", "variance",
                   "zero_count", "zero_percent", "not_zero_percent"]
STRING_METRICS = ["min_length", "max_length", "average_length", "missing_count",
                  "missing_percent", "not_missing_percent"]
BOOLEAN_METRICS = ["count_true", "count_false"]
# Metrics left out of whole-table profiling unless asked for.
NOT_DEFAULT = {"sum", "not_null_percent", "not_zero_percent", "not_missing_percent"}


def column_kind(dtype) -> str:
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, (NumericType, DecimalType)):
        return "numeric"
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    return "other"


def default_metrics(dtype, include_all: bool = False) -> list[str]:
    kind = column_kind(dtype)
    metrics = list(ANY_METRICS)
    metrics += {"numeric": NUMERIC_METRICS, "string": STRING_METRICS,
                "boolean": BOOLEAN_METRICS}.get(kind, [])
    return metrics if include_all else [m for m in metrics if m not in NOT_DEFAULT]


def _pct(count: Column, rows: Column) -> Column:
    return F.round(F.lit(100.0) * count / rows, 3)


def metric_expression(column: str, metric: str) -> Column:
    """Aggregate expression of one column metric (as a double)."""
    c = F.col(column)
    rows = F.count(F.lit(1))

    def nulls():
        return F.count_if(c.isNull())

    def zeros():
        return F.count_if(c.isNull() | (c == 0))

    def missing():
        return F.count_if(c.isNull() | (F.trim(c) == "") | (F.lower(c) == "null"))

    builders = {
        "null_count": nulls, "null_percent": lambda: _pct(nulls(), rows),
        "not_null_percent": lambda: F.lit(100.0) - _pct(nulls(), rows),
        "count_true": lambda: F.count_if(c), "count_false": lambda: F.count_if(c.isNull() | ~c),
        "min": lambda: F.min(c), "max": lambda: F.max(c),
        "average": lambda: F.avg(c.cast("double")),
        "sum": lambda: F.sum(c), "standard_deviation": lambda: F.stddev_samp(c),
        "variance": lambda: F.var_samp(c),
        "zero_count": zeros, "zero_percent": lambda: _pct(zeros(), rows),
        "not_zero_percent": lambda: F.lit(100.0) - _pct(zeros(), rows),
        "min_length": lambda: F.min(F.char_length(c)),
        "max_length": lambda: F.max(F.char_length(c)),
        "average_length": lambda: F.avg(F.char_length(c)),
        "missing_count": missing, "missing_percent": lambda: _pct(missing(), rows),
        "not_missing_percent": lambda: F.lit(100.0) - _pct(missing(), rows),
    }
    return builders[metric]().cast("double")


def column_metrics(df: DataFrame, columns: dict[str, list[str]], ts: str | None,
                   grid: BucketGrid | None, where=None,
                   by: list[str] | None = None) -> DataFrame:
    """Long table of column metrics per bucket (``bucket_start``, ``bucket_end``,
    ``column_name``, ``metric_name``, ``metric_value``) from one aggregation.

    Buckets without rows and NULL results are omitted.
    """
    by = by or []
    if ts is not None and grid is not None:
        rows = _bucketed(df, ts, grid, where)
        keys = ["_bucket", *by]
    else:
        rows = _where(df, where)
        keys = by
    terms, labels = [], []
    for col, metrics in columns.items():
        for m in metrics:
            terms.append(metric_expression(col, m).alias(f"_m{len(terms)}"))
            labels.append((col, m))
    wide = rows.groupBy(*keys).agg(*terms)
    cells = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(m).alias("metric_name"),
                               F.col(f"_m{i}").alias("metric_value"))
                      for i, (col, m) in enumerate(labels)])
    long = wide.select(*keys, F.inline(cells)).filter(F.col("metric_value").isNotNull())
    if ts is not None and grid is not None:
        long = long.select(grid.start_of(F.col("_bucket")).alias("bucket_start"),
                           grid.end_of(F.col("_bucket")).alias("bucket_end"), *by,
                           "column_name", "metric_name", "metric_value")
    return long


def metric_id(*parts: Column) -> Column:
    """Deterministic identifier of a metric point (series, bucket and settings)."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def collect_metrics(df: DataFrame, table_name: str, ts: str | None, grid: BucketGrid | None,
                    columns: list[str] | str = "*", metrics: dict[str, list[str]] | None = None,
                    exclude_prefix: str | None = None, exclude_regexp: str | None = None,
                    where=None, dimensions: list[str] | None = None) -> DataFrame:
    """Profile named columns (or ``*``) into the long metric layout, choosing
    metrics by column type; one scan for all columns.  With ``dimensions``
    every metric is computed per dimension value (column ``dimension_value``)."""
    names = df.columns if columns == "*" else list(columns)
    if exclude_prefix:
        names = [c for c in names if not c.startswith(exclude_prefix)]
    if exclude_regexp:
        names = [c for c in names if not re.search(exclude_regexp, c)]
    chosen = metrics or {c: default_metrics(df.schema[c].dataType) for c in names}
    by = []
    if dimensions:
        df = df.withColumn("dimension_value", dimension_value(dimensions))
        by = ["dimension_value"]
    long = column_metrics(df, chosen, ts, grid, where, by)
    if ts is None or grid is None:
        long = long.select("*", ntz(None).alias("bucket_start"),
                           ntz(None).alias("bucket_end"))
    settings = f"{grid.period}:{grid.count}" if grid else "table"
    dim = F.col("dimension_value") if dimensions else F.lit(None).cast("string")
    return long.select(
        metric_id(F.lit(table_name), F.col("column_name"), F.col("metric_name"), dim,
                  F.col("bucket_end"), F.lit(settings)).alias("id"),
        F.lit(table_name).alias("full_table_name"), "column_name", "metric_name",
        "bucket_start", "bucket_end", "metric_value",
        *([dim.alias("dimension_value")] if dimensions else []))


# ---------------------------------------------------------------- history

def merge_metrics(history: DataFrame, full_refresh_at: _dt.datetime | None = None) -> DataFrame:
    """Latest version (greatest ``updated_at``) of each metric id."""
    if full_refresh_at is not None:
        history = history.filter(F.col("updated_at") >= ntz(full_refresh_at))
    return deduplicate(history, ["id"], [F.col("updated_at").desc_nulls_last()])


def monitors_runs(metrics: DataFrame,
                  series: tuple[str, ...] = ("full_table_name", "column_name", "metric_name",
                                             "metric_properties")) -> DataFrame:
    """First and last bucket end collected per series."""
    return metrics.groupBy(*series).agg(F.min("bucket_end").alias("first_bucket_end"),
                                        F.max("bucket_end").alias("last_bucket_end"))


def refresh_start(history: DataFrame, grid: BucketGrid, backfill_days: int) -> _dt.datetime:
    """Start of recomputation: the earlier of the first grid bucket missing from
    ``history`` and ``as_of - backfill_days``.  History is one row per bucket,
    so the single timestamp comes back to the driver to become a literal
    filter that reaches the scan."""
    spine = grid.spine(history.sparkSession)
    stored = history.select(F.col("bucket_start").alias("_s")).distinct()
    missing = (spine.join(stored, spine["bucket_start"] == stored["_s"], "left_anti")
               .agg(F.min("bucket_start")).first()[0])
    backfill = grid.as_of - _dt.timedelta(days=backfill_days)
    return min(missing, backfill) if missing is not None else backfill


def refresh_volume(df: DataFrame, ts: str, history: DataFrame, grid: BucketGrid,
                   backfill_days: int = 2, where=None,
                   incremental: bool = True) -> tuple[DataFrame, DataFrame]:
    """Incremental volume run.  Returns ``(recomputed, resolved)``.

    ``recomputed`` holds fresh counts for buckets starting at or after the
    refresh start (late rows are absorbed); ``resolved`` is the full window:
    recomputed buckets plus stored counts for earlier buckets.  Stored
    buckets off the current grid are ignored.  A table that is not
    incremental (rows may change anywhere) recomputes the whole window.
    """
    start = refresh_start(history, grid, backfill_days) if incremental else grid.start
    fresh_grid = BucketGrid(grid.start, grid.as_of, grid.period, grid.count)
    recomputed = volume_metric(df.filter(F.col(ts) >= ntz(start)),
                               ts, fresh_grid, where).filter(
        F.col("bucket_start") >= ntz(start))
    spine = grid.spine(df.sparkSession)
    kept = (history.filter(F.col("bucket_start") < ntz(start))
            .join(spine.select("bucket_start", "bucket_end"), ["bucket_start", "bucket_end"])
            .select("bucket_start", "bucket_end", F.col("row_count").cast("bigint")))
    return recomputed, kept.unionByName(recomputed)
