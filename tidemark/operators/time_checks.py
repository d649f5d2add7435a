"""Sequence, recency, completeness-over-time and distribution checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.ordering import with_previous_in_order
from tidemark.operators.row_checks import _where

UNITS = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
         "week": "WEEK", "month": "MONTH", "year": "YEAR"}


def _previous(df: DataFrame, order_cols: list[str], value_cols: list[str],
              by: list[str] | None) -> DataFrame:
    """Previous values within each ``by`` group, or along the global order.

    Groups are handled by ordering globally on (group, sort keys) over range
    partitions and blanking the previous value where the group changes, so
    even a group holding a third of the table is spread over many tasks.
    """
    by = list(by or [])
    carried = value_cols + [b for b in by if b not in value_cols]
    prev = with_previous_in_order(df, by + order_cols, carried, prefix="_prev_")
    same_group = F.lit(True)
    for b in by:
        same_group = same_group & F.col(b).eqNullSafe(F.col(f"_prev_{b}"))
    for c in value_cols:
        prev = prev.withColumn(f"previous_{c}", F.when(same_group, F.col(f"_prev_{c}")))
    return prev.drop(*[f"_prev_{c}" for c in carried])


def _add_interval(c: Column, amount: int, datepart: str | None) -> Column:
    if datepart is None:
        return c + F.lit(amount)
    return F.timestamp_add(UNITS[datepart], F.lit(amount), c)


def sequential_gaps(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                    by: list[str] | None = None) -> DataFrame:
    """Rows whose value is not the previous value (sorted, per group) plus the step.

    NULL values and NULL group keys are skipped; the first row of each group
    passes.  Adds ``previous_<column>``.
    """
    keep = F.col(column).isNotNull()
    for b in by or []:
        keep = keep & F.col(b).isNotNull()
    prev = _previous(df.filter(keep), [column], [column], by)
    p = F.col(f"previous_{column}")
    expected = _add_interval(p, interval, datepart)
    if datepart is not None:
        expected = expected.cast(df.schema[column].dataType)
    return prev.filter(p.isNotNull() & (F.col(column) != expected))


def monotonic_violations(df: DataFrame, column: str, sort_column: str, strictly: bool = True,
                         decreasing: bool = False, by: list[str] | None = None,
                         step=None, where=None) -> DataFrame:
    """Rows breaking monotonicity of ``column`` along ``sort_column``.

    Rows with a NULL value or sort key are skipped; ties on the sort key are
    ordered by the value ascending.  Adds ``previous_<column>``.
    """
    rows = _where(df, where).filter(F.col(column).isNotNull() & F.col(sort_column).isNotNull())
    prev = _previous(rows, [sort_column, column], [column], by)
    v, p = F.col(column), F.col(f"previous_{column}")
    delta = (p - v) if decreasing else (v - p)
    if step is not None:
        bad = delta != F.lit(step)
    elif strictly:
        bad = delta <= 0
    else:
        bad = delta < 0
    return prev.filter(p.isNotNull() & bad)


def range_violations(df: DataFrame, lower: str, upper: str, partition_by: list[str],
                     gaps: str = "allowed", zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that have a NULL bound, are inverted, or clash with the next range.

    Within a partition (NULL equal to NULL) ranges are ordered by lower, then
    upper bound (then ``id`` when present, so ties report a fixed row).  ``gaps``: ``allowed`` (upper <= next lower), ``not_allowed``
    (upper = next lower) or ``required`` (upper < next lower).  Adds ``problem``.
    """
    lo, hi = F.col(lower), F.col(upper)
    whole = lo.isNotNull() & hi.isNotNull()
    # Ranges with a missing bound come last, where they are nobody's next range.
    order = [~whole, lo, hi] + ([F.col("id")] if "id" in df.columns else [])
    following = F.lead(F.when(whole, lo)).over(Window.partitionBy(*partition_by).orderBy(*order))
    n = F.col("_next_lower")
    clash = {"allowed": hi > n, "not_allowed": hi != n, "required": hi >= n}[gaps]
    label = {"allowed": "overlaps_next", "not_allowed": "not_adjacent_to_next",
             "required": "touches_next"}[gaps]
    inverted = (lo > hi) if zero_length_range_allowed else (lo >= hi)
    problems = F.array_compact(F.array(F.when(~whole, "null_bound"),
                                       F.when(inverted, "lower_above_upper"),
                                       F.when(whole & clash, label)))
    return (df.withColumn("_next_lower", following).withColumn("problem", F.explode(problems))
            .drop("_next_lower"))


def _cutoff(as_of: _dt.datetime, datepart: str, interval: int) -> Column:
    return F.timestamp_add(UNITS[datepart], F.lit(-interval), ntz(as_of))


def stale_groups(df: DataFrame, field: str, as_of: _dt.datetime, datepart: str = "day",
                 interval: int = 1, by: list[str] | None = None,
                 ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is older than ``as_of - interval``, with ``latest_ts``."""
    latest = df.groupBy(*(by or [])).agg(F.max(field).alias("latest_ts"))
    cutoff = _cutoff(as_of, datepart, interval)
    if ignore_time_component:
        old = F.to_date("latest_ts") < F.to_date(cutoff)
    else:
        old = F.col("latest_ts") < cutoff
    return latest.filter(old)


def recent_data_violations(df: DataFrame, column: str, as_of: _dt.datetime,
                           datepart: str = "day", interval: int = 1,
                           by: list[str] | None = None, where=None) -> DataFrame:
    """Groups whose latest non-future value is older than ``as_of - interval``.

    Ungrouped, an empty (or all-future) table fails with one NULL row.
    """
    rows = _where(df, where).filter(F.col(column) <= ntz(as_of))
    latest = rows.groupBy(*(by or [])).agg(F.max(column).alias("latest_ts"))
    cutoff = _cutoff(as_of, datepart, interval)
    return latest.filter(F.coalesce(F.col("latest_ts") < cutoff, F.lit(True)))


def period_index(ts: Column, start: _dt.date, date_part: str, interval: int) -> Column:
    """Index of the ``interval``-sized period (aligned to ``start``) containing ``ts``."""
    d = F.to_date(ts)
    s = F.lit(start)
    if date_part == "day":
        return F.floor(F.datediff(d, s) / interval)
    if date_part == "week":
        return F.floor(F.datediff(d, s) / (7 * interval))
    if date_part == "month":
        months = (F.year(d) * 12 + F.month(d)) - (start.year * 12 + start.month)
        months = months - F.when(F.dayofmonth(d) < start.day, 1).otherwise(0)
        return F.floor(months / interval)
    raise ValueError(f"unsupported date_part {date_part!r}")


def missing_periods(df: DataFrame, date_column: str, date_part: str = "day", interval: int = 1,
                    start: _dt.date | None = None, end: _dt.date | None = None,
                    where=None, exclusion_condition: str | Column | None = None) -> DataFrame:
    """Period starts in ``[start, end)`` with no row (``period_start``).

    Bounds default to the data's first and last dates.  Periods matching
    ``exclusion_condition`` (an expression over ``period_start``, such as
    weekends) are not required to have rows.  The spine has one row per
    period, so it is bounded by the calendar, not by the data.
    """
    spark = df.sparkSession
    rows = _where(df, where).filter(F.col(date_column).isNotNull())
    if start is None or end is None:
        lo, hi = rows.agg(F.min(F.to_date(date_column)), F.max(F.to_date(date_column))).first()
        if lo is None:
            return spark.createDataFrame([], "period_start date")
        start = start or lo
        end = end or hi
    lo_ts = ntz(_dt.datetime.combine(start, _dt.time()))
    hi_ts = ntz(_dt.datetime.combine(end, _dt.time()))
    dtype = df.schema[date_column].dataType.simpleString()
    if dtype.startswith("timestamp"):
        rows = rows.filter((F.col(date_column) >= lo_ts) & (F.col(date_column) < hi_ts))
    else:
        rows = rows.filter((F.col(date_column) >= F.lit(start)) & (F.col(date_column) < F.lit(end)))
    seen = rows.select(period_index(F.col(date_column), start, date_part, interval)
                       .cast("bigint").alias("_p")).distinct()
    if date_part == "month":
        n = ((end.year * 12 + end.month) - (start.year * 12 + start.month) + interval - 1) // interval
        starts = F.add_months(F.lit(start), (F.col("_p") * interval).cast("int"))
    else:
        days = interval * (7 if date_part == "week" else 1)
        n = -(-(end - start).days // days)
        starts = F.date_add(F.lit(start), (F.col("_p") * days).cast("int"))
    spine = spark.range(0, n).select(F.col("id").alias("_p"))
    missing = (spine.join(seen, "_p", "left_anti").select(starts.alias("period_start"))
               .filter(F.col("period_start") < F.lit(end)))
    if exclusion_condition is not None:
        excluded = (F.expr(exclusion_condition) if isinstance(exclusion_condition, str)
                    else exclusion_condition)
        missing = missing.filter(~F.coalesce(excluded, F.lit(False)))
    return missing


def group_sum_outliers(df: DataFrame, column: str, by: list[str],
                       sigma_threshold: float = 3.0) -> DataFrame:
    """Groups whose sum lies more than ``sigma_threshold`` sample deviations from
    the mean of all group sums (``group_sum``, ``z_score``).  Grouping is required.
    """
    if not by:
        raise ValueError("group_sum_outliers needs grouping columns")
    sums = df.groupBy(*by).agg(F.sum(column).alias("group_sum"))
    stats = sums.select(F.struct(F.avg("group_sum").cast("double").alias("m"),
                                 F.stddev_samp("group_sum").alias("s"))).scalar()
    z = F.try_divide(F.col("group_sum").cast("double") - stats["m"], stats["s"])
    return sums.withColumn("z_score", z).filter(F.abs(F.col("z_score")) > sigma_threshold)


def moving_stdev_outliers(df: DataFrame, column: str, date_column: str, as_of: _dt.datetime,
                          period: str = "day", lookback_periods: int = 1, trend_periods: int = 7,
                          test_periods: int = 14, sigma_threshold: float = 3.0,
                          sigma_threshold_upper: float | None = None,
                          sigma_threshold_lower: float | None = None, take_diffs: bool = True,
                          take_logs: bool = True, by: list[str] | None = None) -> DataFrame:
    """Recent periods whose (log, differenced) total deviates from the moving
    mean of the previous ``trend_periods`` period rows, current excluded.

    The series is one row per period with data, so the window runs over a
    per-period aggregate whose size is bounded by the calendar.
    """
    by = by or []
    trunc = {"day": "DAY", "week": "WEEK", "month": "MONTH", "hour": "HOUR"}[period]
    p = F.date_trunc(trunc, F.col(date_column)).alias("_period")
    totals = df.filter(F.col(date_column).isNotNull()).groupBy(*by, p).agg(
        F.sum(column).alias("_total"))
    x = F.col("_total").cast("double")
    if take_logs:
        x = F.when(x > 0, F.ln(x)).otherwise(F.lit(0.0))
    order = Window.partitionBy(*by).orderBy("_period")
    series = totals.withColumn("_x", x)
    metric = (F.col("_x") - F.lag("_x", lookback_periods).over(order)) if take_diffs else F.col("_x")
    series = series.withColumn("metric_value", metric)
    trend = order.rowsBetween(-trend_periods, -1)
    series = (series.withColumn("_mean", F.avg("metric_value").over(trend))
              .withColumn("_sd", F.stddev_samp("metric_value").over(trend)))
    series = series.withColumn("z_score", F.try_divide(
        F.col("metric_value") - F.col("_mean"), F.col("_sd")))
    as_of_ts = ntz(as_of)
    first_tested = F.timestamp_add(UNITS[period], F.lit(-test_periods), as_of_ts)
    period_end = F.timestamp_add(UNITS[period], F.lit(1), F.col("_period"))
    tested = series.filter((F.col("_period") >= first_tested) & (period_end <= as_of_ts))
    upper = sigma_threshold_upper if sigma_threshold_upper is not None else sigma_threshold
    lower = sigma_threshold_lower if sigma_threshold_lower is not None else sigma_threshold
    z = F.col("z_score")
    return (tested.filter((z > upper) | (z < -lower))
            .select(*by, F.to_date("_period").alias("period_date"), "metric_value", "z_score"))


def source_freshness(df: DataFrame, loaded_at: str, as_of: _dt.datetime,
                     warn_after_seconds: int | None = 12 * 3600,
                     error_after_seconds: int | None = 24 * 3600, where=None,
                     table_name: str | None = None) -> DataFrame:
    """One row: latest load time, its age in seconds at ``as_of`` and a status.

    ``error`` when older than ``error_after``, ``warn`` when older than
    ``warn_after``, else ``pass``; an empty table is an error.
    """
    latest = _where(df, where).agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), ntz(as_of))
    status = F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
    if error_after_seconds is not None:
        status = status.when(F.col("age_seconds") > error_after_seconds, F.lit("error"))
    if warn_after_seconds is not None:
        status = status.when(F.col("age_seconds") > warn_after_seconds, F.lit("warn"))
    out = latest.withColumn("age_seconds", age.cast("bigint")).withColumn(
        "status", status.otherwise(F.lit("pass")))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out
