"""Anomaly scoring of metric series.

A point is scored against its series' expanding baseline up to and
including itself (``rangeBetween(unboundedPreceding, currentRow)`` over the
bucket end), so a z-score is bounded by ``(n-1)/sqrt(n)``: 11 points are
needed before sensitivity 3 can fire.  Series are window partitions; each
holds one row per bucket, so partitions stay small however big the tables
that were measured.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz

SERIES = ["full_table_name", "column_name", "metric_name", "dimension", "dimension_value"]
# Metrics whose expected range may go below zero.
SIGNED_METRICS = ["min", "max", "average", "standard_deviation", "variance", "sum"]
# Metrics for which only an increase is an anomaly.
SPIKE_ONLY_METRICS = ["freshness", "event_freshness"]
# Seasonal baselines compare like with like, so the training window is multiplied
# to keep the same number of points per season: weekly patterns need 7x the days.
SEASONAL_TRAINING_MULTIPLIER = {"day_of_week": 7, "hour_of_day": 1, "hour_of_week": 7}


def seasonality_of(bucket_end: Column, seasonality: str) -> Column:
    if seasonality == "day_of_week":
        return F.dayofweek(bucket_end)
    if seasonality == "hour_of_day":
        return F.hour(bucket_end)
    if seasonality == "hour_of_week":
        return (F.dayofweek(bucket_end) - 1) * 24 + F.hour(bucket_end)
    raise ValueError(f"unknown seasonality {seasonality!r}")


def anomaly_scores(metrics: DataFrame, as_of: _dt.datetime | None = None,
                   training_days: int | None = None, series: list[str] | None = None,
                   seasonality: str | None = None,
                   exclude: Column | None = None) -> DataFrame:
    """Add ``training_avg``, ``training_stddev``, ``training_set_size`` and
    ``anomaly_score`` to each metric point.

    Points with NULL values, outside ``(as_of - training_days, as_of]``
    (weekly seasonality multiplies the days by 7), or matching ``exclude``
    are neither trained on nor scored.  ``day_of_week`` seasonality expects
    daily buckets and the hour seasonalities hourly ones.  The score is NULL when the deviation
    is NULL and 0 when it is 0.
    """
    series = [c for c in (series or SERIES) if c in metrics.columns]
    rows = metrics.filter(F.col("metric_value").isNotNull())
    if exclude is not None:
        rows = rows.filter(~F.coalesce(exclude, F.lit(False)))
    if as_of is not None and training_days is not None:
        days = training_days * (SEASONAL_TRAINING_MULTIPLIER[seasonality] if seasonality else 1)
        end = ntz(as_of)
        start = ntz(as_of - _dt.timedelta(days=days))
        rows = rows.filter((F.col("bucket_end") > start) & (F.col("bucket_end") <= end))
    part = list(series)
    if seasonality:
        rows = rows.withColumn("bucket_seasonality", seasonality_of(F.col("bucket_end"),
                                                                    seasonality))
        part.append("bucket_seasonality")
    w = (Window.partitionBy(*part).orderBy("bucket_end")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col("metric_value")
    scored = (rows.withColumn("training_avg", F.avg(v).over(w))
              .withColumn("training_stddev", F.stddev_samp(v).over(w))
              .withColumn("training_set_size", F.count(v).over(w)))
    sd = F.col("training_stddev")
    score = (F.when(sd.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0))
             .otherwise((v - F.col("training_avg")) / sd))
    return scored.withColumn("anomaly_score", score)


def detection_start(scores: DataFrame, backfill_days: int = 2) -> Column:
    """Newest bucket end among all scores minus ``backfill_days`` (a scalar subquery)."""
    newest = scores.select(F.max("bucket_end")).scalar()
    return F.timestamp_add("DAY", F.lit(-backfill_days), newest)


def flag_anomalies(scores: DataFrame, sensitivity: float = 3.0, direction: str = "both",
                   backfill_days: int = 2, fail_on_zero: bool = False,
                   spike_failure_percent_threshold: float | None = None,
                   drop_failure_percent_threshold: float | None = None,
                   spike_only: list[str] | None = None,
                   window_end: Column | None = None,
                   result_filter: Column | str | None = None) -> DataFrame:
    """Points of the detection period with ``is_anomalous``.

    The period is the last ``backfill_days`` before ``window_end``, which may
    differ from row to row; without it, before the newest bucket of all scores.

    A point is anomalous when scored and beyond ``sensitivity`` in the
    monitored direction (spike-only metrics never flag drops), or when it is
    0 with ``fail_on_zero``.  Percentage thresholds additionally require the
    change from the baseline mean to exceed them.  Points that fail ``result_filter`` are
    left out at the end; they still count in the baselines.
    """
    spike_only = SPIKE_ONLY_METRICS if spike_only is None else spike_only
    start = (detection_start(scores, backfill_days) if window_end is None
             else F.timestamp_add("DAY", F.lit(-backfill_days), window_end))
    recent = scores.filter(F.col("bucket_end") > start)
    z, v, avg = F.col("anomaly_score"), F.col("metric_value"), F.col("training_avg")
    spike_ok = F.lit(direction in ("both", "spike"))
    drop_ok = F.lit(direction in ("both", "drop")) & ~F.col("metric_name").isin(spike_only)
    spike = spike_ok & (z > sensitivity)
    drop = drop_ok & (z < -sensitivity)
    change = F.abs(v - avg) / F.abs(avg) * 100
    if spike_failure_percent_threshold is not None:
        spike = spike & (change > spike_failure_percent_threshold)
    if drop_failure_percent_threshold is not None:
        drop = drop & (change > drop_failure_percent_threshold)
    flag = z.isNotNull() & (spike | drop)
    if fail_on_zero:
        flag = flag | (v == 0)
    flagged = recent.withColumn("is_anomalous", F.coalesce(flag, F.lit(False)))
    return flagged if result_filter is None else flagged.filter(result_filter)


def expected_ranges(scores: DataFrame, sensitivity: float = 3.0,
                    signed_metrics: list[str] | None = None,
                    spike_failure_percent_threshold: float | None = None,
                    drop_failure_percent_threshold: float | None = None) -> DataFrame:
    """``min_metric_value`` and ``max_metric_value``: mean -/+ sensitivity x deviation;
    the lower bound is floored at 0 except for signed metrics.

    Changes within the percentage thresholds are no anomalies, so the range reaches at
    least that far from the mean.
    """
    signed = SIGNED_METRICS if signed_metrics is None else signed_metrics
    avg, sd = F.col("training_avg"), F.col("training_stddev")
    low, high = avg - sensitivity * sd, avg + sensitivity * sd
    if drop_failure_percent_threshold is not None:
        low = F.least(low, avg - F.abs(avg) * (drop_failure_percent_threshold / 100))
    if spike_failure_percent_threshold is not None:
        high = F.greatest(high, avg + F.abs(avg) * (spike_failure_percent_threshold / 100))
    lower = F.when(sd.isNull(), F.lit(None).cast("double")).when(
        (low > 0) | F.col("metric_name").isin(signed), low).otherwise(F.lit(0.0))
    upper = F.when(sd.isNull(), F.lit(None).cast("double")).otherwise(high)
    return scores.withColumn("min_metric_value", lower).withColumn("max_metric_value", upper)


def displayed_ranges(ranges: DataFrame, flagged: DataFrame, direction: str = "both",
                     key: str = "id") -> DataFrame:
    """``min_value`` and ``max_value`` to draw around each point of a metric's chart.

    The side that ``direction`` does not judge follows the value itself.  An anomalous
    point, by ``flagged``, takes the range of the point before it in its series, since
    its own was widened by the anomaly.  ``ranges`` comes from :func:`expected_ranges`.
    """
    odd = flagged.filter("is_anomalous").select(F.col(key).alias("_odd")).distinct()
    value = F.col("metric_value")
    low = value if direction == "spike" else F.col("min_metric_value")
    high = value if direction == "drop" else F.col("max_metric_value")
    series = [c for c in [*SERIES, "bucket_seasonality"] if c in ranges.columns]
    before = Window.partitionBy(*series).orderBy("bucket_end")
    drawn = ranges.withColumns({"min_value": low, "max_value": high})
    drawn = drawn.withColumns({"_low": F.lag("min_value").over(before),
                               "_high": F.lag("max_value").over(before)})
    drawn = drawn.join(odd, F.col(key) == F.col("_odd"), "left")
    is_odd = F.col("_odd").isNotNull()
    return drawn.withColumns({
        "min_value": F.when(is_odd, F.col("_low")).otherwise(F.col("min_value")),
        "max_value": F.when(is_odd, F.col("_high")).otherwise(F.col("max_value")),
        "is_anomalous": is_odd}).drop("_low", "_high", "_odd")


SENSITIVITY_STEPS = [1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5]


def sensitivity_flags(scores: DataFrame, steps: list[float] | None = None) -> DataFrame:
    """``is_anomalous_<t>`` for each threshold: ``abs(score) >= t``; false when unscored."""
    out = scores
    for t in steps or SENSITIVITY_STEPS:
        name = "is_anomalous_" + str(t).replace(".", "_")
        out = out.withColumn(name, F.coalesce(F.abs(F.col("anomaly_score")) >= t, F.lit(False)))
    return out


def anomaly_summary(flagged: DataFrame,
                    keys: tuple[str, ...] = ("full_table_name", "column_name",
                                             "metric_name")) -> DataFrame:
    """Per table, column and metric: anomaly count, status and the latest point.

    ``max_by`` picks the latest point inside the aggregation; no driver loop.
    """
    latest = F.max_by(F.struct("metric_value", "min_metric_value", "max_metric_value",
                               "bucket_end"), F.struct("bucket_end", "id"))
    out = flagged.groupBy(*keys).agg(F.count_if("is_anomalous").alias("anomalies"),
                                     latest.alias("_l"))
    status = F.when(F.col("anomalies") > 0, F.lit("fail")).otherwise(F.lit("pass"))
    description = F.format_string(
        "%d anomalous point(s); latest value %s at %s, expected range [%s, %s]",
        F.col("anomalies"), F.col("_l.metric_value").cast("string"),
        F.col("_l.bucket_end").cast("string"), F.col("_l.min_metric_value").cast("string"),
        F.col("_l.max_metric_value").cast("string"))
    return out.select(*keys, F.col("anomalies").cast("bigint").alias("anomalies"),
                      status.alias("status"), F.col("_l.metric_value").alias("latest_value"),
                      F.col("_l.min_metric_value").alias("latest_min"),
                      F.col("_l.max_metric_value").alias("latest_max"),
                      description.alias("description"))
