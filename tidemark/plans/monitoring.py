"""Monitoring jobs: bucketed metrics, metric history and anomaly detection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz, parse_ntz
from tidemark.operators import anomalies as an
from tidemark.operators import metrics as mx
from tidemark.sources.sinks import append_history
from tidemark.sources.staging import SERVED_TS_FORMAT
from tidemark.sources.tables import read_table

ORDERS_AS_OF = _dt.datetime(2024, 1, 1)
METRICS_AS_OF = _dt.datetime(2024, 10, 1)
DAYS_BACK = 14
DETECTION_DAYS = 2


def _served_at() -> F.Column:
    return parse_ntz("served_ts", SERVED_TS_FORMAT)


def _served_within(grid: mx.BucketGrid) -> F.Column:
    """Bounds on the serve time's text, which sorts by time, so Parquet can skip row groups."""
    return (F.col("served_ts") >= str(grid.start)) & (F.col("served_ts") < str(grid.end))


def order_grid(as_of: _dt.datetime = ORDERS_AS_OF, days_back: int = DAYS_BACK) -> mx.BucketGrid:
    return mx.bucket_grid(as_of, days_back)


# ---------------------------------------------------------------- metrics

def run_volume_metrics(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF,
                       days_back: int = DAYS_BACK, period: str = "day") -> DataFrame:
    return mx.volume_metric(read_table(spark, tables_dir, "order_header"), "order_ts",
                            mx.bucket_grid(as_of, days_back, period))


def _profile(spark, tables_dir, columns: list[str], metric_names: list[str],
             as_of=ORDERS_AS_OF) -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header")
    chosen = {}
    for c in columns:
        kind = mx.column_kind(orders.schema[c].dataType)
        extra = mx.BOOLEAN_METRICS if (kind == "boolean" and "null_count" in metric_names) else []
        chosen[c] = list(metric_names) + extra
    long = mx.column_metrics(orders, chosen, "order_ts", order_grid(as_of))
    return long.select("bucket_start", "column_name", "metric_name", "metric_value")


def run_completeness_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir, ["customer_id", "location_id", "order_channel"],
                    mx.ANY_METRICS)


def run_numeric_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir, ["order_amount", "order_total"], mx.NUMERIC_METRICS)


def run_string_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir, ["order_channel", "order_currency"], mx.STRING_METRICS)


def run_freshness_metrics(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    return mx.freshness_metric(read_table(spark, tables_dir, "order_header"), "order_ts",
                               order_grid(as_of))


def run_event_freshness_metrics(spark: SparkSession, tables_dir: str,
                                as_of=ORDERS_AS_OF) -> DataFrame:
    return mx.event_freshness_metric(read_table(spark, tables_dir, "order_header"), "order_ts",
                                     _served_at(), order_grid(as_of),
                                     _served_within(order_grid(as_of)))


def run_dimension_metrics(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    out = mx.dimension_metric(read_table(spark, tables_dir, "order_header"), ["order_channel"],
                              "order_ts", order_grid(as_of))
    return out.select("bucket_start", "dimension_value", "row_count")


def order_column_metrics(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF,
                         exclude_prefix: str | None = None,
                         exclude_regexp: str | None = None) -> DataFrame:
    return mx.collect_metrics(read_table(spark, tables_dir, "order_header"), "order_header",
                              "order_ts", order_grid(as_of), exclude_prefix=exclude_prefix,
                              exclude_regexp=exclude_regexp)


def run_collect_column_metrics(spark: SparkSession, tables_dir: str,
                               as_of=ORDERS_AS_OF) -> DataFrame:
    """Profile every order-header column and append the points to the metric history."""
    long = order_column_metrics(spark, tables_dir, as_of)
    stamped = long.withColumn("metric_type", F.lit("column")).withColumn(
        "updated_at", ntz(as_of)).withColumn(
        "bucket_duration_hours", F.lit(24)).withColumn(
        "created_at", ntz(as_of))
    written = append_history(stamped, "metric_history")
    return written.select("id", "full_table_name", "column_name", "metric_name", "bucket_start",
                          "bucket_end", "metric_value")


def run_merge_metric_history(spark: SparkSession, tables_dir: str,
                             full_refresh_at: _dt.datetime | None = None) -> DataFrame:
    return mx.merge_metrics(read_table(spark, tables_dir, "data_metrics"), full_refresh_at)


def run_monitor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.monitors_runs(read_table(spark, tables_dir, "data_metrics"))


# ---------------------------------------------------------------- scores over stored metrics

def stored_scores(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF,
                  training_days: int = DAYS_BACK, seasonality: str | None = None) -> DataFrame:
    latest = mx.merge_metrics(read_table(spark, tables_dir, "data_metrics"))
    return an.anomaly_scores(latest, as_of, training_days, seasonality=seasonality)


SCORE_COLUMNS = ["id", "full_table_name", "column_name", "metric_name", "dimension_value",
                 "bucket_end", "metric_value", "training_avg", "training_stddev",
                 "training_set_size", "anomaly_score"]


def run_metric_anomaly_scores(spark: SparkSession, tables_dir: str,
                              as_of=METRICS_AS_OF) -> DataFrame:
    return stored_scores(spark, tables_dir, as_of).select(*SCORE_COLUMNS)


def run_seasonal_anomaly_scores(spark: SparkSession, tables_dir: str,
                                as_of=METRICS_AS_OF) -> DataFrame:
    scores = stored_scores(spark, tables_dir, as_of, seasonality="day_of_week")
    return scores.select("id", "bucket_end", F.col("bucket_seasonality").cast("int"),
                         "metric_value", "training_avg", "training_stddev", "training_set_size",
                         "anomaly_score")


def run_flag_anomalies(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF,
                       sensitivity: float = 3.0, direction: str = "both") -> DataFrame:
    flagged = an.flag_anomalies(stored_scores(spark, tables_dir, as_of), sensitivity, direction,
                                DETECTION_DAYS)
    return flagged.select("id", "bucket_end", "metric_name", "anomaly_score", "is_anomalous")


def run_expected_metric_ranges(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF,
                               sensitivity: float = 3.0) -> DataFrame:
    return an.expected_ranges(stored_scores(spark, tables_dir, as_of), sensitivity).select(
        "id", "min_metric_value", "max_metric_value")


def run_score_sensitivity_table(spark: SparkSession, tables_dir: str,
                                as_of=METRICS_AS_OF) -> DataFrame:
    scores = stored_scores(spark, tables_dir, as_of)
    week = scores.filter(F.col("bucket_end") > ntz(as_of - _dt.timedelta(days=7)))
    flagged = an.sensitivity_flags(week)
    return flagged.select("id", "anomaly_score",
                          *[c for c in flagged.columns if c.startswith("is_anomalous_")])


def anomaly_summary_rows(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF,
                         sensitivity: float = 3.0) -> DataFrame:
    scores = an.expected_ranges(stored_scores(spark, tables_dir, as_of), sensitivity)
    return an.anomaly_summary(an.flag_anomalies(scores, sensitivity, "both", DETECTION_DAYS))


def run_anomaly_summary(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF) -> DataFrame:
    """Summaries per monitored metric, appended to the test-results history."""
    return append_history(anomaly_summary_rows(spark, tables_dir, as_of),
                          "anomaly_test_results")


def volume_drops(scores: DataFrame, sensitivity: float = 3.0, drop_percent: float = 10.0,
                 backfill_days: int = 2, min_average: float = 3.0) -> DataFrame:
    """Points of volume series with the band to draw and whether they dropped out of it.

    The band's lower edge leaves room for both the deviation and ``drop_percent``
    of the mean.  Rises aren't judged, so the upper edge is the value itself.  An
    anomalous point is drawn with the band of the point before it, which it did not
    widen.  Points with a mean up to ``min_average`` are left out at the end.
    """
    points = scores.filter(F.col("metric_name").isin("row_count", "dimension"))
    avg, sd, value = F.col("training_avg"), F.col("training_stddev"), F.col("metric_value")
    floor = avg * (1 - drop_percent / 100)
    low = F.when(sd.isNotNull(), F.greatest(F.lit(0.0), F.least(avg - sensitivity * sd, floor)))
    dropped = ((F.col("anomaly_score") < -sensitivity) & (value < floor)
               & (F.col("bucket_end") > an.detection_start(points, backfill_days)))
    before = Window.partitionBy(*[c for c in an.SERIES if c in scores.columns]).orderBy(
        "bucket_end")
    drawn = points.withColumns({"low": low, "is_anomalous": F.coalesce(dropped, F.lit(False))})
    drawn = drawn.withColumns({"last_low": F.lag("low").over(before),
                               "last_value": F.lag("metric_value").over(before)})
    odd = F.col("is_anomalous")
    return drawn.filter(avg > min_average).select(
        "id", "full_table_name", "bucket_end", "metric_value", avg.alias("average"),
        F.when(odd, F.col("last_low")).otherwise(F.col("low")).alias("min_value"),
        F.when(odd, F.col("last_value")).otherwise(value).alias("max_value"), "is_anomalous")


def run_volume_drop_report(spark: SparkSession, tables_dir: str,
                           as_of=METRICS_AS_OF) -> DataFrame:
    return volume_drops(stored_scores(spark, tables_dir, as_of))


# ---------------------------------------------------------------- detection over raw tables

def _series(long: DataFrame, table: str, metric: str, value: str) -> DataFrame:
    return long.select(F.lit(table).alias("full_table_name"), F.lit(metric).alias("metric_name"),
                       "bucket_end", F.col(value).cast("double").alias("metric_value"))


def _detect(series: DataFrame, as_of: _dt.datetime, sensitivity: float = 3.0,
            direction: str = "both", result_filter: Column | str | None = None) -> DataFrame:
    """Score the series and flag the last days before ``as_of``."""
    scores = an.anomaly_scores(series, series=["full_table_name", "column_name", "metric_name",
                                               "dimension_value"])
    return an.flag_anomalies(scores, sensitivity, direction, DETECTION_DAYS,
                             window_end=ntz(as_of), result_filter=result_filter)


def run_volume_anomalies(spark: SparkSession, tables_dir: str, as_of=METRICS_AS_OF,
                         training_days: int = DAYS_BACK) -> DataFrame:
    grid = mx.bucket_grid(as_of, training_days + DETECTION_DAYS)
    vol = mx.volume_metric(read_table(spark, tables_dir, "card_transactions"), "tx_datetime",
                           grid)
    flagged = _detect(_series(vol, "card_transactions", "row_count", "row_count"), as_of)
    return flagged.select("bucket_end", F.col("metric_value").cast("bigint").alias("row_count"),
                          "anomaly_score", "is_anomalous")


def run_freshness_anomalies(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    fresh = mx.freshness_metric(read_table(spark, tables_dir, "order_header"), "order_ts",
                                order_grid(as_of))
    flagged = _detect(_series(fresh, "order_header", "freshness", "freshness_seconds"), as_of,
                      direction="spike")
    return flagged.select("bucket_end", F.col("metric_value").alias("freshness_seconds"),
                          "anomaly_score", "is_anomalous")


def run_event_freshness_anomalies(spark: SparkSession, tables_dir: str,
                                  as_of=ORDERS_AS_OF) -> DataFrame:
    lag = mx.event_freshness_metric(read_table(spark, tables_dir, "order_header"), "order_ts",
                                    _served_at(), order_grid(as_of),
                                     _served_within(order_grid(as_of)))
    flagged = _detect(_series(lag, "order_header", "event_freshness",
                              "event_freshness_seconds"), as_of, direction="spike")
    return flagged.select("bucket_end", F.col("metric_value").alias("event_freshness_seconds"),
                          "anomaly_score", "is_anomalous")


def run_dimension_anomalies(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    dims = mx.dimension_metric(read_table(spark, tables_dir, "order_header"), ["order_channel"],
                               "order_ts", order_grid(as_of))
    series = dims.select(F.lit("order_header").alias("full_table_name"),
                         F.lit("dimension").alias("metric_name"), "dimension_value",
                         "bucket_end", F.col("row_count").cast("double").alias("metric_value"))
    flagged = _detect(series, as_of)
    return flagged.select("dimension_value", "bucket_end",
                          F.col("metric_value").cast("bigint").alias("row_count"),
                          "anomaly_score", "is_anomalous")


def run_all_columns_anomalies(spark: SparkSession, tables_dir: str, as_of=ORDERS_AS_OF,
                              exclude_prefix: str | None = None,
                              exclude_regexp: str | None = None) -> DataFrame:
    """Profile every order-header column per day and flag anomalous metrics, one scan."""
    long = order_column_metrics(spark, tables_dir, as_of, exclude_prefix, exclude_regexp)
    flagged = _detect(long, as_of)
    return flagged.select("column_name", "metric_name", "bucket_end", "metric_value",
                          "anomaly_score", "is_anomalous")


def refresh_volume_metrics(df: DataFrame, ts: str, history_path: str,
                           as_of: _dt.datetime = ORDERS_AS_OF, days_back: int = DAYS_BACK,
                           backfill_days: int = 2, incremental: bool = True) -> DataFrame:
    """Incremental volume run against a stored history folder.

    Buckets from the refresh start on (first missing bucket or the backfill
    window, whichever is earlier) are recomputed and appended with a new
    ``updated_at``; earlier buckets keep their stored counts.  Returns the
    resolved window; rerunning with unchanged data changes nothing.
    """
    spark = df.sparkSession
    grid = mx.bucket_grid(as_of, days_back)
    stored = spark.read.parquet(history_path)
    latest = (stored.withColumn("_rn", F.row_number().over(
        Window.partitionBy("bucket_start").orderBy(F.col("updated_at").desc())))
        .filter("_rn = 1").drop("_rn"))
    recomputed, resolved = mx.refresh_volume(df, ts, latest, grid, backfill_days,
                                             incremental=incremental)
    updated_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    recomputed.withColumn("updated_at", ntz(updated_at)) \
        .write.mode("append").parquet(history_path)
    return resolved


# ---------------------------------------------------------------- reference SQL
# DuckDB statements (source tables as views) stating what each job returns.

VOLUME_METRICS_SQL = """
WITH b AS (SELECT TIMESTAMP '2023-12-18 00:00:00' + INTERVAL (i) DAY AS s
           FROM range(14) r(i))
SELECT b.s AS bucket_start, b.s + INTERVAL 1 DAY AS bucket_end,
       COUNT(o.order_id) FILTER (WHERE o.order_ts IS NOT NULL) AS row_count
FROM b LEFT JOIN order_header o ON o.order_ts >= b.s AND o.order_ts < b.s + INTERVAL 1 DAY
GROUP BY b.s"""

DIMENSION_METRICS_SQL = """
WITH b AS (SELECT i, TIMESTAMP '2023-12-18 00:00:00' + INTERVAL (i) DAY AS s
           FROM range(14) r(i)),
c AS (SELECT COALESCE(CAST(order_channel AS VARCHAR), 'NULL') AS v,
             CAST(floor(date_diff('second', TIMESTAMP '2023-12-18 00:00:00', order_ts) / 86400)
                  AS BIGINT) AS i, COUNT(*) AS n
      FROM order_header
      WHERE order_ts >= TIMESTAMP '2023-12-18 00:00:00' AND order_ts < TIMESTAMP '2024-01-01'
      GROUP BY 1, 2),
f AS (SELECT v, MIN(i) AS first_i FROM c GROUP BY v)
SELECT b.s AS bucket_start, f.v AS dimension_value, COALESCE(c.n, 0) AS row_count
FROM f JOIN b ON b.i >= f.first_i LEFT JOIN c ON c.v = f.v AND c.i = b.i"""

MERGE_METRIC_HISTORY_SQL = """
SELECT * FROM data_metrics
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"""

MONITOR_RUNS_SQL = """
SELECT full_table_name, column_name, metric_name, metric_properties,
       MIN(bucket_end) AS first_bucket_end, MAX(bucket_end) AS last_bucket_end
FROM data_metrics GROUP BY ALL"""

METRIC_ANOMALY_SCORES_SQL = """
WITH latest AS (""" + MERGE_METRIC_HISTORY_SQL + """),
w AS (SELECT * FROM latest WHERE metric_value IS NOT NULL
        AND bucket_end > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 14 DAY
        AND bucket_end <= TIMESTAMP '2024-10-01 00:00:00'),
s AS (SELECT id, full_table_name, column_name, metric_name, dimension_value, bucket_end,
             metric_value, AVG(metric_value) OVER win AS a, stddev_samp(metric_value) OVER win AS sd,
             COUNT(metric_value) OVER win AS n
      FROM w
      WINDOW win AS (PARTITION BY full_table_name, column_name, metric_name, dimension,
                     dimension_value ORDER BY bucket_end
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, full_table_name, column_name, metric_name, dimension_value, bucket_end,
       metric_value, a AS training_avg, sd AS training_stddev, n AS training_set_size,
       CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (metric_value - a) / sd END
         AS anomaly_score
FROM s"""

VOLUME_DROP_REPORT_SQL = """
WITH s AS (""" + METRIC_ANOMALY_SCORES_SQL + """),
d AS (SELECT * FROM s WHERE metric_name IN ('row_count', 'dimension')),
l AS (SELECT *, CASE WHEN training_stddev IS NOT NULL THEN greatest(0, least(
          training_avg - 3 * training_stddev, 0.9 * training_avg)) END AS low,
        COALESCE(anomaly_score < -3 AND metric_value < 0.9 * training_avg
          AND bucket_end > (SELECT MAX(bucket_end) FROM d) - INTERVAL 2 DAY, FALSE) AS odd
      FROM d),
p AS (SELECT *, lag(low) OVER w AS last_low, lag(metric_value) OVER w AS last_value FROM l
      WINDOW w AS (PARTITION BY full_table_name, column_name, metric_name, dimension_value
                   ORDER BY bucket_end))
SELECT id, full_table_name, bucket_end, metric_value, training_avg,
       CASE WHEN odd THEN last_low ELSE low END,
       CASE WHEN odd THEN last_value ELSE metric_value END, odd
FROM p WHERE training_avg > 3"""

ORACLE_CASES = [
    ("volume_drop_report", run_volume_drop_report, VOLUME_DROP_REPORT_SQL),
    ("volume_metrics", run_volume_metrics, VOLUME_METRICS_SQL),
    ("dimension_metrics", run_dimension_metrics, DIMENSION_METRICS_SQL),
    ("merge_metric_history", run_merge_metric_history, MERGE_METRIC_HISTORY_SQL),
    ("monitor_runs", run_monitor_runs, MONITOR_RUNS_SQL),
    ("metric_anomaly_scores", run_metric_anomaly_scores, METRIC_ANOMALY_SCORES_SQL),
]


# ---------------------------------------------------------------- general forms

TABLE_METRICS = ("row_count", "freshness")


def table_anomalies(df: DataFrame, table_name: str, ts: str, as_of: _dt.datetime,
                    days_back: int = DAYS_BACK, metrics: tuple[str, ...] = TABLE_METRICS,
                    sensitivity: float = 3.0, direction: str = "both",
                    result_filter: Column | str | None = None) -> DataFrame:
    """Anomalies of table-level metrics (row count, freshness) in the detection period."""
    grid = mx.bucket_grid(as_of, days_back)
    parts = []
    if "row_count" in metrics:
        parts.append(_series(mx.volume_metric(df, ts, grid), table_name, "row_count",
                             "row_count"))
    if "freshness" in metrics:
        parts.append(_series(mx.freshness_metric(df, ts, grid), table_name, "freshness",
                             "freshness_seconds"))
    series = parts[0]
    for p in parts[1:]:
        series = series.unionByName(p)
    return _detect(series, as_of, sensitivity, direction, result_filter)


def column_anomalies(df: DataFrame, table_name: str, column: str, ts: str, as_of: _dt.datetime,
                     metrics: list[str] | None = None, dimensions: list[str] | None = None,
                     days_back: int = DAYS_BACK, sensitivity: float = 3.0,
                     result_filter: Column | str | None = None) -> DataFrame:
    """Anomalies of one column's metrics, optionally per dimension value."""
    chosen = {column: metrics or mx.default_metrics(df.schema[column].dataType)}
    long = mx.collect_metrics(df, table_name, ts, mx.bucket_grid(as_of, days_back),
                              metrics=chosen, dimensions=dimensions)
    return _detect(long, as_of, sensitivity, result_filter=result_filter)


_BUCKETS = """b AS (SELECT i, TIMESTAMP '2023-12-18 00:00:00' + INTERVAL (i) DAY AS bucket_start,
                  TIMESTAMP '2023-12-18 00:00:00' + INTERVAL (i + 1) DAY AS bucket_end
           FROM range(14) r(i))"""

_WINDOW_ROWS = """r AS (SELECT *, CAST(floor(date_diff('microsecond', TIMESTAMP '2023-12-18 00:00:00',
                                                   order_ts) / 86400000000.0) AS BIGINT) AS i
           FROM order_header
           WHERE order_ts >= TIMESTAMP '2023-12-18 00:00:00'
             AND order_ts < TIMESTAMP '2024-01-01 00:00:00')"""

FRESHNESS_METRICS_SQL = """
WITH """ + _BUCKETS + """,
u AS (SELECT DISTINCT order_ts AS u FROM order_header
      WHERE order_ts >= TIMESTAMP '2023-12-11 00:00:00' AND order_ts < TIMESTAMP '2024-01-01'),
g AS (SELECT u, lag(u) OVER (ORDER BY u) AS p FROM u)
SELECT b.bucket_start, b.bucket_end,
       greatest((SELECT MAX(date_diff('microsecond', g.p, g.u)) FROM g
                 WHERE g.u >= b.bucket_start AND g.u < b.bucket_end AND g.p IS NOT NULL),
                (SELECT date_diff('microsecond', MAX(u.u), b.bucket_end) FROM u
                 WHERE u.u < b.bucket_end)) / 1e6 AS freshness_seconds
FROM b"""

EVENT_FRESHNESS_METRICS_SQL = """
WITH """ + _BUCKETS + """,
s AS (SELECT order_ts, try_strptime(served_ts, '%Y-%m-%d %H:%M:%S.%g') AS sv FROM order_header)
SELECT b.bucket_start, b.bucket_end,
       COALESCE(MAX(date_diff('microsecond', s.order_ts, s.sv)) / 1e6, 86400.0)
         AS event_freshness_seconds
FROM b LEFT JOIN s ON s.sv >= b.bucket_start AND s.sv < b.bucket_end AND s.order_ts IS NOT NULL
GROUP BY b.bucket_start, b.bucket_end"""


def _long_metrics(columns: dict[str, dict[str, str]]) -> str:
    """Long-form metric rows (bucket_start, column_name, metric_name, metric_value)."""
    parts = []
    for col, metrics in columns.items():
        for metric, expr in metrics.items():
            parts.append(f"SELECT TIMESTAMP '2023-12-18 00:00:00' + INTERVAL (i) DAY AS bucket_start, "
                         f"'{col}' AS column_name, '{metric}' AS metric_name, "
                         f"CAST({expr.format(c=col)} AS DOUBLE) AS metric_value FROM r GROUP BY i")
    body = "\nUNION ALL\n".join(parts)
    return ("WITH " + _WINDOW_ROWS + "\nSELECT * FROM (\n" + body +
            ")\nWHERE metric_value IS NOT NULL")


_NULLS = "COUNT(*) FILTER (WHERE {c} IS NULL)"
_ZEROS = "COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = 0)"
_MISSING = "COUNT(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '' OR lower({c}) = 'null')"
_COMPLETENESS = {"null_count": _NULLS, "null_percent": f"round(100.0 * {_NULLS} / COUNT(*), 3)",
                 "not_null_percent": f"100 - round(100.0 * {_NULLS} / COUNT(*), 3)"}
_NUMERIC = {"min": "MIN({c})", "max": "MAX({c})", "average": "AVG({c})", "sum": "SUM({c})",
            "standard_deviation": "stddev_samp({c})", "variance": "var_samp({c})",
            "zero_count": _ZEROS, "zero_percent": f"round(100.0 * {_ZEROS} / COUNT(*), 3)",
            "not_zero_percent": f"100 - round(100.0 * {_ZEROS} / COUNT(*), 3)"}
_STRING = {"min_length": "MIN(length({c}))", "max_length": "MAX(length({c}))",
           "average_length": "AVG(length({c}))", "missing_count": _MISSING,
           "missing_percent": f"round(100.0 * {_MISSING} / COUNT(*), 3)",
           "not_missing_percent": f"100 - round(100.0 * {_MISSING} / COUNT(*), 3)"}

COMPLETENESS_METRICS_SQL = _long_metrics(
    {c: _COMPLETENESS for c in ("customer_id", "location_id", "order_channel")})
NUMERIC_METRICS_SQL = _long_metrics({c: _NUMERIC for c in ("order_amount", "order_total")})
STRING_METRICS_SQL = _long_metrics({c: _STRING for c in ("order_channel", "order_currency")})

_STORED_SCORES = """latest AS (SELECT * FROM data_metrics
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
w AS (SELECT * FROM latest WHERE metric_value IS NOT NULL
        AND bucket_end > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 14 DAY
        AND bucket_end <= TIMESTAMP '2024-10-01 00:00:00'),
s AS (SELECT *, AVG(metric_value) OVER win AS a, stddev_samp(metric_value) OVER win AS sd
      FROM w
      WINDOW win AS (PARTITION BY full_table_name, column_name, metric_name, dimension,
                     dimension_value ORDER BY bucket_end
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
z AS (SELECT *, CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0
                     ELSE (metric_value - a) / sd END AS score FROM s)"""

FLAG_ANOMALIES_SQL = """
WITH """ + _STORED_SCORES + """
SELECT id, bucket_end, metric_name, score AS anomaly_score,
       COALESCE(score > 3 OR (score < -3 AND metric_name NOT IN ('freshness',
                                                                  'event_freshness')),
                false) AS is_anomalous
FROM z WHERE bucket_end > (SELECT MAX(bucket_end) FROM z) - INTERVAL 2 DAY"""

EXPECTED_METRIC_RANGES_SQL = """
WITH """ + _STORED_SCORES + """
SELECT id,
       CASE WHEN sd IS NULL THEN NULL
            WHEN a - 3 * sd > 0 OR metric_name IN ('min', 'max', 'average',
                 'standard_deviation', 'variance', 'sum') THEN a - 3 * sd
            ELSE 0.0 END AS min_metric_value,
       CASE WHEN sd IS NULL THEN NULL ELSE a + 3 * sd END AS max_metric_value
FROM z"""

SCORE_SENSITIVITY_TABLE_SQL = """
WITH """ + _STORED_SCORES + """
SELECT id, score AS anomaly_score,
       COALESCE(abs(score) >= 1.5, false) AS is_anomalous_1_5,
       COALESCE(abs(score) >= 2.0, false) AS is_anomalous_2_0,
       COALESCE(abs(score) >= 2.5, false) AS is_anomalous_2_5,
       COALESCE(abs(score) >= 3.0, false) AS is_anomalous_3_0,
       COALESCE(abs(score) >= 3.5, false) AS is_anomalous_3_5,
       COALESCE(abs(score) >= 4.0, false) AS is_anomalous_4_0,
       COALESCE(abs(score) >= 4.5, false) AS is_anomalous_4_5
FROM z WHERE bucket_end > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 7 DAY"""

SEASONAL_ANOMALY_SCORES_SQL = """
WITH latest AS (SELECT * FROM data_metrics
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
w AS (SELECT *, dayofweek(bucket_end) + 1 AS bucket_seasonality FROM latest
      WHERE metric_value IS NOT NULL
        AND bucket_end > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 98 DAY
        AND bucket_end <= TIMESTAMP '2024-10-01 00:00:00'),
s AS (SELECT *, AVG(metric_value) OVER win AS a, stddev_samp(metric_value) OVER win AS sd,
             COUNT(metric_value) OVER win AS n
      FROM w
      WINDOW win AS (PARTITION BY full_table_name, column_name, metric_name, dimension,
                     dimension_value, bucket_seasonality ORDER BY bucket_end
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, bucket_end, CAST(bucket_seasonality AS INTEGER) AS bucket_seasonality, metric_value,
       a AS training_avg, sd AS training_stddev, n AS training_set_size,
       CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (metric_value - a) / sd END
         AS anomaly_score
FROM s"""

VOLUME_ANOMALIES_SQL = """
WITH b AS (SELECT TIMESTAMP '2024-09-15 00:00:00' + INTERVAL (i) DAY AS s FROM range(16) r(i)),
v AS (SELECT b.s + INTERVAL 1 DAY AS bucket_end, COUNT(t.transaction_id) AS row_count
      FROM b LEFT JOIN card_transactions t
        ON t.tx_datetime >= b.s AND t.tx_datetime < b.s + INTERVAL 1 DAY
      GROUP BY b.s),
z AS (SELECT *, AVG(row_count) OVER win AS a, stddev_samp(row_count) OVER win AS sd FROM v
      WINDOW win AS (ORDER BY bucket_end RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT bucket_end, row_count,
             CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0
                  ELSE (row_count - a) / sd END AS anomaly_score FROM z)
SELECT bucket_end, row_count, anomaly_score, COALESCE(abs(anomaly_score) > 3, false)
         AS is_anomalous
FROM f WHERE bucket_end > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 2 DAY"""

ORACLE_CASES += [
    ("freshness_metrics", run_freshness_metrics, FRESHNESS_METRICS_SQL),
    ("event_freshness_metrics", run_event_freshness_metrics, EVENT_FRESHNESS_METRICS_SQL),
    ("completeness_metrics", run_completeness_metrics, COMPLETENESS_METRICS_SQL),
    ("numeric_metrics", run_numeric_metrics, NUMERIC_METRICS_SQL),
    ("string_metrics", run_string_metrics, STRING_METRICS_SQL),
    ("flag_anomalies", run_flag_anomalies, FLAG_ANOMALIES_SQL),
    ("expected_metric_ranges", run_expected_metric_ranges, EXPECTED_METRIC_RANGES_SQL),
    ("score_sensitivity_table", run_score_sensitivity_table, SCORE_SENSITIVITY_TABLE_SQL),
    ("seasonal_anomaly_scores", run_seasonal_anomaly_scores, SEASONAL_ANOMALY_SCORES_SQL),
    ("volume_anomalies", run_volume_anomalies, VOLUME_ANOMALIES_SQL),
]


def _scored(metric_sql: str, value: str, partition: str = "") -> str:
    """Expanding-baseline scores over a metric query's rows (bucket_end, value)."""
    over = f"PARTITION BY {partition} " if partition else ""
    return f"""m AS ({metric_sql}),
z AS (SELECT *, AVG({value}) OVER win AS a, stddev_samp({value}) OVER win AS sd FROM m
      WHERE {value} IS NOT NULL
      WINDOW win AS ({over}ORDER BY bucket_end
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 0.0
                     ELSE ({value} - a) / sd END AS anomaly_score FROM z)"""


FRESHNESS_ANOMALIES_SQL = ("WITH " + _scored(FRESHNESS_METRICS_SQL, "freshness_seconds") + """
SELECT bucket_end, freshness_seconds, anomaly_score,
       COALESCE(anomaly_score > 3, false) AS is_anomalous
FROM f WHERE bucket_end > (SELECT MAX(bucket_end) FROM f) - INTERVAL 2 DAY""")

EVENT_FRESHNESS_ANOMALIES_SQL = ("WITH " + _scored(EVENT_FRESHNESS_METRICS_SQL,
                                                   "event_freshness_seconds") + """
SELECT bucket_end, event_freshness_seconds, anomaly_score,
       COALESCE(anomaly_score > 3, false) AS is_anomalous
FROM f WHERE bucket_end > (SELECT MAX(bucket_end) FROM f) - INTERVAL 2 DAY""")

DIMENSION_ANOMALIES_SQL = ("WITH " + _scored(
    "SELECT dimension_value, bucket_start + INTERVAL 1 DAY AS bucket_end, row_count "
    "FROM (" + DIMENSION_METRICS_SQL + ")", "row_count", "dimension_value") + """
SELECT dimension_value, bucket_end, row_count, anomaly_score,
       COALESCE(abs(anomaly_score) > 3, false) AS is_anomalous
FROM f WHERE bucket_end > (SELECT MAX(bucket_end) FROM f) - INTERVAL 2 DAY""")

ORACLE_CASES += [
    ("freshness_anomalies", run_freshness_anomalies, FRESHNESS_ANOMALIES_SQL),
    ("event_freshness_anomalies", run_event_freshness_anomalies, EVENT_FRESHNESS_ANOMALIES_SQL),
    ("dimension_anomalies", run_dimension_anomalies, DIMENSION_ANOMALIES_SQL),
]


_ANY_DEFAULT = {"null_count": _NULLS, "null_percent": f"round(100.0 * {_NULLS} / COUNT(*), 3)"}
_NUMERIC_DEFAULT = {**_ANY_DEFAULT, **{k: v for k, v in _NUMERIC.items()
                                      if k not in ("sum", "not_zero_percent")}}
_STRING_DEFAULT = {**_ANY_DEFAULT, **{k: v for k, v in _STRING.items()
                                     if k != "not_missing_percent"}}
_ORDER_HEADER_PROFILE = {
    **{c: _NUMERIC_DEFAULT for c in ("order_id", "truck_id", "location_id", "customer_id",
                                     "shift_id", "order_amount", "order_total")},
    **{c: _STRING_DEFAULT for c in ("discount_id", "shift_start_time", "shift_end_time",
                                    "order_channel", "served_ts", "order_currency",
                                    "order_tax_amount", "order_discount_amount")},
    "order_ts": _ANY_DEFAULT,
}

# Whole-table column profile of order_header (collect_column_metrics without ids).
ORDER_HEADER_PROFILE_SQL = _long_metrics(_ORDER_HEADER_PROFILE)

ALL_COLUMNS_ANOMALIES_SQL = ("WITH " + _scored(
    "SELECT column_name, metric_name, bucket_start + INTERVAL 1 DAY AS bucket_end, metric_value "
    "FROM (" + ORDER_HEADER_PROFILE_SQL + ")", "metric_value",
    "column_name, metric_name") + """
SELECT column_name, metric_name, bucket_end, metric_value, anomaly_score,
       COALESCE(abs(anomaly_score) > 3, false) AS is_anomalous
FROM f WHERE bucket_end > (SELECT MAX(bucket_end) FROM f) - INTERVAL 2 DAY""")

ORACLE_CASES += [("all_columns_anomalies", run_all_columns_anomalies, ALL_COLUMNS_ANOMALIES_SQL)]
