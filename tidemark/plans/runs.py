"""Scheduled runs that chain the jobs: the nightly refresh and daily monitoring.

Every stage publishes its output and the next stage reads it back, so the
lineage is cut at each table: a lost executor recomputes at most one stage,
and a rerun after a stop publishes complete new versions of every table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators import anomalies as an
from tidemark.operators import history
from tidemark.operators import metrics as mx
from tidemark.plans import features, marts, quality
from tidemark.session import new_run_id
from tidemark.sources import staging
from tidemark.sources.sinks import append_history, publish_table
from tidemark.sources.tables import POS_SOURCES, read_table, verify_schema


# Tables that are written at the same time.
WRITERS = 4


def side_by_side(spark: SparkSession, job: Callable, names: list[str]) -> dict:
    """Result of ``job`` for each name.

    Jobs that don't need each other run together, so that one fills the cores which the
    last tasks of another leave idle.  The first failure is raised once all have ended.
    """
    with ThreadPoolExecutor(WRITERS) as pool:
        # Each job gets its own copy of the caller's local properties.
        started = {name: pool.submit(inheritable_thread_target(spark)(job), name)
                   for name in names}
    return {name: one.result() for name, one in started.items()}


def run_nightly_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage sources, run source checks and rule 101, rebuild the marts and the
    feature tables, and report the rows of each output table.  Failing checks
    are recorded and do not stop the run."""
    run_id = new_run_id()
    for name in POS_SOURCES:
        verify_schema(spark, tables_dir, name)
    # Order headers and lines are bucketed on the order id, so the largest join of
    # the marts reads both sides co-partitioned instead of shuffling the lines.
    by_order = {"order_header": ["order_id"], "order_detail": ["order_id"]}
    staged = side_by_side(spark, lambda name: publish_table(
        staging.stage_source(name, read_table(spark, tables_dir, name)),
        f"staged_{name}", run_id, bucket_by=by_order.get(name)), list(POS_SOURCES))
    checks = quality.source_check_results(spark, tables_dir)
    append_history(checks, "check_results", run_id)
    quality.run_reconcile_rule(spark, tables_dir, 101)
    outputs = {
        "orders_mart": marts.orders_mart(
            staged["order_detail"], staged["order_header"], staged["truck"], staged["menu"],
            staged["franchise"], staged["pos_location"], staged["customer_loyalty"]),
        "customer_loyalty_metrics": marts.customer_loyalty_metrics(
            staged["customer_loyalty"], staged["order_header"]),
        "sales_metrics_by_location": marts.sales_metrics_by_location(
            staged["pos_location"], staged["truck"], staged["order_header"]),
    }
    tx = read_table(spark, tables_dir, "card_transactions")
    outputs["transaction_features"] = features.transaction_features(tx)
    outputs["customer_spending_features"] = features.add_customer_spending_features(tx).select(
        "customer_id", F.col("tx_datetime").alias("event_timestamp"),
        *features.CUSTOMER_FEATURES)
    outputs["terminal_risk_features"] = features.add_terminal_risk_features(tx).select(
        "terminal_id", F.col("tx_datetime").alias("event_timestamp"),
        *features.TERMINAL_FEATURES)
    counts = side_by_side(
        spark, lambda name: publish_table(outputs[name], name, run_id).count(), list(outputs))
    report = spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
    return append_history(report, "refresh_reports", run_id)


MONITORED = [
    # table, timestamp column, run time of its daily metrics
    ("order_header", "order_ts", _dt.datetime(2024, 1, 1)),
    ("order_detail", "order_ts", _dt.datetime(2024, 1, 1)),
    ("card_transactions", "tx_datetime", _dt.datetime(2024, 10, 1)),
    ("customer_loyalty", "sign_up_date", _dt.datetime(2024, 1, 1)),
]


def monitored_table(spark: SparkSession, tables_dir: str, name: str, ts: str) -> DataFrame:
    """A monitored table with its time column; order lines take that of their order."""
    df = read_table(spark, tables_dir, name)
    if name == "order_detail":
        times = read_table(spark, tables_dir, "order_header").groupBy("order_id").agg(
            F.min(ts).alias(ts))
        df = df.join(times, "order_id")
    return df.withColumn(ts, F.col(ts).cast("timestamp_ntz"))


def run_daily_monitoring_run(spark: SparkSession, tables_dir: str,
                             metrics_as_of: _dt.datetime = _dt.datetime(2024, 10, 1),
                             days_back: int = 14) -> DataFrame:
    """Collect volume and column metrics of the monitored tables, append them to
    the metric history, score them together with the stored metrics, detect
    schema changes, and return one alert per anomaly or schema change."""
    run_id = new_run_id()
    fresh = []
    for table, ts, as_of in MONITORED:
        df = monitored_table(spark, tables_dir, table, ts)
        grid = mx.bucket_grid(as_of, days_back)
        cols = mx.collect_metrics(df, table, ts, grid)
        vol = mx.volume_metric(df, ts, grid).select(
            mx.metric_id(F.lit(table), F.lit("row_count"), F.col("bucket_end")).alias("id"),
            F.lit(table).alias("full_table_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit("row_count").alias("metric_name"), "bucket_start", "bucket_end",
            F.col("row_count").cast("double").alias("metric_value"))
        fresh.append(cols.unionByName(vol).withColumn("updated_at",
                                                      ntz(as_of)))
    collected = fresh[0]
    for f in fresh[1:]:
        collected = collected.unionByName(f)
    stored_fresh = append_history(collected, "metric_history", run_id)
    # Each table is judged over the last days before its own run time.
    window_end = F.coalesce(*[F.when(F.col("full_table_name") == table, ntz(as_of))
                              for table, _, as_of in MONITORED])
    fresh_flags = an.flag_anomalies(an.anomaly_scores(stored_fresh), backfill_days=2,
                                    window_end=window_end)
    stored = mx.merge_metrics(read_table(spark, tables_dir, "data_metrics"))
    stored_flags = an.flag_anomalies(an.anomaly_scores(stored, metrics_as_of, days_back),
                                     backfill_days=2, window_end=ntz(metrics_as_of))
    flagged = (fresh_flags.select("full_table_name", "column_name", "metric_name",
                                  "is_anomalous")
               .unionByName(stored_flags.select("full_table_name", "column_name",
                                                "metric_name", "is_anomalous")))
    anomaly_results = (flagged.groupBy("full_table_name", "column_name", "metric_name")
                       .agg(F.count_if("is_anomalous").alias("failures"))
                       .select(F.col("full_table_name").alias("table_name"), "column_name",
                               F.col("metric_name").alias("check_name"), "failures",
                               F.when(F.col("failures") > 0, "fail").otherwise("pass")
                               .alias("status")))
    changes = history.schema_changes(read_table(spark, tables_dir, "column_snapshots"))
    change_results = (changes.groupBy("full_table_name", "column_name", "change_type")
                      .agg(F.count(F.lit(1)).alias("failures"))
                      .select(F.col("full_table_name").alias("table_name"), "column_name",
                              F.col("change_type").alias("check_name"), "failures",
                              F.lit("warn").alias("status")))
    alerts = (quality.result_alerts(anomaly_results, "anomaly_detection")
              .unionByName(quality.result_alerts(change_results, "schema_change")))
    return append_history(alerts, "monitoring_alerts", run_id)


# Reference SQL (DuckDB dialect): rows of each table the nightly refresh rebuilds.
NIGHTLY_MART_REFRESH_SQL = """
SELECT 'orders_mart' AS table_name, COUNT(*) AS row_count FROM (""" + marts.ORDERS_MART_SQL + """)
UNION ALL SELECT 'customer_loyalty_metrics', COUNT(*)
  FROM (""" + marts.CUSTOMER_LOYALTY_METRICS_SQL + """)
UNION ALL SELECT 'sales_metrics_by_location', COUNT(*)
  FROM (""" + marts.SALES_METRICS_BY_LOCATION_SQL + """)
UNION ALL SELECT 'transaction_features', COUNT(*) FROM card_transactions
UNION ALL SELECT 'customer_spending_features', COUNT(*) FROM card_transactions
UNION ALL SELECT 'terminal_risk_features', COUNT(*) FROM card_transactions"""

ORACLE_CASES = [("nightly_mart_refresh", run_nightly_mart_refresh, NIGHTLY_MART_REFRESH_SQL)]
