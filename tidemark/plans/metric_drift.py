"""Slow drifts of stored metric series that scores of single points miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.metrics import merge_metrics
from tidemark.operators.series_checks import DriftCheck, register_series_check
from tidemark.sources.tables import read_table


def metric_drift_alarms(metrics: DataFrame) -> DataFrame:
    """Drift sums of every stored point after the first ones of its series."""
    spark = metrics.sparkSession
    register_series_check(spark, "series_drift", DriftCheck)
    points = merge_metrics(metrics).filter(F.abs("metric_value") < float("inf")).select(
        "id", "full_table_name", "column_name", "metric_name", "dimension", "dimension_value",
        "bucket_end", "metric_value")
    return spark.sql("""
        SELECT * FROM series_drift(
            TABLE(SELECT * FROM {points}) PARTITION BY (
                full_table_name, column_name, metric_name, dimension, dimension_value)
            ORDER BY (bucket_end, id),
            value => 'metric_value')""", points=points)


def run_metric_drift_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_drift_alarms(read_table(spark, tables_dir, "data_metrics"))
