"""Runs of staging models beside the deliveries they could use, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import publish_table
from tidemark.streaming.ingest import run_append, stream_table, with_watermark

MAX_DELAY = "400 days"


def staging_runs(run_log: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Runs of models that stage a source, once each."""
    runs = run_log.filter(F.startswith("model_name", F.lit("raw_"))).select(
        "model_run_id", "project_id", "model_name", "started_at")
    return with_watermark(runs, "started_at", max_delay, "started").dropDuplicates(
        ["model_run_id", "started"])


def matching_loads(runs: DataFrame, loads: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Successful deliveries to each run's source in the day up to its start.

    Both sides are buffered until the other can hold no partner any more: rows may
    arrive in either order, up to ``max_delay`` behind the newest.
    """
    loaded = loads.filter(F.lower("status") == "success").select(
        "load_id", "loaded_at", "row_count", F.col("project_id").alias("of_project"),
        F.concat(F.lit("raw_"), "table_name").alias("of_model"))
    loaded = with_watermark(loaded, "loaded_at", max_delay, "loaded").dropDuplicates(
        ["load_id", "loaded"])
    recent = (F.col("loaded") <= F.col("started")) & (
        F.col("loaded") > F.col("started") - F.expr("INTERVAL 24 HOURS"))
    same = (F.col("project_id") == F.col("of_project")) & (F.col("model_name") == F.col("of_model"))
    return runs.join(loaded, same & recent).select(
        "model_run_id", "load_id", "loaded_at", "row_count")


def run_stream_staging_run_loads(spark: SparkSession, tables_dir: str,
                                 max_delay: str = MAX_DELAY) -> DataFrame:
    """Publish each staging run with its matching loads as table ``staging_run_loads``.

    An outer join of streams reports a run without loads only when none can follow, after
    ``max_delay``.  Runs and matches are stored apart instead, and a run without a match
    so far shows up at once.
    """
    runs = staging_runs(stream_table(spark, tables_dir, "run_log"), max_delay)
    matches = matching_loads(runs, stream_table(spark, tables_dir, "source_loads"), max_delay)
    seen = run_append(runs.drop("started"), "staging_runs", tables_dir)
    matched = run_append(matches, "staging_run_matches", tables_dir)
    return publish_table(seen.join(matched, "model_run_id", "left"), "staging_run_loads")


STREAM_STAGING_RUN_LOADS_SQL = """
WITH r AS (SELECT DISTINCT ON (model_run_id) * FROM run_log WHERE starts_with(model_name, 'raw_')),
l AS (SELECT DISTINCT ON (load_id) * FROM source_loads WHERE lower(status) = 'success')
SELECT model_run_id, r.project_id, model_name, started_at, load_id, loaded_at, row_count
FROM r LEFT JOIN l ON r.project_id = l.project_id AND model_name = 'raw_' || table_name
  AND loaded_at <= started_at AND loaded_at > started_at - INTERVAL 24 HOUR"""
