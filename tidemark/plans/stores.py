"""Maintenance of stored tables: upsert, append, reload and hash synchronisation.

A stored table is a Parquet folder.  Changes are written to a new version
folder (never over the input being read) and the catalog table is
repointed to it; appends add files and never rewrite earlier ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.metrics import merge_metrics
from tidemark.sources import sinks


def upsert_table(spark: SparkSession, table: str, target_path: str, updates: DataFrame,
                 key: str | list[str] = "id") -> DataFrame:
    """Replace stored rows whose key is updated, insert the rest, publish as ``table``."""
    target = spark.read.parquet(target_path)
    return sinks.publish_table(sinks.upsert(target, updates, key), table)


def latest_updates(rows: DataFrame) -> DataFrame:
    """Newest version per metric id (identical repeats collapse)."""
    return merge_metrics(rows)


def append_metric_rows(spark: SparkSession, target_path: str, rows: DataFrame,
                       created_at: _dt.datetime) -> DataFrame:
    """Append metric rows stamped with ``created_at``; report the new row count
    and the stamp of the appended rows."""
    merged = sinks.append_rows(target_path, rows, created_at)
    stamp = ntz(created_at)
    return merged.agg(F.count(F.lit(1)).alias("row_count"),
                      F.max(F.when(F.col("created_at") == stamp, F.col("created_at")))
                      .alias("new_rows_created_at"))


def reload_slice(spark: SparkSession, table: str, target: DataFrame, rows: DataFrame,
                 key: str) -> DataFrame:
    """Delete-and-insert reload published as a new version of ``table``."""
    return sinks.publish_table(sinks.delete_and_insert(target, rows, key), table)


def sync_table_by_hash(spark: SparkSession, table: str, stored_path: str,
                       incoming: DataFrame) -> DataFrame:
    """Change rows (insert/delete) between the stored table and ``incoming``;
    the changes are applied and the result published as ``table``."""
    stored = spark.read.parquet(stored_path)
    changes = sinks.publish_table(sinks.sync_by_hash(stored, incoming), f"{table}_changes")
    sinks.publish_table(sinks.apply_changes(stored, changes), table)
    return changes
