"""Session construction and the shared storage locations jobs write to.

Jobs never invent machine-local folders: published tables go under the
session's ``spark.sql.warehouse.dir`` and lineage cuts or streaming progress
under ``spark.checkpoint.dir``.  On a cluster both point at shared storage.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark session should carry: zone-free arithmetic on
# timestamps, adaptive execution for runtime join choice and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs need no per-call Python call-site capture for error messages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster has not already named
    one, so a cluster-wide shared folder always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for lineage cuts and streaming progress."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The folder under which published tables and histories are stored.

    Spark's default warehouse lies in the driver's working directory, which other
    machines do not see; it is replaced by a folder beside the checkpoints.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if root.removeprefix("file:").replace("//", "/") == f"{os.getcwd()}/spark-warehouse":
        root = f"{checkpoint_root(spark).rstrip('/')}/warehouse"
    return root


def new_run_id() -> str:
    """Sortable, unique identifier for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
