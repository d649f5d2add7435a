"""Sinks: publish tables, append histories, upsert, reload slices, export.

Plain Parquet has no MERGE and no atomic replace, so a table is published as a
new immutable version folder ``<warehouse>/<table>/<run id>`` and the catalog
entry is repointed to it (or made anew when the columns or buckets change).
Nothing is ever deleted or written over its own input: a job stopped half way
leaves an unreferenced folder behind, and the rerun publishes a complete new
version.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.session import new_run_id, warehouse_root


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _layout(spark: SparkSession, name: str) -> list:
    """Columns and buckets of a table."""
    described = spark.sql(f"DESCRIBE EXTENDED {_quote(name)}").filter(
        "col_name IN ('Num Buckets', 'Bucket Columns', 'Sort Columns')")
    return [spark.table(name).schema, *sorted(map(tuple, described.collect()))]


def publish_table(df: DataFrame, name: str, run_id: str | None = None,
                  bucket_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it read back.

    Reading the written files back cuts the lineage: later stages start from
    storage instead of recomputing the plan after a lost executor.  With
    ``bucket_by`` the table is hash-bucketed (and sorted) on those columns, so
    later joins on them with a table bucketed the same way need no shuffle of
    this side.
    """
    spark = df.sparkSession
    version = run_id or new_run_id()
    path = f"{warehouse_root(spark)}/{name}/{version}"
    # The new version is complete before the catalog entry moves to it, so a
    # failed run leaves the previous version in place.
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        staging_name = f"{name}__{version.replace('-', '_')}"
        (df.write.mode("errorifexists").bucketBy(n, *bucket_by).sortBy(*bucket_by)
         .option("path", path).format("parquet").saveAsTable(staging_name))
        if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, staging_name):
            # The table exists at every moment: its entry moves in one step.
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            spark.sql(f"DROP TABLE {_quote(staging_name)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
            spark.sql(f"ALTER TABLE {_quote(staging_name)} RENAME TO {_quote(name)}")
        return spark.table(name)
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == written.schema:
        # The table exists at every moment: its entry moves in one step.
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return written


def publish_partitioned(df: DataFrame, name: str, column: str) -> DataFrame:
    """Write ``df`` as table ``name`` with one partition for each value of ``column``.

    Rows are brought together by value first, a large one in several tasks, so that a
    partition has few files.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    (df.hint("rebalance", column).write.partitionBy(column).format("parquet")
     .option("path", f"{warehouse_root(spark)}/{name}/{new_run_id()}").saveAsTable(name))
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, column: str, values: list) -> DataFrame:
    """Put the rows of ``df`` in place of the partitions ``values`` of table ``name``.

    All rows must belong to ``values``; a value without rows loses its partition.  The
    new partitions are written to a folder of their own, then the catalog moves to them
    one by one, so readers see each either old or new.  Files of other partitions stay
    as they are.  A run that stopped half way is finished by running it again.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/{name}/{new_run_id()}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    filled = {row[0] for row in spark.read.schema(df.schema).parquet(path)
              .select(column).distinct().collect()}
    for value in values:
        part = f"{_quote(name)} {{}} PARTITION ({_quote(column)} = '{value}')"
        if value in filled:
            place = f"LOCATION '{path}/{column}={value}'"
            spark.sql(f"ALTER TABLE {part.format('ADD IF NOT EXISTS')} {place}")
            spark.sql(f"ALTER TABLE {part.format('')} SET {place}")
        else:
            spark.sql(f"ALTER TABLE {part.format('DROP IF EXISTS')}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def history_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/{name}"


def append_history(df: DataFrame, name: str, run_id: str | None = None,
                   recorded_at: _dt.datetime | None = None) -> DataFrame:
    """Append ``df`` to the history table ``name`` and return this run's rows.

    Rows are stamped with ``run_id`` (a partition column, so reading one run
    back prunes every other) and ``recorded_at``.  Earlier rows are never
    rewritten; new columns are merged on read.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    recorded_at = recorded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    path = history_path(spark, name)
    stamped = (df.withColumn("recorded_at", ntz(recorded_at))
                 .withColumn("run_id", F.lit(run_id)))
    stamped.write.mode("append").partitionBy("run_id").parquet(path)
    # Only this run's partition is listed and read, however long the history.
    written = spark.read.option("basePath", path).parquet(f"{path}/run_id={run_id}")
    return written.select(*df.columns)


def read_history(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(history_path(spark, name))


def append_rows(target_path: str, rows: DataFrame, created_at: _dt.datetime,
                created_at_column: str = "created_at") -> DataFrame:
    """Append ``rows`` stamped with ``created_at`` to a stored Parquet table.

    Columns the stored table lacks are added by the new files; reading with
    ``mergeSchema`` pads older rows with NULL.  Earlier files are untouched.
    """
    spark = rows.sparkSession
    stamped = rows.withColumn(created_at_column, ntz(created_at))
    stamped.write.mode("append").parquet(target_path)
    return spark.read.option("mergeSchema", "true").parquet(target_path)


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``updates``, plus all of ``updates``.

    The anti join shuffles only the key column of ``updates``; an equal
    ``updates`` applied twice gives the same result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def delete_and_insert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key is NULL or reloaded, then insert ``rows``."""
    kept = (target.filter(F.col(key).isNotNull())
            .join(rows.select(key).filter(F.col(key).isNotNull()).distinct(),
                  on=key, how="left_anti"))
    return kept.unionByName(rows.select(*target.columns))


def content_hash(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``content_hash``: SHA-256 of an unambiguous JSON rendering of the row.

    NULL fields are written out explicitly so that a NULL and a missing value
    hash differently; 256 bits keeps collisions negligible at any table size.
    """
    cols = columns or df.columns
    rendered = F.to_json(F.struct(*[F.col(c) for c in cols]),
                         {"ignoreNullFields": "false"})
    return df.withColumn("content_hash", F.sha2(rendered, 256))


def sync_by_hash(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Changes that turn ``stored`` into ``incoming``, compared by content hash.

    One row per distinct incoming row whose content is absent from ``stored``
    (``action = 'insert'``) and per distinct stored row absent from ``incoming``
    (``action = 'delete'``).  Only hashes are shuffled for the comparison.
    """
    cols = stored.columns
    s = content_hash(stored.select(*cols)).dropDuplicates(["content_hash"])
    i = content_hash(incoming.select(*cols)).dropDuplicates(["content_hash"])
    inserts = (i.join(s.select("content_hash"), "content_hash", "left_anti")
               .select(F.lit("insert").alias("action"), *cols))
    deletes = (s.join(i.select("content_hash"), "content_hash", "left_anti")
               .select(F.lit("delete").alias("action"), *cols))
    return inserts.unionByName(deletes)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply insert/delete change rows (from :func:`sync_by_hash`) to ``stored``."""
    cols = stored.columns
    deletes = content_hash(changes.filter(F.col("action") == "delete").select(*cols))
    kept = content_hash(stored).join(deletes.select("content_hash"), "content_hash",
                                     "left_anti").select(*cols)
    return kept.unionByName(changes.filter(F.col("action") == "insert").select(*cols))


def export_csv(df: DataFrame, folder_name: str, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as CSV files with a header row, from the executors.

    Returns the folder and the exported rows read back with the same schema.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/exports/{folder_name}/{run_id or new_run_id()}"
    options = {"header": "true", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
               "timestampFormat": CSV_TIMESTAMP_FORMAT + "XXX"}
    df.write.mode("errorifexists").options(**options).csv(path)
    back = spark.read.schema(df.schema).options(**options).csv(path)
    return path, back


# Microsecond timestamps, so exported times keep their full precision.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
