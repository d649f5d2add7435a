"""Structured Streaming jobs over tables that arrive as files.

Progress lives in a checkpoint under the session's ``spark.checkpoint.dir``,
so a stopped query restarts where it left off: no row is lost or counted
twice.

* Aggregations run in ``update`` mode with Spark's state store holding the
  running totals.  Each micro-batch appends its changed groups, tagged with
  the batch id, to an output table; reading it keeps the newest version per
  group.  A replayed batch writes identical rows, so the result never
  double-counts.  Without a watermark late rows always update their group;
  a ``watermark`` bounds state at the cost of dropping rows later than it.
* De-duplication uses ``dropDuplicates`` on the key and the exactly-once
  Parquet file sink, whose commit log hides files of unfinished batches.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.enrich import epoch_micros, from_epoch
from tidemark.session import checkpoint_root, new_run_id, warehouse_root
from tidemark.sources.tables import declared_schema, table_path


def stream_table(spark: SparkSession, folder: str, name: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (declared schema) from ``folder``.

    A table is one file ``<name>.parquet`` or a folder of that name with part
    files; ``files``, a file-name pattern, picks files of ``folder`` itself
    instead.  Files arriving later are picked up by the next run.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if files is None and _is_folder(spark, path, name):
        return reader.parquet(path)
    # A single file cannot be streamed by its own path.
    return reader.option("pathGlobFilter", files or f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str, name: str) -> bool:
    files = spark.read.schema(declared_schema(name)).parquet(path).inputFiles()
    return [f.rsplit("/", 1)[-1] for f in files] != [path.rsplit("/", 1)[-1]]


def _generation(spark: SparkSession, output: str) -> str:
    """Identifier of the current incarnation of a stream's output.

    It is stored beside the output; when the output is lost with it, a new
    identifier (and so a new checkpoint) makes the stream start again from
    the beginning of its input instead of resuming past data it no longer has.
    """
    marker = f"{output}_generation"
    try:
        return spark.read.parquet(marker).first()[0]
    except AnalysisException:
        generation = new_run_id()
        spark.createDataFrame([(generation,)], "generation string").write.mode(
            "errorifexists").parquet(marker)
        return spark.read.parquet(marker).first()[0]


def _locations(spark: SparkSession, query: str, source: str) -> tuple[str, str]:
    """Checkpoint and output folders of one query over one source folder.

    Progress is only meaningful together with the output it was written to, so
    the checkpoint key covers the output location and its generation.
    """
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    output = f"{warehouse_root(spark)}/streams/{query}/{key}"
    generation = _generation(spark, output)
    progress = hashlib.sha1(f"{source}|{output}|{generation}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{query}/{progress}", output


def run_aggregation(agg: DataFrame, query: str, source: str, keys: list[str]) -> DataFrame:
    """Drive a streaming aggregation to the end of the available input and
    return the current totals per group."""
    spark = agg.sparkSession
    checkpoint, output = _locations(spark, query, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    stream = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True)
              .queryName(f"{query}_{checkpoint.rsplit('/', 1)[-1]}").start())
    stream.awaitTermination()
    if stream.lastProgress is None and not _exists(spark, output):
        return spark.createDataFrame([], agg.schema)
    return latest_versions(spark.read.parquet(output), keys)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per group among the appended batch outputs."""
    w = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc())
    return (versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn", "_batch_id"))


def with_watermark(rows: DataFrame, ts: str, delay: str, event: str = "_event") -> DataFrame:
    """Let state go that lies more than ``delay`` behind the newest ``ts``.

    Watermarks need timestamps with a zone, so ``event`` repeats ``ts`` as one.  State is
    only dropped where operators use ``event`` itself.
    """
    return rows.withColumn(event, F.timestamp_micros(epoch_micros(ts))).withWatermark(event, delay)


def tumbling(ts: str, duration: str, watermark: str | None) -> tuple[Column, Column, Column]:
    """A tumbling window to group by, and its zone-less start and end afterwards."""
    if not watermark:
        return F.window(ts, duration).alias("w"), F.col("w.start"), F.col("w.end")
    return (F.window("_event", duration).alias("w"), from_epoch(F.unix_micros("w.start"), "us"),
            from_epoch(F.unix_micros("w.end"), "us"))


def hourly_truck_orders(orders: DataFrame, watermark: str | None = None) -> DataFrame:
    """Orders and sales per truck and tumbling hour ``[h, h + 1 hour)``."""
    rows = orders.filter(F.col("order_ts").isNotNull())
    if watermark:
        rows = with_watermark(rows, "order_ts", watermark)
    hour, start, end = tumbling("order_ts", "1 hour", watermark)
    return (rows.groupBy("truck_id", hour)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("sales"))
            .select("truck_id", start.alias("window_start"), end.alias("window_end"), "orders",
                    F.col("sales").cast("decimal(38,4)").alias("sales")))


def terminal_daily_fraud(transactions: DataFrame, watermark: str | None = None) -> DataFrame:
    """Daily transaction and confirmed-fraud counts per terminal."""
    rows = transactions
    if watermark:
        rows = with_watermark(rows, "tx_datetime", watermark)
    day, start, _ = tumbling("tx_datetime", "1 day", watermark)
    return (rows.groupBy("terminal_id", day)
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("tx_fraud").cast("bigint")
                 .alias("fraud_count"))
            .select("terminal_id", F.to_date(start).alias("tx_date"), "tx_count", "fraud_count"))


def run_stream_hourly_truck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = hourly_truck_orders(stream_table(spark, tables_dir, "order_header"))
    return run_aggregation(agg, "hourly_truck_orders", tables_dir,
                           ["truck_id", "window_start"])


def run_stream_terminal_daily_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = terminal_daily_fraud(stream_table(spark, tables_dir, "card_transactions"))
    return run_aggregation(agg, "terminal_daily_fraud", tables_dir, ["terminal_id", "tx_date"])


def run_append(rows: DataFrame, query: str, source: str) -> DataFrame:
    """Append a stream's rows to an output table up to the end of the available input,
    and return the whole table."""
    spark = rows.sparkSession
    checkpoint, output = _locations(spark, query, source)
    stream = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True)
              .start(output))
    stream.awaitTermination()
    return spark.read.schema(rows.schema).parquet(output)


def run_stream_dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest card transactions once per transaction id into an append-only table."""
    unique = stream_table(spark, tables_dir, "card_transactions").dropDuplicates(
        ["transaction_id"])
    return run_append(unique, "dedup_transactions", tables_dir)


# Reference SQL (DuckDB dialect) of each stream's final result over the whole input.
STREAM_HOURLY_TRUCK_ORDERS_SQL = """
SELECT truck_id, date_trunc('hour', order_ts) AS window_start,
       date_trunc('hour', order_ts) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS orders,
       SUM(order_total) AS sales
FROM order_header WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_transactions"

STREAM_TERMINAL_DAILY_FRAUD_SQL = """
SELECT terminal_id, CAST(tx_datetime AS DATE) AS tx_date, COUNT(*) AS tx_count,
       SUM(tx_fraud) AS fraud_count
FROM card_transactions GROUP BY 1, 2"""

ORACLE_CASES = [
    ("stream_hourly_truck_orders", run_stream_hourly_truck_orders, STREAM_HOURLY_TRUCK_ORDERS_SQL),
    ("stream_dedup_transactions", run_stream_dedup_transactions, STREAM_DEDUP_TRANSACTIONS_SQL),
    ("stream_terminal_daily_fraud", run_stream_terminal_daily_fraud,
     STREAM_TERMINAL_DAILY_FRAUD_SQL),
]
