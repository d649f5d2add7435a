"""Staging: typed views of the raw point-of-sale sources.

Staging neither filters nor deduplicates.  It applies the casts the raw
schema leaves implicit: the float location id becomes an integer key and the
menu's JSON text becomes a semi-structured VARIANT value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import parse_ntz
from tidemark.session import new_run_id, warehouse_root
from tidemark.sources.sinks import append_history, publish_table
from tidemark.sources.tables import POS_SOURCES, read_csv_delivery, read_table, verify_schema

SERVED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def stage_source(name: str, df: DataFrame) -> DataFrame:
    """Apply the implicit casts of one raw source."""
    if name == "order_header":
        return df.withColumn("location_id", F.col("location_id").cast("bigint"))
    if name == "menu":
        return df.withColumn("menu_item_health_metrics_obj",
                             F.try_parse_json("menu_item_health_metrics_obj"))
    return df


def parse_decimal_text(column: str) -> F.Column:
    """Decimal from text after trimming; NULL for empty or non-numeric text."""
    return F.trim(F.col(column)).try_cast("decimal(38,4)")


def stage_order_header(header: DataFrame) -> DataFrame:
    """Order headers with parsed amounts, serve time, clean currency and a validity flag."""
    required = ["order_id", "truck_id", "location_id", "order_ts", "order_currency",
                "order_amount", "order_total"]
    staged = (header
              .withColumn("location_id", F.col("location_id").cast("bigint"))
              .withColumn("order_currency", F.upper(F.trim("order_currency")))
              .withColumn("tax_amount", parse_decimal_text("order_tax_amount"))
              .withColumn("discount_amount", parse_decimal_text("order_discount_amount"))
              .withColumn("served_at", parse_ntz("served_ts", SERVED_TS_FORMAT)))
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    return staged.withColumn("is_valid", valid)


def load_csv_delivery(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Store a delivery of CSV files for table ``name``: typed rows and malformed records.

    Every record is parsed once and stored on one side or the other, under
    ``<warehouse>/<name>_deliveries/<run id>``.  Malformed records keep their full text in
    column ``malformed``.
    """
    folder = f"{warehouse_root(spark)}/{name}_deliveries/{new_run_id()}"
    records = read_csv_delivery(spark, path, name)
    (records.withColumn("is_malformed", F.col("malformed").isNotNull())
     .write.partitionBy("is_malformed").parquet(folder))
    stored = spark.read.schema(records.schema.add("is_malformed", "boolean")).parquet(folder)
    return (stored.filter("NOT is_malformed").drop("malformed", "is_malformed"),
            stored.filter("is_malformed").select("malformed"))


def run_stage_pos_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify, stage and publish the eight sources; report rows read and written.

    A source whose stored schema differs from the declared one stops the job
    before anything is written.
    """
    for name in POS_SOURCES:
        verify_schema(spark, tables_dir, name)
    run_id = new_run_id()
    report = []
    for name in POS_SOURCES:
        raw = read_table(spark, tables_dir, name)
        staged = publish_table(stage_source(name, raw), f"staged_{name}", run_id)
        report.append((name, raw.count(), staged.count()))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint")


def run_stage_order_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage order headers, publish them and record the number of invalid rows."""
    staged = publish_table(stage_order_header(read_table(spark, tables_dir, "order_header")),
                           "staged_order_header_clean")
    invalid = staged.filter(~F.col("is_valid")).groupBy().agg(
        F.count(F.lit(1)).alias("invalid_rows"))
    append_history(invalid.withColumn("table_name", F.lit("order_header")),
                   "staging_reports")
    return staged


# Reference SQL (DuckDB dialect, source tables as views).
STAGE_POS_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM {name}"
    for name in POS_SOURCES)

STAGE_ORDER_HEADER_SQL = """
SELECT order_id, truck_id, CAST(location_id AS BIGINT) AS location_id, customer_id, discount_id,
       shift_id, shift_start_time, shift_end_time, order_channel, order_ts, served_ts,
       upper(trim(order_currency, ' ')) AS order_currency, order_amount, order_tax_amount,
       order_discount_amount, order_total,
       TRY_CAST(trim(order_tax_amount, ' ') AS DECIMAL(38,4)) AS tax_amount,
       TRY_CAST(trim(order_discount_amount, ' ') AS DECIMAL(38,4)) AS discount_amount,
       try_strptime(served_ts, '%Y-%m-%d %H:%M:%S.%g') AS served_at,
       order_id IS NOT NULL AND truck_id IS NOT NULL AND location_id IS NOT NULL
         AND order_ts IS NOT NULL AND order_currency IS NOT NULL AND order_amount IS NOT NULL
         AND order_total IS NOT NULL AS is_valid
FROM order_header"""
