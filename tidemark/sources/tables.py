"""Declared schemas of the source tables and typed readers.

Reading with an explicit schema skips footer inference across thousands of
files and makes every downstream type predictable.  Each table lives at
``<tables_dir>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Point-of-sale, loyalty, fraud and monitoring tables as declared (Spark DDL).
DECLARED_SCHEMAS = {
    "country": "country_id BIGINT, country STRING, iso_currency STRING, iso_country STRING, "
               "city_id BIGINT, city STRING, city_population STRING",
    "franchise": "franchise_id BIGINT, first_name STRING, last_name STRING, city STRING, "
                 "country STRING, e_mail STRING, phone_number STRING",
    "pos_location": "location_id BIGINT, placekey STRING, location STRING, city STRING, "
                    "region STRING, iso_country_code STRING, country STRING",
    "location_coordinates": "location_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "menu": "menu_id BIGINT, menu_type_id BIGINT, menu_type STRING, truck_brand_name STRING, "
            "menu_item_id BIGINT, menu_item_name STRING, item_category STRING, "
            "item_subcategory STRING, cost_of_goods_usd DECIMAL(38,4), "
            "sale_price_usd DECIMAL(38,4), menu_item_health_metrics_obj STRING",
    "truck": "truck_id BIGINT, menu_type_id BIGINT, primary_city STRING, region STRING, "
             "iso_region STRING, country STRING, iso_country_code STRING, franchise_flag BIGINT, "
             "year BIGINT, make STRING, model STRING, ev_flag BIGINT, franchise_id BIGINT, "
             "truck_opening_date DATE",
    "order_header": "order_id BIGINT, truck_id BIGINT, location_id DOUBLE, customer_id BIGINT, "
                    "discount_id STRING, shift_id BIGINT, shift_start_time STRING, "
                    "shift_end_time STRING, order_channel STRING, order_ts TIMESTAMP_NTZ, "
                    "served_ts STRING, order_currency STRING, order_amount DECIMAL(38,4), "
                    "order_tax_amount STRING, order_discount_amount STRING, "
                    "order_total DECIMAL(38,4)",
    "order_detail": "order_detail_id BIGINT, order_id BIGINT, menu_item_id BIGINT, "
                    "discount_id STRING, line_number BIGINT, quantity INT, "
                    "unit_price DECIMAL(38,4), price DECIMAL(38,4), "
                    "order_item_discount_amount STRING",
    "customer_loyalty": "customer_id BIGINT, first_name STRING, last_name STRING, city STRING, "
                        "country STRING, postal_code STRING, preferred_language STRING, "
                        "gender STRING, favourite_brand STRING, marital_status STRING, "
                        "children_count STRING, sign_up_date DATE, birthday_date DATE, "
                        "e_mail STRING, phone_number STRING",
    "card_transactions": "transaction_id BIGINT, customer_id BIGINT, terminal_id BIGINT, "
                         "tx_datetime TIMESTAMP_NTZ, tx_amount DECIMAL(18,2), "
                         "tx_time_seconds BIGINT, tx_time_days INT, tx_fraud INT, "
                         "tx_fraud_scenario INT",
    "recon_rules": "test_id INT, source_table STRING, target_table STRING, group_columns STRING, "
                   "tgt_group_columns STRING, measure_columns STRING, "
                   "tgt_measure_columns STRING, date_column STRING, tgt_date_column STRING, "
                   "threshold DOUBLE, active_ind STRING",
    "data_metrics": "id STRING, full_table_name STRING, column_name STRING, metric_name STRING, "
                    "metric_type STRING, metric_value DOUBLE, source_value STRING, "
                    "bucket_start TIMESTAMP_NTZ, bucket_end TIMESTAMP_NTZ, "
                    "bucket_duration_hours INT, updated_at TIMESTAMP_NTZ, dimension STRING, "
                    "dimension_value STRING, metric_properties STRING, "
                    "created_at TIMESTAMP_NTZ",
    "column_snapshots": "column_state_id STRING, full_column_name STRING, "
                        "full_table_name STRING, column_name STRING, data_type STRING, "
                        "is_new BOOLEAN, detected_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ",
    "run_log": "model_run_id BIGINT, run_id BIGINT, project_id BIGINT, model_name STRING, "
               "status STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
               "message STRING, owners ARRAY<STRING>, tags ARRAY<STRING>",
    "source_loads": "load_id BIGINT, project_id BIGINT, table_name STRING, "
                    "loaded_at TIMESTAMP_NTZ, status STRING, row_count BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

FOOTER_THREADS = 16

POS_SOURCES = ["country", "franchise", "pos_location", "menu", "truck",
               "order_header", "order_detail", "customer_loyalty"]


class SchemaMismatchError(ValueError):
    """A source's stored columns or types differ from its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (or the stored one if undeclared)."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(declared_schema(name))
    return reader.parquet(table_path(tables_dir, name))


def verify_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Fail when the schema of any of a table's files differs from the declared one.

    A merged schema would hide a column that one file lacks, so each file is
    looked at, several at a time.  Only footers are read; names compare
    case-insensitively as in Spark.
    """
    def columns(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]

    files = spark.read.schema(declared_schema(name)).parquet(
        table_path(tables_dir, name)).inputFiles()
    want = columns(declared_schema(name))
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            if columns(schema) != want:
                raise SchemaMismatchError(f"{name}: schema {columns(schema)} of {file} "
                                          f"differs from declared {want}")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).order_header``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)


def load_csv(spark: SparkSession, path: str, name: str, header: bool = False) -> DataFrame:
    """Bulk-load a folder of CSV files into a typed table with the declared schema.

    Malformed rows stop the load (``FAILFAST``) instead of turning into NULLs;
    the menu's JSON column is parsed into a VARIANT value.  Files are split
    and parsed by the executors.
    """
    df = (spark.read.schema(declared_schema(name)).option("mode", "FAILFAST")
          .option("header", str(header).lower()).csv(path))
    if name == "menu":
        df = df.withColumn("menu_item_health_metrics_obj",
                           F.try_parse_json("menu_item_health_metrics_obj"))
    return df


def read_csv_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Records of CSV files without a header, parsed to the declared schema.

    Column ``malformed`` holds a record's full text if it has too few or too many fields
    or a value that does not fit its column, and is NULL otherwise.  An empty field is
    NULL, a quoted empty one is the empty string.  Quoted text may hold line breaks, so
    each file is read by one task.
    """
    schema = declared_schema(name).add("malformed", "string")
    return spark.read.schema(schema).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="malformed", multiLine=True, escape='"',
        nullValue="\0", emptyValue="", columnPruning=False, maxCharsPerColumn=-1,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path)
