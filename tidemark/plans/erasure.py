"""Erasing customers who ask to be forgotten from stored tables.

Tables about customers lose the customers' rows.  Tables of orders keep theirs, so sales
figures stay as they were, but no longer say whose orders they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import left_join_nullable_key
from tidemark.sources.sinks import publish_table

CUSTOMER_KEY = "customer_id"
# Columns that say something about a customer.
PERSONAL_COLUMNS = ["first_name", "last_name", "e_mail", "phone_number", "children_count",
                    "gender", "marital_status"]


def remove_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of all other customers, and those without a customer."""
    return rows.join(_requested(requests), F.col(CUSTOMER_KEY) == F.col("_requested"),
                     "left_anti")


def blank_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """All rows, with the key and the personal columns of requested customers set to NULL."""
    marked = left_join_nullable_key(
        rows, _requested(requests).withColumn("_forget", F.lit(True)), CUSTOMER_KEY, "_requested")
    personal = {CUSTOMER_KEY, *PERSONAL_COLUMNS}
    return marked.select(*[F.when(F.col("_forget").isNull(), F.col(c)).alias(c)
                           if c in personal else F.col(c) for c in rows.columns])


def _requested(requests: DataFrame) -> DataFrame:
    return (requests.select(F.col(CUSTOMER_KEY).alias("_requested"))
            .filter("_requested IS NOT NULL").distinct())


def forget_customers(spark: SparkSession, requests: DataFrame, customer_tables: list[str],
                     order_tables: list[str]) -> DataFrame:
    """Publish the named tables without the customers in ``requests`` (customer_id).

    Returns table_name, row_count and how many rows were removed or blanked.  A NULL
    customer_id matches no request, and a second run changes nothing.  The new versions
    replace the old ones in the catalog; files of old versions still hold the customers
    until the storage's lifecycle rule removes them.
    """
    # Spark knows the size of cached rows, so few requests are sent to the stored tables.
    # A size estimated from the tables they come from would have those shuffled instead.
    requests = requests.select(CUSTOMER_KEY).distinct().persist()
    requests.count()
    report = []
    for name in [*customer_tables, *order_tables]:
        stored = spark.table(name)
        erase = remove_customers if name in customer_tables else blank_customers
        before = _sizes(stored)
        after = _sizes(publish_table(erase(stored, requests), name))
        report.append((name, after[0], before[0] - after[0], after[1] - before[1]
                       if name in order_tables else 0))
    requests.unpersist()
    return spark.createDataFrame(report, "table_name string, row_count bigint, "
                                         "removed_rows bigint, blanked_rows bigint")


def _sizes(rows: DataFrame) -> tuple[int, int]:
    """Number of rows, and of those without a customer."""
    return tuple(rows.agg(F.count("*"), F.count_if(F.col(CUSTOMER_KEY).isNull())).first())
