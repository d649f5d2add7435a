"""Approximate numbers of active customers from small daily summaries.

Each day has one sketch of its customers.  Its size does not depend on how many they
are, and sketches of several days merge into one that counts a customer once, so any
range of days is answered without the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import publish_table
from tidemark.sources.tables import read_table

# Sketches of 2 ** 13 registers: 8 KB a day at most, with a standard error of 1.2 %.
SKETCH_BITS = 13
SPANS = (1, 7, 30)


def customer_day_sketches(orders: DataFrame) -> DataFrame:
    """One row per order date with the sketch of its customers; anonymous orders name none."""
    return orders.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def active_customers(sketches: DataFrame, first: str, last: str) -> int:
    """About how many distinct customers were active from date ``first`` to date ``last``."""
    days = sketches.filter(F.col("order_date").between(first, last))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")),
                               F.lit(0))).first()[0]


def rolling_active_customers(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``active_N`` for each date with a sketch: customers over the N days that end on it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reach = (sketches.withColumn("age", later).withColumn("day", F.expr("date_add(order_date, age)"))
             .join(sketches.select(F.col("order_date").alias("day")), "day"))
    return reach.groupBy(F.col("day").alias("order_date")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers"))))
        .alias(f"active_{n}") for n in spans])


def run_rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily sketches as table ``customer_day_sketches`` and answer from them."""
    orders = read_table(spark, tables_dir, "order_header").select("order_ts", "customer_id")
    return rolling_active_customers(
        publish_table(customer_day_sketches(orders), "customer_day_sketches"))
