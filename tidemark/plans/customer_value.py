"""Scores of loyalty customers by how recently, how often and how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranks import ntile, row_numbers, value_ranks
from tidemark.sources.sinks import publish_table
from tidemark.sources.tables import read_table

GROUPS = 5


def customer_value_scores(orders: DataFrame) -> DataFrame:
    """One row per customer of ``orders``, scored 1 to 5 in each respect, 5 being best.

    Copies of an order count once and NULL totals as 0.  Equal customers are told apart
    by the smaller id.
    """
    unique = orders.filter("customer_id IS NOT NULL").dropDuplicates(["order_id"])
    customers = publish_table(unique.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts"), F.count("*").alias("orders"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(38,4)").alias("spend")),
        "customer_value")
    n = customers.count()
    scored = customers
    for column, score in (("last_order_ts", "recency_score"), ("orders", "frequency_score"),
                          ("spend", "spend_score")):
        placed = row_numbers(scored, [column, "customer_id"], "_place")
        scored = placed.withColumn(score, ntile(F.col("_place"), n, GROUPS)).drop("_place")
    return value_ranks(scored, "spend", "spend_percent_rank", "spend_cume_dist").select(
        "customer_id", "last_order_ts", "orders", "spend", "recency_score", "frequency_score",
        "spend_score", "spend_percent_rank", "spend_cume_dist")


def run_customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_scores(read_table(spark, tables_dir, "order_header").select(
        "order_id", "customer_id", "order_ts", "order_total"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, MAX(order_ts) AS last_order_ts, COUNT(*) AS orders,
         CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(38,4)) AS spend
  FROM (SELECT DISTINCT ON (order_id) * FROM order_header) WHERE customer_id IS NOT NULL
  GROUP BY customer_id)
SELECT customer_id, last_order_ts, orders, spend,
       ntile(5) OVER (ORDER BY last_order_ts, customer_id),
       ntile(5) OVER (ORDER BY orders, customer_id),
       ntile(5) OVER (ORDER BY spend, customer_id),
       percent_rank() OVER (ORDER BY spend), cume_dist() OVER (ORDER BY spend)
FROM c"""
