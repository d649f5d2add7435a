"""Waiting and service at the trucks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import parse_ntz
from tidemark.operators.concurrency import add_concurrency
from tidemark.sources.tables import read_table

SERVED_FORM = "yyyy-MM-dd HH:mm:ss.SSS"


def concurrent_truck_orders(orders: DataFrame) -> DataFrame:
    """Each served order with the other orders that its truck was serving meanwhile.

    An order is in service from its order time until it is served.  Copies count once;
    orders without a readable serve time after the order time are left out.
    """
    served = orders.dropDuplicates(["order_id"]).select(
        "order_id", "truck_id", "order_ts", parse_ntz("served_ts", SERVED_FORM).alias("served_at"))
    return add_concurrency(served.filter("served_at > order_ts"), "order_id", "truck_id",
                           "order_ts", "served_at", "other_orders", "peak_orders")


def run_concurrent_truck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrent_truck_orders(read_table(spark, tables_dir, "order_header"))


CONCURRENT_TRUCK_ORDERS_SQL = r"""
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, truck_id, order_ts,
         CASE WHEN regexp_full_match(served_ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
              THEN TRY_CAST(served_ts AS TIMESTAMP) END AS served_at
  FROM order_header),
s AS (SELECT * FROM o WHERE served_at > order_ts),
-- The number of orders in service only rises when one is placed.
placed AS (
  SELECT a.truck_id, a.order_ts, COUNT(*) AS open FROM (SELECT DISTINCT truck_id, order_ts FROM s) a
  JOIN s b ON a.truck_id = b.truck_id AND b.order_ts <= a.order_ts AND b.served_at > a.order_ts
  GROUP BY 1, 2),
others AS (
  SELECT a.order_id, COUNT(*) - 1 AS n FROM s a JOIN s b
    ON a.truck_id = b.truck_id AND b.order_ts < a.served_at AND b.served_at > a.order_ts
  GROUP BY 1),
peaks AS (
  SELECT a.order_id, MAX(p.open) AS peak FROM s a JOIN placed p
    ON a.truck_id = p.truck_id AND p.order_ts >= a.order_ts AND p.order_ts < a.served_at
  GROUP BY 1)
SELECT s.*, n, peak FROM s JOIN others USING (order_id) JOIN peaks USING (order_id)"""
