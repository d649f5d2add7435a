"""Point-of-sale marts: order lines, loyalty customers and sales by location.

The pure functions take DataFrames; the ``run_*`` jobs read a table folder,
build the mart and publish it, replacing the previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.joins import left_join_nullable_key
from tidemark.sources.sinks import publish_partitioned, publish_table, replace_partitions
from tidemark.sources.tables import Tables

ORDERS_MART_COLUMNS = [
    "order_id", "truck_id", "order_ts", "order_detail_id", "line_number", "truck_brand_name",
    "menu_type", "primary_city", "region", "country", "franchise_flag", "franchise_id",
    "franchisee_first_name", "franchisee_last_name", "location_id", "customer_id",
    "first_name", "last_name", "e_mail", "phone_number", "children_count", "gender",
    "marital_status", "menu_item_id", "menu_item_name", "quantity", "unit_price", "price",
    "order_amount", "order_tax_amount", "order_discount_amount", "order_total",
]


def orders_mart(detail: DataFrame, header: DataFrame, truck: DataFrame, menu: DataFrame,
                franchise: DataFrame, location: DataFrame, loyalty: DataFrame) -> DataFrame:
    """One row per order line with its header, truck, menu item, franchisee,
    location and (when known) loyalty customer.

    Headers are enriched before meeting the far larger line table, and the
    loyalty join spreads anonymous orders (about two thirds) over all tasks.
    Spark broadcasts the dimensions that are small enough.
    """
    franchisees = franchise.select(
        "franchise_id", F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"))
    trucks = truck.select("truck_id", "primary_city", "region", "country", "franchise_flag",
                          "franchise_id").join(franchisees, "franchise_id")
    headers = (header.select(
        "order_id", "truck_id", F.col("location_id").cast("bigint").alias("location_id"),
        F.col("customer_id").alias("order_customer_id"), "order_ts", "order_amount",
        "order_tax_amount", "order_discount_amount", "order_total")
        .join(trucks, "truck_id")
        .join(location.select("location_id"), "location_id"))
    customers = loyalty.select(
        F.col("customer_id").alias("loyalty_key"), "customer_id", "first_name", "last_name",
        "e_mail", "phone_number", "children_count", "gender", "marital_status")
    headers = left_join_nullable_key(headers, customers, "order_customer_id", "loyalty_key")
    lines = detail.select("order_detail_id", "order_id", "menu_item_id", "line_number",
                          "quantity", "unit_price", "price")
    items = menu.select("menu_item_id", "truck_brand_name", "menu_type", "menu_item_name")
    # Lines meet their headers first, so lines bucketed by order stay where they are.
    return lines.join(headers, "order_id").join(items, "menu_item_id").select(
        *ORDERS_MART_COLUMNS)


def customer_loyalty_metrics(loyalty: DataFrame, header: DataFrame) -> DataFrame:
    """Per loyalty customer: total sales and the sorted distinct locations visited.

    Orders are reduced to one row per customer before the join (map-side
    partial aggregation absorbs hot customers); a customer repeated k times
    in the loyalty table contributes its sum k times, as an inner join would.
    """
    per_customer = (header.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("order_total").alias("customer_sales"),
                         F.array_sort(F.collect_set(F.col("location_id").cast("bigint")))
                         .alias("visited_location_ids_array")))
    keys = ["customer_id", "city", "country", "first_name", "last_name", "phone_number",
            "e_mail"]
    return (loyalty.select(*keys).join(per_customer, "customer_id")
            .groupBy(*keys)
            .agg(F.sum("customer_sales").cast("decimal(38,4)").alias("total_sales"),
                 F.any_value("visited_location_ids_array").alias("visited_location_ids_array")))


def location_truck_counts(location: DataFrame, truck: DataFrame) -> DataFrame:
    """Locations with the number of trucks whose primary city is the location's city.

    Trucks are counted per city first, so the join is one-to-one per location
    rather than a many-to-many expansion.
    """
    per_city = (truck.filter(F.col("primary_city").isNotNull())
                .groupBy("primary_city").agg(F.count(F.lit(1)).alias("truck_count")))
    return (location.join(per_city, location["city"] == per_city["primary_city"])
            .select("location_id", "location", "city", "truck_count"))


def sales_metrics_by_location(location: DataFrame, truck: DataFrame,
                              header: DataFrame) -> DataFrame:
    """Sales, amount and tax totals per location with trucks, plus a label."""
    zero = F.lit(0).cast("decimal(38,4)")
    sales = (header.groupBy(F.col("location_id").cast("bigint").alias("location_id"))
             .agg(F.sum("order_total").alias("s"), F.sum("order_amount").alias("a"),
                  F.sum(F.col("order_tax_amount").try_cast("decimal(38,4)")).alias("t")))
    return (location_truck_counts(location, truck).join(sales, "location_id", "left")
            .select("location_id", "location", "city", "truck_count",
                    F.coalesce("s", zero).cast("decimal(38,4)").alias("total_sales"),
                    F.coalesce("a", zero).cast("decimal(38,4)").alias("total_amount"),
                    F.coalesce("t", zero).cast("decimal(38,4)").alias("total_tax"),
                    F.concat(F.col("city"), F.lit(" (Trucks: "),
                             F.col("truck_count").cast("string"), F.lit(")"))
                    .alias("location_description")))


def build_orders_mart(t: Tables) -> DataFrame:
    return orders_mart(t.order_detail, t.order_header, t.truck, t.menu, t.franchise,
                       t.pos_location, t.customer_loyalty)


def run_orders_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the order-line mart and publish it as table ``orders_mart``."""
    return publish_table(build_orders_mart(Tables(spark, tables_dir)), "orders_mart")


def store_orders_mart_by_day(mart: DataFrame, table: str) -> DataFrame:
    """Store the order mart with one partition for each order date."""
    return publish_partitioned(mart.withColumn("order_date", F.to_date("order_ts")), table,
                               "order_date")


def refresh_orders_mart(t: Tables, delivered: DataFrame, table: str) -> DataFrame:
    """Rebuild the days of ``table`` that ``delivered`` order headers fall on.

    The mart's rows of those days are made anew from all current orders of the days;
    other days keep their stored files.  Returns the refreshed mart with ``rebuilt``,
    true on rebuilt days.  Repeating a delivery changes nothing.
    """
    day = F.to_date("order_ts")
    days = sorted(row[0] for row in delivered.select(day).distinct().collect())
    if not days:
        return t.spark.table(table).select(*ORDERS_MART_COLUMNS, F.lit(False).alias("rebuilt"))
    # The outer bounds reach the scan, the single days are told apart behind it.
    orders = t.order_header.filter(
        (F.col("order_ts") >= ntz(days[0])) & (F.col("order_ts") < ntz(days[-1]) +
                                               F.expr("INTERVAL 1 DAY")) & day.isin(days))
    mart = orders_mart(t.order_detail, orders, t.truck, t.menu, t.franchise, t.pos_location,
                       t.customer_loyalty)
    refreshed = replace_partitions(mart.withColumn("order_date", day), table, "order_date", days)
    return refreshed.select(*ORDERS_MART_COLUMNS, F.col("order_date").isin(days).alias("rebuilt"))


def run_customer_loyalty_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publish_table(customer_loyalty_metrics(t.customer_loyalty, t.order_header),
                         "customer_loyalty_metrics")


def run_location_truck_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return location_truck_counts(t.pos_location, t.truck)


def run_sales_metrics_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publish_table(sales_metrics_by_location(t.pos_location, t.truck, t.order_header),
                         "sales_metrics_by_location")


# Reference SQL (DuckDB dialect, source tables as views) stating each mart's rows.
ORDERS_MART_SQL = """
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country,
       t.franchise_flag, t.franchise_id, f.first_name AS franchisee_first_name,
       f.last_name AS franchisee_last_name, l.location_id, c.customer_id, c.first_name,
       c.last_name, c.e_mail, c.phone_number, c.children_count, c.gender, c.marital_status,
       d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price, h.order_amount,
       h.order_tax_amount, h.order_discount_amount, h.order_total
FROM order_detail d
JOIN order_header h ON d.order_id = h.order_id
JOIN truck t ON h.truck_id = t.truck_id
JOIN menu m ON d.menu_item_id = m.menu_item_id
JOIN franchise f ON t.franchise_id = f.franchise_id
JOIN pos_location l ON CAST(h.location_id AS BIGINT) = l.location_id
LEFT JOIN customer_loyalty c ON h.customer_id = c.customer_id
"""

CUSTOMER_LOYALTY_METRICS_SQL = """
SELECT c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail,
       SUM(h.order_total) AS total_sales,
       COALESCE(list_sort(list_distinct(list(CAST(h.location_id AS BIGINT))
                FILTER (WHERE h.location_id IS NOT NULL))), []) AS visited_location_ids_array
FROM customer_loyalty c
JOIN order_header h ON c.customer_id = h.customer_id
GROUP BY c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail
"""

LOCATION_TRUCK_COUNTS_SQL = """
SELECT l.location_id, l.location, l.city, COUNT(*) AS truck_count
FROM pos_location l JOIN truck t ON l.city = t.primary_city
GROUP BY l.location_id, l.location, l.city
"""

SALES_METRICS_BY_LOCATION_SQL = """
WITH counts AS (""" + LOCATION_TRUCK_COUNTS_SQL + """),
sales AS (
  SELECT CAST(location_id AS BIGINT) AS location_id, SUM(order_total) AS s,
         SUM(order_amount) AS a, SUM(TRY_CAST(order_tax_amount AS DECIMAL(38,4))) AS t
  FROM order_header GROUP BY 1)
SELECT c.location_id, c.location, c.city, c.truck_count,
       COALESCE(s.s, 0)::DECIMAL(38,4) AS total_sales,
       COALESCE(s.a, 0)::DECIMAL(38,4) AS total_amount,
       COALESCE(s.t, 0)::DECIMAL(38,4) AS total_tax,
       c.city || ' (Trucks: ' || CAST(c.truck_count AS VARCHAR) || ')' AS location_description
FROM counts c LEFT JOIN sales s ON c.location_id = s.location_id
"""
