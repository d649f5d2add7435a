"""Sales by retail week and place, items bought together and loyalty accounts of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.operators.graph import connected_components, with_least
from tidemark.sources.tables import read_table


def fiscal_week_sales(orders: DataFrame) -> DataFrame:
    """Orders and sales per 4-5-4 week of retail years that end in January.

    Orders are added up per day first, so the calendar meets one row per day.
    Re-sent orders count once.
    """
    daily = (orders.filter("order_id IS NOT NULL AND order_ts IS NOT NULL")
             .dropDuplicates(["order_id"]).groupBy(F.to_date("order_ts").alias("date_day"))
             .agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales")))
    if daily.isEmpty():
        dated = cal.fiscal_periods(
            orders.sparkSession.sql("SELECT DATE '2000-01-01' AS date_day"), 1).limit(0)
    else:
        dated = cal.fiscal_periods(daily.select("date_day"), year_end_month=1)
    week = F.date_add("fiscal_year_start_date", 7 * (F.col("fiscal_week_of_year") - 1))
    weeks = (dated.join(daily, "date_day").groupBy(
        F.col("fiscal_year_number").alias("fiscal_year"),
        F.col("fiscal_week_of_year").alias("fiscal_week"), week.alias("week_start"),
        F.col("fiscal_week_of_period").alias("week_of_period"),
        F.col("fiscal_period_number").alias("fiscal_period"),
        F.col("fiscal_period_of_quarter").alias("period_of_quarter"),
        F.col("fiscal_quarter_number").alias("fiscal_quarter"))
        .agg(F.sum("orders").alias("orders"),
             F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales")))
    year_before = Window.partitionBy("fiscal_week").orderBy("fiscal_year").rangeBetween(-1, -1)
    return weeks.withColumn("prior_year_sales", F.first("sales").over(year_before))


def run_fiscal_week_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_week_sales(read_table(spark, tables_dir, "order_header"))


def menu_item_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of items in one order, with the lift of buying them together over chance.

    An order's distinct items are bounded by the menu, so its pairs are made in place.
    """
    baskets = lines.filter("order_id IS NOT NULL").groupBy("order_id").agg(
        F.sort_array(F.collect_set("menu_item_id")).alias("items"))
    bought = baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
                     .alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together")))
    n = baskets.agg(F.count("*")).scalar()
    return (pairs.join(bought.toDF("item_a", "orders_a"), "item_a")
            .join(bought.toDF("item_b", "orders_b"), "item_b")
            .select("item_a", "item_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * n
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def run_menu_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return menu_item_pairs(read_table(spark, tables_dir, "order_detail"))


def account_groups(accounts: DataFrame) -> DataFrame:
    """Accounts that e-mail addresses or phone numbers join, directly or in a chain.

    Each address or number is tied to its smallest account, which keeps the graph
    as small as the table however many accounts share one.
    """
    mail = F.nullif(F.trim(F.lower("e_mail")), F.lit(""))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))
    ids = accounts.filter("customer_id IS NOT NULL").select(
        F.explode(F.array(F.concat(F.lit("mail "), mail), F.concat(F.lit("phone "), phone)))
        .alias("a"), F.col("customer_id").alias("b")).filter("a IS NOT NULL").distinct()
    edges = with_least(ids, shared_only=True).select(F.col("b").alias("a"),
                                                     F.col("least").alias("b"))
    people = accounts.select("customer_id").filter("customer_id IS NOT NULL").distinct().join(
        connected_components(edges), F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


def run_loyalty_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_groups(read_table(spark, tables_dir, "customer_loyalty"))


# Reference SQL (DuckDB dialect).
MENU_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_detail
           WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL),
c AS (SELECT item, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item AS a, y.item AS b, COUNT(*) AS n FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.item < y.item GROUP BY 1, 2)
SELECT p.a, p.b, p.n, ca.n, cb.n, CAST(p.n AS DOUBLE) * (
         SELECT COUNT(DISTINCT order_id) FROM order_detail) / (CAST(ca.n AS DOUBLE) * cb.n)
FROM p JOIN c ca ON ca.item = p.a JOIN c cb ON cb.item = p.b"""

FISCAL_WEEK_SALES_SQL = """
WITH ends AS (  -- the Saturday nearest to each January 31
  SELECT y - 1 AS fy, CAST(d AS DATE) AS last FROM (
    SELECT y, make_date(y, 1, 31) + (CASE WHEN k <= 3 THEN k ELSE k - 7 END)::INT AS d
    FROM (SELECT y, (6 - dayofweek(make_date(y, 1, 31)) + 7) % 7 AS k
          FROM range(2000, 2100) r(y)))),
years AS (SELECT fy, lag(last) OVER (ORDER BY fy) + 1 AS first, last FROM ends),
o AS (SELECT DISTINCT ON (order_id) order_id, CAST(order_ts AS DATE) AS d, order_total
      FROM order_header WHERE order_id IS NOT NULL AND order_ts IS NOT NULL),
w AS (SELECT fy, (d - first) // 7 + 1 AS wk, first, COUNT(*) AS n,
             COALESCE(SUM(order_total), 0) AS sales
      FROM o JOIN years ON d BETWEEN first AND last GROUP BY ALL),
q AS (SELECT *, least(wk - 1, 51) // 13 AS qtr, wk - 1 - 13 * (least(wk - 1, 51) // 13) AS i FROM w),
p AS (SELECT *, CASE WHEN i < 4 THEN 1 WHEN i < 9 THEN 2 ELSE 3 END AS poq FROM q)
SELECT p.fy, p.wk, p.first + 7 * (p.wk - 1)::INT, i + 1 - CASE poq WHEN 1 THEN 0 WHEN 2 THEN 4 ELSE 9 END,
       qtr * 3 + poq, poq, qtr + 1, n, sales,
       (SELECT sales FROM w WHERE w.fy = p.fy - 1 AND w.wk = p.wk)
FROM p"""

LOYALTY_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE ids AS (
  SELECT DISTINCT customer_id AS c, 'm' || trim(lower(e_mail)) AS k FROM customer_loyalty
  WHERE trim(e_mail) <> ''
  UNION SELECT DISTINCT customer_id, 'p' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10)
  FROM customer_loyalty WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 10),
e AS (SELECT DISTINCT x.c AS a, y.c AS b FROM ids x JOIN ids y USING (k) WHERE x.c <> y.c),
reach AS (SELECT DISTINCT customer_id AS c, customer_id AS r FROM customer_loyalty
          UNION SELECT reach.c, e.b FROM reach JOIN e ON e.a = reach.r)
SELECT c, MIN(r), COUNT(*) FROM reach GROUP BY 1"""


def sales_subtotals(orders: DataFrame, trucks: DataFrame) -> DataFrame:
    """Orders, sales and distinct customers per truck, city, region, country and in all.

    ``level`` is 4 for trucks down to 0 for the grand total; finer columns are NULL.
    Copies of an order count once, NULL totals as 0.  Orders are summed up per truck and
    customer first, so that all levels come from one small table.
    """
    place = ["country", "region", "primary_city", "truck_id"]
    per_customer = orders.dropDuplicates(["order_id"]).groupBy("truck_id", "customer_id").agg(
        F.count("*").alias("n"), F.sum("order_total").alias("s"))
    return (per_customer.join(trucks.select(*place), "truck_id").rollup(*place).agg(
        (4 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("n").alias("orders"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(38,4)").alias("sales"),
        F.count_distinct("customer_id").alias("customers"))
        .select("level", *place, "orders", "sales", "customers"))


def run_sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header").select(
        "order_id", "truck_id", "customer_id", "order_total")
    return sales_subtotals(orders, read_table(spark, tables_dir, "truck"))


SALES_SUBTOTALS_SQL = """
WITH o AS (
  SELECT t.country, t.region, t.primary_city, t.truck_id, h.customer_id,
         COALESCE(h.order_total, 0) AS total
  FROM (SELECT DISTINCT ON (order_id) * FROM order_header) h JOIN truck t USING (truck_id)),
levels AS (
  SELECT 4 AS level, country, region, primary_city, truck_id, customer_id, total FROM o
  UNION ALL SELECT 3, country, region, primary_city, NULL, customer_id, total FROM o
  UNION ALL SELECT 2, country, region, NULL, NULL, customer_id, total FROM o
  UNION ALL SELECT 1, country, NULL, NULL, NULL, customer_id, total FROM o
  UNION ALL SELECT 0, NULL, NULL, NULL, NULL, customer_id, total FROM o)
SELECT level, country, region, primary_city, truck_id, COUNT(*), SUM(total),
       COUNT(DISTINCT customer_id)
FROM levels GROUP BY 1, 2, 3, 4, 5"""

ORACLE_CASES = [
    ("menu_item_pairs", run_menu_item_pairs, MENU_ITEM_PAIRS_SQL),
    ("fiscal_week_sales", run_fiscal_week_sales, FISCAL_WEEK_SALES_SQL),
    ("loyalty_account_groups", run_loyalty_account_groups, LOYALTY_ACCOUNT_GROUPS_SQL),
    ("sales_subtotals", run_sales_subtotals, SALES_SUBTOTALS_SQL),
]
