"""Jobs that reshape, enrich and add calendar attributes to the sales tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.functions import enrich
from tidemark.operators import reshape
from tidemark.sources.tables import Tables, read_table

REFERENCE_DATE = _dt.date(2024, 1, 1)
MENU_CATEGORIES = ["Main", "Beverage", "Dessert", "Snack"]
CUSTOMER_ATTRIBUTES = ["preferred_language", "gender", "favourite_brand", "marital_status",
                       "children_count"]


def run_select_except_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.star(read_table(spark, tables_dir, "customer_loyalty"),
                        ["E_MAIL", "Phone_Number"], prefix="cust_")


def run_blank_strings_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.blank_strings_to_null(read_table(spark, tables_dir, "customer_loyalty"))


def run_order_line_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "order_detail")
    return lines.select("order_detail_id",
                        reshape.surrogate_key(["order_id", "line_number"]).alias("line_key"))


def run_union_contact_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reshape.union_relations(
        {"customer_loyalty": t.customer_loyalty, "franchise": t.franchise},
        include=["customer_id", "franchise_id", "first_name", "last_name", "city", "country",
                 "e_mail", "phone_number"])


def run_union_table_shards(spark: SparkSession, tables_dir: str,
                           prefix: str = "ORDER_") -> DataFrame:
    """All tables whose name starts with ``prefix`` (any case), unioned by name."""
    return reshape.union_shards(spark, tables_dir, prefix=prefix,
                                reader=lambda n: read_table(spark, tables_dir, n))


def run_pivot_lines_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    menu = t.menu.select("menu_item_id", "item_category")
    lines = (t.order_detail.select("order_id", "menu_item_id")
             .join(t.order_header.select("order_id", "truck_id"), "order_id")
             .join(menu, "menu_item_id"))
    out = reshape.pivot(lines, ["truck_id"], "item_category", MENU_CATEGORIES)
    return out.select("truck_id", *[F.col(c.lower()).cast("bigint").alias(c.lower())
                                    for c in MENU_CATEGORIES])


def run_unpivot_customer_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    loyalty = read_table(spark, tables_dir, "customer_loyalty")
    return reshape.unpivot(loyalty.select("customer_id", *CUSTOMER_ATTRIBUTES),
                           exclude=["customer_id"])


def run_latest_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.deduplicate(read_table(spark, tables_dir, "order_header"), ["order_id"],
                               [F.col("order_ts").desc_nulls_last()])


def run_drop_identical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.drop_identical_rows(read_table(spark, tables_dir, "order_detail"))


def run_top_menu_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    top = reshape.column_values(read_table(spark, tables_dir, "order_detail"), "menu_item_id",
                                max_records=k)
    return top.select("rank", F.col("value").alias("menu_item_id"),
                      F.col("count").alias("line_count"))


def run_exact_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.percentiles(read_table(spark, tables_dir, "order_header"), "order_total",
                               [0.5, 0.9], ["truck_id"], ["median_total", "p90_total"])


def run_order_line_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    costs = t.menu.select("menu_item_id", "cost_of_goods_usd")
    lines = t.order_detail.join(costs, "menu_item_id", "left")
    margin = enrich.safe_subtract(
        "price", enrich.safe_multiply("quantity", "cost_of_goods_usd")).cast("double")
    return lines.select("order_detail_id", margin.alias("margin"),
                        enrich.safe_divide(margin, F.col("price").cast("double"))
                        .alias("margin_ratio"),
                        enrich.log_natural(F.col("price").cast("double")).alias("ln_price"))


def run_order_total_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.histogram(read_table(spark, tables_dir, "order_header"), "order_total",
                            0, 200, 20)


def run_url_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", enrich.url_host("url").alias("host"),
                        enrich.url_path("url").alias("path"),
                        enrich.url_parameter("url", "utm_source").alias("utm_source"),
                        enrich.url_parameter("url", "page").alias("page_param"))


def run_localize_order_times(spark: SparkSession, tables_dir: str,
                             target_tz: str = "America/Los_Angeles") -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header")
    local = enrich.convert_timezone("order_ts", "UTC", target_tz)
    return orders.select("order_id", local.alias("local_ts"),
                         enrich.to_epoch_seconds("order_ts").cast("bigint").alias("epoch_seconds"),
                         enrich.round_to_day(local).alias("rounded_local_day"))


def run_customer_tenure_periods(spark: SparkSession, tables_dir: str,
                                as_of: _dt.date = REFERENCE_DATE) -> DataFrame:
    loyalty = read_table(spark, tables_dir, "customer_loyalty")
    ref = F.lit(as_of)
    return loyalty.select(
        "customer_id",
        enrich.boundaries_crossed("sign_up_date", ref, "day").alias("days_since_signup"),
        enrich.boundaries_crossed("sign_up_date", ref, "week").alias("weeks_since_signup"),
        enrich.boundaries_crossed("sign_up_date", ref, "month").alias("months_since_signup"))


def run_relative_period_tags(spark: SparkSession, tables_dir: str,
                             as_of: _dt.date = REFERENCE_DATE) -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header")
    tags = enrich.relative_period_tags("order_ts", as_of)
    return orders.select("order_id", F.to_date("order_ts").alias("order_date"),
                         *[expr.alias(name) for name, expr in tags.items()])


def run_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension covering every day from the first to the last order."""
    orders = read_table(spark, tables_dir, "order_header")
    lo, hi = orders.agg(F.min(F.to_date("order_ts")), F.max(F.to_date("order_ts"))).first()
    return cal.date_dimension(cal.days_between(spark, lo, hi))


def run_order_calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header").select("order_id", "order_ts")
    d = F.to_date("order_ts")
    return orders.select(
        "order_id", d.alias("order_date"), cal.day_of_week(d).alias("day_of_week"),
        cal.iso_day_of_week(d).alias("iso_day_of_week"), cal.day_name(d).alias("day_name"),
        F.dayofyear(d).alias("day_of_year"), cal.week_start(d).alias("week_start"),
        cal.iso_week_start(d).alias("iso_week_start"),
        cal.iso_year_week(d).alias("iso_year_week"), F.quarter(d).alias("quarter"))


def run_localized_calendar_names(spark: SparkSession, tables_dir: str,
                                 language: str = "nl") -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header")
    d = F.to_date("order_ts")
    return orders.select("order_id", d.alias("order_date"),
                         cal.localized_day_name(d, language).alias("day_name_local"),
                         cal.localized_month_name(d, language).alias("month_name_local"))


def run_approx_distinct_customers(spark: SparkSession, tables_dir: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loyalty customers per truck and month.

    Each group keeps a fixed-size sketch (about 16k registers at 1% error)
    that merges across partitions, so no customer list is ever shuffled.
    """
    orders = read_table(spark, tables_dir, "order_header")
    return (orders.groupBy("truck_id", F.trunc(F.to_date("order_ts"), "month")
                           .alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", relative_sd)
                 .alias("distinct_customers")))


def run_approx_order_total_quantiles(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile summaries per truck; returned values are observed totals."""
    orders = read_table(spark, tables_dir, "order_header").filter(
        F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", [0.5, 0.95], accuracy)
    return (orders.groupBy("truck_id").agg(q.alias("_q"))
            .select("truck_id", F.col("_q")[0].alias("p50_total"),
                    F.col("_q")[1].alias("p95_total")))


def order_distances_to_hub(orders: DataFrame, truck: DataFrame, located: DataFrame,
                           unit: str = "km") -> DataFrame:
    """Great-circle distance from each order's location to its truck's city hub.

    ``located`` holds ``location_id``, ``city``, ``latitude`` and ``longitude``;
    a city's hub is its location with the smallest id.  Locations are a
    fixed-size dimension, so both coordinate lookups are size-checked
    broadcasts and the order table is never shuffled.
    """
    coords = located.select("location_id", "latitude", "longitude")
    hubs = (located.groupBy("city").agg(F.min("location_id").alias("hub_location_id"))
            .join(located.select(F.col("location_id").alias("hub_location_id"),
                                 F.col("latitude").alias("hub_latitude"),
                                 F.col("longitude").alias("hub_longitude")), "hub_location_id"))
    trucks = truck.select("truck_id", F.col("primary_city").alias("city"))
    rows = (orders.select("order_id", "truck_id",
                          F.col("location_id").cast("bigint").alias("location_id"))
            .join(coords, "location_id").join(trucks, "truck_id")
            .join(hubs, "city"))
    return enrich.add_distance(rows, "latitude", "longitude", "hub_latitude", "hub_longitude",
                               unit, name=f"distance_{unit}").select(
        "order_id", "truck_id", "location_id", "hub_location_id", f"distance_{unit}")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements (source tables as views) stating what each job returns.

SELECT_EXCEPT_COLUMNS_SQL = """
SELECT customer_id AS cust_customer_id, first_name AS cust_first_name,
       last_name AS cust_last_name, city AS cust_city, country AS cust_country,
       postal_code AS cust_postal_code, preferred_language AS cust_preferred_language,
       gender AS cust_gender, favourite_brand AS cust_favourite_brand,
       marital_status AS cust_marital_status, children_count AS cust_children_count,
       sign_up_date AS cust_sign_up_date, birthday_date AS cust_birthday_date
FROM customer_loyalty"""

BLANK_STRINGS_TO_NULL_SQL = """
SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(city, '') AS city, nullif(country, '') AS country,
       nullif(postal_code, '') AS postal_code,
       nullif(preferred_language, '') AS preferred_language, nullif(gender, '') AS gender,
       nullif(favourite_brand, '') AS favourite_brand,
       nullif(marital_status, '') AS marital_status,
       nullif(children_count, '') AS children_count, sign_up_date, birthday_date,
       nullif(e_mail, '') AS e_mail, nullif(phone_number, '') AS phone_number
FROM customer_loyalty"""

ORDER_LINE_SURROGATE_KEYS_SQL = """
SELECT order_detail_id,
       md5(COALESCE(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           COALESCE(CAST(line_number AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS line_key
FROM order_detail"""

UNION_CONTACT_TABLES_SQL = """
SELECT 'customer_loyalty' AS source_relation, customer_id, NULL::BIGINT AS franchise_id,
       first_name, last_name, city, country, e_mail, phone_number FROM customer_loyalty
UNION ALL
SELECT 'franchise', NULL::BIGINT, franchise_id, first_name, last_name, city, country, e_mail,
       phone_number FROM franchise"""

PIVOT_LINES_BY_CATEGORY_SQL = """
SELECT h.truck_id,
       SUM(CASE WHEN m.item_category = 'Main' THEN 1 ELSE 0 END) AS main,
       SUM(CASE WHEN m.item_category = 'Beverage' THEN 1 ELSE 0 END) AS beverage,
       SUM(CASE WHEN m.item_category = 'Dessert' THEN 1 ELSE 0 END) AS dessert,
       SUM(CASE WHEN m.item_category = 'Snack' THEN 1 ELSE 0 END) AS snack
FROM order_detail d JOIN order_header h ON d.order_id = h.order_id
JOIN menu m ON d.menu_item_id = m.menu_item_id
GROUP BY h.truck_id"""

UNPIVOT_CUSTOMER_ATTRIBUTES_SQL = """
SELECT customer_id, 'preferred_language' AS field_name, preferred_language AS value
FROM customer_loyalty
UNION ALL SELECT customer_id, 'gender', gender FROM customer_loyalty
UNION ALL SELECT customer_id, 'favourite_brand', favourite_brand FROM customer_loyalty
UNION ALL SELECT customer_id, 'marital_status', marital_status FROM customer_loyalty
UNION ALL SELECT customer_id, 'children_count', children_count FROM customer_loyalty"""

LATEST_ROW_PER_KEY_SQL = """
SELECT * FROM order_header
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts DESC NULLS LAST) = 1"""

DROP_IDENTICAL_ROWS_SQL = "SELECT DISTINCT * FROM order_detail"

TOP_MENU_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, menu_item_id NULLS FIRST) AS INTEGER)
         AS rank, menu_item_id, COUNT(*) AS line_count
FROM order_detail GROUP BY menu_item_id
ORDER BY COUNT(*) DESC, menu_item_id NULLS FIRST LIMIT 10"""

EXACT_PERCENTILES_SQL = """
SELECT truck_id, quantile_cont(CAST(order_total AS DOUBLE), 0.5) AS median_total,
       quantile_cont(CAST(order_total AS DOUBLE), 0.9) AS p90_total
FROM order_header GROUP BY truck_id"""

ORDER_LINE_MARGINS_SQL = """
WITH x AS (
  SELECT d.order_detail_id, d.price,
         CAST(COALESCE(d.price, 0) - COALESCE(d.quantity, 0) * COALESCE(m.cost_of_goods_usd, 0)
              AS DOUBLE) AS margin
  FROM order_detail d LEFT JOIN menu m ON d.menu_item_id = m.menu_item_id)
SELECT order_detail_id, margin,
       CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE margin / CAST(price AS DOUBLE) END
         AS margin_ratio,
       CASE WHEN price > 0 THEN ln(CAST(price AS DOUBLE)) END AS ln_price
FROM x"""

ORDER_TOTAL_HISTOGRAM_SQL = """
SELECT bin, CASE WHEN bin > 0 THEN (bin - 1) * 10.0 END AS lower_edge, COUNT(*) AS row_count
FROM (
  SELECT CASE WHEN order_total < 0 THEN 0 WHEN order_total >= 200 THEN 21
              ELSE CAST(floor(CAST(order_total AS DOUBLE) / 10) AS BIGINT) + 1 END AS bin
  FROM order_header WHERE order_total IS NOT NULL)
GROUP BY bin"""

URL_BREAKDOWN_SQL = """
WITH u AS (SELECT page_id, url, regexp_replace(url, '^https?://', '') AS rest FROM pages)
SELECT page_id, regexp_extract(rest, '^([^/?#]*)', 1) AS host,
       CASE WHEN regexp_matches(rest, '^[^/?#]*/') THEN regexp_extract(rest, '^[^/?#]*/([^?#]*)', 1)
       END AS path,
       nullif(regexp_extract(regexp_extract(url, '\\?([^#]*)', 1), '(?:^|&)utm_source=([^&]*)', 1),
              '') AS utm_source,
       nullif(regexp_extract(regexp_extract(url, '\\?([^#]*)', 1), '(?:^|&)page=([^&]*)', 1), '')
         AS page_param
FROM u"""

CUSTOMER_TENURE_PERIODS_SQL = """
SELECT customer_id, date_diff('day', sign_up_date, DATE '2024-01-01') AS days_since_signup,
       date_diff('day', date_trunc('week', sign_up_date), DATE '2024-01-01') // 7
         AS weeks_since_signup,
       (2024 * 12 + 1) - (year(sign_up_date) * 12 + month(sign_up_date)) AS months_since_signup
FROM customer_loyalty"""

RELATIVE_PERIOD_TAGS_SQL = """
SELECT order_id, CAST(order_ts AS DATE) AS order_date,
       CAST(order_ts AS DATE) = DATE '2023-12-31' AS is_yesterday,
       CAST(order_ts AS DATE) BETWEEN DATE '2023-12-25' AND DATE '2023-12-31' AS in_last_week,
       date_trunc('month', CAST(order_ts AS DATE)) = DATE '2023-12-01' AS in_last_month,
       CAST((2024 * 12 + 1) - (year(order_ts) * 12 + month(order_ts)) AS INTEGER) AS months_ago
FROM order_header"""

ORDER_CALENDAR_ATTRIBUTES_SQL = """
SELECT order_id, CAST(order_ts AS DATE) AS order_date, dayofweek(order_ts) + 1 AS day_of_week,
       isodow(order_ts) AS iso_day_of_week, dayname(order_ts) AS day_name,
       dayofyear(order_ts) AS day_of_year,
       CAST(order_ts AS DATE) - CAST(dayofweek(order_ts) AS INTEGER) AS week_start,
       CAST(date_trunc('week', order_ts) AS DATE) AS iso_week_start,
       strftime(order_ts, '%G-W%V') AS iso_year_week, quarter(order_ts) AS quarter
FROM order_header"""

LOCALIZED_CALENDAR_NAMES_SQL = """
SELECT order_id, CAST(order_ts AS DATE) AS order_date,
       ['zondag', 'maandag', 'dinsdag', 'woensdag', 'donderdag', 'vrijdag',
        'zaterdag'][dayofweek(order_ts) + 1] AS day_name_local,
       ['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus',
        'september', 'oktober', 'november', 'december'][month(order_ts)] AS month_name_local
FROM order_header"""

LOCALIZE_ORDER_TIMES_SQL = """
SELECT order_id, timezone('America/Los_Angeles', order_ts AT TIME ZONE 'UTC') AS local_ts,
       CAST(trunc(epoch_us(order_ts) / 1e6) AS BIGINT) AS epoch_seconds,
       CAST(timezone('America/Los_Angeles', order_ts AT TIME ZONE 'UTC') + INTERVAL 12 HOUR
            AS DATE) AS rounded_local_day
FROM order_header"""

UNION_TABLE_SHARDS_SQL = """
SELECT 'order_detail' AS source_relation, * FROM order_detail
UNION ALL BY NAME
SELECT 'order_header' AS source_relation, * FROM order_header"""

DATE_DIMENSION_SQL = """
WITH bounds AS (SELECT MIN(CAST(order_ts AS DATE)) AS lo, MAX(CAST(order_ts AS DATE)) AS hi
                FROM order_header),
days AS (SELECT CAST(g AS DATE) AS d,
                CAST(CAST(g AS DATE) - INTERVAL 1 YEAR AS DATE) AS py,
                CAST(g AS DATE) - 364 AS yoy
         FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(g))
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
       py AS prior_year_date_day, yoy AS prior_year_over_year_date_day,
       dayofweek(d) + 1 AS day_of_week, isodow(d) AS day_of_week_iso,
       dayname(d) AS day_of_week_name, strftime(d, '%a') AS day_of_week_name_short,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year,
       d - CAST(dayofweek(d) AS INTEGER) AS week_start_date,
       d - CAST(dayofweek(d) AS INTEGER) + 6 AS week_end_date,
       yoy - CAST(dayofweek(yoy) AS INTEGER) AS prior_year_week_start_date,
       yoy - CAST(dayofweek(yoy) AS INTEGER) + 6 AS prior_year_week_end_date,
       weekofyear(d) AS week_of_year,
       CAST(date_trunc('week', d) AS DATE) AS iso_week_start_date,
       CAST(date_trunc('week', d) AS DATE) + 6 AS iso_week_end_date,
       CAST(date_trunc('week', yoy) AS DATE) AS prior_year_iso_week_start_date,
       CAST(date_trunc('week', yoy) AS DATE) + 6 AS prior_year_iso_week_end_date,
       weekofyear(d) AS iso_week_of_year, strftime(d, '%G-W%V') AS iso_year_week,
       weekofyear(yoy) AS prior_year_week_of_year, weekofyear(yoy) AS prior_year_iso_week_of_year,
       month(d) AS month_of_year, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_short,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(d) AS DATE) AS month_end_date,
       CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date,
       CAST(last_day(py) AS DATE) AS prior_year_month_end_date,
       quarter(d) AS quarter_of_year,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
         AS quarter_end_date,
       year(d) AS year_number, CAST(date_trunc('year', d) AS DATE) AS year_start_date,
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end_date
FROM days"""

ORACLE_CASES = [
    ("date_dimension", run_date_dimension, DATE_DIMENSION_SQL),
    ("union_table_shards", run_union_table_shards, UNION_TABLE_SHARDS_SQL),
    ("localize_order_times", run_localize_order_times, LOCALIZE_ORDER_TIMES_SQL),
    ("select_except_columns", run_select_except_columns, SELECT_EXCEPT_COLUMNS_SQL),
    ("blank_strings_to_null", run_blank_strings_to_null, BLANK_STRINGS_TO_NULL_SQL),
    ("order_line_surrogate_keys", run_order_line_surrogate_keys, ORDER_LINE_SURROGATE_KEYS_SQL),
    ("union_contact_tables", run_union_contact_tables, UNION_CONTACT_TABLES_SQL),
    ("pivot_lines_by_category", run_pivot_lines_by_category, PIVOT_LINES_BY_CATEGORY_SQL),
    ("unpivot_customer_attributes", run_unpivot_customer_attributes,
     UNPIVOT_CUSTOMER_ATTRIBUTES_SQL),
    ("latest_row_per_key", run_latest_row_per_key, LATEST_ROW_PER_KEY_SQL),
    ("drop_identical_rows", run_drop_identical_rows, DROP_IDENTICAL_ROWS_SQL),
    ("top_menu_items", run_top_menu_items, TOP_MENU_ITEMS_SQL),
    ("exact_percentiles", run_exact_percentiles, EXACT_PERCENTILES_SQL),
    ("order_line_margins", run_order_line_margins, ORDER_LINE_MARGINS_SQL),
    ("order_total_histogram", run_order_total_histogram, ORDER_TOTAL_HISTOGRAM_SQL),
    ("url_breakdown", run_url_breakdown, URL_BREAKDOWN_SQL),
    ("customer_tenure_periods", run_customer_tenure_periods, CUSTOMER_TENURE_PERIODS_SQL),
    ("relative_period_tags", run_relative_period_tags, RELATIVE_PERIOD_TAGS_SQL),
    ("order_calendar_attributes", run_order_calendar_attributes, ORDER_CALENDAR_ATTRIBUTES_SQL),
    ("localized_calendar_names", run_localized_calendar_names, LOCALIZED_CALENDAR_NAMES_SQL),
]


def run_fiscal_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail 4-5-4 fiscal year (ending in January), week, period and quarter of
    every order date."""
    orders = read_table(spark, tables_dir, "order_header")
    lo, hi = orders.agg(F.min(F.to_date("order_ts")), F.max(F.to_date("order_ts"))).first()
    return cal.fiscal_periods(cal.days_between(spark, lo, hi), year_end_month=1)
