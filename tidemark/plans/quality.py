"""Data-quality jobs over the point-of-sale, loyalty and fraud tables.

Each ``run_*`` function takes a session and a table folder and returns the
check's result rows.  Defaults are the project's declared settings; every
job also exposes its parameters so the same check can run with others.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators import aggregate_checks as agg
from tidemark.operators import check_suite as cs
from tidemark.operators import keys, reconcile, row_checks, time_checks
from tidemark.plans.marts import ORDERS_MART_SQL, build_orders_mart, customer_loyalty_metrics
from tidemark.session import new_run_id
from tidemark.sources.sinks import append_history, publish_table
from tidemark.sources.tables import DECLARED_SCHEMAS, Tables, read_table

PROJECT_AS_OF = _dt.datetime(2024, 1, 1)
FRAUD_AS_OF = _dt.datetime(2024, 10, 1)
EMAIL_PATTERN = r"^[^@ ]+@[a-z0-9-]+(\.[a-z0-9-]+)+$"
PLACEKEY_PATTERN = "___-___@___-___-___"
# Allowed (item_category, item_subcategory) pairs of the menu.
MENU_CATEGORY_PAIRS = [("Main", "Hot Option"), ("Main", "Warm Option"),
                       ("Beverage", "Cold Option"), ("Dessert", "Warm Option"),
                       ("Snack", "Warm Option")]
ORDER_CHANNELS = ["walk-up", "app", "web", "kiosk", "phone"]


def project_source_checks(as_of: _dt.datetime = PROJECT_AS_OF) -> list[cs.Check]:
    """The 53 checks the project declares on its raw point-of-sale sources."""
    not_null = {
        "country": ["country_id", "country", "iso_country"],
        "franchise": ["franchise_id", "first_name", "last_name", "e_mail"],
        "pos_location": ["location_id", "location", "city", "iso_country_code", "country"],
        "menu": ["menu_id", "menu_type_id", "menu_item_id", "menu_item_name"],
        "order_detail": ["order_detail_id", "order_id", "menu_item_id", "line_number",
                         "quantity"],
        "order_header": ["order_id", "truck_id", "location_id", "order_ts", "order_currency",
                         "order_amount", "order_total"],
        "truck": ["truck_id", "menu_type_id", "primary_city", "country", "year",
                  "truck_opening_date"],
    }
    checks = [cs.not_null(t, c) for t, cols in not_null.items() for c in cols]
    checks += [cs.unique("pos_location", "location_id"), cs.unique("pos_location", "placekey"),
               cs.unique("menu", "menu_id"), cs.unique("truck", "truck_id")]
    checks += [cs.positive("country", "city_population", as_number="decimal(38,4)"),
               cs.positive("menu", "cost_of_goods_usd"), cs.positive("menu", "sale_price_usd"),
               cs.positive("order_detail", "quantity"), cs.positive("order_detail", "unit_price"),
               cs.positive("order_detail", "price"), cs.positive("order_header", "order_amount"),
               cs.positive("order_header", "order_total")]
    checks += [cs.accepted_range("country", "country_id", 1, 1000),
               cs.accepted_range("order_header", "order_amount", 0, 10)]
    checks += [cs.relationship("order_detail", "order_id", "order_header", "order_id"),
               cs.relationship("order_header", "truck_id", "truck", "truck_id"),
               cs.relationship("order_header", "location_id", "pos_location", "location_id"),
               cs.relationship("truck", "franchise_id", "franchise", "franchise_id")]
    checks.append(cs.expression_is_true(
        "order_header", "order_ts", F.col("order_ts") <= ntz(as_of)))
    return checks


SOURCE_TABLES = ["country", "franchise", "pos_location", "menu", "truck", "order_header",
                 "order_detail"]


def source_check_results(spark: SparkSession, tables_dir: str,
                         as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cs.run_checks({n: t.get(n) for n in SOURCE_TABLES}, project_source_checks(as_of))


def run_source_checks(spark: SparkSession, tables_dir: str,
                      as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    """Run the declared source checks and append one result row per check."""
    results = source_check_results(spark, tables_dir, as_of)
    written = append_history(results, "check_results")
    return written.select("table_name", "column_name", "check_name", "failures", "status")


def run_quality_scorecard(spark: SparkSession, tables_dir: str,
                          as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    """Checks run, checks failed and rows failing per source table and quality dimension."""
    results = append_history(source_check_results(spark, tables_dir, as_of), "check_results")
    return results.groupBy("table_name", "quality_dimension").agg(
        F.count("*").alias("checks"), F.count_if(F.col("failures") > 0).alias("failed_checks"),
        F.sum("failed_rows").alias("failed_rows"))


def run_order_source_freshness(spark: SparkSession, tables_dir: str,
                               as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    """Freshness of order headers at ``as_of``, appended to the freshness history."""
    fresh = time_checks.source_freshness(read_table(spark, tables_dir, "order_header"),
                                         "order_ts", as_of, table_name="order_header")
    return append_history(fresh, "freshness_results")


# ---------------------------------------------------------------- reconciliation

def resolve_table(spark: SparkSession, tables_dir: str, name: str,
                  built: dict[str, DataFrame] | None = None) -> DataFrame:
    """A source table, or a mart built from the sources when named like one.

    ``built`` memoises tables within one job, so rules sharing a mart build it
    from one plan; each rule then prunes it to the columns it compares.
    """
    if built is not None:
        if name not in built:
            built[name] = resolve_table(spark, tables_dir, name)
        return built[name]
    t = Tables(spark, tables_dir)
    if name == "orders_mart":
        return build_orders_mart(t)
    if name == "customer_loyalty_metrics":
        return customer_loyalty_metrics(t.customer_loyalty, t.order_header)
    return t.get(name)


def active_rules(spark: SparkSession, tables_dir: str, test_id: int | None = None) -> list:
    """Active rule rows (``active_ind`` trimmed and upper-cased is ``Y``).

    Rules are configuration, a handful of rows, so they are read to the
    driver to assemble one plan per rule.
    """
    rules = read_table(spark, tables_dir, "recon_rules").filter(
        F.upper(F.trim("active_ind")) == "Y")
    if test_id is not None:
        rules = rules.filter(F.col("test_id") == test_id)
    return rules.orderBy("test_id").collect()


RULE_FAILURES = ("test_id int, group_values array<string>, measure_column string, "
                 "target_measure_column string, source_sum decimal(38,4), "
                 "target_sum decimal(38,4), difference decimal(38,4)")


def rule_failures(spark: SparkSession, tables_dir: str, rule, start=None,
                  end=None, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failing groups of one rule, in the rule-table output shape."""
    groups = json.loads(rule.group_columns)
    src = resolve_table(spark, tables_dir, rule.source_table, built)
    tgt = resolve_table(spark, tables_dir, rule.target_table, built)
    fails = reconcile.reconcile_aggregates(
        src, tgt, groups, json.loads(rule.tgt_group_columns), json.loads(rule.measure_columns),
        json.loads(rule.tgt_measure_columns), rule.date_column, rule.tgt_date_column,
        start, end, rule.threshold or 0.0)
    # Keys are grouped in their own type (text only when the two sides differ)
    # and rendered as text on the few failing rows.
    rendered = [reconcile.render_key(F.col(g), fails.schema[g].dataType) for g in groups]
    return fails.select(F.lit(rule.test_id).cast("int").alias("test_id"),
                        F.array(*rendered).alias("group_values"),
                        "measure_column", "target_measure_column", "source_sum", "target_sum",
                        "difference")


def _record_rules(failures: DataFrame, rule_ids: list[int], name: str) -> DataFrame:
    spark = failures.sparkSession
    run_id = new_run_id()
    stored = publish_table(failures, name, run_id)
    counts = stored.groupBy("test_id").agg(F.count(F.lit(1)).alias("failing_rows"))
    ids = spark.createDataFrame([(i,) for i in rule_ids], "test_id int")
    summary = (ids.join(counts, "test_id", "left")
               .select("test_id", F.coalesce("failing_rows", F.lit(0)).cast("bigint")
                       .alias("failing_rows"))
               .withColumn("status", F.when(F.col("failing_rows") > 0, "fail").otherwise("pass")))
    append_history(summary, "reconciliation_results", run_id)
    return stored


def run_reconcile_rule(spark: SparkSession, tables_dir: str, test_id: int = 101,
                       start: _dt.date | None = _dt.date(2022, 6, 1),
                       end: _dt.date | None = _dt.date(2022, 7, 1)) -> DataFrame:
    """Evaluate the active rule(s) with ``test_id`` and record a pass/fail result."""
    rules = active_rules(spark, tables_dir, test_id)
    if not rules:
        raise ValueError(f"no active reconciliation rule with test_id {test_id}")
    built: dict[str, DataFrame] = {}
    failures = reconcile.union_frames(
        [rule_failures(spark, tables_dir, r, start, end, built) for r in rules])
    return _record_rules(failures, [test_id], "reconciliation_failures")


def compared_marts(spark: SparkSession, tables_dir: str, rules: list) -> dict[str, DataFrame]:
    """The marts that rules name, built and written once with just the columns compared."""
    columns: dict[str, set[str]] = {}
    for r in rules:
        for table, lists, date in (
                (r.source_table, (r.group_columns, r.measure_columns), r.date_column),
                (r.target_table, (r.tgt_group_columns, r.tgt_measure_columns),
                 r.tgt_date_column)):
            named = [c for names in lists for c in json.loads(names)] + ([date] if date else [])
            columns.setdefault(table, set()).update(named)
    return {name: resolve_table(spark, tables_dir, name).select(*sorted(used)).checkpoint()
            for name, used in columns.items() if name not in DECLARED_SCHEMAS}


def run_reconcile_all_active_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every active rule over all rows in one job; no rule, no rows."""
    rules = active_rules(spark, tables_dir)
    if not rules:
        return spark.createDataFrame([], RULE_FAILURES)
    built = compared_marts(spark, tables_dir, rules)
    failures = reconcile.union_frames(
        [rule_failures(spark, tables_dir, r, built=built) for r in rules])
    return _record_rules(failures, sorted({r.test_id for r in rules}),
                         "reconciliation_failures_all")


def run_reconcile_aggregates(spark: SparkSession, tables_dir: str,
                             threshold: float = 0.01) -> DataFrame:
    """Order lines against the order mart: quantity and price sums per menu item."""
    t = Tables(spark, tables_dir)
    return reconcile.reconcile_aggregates(
        t.order_detail, build_orders_mart(t), ["menu_item_id"], ["menu_item_id"],
        ["quantity", "price"], ["quantity", "price"], threshold=threshold).select(
        "menu_item_id", "measure_column", "source_sum", "target_sum", "difference")


def run_row_count_reconciliation(spark: SparkSession, tables_dir: str,
                                 start=_dt.date(2022, 6, 1),
                                 end=_dt.date(2022, 7, 1)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.count_reconciliation(t.order_header, build_orders_mart(t), "order_ts",
                                          "order_ts", start, end)


def run_equal_rowcount_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.equal_rowcount(t.order_detail, build_orders_mart(t), ["menu_item_id"])


def run_fewer_rows_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.fewer_rows_than(t.order_header, t.order_detail)


LINE_COLUMNS = ["order_detail_id", "order_id", "menu_item_id", "line_number", "quantity",
                "unit_price", "price"]


def run_table_equality_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.equality(t.order_detail, build_orders_mart(t), LINE_COLUMNS)


def run_cardinality_equality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.cardinality_equality(t.order_detail, "order_detail_id",
                                          build_orders_mart(t), "order_detail_id")


def run_aggregate_equality_check(spark: SparkSession, tables_dir: str,
                                 tolerance_percent: float | None = 0.01) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.aggregate_equality(
        t.order_detail, F.sum("price"), t.order_header, F.sum("order_amount"),
        tolerance_percent=tolerance_percent).select(
        F.col("left_value").cast("decimal(38,4)").alias("left_value"),
        F.col("right_value").cast("decimal(38,4)").alias("right_value"),
        F.col("difference").cast("decimal(38,4)").alias("difference"), "passed")


def run_distinct_count_equality_check(spark: SparkSession, tables_dir: str,
                                      factor: float = 1, mode: str = "distinct") -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile.distinct_count_equality(t.order_detail, "order_id", t.order_header,
                                             "order_id", factor, mode)


# ---------------------------------------------------------------- keys

def run_duplicate_key_values(spark: SparkSession, tables_dir: str, table: str = "order_header",
                             column: str = "order_id") -> DataFrame:
    dups = keys.duplicate_values(read_table(spark, tables_dir, table), column)
    return dups.select(F.col(column).alias("key_value"), "occurrences")


def run_duplicate_composite_keys(spark: SparkSession, tables_dir: str,
                                 ignore_nulls: str = "none") -> DataFrame:
    return keys.duplicate_combinations(read_table(spark, tables_dir, "order_detail"),
                                       ["order_id", "line_number"], ignore_nulls)


def run_orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.orphans(t.order_detail, "order_id", t.order_header, "order_id").select(
        "order_detail_id", "order_id")


# ---------------------------------------------------------------- row checks

def run_null_value_rows(spark: SparkSession, tables_dir: str, column: str = "location_id",
                        mode: str = "not_null") -> DataFrame:
    rows = row_checks.null_violations(read_table(spark, tables_dir, "order_header"), column, mode)
    return rows.select("order_id", F.col(column).cast("string").alias("value"))


def non_positive_amount_rows(t: Tables, column: str = "price") -> DataFrame:
    return row_checks.non_positive(t.order_detail, column).select("order_detail_id", column)


def run_non_positive_amounts(spark: SparkSession, tables_dir: str,
                             column: str = "price") -> DataFrame:
    return non_positive_amount_rows(Tables(spark, tables_dir), column)


def out_of_range_rows(t: Tables) -> DataFrame:
    return row_checks.out_of_range(t.order_header, "order_amount", 0, 10).select(
        "order_id", "order_amount")


def run_out_of_range_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_range_rows(Tables(spark, tables_dir))


def future_order_rows(t: Tables, as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    return row_checks.expression_violations(
        t.order_header, F.col("order_ts") <= ntz(as_of)).select(
        "order_id", "order_ts")


def run_future_order_rows(spark: SparkSession, tables_dir: str,
                          as_of: _dt.datetime = PROJECT_AS_OF) -> DataFrame:
    return future_order_rows(Tables(spark, tables_dir), as_of)


def currency_outside_set_rows(t: Tables) -> DataFrame:
    return row_checks.values_outside_set(t.order_header, "order_currency", ["USD"]).select(
        "order_id", "order_currency")


def run_values_outside_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_outside_set_rows(Tables(spark, tables_dir))


def run_forbidden_values(spark: SparkSession, tables_dir: str, mode: str = "rows") -> DataFrame:
    loyalty = read_table(spark, tables_dir, "customer_loyalty")
    hits = row_checks.forbidden_values(loyalty, "gender", ["", "male"], distinct=mode == "distinct")
    if mode == "distinct":
        return hits.select(F.lit(None).cast("bigint").alias("customer_id"), "gender")
    return hits.select("customer_id", "gender")


def empty_first_name_rows(t: Tables, trim_whitespace: bool = True) -> DataFrame:
    return row_checks.empty_strings(t.customer_loyalty, "first_name", trim_whitespace).select(
        "customer_id", "first_name")


def run_empty_string_rows(spark: SparkSession, tables_dir: str,
                          trim_whitespace: bool = True) -> DataFrame:
    return empty_first_name_rows(Tables(spark, tables_dir), trim_whitespace)


def run_length_violations(spark: SparkSession, tables_dir: str, min_length: int = 1,
                          max_length: int = 64) -> DataFrame:
    rows = row_checks.length_violations(read_table(spark, tables_dir, "order_detail"),
                                        "discount_id", min_length, max_length)
    return rows.select("order_detail_id", "value_length")


def run_regex_violations(spark: SparkSession, tables_dir: str, pattern: str = EMAIL_PATTERN,
                         flags: str = "") -> DataFrame:
    rows = row_checks.regex_violations(read_table(spark, tables_dir, "customer_loyalty"),
                                       "e_mail", pattern, flags=flags)
    return rows.select("customer_id", "e_mail")


def run_like_pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = row_checks.like_violations(read_table(spark, tables_dir, "pos_location"), "placekey",
                                      PLACEKEY_PATTERN)
    return rows.select("location_id", "placekey")


def run_column_pair_order_violations(spark: SparkSession, tables_dir: str,
                                     comparison: str = ">=") -> DataFrame:
    rows = row_checks.column_pair_violations(read_table(spark, tables_dir, "order_detail"),
                                             "price", "unit_price", comparison)
    return rows.select("order_detail_id", "price", "unit_price")


def run_column_pair_set_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = row_checks.pair_not_in_set(read_table(spark, tables_dir, "menu"), "item_category",
                                      "item_subcategory", MENU_CATEGORY_PAIRS)
    return rows.select("menu_id", "item_category", "item_subcategory")


def run_repeated_values_within_row(spark: SparkSession, tables_dir: str,
                                   ignore_row_if: str = "all_values_are_missing") -> DataFrame:
    rows = row_checks.repeated_within_row(read_table(spark, tables_dir, "customer_loyalty"),
                                          ["first_name", "last_name"], ignore_row_if)
    return rows.select("customer_id", "first_name", "last_name")


# ---------------------------------------------------------------- aggregate checks

def run_group_aggregate_bounds(spark: SparkSession, tables_dir: str, statistic: str = "mean",
                               min_value=5, max_value=60, strictly: bool = False) -> DataFrame:
    out = agg.statistic_out_of_bounds(read_table(spark, tables_dir, "order_header"),
                                      "order_total", statistic, ["truck_id"], min_value,
                                      max_value, strictly)
    return out.select("truck_id", F.col("statistic").cast("decimal(38,4)").alias("statistic"))


def run_stdev_bounds(spark: SparkSession, tables_dir: str, min_value=0,
                     max_value=40) -> DataFrame:
    return agg.stdev_out_of_bounds(read_table(spark, tables_dir, "order_header"), "order_total",
                                   ["truck_id"], min_value, max_value)


def run_quantile_bounds(spark: SparkSession, tables_dir: str, quantile: float = 0.5,
                        min_value=1, max_value=3) -> DataFrame:
    return agg.quantile_out_of_bounds(read_table(spark, tables_dir, "order_detail"), "quantity",
                                      quantile, ["menu_item_id"], min_value, max_value)


def run_distinct_count_bounds(spark: SparkSession, tables_dir: str, min_value=50,
                              max_value=450) -> DataFrame:
    orders = read_table(spark, tables_dir, "order_header").withColumn(
        "order_date", F.to_date("order_ts"))
    return agg.distinct_count_out_of_bounds(orders, "truck_id", ["order_date"], min_value,
                                            max_value)


def run_unique_share_bounds(spark: SparkSession, tables_dir: str, min_value=0.99,
                            max_value=1) -> DataFrame:
    return agg.unique_share(read_table(spark, tables_dir, "customer_loyalty"), "e_mail",
                            min_value, max_value)


def run_row_count_bounds(spark: SparkSession, tables_dir: str, min_value=100,
                         max_value=None) -> DataFrame:
    return agg.row_count_check(read_table(spark, tables_dir, "order_header"), ["truck_id"],
                               min_value, max_value)


def run_multicolumn_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    def num(c):
        return F.trim(F.col(c)).try_cast("decimal(38,4)")
    out = agg.multicolumn_total(read_table(spark, tables_dir, "order_header"),
                                [F.col("order_amount"), num("order_tax_amount")],
                                [F.col("order_total"), num("order_discount_amount")])
    return out.select(*[F.col(c).cast("decimal(38,4)").alias(c)
                        for c in ("left_total", "right_total", "difference")], "passed")


def run_not_null_share_check(spark: SparkSession, tables_dir: str, at_least: float = 0.25,
                             at_most: float = 1.0) -> DataFrame:
    return agg.not_null_share(read_table(spark, tables_dir, "order_header"), "customer_id",
                              ["order_channel"], at_least, at_most)


def run_groups_without_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.groups_without_values(read_table(spark, tables_dir, "order_header"),
                                     "customer_id", ["truck_id"])


def run_constant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.constant_groups(read_table(spark, tables_dir, "order_header"), "order_channel",
                               ["truck_id"])


def run_distinct_values_set_check(spark: SparkSession, tables_dir: str,
                                  mode: str = "equal_set") -> DataFrame:
    return agg.distinct_values_set_check(read_table(spark, tables_dir, "order_header"),
                                         "order_channel", ORDER_CHANNELS, mode)


def run_most_common_value_check(spark: SparkSession, tables_dir: str, top_n: int = 1,
                                values=(131,)) -> DataFrame:
    return agg.value_at_frequency_rank(read_table(spark, tables_dir, "order_detail"),
                                       "menu_item_id", list(values), top_n)


def run_inconsistent_casing(spark: SparkSession, tables_dir: str,
                            summary: bool = False) -> DataFrame:
    return agg.inconsistent_casing(read_table(spark, tables_dir, "pos_location"), "city",
                                   summary)


# ---------------------------------------------------------------- sequences and time

def run_sequential_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    gaps = time_checks.sequential_gaps(read_table(spark, tables_dir, "order_detail"),
                                       "line_number", 1, by=["order_id"])
    return gaps.select("order_id", "line_number", "previous_line_number")


def run_non_monotonic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = time_checks.monotonic_violations(read_table(spark, tables_dir, "order_header"),
                                           "order_id", "order_ts", strictly=True)
    return bad.select("order_id", "order_ts", "previous_order_id")


SERIES_COLUMNS = ["full_table_name", "column_name", "metric_name", "dimension",
                  "dimension_value"]


def run_overlapping_ranges(spark: SparkSession, tables_dir: str,
                           gaps: str = "allowed") -> DataFrame:
    bad = time_checks.range_violations(read_table(spark, tables_dir, "data_metrics"),
                                       "bucket_start", "bucket_end", SERIES_COLUMNS, gaps)
    return bad.select("id", "bucket_start", "bucket_end", "problem")


def run_stale_groups(spark: SparkSession, tables_dir: str, as_of=PROJECT_AS_OF,
                     interval: int = 30, ignore_time_component: bool = False) -> DataFrame:
    return time_checks.stale_groups(read_table(spark, tables_dir, "order_header"), "order_ts",
                                    as_of, "day", interval, ["truck_id"],
                                    ignore_time_component).select("truck_id", "latest_ts")


def run_recent_data_check(spark: SparkSession, tables_dir: str, as_of=FRAUD_AS_OF) -> DataFrame:
    return time_checks.recent_data_violations(
        read_table(spark, tables_dir, "card_transactions"), "tx_datetime", as_of, "day", 1,
        ["terminal_id"]).select("terminal_id", "latest_ts")


def run_missing_periods(spark: SparkSession, tables_dir: str, start=_dt.date(2022, 1, 1),
                        end=_dt.date(2024, 1, 1)) -> DataFrame:
    return time_checks.missing_periods(read_table(spark, tables_dir, "order_header"),
                                       "order_ts", "day", 1, start, end)


def run_group_sum_outliers(spark: SparkSession, tables_dir: str,
                           sigma_threshold: float = 3.0) -> DataFrame:
    out = time_checks.group_sum_outliers(read_table(spark, tables_dir, "order_header"),
                                         "order_total", ["truck_id"], sigma_threshold)
    return out.select("truck_id", F.col("group_sum").cast("decimal(38,4)").alias("group_sum"),
                      "z_score")


def run_moving_stdev_outliers(spark: SparkSession, tables_dir: str,
                              as_of=PROJECT_AS_OF) -> DataFrame:
    return time_checks.moving_stdev_outliers(read_table(spark, tables_dir, "order_header"),
                                             "order_total", "order_ts", as_of)


# ---------------------------------------------------------------- results and alerts

def failure_samples(checks: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` violating rows per check, each as a JSON object.

    ``limit`` stops each check's scan early; only ``n`` rows per check reach
    the single-partition aggregation.
    """
    parts = []
    for name, violations in checks.items():
        sample = violations.limit(n).agg(
            F.collect_list(F.to_json(F.struct(*violations.columns))).alias("samples"))
        parts.append(sample.select(F.lit(name).alias("check_name"),
                                   F.size("samples").cast("int").alias("sample_count"),
                                   "samples"))
    return reconcile.union_frames(parts)


def run_failure_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return failure_samples({
        "values_outside_set": currency_outside_set_rows(t),
        "non_positive_amounts": non_positive_amount_rows(t),
        "out_of_range_values": out_of_range_rows(t),
        "future_order_rows": future_order_rows(t),
        "empty_string_rows": empty_first_name_rows(t),
    })


ALERT_COLUMNS = ["alert_kind", "table_name", "column_name", "check_name", "status", "failures"]


def result_alerts(results: DataFrame, kind: str, show_warnings: bool = True,
                  show_skipped: bool = False, failing: tuple[str, ...] = ("fail", "error"),
                  ) -> DataFrame:
    """Non-passing result rows of any kind as alerts in one common layout.

    ``results`` carries ``status`` and whichever of ``table_name``,
    ``column_name``, ``check_name`` and ``failures`` it has.  Warnings alert
    when ``show_warnings``; skipped results only with ``show_skipped``.
    """
    bad = list(failing) + (["warn"] if show_warnings else []) + (
        ["skipped"] if show_skipped else [])
    cols = {"table_name": "string", "column_name": "string", "check_name": "string",
            "failures": "bigint"}
    picked = [F.lit(kind).alias("alert_kind")]
    for c, t in cols.items():
        picked.append((F.col(c) if c in results.columns else F.lit(None)).cast(t).alias(c))
    return (results.filter(F.lower(F.col("status")).isin(bad))
            .select(*picked, F.col("status")).select(*ALERT_COLUMNS))


def alerts(test_results: DataFrame, freshness_results: DataFrame,
           show_warnings: bool = True) -> DataFrame:
    """Non-passing results as alerts; skipped results never alert."""
    bad = ["fail", "error"] + (["warn"] if show_warnings else [])
    tests = test_results.filter(F.col("status").isin(bad)).select(
        F.lit("test").alias("alert_kind"), "table_name", "column_name", "check_name", "status",
        F.col("failures").cast("bigint").alias("failures"))
    fresh_bad = ["error"] + (["warn"] if show_warnings else [])
    fresh = freshness_results.filter(F.col("status").isin(fresh_bad)).select(
        F.lit("source_freshness").alias("alert_kind"), "table_name",
        F.lit(None).cast("string").alias("column_name"), F.lit("freshness").alias("check_name"),
        "status", F.lit(None).cast("bigint").alias("failures"))
    return tests.unionByName(fresh)


def run_check_alerts(spark: SparkSession, tables_dir: str,
                     show_warnings: bool = True) -> DataFrame:
    tests = source_check_results(spark, tables_dir)
    fresh = time_checks.source_freshness(read_table(spark, tables_dir, "order_header"),
                                         "order_ts", PROJECT_AS_OF, table_name="order_header")
    return alerts(tests, fresh, show_warnings)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements (source tables as views) stating what each check returns.

_MART = "(" + ORDERS_MART_SQL + ")"

DUPLICATE_KEY_VALUES_SQL = """
SELECT order_id AS key_value, COUNT(*) AS occurrences FROM order_header
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1"""

DUPLICATE_COMPOSITE_KEYS_SQL = """
SELECT order_id, line_number, COUNT(*) AS occurrences FROM order_detail
GROUP BY order_id, line_number HAVING COUNT(*) > 1"""

ORPHAN_FOREIGN_KEYS_SQL = """
SELECT d.order_detail_id, d.order_id FROM order_detail d
WHERE d.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id)"""

NULL_VALUE_ROWS_SQL = """
SELECT order_id, CAST(location_id AS VARCHAR) AS value FROM order_header
WHERE location_id IS NULL"""

NON_POSITIVE_AMOUNTS_SQL = """
SELECT order_detail_id, price FROM order_detail WHERE price <= 0"""

OUT_OF_RANGE_VALUES_SQL = """
SELECT order_id, order_amount FROM order_header WHERE order_amount < 0 OR order_amount > 10"""

FUTURE_ORDER_ROWS_SQL = """
SELECT order_id, order_ts FROM order_header WHERE order_ts > TIMESTAMP '2024-01-01 00:00:00'"""

VALUES_OUTSIDE_SET_SQL = """
SELECT order_id, order_currency FROM order_header
WHERE order_currency IS NULL OR order_currency <> 'USD'"""

FORBIDDEN_VALUES_SQL = """
SELECT customer_id, gender FROM customer_loyalty WHERE gender IN ('', 'male')"""

EMPTY_STRING_ROWS_SQL = """
SELECT customer_id, first_name FROM customer_loyalty WHERE trim(first_name, ' ') = ''"""

LENGTH_VIOLATIONS_SQL = """
SELECT order_detail_id, CAST(length(discount_id) AS INTEGER) AS value_length FROM order_detail
WHERE length(discount_id) < 1 OR length(discount_id) > 64"""

REGEX_VIOLATIONS_SQL = """
SELECT customer_id, e_mail FROM customer_loyalty
WHERE e_mail IS NOT NULL
  AND NOT regexp_matches(e_mail, '^[^@ ]+@[a-z0-9-]+(\\.[a-z0-9-]+)+$')"""

LIKE_PATTERN_VIOLATIONS_SQL = """
SELECT location_id, placekey FROM pos_location
WHERE placekey IS NOT NULL AND placekey NOT LIKE '___-___@___-___-___'"""

COLUMN_PAIR_ORDER_VIOLATIONS_SQL = """
SELECT order_detail_id, price, unit_price FROM order_detail WHERE price < unit_price"""

COLUMN_PAIR_SET_VIOLATIONS_SQL = """
SELECT menu_id, item_category, item_subcategory FROM menu
WHERE NOT ((item_category = 'Main' AND item_subcategory = 'Hot Option')
        OR (item_category = 'Main' AND item_subcategory = 'Warm Option')
        OR (item_category = 'Beverage' AND item_subcategory = 'Cold Option')
        OR (item_category = 'Dessert' AND item_subcategory = 'Warm Option')
        OR (item_category = 'Snack' AND item_subcategory = 'Warm Option'))"""

REPEATED_VALUES_WITHIN_ROW_SQL = """
SELECT customer_id, first_name, last_name FROM customer_loyalty
WHERE (first_name IS NOT NULL OR last_name IS NOT NULL)
  AND (first_name IS NULL OR last_name IS NULL OR first_name = last_name)"""

STDEV_BOUNDS_SQL = """
SELECT truck_id, stddev_samp(order_total) AS stdev FROM order_header GROUP BY truck_id
HAVING stddev_samp(order_total) < 0 OR stddev_samp(order_total) > 40"""

QUANTILE_BOUNDS_SQL = """
SELECT menu_item_id, quantile_cont(quantity, 0.5) AS quantile_value FROM order_detail
GROUP BY menu_item_id
HAVING quantile_cont(quantity, 0.5) < 1 OR quantile_cont(quantity, 0.5) > 3"""

DISTINCT_COUNT_BOUNDS_SQL = """
SELECT CAST(order_ts AS DATE) AS order_date, COUNT(DISTINCT truck_id) AS distinct_count
FROM order_header GROUP BY 1
HAVING COUNT(DISTINCT truck_id) < 50 OR COUNT(DISTINCT truck_id) > 450"""

UNIQUE_SHARE_BOUNDS_SQL = """
SELECT p AS proportion, p >= 0.99 AND p <= 1 AS passed FROM (
  SELECT CASE WHEN COUNT(e_mail) = 0 THEN 1.0
              ELSE COUNT(DISTINCT e_mail) / COUNT(e_mail) END AS p FROM customer_loyalty)"""

ROW_COUNT_BOUNDS_SQL = """
SELECT truck_id, COUNT(*) AS row_count, COUNT(*) >= 100 AS passed FROM order_header
GROUP BY truck_id"""

MULTICOLUMN_TOTAL_CHECK_SQL = """
SELECT l AS left_total, r AS right_total, l - r AS difference, l - r = 0 AS passed FROM (
  SELECT COALESCE(SUM(order_amount), 0)
           + COALESCE(SUM(TRY_CAST(trim(order_tax_amount) AS DECIMAL(38,4))), 0) AS l,
         COALESCE(SUM(order_total), 0)
           + COALESCE(SUM(TRY_CAST(trim(order_discount_amount) AS DECIMAL(38,4))), 0) AS r
  FROM order_header)"""

NOT_NULL_SHARE_CHECK_SQL = """
SELECT order_channel, s AS not_null_share, s >= 0.25 AND s <= 1 AS passed FROM (
  SELECT order_channel, CAST(COUNT(customer_id) AS DOUBLE) / COUNT(*) AS s
  FROM order_header GROUP BY order_channel)"""

GROUPS_WITHOUT_VALUES_SQL = """
SELECT truck_id FROM order_header GROUP BY truck_id HAVING COUNT(customer_id) = 0"""

CONSTANT_GROUPS_SQL = """
SELECT truck_id, MIN(order_channel) AS only_value FROM order_header GROUP BY truck_id
HAVING COUNT(DISTINCT order_channel) = 1"""

DISTINCT_VALUES_SET_CHECK_SQL = """
WITH expected(value) AS (VALUES ('walk-up'), ('app'), ('web'), ('kiosk'), ('phone')),
observed AS (SELECT DISTINCT order_channel AS value FROM order_header)
SELECT value, 'unexpected' AS problem FROM observed
WHERE value IS NULL OR value NOT IN (SELECT value FROM expected)
UNION ALL
SELECT value, 'missing' FROM expected
WHERE value NOT IN (SELECT value FROM observed WHERE value IS NOT NULL)"""

MOST_COMMON_VALUE_CHECK_SQL = """
SELECT menu_item_id AS value, COUNT(*) AS occurrences, menu_item_id IN (131) AS passed
FROM order_detail WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id
ORDER BY COUNT(*) DESC, menu_item_id LIMIT 1"""

INCONSISTENT_CASING_SQL = """
WITH v AS (SELECT DISTINCT city AS value FROM pos_location WHERE city IS NOT NULL)
SELECT value, lower(value) AS lower_value FROM v
WHERE lower(value) IN (SELECT lower(value) FROM v GROUP BY 1 HAVING COUNT(*) > 1)"""

SEQUENTIAL_LINE_GAPS_SQL = """
SELECT order_id, line_number, previous_line_number FROM (
  SELECT order_id, line_number,
         lag(line_number) OVER (PARTITION BY order_id ORDER BY line_number)
           AS previous_line_number
  FROM order_detail WHERE line_number IS NOT NULL AND order_id IS NOT NULL)
WHERE previous_line_number IS NOT NULL AND line_number <> previous_line_number + 1"""

NON_MONOTONIC_VALUES_SQL = """
SELECT order_id, order_ts, previous_order_id FROM (
  SELECT order_id, order_ts, lag(order_id) OVER (ORDER BY order_ts, order_id)
           AS previous_order_id
  FROM order_header WHERE order_id IS NOT NULL AND order_ts IS NOT NULL)
WHERE previous_order_id IS NOT NULL AND order_id <= previous_order_id"""

STALE_GROUPS_SQL = """
SELECT truck_id, MAX(order_ts) AS latest_ts FROM order_header GROUP BY truck_id
HAVING MAX(order_ts) < TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 30 DAY"""

RECENT_DATA_CHECK_SQL = """
SELECT terminal_id, MAX(tx_datetime) AS latest_ts FROM card_transactions
WHERE tx_datetime <= TIMESTAMP '2024-10-01 00:00:00' GROUP BY terminal_id
HAVING MAX(tx_datetime) < TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 1 DAY"""

MISSING_PERIODS_SQL = """
SELECT CAST(d AS DATE) AS period_start
FROM generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (
  SELECT DISTINCT CAST(order_ts AS DATE) FROM order_header WHERE order_ts IS NOT NULL)"""

GROUP_SUM_OUTLIERS_SQL = """
WITH s AS (SELECT truck_id, SUM(order_total) AS group_sum FROM order_header GROUP BY truck_id),
st AS (SELECT AVG(CAST(group_sum AS DOUBLE)) AS m, stddev_samp(CAST(group_sum AS DOUBLE)) AS sd
       FROM s)
SELECT truck_id, group_sum, (CAST(group_sum AS DOUBLE) - m) / sd AS z_score FROM s, st
WHERE abs((CAST(group_sum AS DOUBLE) - m) / sd) > 3"""

FEWER_ROWS_CHECK_SQL = """
SELECT a AS count_a, b AS count_b,
       CASE WHEN a < b THEN 0 WHEN a = b THEN 1 ELSE a - b END AS failures FROM
  (SELECT (SELECT COUNT(*) FROM order_header) AS a, (SELECT COUNT(*) FROM order_detail) AS b)"""

DISTINCT_COUNT_EQUALITY_CHECK_SQL = """
SELECT a AS count_a, b AS count_b, a = b AS passed FROM (SELECT (SELECT COUNT(DISTINCT order_id) FROM order_detail) AS a,
                                (SELECT COUNT(DISTINCT order_id) FROM order_header) AS b)"""

AGGREGATE_EQUALITY_CHECK_SQL = """
SELECT l AS left_value, r AS right_value, l - r AS difference,
       l IS NULL OR l <= 0 OR abs(l - r) <= 0.01 * l AS passed FROM
  (SELECT (SELECT SUM(price) FROM order_detail) AS l,
          (SELECT SUM(order_amount) FROM order_header) AS r)"""

EQUAL_ROWCOUNT_BY_GROUP_SQL = """
WITH a AS (SELECT menu_item_id, COUNT(*) AS n FROM order_detail GROUP BY 1),
b AS (SELECT menu_item_id, COUNT(*) AS n FROM """ + _MART + """ GROUP BY 1)
SELECT COALESCE(a.menu_item_id, b.menu_item_id) AS menu_item_id, COALESCE(a.n, 0) AS count_a,
       COALESCE(b.n, 0) AS count_b, abs(COALESCE(a.n, 0) - COALESCE(b.n, 0)) AS difference
FROM a FULL JOIN b ON a.menu_item_id IS NOT DISTINCT FROM b.menu_item_id
WHERE COALESCE(a.n, 0) <> COALESCE(b.n, 0)"""

ROW_COUNT_RECONCILIATION_SQL = """
SELECT s AS source_count, t AS target_count FROM (
  SELECT (SELECT COUNT(*) FROM order_header
          WHERE CAST(order_ts AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-07-01') AS s,
         (SELECT COUNT(*) FROM """ + _MART + """
          WHERE CAST(order_ts AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-07-01') AS t)
WHERE s <> t"""

TABLE_EQUALITY_DIFF_SQL = """
WITH a AS (SELECT order_detail_id, order_id, menu_item_id, line_number, quantity, unit_price,
                  price FROM order_detail),
b AS (SELECT order_detail_id, order_id, menu_item_id, line_number, quantity, unit_price, price
      FROM """ + _MART + """)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""

CARDINALITY_EQUALITY_CHECK_SQL = """
WITH a AS (SELECT order_detail_id AS v, COUNT(*) AS n FROM order_detail GROUP BY 1),
b AS (SELECT order_detail_id AS v, COUNT(*) AS n FROM """ + _MART + """ GROUP BY 1)
SELECT COALESCE(a.v, b.v) AS value, COALESCE(a.n, 0) AS count_a, COALESCE(b.n, 0) AS count_b
FROM a FULL JOIN b ON a.v IS NOT DISTINCT FROM b.v
WHERE COALESCE(a.n, 0) <> COALESCE(b.n, 0)"""

RECONCILE_AGGREGATES_SQL = """
WITH s AS (SELECT menu_item_id, SUM(CAST(quantity AS DECIMAL(38,4))) AS q, SUM(price) AS p
           FROM order_detail GROUP BY 1),
t AS (SELECT menu_item_id, SUM(CAST(quantity AS DECIMAL(38,4))) AS q, SUM(price) AS p
      FROM """ + _MART + """ GROUP BY 1),
j AS (SELECT COALESCE(s.menu_item_id, t.menu_item_id) AS menu_item_id,
             COALESCE(s.q, 0) AS sq, COALESCE(t.q, 0) AS tq,
             COALESCE(s.p, 0) AS sp, COALESCE(t.p, 0) AS tp
      FROM s FULL JOIN t ON s.menu_item_id IS NOT DISTINCT FROM t.menu_item_id),
l AS (SELECT menu_item_id, 'quantity' AS measure_column, sq AS source_sum, tq AS target_sum FROM j
      UNION ALL
      SELECT menu_item_id, 'price', sp, tp FROM j)
SELECT menu_item_id, measure_column, source_sum, target_sum,
       source_sum - target_sum AS difference
FROM l WHERE NOT (abs(source_sum - target_sum) <= 0.01 * abs(target_sum))"""

SOURCE_CHECKS_SQL = """
SELECT table_name, column_name, check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'country' AS table_name, 'country_id' AS column_name, 'not_null' AS check_name,
       COUNT(*) FILTER (WHERE country_id IS NULL) AS failures FROM country
UNION ALL SELECT 'country', 'country', 'not_null', COUNT(*) FILTER (WHERE country IS NULL) FROM country
UNION ALL SELECT 'country', 'iso_country', 'not_null', COUNT(*) FILTER (WHERE iso_country IS NULL) FROM country
UNION ALL SELECT 'franchise', 'franchise_id', 'not_null', COUNT(*) FILTER (WHERE franchise_id IS NULL) FROM franchise
UNION ALL SELECT 'franchise', 'first_name', 'not_null', COUNT(*) FILTER (WHERE first_name IS NULL) FROM franchise
UNION ALL SELECT 'franchise', 'last_name', 'not_null', COUNT(*) FILTER (WHERE last_name IS NULL) FROM franchise
UNION ALL SELECT 'franchise', 'e_mail', 'not_null', COUNT(*) FILTER (WHERE e_mail IS NULL) FROM franchise
UNION ALL SELECT 'pos_location', 'location_id', 'not_null', COUNT(*) FILTER (WHERE location_id IS NULL) FROM pos_location
UNION ALL SELECT 'pos_location', 'location', 'not_null', COUNT(*) FILTER (WHERE location IS NULL) FROM pos_location
UNION ALL SELECT 'pos_location', 'city', 'not_null', COUNT(*) FILTER (WHERE city IS NULL) FROM pos_location
UNION ALL SELECT 'pos_location', 'iso_country_code', 'not_null', COUNT(*) FILTER (WHERE iso_country_code IS NULL) FROM pos_location
UNION ALL SELECT 'pos_location', 'country', 'not_null', COUNT(*) FILTER (WHERE country IS NULL) FROM pos_location
UNION ALL SELECT 'menu', 'menu_id', 'not_null', COUNT(*) FILTER (WHERE menu_id IS NULL) FROM menu
UNION ALL SELECT 'menu', 'menu_type_id', 'not_null', COUNT(*) FILTER (WHERE menu_type_id IS NULL) FROM menu
UNION ALL SELECT 'menu', 'menu_item_id', 'not_null', COUNT(*) FILTER (WHERE menu_item_id IS NULL) FROM menu
UNION ALL SELECT 'menu', 'menu_item_name', 'not_null', COUNT(*) FILTER (WHERE menu_item_name IS NULL) FROM menu
UNION ALL SELECT 'order_detail', 'order_detail_id', 'not_null', COUNT(*) FILTER (WHERE order_detail_id IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'order_id', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'menu_item_id', 'not_null', COUNT(*) FILTER (WHERE menu_item_id IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'line_number', 'not_null', COUNT(*) FILTER (WHERE line_number IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'quantity', 'not_null', COUNT(*) FILTER (WHERE quantity IS NULL) FROM order_detail
UNION ALL SELECT 'order_header', 'order_id', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'truck_id', 'not_null', COUNT(*) FILTER (WHERE truck_id IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'location_id', 'not_null', COUNT(*) FILTER (WHERE location_id IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'order_ts', 'not_null', COUNT(*) FILTER (WHERE order_ts IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'order_currency', 'not_null', COUNT(*) FILTER (WHERE order_currency IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'order_amount', 'not_null', COUNT(*) FILTER (WHERE order_amount IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'order_total', 'not_null', COUNT(*) FILTER (WHERE order_total IS NULL) FROM order_header
UNION ALL SELECT 'truck', 'truck_id', 'not_null', COUNT(*) FILTER (WHERE truck_id IS NULL) FROM truck
UNION ALL SELECT 'truck', 'menu_type_id', 'not_null', COUNT(*) FILTER (WHERE menu_type_id IS NULL) FROM truck
UNION ALL SELECT 'truck', 'primary_city', 'not_null', COUNT(*) FILTER (WHERE primary_city IS NULL) FROM truck
UNION ALL SELECT 'truck', 'country', 'not_null', COUNT(*) FILTER (WHERE country IS NULL) FROM truck
UNION ALL SELECT 'truck', 'year', 'not_null', COUNT(*) FILTER (WHERE year IS NULL) FROM truck
UNION ALL SELECT 'truck', 'truck_opening_date', 'not_null', COUNT(*) FILTER (WHERE truck_opening_date IS NULL) FROM truck
UNION ALL SELECT 'pos_location', 'location_id', 'unique', COUNT(*) FROM (SELECT location_id FROM pos_location WHERE location_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'pos_location', 'placekey', 'unique', COUNT(*) FROM (SELECT placekey FROM pos_location WHERE placekey IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'menu', 'menu_id', 'unique', COUNT(*) FROM (SELECT menu_id FROM menu WHERE menu_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'truck', 'truck_id', 'unique', COUNT(*) FROM (SELECT truck_id FROM truck WHERE truck_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'country', 'city_population', 'is_positive_amount', COUNT(*) FILTER (WHERE city_population IS NOT NULL AND NOT COALESCE(TRY_CAST(city_population AS DECIMAL(38,4)) > 0, false)) FROM country
UNION ALL SELECT 'menu', 'cost_of_goods_usd', 'is_positive_amount', COUNT(*) FILTER (WHERE cost_of_goods_usd <= 0) FROM menu
UNION ALL SELECT 'menu', 'sale_price_usd', 'is_positive_amount', COUNT(*) FILTER (WHERE sale_price_usd <= 0) FROM menu
UNION ALL SELECT 'order_detail', 'quantity', 'is_positive_amount', COUNT(*) FILTER (WHERE quantity <= 0) FROM order_detail
UNION ALL SELECT 'order_detail', 'unit_price', 'is_positive_amount', COUNT(*) FILTER (WHERE unit_price <= 0) FROM order_detail
UNION ALL SELECT 'order_detail', 'price', 'is_positive_amount', COUNT(*) FILTER (WHERE price <= 0) FROM order_detail
UNION ALL SELECT 'order_header', 'order_amount', 'is_positive_amount', COUNT(*) FILTER (WHERE order_amount <= 0) FROM order_header
UNION ALL SELECT 'order_header', 'order_total', 'is_positive_amount', COUNT(*) FILTER (WHERE order_total <= 0) FROM order_header
UNION ALL SELECT 'country', 'country_id', 'accepted_range', COUNT(*) FILTER (WHERE country_id < 1 OR country_id > 1000) FROM country
UNION ALL SELECT 'order_header', 'order_amount', 'accepted_range', COUNT(*) FILTER (WHERE order_amount < 0 OR order_amount > 10) FROM order_header
UNION ALL SELECT 'order_detail', 'order_id', 'relationships', COUNT(*) FROM order_detail c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_header p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_header', 'truck_id', 'relationships', COUNT(*) FROM order_header c WHERE c.truck_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM truck p WHERE p.truck_id = c.truck_id)
UNION ALL SELECT 'order_header', 'location_id', 'relationships', COUNT(*) FROM order_header c WHERE c.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pos_location p WHERE p.location_id = c.location_id)
UNION ALL SELECT 'truck', 'franchise_id', 'relationships', COUNT(*) FROM truck c WHERE c.franchise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM franchise p WHERE p.franchise_id = c.franchise_id)
UNION ALL SELECT 'order_header', 'order_ts', 'expression_is_true', COUNT(*) FILTER (WHERE order_ts > TIMESTAMP '2024-01-01 00:00:00') FROM order_header
)"""

MOVING_STDEV_OUTLIERS_SQL = """
WITH d AS (SELECT date_trunc('day', order_ts) AS p, SUM(order_total) AS t FROM order_header
           WHERE order_ts IS NOT NULL GROUP BY 1),
x AS (SELECT p, CASE WHEN t > 0 THEN ln(CAST(t AS DOUBLE)) ELSE 0.0 END AS x FROM d),
m AS (SELECT p, x - lag(x) OVER (ORDER BY p) AS mv FROM x),
s AS (SELECT p, mv, avg(mv) OVER w AS a, stddev_samp(mv) OVER w AS sd FROM m
      WINDOW w AS (ORDER BY p ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT CAST(p AS DATE) AS period_date, mv AS metric_value, (mv - a) / sd AS z_score FROM s
WHERE p >= TIMESTAMP '2023-12-18' AND p < TIMESTAMP '2024-01-01' AND abs((mv - a) / sd) > 3"""

OVERLAPPING_RANGES_SQL = """
WITH b AS (SELECT * FROM data_metrics),
o AS (SELECT id, bucket_start, bucket_end,
             lead(bucket_start) OVER (PARTITION BY full_table_name, column_name, metric_name,
                                      dimension, dimension_value
                                      ORDER BY bucket_start, bucket_end, id) AS nx
      FROM b WHERE bucket_start IS NOT NULL AND bucket_end IS NOT NULL)
SELECT id, bucket_start, bucket_end, 'null_bound' AS problem FROM b
WHERE bucket_start IS NULL OR bucket_end IS NULL
UNION ALL
SELECT id, bucket_start, bucket_end, 'lower_above_upper' FROM b WHERE bucket_start >= bucket_end
UNION ALL
SELECT id, bucket_start, bucket_end, 'overlaps_next' FROM o WHERE nx IS NOT NULL AND bucket_end > nx"""

ORDER_SOURCE_FRESHNESS_SQL = """
SELECT 'order_header' AS table_name, m AS max_loaded_at, age AS age_seconds,
       CASE WHEN m IS NULL OR age > 86400 THEN 'error' WHEN age > 43200 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT m, CAST(trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(m)) / 1e6)
                     AS BIGINT) AS age
      FROM (SELECT MAX(order_ts) AS m FROM order_header))"""

CHECK_ALERTS_SQL = """
SELECT 'test' AS alert_kind, table_name, column_name, check_name, status, failures
FROM (""" + SOURCE_CHECKS_SQL + """) WHERE status = 'fail'
UNION ALL
SELECT 'source_freshness', table_name, NULL, 'freshness', status, NULL
FROM (""" + ORDER_SOURCE_FRESHNESS_SQL + """) WHERE status IN ('error', 'warn')"""


def _rule_sql(test_id: int, source: str, target: str, keys: list[tuple[str, str]],
              measures: list[tuple[str, str]], threshold: float) -> str:
    """Reference SQL of one reconciliation rule; keys are (source, target) text expressions."""
    s_keys = ", ".join(f"{a} AS k{i}" for i, (a, _) in enumerate(keys))
    t_keys = ", ".join(f"{b} AS k{i}" for i, (_, b) in enumerate(keys))
    s_sums = ", ".join(f"SUM(CAST({a} AS DECIMAL(38,4))) AS v{j}" for j, (a, _) in enumerate(measures))
    t_sums = ", ".join(f"SUM(CAST({b} AS DECIMAL(38,4))) AS v{j}" for j, (_, b) in enumerate(measures))
    n = len(keys)
    group_by = ", ".join(str(i + 1) for i in range(n))
    on = " AND ".join(f"s.k{i} IS NOT DISTINCT FROM t.k{i}" for i in range(n))
    pick = ", ".join(f"COALESCE(s.k{i}, t.k{i}) AS k{i}" for i in range(n))
    vals = ", ".join(f"COALESCE(s.v{j}, 0) AS s{j}, COALESCE(t.v{j}, 0) AS t{j}"
                     for j in range(len(measures)))
    rows = "\n  UNION ALL\n".join(
        f"  SELECT [{', '.join(f'k{i}' for i in range(n))}] AS g, '{a}' AS m, '{b}' AS tm, "
        f"s{j} AS sv, t{j} AS tv FROM j" for j, (a, b) in enumerate(measures))
    return f"""
SELECT {test_id} AS test_id, g AS group_values, m AS measure_column,
       tm AS target_measure_column, sv AS source_sum, tv AS target_sum, sv - tv AS difference
FROM (WITH s AS (SELECT {s_keys}, {s_sums} FROM {source} GROUP BY {group_by}),
      t AS (SELECT {t_keys}, {t_sums} FROM {target} GROUP BY {group_by}),
      j AS (SELECT {pick}, {vals} FROM s FULL JOIN t ON {on})
{rows})
WHERE NOT (abs(sv - tv) <= {threshold} * abs(tv))"""


_TEXT_DOUBLE = ("CASE WHEN {c} = floor({c}) THEN CAST(CAST(floor({c}) AS BIGINT) AS VARCHAR) "
                "ELSE CAST({c} AS VARCHAR) END")

RECONCILE_RULE_SQL = _rule_sql(101, "order_detail", "order_header",
                               [("CAST(order_id AS VARCHAR)", "CAST(order_id AS VARCHAR)")],
                               [("price", "order_amount")], 0.0)

RECONCILE_ALL_ACTIVE_RULES_SQL = "\nUNION ALL\n".join([
    RECONCILE_RULE_SQL,
    _rule_sql(102, "order_header", _MART,
              [("CAST(truck_id AS VARCHAR)", "CAST(truck_id AS VARCHAR)"),
               (_TEXT_DOUBLE.format(c="location_id"), "CAST(location_id AS VARCHAR)")],
              [("order_total", "order_total")], 0.05),
    _rule_sql(103, "order_detail", _MART,
              [("CAST(menu_item_id AS VARCHAR)", "CAST(menu_item_id AS VARCHAR)")],
              [("quantity", "quantity"), ("price", "price")], 0.01),
    _rule_sql(105, "card_transactions", "card_transactions",
              [("CAST(terminal_id AS VARCHAR)", "CAST(terminal_id AS VARCHAR)")],
              [("tx_amount", "tx_amount")], 0.001),
])

ORACLE_CASES = [
    ("source_checks", run_source_checks, SOURCE_CHECKS_SQL),
    ("order_source_freshness", run_order_source_freshness, ORDER_SOURCE_FRESHNESS_SQL),
    ("check_alerts", run_check_alerts, CHECK_ALERTS_SQL),
    ("reconcile_rule", run_reconcile_rule, RECONCILE_RULE_SQL),
    ("reconcile_all_active_rules", run_reconcile_all_active_rules,
     RECONCILE_ALL_ACTIVE_RULES_SQL),
    ("moving_stdev_outliers", run_moving_stdev_outliers, MOVING_STDEV_OUTLIERS_SQL),
    ("overlapping_ranges", run_overlapping_ranges, OVERLAPPING_RANGES_SQL),
    ("duplicate_key_values", run_duplicate_key_values, DUPLICATE_KEY_VALUES_SQL),
    ("duplicate_composite_keys", run_duplicate_composite_keys, DUPLICATE_COMPOSITE_KEYS_SQL),
    ("orphan_foreign_keys", run_orphan_foreign_keys, ORPHAN_FOREIGN_KEYS_SQL),
    ("null_value_rows", run_null_value_rows, NULL_VALUE_ROWS_SQL),
    ("non_positive_amounts", run_non_positive_amounts, NON_POSITIVE_AMOUNTS_SQL),
    ("out_of_range_values", run_out_of_range_values, OUT_OF_RANGE_VALUES_SQL),
    ("future_order_rows", run_future_order_rows, FUTURE_ORDER_ROWS_SQL),
    ("values_outside_set", run_values_outside_set, VALUES_OUTSIDE_SET_SQL),
    ("forbidden_values", run_forbidden_values, FORBIDDEN_VALUES_SQL),
    ("empty_string_rows", run_empty_string_rows, EMPTY_STRING_ROWS_SQL),
    ("length_violations", run_length_violations, LENGTH_VIOLATIONS_SQL),
    ("regex_violations", run_regex_violations, REGEX_VIOLATIONS_SQL),
    ("like_pattern_violations", run_like_pattern_violations, LIKE_PATTERN_VIOLATIONS_SQL),
    ("column_pair_order_violations", run_column_pair_order_violations,
     COLUMN_PAIR_ORDER_VIOLATIONS_SQL),
    ("column_pair_set_violations", run_column_pair_set_violations,
     COLUMN_PAIR_SET_VIOLATIONS_SQL),
    ("repeated_values_within_row", run_repeated_values_within_row,
     REPEATED_VALUES_WITHIN_ROW_SQL),
    ("stdev_bounds", run_stdev_bounds, STDEV_BOUNDS_SQL),
    ("quantile_bounds", run_quantile_bounds, QUANTILE_BOUNDS_SQL),
    ("distinct_count_bounds", run_distinct_count_bounds, DISTINCT_COUNT_BOUNDS_SQL),
    ("unique_share_bounds", run_unique_share_bounds, UNIQUE_SHARE_BOUNDS_SQL),
    ("row_count_bounds", run_row_count_bounds, ROW_COUNT_BOUNDS_SQL),
    ("multicolumn_total_check", run_multicolumn_total_check, MULTICOLUMN_TOTAL_CHECK_SQL),
    ("not_null_share_check", run_not_null_share_check, NOT_NULL_SHARE_CHECK_SQL),
    ("groups_without_values", run_groups_without_values, GROUPS_WITHOUT_VALUES_SQL),
    ("constant_groups", run_constant_groups, CONSTANT_GROUPS_SQL),
    ("distinct_values_set_check", run_distinct_values_set_check, DISTINCT_VALUES_SET_CHECK_SQL),
    ("most_common_value_check", run_most_common_value_check, MOST_COMMON_VALUE_CHECK_SQL),
    ("inconsistent_casing", run_inconsistent_casing, INCONSISTENT_CASING_SQL),
    ("sequential_line_gaps", run_sequential_line_gaps, SEQUENTIAL_LINE_GAPS_SQL),
    ("non_monotonic_values", run_non_monotonic_values, NON_MONOTONIC_VALUES_SQL),
    ("stale_groups", run_stale_groups, STALE_GROUPS_SQL),
    ("recent_data_check", run_recent_data_check, RECENT_DATA_CHECK_SQL),
    ("missing_periods", run_missing_periods, MISSING_PERIODS_SQL),
    ("group_sum_outliers", run_group_sum_outliers, GROUP_SUM_OUTLIERS_SQL),
    ("fewer_rows_check", run_fewer_rows_check, FEWER_ROWS_CHECK_SQL),
    ("distinct_count_equality_check", run_distinct_count_equality_check,
     DISTINCT_COUNT_EQUALITY_CHECK_SQL),
    ("aggregate_equality_check", run_aggregate_equality_check, AGGREGATE_EQUALITY_CHECK_SQL),
    ("equal_rowcount_by_group", run_equal_rowcount_by_group, EQUAL_ROWCOUNT_BY_GROUP_SQL),
    ("row_count_reconciliation", run_row_count_reconciliation, ROW_COUNT_RECONCILIATION_SQL),
    ("table_equality_diff", run_table_equality_diff, TABLE_EQUALITY_DIFF_SQL),
    ("cardinality_equality_check", run_cardinality_equality_check,
     CARDINALITY_EQUALITY_CHECK_SQL),
    ("reconcile_aggregates", run_reconcile_aggregates, RECONCILE_AGGREGATES_SQL),
]
