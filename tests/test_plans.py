"""Physical-plan properties: pushed filters, pruned columns, broadcast
dimensions, one scan per table for fused checks, no Python in core plans."""

from __future__ import annotations

import contextlib
import io
import re

from tidemark.operators import metrics as mx
from tidemark.plans import features, marts, monitoring, quality
from tidemark.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def test_time_window_reaches_the_scan(spark, sf001):
    text = plan_text(monitoring.run_volume_metrics(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(order_ts" in p and "LessThan(order_ts" in p for p in pushed)
    assert scans(text) == 1


def test_orders_mart_broadcasts_dimensions_and_prunes_columns(spark, sf001):
    text = plan_text(marts.build_orders_mart(Tables(spark, sf001)))
    assert text.count("BroadcastExchange") >= 4
    header_schemas = [line for line in text.splitlines()
                      if "ReadSchema" in line and "order_channel" in line]
    assert not header_schemas, "unused order_header columns are read"


def test_fused_checks_scan_each_table_once_per_kind(spark, sf001):
    text = plan_text(quality.source_check_results(spark, sf001))
    # 7 fused row-check aggregations, 4 uniqueness checks, 4 child/parent pairs.
    assert scans(text) == 7 + 4 + 2 * 4


def test_core_plans_have_no_python(spark, sf001):
    t = Tables(spark, sf001)
    frames = [marts.build_orders_mart(t),
              features.fraud_feature_table(t.card_transactions),
              quality.source_check_results(spark, sf001),
              mx.collect_metrics(t.order_header, "order_header", "order_ts",
                                 mx.bucket_grid(monitoring.ORDERS_AS_OF, 14))]
    for df in frames:
        text = plan_text(df)
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas", text)


def test_column_profile_is_one_aggregation(spark, sf001):
    t = Tables(spark, sf001)
    text = plan_text(mx.collect_metrics(t.order_header, "order_header", "order_ts",
                                        mx.bucket_grid(monitoring.ORDERS_AS_OF, 14)))
    assert scans(text) == 1


def test_bucketed_order_tables_join_without_shuffling_lines(spark, sf001):
    from tidemark.sources import staging
    from tidemark.sources.sinks import publish_table
    from tidemark.sources.tables import read_table

    def mart_plan(bucketed: bool) -> str:
        staged = {}
        for name in ["order_header", "order_detail", "truck", "menu", "franchise",
                     "pos_location", "customer_loyalty"]:
            by = ["order_id"] if bucketed and name in ("order_header", "order_detail") else None
            staged[name] = publish_table(
                staging.stage_source(name, read_table(spark, sf001, name)),
                f"plan_test_{name}", bucket_by=by)
        return plan_text(marts.orders_mart(
            staged["order_detail"], staged["order_header"], staged["truck"], staged["menu"],
            staged["franchise"], staged["pos_location"], staged["customer_loyalty"]))

    # Plan the line/header join as a shuffle join, as it would be at scale.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain, bucketed = mart_plan(False), mart_plan(True)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    on_order = r"hashpartitioning\(order_id"
    assert len(re.findall(on_order, plain)) == 2
    # Only the header side is shuffled to the buckets of the line table.
    assert len(re.findall(on_order, bucketed)) == 1


def test_trailing_sums_read_each_row_once(spark, sf001):
    """No frame slides: its rows would be added up anew for each row of a busy entity."""
    text = plan_text(features.fraud_feature_table(Tables(spark, sf001).card_transactions))
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", text)
    assert frames and set(frames) == {"unboundedpreceding$()"}
