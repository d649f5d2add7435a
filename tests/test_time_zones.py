"""Results must not depend on the session time zone: timestamps carry none."""

from __future__ import annotations

import pytest

from tidemark.plans import features, monitoring, quality, reshaping, service
from tidemark.sources import staging
from tidemark.sources.tables import read_table
from tests.oracle import normalized

JOBS = [
    ("volume_metrics", monitoring.run_volume_metrics),
    ("freshness_metrics", monitoring.run_freshness_metrics),
    ("event_freshness_metrics", monitoring.run_event_freshness_metrics),
    ("metric_anomaly_scores", monitoring.run_metric_anomaly_scores),
    ("transaction_features", lambda s, d: features.transaction_features(
        read_table(s, d, "card_transactions"))),
    ("customer_spending_features", lambda s, d: features.add_customer_spending_features(
        read_table(s, d, "card_transactions"))),
    ("concurrent_truck_orders", service.run_concurrent_truck_orders),
    ("future_order_rows", quality.run_future_order_rows),
    ("recent_data_check", quality.run_recent_data_check),
    ("row_count_reconciliation", quality.run_row_count_reconciliation),
    ("localize_order_times", reshaping.run_localize_order_times),
    ("relative_period_tags", reshaping.run_relative_period_tags),
    ("stage_order_header", lambda s, d: staging.stage_order_header(
        read_table(s, d, "order_header"))),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_result_in_another_session_zone(spark, sf001, name, job):
    utc = normalized(job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = normalized(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
