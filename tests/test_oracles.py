"""Each job against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck
from tidemark.plans import (customer_value, exports, feature_drift, features, governance, marts,
                            monitoring, neighbours, quality, reshaping, run_history, runs, sales,
                            service)
from tidemark.sources import staging
from tidemark.streaming import deliveries, ingest, sessions

CASES = [
    ("orders_mart", marts.run_orders_mart, marts.ORDERS_MART_SQL),
    ("customer_loyalty_metrics", marts.run_customer_loyalty_metrics,
     marts.CUSTOMER_LOYALTY_METRICS_SQL),
    ("location_truck_counts", marts.run_location_truck_counts, marts.LOCATION_TRUCK_COUNTS_SQL),
    ("sales_metrics_by_location", marts.run_sales_metrics_by_location,
     marts.SALES_METRICS_BY_LOCATION_SQL),
    ("transaction_features", features.run_transaction_features,
     features.TRANSACTION_FEATURES_SQL),
    ("customer_spending_features", features.run_customer_spending_features,
     features.CUSTOMER_SPENDING_FEATURES_SQL),
    ("terminal_risk_features", features.run_terminal_risk_features,
     features.TERMINAL_RISK_FEATURES_SQL),
    ("customer_daily_activity", features.run_customer_daily_activity,
     features.CUSTOMER_DAILY_ACTIVITY_SQL),
    ("card_amount_vs_median", features.run_card_amount_vs_median,
     features.CARD_AMOUNT_VS_MEDIAN_SQL),
    ("fraud_feature_table", features.run_fraud_feature_table, features.FRAUD_FEATURE_TABLE_SQL),
    ("fraud_feature_drift", feature_drift.run_fraud_feature_drift,
     feature_drift.FRAUD_FEATURE_DRIFT_SQL),
    ("customer_value_scores", customer_value.run_customer_value_scores,
     customer_value.CUSTOMER_VALUE_SCORES_SQL),
    ("stream_card_sessions", sessions.run_stream_card_sessions,
     sessions.STREAM_CARD_SESSIONS_SQL),
    ("stream_staging_run_loads", deliveries.run_stream_staging_run_loads,
     deliveries.STREAM_STAGING_RUN_LOADS_SQL),
    ("nearby_location_sales", neighbours.run_nearby_location_sales,
     neighbours.NEARBY_LOCATION_SALES_SQL),
    ("concurrent_truck_orders", service.run_concurrent_truck_orders,
     service.CONCURRENT_TRUCK_ORDERS_SQL),
]
CASES += [(name, fn, sql) for name, fn, sql in quality.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in reshaping.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in monitoring.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in governance.ORACLE_CASES]
CASES += [*run_history.ORACLE_CASES, *sales.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in exports.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in ingest.ORACLE_CASES]
CASES += [(name, fn, sql) for name, fn, sql in runs.ORACLE_CASES]
CASES += [("stage_pos_sources", staging.run_stage_pos_sources, staging.STAGE_POS_SOURCES_SQL),
          ("stage_order_header", staging.run_stage_order_header, staging.STAGE_ORDER_HEADER_SQL)]


# The reference SQL of these queries spells out the rules of the sample rule
# table; the odd-rows copy carries a different rule set.
RULE_TABLE_SPECIFIC = {"reconcile_all_active_rules"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    if folder == "odd" and name in RULE_TABLE_SPECIFIC:
        pytest.skip("reference SQL names the sample rule table's rules")
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
