"""Whole jobs over the sample tables: laws, error bounds and restart behaviour."""

from __future__ import annotations

import shutil
import tempfile
import threading

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tidemark.plans import fraud_model, quality, reshaping, runs
from tidemark.streaming import ingest


def test_source_checks_cover_the_53_declared_checks(spark, sf001):
    rows = quality.run_source_checks(spark, sf001).collect()
    assert len(rows) == 53
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in rows}
    con = duck(sf001)
    nulls = con.execute("SELECT COUNT(*) FROM order_header WHERE location_id IS NULL").fetchall()[0][0]
    assert got[("order_header", "location_id", "not_null")] == nulls
    orphans = con.execute(quality.ORPHAN_FOREIGN_KEYS_SQL).fetchall()
    assert got[("order_detail", "order_id", "relationships")] == len(orphans)
    bad_pop = con.execute("SELECT COUNT(*) FROM country WHERE city_population IS NOT NULL AND "
                          "COALESCE(TRY_CAST(city_population AS DECIMAL(38,4)) > 0, false) = false"
                          ).fetchall()[0][0]
    assert got[("country", "city_population", "is_positive_amount")] == bad_pop
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in rows)


def test_reconcile_rule_reads_active_rule_only(spark, sf001):
    out = quality.run_reconcile_rule(spark, sf001, 101)
    assert {r.test_id for r in out.collect()} <= {101}
    with pytest.raises(ValueError):
        quality.run_reconcile_rule(spark, sf001, 104)


def test_approx_distinct_within_error_bounds(spark, sf001):
    est = {(r.truck_id, r.order_month): r.distinct_customers
           for r in reshaping.run_approx_distinct_customers(spark, sf001).collect()}
    exact = dict(((t, m), n) for t, m, n in duck(sf001).execute(
        "SELECT truck_id, CAST(date_trunc('month', order_ts) AS DATE), "
        "COUNT(DISTINCT customer_id) FROM order_header GROUP BY 1, 2").fetchall())
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert abs(est[key] - n) <= 1
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_approx_quantiles_are_observed_and_close_in_rank(spark, sf001):
    con = duck(sf001)
    out = reshaping.run_approx_order_total_quantiles(spark, sf001).collect()
    for r in out[:40]:
        values = sorted(v for (v,) in con.execute(
            f"SELECT order_total FROM order_header WHERE truck_id = {r.truck_id} "
            "AND order_total IS NOT NULL").fetchall())
        n = len(values)
        for q, v in ((0.5, r.p50_total), (0.95, r.p95_total)):
            assert v in values
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_fraud_classifier_separates_fraud(spark, sf001):
    scored = fraud_model.run_fraud_classifier(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/card_transactions.parquet").select(
        "transaction_id", "tx_fraud").dropDuplicates(["transaction_id"])
    joined = scored.join(labels, "transaction_id")
    assert scored.count() == scored.select("transaction_id").distinct().count()
    assert fraud_model.area_under_roc(joined) >= 0.85


def test_fraud_alerts_are_mostly_frauds_and_find_most(spark, sf001):
    alerts = fraud_model.run_fraud_alerts(spark, sf001).select("transaction_id").collect()
    frauds = {i for (i,) in duckdb.sql(
        f"SELECT transaction_id FROM read_parquet('{sf001}/card_transactions.parquet') "
        "WHERE tx_fraud = 1 AND tx_datetime >= '2024-09-01'").fetchall()}
    found = sum(r.transaction_id in frauds for r in alerts)
    assert len(frauds) >= 20
    assert 2 * found >= len(alerts) and 2 * found >= len(frauds)


def test_streams_resume_without_double_counting(spark, sf001):
    # Part files of card transactions arrive in a folder: the second run
    # sees only the new file and adds it to the stored totals.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{sf001}/card_transactions.parquet"
    exact = duckdb.sql(f"SELECT COUNT(*) FROM read_parquet('{src}')").fetchall()[0][0]

    def totals():
        agg = ingest.terminal_daily_fraud(
            ingest.stream_table(spark, folder, "card_transactions", "*.parquet"))
        out = ingest.run_aggregation(agg, "test_terminal_daily", folder, ["terminal_id", "tx_date"])
        return out.agg(F.sum("tx_count")).first()[0]

    shutil.copy(src, f"{folder}/part-0.parquet")
    assert totals() == exact
    assert totals() == exact
    shutil.copy(src, f"{folder}/part-1.parquet")
    assert totals() == 2 * exact


def test_stream_dedup_keeps_first_copy_once(spark, sf001):
    src = f"{sf001}/card_transactions.parquet"
    distinct = duckdb.sql(f"SELECT COUNT(DISTINCT transaction_id) FROM read_parquet('{src}')"
                          ).fetchall()[0][0]
    assert ingest.run_stream_dedup_transactions(spark, sf001).count() == distinct
    assert ingest.run_stream_dedup_transactions(spark, sf001).count() == distinct


def test_the_nightly_run_writes_tables_side_by_side(spark, sf001, monkeypatch):
    """Two tables wait for each other before they are written."""
    together, publish = threading.Barrier(2), runs.publish_table

    def meet(df, name, *args, **kwargs):
        if name in ("staged_truck", "staged_menu", "orders_mart", "transaction_features"):
            together.wait(timeout=120)
        return publish(df, name, *args, **kwargs)

    monkeypatch.setattr(runs, "publish_table", meet)
    assert runs.run_nightly_mart_refresh(spark, sf001).count() == 6


def test_a_failure_beside_other_jobs_is_raised(spark):
    done = []

    def job(name):
        if name == "bad":
            raise ValueError(name)
        done.append(name)

    with pytest.raises(ValueError, match="bad"):
        runs.side_by_side(spark, job, ["a", "bad", "b"])
    assert sorted(done) == ["a", "b"]
