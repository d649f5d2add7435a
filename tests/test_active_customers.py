"""Customers counted from daily sketches against exact counts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.plans.active_customers import (active_customers, customer_day_sketches,
                                             rolling_active_customers,
                                             run_rolling_active_customers)


def exact(orders: str, span: int) -> dict:
    return dict(duckdb.sql(f"""
        WITH o AS (SELECT CAST(order_ts AS DATE) AS day, customer_id FROM {orders})
        SELECT d.day, COUNT(DISTINCT customer_id) FROM (SELECT DISTINCT day FROM o) d
        JOIN o ON o.day BETWEEN d.day - {span - 1} AND d.day GROUP BY 1""").fetchall())


def assert_close(rows: list, orders: str) -> None:
    for span in (1, 7, 30):
        want = exact(orders, span)
        assert len(want) == len(rows)
        off = []
        for row in rows:
            n, got = want[row.order_date], row[f"active_{span}"]
            off.append(abs(got - n) / max(n, 1))
            assert abs(got - n) <= 1 if n <= 100 else off[-1] <= 0.15
        assert sum(x <= 0.05 for x in off) >= 0.95 * len(off)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_sample_orders(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_close(run_rolling_active_customers(spark, tables).collect(),
                 f"read_parquet('{tables}/order_header.parquet')")


def test_busy_days_and_repeated_rows(spark, tmp_path):
    ids = spark.range(400_000)
    orders = ids.select(F.expr("TIMESTAMP_NTZ'2024-01-01 05:00:00' + make_interval(0,0,0,id % 40)")
                        .alias("order_ts"), (F.xxhash64("id") % 60_000).alias("customer_id"))
    orders.write.parquet(f"{tmp_path}/orders")
    sketches = customer_day_sketches(orders.unionAll(orders)).persist()
    assert sketches.agg(F.max(F.octet_length("customers"))).first()[0] < 9000
    assert_close(rolling_active_customers(sketches).collect(),
                 f"read_parquet('{tmp_path}/orders/*.parquet')")
    n = orders.filter("order_ts < TIMESTAMP_NTZ'2024-01-13 00:00:00'").select(
        "customer_id").distinct().count()
    assert active_customers(sketches, "2024-01-01", "2024-01-12") == pytest.approx(n, rel=0.05)
    assert active_customers(sketches, "2020-01-01", "2020-01-12") == 0
