import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import demand
from tidemark.sources.tables import read_table


def test_forecast_beats_last_weeks_orders(spark, sf001):
    rows = demand.run_truck_demand_forecast(spark, sf001)
    header = read_table(spark, sf001, "order_header")
    daily = header.groupBy("truck_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"))
    week_before = daily.filter("order_date BETWEEN '2023-11-24' AND '2023-11-30'").select(
        "truck_id", F.dayofweek("order_date").alias("weekday"), F.col("orders").alias("naive"))
    both = (rows.join(daily, ["truck_id", "order_date"], "left")
            .withColumn("weekday", F.dayofweek("order_date"))
            .join(week_before, ["truck_id", "weekday"], "left").fillna(0, ["orders", "naive"]))
    trucks = header.filter("order_ts < '2023-12-01'").select("truck_id").distinct().count()
    got = both.agg(F.count("*").alias("rows"), F.min("forecast_orders").alias("least"),
                   F.sum((F.col("forecast_orders") - F.col("orders")) ** 2).alias("error"),
                   F.sum((F.col("naive") - F.col("orders")) ** 2).alias("naive_error")).first()
    assert got["rows"] == 31 * trucks and got.least >= 0
    assert got.error <= 0.8 * got.naive_error
    assert spark.table("truck_demand_model").count() == 7 * trucks


def test_steady_truck_keeps_its_pattern(spark):
    """A made-up truck with two orders on each Monday and one on Fridays."""
    monday = dt.datetime(2023, 9, 4, 12)
    times = [monday + dt.timedelta(days=7 * w + d) for w in range(12) for d in (0, 0, 4)]
    rows = [(i, 1, t) for i, t in enumerate(times)] + [(0, 1, times[0]), (None, 1, monday),
                                                       (99, None, monday)]
    header = spark.createDataFrame(rows, "order_id bigint, truck_id bigint, order_ts timestamp_ntz")
    model = demand.fit_truck_demand(header, dt.date(2023, 11, 27))
    got = {r.weekday: r.expected_orders for r in model.collect()}
    assert got == pytest.approx({1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0}, abs=1e-9)
    assert demand.forecast_truck_demand(model, dt.date(2023, 11, 27), 14).count() == 14
    assert demand.fit_truck_demand(header.limit(0)).count() == 0
