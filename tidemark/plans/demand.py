"""Daily orders that each truck can expect, from its order history.

The model is one row per truck and weekday.  Each week of history counts a little less
than the one after it, and a truck's own weekdays are drawn towards its mean times the
weekday's share over all trucks, which steadies trucks with a short history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.sources.sinks import publish_table
from tidemark.sources.tables import read_table

FORECAST_FROM = _dt.date(2023, 12, 1)
DAYS = 31
# What a week counts for against the week after it.
WEEK_WEIGHT = 0.85
# Weeks of history that the weekday pattern of all trucks is worth.
SHARED_WEEKS = 3.0


def fit_truck_demand(header: DataFrame, before: _dt.date = FORECAST_FROM) -> DataFrame:
    """Expected orders per truck_id and weekday (1 is Sunday), from orders before a day.

    An order is a distinct order_id; rows without order or truck id or time are left out.
    Days without orders count as zero from the week of the truck's first order on; they
    are never built as rows.
    """
    day = F.to_date("order_ts")
    orders = (header.filter((F.col("order_ts") < ntz(before)) & F.col("order_id").isNotNull()
                            & F.col("truck_id").isNotNull())
              .select("truck_id", "order_id", F.dayofweek(day).alias("weekday"),
                      F.floor((F.datediff(F.lit(before), day) - 1) / 7).alias("week"))
              .distinct())
    weekly = orders.groupBy("truck_id", "weekday").agg(
        F.sum(F.pow(F.lit(WEEK_WEIGHT), "week")).alias("orders"), F.max("week").alias("first"))
    trucks = weekly.groupBy("truck_id").agg(
        (F.sum("orders") / 7).alias("mean"),
        ((1 - F.pow(F.lit(WEEK_WEIGHT), F.max("first") + 1)) / (1 - WEEK_WEIGHT)).alias("weeks"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "orders"))).alias("own"))
    by_weekday = {r["weekday"]: r["orders"] for r in weekly.groupBy("weekday").agg(
        F.sum("orders").alias("orders")).collect()}
    total = sum(by_weekday.values()) or 1.0
    share = F.array(*[F.lit(7 * by_weekday.get(d, 0.0) / total) for d in range(1, 8)])
    own = F.coalesce(F.try_element_at("own", F.col("weekday")), F.lit(0.0))
    shared = F.col("mean") / F.col("weeks") * F.get(share, F.col("weekday") - 1)
    return (trucks
            .withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
            .select("truck_id", "weekday", ((own + SHARED_WEEKS * shared)
                                            / (F.col("weeks") + SHARED_WEEKS))
                    .alias("expected_orders")))


def forecast_truck_demand(model: DataFrame, first: _dt.date = FORECAST_FROM,
                          days: int = DAYS) -> DataFrame:
    """One row per truck of ``model`` and date, for ``days`` days from ``first`` on."""
    last = first + _dt.timedelta(days=days - 1)
    dates = F.filter(F.sequence(F.lit(first), F.lit(last)),
                     lambda d: F.dayofweek(d) == F.col("weekday"))
    return model.select("truck_id", F.explode(dates).alias("order_date"),
                        F.col("expected_orders").alias("forecast_orders"))


def run_truck_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model, keep it as table ``truck_demand_model`` and forecast the month."""
    model = publish_table(fit_truck_demand(read_table(spark, tables_dir, "order_header")),
                          "truck_demand_model")
    return forecast_truck_demand(model)
