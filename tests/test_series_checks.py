"""Series checks called from SQL, and drift alarms against a plain computation."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.series_checks import DriftCheck, register_series_check
from tidemark.plans.metric_drift import run_metric_drift_alarms
from tidemark.plans.monitoring import run_merge_metric_history


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_alarms_equal_a_plain_computation(spark, data_root, folder):
    tables, series, want = f"{data_root}/{folder}", defaultdict(list), {}
    for r in run_merge_metric_history(spark, tables).collect():
        if r.metric_value is not None and math.isfinite(r.metric_value):
            series[r.full_table_name, r.column_name, r.metric_name, r.dimension,
                   r.dimension_value].append((r.bucket_end, r.id, r.metric_value))
    for points in series.values():
        points.sort()
        first = [p[2] for p in points[:14]]
        if len(points) < 15 or len(set(first)) == 1:
            continue
        mean, deviation, up, down = statistics.mean(first), statistics.stdev(first), 0, 0
        for _, key, value in points[14:]:
            z = min(3, max(-3, (value - mean) / deviation))
            up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
            want[key] = (up, down, float(up > 5 or down > 5))
    rows = run_metric_drift_alarms(spark, tables).collect()
    assert {r.id for r in rows} == set(want) and len(rows) == len(want) > 0
    for r in rows:
        assert (r.drift_up, r.drift_down, r.drifted) == pytest.approx(want[r.id])


class Streaks:
    """Length of the streak of equal values that each value belongs to so far."""

    columns = StructType([StructField("streak", LongType())])

    def __init__(self, least: int = 1):
        self.least, self.last, self.length = least, None, 0

    def next(self, value):
        self.length = self.length + 1 if value == self.last else 1
        self.last = value
        return (self.length,) if self.length >= self.least else None


def test_columns_follow_from_the_call(spark):
    register_series_check(spark, "streaks", Streaks)
    spark.sql("SELECT * FROM VALUES (1, 'a', 5), (2, 'a', 5), (3, 'a', 6), (1, NULL, 5), "
              "(2, NULL, 5), (3, NULL, 5) AS t(day, who, v)").createOrReplaceTempView("visits")
    call = "streaks(TABLE({}) PARTITION BY who ORDER BY day, value => 'v'{})"
    every = spark.sql(f"SELECT * FROM {call.format('visits', '')}")
    assert every.columns == ["day", "who", "v", "streak"] and every.count() == 6
    long = spark.sql("SELECT * FROM " + call.format("SELECT who, v, day FROM visits",
                                                    ", least => 2"))
    assert long.columns == ["who", "v", "day", "streak"]
    assert sorted(long.select("day", "streak").collect()) == [(2, 2), (2, 2), (3, 3)]
    with pytest.raises(Exception, match="no column w"):
        spark.sql("SELECT * FROM streaks(TABLE(visits) PARTITION BY who, value => 'w')").collect()


def test_settings_of_the_drift_check(spark):
    register_series_check(spark, "drift", DriftCheck)
    rows = spark.sql("""
        SELECT * FROM drift(TABLE(SELECT id, CAST(id % 2 + IF(id > 9, 3, 0) AS DOUBLE) AS v
                                  FROM range(14)) WITH SINGLE PARTITION ORDER BY id,
                            value => 'v', baseline => 10, limit => 4.5)""").collect()
    assert [r.drifted for r in rows] == [False, True, True, True]
