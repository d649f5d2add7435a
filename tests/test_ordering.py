"""Ranks, totals and quantiles over whole tables against Spark's single-task windows."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import ordering
from tidemark.operators.ordering import range_number, running_total, values_at_ranks
from tidemark.operators.ranks import ntile, row_numbers, value_ranks
from tidemark.operators.reshape import percentiles


def numbers(spark, values: list):
    return spark.createDataFrame(list(enumerate(values)), "id bigint, v double").repartition(7)


@pytest.fixture(scope="module")
def mixed(spark):
    """A third of the values are equal, the others repeat a little; some are missing."""
    pick = random.Random(5)
    return numbers(spark, [1.5 if i % 3 == 0 else None if i % 50 == 1 else
                           round(pick.gauss(0, 9), 1) for i in range(3000)])


def test_repeated_keys_still_fill_all_ranges(spark):
    rows = spark.range(500_000).select((F.col("id") % 100).alias("k"))
    found = rows.groupBy(range_number(rows, ["k"], 20).alias("part")).count().collect()
    assert len(found) == 20 and max(r["count"] for r in found) <= 50_000


def test_running_total_equals_one_window(mixed):
    whole = Window.orderBy(F.col("v").asc_nulls_first(), "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    got = running_total(mixed, ["v", "id"], "id", "total", 9).withColumn(
        "want", F.sum("id").over(whole))
    assert got.filter("total <> want").count() == 0 and got.count() == 3000


def test_ranks_equal_one_window(mixed):
    for rows in (mixed, mixed.filter("id = 4"), mixed.filter("id < 7"), mixed.limit(0)):
        n = rows.count()
        got = value_ranks(row_numbers(rows, ["v", "id"], "place"), "v", "percent", "cume")
        order = Window.orderBy(F.col("v").asc_nulls_first(), "id")
        value = Window.orderBy(F.col("v").asc_nulls_first())
        got = got.select(
            "place", "percent", "cume", ntile(F.col("place"), n, 5).alias("fifth"),
            F.row_number().over(order).alias("place_"), F.percent_rank().over(value),
            F.cume_dist().over(value), F.ntile(5).over(order)).collect()
        assert len(got) == n
        for r in got:
            assert (r[0], r[3]) == (r[4], r[7])
            assert r[1:3] == pytest.approx(r[5:7])


def test_quantiles_of_a_whole_column(mixed):
    values = sorted(r.v for r in mixed.filter("v IS NOT NULL").collect())
    got = values_at_ranks(mixed, ["v", "id"], lambda n: [1, n // 3, n // 2, n], 16)
    n = len(values)
    assert got == {"v": [values[i - 1] for i in (1, n // 3, n // 2, n)],
                   "id": [0, 999, 1499, 2999]}
    shares = [0.0, 0.1, 0.5, 0.975, 1.0]
    found = percentiles(mixed, "v", shares, names=list("abcde")).first()
    assert list(found) == pytest.approx(np.quantile(values, shares).tolist())
    assert percentiles(mixed.limit(0), "v", [0.5]).first()[0] is None


def test_quantiles_are_exact_among_repeats_and_odd_numbers(spark, monkeypatch):
    """Few fences do, however many ranges a whole order would be cut into."""
    monkeypatch.setattr(ordering, "range_number", None)
    odd = [float("nan")] * 3 + [float("inf"), float("-inf")] + [0.5] * 5000
    values = [(i * 7919 % 10007) / 8 for i in range(10007)] + odd
    rows = spark.createDataFrame([(v, None) for v in values], "v double, nothing int")
    wanted = [1, 2, 5000, 5001, 9000, len(values) - 3, len(values) - 2]
    got = values_at_ranks(rows, ["v", "nothing"], lambda n: wanted)
    expected = sorted(values, key=lambda v: (v != v, v))
    assert got["nothing"] == []
    assert str(got["v"]) == str([expected[rank - 1] for rank in wanted])
