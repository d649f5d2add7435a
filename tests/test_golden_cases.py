"""Golden cases with small hand-built inputs, including NULLs and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.functions import enrich
from tidemark.operators import reshape
from tidemark.plans.features import (add_customer_spending_features,
                                     add_terminal_risk_features, transaction_features)

TX = ("transaction_id bigint, customer_id bigint, terminal_id bigint, tx_datetime timestamp_ntz, "
      "tx_amount decimal(18,2), tx_time_seconds bigint, tx_time_days int, tx_fraud int, "
      "tx_fraud_scenario int")


def tx_rows(spark, rows):
    full = [(i, c, k, ts, Decimal(a) if a is not None else None, 0, 0, f, 0)
            for i, (c, k, ts, a, f) in enumerate(rows)]
    return spark.createDataFrame(full, TX)


def test_night_and_weekend_flags(spark):
    times = [dt.datetime(2024, 4, 1, 5, 59), dt.datetime(2024, 4, 1, 6, 0),
             dt.datetime(2024, 4, 1, 20, 59), dt.datetime(2024, 4, 1, 21, 0),
             dt.datetime(2024, 4, 6, 12, 0), dt.datetime(2024, 4, 7, 12, 0)]
    df = tx_rows(spark, [(1, 1, t, "1.00", 0) for t in times])
    out = transaction_features(df).orderBy("tx_datetime").collect()
    assert [r.tx_during_night for r in out] == [1, 0, 0, 1, 0, 0]
    assert [r.tx_during_weekend for r in out] == [0, 0, 0, 0, 1, 1]


def test_customer_windows_include_same_day_so_far(spark):
    rows = [(7, 1, dt.datetime(2024, 1, 1, 9), "10", 0),
            (7, 1, dt.datetime(2024, 1, 2, 9), "20", 0),
            (7, 1, dt.datetime(2024, 1, 2, 9), "30", 0),
            (7, 1, dt.datetime(2024, 1, 9, 9), "40", 0),
            (8, 1, dt.datetime(2024, 1, 9, 9), None, 0)]
    out = {(r.customer_id, r.tx_datetime, r.tx_amount): r
           for r in add_customer_spending_features(tx_rows(spark, rows)).collect()}
    jan2 = out[(7, dt.datetime(2024, 1, 2, 9), Decimal("20.00"))]
    assert (jan2.cust_cnt_tx_1, jan2.cust_tot_amount_1) == (3, Decimal("60.00"))
    jan9 = out[(7, dt.datetime(2024, 1, 9, 9), Decimal("40.00"))]
    assert (jan9.cust_cnt_tx_1, jan9.cust_tot_amount_1) == (1, Decimal("40.00"))
    assert (jan9.cust_cnt_tx_7, jan9.cust_tot_amount_7) == (3, Decimal("90.00"))
    assert (jan9.cust_cnt_tx_30, jan9.cust_tot_amount_30) == (4, Decimal("100.00"))
    lone = out[(8, dt.datetime(2024, 1, 9, 9), None)]
    assert (lone.cust_cnt_tx_1, lone.cust_tot_amount_1, lone.cust_avg_amount_1) == (1, 0, 0.0)


@pytest.mark.parametrize("compat,expected_7", [(False, (2, 0.5)), (True, (1, 0.0))])
def test_terminal_windows_skip_the_label_delay(spark, compat, expected_7):
    rows = [(1, 5, dt.datetime(2024, 1, 1, 9), "1", 1),
            (2, 5, dt.datetime(2024, 1, 2, 9), "1", 0),
            (3, 5, dt.datetime(2024, 1, 10, 9), "1", 0)]
    out = {r.tx_datetime.day: r for r in
           add_terminal_risk_features(tx_rows(spark, rows), seven_day_uses_one_day_frame=compat).collect()}
    assert out[1].nb_tx_window_1 is None and out[1].term_risk_30 == 0.0
    assert (out[10].nb_tx_window_1, out[10].term_risk_1) == (1, 0.0)
    assert (out[10].nb_tx_window_30, out[10].term_risk_30) == (2, 0.5)
    assert (out[10].nb_tx_window_7, out[10].term_risk_7) == expected_7


def test_surrogate_key_matches_known_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    keys = [r[0] for r in df.select(reshape.surrogate_key(["x", "y", "z"])).collect()]
    assert keys == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_deduplicate_keeps_latest_version(spark):
    df = spark.createDataFrame([(1, "pause", 1), (1, "play", 2), (2, "stop", 1), (None, "x", 1)],
                               "user_id int, event string, version int")
    out = sorted(reshape.deduplicate(df, ["user_id"], [F.col("version").desc()]).collect(),
                 key=lambda r: (r.user_id is None, r.user_id))
    assert [tuple(r) for r in out] == [(1, "play", 2), (2, "stop", 1), (None, "x", 1)]


def test_pivot_counts_with_zero_cells(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")],
                               "size string, color string")
    out = {r["size"]: (r["red"], r["blue"]) for r in
           reshape.pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert out == {"S": (1, 1), "M": (1, 0)}


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "a", None)], "id int, p string, q string")
    rows = sorted(tuple(r) for r in reshape.unpivot(df, exclude=["id"]).collect())
    assert rows == [(1, "p", "a"), (1, "q", None)]


def test_union_relations_widens_types_and_tags(spark):
    a = spark.createDataFrame([(1, "x", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 8)], "id int, favorite_color string, favorite_number int")
    out = reshape.union_relations({"t1": a, "t2": b})
    assert out.columns == ["source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert sorted(tuple(r) for r in out.collect()) == [("t1", 1, "x", "7", None),
                                                       ("t2", 2, None, "8", "red")]


def test_safe_divide_and_histogram(spark):
    df = spark.createDataFrame([(6, 0), (10, 5), (None, 1)], "n int, d int")
    assert [r[0] for r in df.select(enrich.safe_divide("n", "d")).collect()] == [None, 2.0, None]
    amounts = spark.createDataFrame([(190000.0,), (290000.0,), (320000.0,), (600000.0,), (None,)],
                                    "v double")
    bins = {r.bin: r.row_count for r in enrich.histogram(amounts, "v", 200000, 600000, 4).collect()}
    assert bins == {0: 1, 1: 1, 2: 1, 5: 1}


def test_haversine_paris_amsterdam(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)],
                               "a double, b double, c double, d double")
    km = df.select(enrich.haversine_distance("a", "b", "c", "d", "km")).first()[0]
    assert round(km) == 430


def test_url_parts(spark):
    df = spark.createDataFrame([("https://a.example.org/2018/01/01/blog?page=2&xpage=9#top",),
                                ("www.example.com:8080?utm_source=feed",),
                                ("http://b.example.com/docs/",), ("c.example.com",)], "url string")
    out = df.select(enrich.url_host("url"), enrich.url_path("url"),
                    enrich.url_parameter("url", "page"),
                    enrich.url_parameter("url", "utm_source")).collect()
    assert [tuple(r) for r in out] == [
        ("a.example.org", "2018/01/01/blog", "2", None),
        ("www.example.com:8080", None, None, "feed"),
        ("b.example.com", "docs/", None, None),
        ("c.example.com", None, None, None)]


def test_date_spine_end_is_exclusive(spark):
    days = cal.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(days) == 9 and days[-1][0] == dt.date(2018, 1, 9)


def test_calendar_attributes_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 29),)], "date_day date")
    row = cal.date_dimension(df).first()
    assert (row.day_of_week, row.day_of_week_iso, row.day_of_week_name) == (1, 7, "Sunday")
    assert (row.day_of_year, row.iso_year_week) == (334, "2020-W48")
    assert (row.iso_week_start_date, row.iso_week_end_date) == (dt.date(2020, 11, 23),
                                                                dt.date(2020, 11, 29))
    assert row.week_start_date == dt.date(2020, 11, 29)
    assert len(cal.date_dimension(df).columns) == 37
    names = df.select(cal.localized_day_name("date_day", "nl"),
                      cal.localized_month_name(F.lit(dt.date(2020, 12, 5)), "nl")).first()
    assert tuple(names) == ("zondag", "december")


def test_boundaries_crossed_counts_calendar_edges(spark):
    # 2023-12-31 is a Sunday, so the Monday-start week changes too.
    df = spark.createDataFrame([(dt.date(2023, 12, 31), dt.date(2024, 1, 1))], "s date, e date")
    r = df.select(*[enrich.boundaries_crossed("s", "e", u) for u in
                    ("day", "week", "month", "year")]).first()
    assert tuple(r) == (1, 1, 1, 1)


def test_fiscal_years_have_52_or_53_weeks(spark):
    days = cal.days_between(spark, dt.date(2018, 1, 1), dt.date(2022, 12, 31))
    fy = cal.fiscal_periods(days)
    lengths = {r.fiscal_year_number: r.n for r in fy.groupBy("fiscal_year_number").agg(
        F.count("*").alias("n")).collect()}
    full = [n for y, n in lengths.items() if y not in (min(lengths), max(lengths))]
    assert full and all(n in (364, 371) for n in full)
    assert fy.agg(F.max("fiscal_period_number")).first()[0] == 12


def test_contiguous_ranges_and_even_steps(spark):
    from tidemark.operators.time_checks import range_violations, sequential_gaps
    ranges = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (1, 2, 4), (2, 5, 3), (2, None, 9),
                                    (3, 0, 5), (3, 4, 6)], "g int, lower_bound int, upper_bound int")
    for gaps in ("allowed", "not_allowed"):
        bad = range_violations(ranges, "lower_bound", "upper_bound", ["g"], gaps)
        assert sorted((r.g, r.problem) for r in bad.collect()) == [
            (2, "lower_above_upper"), (2, "null_bound"),
            (3, "overlaps_next" if gaps == "allowed" else "not_adjacent_to_next")]
    evens = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (2, 2), (2, 5)], "g int, v int")
    assert [(r.g, r.v) for r in sequential_gaps(evens, "v", 2, by=["g"]).collect()] == [(2, 5)]


def test_volume_drop_on_the_last_two_days_is_flagged(spark):
    from tidemark.plans.monitoring import table_anomalies
    as_of = dt.datetime(2024, 2, 1)
    # One row at midday on each of the 31 days before as_of.
    days = [as_of - dt.timedelta(days=d) + dt.timedelta(hours=12) for d in range(1, 32)]
    steady = spark.createDataFrame([(t,) for t in days], "updated_at timestamp_ntz")
    flags = table_anomalies(steady, "t", "updated_at", as_of, days_back=30,
                            metrics=("row_count",)).collect()
    assert flags and not any(r.is_anomalous for r in flags)
    gap = spark.createDataFrame([(t,) for t in days[2:]], "updated_at timestamp_ntz")
    flags = table_anomalies(gap, "t", "updated_at", as_of, days_back=30,
                            metrics=("row_count",)).collect()
    assert any(r.is_anomalous for r in flags)


def test_relative_dates_snap_to_period_starts(spark):
    as_of = dt.date(2024, 1, 10)
    row = spark.range(1).select(
        *[enrich.period_start(unit, offset, as_of) for unit, offset in (
            ("day", -3), ("day", 1), ("week", -1), ("week", 1), ("month", -1), ("month", 2))],
        cal.month_name(enrich.period_start("month", -1, as_of)),
        F.month(enrich.period_start("month", 1, as_of)),
        cal.month_name(enrich.period_start("month", -1, as_of), short=True)).first()
    assert tuple(row) == (dt.date(2024, 1, 7), dt.date(2024, 1, 11), dt.date(2024, 1, 1),
                          dt.date(2024, 1, 15), dt.date(2023, 12, 1), dt.date(2024, 3, 1),
                          "December", 2, "Dec")


def test_expression_between_and_date_filter(spark):
    from tidemark.operators.row_checks import date_filter, expression_between
    from tidemark.operators.time_checks import missing_periods
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 50), (3, None)], "g int, v int")
    assert [r.g for r in expression_between(df, "sum(v)", 0, 20, by=["g"]).collect()] == [2]
    assert [r.v for r in expression_between(df, F.col("v") * 2, 0, 12).collect()] == [7, 50]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 2, 0, 0),),
                                (dt.datetime(2024, 1, 2, 5, 0),)], "t timestamp_ntz")
    assert date_filter(ts, "t", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).count() == 2
    assert date_filter(ts, "t", dt.date(2024, 1, 1)).count() == 1
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 4),)], "d date")
    gaps = missing_periods(days, "d", start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 8),
                           exclusion_condition="dayofweek(period_start) IN (1, 7)")
    assert sorted(r.period_start.day for r in gaps.collect()) == [2, 3, 5]
