"""Rules of anomaly results, schema order, calendar names and table replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.functions import enrich
from tidemark.operators import anomalies as an
from tidemark.operators.history import column_order_violations, schema_baseline_audit
from tidemark.operators.reshape import generate_series
from tidemark.operators.time_checks import range_violations
from tidemark.sources.sinks import publish_table

START = dt.datetime(2024, 1, 1)
SCHEMA = ("id string, full_table_name string, column_name string, metric_name string, "
          "bucket_end timestamp_ntz, metric_value double")


def series(spark, values: list, metric: str = "row_count"):
    return an.anomaly_scores(spark.createDataFrame(
        [(f"{i:02}", "t", None, metric, START + dt.timedelta(days=i), float(v))
         for i, v in enumerate(values)], SCHEMA))


def test_summary_counts_anomalies_and_shows_the_latest_point(spark):
    scores = an.expected_ranges(series(spark, [100, 102] * 10 + [100, 500, 101]))
    row = an.anomaly_summary(an.flag_anomalies(scores)).first()
    latest = scores.orderBy(F.desc("bucket_end")).first()
    assert (row.anomalies, row.status, row.latest_value) == (1, "fail", 101)
    assert (row.latest_min, row.latest_max) == (latest.min_metric_value, latest.max_metric_value)
    calm = an.expected_ranges(series(spark, [100, 102] * 10))
    assert an.anomaly_summary(an.flag_anomalies(calm)).first().status == "pass"


def test_filtered_results_still_train_the_baseline(spark):
    scores = series(spark, [100, 102] * 10 + [500, 101])
    assert an.flag_anomalies(scores).count() == 2
    left = an.flag_anomalies(scores, result_filter="training_avg < 119.5").collect()
    assert [r.metric_value for r in left] == [101]
    assert left[0].training_avg > 101


def test_ranges_reach_the_percentage_thresholds(spark):
    last = an.expected_ranges(series(spark, [100, 102] * 10), spike_failure_percent_threshold=50,
                              drop_failure_percent_threshold=20).orderBy(F.desc("id")).first()
    assert (last.min_metric_value, last.max_metric_value) == pytest.approx((101 * 0.8, 101 * 1.5))


def test_an_anomalous_point_shows_the_range_before_it(spark):
    ranges = an.expected_ranges(series(spark, [100, 102] * 10 + [500]))
    flagged = an.flag_anomalies(ranges)
    for direction, sides in (("both", ("min_metric_value", "max_metric_value")),
                             ("spike", ("metric_value", "max_metric_value")),
                             ("drop", ("min_metric_value", "metric_value"))):
        rows = an.displayed_ranges(ranges, flagged, direction).orderBy("bucket_end").collect()
        assert [r.is_anomalous for r in rows] == [False] * 20 + [True]
        for shown in rows[-2:]:
            assert (shown.min_value, shown.max_value) == tuple(rows[-2][c] for c in sides)


def test_columns_out_of_order(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS C, 3 AS b, 4 AS d")
    assert column_order_violations(df, ["A", "c", "b", "D"]).count() == 0
    rows = column_order_violations(df, ["a", "b", "c", "e"]).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("c", None, 2), ("b", None, 3), ("d", None, 4), ("b", 2, None), ("c", 3, None),
        ("e", 4, None)]))


def test_baseline_audit_names_each_problem(spark):
    day = [START + dt.timedelta(days=i) for i in range(3)]
    rows = [("t", "A", "INT", day[0]), ("t", "b", "INT", day[0]), ("t", "c", None, day[0]),
            ("t", "x", "INT", day[1]), ("t", "a", "TEXT", day[2]), ("t", "C", "INT", day[2]),
            ("once", "a", "INT", day[1]), ("same", "a", "INT", day[0]), ("same", "a", "INT", day[2]),
            ("more", "a", "INT", day[0]), ("more", "a", "INT", day[1]), ("more", "n", None, day[1])]
    got = schema_baseline_audit(spark.createDataFrame(
        rows, "full_table_name string, column_name string, data_type string, "
              "detected_at timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == {
        ("t", "a", "type_mismatch", "INT", "TEXT"), ("t", "b", "missing", "INT", None),
        ("t", None, "column_count", "3", "2"), ("more", "n", "unexpected", None, None),
        ("more", None, "column_count", "1", "2")}
    assert len(got) == 5


def test_ranges_are_checked_in_one_scan(spark, sf001):
    from tests.test_plans import plan_text, scans
    ranges = spark.read.parquet(f"{sf001}/data_metrics.parquet")
    assert scans(plan_text(range_violations(ranges, "bucket_start", "bucket_end",
                                            ["full_table_name"]))) == 1


def test_localized_names(spark):
    day = F.lit(dt.date(2024, 3, 6))

    def names(language: str, short: bool) -> tuple:
        return tuple(spark.range(1).select(cal.localized_day_name(day, language, short),
                                           cal.localized_month_name(day, language, short)).first())

    assert names("de", True) == ("Mi", "Mär") and names("de", False) == ("Mittwoch", "März")
    assert names("pl", True) == ("śr", "mar") and names("pl", False) == ("środa", "marzec")
    assert names("fr", True) == ("mer", "mars") and names("fi", False) == ("keskiviikko", "maaliskuu")
    none = F.lit(None).cast("date")
    assert spark.range(1).select(cal.localized_day_name(none, "nl")).first()[0] is None


def test_series_of_numbers_and_dates(spark):
    assert [r[0] for r in generate_series(spark, 4).collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    today = dt.date(2024, 3, 1)
    days = [r[0] for r in cal.base_dates(spark, today, 2).collect()]
    assert sorted(days) == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), today]
    months = [r[0] for r in cal.base_dates(spark, today, 2, "month").collect()]
    assert sorted(months) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), today]


def test_epoch_numbers_and_back(spark):
    at = dt.datetime(1999, 12, 31, 23, 59, 58, 123456)
    row = spark.sql("SELECT TIMESTAMP_NTZ'1999-12-31 23:59:58.123456' AS t").select(
        enrich.from_epoch(enrich.epoch_micros("t"), "us"),
        enrich.from_epoch(F.lit(946684798), "s"), enrich.from_epoch(F.lit(946684798123), "ms"))
    assert list(row.first()) == [at, at.replace(microsecond=0), at.replace(microsecond=123000)]


def test_a_bucketed_table_is_never_absent(spark, monkeypatch):
    rows = spark.range(10)
    publish_table(rows, "bucketed", bucket_by=["id"], buckets=2)
    statements, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (
        statements.append(text), run(text, *a, **k))[1])
    assert publish_table(rows.limit(3), "bucketed", bucket_by=["id"], buckets=2).count() == 3
    assert not any("DROP TABLE IF EXISTS `bucketed`" in s for s in statements)
    assert publish_table(rows, "bucketed", bucket_by=["id"], buckets=3).count() == 10
