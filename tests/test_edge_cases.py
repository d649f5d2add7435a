"""Ordinary data at the edges of a rule: steady series, short months, no rules."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.functions import enrich
from tidemark.operators.metrics import bucket_grid, volume_metric
from tidemark.operators.time_checks import group_sum_outliers, moving_stdev_outliers
from tidemark.plans import quality, runs
from tidemark.sources.tables import read_table


def test_steady_totals_are_no_outliers(spark):
    days = [(dt.datetime(2024, 1, d, 9), d % 3, 5) for d in range(1, 31)]
    steady = spark.createDataFrame(days, "at timestamp_ntz, g int, v int")
    assert group_sum_outliers(steady, "v", ["g"]).count() == 0
    assert moving_stdev_outliers(steady, "v", "at", dt.datetime(2024, 1, 31)).count() == 0


def test_month_buckets_that_start_on_the_31st(spark):
    days = [(dt.datetime(2023, 1, 1) + dt.timedelta(days=d),) for d in range(400)]
    table = spark.createDataFrame(days, "at timestamp_ntz")
    grid = bucket_grid(dt.datetime(2023, 7, 31), 181, "month")
    assert grid.start == dt.datetime(2023, 1, 31)
    starts = [(1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30), (7, 31)]
    starts = [dt.datetime(2023, *s) for s in starts]
    got = [(r.bucket_start, r.row_count) for r in
           volume_metric(table, "at", grid).orderBy("bucket_start").collect()]
    assert got == [(a, (b - a).days) for a, b in zip(starts, starts[1:])]


def test_no_active_rule_gives_an_empty_result(spark, data_root, tmp_path):
    rules = read_table(spark, f"{data_root}/sf0.001", "recon_rules")
    rules.withColumn("active_ind", F.lit("N")).write.parquet(f"{tmp_path}/recon_rules.parquet")
    none = quality.run_reconcile_all_active_rules(spark, str(tmp_path))
    some = quality.run_reconcile_all_active_rules(spark, f"{data_root}/sf0.001")
    assert none.count() == 0
    assert [f.dataType for f in none.schema] == [f.dataType for f in some.schema]


def test_a_question_mark_in_the_fragment_starts_no_query(spark):
    urls = spark.createDataFrame([("https://a.org/#/?page=2",), ("https://a.org/?page=3#?page=4",)],
                                 "url string")
    got = [r.page for r in enrich.url_breakdown(urls, "url", ["page"]).collect()]
    assert got == [None, "3"]


def test_retail_years_end_in_january(spark):
    days = cal.days_between(spark, dt.date(2022, 1, 1), dt.date(2024, 2, 10))
    rows = {r.date_day: r for r in cal.fiscal_periods(days, year_end_month=1).collect()}
    assert len(rows) == 771
    ends = {r.fiscal_year_number: r.fiscal_year_end_date for r in rows.values()}
    assert ends == {2021: dt.date(2022, 1, 29), 2022: dt.date(2023, 1, 28),
                    2023: dt.date(2024, 2, 3), 2024: dt.date(2025, 2, 1)}
    expected = {  # year, week, period, period of quarter, week of period, quarter
        dt.date(2022, 1, 1): (2021, 48, 11, 2, 5, 4), dt.date(2022, 1, 30): (2022, 1, 1, 1, 1, 1),
        dt.date(2022, 2, 27): (2022, 5, 2, 2, 1, 1), dt.date(2022, 5, 1): (2022, 14, 4, 1, 1, 2),
        dt.date(2024, 2, 3): (2023, 53, 12, 3, 5, 4), dt.date(2024, 2, 4): (2024, 1, 1, 1, 1, 1)}
    for day, values in expected.items():
        r = rows[day]
        assert (r.fiscal_year_number, r.fiscal_week_of_year, r.fiscal_period_number,
                r.fiscal_period_of_quarter, r.fiscal_week_of_period,
                r.fiscal_quarter_number) == values, day


def test_a_spike_in_any_monitored_table_raises_an_alert(spark, data_root, tmp_path):
    """Made-up rows: one day before each table's run, a table holds far more rows than usual."""
    source = f"{data_root}/sf0.001"
    for name in ("data_metrics", "column_snapshots"):
        read_table(spark, source, name).write.parquet(f"{tmp_path}/{name}.parquet")
    ids = {"order_header": "order_id", "card_transactions": "transaction_id",
           "customer_loyalty": "customer_id"}
    for table, ts, as_of in runs.MONITORED:
        if table == "order_detail":
            continue
        rows = read_table(spark, source, table)
        kind, key = rows.schema[ts].dataType, ids[table]
        day = F.when(F.col("n") < 130, F.col("n") % 13 + 2).otherwise(1)
        made = (rows.limit(1).drop(key, ts).withColumn("n", F.explode(F.sequence(
                    F.lit(0), F.lit(429)))).withColumn(key, F.col("n").cast("bigint"))
                .withColumn(ts, F.date_sub(F.lit(as_of.date()), day).cast(kind)))
        made.select(*rows.columns).write.parquet(f"{tmp_path}/{table}.parquet")
    lines = read_table(spark, source, "order_detail")
    made = lines.limit(1).drop("order_id").withColumn("order_id", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.lit(429).cast("bigint"))))
    made.select(*lines.columns).write.parquet(f"{tmp_path}/order_detail.parquet")
    alerts = runs.run_daily_monitoring_run(spark, str(tmp_path)).filter(
        "check_name = 'row_count'").collect()
    assert {table for table, _, _ in runs.MONITORED} <= {r.table_name for r in alerts}


def test_scorecard_counts_every_row_of_a_repeated_value(spark):
    from tidemark.operators import check_suite as cs
    t = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (-4,)], "k int")
    rows = cs.run_checks({"t": t}, [cs.unique("t", "k"), cs.not_null("t", "k"),
                                    cs.positive("t", "k")]).collect()
    assert {r.check_name: (r.failures, r.failed_rows, r.quality_dimension) for r in rows} == {
        "unique": (2, 5, "uniqueness"), "not_null": (1, 1, "completeness"),
        "is_positive_amount": (1, 1, None)}
    whole = cs.run_checks({"t": t.limit(0)}, [cs.unique("t", "k")]).first()
    assert (whole.failures, whole.failed_rows) == (0, 0)


def test_scorecard_covers_all_declared_checks(spark, data_root):
    rows = quality.run_quality_scorecard(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.checks for r in rows) == 53
    assert all(0 <= r.failed_checks <= r.checks and r.failed_rows >= r.failed_checks for r in rows)


def test_alert_queues_are_numbered_from_the_most_suspicious(spark):
    from tidemark.plans.fraud_model import alert_queues
    day = dt.datetime(2024, 9, 2, 8)
    tx = spark.createDataFrame([(i, i % 2, day, None) for i in range(8)] * 2,
                               "transaction_id bigint, terminal_id bigint, "
                               "tx_datetime timestamp_ntz, tx_amount decimal(18,2)")
    scored = spark.createDataFrame([(i, s) for i, s in enumerate(
        [0.9, 0.5, 0.95, 0.7, 0.9, 0.6, 0.1, 0.7])], "transaction_id bigint, fraud_score double")
    got = {(r.terminal_id, r.queue_position): r.transaction_id
           for r in alert_queues(scored, tx).collect()}
    assert got == {(0, 1): 2, (0, 2): 0, (0, 3): 4, (1, 1): 3, (1, 2): 7, (1, 3): 5}
    assert alert_queues(scored, tx, 0.9).count() == 1


def test_percentiles_interpolate_and_stand_beside_rows(spark):
    import numpy as np
    from tidemark.operators.reshape import with_percentiles
    groups = {"a": [5.0, 1.0, 1.0, 9.0], "b": [2.0], None: [3.0, 4.0, None], "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    table = spark.createDataFrame(rows, "g string, v double")
    got = with_percentiles(table, "v", [0.5, 0.9], ["g"]).collect()
    assert len(got) == len(rows)
    for r in got:
        values = [v for v in groups[r.g] if v is not None]
        want = np.quantile(values, [0.5, 0.9]).tolist() if values else [None, None]
        assert [r.p50, r.p90] == want
