"""Operators checked against brute-force computations and their stated laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import anomalies as an
from tidemark.operators import history, json_checks, keys, reconcile, row_checks
from tidemark.operators import metrics as mx
from tidemark.operators.ordering import with_previous_in_order
from tidemark.sources import sinks


def test_previous_in_order_matches_sorted_list(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), i) for i in range(500)] + [(None, 999)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    got = {r.v: r.previous_v for r in with_previous_in_order(df, ["k", "v"], ["v"], 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    want = {v: (ordered[i - 1][1] if i else None) for i, (_, v) in enumerate(ordered)}
    assert got == want


def test_freshness_is_longest_silence(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base - dt.timedelta(days=9), base + dt.timedelta(hours=1),
             base + dt.timedelta(hours=5), base + dt.timedelta(hours=5),
             base + dt.timedelta(days=2, hours=3)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    grid = mx.BucketGrid(base, base + dt.timedelta(days=3))
    out = {r.bucket_start.day: r.freshness_seconds
           for r in mx.freshness_metric(df, "ts", grid).collect()}
    # Day 1: the 9-day-old update lies outside the 7-day look-back, so only
    # the 4 h gap and the 19 h from the last update to midnight count.
    assert out[1] == 19 * 3600
    assert out[2] == 24 * 3600 + 19 * 3600
    # Day 3: the update at 03:00 ends a 46 h silence that began on day 1 at 05:00.
    assert out[3] == (2 * 24 + 3 - 5) * 3600


def test_volume_metric_fills_empty_buckets(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=1),), (None,),
                                (base + dt.timedelta(days=2, hours=2),)], "ts timestamp_ntz")
    out = [r.row_count for r in mx.volume_metric(
        df, "ts", mx.BucketGrid(base, base + dt.timedelta(days=3))).orderBy("bucket_start")
        .collect()]
    assert out == [1, 0, 1]


def test_column_metrics_count_nulls_as_false_zero_and_missing(spark):
    df = spark.createDataFrame(
        [(True, 0, ""), (False, 1, " "), (None, None, "NULL"), (None, None, None),
         (None, None, "a")], "b boolean, n int, s string")
    long = mx.column_metrics(df, {"b": ["count_false", "count_true"],
                                  "n": ["zero_count", "zero_percent"],
                                  "s": ["missing_count", "min_length"]}, None, None)
    got = {(r.column_name, r.metric_name): r.metric_value for r in long.collect()}
    assert got[("b", "count_false")] == 4 and got[("b", "count_true")] == 1
    assert got[("n", "zero_count")] == 4 and got[("n", "zero_percent")] == 80.0
    assert got[("s", "missing_count")] == 4 and got[("s", "min_length")] == 0


@pytest.mark.parametrize("n,score", [(10, 2.846), (11, 3.015)])
def test_anomaly_score_trains_on_the_point_itself(spark, n, score):
    base = dt.datetime(2024, 1, 1)
    rows = [("t", "row_count", base + dt.timedelta(days=i), 10.0) for i in range(n - 1)]
    rows.append(("t", "row_count", base + dt.timedelta(days=n - 1), 50.0))
    df = spark.createDataFrame(rows, "full_table_name string, metric_name string, "
                                     "bucket_end timestamp_ntz, metric_value double")
    df = df.withColumn("id", F.col("bucket_end").cast("string"))
    scores = an.anomaly_scores(df)
    last = scores.orderBy(F.col("bucket_end").desc()).first()
    assert round(last.anomaly_score, 3) == score
    flagged = an.flag_anomalies(scores, backfill_days=1).collect()
    assert [r.is_anomalous for r in flagged] == [score > 3]
    first = scores.orderBy("bucket_end").first()
    assert first.training_stddev is None and first.anomaly_score is None


def test_reconciliation_threshold_cases(spark):
    src = spark.createDataFrame([(1, Decimal(104)), (2, Decimal(106)), (3, Decimal(5)),
                                 (4, Decimal(0)), (None, Decimal(1))], "g int, m decimal(10,2)")
    tgt = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(100)), (4, Decimal(0)),
                                 (None, Decimal(1))], "g int, m decimal(10,2)")
    fails = reconcile.reconcile_aggregates(src, tgt, ["g"], ["g"], ["m"], ["m"], threshold=0.05)
    assert sorted(r.g for r in fails.collect()) == [2, 3]


def test_equality_is_a_set_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "i int, s string")
    b = spark.createDataFrame([(1, None), (3, "y")], "i int, s string")
    out = sorted(tuple(r) for r in reconcile.equality(a, b).collect())
    assert out == [("a_minus_b", 2, "x"), ("b_minus_a", 3, "y")]


def test_null_rules_differ_by_check(spark):
    df = spark.createDataFrame([(None,), (5,), (50,)], "v int")
    assert row_checks.out_of_range(df, "v", 0, 10).count() == 1
    assert row_checks.values_outside_set(df, "v", [5]).count() == 2
    assert keys.duplicate_values(spark.createDataFrame([(None,), (None,)], "v int"), "v").count() == 0


def test_schema_changes_between_snapshots(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("t", "id", "INT", t1), ("t", "name", "STRING", t1), ("t", "nick", "STRING", t1),
            ("t", "ID", "STRING", t2), ("t", "first_name", "STRING", t2),
            ("t", "age", "INT", t2), ("t", "Nick", "STRING", t2)]
    df = spark.createDataFrame(rows, "full_table_name string, column_name string, "
                                     "data_type string, detected_at timestamp_ntz")
    got = sorted((r.column_name, r.change_type) for r in history.schema_changes(df).collect())
    assert got == [("age", "column_added"), ("first_name", "column_added"),
                   ("id", "type_changed"), ("name", "column_removed")]


def test_json_schema_and_structure(spark):
    schema = {"type": "object", "required": ["id"],
              "properties": {"id": {"type": "integer"},
                             "flags": {"type": "array", "items": {"type": "string",
                                                                  "enum": ["Y", "N"]}}}}
    docs = [(1, '{"id": 1, "flags": ["Y"]}'), (2, '{"id": "1"}'), (3, '{"id": 1, "flags": ["x"]}'),
            (4, '{"id":'), (5, None), (6, '{"flags": []}')]
    df = spark.createDataFrame(docs, "k int, doc string")
    bad = {r.k: r.problem for r in json_checks.json_schema_violations(df, "doc", schema).collect()}
    assert bad == {2: "schema_violation", 3: "schema_violation", 4: "invalid_json",
                   6: "schema_violation"}
    paths = {(r.path, r.json_type): r.documents
             for r in json_checks.infer_json_schema(df, "doc").collect()}
    assert paths[("$.id", "integer")] == 2 and paths[("$.id", "string")] == 1
    assert paths[("$.flags[*]", "string")] == 2
    assert json_checks.infer_json_schema(df, "doc", mode="strict").count() == 0


def test_python_check_result_kinds(spark):
    df = spark.range(5)
    assert json_checks.python_check(df, lambda d: d.filter("id > 2"), "c").first().failures == 2
    assert json_checks.python_check(df, lambda d: True, "c").first().failures == 0
    assert json_checks.python_check(df, lambda d: False, "c").first().failures == 1


def test_upsert_twice_changes_nothing(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "id string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "id string, v int")
    once = sinks.upsert(target, updates, "id")
    twice = sinks.upsert(once, updates, "id")
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_delete_and_insert_drops_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "orphan")], "k int, v string")
    rows = spark.createDataFrame([(1, "new")], "k int, v string")
    out = sorted(tuple(r) for r in sinks.delete_and_insert(target, rows, "k").collect())
    assert out == [(1, "new"), (2, "keep")]


def test_sync_by_hash_round_trip(spark):
    stored = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "k int, v string")
    incoming = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "d")], "k int, v string")
    changes = sinks.sync_by_hash(stored, incoming)
    got = sorted((r.action, r.k) for r in changes.collect())
    assert got == [("delete", 2), ("insert", 2), ("insert", 4)]
    applied = sinks.apply_changes(stored, changes)
    assert sorted(applied.collect(), key=str) == sorted(incoming.collect(), key=str)


def test_sequential_gap_checks(spark):
    from tidemark.operators.time_checks import sequential_gaps, monotonic_violations
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 4), (2, 1), (None, 5), (2, None)],
                               "o int, n int")
    got = sorted((r.o, r.n, r.previous_n) for r in sequential_gaps(df, "n", by=["o"]).collect())
    assert got == [(1, 2, 2), (1, 4, 2)]
    order = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, 9)], "t int, v int")
    bad = [(r.t, r.v) for r in monotonic_violations(order, "v", "t").collect()]
    assert sorted(bad) == [(3, 11), (4, 9)]


def test_hub_distances_match_python_haversine(spark):
    import math
    from tidemark.plans.reshaping import order_distances_to_hub
    located = spark.createDataFrame(
        [(1, "A", 48.864716, 2.349014), (2, "A", 52.379189, 4.899431), (3, "B", 0.0, 0.0)],
        "location_id bigint, city string, latitude double, longitude double")
    trucks = spark.createDataFrame([(10, "A"), (11, "B"), (12, None)],
                                   "truck_id bigint, primary_city string")
    orders = spark.createDataFrame([(100, 10, 2.0), (101, 10, 1.0), (102, 11, 3.0),
                                    (103, 12, 1.0), (104, 10, None)],
                                   "order_id bigint, truck_id bigint, location_id double")

    def miles(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 3961 * math.asin(math.sqrt(h))
    got = {r.order_id: (r.hub_location_id, r.distance_km)
           for r in order_distances_to_hub(orders, trucks, located).collect()}
    assert set(got) == {100, 101, 102}
    assert got[100][0] == 1
    assert math.isclose(got[100][1], miles(52.379189, 4.899431, 48.864716, 2.349014) * 1.60934)
    assert got[101][1] == 0.0 and got[102] == (3, 0.0)


def test_model_runs_are_ranked_and_flagged_per_day(spark):
    from tidemark.operators.history import job_run_results, model_run_results
    t = dt.datetime
    runs = spark.createDataFrame(
        [("r1", "m", t(2024, 1, 1, 1)), ("r2", "m", t(2024, 1, 1, 5)), ("r3", "m", t(2024, 1, 2, 3)),
         ("r4", "n", t(2024, 1, 1, 2))], "run_id string, model_id string, started_at timestamp_ntz")
    models = spark.createDataFrame([("m", "orders"), ("n", "menu")], "model_id string, name string")
    out = {r.run_id: r for r in model_run_results(runs, models).collect()}
    assert [out[k].recency_rank for k in ("r3", "r2", "r1", "r4")] == [1, 2, 3, 1]
    assert out["r1"].is_the_first_invocation_of_the_day and not out["r1"].is_the_last_invocation_of_the_day
    assert out["r2"].is_the_last_invocation_of_the_day and out["r3"].is_the_first_invocation_of_the_day
    steps = spark.createDataFrame([("j", t(2024, 1, 1, 1), t(2024, 1, 1, 1, 30)),
                                   ("j", t(2024, 1, 1, 2), t(2024, 1, 1, 3))],
                                  "job_run_id string, started_at timestamp_ntz, finished_at timestamp_ntz")
    job = job_run_results(steps).first()
    assert job.job_run_execution_time == 7200.0 and job.steps == 2


def test_aggregate_checks_on_null_and_empty_input(spark):
    from tidemark.operators import aggregate_checks as agg
    nulls = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (3, "a"), (3, "b")],
                                  "g int, v string")
    assert agg.unique_share(nulls.filter("v is null"), "v").first().proportion == 1.0
    assert [r.g for r in agg.groups_without_values(nulls, "v", ["g"]).collect()] == [1]
    assert agg.groups_without_values(nulls.filter("v is null"), "v").count() == 1
    assert agg.groups_without_values(nulls.filter("g > 9"), "v").count() == 1
    assert [(r.g, r.only_value) for r in agg.constant_groups(nulls, "v", ["g"]).collect()] == \
        [(2, "a")]
    stats = agg.statistic_out_of_bounds(
        spark.createDataFrame([(1, None), (2, 5.0)], "g int, x double"), "x", "mean", ["g"], 6)
    assert [r.g for r in stats.collect()] == [2]
