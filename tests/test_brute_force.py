"""Jobs without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

from tidemark.functions import calendar as cal
from tidemark.plans import governance, quality, reshaping
from tidemark.sources.tables import read_table

FLAGS = ["is_dairy_free_flag", "is_gluten_free_flag", "is_healthy_flag", "is_nut_free_flag"]


def _menu_problem(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return "invalid_json"

    def ok():
        if not isinstance(doc, dict):
            return False
        if "menu_item_id" not in doc or "menu_item_health_metrics" not in doc:
            return False
        mid = doc["menu_item_id"]
        if not (isinstance(mid, int) and not isinstance(mid, bool)):
            return False
        items = doc["menu_item_health_metrics"]
        if not isinstance(items, list):
            return False
        for item in items:
            if not isinstance(item, dict):
                return False
            if any(k not in item for k in ["ingredients", *FLAGS]):
                return False
            ing = item["ingredients"]
            if not isinstance(ing, list) or not all(isinstance(x, str) for x in ing):
                return False
            if any(item[f] not in ("Y", "N") for f in FLAGS):
                return False
        return True
    return None if ok() else "schema_violation"


def test_menu_json_validation_matches_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        menu = pq.read_table(f"{tables}/menu.parquet").to_pylist()
        want = {(r["menu_id"], p) for r in menu
                if (p := _menu_problem(r["menu_item_health_metrics_obj"])) is not None}
        got = {(r.menu_id, r.problem)
               for r in governance.run_menu_health_json_violations(spark, tables).collect()}
        assert got == want


def _types(value, path, out):
    if value is None:
        t = "null"
    elif isinstance(value, bool):
        t = "boolean"
    elif isinstance(value, int):
        t = "integer"
    elif isinstance(value, float):
        t = "number"
    elif isinstance(value, str):
        t = "string"
    elif isinstance(value, list):
        t = "array"
    else:
        t = "object"
    out.add((path, t))
    if isinstance(value, dict):
        for k, v in value.items():
            _types(v, f"{path}.{k}", out)
    elif isinstance(value, list):
        for v in value:
            _types(v, f"{path}[*]", out)


def test_json_structure_matches_python(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts: dict = {}
    for r in pq.read_table(f"{tables}/menu.parquet").to_pylist():
        text = r["menu_item_health_metrics_obj"]
        if text is None or not text.strip():
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        found: set = set()
        _types(doc, "$", found)
        for key in found:
            counts[key] = counts.get(key, 0) + 1
    got = {(r.path, r.json_type): r.documents
           for r in governance.run_infer_json_schema(spark, tables).collect()}
    assert got == counts


def test_failure_samples_are_violating_rows(spark, sf001):
    samples = {r.check_name: r for r in quality.run_failure_samples(spark, sf001).collect()}
    from tidemark.sources.tables import Tables
    t = Tables(spark, sf001)
    checks = {"values_outside_set": quality.currency_outside_set_rows(t),
              "non_positive_amounts": quality.non_positive_amount_rows(t),
              "out_of_range_values": quality.out_of_range_rows(t),
              "future_order_rows": quality.future_order_rows(t),
              "empty_string_rows": quality.empty_first_name_rows(t)}
    for name, violations in checks.items():
        rows = violations.toJSON().collect()
        assert samples[name].sample_count == min(5, len(rows)) == len(samples[name].samples)
        parsed = {json.dumps(json.loads(x), sort_keys=True) for x in rows}
        assert all(json.dumps(json.loads(s), sort_keys=True) in parsed
                   for s in samples[name].samples)


def test_date_dimension_matches_python_calendar(spark):
    start, end = dt.date(2019, 12, 20), dt.date(2021, 1, 10)
    rows = {r.date_day: r for r in cal.date_dimension(cal.days_between(spark, start, end)).collect()}
    d = start
    while d <= end:
        r = rows[d]
        iso_year, iso_week, iso_dow = d.isocalendar()
        sunday = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        monday = d - dt.timedelta(days=d.weekday())
        q = (d.month - 1) // 3 + 1
        q_start = dt.date(d.year, 3 * q - 2, 1)
        q_end = (dt.date(d.year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1))
        assert r.day_of_week == (d.isoweekday() % 7) + 1 and r.day_of_week_iso == iso_dow
        assert r.week_start_date == sunday and r.week_end_date == sunday + dt.timedelta(days=6)
        assert r.iso_week_start_date == monday and r.iso_week_of_year == iso_week
        assert r.iso_year_week == f"{iso_year}-W{iso_week:02d}"
        assert (r.quarter_of_year, r.quarter_start_date, r.quarter_end_date) == (q, q_start, q_end)
        assert r.prior_year_over_year_date_day == d - dt.timedelta(days=364)
        assert r.day_of_week_name == d.strftime("%A") and r.month_name == d.strftime("%B")
        d += dt.timedelta(days=1)


def test_order_date_dimension_covers_first_to_last_order(spark, sf001):
    dim = reshaping.run_date_dimension(spark, sf001)
    days = [r.date_day for r in dim.select("date_day").collect()]
    ts = [r["order_ts"] for r in pq.read_table(f"{sf001}/order_header.parquet",
                                               columns=["order_ts"]).to_pylist()
          if r["order_ts"] is not None]
    lo, hi = min(ts).date(), max(ts).date()
    assert min(days) == lo and max(days) == hi and len(days) == (hi - lo).days + 1


def test_previous_row_does_not_depend_on_columns_read_or_reuse(spark, data_root):
    """Differences along transaction time, over 64 ranges, against a plain sort."""
    from tidemark.operators.time_checks import monotonic_violations
    tx = read_table(spark, f"{data_root}/sf0.1", "card_transactions").filter(
        "transaction_id IS NOT NULL AND tx_datetime IS NOT NULL")
    rows = sorted((r.tx_datetime, r.transaction_id) for r in
                  tx.select("tx_datetime", "transaction_id").collect())
    expected = sum(b[1] <= a[1] for a, b in zip(rows, rows[1:]))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.exchange.reuse")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        bad = monotonic_violations(tx, "transaction_id", "tx_datetime")
        assert bad.count() == expected
        assert len(bad.select("tx_amount", "terminal_id", "transaction_id").collect()) == expected
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
