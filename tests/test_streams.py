"""Streams whose rows arrive in several files, late and out of order."""

import datetime as dt
import json
from decimal import Decimal

from tidemark.streaming import deliveries, ingest, sessions

MORNING = dt.datetime(2024, 4, 1, 8)
CARD = ("transaction_id bigint, customer_id bigint, terminal_id bigint, tx_datetime timestamp_ntz, "
        "tx_amount decimal(18,2), tx_time_seconds bigint, tx_time_days int, tx_fraud int, "
        "tx_fraud_scenario int")


def deliver(spark, folder: str, table: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet")


def use(number: int, minutes: float, terminal: int = 1) -> tuple:
    at = MORNING + dt.timedelta(minutes=minutes)
    return number, 7, terminal, at, Decimal(10), 0, 0, 0, 0


def test_a_late_transaction_joins_two_sessions(spark, tmp_path):
    deliver(spark, str(tmp_path), "card_transactions",
            [use(1, 0), use(2, 70, 2), use(2, 70, 2), use(3, 300)], CARD)
    first = sorted(sessions.run_stream_card_sessions(spark, str(tmp_path)).collect())
    assert [(r.transactions, r.terminals, r.amount) for r in first] == [
        (1, 1, 10), (1, 1, 10), (1, 1, 10)]
    # One row links the first two sessions, another is exactly an hour after the last one.
    deliver(spark, str(tmp_path), "card_transactions", [use(4, 10), use(5, 360, 3), use(1, 0)], CARD)
    second = sorted(sessions.run_stream_card_sessions(spark, str(tmp_path)).collect())
    assert [(r.session_start, r.transactions, r.terminals) for r in second] == [
        (MORNING, 3, 2), (MORNING + dt.timedelta(hours=5), 2, 2)]
    # Nothing new arrived: nothing is counted again.
    assert sorted(sessions.run_stream_card_sessions(spark, str(tmp_path)).collect()) == second


def test_rows_behind_the_watermark_leave_the_state(spark, tmp_path):
    progress = []
    deliver(spark, str(tmp_path), "card_transactions", [use(i, 60 * i) for i in range(100)], CARD)
    for day in (10, 20):
        deliver(spark, str(tmp_path), "card_transactions",
                [use(1000 + day, 1440 * day), use(2000 + day, 0)], CARD)
    stream = ingest.stream_table(spark, str(tmp_path), "card_transactions", max_files_per_trigger=1)
    query = (sessions.hourly_use(stream, "2 days").writeStream.outputMode("update")
             .foreachBatch(lambda batch, _: batch.count()).trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/progress").start())
    query.awaitTermination()
    for step in query.recentProgress:
        progress.append([s["numRowsTotal"] for s in json.loads(step.json)["stateOperators"]])
    assert max(max(p) for p in progress) >= 100 and max(progress[-1]) <= 2


def test_watermarks_keep_rows_in_time(spark, sf001):
    for table, totals in (("order_header", ingest.hourly_truck_orders),
                          ("card_transactions", ingest.terminal_daily_fraud)):
        rows = spark.read.schema(ingest.declared_schema(table)).parquet(f"{sf001}/{table}.parquet")
        assert totals(rows, "1 day").exceptAll(totals(rows)).count() == 0
        assert totals(rows).exceptAll(totals(rows, "1 day")).count() == 0


RUN = ("model_run_id bigint, run_id bigint, project_id bigint, model_name string, status string, "
       "started_at timestamp_ntz, ended_at timestamp_ntz, message string, owners array<string>, "
       "tags array<string>")
LOAD = ("load_id bigint, project_id bigint, table_name string, loaded_at timestamp_ntz, "
        "status string, row_count bigint")


def test_runs_meet_loads_whichever_arrives_first(spark, tmp_path):
    folder, hour = str(tmp_path), dt.timedelta(hours=1)

    def run(number: int, at: dt.datetime) -> tuple:
        return number, 1, 1, "raw_truck", "success", at, None, None, None, None

    def matches() -> list:
        found = deliveries.run_stream_staging_run_loads(spark, folder)
        return sorted((r.model_run_id, r.load_id or 0) for r in found.collect())

    deliver(spark, folder, "run_log", [run(1, MORNING), run(2, MORNING + 30 * hour)], RUN)
    deliver(spark, folder, "source_loads", [(11, 1, "truck", MORNING - hour, "Success", 5),
                                            (12, 1, "truck", MORNING, "failed", None)], LOAD)
    assert matches() == [(1, 11), (2, 0)]
    deliver(spark, folder, "source_loads", [
        (13, 1, "truck", MORNING + 6 * hour, "success", 5),  # exactly a day before the second run
        (14, 1, "truck", MORNING + 7 * hour, "success", 5),
        (15, 2, "truck", MORNING + 7 * hour, "success", 5)], LOAD)
    deliver(spark, folder, "run_log", [run(3, MORNING - hour), run(1, MORNING)], RUN)
    assert matches() == [(1, 11), (2, 14), (3, 11)]
