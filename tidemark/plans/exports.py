"""Extracts of recent rows for downstream systems."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.reshape import deduplicate
from tidemark.operators.row_checks import _where
from tidemark.sources.sinks import export_csv
from tidemark.sources.tables import read_table


def recent_rows(df: DataFrame, ts: str, until: _dt.datetime, days_back: int = 7,
                since: _dt.datetime | None = None, dedup_key: list[str] | None = None,
                where=None, deprecated_columns: list[str] | None = None) -> DataFrame:
    """Rows with ``since < ts <= until`` (``since`` defaults to ``until - days_back``),
    optionally only the latest row per key, without deprecated columns."""
    since = since or until - _dt.timedelta(days=days_back)
    rows = _where(df, where).filter(
        (F.col(ts) > ntz(since))
        & (F.col(ts) <= ntz(until)))
    if dedup_key:
        rows = deduplicate(rows, dedup_key, [F.col(ts).desc()])
    return rows.drop(*(deprecated_columns or []))


def run_export_recent_transactions(spark: SparkSession, tables_dir: str,
                                   until: _dt.datetime = _dt.datetime(2024, 10, 1),
                                   days_back: int = 7) -> DataFrame:
    """Write the last week of card transactions (one row per id) as CSV and
    return the exported rows as read back from the files."""
    rows = recent_rows(read_table(spark, tables_dir, "card_transactions"), "tx_datetime",
                       until, days_back, dedup_key=["transaction_id"])
    _, exported = export_csv(rows, "recent_transactions")
    return exported


# Reference SQL (DuckDB dialect) of the exported rows.
EXPORT_RECENT_TRANSACTIONS_SQL = """
SELECT * FROM card_transactions
WHERE tx_datetime > TIMESTAMP '2024-09-24 00:00:00' AND tx_datetime <= TIMESTAMP '2024-10-01'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime DESC) = 1"""

ORACLE_CASES = [("export_recent_transactions", run_export_recent_transactions,
                 EXPORT_RECENT_TRANSACTIONS_SQL)]
