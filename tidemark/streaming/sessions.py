"""Sessions of card use, kept up to date while transactions stream in.

Transactions of one clock hour lie less than an hour apart, so they always share a
session.  The stream therefore keeps one piece per customer and hour, whatever order
rows arrive in, and a busy customer is spread over many pieces.  Sessions are pieces
joined wherever the pause between them is short enough: a late row that adds or widens
a piece links its neighbours by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import publish_table
from tidemark.streaming.ingest import (run_aggregation, stream_table, tumbling,
                                       with_watermark)

MAX_DELAY = "400 days"


def hourly_use(transactions: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """First and last use, transactions, terminals and amount per customer and clock hour.

    Copies of a transaction count once.  A row more than ``max_delay`` behind the newest
    one may be left out; state that old is dropped.
    """
    unique = with_watermark(transactions, "tx_datetime", max_delay).dropDuplicates(
        ["transaction_id", "_event"])
    hour, start, _ = tumbling("tx_datetime", "1 hour", max_delay)
    return (unique.groupBy("customer_id", hour)
            .agg(F.min("tx_datetime").alias("first"), F.max("tx_datetime").alias("last"),
                 F.count("*").alias("transactions"),
                 F.collect_set("terminal_id").alias("terminals"),
                 F.sum("tx_amount").alias("amount"))
            .select("customer_id", start.alias("hour"), "first", "last",
                    "transactions", "terminals", "amount"))


def join_pieces(pieces: DataFrame, pause: str = "60 minutes") -> DataFrame:
    """Sessions out of hourly pieces with at most ``pause``, an hour or more, between them."""
    customer = Window.partitionBy("customer_id").orderBy("hour")
    begins = F.col("first") > F.lag("last").over(customer) + F.expr(f"INTERVAL {pause}")
    numbered = pieces.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("begins").over(customer))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("transactions").alias("transactions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("terminals")))).cast("bigint")
        .alias("terminals"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")).drop("session")


def run_stream_card_sessions(spark: SparkSession, tables_dir: str, max_delay: str = MAX_DELAY
                             ) -> DataFrame:
    """Bring the hourly pieces up to date and publish the sessions as ``card_sessions``."""
    transactions = stream_table(spark, tables_dir, "card_transactions")
    pieces = run_aggregation(hourly_use(transactions, max_delay), "card_use_by_hour", tables_dir,
                             ["customer_id", "hour"])
    return publish_table(join_pieces(pieces), "card_sessions")


STREAM_CARD_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM card_transactions),
b AS (SELECT *, CASE WHEN tx_datetime <= lag(tx_datetime) OVER w + INTERVAL 60 MINUTE
                     THEN 0 ELSE 1 END AS begins
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY tx_datetime)),
s AS (SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS n FROM b)
SELECT customer_id, MIN(tx_datetime), MAX(tx_datetime), COUNT(*), COUNT(DISTINCT terminal_id),
       COALESCE(SUM(tx_amount), 0)
FROM s GROUP BY customer_id, n"""
