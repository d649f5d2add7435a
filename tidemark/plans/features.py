"""Card-fraud features: transaction flags, customer spending and terminal risk.

Trailing-window features are computed on aggregates per entity and time with
``rangeBetween`` frames over a day number, so idle days need no dense
entity x day grid: a missing day is simply absent from the frame.  Each
``add_*`` function attaches its columns to every transaction row, which
lets the wide feature table chain them without joining rows to rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.sources.sinks import publish_table
from tidemark.sources.tables import read_table

DEFAULT_LOAD_TIME = _dt.datetime(2024, 10, 1)
_DAY = "_day_no"


def _day_number(ts: str) -> F.Column:
    return F.unix_date(F.to_date(F.col(ts)))


def _sum_over_days(column: str, entity: str, first: int, last: int) -> F.Column:
    """Sum of ``column`` over the entity's rows from ``first`` to ``last`` days ago.

    It is the difference of two running totals, which read each row once.  A frame that
    slides would be added up anew for every row.
    """
    def until(days_ago: int) -> F.Column:
        return F.coalesce(F.sum(column).over(
            Window.partitionBy(entity).orderBy(_DAY).rangeBetween(
                Window.unboundedPreceding, -days_ago)), F.lit(0))

    return until(last) - until(first + 1)


def transaction_features(tx: DataFrame, as_of: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Event timestamp, load time, and weekend (Sat/Sun) and night (<06h, >20h) flags."""
    hour = F.hour("tx_datetime")
    return tx.select(
        "transaction_id", "customer_id", "terminal_id", "tx_datetime",
        F.col("tx_datetime").alias("event_timestamp"),
        ntz(as_of).alias("ct_datetime"),
        "tx_amount", "tx_time_seconds", "tx_time_days", "tx_fraud", "tx_fraud_scenario",
        F.when(F.dayofweek("tx_datetime").isin(1, 7), 1).otherwise(0).alias("tx_during_weekend"),
        F.when((hour < 6) | (hour > 20), 1).otherwise(0).alias("tx_during_night"))


_MINUTE = "_minute_of_day"


def add_customer_spending_features(tx: DataFrame, windows: tuple[int, ...] = (1, 7, 30),
                                   entity: str = "customer_id", ts: str = "tx_datetime",
                                   amount: str = "tx_amount") -> DataFrame:
    """Per transaction: count, total and average amount over the previous N days
    plus the same day up to and including this transaction.

    Earlier days count only positive amounts while the same day counts every
    row; rows at the same instant see each other (RANGE frame).  NULL amounts
    add 0.

    A running window over a whole entity-day would put a hot entity's day in one
    task.  Rows see each other only within their minute; all earlier minutes and
    days come from one per-minute table, at most 1,440 rows per entity and day.
    """
    amt = F.coalesce(F.col(amount), F.lit(0))
    keys = [entity, _DAY, _MINUTE]
    rows = tx.withColumns({_DAY: _day_number(ts),
                           _MINUTE: (F.hour(ts) * 60 + F.minute(ts)).cast("int")})
    minutes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(amt).alias("_a"),
                                      F.count_if(F.col(amount) > 0).alias("_pos"))
    today = (Window.partitionBy(entity, _DAY).orderBy(_MINUTE)
             .rowsBetween(Window.unboundedPreceding, -1))
    earlier = [F.sum("_n").over(today).alias("_cnt_0"), F.sum("_a").over(today).alias("_amt_0")]
    for n in windows:
        earlier += [_sum_over_days("_pos", entity, n, 1).alias(f"_cnt_{n}"),
                    _sum_over_days("_a", entity, n, 1).alias(f"_amt_{n}")]
    # All windows read the minutes in this one order.
    minutes = (minutes.repartition(entity).sortWithinPartitions(*keys)
               .select(*keys, *earlier))
    within = Window.partitionBy(*keys).orderBy(ts).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumns({"_cnt": F.count(F.lit(1)).over(within),
                            "_amt": F.sum(amt).over(within)}).join(minutes, keys, "left")

    def total(kind: str, n: int) -> F.Column:
        return (F.coalesce(F.col(f"_{kind}_{n}"), F.lit(0))
                + F.coalesce(F.col(f"_{kind}_0"), F.lit(0)) + F.col(f"_{kind}"))

    features = []
    for n in windows:
        cnt, tot = total("cnt", n), total("amt", n).cast("decimal(28,2)")
        features += [cnt.cast("bigint").alias(f"cust_cnt_tx_{n}"),
                     tot.alias(f"cust_tot_amount_{n}"),
                     F.try_divide(tot.cast("double"), cnt.cast("double"))
                     .alias(f"cust_avg_amount_{n}")]
    return out.select(*tx.columns, *features)


def add_terminal_risk_features(tx: DataFrame, delay: int = 7,
                               windows: tuple[int, ...] = (1, 7, 30),
                               entity: str = "terminal_id", ts: str = "tx_datetime",
                               label: str = "tx_fraud",
                               seven_day_uses_one_day_frame: bool = False) -> DataFrame:
    """Per transaction: the terminal's volume and fraud rate over days
    ``d-(delay+N)`` to ``d-(delay+1)``, because fraud labels arrive late.

    The rate is 0 without fraud.  On the first date of the data every volume
    is NULL.  ``seven_day_uses_one_day_frame`` reproduces an earlier
    definition in which the 7-day features reused the 1-day frame.
    """
    day = _day_number(ts)
    first_day = tx.select(F.min(day)).scalar()
    daily = (tx.groupBy(entity, day.alias(_DAY))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_f")))
    cols = [daily[entity], daily[_DAY]]
    for n in windows:
        frame_n = 1 if (seven_day_uses_one_day_frame and n == 7) else n
        nb = _sum_over_days("_n", entity, delay + frame_n, delay + 1)
        fraud = _sum_over_days("_f", entity, delay + frame_n, delay + 1)
        cols += [F.when(F.col(_DAY) == first_day, F.lit(None)).otherwise(nb).cast("bigint")
                 .alias(f"nb_tx_window_{n}"),
                 F.when(fraud > 0, fraud.cast("double") / nb.cast("double"))
                 .otherwise(F.lit(0.0)).alias(f"term_risk_{n}")]
    daily = daily.select(*cols)
    features = [c for c in daily.columns if c not in (entity, _DAY)]
    return (tx.withColumn(_DAY, day).join(daily, [entity, _DAY], "left")
            .select(*tx.columns, *features))


CUSTOMER_FEATURES = [f"cust_{m}_{n}" for n in (1, 7, 30)
                     for m in ("cnt_tx", "tot_amount", "avg_amount")]
TERMINAL_FEATURES = [f"{m}_{n}" for n in (1, 7, 30) for m in ("nb_tx_window", "term_risk")]


def fraud_feature_table(tx: DataFrame, as_of: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Transaction, customer and terminal features side by side, one row per transaction."""
    wide = add_customer_spending_features(add_terminal_risk_features(
        transaction_features(tx, as_of)))
    return wide.select("transaction_id", "customer_id", "terminal_id", "tx_datetime",
                       "tx_amount", "tx_fraud", "tx_during_weekend", "tx_during_night",
                       *CUSTOMER_FEATURES, *TERMINAL_FEATURES)


def run_transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_table(transaction_features(read_table(spark, tables_dir, "card_transactions")),
                         "transaction_features")


def run_customer_spending_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_table(spark, tables_dir, "card_transactions")
    out = add_customer_spending_features(tx).select(
        "customer_id", F.col("tx_datetime").alias("event_timestamp"), *CUSTOMER_FEATURES)
    return publish_table(out, "customer_spending_features")


def run_terminal_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_table(spark, tables_dir, "card_transactions")
    out = add_terminal_risk_features(tx).select(
        "terminal_id", F.col("tx_datetime").alias("event_timestamp"), *TERMINAL_FEATURES)
    return publish_table(out, "terminal_risk_features")


def run_fraud_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_table(spark, tables_dir, "card_transactions")
    return publish_table(fraud_feature_table(tx), "fraud_feature_table")


# Reference SQL (DuckDB dialect) for the fraud features, written in the dense
# entity x day grid form: every customer or terminal gets a row for every date
# of the data, idle days count zero, and trailing windows are sums over the grid.
TRANSACTION_FEATURES_SQL = """
SELECT transaction_id, customer_id, terminal_id, tx_datetime, tx_datetime AS event_timestamp,
       TIMESTAMP '2024-10-01 00:00:00' AS ct_datetime, tx_amount, tx_time_seconds,
       tx_time_days, tx_fraud, tx_fraud_scenario,
       CASE WHEN dayofweek(tx_datetime) IN (0, 6) THEN 1 ELSE 0 END AS tx_during_weekend,
       CASE WHEN hour(tx_datetime) < 6 OR hour(tx_datetime) > 20 THEN 1 ELSE 0 END
         AS tx_during_night
FROM card_transactions
"""

CUSTOMER_SPENDING_FEATURES_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(
    (SELECT MIN(CAST(tx_datetime AS DATE)) FROM card_transactions),
    (SELECT MAX(CAST(tx_datetime AS DATE)) FROM card_transactions), INTERVAL 1 DAY) g(d)),
grid AS (
  SELECT c.customer_id, days.day
  FROM (SELECT DISTINCT customer_id FROM card_transactions) c CROSS JOIN days),
daily AS (
  SELECT g.customer_id, g.day,
         COUNT(t.transaction_id) FILTER (WHERE t.tx_amount > 0) AS n,
         COALESCE(SUM(t.tx_amount), 0) AS amt
  FROM card_transactions t RIGHT JOIN grid g
    ON t.customer_id = g.customer_id AND CAST(t.tx_datetime AS DATE) = g.day
  GROUP BY g.customer_id, g.day),
prior AS (
  SELECT customer_id, day,
    SUM(n) OVER w1 AS n1, SUM(amt) OVER w1 AS a1,
    SUM(n) OVER w7 AS n7, SUM(amt) OVER w7 AS a7,
    SUM(n) OVER w30 AS n30, SUM(amt) OVER w30 AS a30
  FROM daily
  WINDOW w1 AS (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
same_day AS (
  SELECT t.customer_id, t.tx_datetime, CAST(t.tx_datetime AS DATE) AS day,
    COUNT(*) OVER s AS sn, SUM(COALESCE(t.tx_amount, 0)) OVER s AS sa
  FROM card_transactions t
  WINDOW s AS (PARTITION BY t.customer_id, CAST(t.tx_datetime AS DATE) ORDER BY t.tx_datetime
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT s.customer_id, s.tx_datetime AS event_timestamp,
  COALESCE(r.n1, 0) + s.sn AS cust_cnt_tx_1,
  CAST(COALESCE(r.a1, 0) + s.sa AS DECIMAL(28,2)) AS cust_tot_amount_1,
  CAST(COALESCE(r.a1, 0) + s.sa AS DOUBLE) / (COALESCE(r.n1, 0) + s.sn) AS cust_avg_amount_1,
  COALESCE(r.n7, 0) + s.sn AS cust_cnt_tx_7,
  CAST(COALESCE(r.a7, 0) + s.sa AS DECIMAL(28,2)) AS cust_tot_amount_7,
  CAST(COALESCE(r.a7, 0) + s.sa AS DOUBLE) / (COALESCE(r.n7, 0) + s.sn) AS cust_avg_amount_7,
  COALESCE(r.n30, 0) + s.sn AS cust_cnt_tx_30,
  CAST(COALESCE(r.a30, 0) + s.sa AS DECIMAL(28,2)) AS cust_tot_amount_30,
  CAST(COALESCE(r.a30, 0) + s.sa AS DOUBLE) / (COALESCE(r.n30, 0) + s.sn) AS cust_avg_amount_30
FROM same_day s JOIN prior r ON s.customer_id = r.customer_id AND s.day = r.day
"""

TERMINAL_RISK_FEATURES_SQL = """
WITH bounds AS (
  SELECT MIN(CAST(tx_datetime AS DATE)) AS lo, MAX(CAST(tx_datetime AS DATE)) AS hi
  FROM card_transactions),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series((SELECT lo - 37 FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 DAY) g(d)),
grid AS (
  SELECT k.terminal_id, days.day
  FROM (SELECT DISTINCT terminal_id FROM card_transactions) k CROSS JOIN days),
daily AS (
  SELECT g.terminal_id, g.day, COUNT(t.transaction_id) AS n, COALESCE(SUM(t.tx_fraud), 0) AS f
  FROM card_transactions t RIGHT JOIN grid g
    ON t.terminal_id = g.terminal_id AND CAST(t.tx_datetime AS DATE) = g.day
  GROUP BY g.terminal_id, g.day),
w AS (
  SELECT terminal_id, day,
    SUM(n) OVER w1 AS n1, SUM(f) OVER w1 AS f1, SUM(n) OVER w7 AS n7, SUM(f) OVER w7 AS f7,
    SUM(n) OVER w30 AS n30, SUM(f) OVER w30 AS f30
  FROM daily
  WINDOW w1 AS (PARTITION BY terminal_id ORDER BY day ROWS BETWEEN 8 PRECEDING AND 8 PRECEDING),
         w7 AS (PARTITION BY terminal_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 8 PRECEDING),
         w30 AS (PARTITION BY terminal_id ORDER BY day ROWS BETWEEN 37 PRECEDING AND 8 PRECEDING))
SELECT t.terminal_id, t.tx_datetime AS event_timestamp,
  CASE WHEN w.day = b.lo THEN NULL ELSE w.n1 END AS nb_tx_window_1,
  CASE WHEN w.f1 > 0 THEN CAST(w.f1 AS DOUBLE) / w.n1 ELSE 0.0 END AS term_risk_1,
  CASE WHEN w.day = b.lo THEN NULL ELSE w.n7 END AS nb_tx_window_7,
  CASE WHEN w.f7 > 0 THEN CAST(w.f7 AS DOUBLE) / w.n7 ELSE 0.0 END AS term_risk_7,
  CASE WHEN w.day = b.lo THEN NULL ELSE w.n30 END AS nb_tx_window_30,
  CASE WHEN w.f30 > 0 THEN CAST(w.f30 AS DOUBLE) / w.n30 ELSE 0.0 END AS term_risk_30
FROM card_transactions t
JOIN w ON t.terminal_id = w.terminal_id AND CAST(t.tx_datetime AS DATE) = w.day
CROSS JOIN bounds b
"""


def amounts_beside_median(transactions: DataFrame) -> DataFrame:
    """Each transaction with its customer's exact median amount and its ratio to it.

    Amounts are counted per customer and distinct value, and the middle is found by
    running totals over the sorted values, so a customer's amounts need not fit in
    memory.  Copies of a transaction count once.
    """
    rows = transactions.dropDuplicates(["transaction_id"]).select(
        "transaction_id", "customer_id", "tx_amount")
    values = rows.filter("tx_amount IS NOT NULL").groupBy("customer_id", "tx_amount").agg(
        F.count("*").alias("n"))
    customer = Window.partitionBy("customer_id")
    ranked = values.withColumns({"upto": F.sum("n").over(customer.orderBy("tx_amount")),
                                 "total": F.sum("n").over(customer)})
    # The middle value, or both middle ones of an even number.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    amount = F.col("tx_amount").cast("double")
    medians = ranked.groupBy(F.col("customer_id").alias("of")).agg(
        ((F.min(F.when(F.col("upto") >= low, amount))
          + F.min(F.when(F.col("upto") >= high, amount))) / 2).alias("customer_median"))
    return rows.join(medians, F.col("customer_id").eqNullSafe(F.col("of")), "left").select(
        "transaction_id", "customer_id", "tx_amount", "customer_median",
        F.try_divide(amount, F.col("customer_median")).alias("amount_ratio"))


def run_card_amount_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amounts_beside_median(read_table(spark, tables_dir, "card_transactions"))


CARD_AMOUNT_VS_MEDIAN_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM card_transactions),
m AS (SELECT customer_id, median(CAST(tx_amount AS DOUBLE)) AS med FROM t GROUP BY 1)
SELECT transaction_id, t.customer_id, tx_amount, med,
       CASE WHEN med <> 0 THEN CAST(tx_amount AS DOUBLE) / med END
FROM t JOIN m ON t.customer_id IS NOT DISTINCT FROM m.customer_id"""


def daily_activity(df: DataFrame, entity: str, ts: str,
                   measures: dict[str, F.Column]) -> DataFrame:
    """Daily aggregates per entity, one row for each day with a row of ``df``."""
    return (df.groupBy(entity, F.to_date(ts).alias("day"))
            .agg(*[expr.alias(name) for name, expr in measures.items()]))


def run_customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card customer and active day: transactions with a positive amount and
    the amount spent."""
    tx = read_table(spark, tables_dir, "card_transactions")
    return daily_activity(tx, "customer_id", "tx_datetime", {
        "tx_count": F.count_if(F.col("tx_amount") > 0),
        "tx_amount": F.sum(F.coalesce(F.col("tx_amount"), F.lit(0)))})


CUSTOMER_DAILY_ACTIVITY_SQL = """
SELECT customer_id, CAST(tx_datetime AS DATE) AS day,
       COUNT(*) FILTER (WHERE tx_amount > 0) AS tx_count,
       SUM(COALESCE(tx_amount, 0)) AS tx_amount
FROM card_transactions GROUP BY 1, 2
"""


FRAUD_FEATURE_TABLE_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM card_transactions),
cust AS (""" + CUSTOMER_SPENDING_FEATURES_SQL.replace(
    "FROM card_transactions t\n  WINDOW s", "FROM t\n  WINDOW s").replace(
    "SELECT t.customer_id, t.tx_datetime,", "SELECT t.rid, t.customer_id, t.tx_datetime,").replace(
    "SELECT s.customer_id, s.tx_datetime AS event_timestamp,",
    "SELECT s.rid, s.customer_id, s.tx_datetime AS event_timestamp,") + """),
term AS (""" + TERMINAL_RISK_FEATURES_SQL.replace(
    "SELECT t.terminal_id, t.tx_datetime AS event_timestamp,",
    "SELECT t.rid, t.terminal_id, t.tx_datetime AS event_timestamp,").replace(
    "FROM card_transactions t\nJOIN w", "FROM t\nJOIN w") + """)
SELECT t.transaction_id, t.customer_id, t.terminal_id, t.tx_datetime, t.tx_amount, t.tx_fraud,
       CASE WHEN dayofweek(t.tx_datetime) IN (0, 6) THEN 1 ELSE 0 END AS tx_during_weekend,
       CASE WHEN hour(t.tx_datetime) < 6 OR hour(t.tx_datetime) > 20 THEN 1 ELSE 0 END
         AS tx_during_night,
       cust.cust_cnt_tx_1, cust.cust_tot_amount_1, cust.cust_avg_amount_1,
       cust.cust_cnt_tx_7, cust.cust_tot_amount_7, cust.cust_avg_amount_7,
       cust.cust_cnt_tx_30, cust.cust_tot_amount_30, cust.cust_avg_amount_30,
       term.nb_tx_window_1, term.term_risk_1, term.nb_tx_window_7, term.term_risk_7,
       term.nb_tx_window_30, term.term_risk_30
FROM t JOIN cust USING (rid) JOIN term USING (rid)"""
