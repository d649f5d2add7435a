"""Weekly drift of the fraud model's features against its training period."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.ordering import values_at_ranks
from tidemark.plans.features import FRAUD_FEATURE_TABLE_SQL, run_fraud_feature_table

WATCHED_FEATURES = ["tx_amount", "cust_cnt_tx_7", "cust_tot_amount_7", "nb_tx_window_7",
                    "term_risk_7"]
TRAINED_UNTIL = _dt.date(2024, 8, 25)
WATCHED_FROM = _dt.date(2024, 9, 2)
# Bins follow the tenths of the training period.
BINS = 10
LEAST_SHARE = 0.0001


def tenths(count: int) -> list[int]:
    """Ranks of the smallest values that 1, 2, ... 9 tenths of ``count`` values do not exceed."""
    return [-(-k * count // BINS) for k in range(1, BINS)]


def stability_index(shares: Column, baseline: Column) -> Column:
    """Sum of ``(p - q) * ln(p / q)`` over two arrays of shares, very small ones raised."""
    def term(p: Column, q: Column) -> Column:
        p, q = F.greatest(p, F.lit(LEAST_SHARE)), F.greatest(q, F.lit(LEAST_SHARE))
        return (p - q) * F.ln(p / q)

    return F.aggregate(F.zip_with(shares, baseline, term), F.lit(0.0), lambda total, x: total + x)


def feature_drift(rows: DataFrame, features: list[str], ts: str, trained_until: _dt.date,
                  watched_from: _dt.date) -> DataFrame:
    """Population stability index of each feature and week against the training period.

    Cut points are exact tenths of the training period's values; equal ones count once,
    and NULL is a bin of its own.  ``rows`` is read several times, so it should be stored.
    """
    baseline = rows.filter(F.col(ts) < ntz(trained_until))
    cuts = {c: sorted(set(v)) for c, v in values_at_ranks(baseline, features, tenths).items()}
    week = F.when(F.col(ts) >= ntz(watched_from), F.to_date(F.date_trunc("week", ts)))
    binned = [F.struct(F.lit(c).alias("feature"), F.when(
        F.col(c).isNull(), BINS).otherwise(sum((F.col(c).cast("double") > cut).cast("int")
                                               for cut in cuts[c]) if cuts[c] else F.lit(0))
        .alias("bin")) for c in features]
    counts = (rows.filter((F.col(ts) < ntz(trained_until)) | (F.col(ts) >= ntz(watched_from)))
              .select(week.alias("week_start"), F.explode(F.array(*binned)).alias("b"))
              .groupBy("b.feature", "week_start").agg(
                  F.count("*").alias("row_count"),
                  F.array(*[F.count_if(F.col("b.bin") == i) / F.count("*")
                            for i in range(BINS + 1)]).alias("shares")))
    trained = counts.filter("week_start IS NULL").select("feature", F.col("shares").alias("base"))
    nothing = F.array_repeat(F.lit(0.0), BINS + 1)
    return (counts.filter("week_start IS NOT NULL").join(trained, "feature", "left").select(
        "feature", "week_start", "row_count",
        stability_index(F.col("shares"), F.coalesce("base", nothing)).alias("psi")))


def run_fraud_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_drift(run_fraud_feature_table(spark, tables_dir), WATCHED_FEATURES,
                         "tx_datetime", TRAINED_UNTIL, WATCHED_FROM)


FRAUD_FEATURE_DRIFT_SQL = f"""
WITH wide AS ({FRAUD_FEATURE_TABLE_SQL}),
long AS (SELECT * FROM (SELECT tx_datetime, {', '.join(f'CAST({c} AS DOUBLE) AS {c}'
                                                       for c in WATCHED_FEATURES)} FROM wide)
         UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(WATCHED_FEATURES)}))),
ranked AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS r,
                  COUNT(*) OVER (PARTITION BY feature) AS n
           FROM long WHERE v IS NOT NULL AND tx_datetime < TIMESTAMP '{TRAINED_UNTIL}'),
cuts AS (SELECT DISTINCT feature AS of, v AS cut FROM ranked, generate_series(1, 9) g(k)
         WHERE r = (k * n + 9) // 10),
binned AS (SELECT feature, CASE WHEN tx_datetime >= TIMESTAMP '{WATCHED_FROM}'
                                THEN CAST(date_trunc('week', tx_datetime) AS DATE) END AS week,
                  CASE WHEN v IS NULL THEN -1 ELSE
                    (SELECT COUNT(*) FROM cuts WHERE of = feature AND cut < v) END AS bin
           FROM long WHERE tx_datetime < TIMESTAMP '{TRAINED_UNTIL}'
                        OR tx_datetime >= TIMESTAMP '{WATCHED_FROM}'),
sizes AS (SELECT feature, week, COUNT(*) AS n FROM binned GROUP BY ALL),
shares AS (SELECT s.feature, s.week, g.bin, any_value(s.n) AS n,
                  greatest(COUNT(b.feature) / any_value(s.n), 0.0001) AS p
           FROM sizes s CROSS JOIN generate_series(-1, 9) g(bin) LEFT JOIN binned b
             ON b.feature = s.feature AND b.bin = g.bin AND b.week IS NOT DISTINCT FROM s.week
           GROUP BY s.feature, s.week, g.bin)
SELECT w.feature, w.week, any_value(w.n), SUM((w.p - b.p) * ln(w.p / b.p))
FROM shares w JOIN shares b ON w.feature = b.feature AND w.bin = b.bin AND b.week IS NULL
WHERE w.week IS NOT NULL GROUP BY ALL"""
