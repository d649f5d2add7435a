"""Column expressions and table jobs that enrich rows with derived values.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------- NULL-safe arithmetic

def safe_add(*cols) -> Column:
    """Sum in which NULL operands count as 0."""
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce(_c(c), F.lit(0))
    return out


def safe_subtract(first, *rest) -> Column:
    """``first - rest...`` with NULL operands counted as 0."""
    out = F.coalesce(_c(first), F.lit(0))
    for c in rest:
        out = out - F.coalesce(_c(c), F.lit(0))
    return out


def safe_multiply(*cols) -> Column:
    """Product in which NULL operands count as 0 (so the product is 0)."""
    out = F.lit(1)
    for c in cols:
        out = out * F.coalesce(_c(c), F.lit(0))
    return out


def safe_divide(numerator, denominator) -> Column:
    """Division that gives NULL for a zero or NULL denominator, never an error."""
    return F.try_divide(_c(numerator), _c(denominator))


def log_natural(x) -> Column:
    """Natural logarithm; NULL for values <= 0 or NULL."""
    v = _c(x)
    return F.when(v > 0, F.ln(v))


def derive_measures(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Add named measure columns built with the helpers above."""
    return df.select("*", *[expr.alias(name) for name, expr in specs.items()])


# ---------------------------------------------------------------- histogram

def histogram(df: DataFrame, column: str, min_value: float, max_value: float,
              num_bins: int) -> DataFrame:
    """Counts per equal-width bin: 0 below ``min_value``, ``num_bins + 1`` at or above
    ``max_value``; ``lower_edge`` is NULL for bin 0.  NULL values are not counted."""
    width = (max_value - min_value) / num_bins
    b = F.width_bucket(F.col(column).cast("double"), F.lit(float(min_value)),
                       F.lit(float(max_value)), F.lit(num_bins))
    counts = (df.filter(F.col(column).isNotNull()).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    edge = F.when(F.col("bin") > 0,
                  F.lit(float(min_value)) + (F.col("bin") - 1).cast("double") * F.lit(width))
    return counts.select(F.col("bin").cast("bigint").alias("bin"), edge.alias("lower_edge"),
                         "row_count")


# ---------------------------------------------------------------- distances

EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    if unit == "mi":
        return miles
    if unit == "km":
        return miles * F.lit(KM_PER_MILE)
    raise ValueError("unit must be 'mi' or 'km'")


def add_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                 unit: str = "mi", name: str = "distance") -> DataFrame:
    return df.withColumn(name, haversine_distance(lat1, lon1, lat2, lon2, unit))


# ---------------------------------------------------------------- URLs

def _without_scheme(url) -> Column:
    return F.regexp_replace(_c(url), r"^https?://", "")


def url_host(url) -> Column:
    """Host (with port) of a URL; URLs without a scheme are taken as is."""
    return F.regexp_extract(_without_scheme(url), r"^([^/?#]*)", 1)


def url_path(url) -> Column:
    """Path after the host without its leading '/', up to '?' or '#';
    NULL when no '/' follows the host."""
    rest = _without_scheme(url)
    return F.when(rest.rlike(r"^[^/?#]*/"), F.regexp_extract(rest, r"^[^/?#]*/([^?#]*)", 1))


def url_parameter(url, name: str) -> Column:
    """Value of the query parameter with exactly this name; NULL when absent or empty."""
    query = F.regexp_extract(_c(url), r"^[^?#]*\?([^#]*)", 1)
    value = F.regexp_extract(query, r"(?:^|&)" + re.escape(name) + r"=([^&]*)", 1)
    return F.nullif(value, F.lit(""))


def url_breakdown(df: DataFrame, url: str, params: list[str]) -> DataFrame:
    return df.select("*", url_host(url).alias("host"), url_path(url).alias("path"),
                     *[url_parameter(url, p).alias(p) for p in params])


# ---------------------------------------------------------------- time zones and epochs

EPOCH = _dt.datetime(1970, 1, 1)


def convert_timezone(ts, source_tz: str, target_tz: str) -> Column:
    """Wall time in ``target_tz`` of a zone-less timestamp read in ``source_tz``."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _c(ts))


def to_epoch_seconds(ts, source_tz: str = "UTC") -> Column:
    """Whole seconds since 1970-01-01 UTC of a zone-less timestamp read in ``source_tz``."""
    utc = convert_timezone(ts, source_tz, "UTC") if source_tz != "UTC" else _c(ts)
    return F.timestamp_diff("SECOND", ntz(EPOCH), utc)


def from_epoch(value, unit: str = "s") -> Column:
    """Zone-less UTC timestamp from an epoch number in seconds, ms or microseconds."""
    v = _c(value)
    micros = v * F.lit({"s": 1_000_000, "ms": 1000, "us": 1}[unit]).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"),
                           ntz(EPOCH))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp read in UTC."""
    c = _c(ts)
    seconds = F.unix_date(F.to_date(c)).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def round_to_day(ts) -> Column:
    """Round a timestamp to the nearest midnight: add 12 hours, keep the date."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(12), _c(ts)))


# ---------------------------------------------------------------- calendar distances

def boundaries_crossed(start, end, unit: str) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (not whole
    elapsed units): Dec 31 to Jan 1 is one month and one year."""
    s, e = F.to_date(_c(start)), F.to_date(_c(end))
    if unit == "day":
        return F.datediff(e, s).cast("bigint")
    if unit == "week":
        return (F.datediff(F.trunc(e, "week"), F.trunc(s, "week")) / 7).cast("bigint")
    if unit == "month":
        return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("bigint")
    if unit == "quarter":
        return ((F.year(e) * 4 + F.quarter(e)) - (F.year(s) * 4 + F.quarter(s))).cast("bigint")
    if unit == "year":
        return (F.year(e) - F.year(s)).cast("bigint")
    raise ValueError(f"unsupported unit {unit!r}")


def add_age(df: DataFrame, ts: str, as_of, units: tuple[str, ...] = ("day", "week", "month"),
            prefix: str = "age_") -> DataFrame:
    """Boundaries crossed from ``ts`` to ``as_of`` for each unit."""
    ref = ntz(as_of) if isinstance(as_of, _dt.datetime) else F.lit(as_of)
    return df.select("*", *[boundaries_crossed(F.col(ts), ref, u).alias(f"{prefix}{u}s")
                            for u in units])


def relative_period_tags(d, as_of: _dt.date) -> dict[str, Column]:
    """Period tags of date ``d`` relative to ``as_of`` (weeks start on Monday)."""
    day = F.to_date(_c(d))
    ref = F.lit(as_of)
    this_week = F.trunc(ref, "week")
    this_month = F.trunc(ref, "month")
    return {
        "is_yesterday": day == F.date_sub(ref, 1),
        "in_last_week": (day >= F.date_sub(this_week, 7)) & (day < this_week),
        "in_last_month": F.trunc(day, "month") == F.add_months(this_month, -1),
        "months_ago": ((F.year(ref) * 12 + F.month(ref))
                       - (F.year(day) * 12 + F.month(day))).cast("int"),
    }


def period_start(unit: str, offset: int, as_of: _dt.date) -> Column:
    """First day of the day, week (from Monday) or month ``offset`` units from that of
    ``as_of``; a negative offset lies in the past."""
    day = F.lit(as_of)
    if unit == "day":
        return F.date_add(day, offset)
    if unit == "week":
        return F.date_add(F.trunc(day, "week"), 7 * offset)
    if unit == "month":
        return F.add_months(F.trunc(day, "month"), offset)
    raise ValueError(f"unknown unit {unit!r}")
