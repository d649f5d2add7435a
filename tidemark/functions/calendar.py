"""Calendar dimensions: date spines, day attributes, localized names, fiscal years.

Calendar tables are small (one row per day) and are joined to facts by
broadcast; the attributes are built-in date expressions, so attaching them
to a fact table directly costs no join at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz


def _d(x) -> Column:
    return F.to_date(F.col(x) if isinstance(x, str) else x)


# ---------------------------------------------------------------- spines

def date_spine(spark: SparkSession, datepart: str, start, end) -> DataFrame:
    """One row per period from ``start`` up to ``end`` exclusive (``date_<datepart>``)."""
    start_ts = _dt.datetime.combine(start, _dt.time()) if not isinstance(start, _dt.datetime) \
        else start
    end_ts = _dt.datetime.combine(end, _dt.time()) if not isinstance(end, _dt.datetime) else end
    unit = datepart.upper()
    n = spark.range(1).select(F.timestamp_diff(unit, ntz(start_ts),
                                               ntz(end_ts))).first()[0]
    spine = spark.range(0, n + 1).select(
        F.timestamp_add(unit, F.col("id"), ntz(start_ts))
        .alias(f"date_{datepart}"))
    spine = spine.filter(F.col(f"date_{datepart}") < ntz(end_ts))
    if datepart in ("day", "week", "month", "quarter", "year"):
        spine = spine.select(F.to_date(f"date_{datepart}").alias(f"date_{datepart}"))
    return spine


def days_between(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (``date_day``)."""
    n = (end - start).days
    return spark.range(0, n + 1).select(F.date_add(F.lit(start), F.col("id").cast("int"))
                                        .alias("date_day"))


# ---------------------------------------------------------------- day attributes

def day_of_week(d) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_d(d))


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_d(d)) + 1).cast("int")


def week_start(d) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(_d(d), F.dayofweek(_d(d)) - 1)


def week_end(d) -> Column:
    return F.date_add(week_start(d), 6)


def iso_week_start(d) -> Column:
    """The Monday on or before ``d``."""
    return F.trunc(_d(d), "week")


def iso_week_end(d) -> Column:
    return F.date_add(iso_week_start(d), 6)


def iso_year(d) -> Column:
    """ISO week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3))


def iso_year_week(d) -> Column:
    """ISO year and week as ``YYYY-Www``."""
    return F.concat(iso_year(d).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(_d(d)).cast("string"), 2, "0"))


def day_name(d, short: bool = False) -> Column:
    return F.date_format(_d(d), "EEE" if short else "EEEE")


def month_name(d, short: bool = False) -> Column:
    return F.date_format(_d(d), "MMM" if short else "MMMM")


def _localized(d, language: str, pattern: str) -> Column:
    """A date written by ``pattern`` with the names that Java's locale data has for ``language``."""
    date = _d(d)
    text = F.to_csv(F.struct(date), {"locale": language, "dateFormat": pattern})
    return F.when(date.isNotNull(), F.rtrim(text, F.lit(".")))


def localized_day_name(d, language: str, short: bool = False) -> Column:
    """Weekday name in ``language``, a tag such as `nl`; ``short`` without its full stop."""
    name = _localized(d, language, "EEE" if short else "EEEE")
    # Finnish dates say "on Monday"; the ending goes.
    return F.regexp_replace(name, "na$", "") if language == "fi" else name


def localized_month_name(d, language: str, short: bool = False) -> Column:
    """Month name in ``language``, in the form that stands alone."""
    return _localized(d, language, "LLL" if short else "LLLL")


def add_calendar(df: DataFrame, column: str) -> DataFrame:
    """Attach the common calendar attributes of ``column``'s date, without a join."""
    d = F.to_date(F.col(column))
    return df.select("*", d.alias("calendar_date"), day_of_week(d).alias("day_of_week"),
                     iso_day_of_week(d).alias("iso_day_of_week"), day_name(d).alias("day_name"),
                     F.dayofyear(d).alias("day_of_year"), week_start(d).alias("week_start"),
                     iso_week_start(d).alias("iso_week_start"),
                     iso_year_week(d).alias("iso_year_week"), F.quarter(d).alias("quarter"))


def date_dimension(dates: DataFrame, column: str = "date_day") -> DataFrame:
    """The 37-column calendar dimension for each date in ``dates``."""
    d = F.col(column)
    prior_year = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    return dates.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        day_of_week(d).alias("day_of_week"),
        iso_day_of_week(d).alias("day_of_week_iso"),
        day_name(d).alias("day_of_week_name"),
        day_name(d, short=True).alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start(d).alias("week_start_date"),
        week_end(d).alias("week_end_date"),
        week_start(yoy).alias("prior_year_week_start_date"),
        week_end(yoy).alias("prior_year_week_end_date"),
        F.weekofyear(d).alias("week_of_year"),
        iso_week_start(d).alias("iso_week_start_date"),
        iso_week_end(d).alias("iso_week_end_date"),
        iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        iso_week_end(yoy).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        iso_year_week(d).alias("iso_year_week"),
        F.weekofyear(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        month_name(d).alias("month_name"),
        month_name(d, short=True).alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"))


# ---------------------------------------------------------------- fiscal calendars

def fiscal_year_dates(dates: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                      shift_year: int = 1, column: str = "date_day") -> DataFrame:
    """52/53-week retail years for each date.

    A fiscal year closes on the last day of the week (weeks start on
    ``week_start_day``, Sunday 1 .. Saturday 7) that ends nearest the end of
    ``year_end_month``, and its number is that calendar year less ``shift_year``.
    Adds ``fiscal_year_number``, ``fiscal_year_start_date``,
    ``fiscal_year_end_date`` and ``fiscal_week_of_year``; every date has its year.
    The table of year ends has one row per calendar year, so joining it is a
    broadcast.
    """
    spark = dates.sparkSession
    d = F.col(column)
    lo, hi = dates.agg(F.min(d), F.max(d)).first()
    years = spark.range(lo.year - 2, hi.year + 2).select(F.col("id").cast("int").alias("y"))
    month_end = F.last_day(F.make_date(F.col("y"), F.lit(year_end_month), F.lit(1)))
    # last day of the week containing month_end, and the one before it
    week_end_day = (week_start_day + 5) % 7 + 1
    after = F.date_add(month_end, ((F.lit(week_end_day) - F.dayofweek(month_end) + 7) % 7))
    before = F.date_sub(after, 7)
    nearest = F.when(F.datediff(after, month_end) <= F.datediff(month_end, before), after) \
        .otherwise(before)
    ends = years.select((F.col("y") + F.lit(-shift_year)).alias("fiscal_year_number"),
                        nearest.alias("fiscal_year_end_date"))
    w = Window.orderBy("fiscal_year_end_date")
    ends = ends.withColumn("fiscal_year_start_date",
                           F.date_add(F.lag("fiscal_year_end_date").over(w), 1))
    ends = ends.filter(F.col("fiscal_year_start_date").isNotNull())
    joined = dates.join(F.broadcast(ends), (d >= F.col("fiscal_year_start_date"))
                        & (d <= F.col("fiscal_year_end_date")))
    fiscal_week = (F.floor(F.datediff(d, F.col("fiscal_year_start_date")) / 7) + 1).cast("int")
    return joined.select(dates.columns + ["fiscal_year_number", "fiscal_year_start_date",
                                          "fiscal_year_end_date"]
                         ).withColumn("fiscal_week_of_year", fiscal_week)


def fiscal_periods(dates: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                   shift_year: int = 1, column: str = "date_day") -> DataFrame:
    """Retail 4-5-4 periods and quarters on top of :func:`fiscal_year_dates`.

    Weeks 1-4 form period 1, 5-9 period 2, 10-13 period 3, and so on per
    quarter; week 53 belongs to period 12.  Adds ``fiscal_quarter_number``,
    ``fiscal_period_number``, ``fiscal_period_of_quarter`` and
    ``fiscal_week_of_period``.
    """
    fy = fiscal_year_dates(dates, year_end_month, week_start_day, shift_year, column)
    wk = F.least(F.col("fiscal_week_of_year"), F.lit(52))
    quarter = ((wk - 1) / 13).cast("int") + 1
    week_in_q = wk - (quarter - 1) * 13
    in_q = F.when(week_in_q <= 4, 1).when(week_in_q <= 9, 2).otherwise(3)
    before = F.when(in_q == 1, 0).when(in_q == 2, 4).otherwise(9)
    week_of_period = F.col("fiscal_week_of_year") - (quarter - 1) * 13 - before
    return fy.select("*", quarter.alias("fiscal_quarter_number"),
                     ((quarter - 1) * 3 + in_q).cast("int").alias("fiscal_period_number"),
                     in_q.alias("fiscal_period_of_quarter"),
                     week_of_period.cast("int").alias("fiscal_week_of_period"))


def base_dates(spark: SparkSession, as_of: _dt.date, n_dateparts: int,
               datepart: str = "day") -> DataFrame:
    """Period starts from ``n_dateparts`` periods before ``as_of`` up to tomorrow
    (end exclusive), one row per period."""
    unit = {"day": 1, "week": 7}
    tomorrow = as_of + _dt.timedelta(days=1)
    if datepart in unit:
        start = as_of - _dt.timedelta(days=unit[datepart] * n_dateparts)
    elif datepart == "month":
        m = as_of.year * 12 + as_of.month - 1 - n_dateparts
        start = _dt.date(m // 12, m % 12 + 1, 1)
    else:
        raise ValueError(f"unsupported datepart {datepart!r}")
    return date_spine(spark, datepart, start, tomorrow)
