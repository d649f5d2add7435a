"""Checks written in Python that SQL calls on each series of a table.

A check is a class.  One object sees the values of one series in order and answers each
with a tuple of new columns, or with None to leave the row out.  Registered under a
name, it is a table function:

    SELECT * FROM drift(TABLE(points) PARTITION BY series ORDER BY day,
                        value => 'amount', limit => 4.0)

Its result has the columns of the table passed to it and those of the check.  A series
streams through its check, so it need not fit in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult


class DriftCheck:
    """Cumulative sums of how far values lie above or below a series' first values.

    The first ``baseline`` values give a mean and a deviation and no rows.  Of each later
    value's distance from the mean, in deviations and at most ``cap``, ``slack`` is
    taken off before it is added; a sum above ``limit`` is a drift.  A series whose first
    values are all equal has no scale and gives no rows.
    """

    columns = StructType([StructField("drift_up", DoubleType()),
                          StructField("drift_down", DoubleType()),
                          StructField("drifted", BooleanType())])

    def __init__(self, baseline: int = 14, slack: float = 0.5, cap: float = 3.0,
                 limit: float = 5.0):
        self.baseline, self.slack, self.cap, self.limit = baseline, slack, cap, limit
        self.first: list[float] = []
        self.mean = self.deviation = self.up = self.down = 0.0

    def next(self, value: float) -> tuple | None:
        if len(self.first) < self.baseline:
            self.first.append(value)
            if len(self.first) == self.baseline and min(self.first) < max(self.first):
                self.mean = math.fsum(self.first) / self.baseline
                squares = math.fsum((x - self.mean) ** 2 for x in self.first)
                self.deviation = math.sqrt(squares / (self.baseline - 1))
            return None
        if not self.deviation:
            return None
        z = max(-self.cap, min(self.cap, (value - self.mean) / self.deviation))
        self.up = max(0.0, self.up + z - self.slack)
        self.down = max(0.0, self.down - z - self.slack)
        return self.up, self.down, self.up > self.limit or self.down > self.limit


def register_series_check(spark: SparkSession, name: str, check: type) -> None:
    """Make ``check`` callable from SQL as table function ``name``.

    The call passes a table, the name of its ``value`` column and settings of the check.
    """

    class OverSeries:
        def __init__(self):
            self.check = None

        @staticmethod
        def analyze(table: AnalyzeArgument, value: AnalyzeArgument, **settings: AnalyzeArgument
                    ) -> AnalyzeResult:
            if value.value not in table.dataType.names:
                raise ValueError(f"the table has no column {value.value}")
            return AnalyzeResult(StructType(table.dataType.fields + check.columns.fields))

        def eval(self, table, value, **settings):
            if self.check is None:
                self.check = check(**{k: float(v) if not isinstance(v, int) else v
                                      for k, v in settings.items()})
            found = self.check.next(table[value])
            if found is not None:
                yield *table, *found

    spark.udtf.register(name, F.udtf(OverSeries))
