"""Lookups, running totals and quantiles along a global order without a single-task sort.

An unpartitioned window (``lag`` over the whole table) pulls every row into
one task.  Instead boundaries are drawn once from a bounded sample of the sort
keys, each row gets the number of its range from them, and windows run inside
each range.  What a range needs from those before it, such as the last row or the
total, comes from a table of one row per range.  All readers use the same
boundaries, whatever columns are read and however the stages are scheduled.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from tidemark.functions.literals import ntz

_PART = "_range_part"
_POS = "_range_pos"
# Sampled keys per range.
SAMPLE_PER_RANGE = 20
# Approximate quantiles that may fence in a wanted rank, at least.
LEAST_STEPS = 1000


def range_number(df: DataFrame, order_cols: list[str], n_ranges: int) -> Column:
    """Number of each row's range, from boundaries between sampled keys of ``df``.

    Keys are drawn by hash, so the draw is the same in every run.  Where repeats crowd
    the draw, it is made again among distinct keys, which are then few enough to
    bring together.  The boundaries lie in blocks, and a row is compared with the first
    of each block and then with one block.
    """
    key = F.struct(*[F.col(c).alias(c) for c in order_cols])
    keys, wanted = df.select(key.alias("key")), n_ranges * SAMPLE_PER_RANGE

    def draw(keys: DataFrame) -> tuple[list, int]:
        drawn = keys.orderBy(F.xxhash64("key")).limit(wanted)
        found = drawn.groupBy("key").count().orderBy("key").toArrow()
        return found.column("key"), sum(found.column("count").to_pylist())

    sample, rows = draw(keys)
    if rows == wanted and len(sample) < wanted // 4:
        sample, _ = draw(keys.distinct())
    step = max(1, math.ceil(len(sample) / n_ranges))
    bounds = [key.as_py() for key in sample[step::step]] if len(sample) > step else []
    if not bounds:
        return F.lit(0)
    fields = df.select(*order_cols).schema.fields
    # One literal each: the optimiser folds the arrays into constants.
    bounds = [F.struct(*[_literal(bound[f.name], f).alias(f.name) for f in fields])
              for bound in bounds]
    size = math.ceil(math.sqrt(len(bounds)))
    blocks = [bounds[i:i + size] for i in range(0, len(bounds), size)]

    def passed(keys: Column) -> Column:
        return F.size(F.filter(keys, lambda bound: bound <= key))

    block = passed(F.array(*[b[0] for b in blocks]))
    return F.when(block == 0, 0).otherwise((block - 1) * size + passed(
        F.get(F.array(*[F.array(*b) for b in blocks]), block - 1)))


def _literal(value, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return ntz(value)
    return F.lit(value).cast(field.dataType)


def with_previous_in_order(df: DataFrame, order_cols: list[str], value_cols: list[str],
                           num_partitions: int | None = None,
                           prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><c>`` for each value column: its value on the row just
    before in the global order by ``order_cols`` (NULL on the first row).

    ``order_cols`` should form a total order; rows tied on all of them are
    ordered arbitrarily.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn(_PART, range_number(df, order_cols, n))
    w = Window.partitionBy(_PART).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    inner = ranged.withColumn(_POS, F.row_number().over(w))
    for c in value_cols:
        inner = inner.withColumn(prefix + c, F.lag(c).over(w))
    edges = (ranged.groupBy(_PART)
             .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in value_cols]),
                           F.struct(*order_cols)).alias("_last")))
    edges = edges.select(
        _PART, F.lag("_last").over(Window.orderBy(_PART)).alias("_edge_prev"))
    out = inner.join(edges, _PART, "left")
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(F.col(_POS) == 1, F.col("_edge_prev")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop(_PART, _POS, "_edge_prev")


def running_total(df: DataFrame, order_cols: list[str], column: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``column`` from the first row in the global order to this one.

    NULL sorts first.  Rows tied on all of ``order_cols`` are added up in any order.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn(_PART, range_number(df, order_cols, n))
    before = (ranged.groupBy(_PART).agg(F.sum(column).alias("_total")).select(
        _PART, F.coalesce(F.sum("_total").over(Window.orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(_PART).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn(name, F.sum(column).over(within)).join(before, _PART)
            .withColumn(name, F.col(name) + F.col("_before")).drop(_PART, "_before"))


def values_at_ranks(df: DataFrame, columns: list[str], ranks: Callable[[int], list[int]],
                    num_partitions: int | None = None) -> dict[str, list[float]]:
    """Exact values of numeric columns at chosen ranks, counted from 1 in rising order.

    ``ranks`` gets the number of non-NULL values of a column and names the wanted
    ranks.  Approximate quantiles fence in each wanted rank, then values are counted
    between the fences, and only ranges that hold a wanted rank are sorted.  So neither all
    values nor a frequent one end up in one task, and the result is exact however
    rough the fences are.  ``df`` is read several times, so it should be stored.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = max(n, LEAST_STEPS)
    grid = [i / steps for i in range(steps + 1)]
    numbers = [F.col(c).cast("double") for c in columns]
    sketch = df.agg(*[F.struct(F.count(x), F.percentile_approx(x, grid, 10 * steps))
                      for x in numbers]).first()
    wanted = [ranks(count) if count else [] for count, _ in sketch]
    ranges = []
    for i, (count, quantiles) in enumerate(sketch):
        near = {min(max(rank * steps // count + side, 0), steps)
                for rank in wanted[i] for side in (-1, 2)}
        fences = sorted({quantiles[at] for at in near if not math.isnan(quantiles[at])})
        ranges.append(df.select(F.lit(i).alias("_of"), numbers[i].alias("_value")).filter(
            "_value IS NOT NULL").withColumn(_PART, sum(
                ((F.col("_value") > fence).cast("int") for fence in fences), F.lit(0))))
    values = reduce(DataFrame.union, ranges)
    sizes = defaultdict(list)
    for row in values.groupBy("_of", _PART).count().orderBy("_of", _PART).collect():
        sizes[row["_of"]].append((row[_PART], row["count"]))
    places = {}
    for i in range(len(columns)):
        upto = list(itertools.accumulate(size for _, size in sizes[i]))
        places[i] = []
        for rank in wanted[i]:
            at = bisect.bisect_left(upto, rank)
            places[i].append((sizes[i][at][0], rank - (upto[at - 1] if at else 0)))
    asked = sorted({(i, part) for i, own in places.items() for part, _ in own})
    if not asked:
        return {c: [] for c in columns}
    held = reduce(DataFrame.union, [ranges[i].filter(F.col(_PART).isin(
        [part for of, part in asked if of == i])) for i in sorted({i for i, _ in asked})])
    counts = held.groupBy("_of", _PART, "_value").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_of", _PART).orderBy("_value"))
    ranked = counts.withColumn("_upto", upto)
    found = ranked.groupBy("_of", _PART).agg(*[
        F.min(F.when(F.col("_upto") >= rank, F.col("_value"))).alias(str(rank))
        for rank in sorted({rank for own in places.values() for _, rank in own})]).collect()
    at = {(row["_of"], row[_PART]): row for row in found}
    return {c: [at[i, part][str(rank)] for part, rank in places[i]] for i, c in enumerate(columns)}
