"""How many other intervals of the same group each interval meets.

Joining every interval with those it overlaps would give far more rows than there are
intervals.  Instead intervals are cut at the edges of time bins and each (group, bin) is
swept once: what lies before a start or an end in time tells how many are open.  Two
intervals meet first in exactly one bin, which counts the pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.enrich import epoch_micros

# Pieces that one call sweeps, about; a (group, bin) stays together.
PIECES_PER_SWEEP = 100_000
_SWEPT = "id bigint, others bigint, peak bigint"


def range_maxima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Largest of ``values[first..last]`` for many ranges, longer ones by doubling blocks."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), dtype=values.dtype)
    block = values
    for k in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == k)
        out[own] = np.maximum(block[first[own]], block[last[own] - (1 << k) + 1])
        block = np.maximum(block[:-(1 << k)], block[1 << k:]) if len(block) > 1 << k else block
    return out


def sweep(group: np.ndarray, start: np.ndarray, end: np.ndarray, carried: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """Others that each piece meets first here, and the most pieces open during it.

    ``carried`` marks pieces whose interval began in an earlier bin.
    """
    n = len(group)
    time = np.concatenate([start, end])
    opens = np.arange(2 * n) < n
    # Of equal times, ends come first: an interval does not meet one that begins at its end.
    order = np.lexsort((opens, time, np.tile(group, 2)))
    place = np.empty(2 * n, dtype=np.int64)
    place[order] = np.arange(2 * n)
    from_, to = place[:n], place[n:]
    change = np.where(opens[order], 1, -1)
    open_now = np.cumsum(change)
    began = np.concatenate([[0], np.cumsum(opens[order])])
    new = np.concatenate([[0], np.cumsum(np.concatenate([~carried, np.zeros(n, bool)])[order])])
    ended = np.concatenate([[0], np.cumsum(~opens[order])])
    # All groups before this one are closed, so their starts and ends cancel out.
    here = began[to] - ended[from_] - 1
    first_of_group = np.searchsorted(group[order % n], group, side="left")
    later = new[to] - new[first_of_group]
    return np.where(carried, later, here), range_maxima(open_now, from_, to - 1)


def add_concurrency(intervals: DataFrame, key: str, group: str, start: str, end: str,
                    others: str, peak: str, bin_minutes: int = 60) -> DataFrame:
    """Add the number of ``others`` that each interval meets and the ``peak`` during it.

    Intervals of one ``group`` meet when they share an instant; a start belongs to its
    interval, an end does not.  ``peak`` is the largest number open at one instant, the
    interval itself included.  ``key`` must be a unique number, and each end must lie
    after its start.  An interval is copied to every bin it touches.
    """
    width = bin_minutes * 60_000_000
    rows = intervals.select(F.col(key).alias("id"), F.xxhash64(group).alias("group"),
                            epoch_micros(start).alias("start"), epoch_micros(end).alias("end"))
    first = F.floor(F.col("start") / width)
    pieces = rows.withColumn("first", first).withColumn("bin", F.explode(F.sequence(
        first, F.floor((F.col("end") - 1) / width))))
    sweeps = F.lit(max(1, intervals.count() // PIECES_PER_SWEEP))
    pieces = pieces.select(
        "id", F.xxhash64("group", "bin").alias("group"),
        F.greatest("start", F.col("bin") * width).alias("start"),
        F.least("end", (F.col("bin") + 1) * width).alias("end"),
        (F.col("bin") > F.col("first")).alias("carried"),
        F.pmod(F.xxhash64("bin", "group"), sweeps).alias("sweep"))

    def count(table: pa.Table) -> pa.Table:
        got = [table[c].to_numpy() for c in ("group", "start", "end", "carried")]
        others, peak = sweep(*got)
        return pa.table({"id": table["id"], "others": others, "peak": peak})

    met = pieces.groupBy("sweep").applyInArrow(count, _SWEPT).groupBy(F.col("id").alias("_id")).agg(
        F.sum("others").alias(others), F.max("peak").alias(peak))
    return intervals.join(met, F.col(key) == F.col("_id")).drop("_id")
