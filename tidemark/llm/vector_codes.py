"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted in rounds over all vectors.  Between rounds every part
keeps its few closest entries, each with a lower bound of its distance, and one more
bound for all other entries.  Bounds shrink by as much as entries moved.  As long as
they stay above the distance to a part's own entry, nothing else is looked at; else
the entries in question are compared in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.llm.columns import set_aside
from tidemark.session import checkpoint_root, new_run_id
from tidemark.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Larger scaled components count as this, so that all distances fit 64 bits.
LARGEST = 1 << 24
# Close entries that a part keeps at first; later only as many as nearly all parts needed.
CLOSEST = 16
NEEDED_SHARE = 0.99
# Bounds are stored in single precision and compared with this much to spare.
SPARE = 1e-6
ADDED = ["near", "low", "totals"]


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers below 2 ** 53 exactly and multiply much faster.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2 ** 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)).astype(np.int64)


def search_all(points: np.ndarray, entries: np.ndarray, closest: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared distance to the nearest entry, the close entries and their bounds.

    Close entries start with the nearest, of equal ones the first.  The last bound is
    for all entries that are not among the close ones.
    """
    square = squares(points, entries)
    rows, nearest = np.arange(len(points)), square.argmin(axis=1)
    error = square[rows, nearest]
    square[rows, nearest] = -1
    last = min(closest + 1, len(entries) - 1)
    top = np.argpartition(square, last, axis=1)[:, :last + 1]
    distance = np.take_along_axis(square, top, axis=1)
    order = np.argsort(distance, axis=1)
    top, distance = (np.take_along_axis(x, order, axis=1) for x in (top, distance))
    low = np.full((len(points), closest + 1), np.inf)
    low[:, :last] = np.sqrt(distance[:, 1:])
    return error, top[:, :closest + 1], low


def search_near(points: np.ndarray, entries: np.ndarray, near: np.ndarray, low: np.ndarray,
                moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bring ``near`` and ``low`` up to date in place, after entries ``moved``.

    Returns the squared distances to the nearest entries, and how many close entries
    each point needed: 0 if its bounds settled it, one more than there are if all
    entries were searched.
    """
    closest = near.shape[1] - 1
    error = ((points - entries[near[:, 0]]) ** 2).sum(axis=1)
    low[:, :-1] -= moved[near[:, 1:]]
    low[:, -1] -= moved.max()
    unsure = low <= np.sqrt(error)[:, None] * (1 + SPARE)
    needed = np.where(unsure.any(axis=1), closest + 1 - unsure[:, ::-1].argmax(axis=1), 0)
    everywhere = np.flatnonzero(unsure[:, -1])
    if len(everywhere):
        error[everywhere], near[everywhere], low[everywhere] = search_all(
            points[everywhere], entries, closest)
    rows = np.flatnonzero((needed > 0) & ~unsure[:, -1])
    if len(rows):
        i, j = np.nonzero(unsure[rows, :-1])
        exact = np.full((len(rows), closest + 1), np.iinfo(np.int64).max)
        exact[:, 0] = error[rows]
        exact[i, j + 1] = ((points[rows[i]] - entries[near[rows[i], j + 1]]) ** 2).sum(axis=1)
        error[rows] = exact.min(axis=1)
        bounds = np.concatenate([np.sqrt(error[rows])[:, None], low[rows, :-1]], axis=1)
        known = exact < np.iinfo(np.int64).max
        bounds[known] = np.sqrt(exact[known])
        # The nearest entry, of equal ones the first, goes to the front.
        best = np.where(exact == error[rows, None], near[rows], len(entries)).argmin(axis=1)
        bounds[np.arange(len(rows)), best] = -1
        order = np.argsort(bounds, axis=1)
        near[rows] = np.take_along_axis(near[rows], order, axis=1)
        low[rows, :-1] = np.take_along_axis(bounds, order, axis=1)[:, 1:]
    return error, needed


def _matrix(column: pa.Array, rows: int, *shape: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, *shape)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), int(np.prod(values.shape[1:])))
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel(), kind))


class Assignment:
    """One pass over all vectors with fixed codebooks.

    ``entries`` has a codebook for each part; ``moved`` says how far each entry moved
    since the bounds were stored, and is None before the first pass.
    """

    def __init__(self, entries: np.ndarray, moved: np.ndarray | None, closest: int):
        self.entries, self.moved = entries, moved
        self.closest = min(closest, entries.shape[1] - 1)

    def assign(self, batch: pa.RecordBatch
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Points, squared distances, close entries, bounds and needs, by row and part."""
        parts, _, width = self.entries.shape
        rows = len(batch)
        points = _matrix(batch.column("point"), rows, parts, width).astype(np.int64)
        errors = np.zeros((rows, parts), dtype=np.int64)
        needed = np.zeros((rows, parts), dtype=np.int64)
        near = np.zeros((rows, parts, self.closest + 1), dtype=np.int64)
        low = np.zeros((rows, parts, self.closest + 1))
        if self.moved is not None:
            stored = len(batch.column("near")[0]) // parts if rows else 1
            before = _matrix(batch.column("near"), rows, parts, stored)
            bounds = _matrix(batch.column("low"), rows, parts, stored)
            # Entries that are no longer kept fall under the last bound.
            near[:] = before[:, :, :self.closest + 1]
            low[:, :, :-1] = bounds[:, :, :self.closest]
            low[:, :, -1] = bounds[:, :, self.closest:].min(axis=2)
        for p in range(parts):
            if self.moved is None:
                errors[:, p], near[:, p], low[:, p] = search_all(points[:, p], self.entries[p],
                                                                 self.closest)
            else:
                errors[:, p], needed[:, p] = search_near(points[:, p], self.entries[p],
                                                         near[:, p], low[:, p], self.moved[p])
        return points, errors, near, low, needed

    def round(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with their new bounds; the last row has the task's totals instead."""
        parts, size, width = self.entries.shape
        counts = np.zeros((parts, size), dtype=np.int64)
        sums = np.zeros((parts, size, width), dtype=np.int64)
        needs = np.zeros(CLOSEST + 2, dtype=np.int64)
        given = None
        for batch in batches:
            if not len(batch):
                continue
            points, _, near, low, needed = self.assign(batch)
            needs += np.bincount(needed.ravel(), minlength=len(needs))
            for p in range(parts):
                own = near[:, p, 0]
                order = np.argsort(own, kind="stable")
                used, first = np.unique(own[order], return_index=True)
                counts[p, used] += np.diff(np.append(first, len(own)))
                sums[p, used] += np.add.reduceat(points[order, p], first, axis=0)
            given = [f for f in batch.schema if f.name not in ADDED]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in given]
                + [_lists(near, pa.int16()), _lists(low * (1 - SPARE), pa.float32()),
                   pa.nulls(len(batch), pa.list_(pa.int64()))],
                names=[f.name for f in given] + ADDED)
        if given:
            totals = np.concatenate([counts.ravel(), sums.ravel(), needs])[None]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, f.type) for f in given]
                + [pa.nulls(1, pa.list_(pa.int16())), pa.nulls(1, pa.list_(pa.float32())),
                   _lists(totals, pa.int64())], names=[f.name for f in given] + ADDED)

    def codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors' codes and squared errors beside their other columns."""
        digits = np.array([f"{i:02x}" for i in range(self.entries.shape[1])])
        for batch in batches:
            if not len(batch):
                continue
            _, errors, near, _, _ = self.assign(batch)
            code = ["".join(row) for row in digits[near[:, :, 0]]]
            kept = [c for c in batch.schema.names if c != "point" and c not in ADDED]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(code, pa.string()),
                                                   pa.array(errors.sum(axis=1))],
                names=[*kept, "code", "error"])


def next_entries(entries: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Floored means of the parts at each entry, and how far the entries moved."""
    parts, size, width = entries.shape
    counts = totals[:parts * size].reshape(parts, size, 1)
    sums = totals[parts * size:parts * size * (width + 1)].reshape(entries.shape)
    new = np.where(counts > 0, sums // np.maximum(counts, 1), entries)
    return new, np.sqrt(((new - entries) ** 2).sum(axis=2))


def next_closest(needs: np.ndarray, closest: int) -> int:
    """As many close entries as nearly all parts needed that did not search all entries."""
    upto = np.cumsum(needs[1:closest + 1])
    if not len(upto) or not upto[-1]:
        return closest
    return int(np.searchsorted(upto, NEEDED_SHARE * upto[-1])) + 1


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole: not null, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & finite)


def _drop_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def compress_vectors(vectors: DataFrame, order_by: str = "vec_id", vector: str = "embedding",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
                     ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors, and the codebooks (part, entry, component).

    Components are scaled to whole numbers.  Codebooks start as the parts of the first
    vectors by ``order_by`` and are fitted in ``rounds`` over all vectors; an entry
    becomes the floored mean of its parts, or stays if it has none.  ``code`` has two
    hexadecimal digits for each part, ``error`` the squared distance in scaled units.

    All other columns stay; those of these two names are replaced.  Vectors that are
    null or hold null or non-finite components are left out, as are those of another
    length than the first.  A length that ``parts`` does not divide is filled up with
    zeros.  Repeated rows count each time; equal distances go to the first entry.
    Fewer vectors than ``entries`` make smaller codebooks.

    Every round writes the vectors with their bounds to the shared checkpoint folder
    and then removes what the round before wrote.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("code", "error")
    key, value = (f"_{vectors.columns.index(c)}" for c in (order_by, vector))
    whole = whole_vectors(set_aside(vectors, []), value)
    scaled = F.transform(value, lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    first = [row.point for row in whole.select(key, scaled.alias("point")).orderBy(
        F.col(key).asc_nulls_last(), "point").limit(entries).collect()]
    size = len(first[0]) if first else 0
    width = -(-size // parts)
    filling = [0] * (parts * width - size)
    first = [point + filling for point in first if len(point) == size]
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    points = whole.filter(F.size(value) == size).withColumn(
        "point", F.concat(scaled, F.array(*map(F.lit, filling)).cast("array<int>"))).drop(value)
    result = [F.col(f"_{i}").alias(c) for i, c in enumerate(vectors.columns) if c != vector]
    if not first:
        return points.select(*result, F.lit("").alias("code"),
                             F.lit(0).cast("long").alias("error")), books

    others = [StructField(f.name, f.dataType) for f in points.schema]
    state = StructType(others + StructType.fromDDL(
        "near array<smallint>, low array<float>, totals array<bigint>").fields)
    folder = f"{checkpoint_root(spark).rstrip('/')}/vector-codes-{new_run_id()}"
    moved, closest = None, CLOSEST
    for number in range(rounds):
        now = spark.sparkContext.broadcast(Assignment(books, moved, closest))
        points.mapInArrow(lambda batches, now=now: now.value.round(batches), state).write.parquet(
            f"{folder}/{number}")
        if number:
            _drop_folder(spark, f"{folder}/{number - 1}")
        written = spark.read.schema(state).parquet(f"{folder}/{number}")
        totals = (written.filter("totals IS NOT NULL").select(F.posexplode("totals"))
                  .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toArrow())
        totals = totals["total"].to_numpy()
        books, moved = next_entries(books, totals)
        closest = next_closest(totals[-(CLOSEST + 2):], closest)
        points = written.filter("totals IS NULL").drop("totals")
    last = spark.sparkContext.broadcast(Assignment(books, moved, closest))
    coded = StructType([f for f in others if f.name != "point"] + StructType.fromDDL(
        "code string, error bigint").fields)
    points.mapInArrow(lambda batches: last.value.codes(batches), coded).write.parquet(
        f"{folder}/codes")
    if rounds:
        _drop_folder(spark, f"{folder}/{rounds - 1}")
    return spark.read.schema(coded).parquet(f"{folder}/codes").select(
        *result, "code", "error"), books


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, its label's total error, and a codebook digest."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = compress_vectors(vectors)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
