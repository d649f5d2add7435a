"""Joining documents whose sets of word n-grams are similar (Jaccard).

Documents with equal sets are one from the start.  Min-hash bands gather sets
that may be similar into groups.  A group is worked on in tiles: sets in order
of size, so that each meets only the band of sizes it can link to; parity
bitmaps whose differing bits bound the overlap from above; and an exact
intersection of sorted arrays for the pairs that remain.  Sets already connected
are not compared again, so a group of copies costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import put_back, set_aside
from tidemark.llm.words import mix, text_words
from tidemark.operators.graph import connected_components, with_least
from tidemark.sources.tables import read_table

SHINGLE = 5
# A pair at similarity 0.75 shares no band once in 500,000 times.
BANDS, BAND_ROWS = 24, 3
TILE_SETS = 4096
BITMAP_BITS = 1024

_RANDOM = np.random.Generator(np.random.PCG64(11))
_FLIPS = _RANDOM.integers(0, 2 ** 32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2 ** 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + \
    np.uint32(1)


def row_identity(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, equal only for rows with the same doc_id and text."""
    return docs.withColumn("row_id", F.xxhash64("doc_id", "text"))


def distinct_shingles(texts: pa.Array, n: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct shingle hashes of each text, with its row."""
    for row, words in text_words(texts):
        h, bounds = words.shingles(n)
        for i in range(len(bounds) - 1):
            yield row + i, np.unique(h[bounds[i]:bounds[i + 1]])


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash band keys, one row of BANDS for each (non-empty) set."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    high = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, dtype=np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            least = np.minimum.reduceat((high ^ _FLIPS[k]) * _FACTORS[k], starts)
            key = mix(key + least.astype(np.uint64))
        keys[:, band] = key
    return keys


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, row_id, n_shingles, set_id (equal for equal sets) and band keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            ids = np.zeros(len(batch), np.uint64)
            keys = [None] * len(batch)
            rows, sets, held = [], [], 0
            for row, found in distinct_shingles(batch.column("text")):
                if len(found):
                    rows.append(row)
                    sets.append(found)
                    held += len(found)
                    sizes[row] = len(found)
                    ids[row] = mix(np.array([found.sum(dtype=np.uint64)]))[0]
                if rows and (held > 100_000 or row == len(batch) - 1):
                    for r, k in zip(rows, band_keys(sets).view(np.int64)):
                        keys[r] = k
                    rows, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), pa.array(sizes),
                 pa.array(ids.view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "row_id", "n_shingles", "set_id", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row_id", "text").mapInArrow(
        describe, f"doc_id {kind}, row_id bigint, n_shingles bigint, set_id bigint, "
                  "bands array<bigint>")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``key`` into one table for each value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for first, last in zip(cuts, cuts[1:]):
            held.append(batch.slice(first, last - first))
            if last < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def parity_bitmap(values: np.ndarray) -> np.ndarray:
    odd = np.bincount((values % np.uint64(BITMAP_BITS)).astype(np.int64),
                      minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first set (in order of size) it is connected to.

    Sets link when their intersection is at least ``percent`` hundredths of
    their union.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    maps = np.array([parity_bitmap(sets[i]) for i in order])
    label = np.arange(len(sets))
    for i in range(len(sets)):
        # A link needs percent * larger <= 100 * smaller.
        end = np.searchsorted(percent * sizes, 100 * sizes[i], side="right")
        other = i + 1 + np.flatnonzero(label[i + 1:end] != label[i])
        if not len(other):
            continue
        # Each bit that differs stands for a value in only one of the sets.
        differ = np.bitwise_count(maps[other] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[other] + sizes[i]
        most = (both - differ) // 2
        for j in other[100 * most >= percent * (both - most)]:
            if label[i] != label[j]:
                shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = order[label]
    return out


def _tile_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids = tile.column("set_id").to_numpy()
            sets = [s for _, s in distinct_shingles(tile.column("text"))]
            first = link_sets(sets, percent)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[first[linked]])], names=["a", "b"])
    return link


def similar_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, row_id, n_shingles and class of each row of ``docs`` (doc_id, text).

    Rows of one ``class`` are connected by links of at least ``percent`` percent
    similarity.  Rows without words have a null class and link to nothing; a text
    of fewer than five words is one shingle.  A group of more than TILE_SETS
    different similar sets is cut into parts, and each pair of parts is a tile.
    """
    docs = row_identity(docs.select("doc_id", "text"))
    rows = shingle_sets(docs).checkpoint()
    buckets = (rows.filter("n_shingles > 0").groupBy("set_id")
               .agg(F.min("row_id").alias("row_id"), F.min("bands").alias("bands")))
    banded = buckets.select(F.explode("bands").alias("a"), F.col("set_id").alias("b"))
    near = with_least(banded, shared_only=True).select(F.col("b").alias("a"), F.col("least").alias("b"))
    groups = connected_components(near)
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component")
                                .distinct())
    parts = F.ceil(F.col("n_sets") / TILE_SETS).cast("int")
    counts = groups.groupBy("component").agg(F.count("*").alias("n_sets"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (groups.join(counts, "component").withColumn("parts", parts)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("node").alias("set_id"),
                     F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other"))
                     .alias("tile")))
    chosen = tiles.join(buckets.select("set_id", "row_id"), "set_id")
    links = (docs.select("row_id", "text").join(chosen, "row_id").select("tile", "set_id", "text")
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_tile_links(percent), "a bigint, b bigint"))
    linked = connected_components(links)
    return (rows.join(linked, F.col("set_id") == F.col("node"), "left")
            .select("doc_id", "row_id", "n_shingles", F.when(
                F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("class")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keep of each class the row with the smallest doc_id; rows without words stay."""
    classes = similar_components(docs, percent)
    first = (classes.filter("class IS NOT NULL").groupBy("class")
             .agg(F.min(F.struct("doc_id", "row_id"))["row_id"].alias("row_id")).select("row_id"))
    empty = classes.filter("class IS NULL").select("row_id").distinct()
    used = ["doc_id", "text"]
    rows = row_identity(set_aside(docs, used))
    kept = rows.join(first, "row_id", "left_semi").dropDuplicates(["row_id"])
    kept = kept.unionByName(rows.join(empty, "row_id", "left_semi"))
    return put_back(kept, docs.columns, used)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle set size and near-duplicate class of every document."""
    classes = similar_components(read_table(spark, tables_dir, "documents"))
    least = (classes.filter("class IS NOT NULL").groupBy("class")
             .agg(F.min("doc_id").alias("least_id")))
    return classes.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))
