"""Gradient-boosted trees for a label of 0 or 1, grown from histograms.

Every feature is cut into bins once, so a row takes one byte per feature; blocks of rows
stay in the cluster's memory as arrays.  A level of a tree is one pass: each partition adds
up its rows' gradients per node, feature and bin, and the splits are chosen from these sums,
whose size doesn't depend on the number of rows.  Of two sibling nodes only the smaller is
added up, since the parent's sums less those are the other's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

#: Its name, the rows' bins (one line per feature), their labels as -1 or 1, their margins.
Block = tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]


#: Rows that the edges of the bins are taken from.
EDGE_ROWS = 200_000
#: Rows of a block: enough that a call's own cost is small, few enough for a core's cache.
BLOCK_ROWS = 32_768


def _leaves(columns: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The node under the last level that each row reaches, numbered from the left.

    ``feature`` and ``limit`` hold complete levels from the root on; a value up to the
    limit goes left.  Whole columns are compared, node by node: that is several times
    faster than looking up each row's own feature.
    """
    node = np.zeros(columns.shape[1], np.uint8)
    splits = list(zip(feature.tolist(), limit.tolist(), strict=True))
    for level in range(len(splits).bit_length()):
        right = np.zeros(len(node), bool)
        for k, (column, most) in enumerate(splits[2 ** level - 1:2 ** (level + 1) - 1]):
            right |= (node == k) & (columns[column] > most)
        node = 2 * node + right
    return node


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth, their nodes level by level; ``value`` belongs to the leaves."""

    features: list[str]
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the probability of label 1 as column ``name``."""
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = np.stack([batch.column(f).to_numpy(zero_copy_only=False)
                                    for f in self.features])
                margin = sum(value[_leaves(columns, feature, limit)] for feature, limit, value
                             in zip(self.feature, self.limit, self.value, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(1 / (1 + np.exp(-2 * margin)))],
                    [*batch.schema.names, name])

        return rows.mapInArrow(add, StructType([*rows.schema.fields,
                                                StructField(name, DoubleType())]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree: its nodes' features and limits, and its leaves' values."""
        trees = [(i, [self.features[k] for k in feature], limit.tolist(), value.tolist())
                 for i, (feature, limit, value) in enumerate(
                     zip(self.feature, self.limit, self.value, strict=True))]
        spark.createDataFrame(trees, "tree int, features array<string>, limits array<double>, "
                              "leaf_values array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        trees = spark.read.parquet(path).orderBy("tree").collect()
        features = sorted({f for t in trees for f in t.features})
        return cls(features, np.array([[features.index(f) for f in t.features] for t in trees]),
                   np.array([t.limits for t in trees]), np.array([t.leaf_values for t in trees]))


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together until they have ``BLOCK_ROWS`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _bin_sums(columns: np.ndarray, start: np.ndarray | int, gradient: np.ndarray,
              size: int) -> np.ndarray:
    """Count and gradient per feature and bin, a row's bins being numbered from ``start`` on.

    Each row adds one number, a large unit plus its gradient.  Gradients lie between -4 and
    4, so together they stay below half a unit and the nearest multiple is the count.
    """
    unit = 16.0 * max(1, len(gradient))
    weight = unit + gradient
    both = np.stack([np.bincount(start + column, weight, size) for column in columns])
    count = np.rint(both / unit)
    return np.stack([count, both - count * unit], axis=1)


def _blocks(rows: DataFrame, features: list[str], label: str, cuts: list[np.ndarray]) -> RDD:
    """The rows as blocks, dealt evenly over the cores."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            bins = [np.searchsorted(c, batch.column(f).to_numpy())
                    .astype(np.uint8).tobytes() for f, c in zip(features, cuts, strict=True)]
            labels = batch.column(label).to_numpy()
            if not np.isin(labels, (0, 1)).all():
                raise ValueError(f"{label} holds other values than 0 and 1")
            yield pa.RecordBatch.from_pydict(
                {"bins": [b"".join(bins)], "signs": [(2 * labels - 1).astype(np.int8).tobytes()]})

    def number(part: int, packed: Iterable) -> Iterator[tuple[int, Block]]:
        for i, (bins, signs) in enumerate(packed):
            signs = np.frombuffer(signs, np.int8)
            yield part + i, ((part, i), np.frombuffer(bins, np.uint8).reshape(len(features), -1),
                             signs, np.zeros(len(signs), np.float32))

    packed = rows.select(label, *features).mapInArrow(pack, "bins binary, signs binary").rdd
    return (packed.mapPartitionsWithIndex(number)
            .partitionBy(packed.context.defaultParallelism, int).values())


def _add_tree(blocks: RDD, feature: np.ndarray, last: np.ndarray, value: np.ndarray) -> RDD:
    """The blocks with their margins moved by a tree's leaves."""
    def move(block: Block) -> Block:
        name, columns, signs, margin = block
        moved = margin + value[_leaves(columns, feature, last)]
        return name, columns, signs, moved.astype(np.float32)

    return blocks.map(move)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and last left bin that lower the squared error most, and the
    count and gradient of both children.  Without a gain all rows go left."""
    nodes, _, bins, _ = sums.shape
    left = sums.cumsum(axis=2)
    right = left[:, :, -1:] - left
    gain = sum(np.where(side[..., 0] > 0, side[..., 1] ** 2 / np.maximum(side[..., 0], 1), 0)
               for side in (left, right))
    gain = (gain - gain[:, :, -1:]).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    best[gain.max(axis=1) <= 1e-9] = bins - 1
    feature, last = np.divmod(best, bins)
    node = np.arange(nodes)
    return feature, last, np.stack([left[node, feature, last], right[node, feature, last]], axis=1)


def train_boosted_trees(rows: DataFrame, features: list[str], label: str, rounds: int = 60,
                        depth: int = 5, step: float = 0.1, share: float = 0.8,
                        max_bins: int = 32, seed: int = 7) -> BoostedTrees:
    """Fit ``rounds`` trees to the log loss, each to a random ``share`` of the rows.

    ``rows`` is read several times, so it should be stored.  Features are numbers without
    NULL.  The edges of their bins (256 at most) are quantiles of about ``EDGE_ROWS`` random
    rows; the trees are fitted to all rows.  ``depth`` is 8 at most.
    """
    some = rows.sample(min(1.0, EDGE_ROWS / max(1, rows.count())), seed)
    quantiles = some.approxQuantile(features, [i / max_bins for i in range(1, max_bins)], 0.001)
    if not all(quantiles):
        raise ValueError("There are no rows to train on")
    cuts = [np.unique(q) for q in quantiles]
    limits = np.array([np.pad(c, (0, max_bins - len(c)), constant_values=np.inf) for c in cuts])

    def add_up(blocks: RDD, tree: int, feature: np.ndarray, last: np.ndarray,
               slots: np.ndarray) -> np.ndarray:
        """Count and gradient per slot, feature and bin; a node in slot -1 is left out."""
        size = (slots.max() + 1) * max_bins

        def add(part: Iterable[Block]) -> Iterator[np.ndarray]:
            sums = np.zeros((len(features), 2, size))
            for name, columns, signs, margin in part:
                drawn = np.random.default_rng([seed, tree, *name]).integers(
                    0, 2 ** 16, len(signs), np.uint16) < round(share * 2 ** 16)
                start = 0
                if len(feature):
                    slot = slots[_leaves(columns, feature, last)]
                    drawn &= slot >= 0
                    start = slot[drawn] * max_bins
                chosen = np.flatnonzero(drawn)
                signs, margin = signs[chosen], margin[chosen]
                gradient = 4 * signs / (1 + np.exp(2 * signs * margin))
                sums += _bin_sums(columns.take(chosen, axis=1), start, gradient, size)
            yield sums

        sums = blocks.mapPartitions(add).reduce(np.add)
        return sums.reshape(len(features), 2, -1, max_bins).transpose(2, 0, 3, 1)

    blocks = _blocks(rows, features, label, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    trees = []
    for tree in range(rounds):
        earlier = blocks
        if tree:
            blocks = _add_tree(blocks, feature, last, value).persist(StorageLevel.MEMORY_AND_DISK)
        feature = last = np.zeros(0, np.intp)
        sums = add_up(blocks, tree, feature, last, np.zeros(1, np.intp))
        if tree:
            earlier.unpersist()
        for level in range(depth):
            best, bins, children = _best_splits(sums)
            feature, last = np.append(feature, best), np.append(last, bins)
            if level < depth - 1:
                node = np.arange(len(best))
                small = 2 * node + (children[:, 1, 0] < children[:, 0, 0])
                slots = np.full(2 * len(node), -1)
                slots[small] = node
                counted = add_up(blocks, tree, feature, last, slots)
                sums = np.repeat(sums, 2, axis=0)
                sums[small ^ 1] -= counted
                sums[small] = counted
        count, gradient = children.reshape(-1, 2).T
        # At margin 0 half the gradient is the label itself, which the first tree fits in full.
        value = (step if tree else 0.5) * gradient / np.maximum(count, 1)
        trees.append((feature, limits[feature, last], value))
    blocks.unpersist()
    return BoostedTrees(features, *map(np.array, zip(*trees, strict=True)))
