"""Boosted trees: splits against brute force, learning, storage."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.boosting import BoostedTrees, _bin_sums, _blocks, train_boosted_trees


@pytest.fixture(scope="module")
def rows(spark):
    """4,000 made-up rows whose label depends on two features together, not on the third."""
    drawn = spark.range(4000, numPartitions=3).select(
        "id", *[F.pmod(F.hash("id", F.lit(c)), F.lit(20)).cast("double").alias(c) for c in "abc"])
    return drawn.withColumn("y", ((F.col("a") > 12) & (F.col("b") <= 6)).cast("int")).cache()


def test_one_split_is_the_best_of_all(spark, rows):
    model = train_boosted_trees(rows, ["a", "b", "c"], "y", rounds=1, depth=1, share=1.0)
    data = rows.toPandas()
    sign = 2 * data.y - 1
    errors = {(f, v): sum(((s - s.mean()) ** 2).sum() for s in (
        sign[data[f] <= v], sign[data[f] > v])) for f in "abc" for v in range(19)}
    best, limit = min(errors, key=errors.get)
    assert (model.features[model.feature[0, 0]], model.limit[0, 0]) == (best, limit)
    means = [sign[data[best] <= limit].mean(), sign[data[best] > limit].mean()]
    assert np.allclose(model.value[0], means)


def test_trees_learn_features_together_and_outlive_the_session_that_made_them(spark, rows):
    model = train_boosted_trees(rows, ["a", "b", "c"], "y", rounds=20, depth=3)
    scored = model.score(rows, "p").orderBy("id").toPandas()
    assert ((scored.p > 0.5) == (scored.y == 1)).all()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.save(spark, path)
    again = BoostedTrees.load(spark, path).score(rows, "p").orderBy("id").toPandas()
    assert (again.p == scored.p).all()


def test_a_row_takes_a_byte_per_feature_while_trees_are_grown(rows):
    blocks = _blocks(rows, ["a", "b", "c"], "y", [np.arange(19.0)] * 3).collect()
    assert sum(len(signs) for _, _, signs, _ in blocks) == 4000
    assert sum(bins.nbytes for _, bins, _, _ in blocks) == 3 * 4000


def test_small_batches_are_put_together_into_one_block_per_task(spark, rows):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "100")
    try:
        blocks = _blocks(rows, ["a", "b", "c"], "y", [np.arange(19.0)] * 3).collect()
    finally:
        spark.conf.set(size, before)
    assert len(blocks) == 3
    assert sum(len(signs) for _, _, signs, _ in blocks) == 4000


def test_counts_and_gradients_of_bins_are_told_apart():
    drawn = np.random.default_rng(1)
    columns, start = drawn.integers(0, 32, (3, 50_000), np.uint8), drawn.integers(0, 4, 50_000) * 32
    for gradient in (drawn.uniform(-4, 4, 50_000), np.full(50_000, -4.0), np.full(50_000, 4.0)):
        sums = _bin_sums(columns, start, gradient, 128)
        for column, (count, total) in zip(columns, sums, strict=True):
            assert (count == np.bincount(start + column, minlength=128)).all()
            assert np.allclose(total, np.bincount(start + column, gradient, 128), atol=1e-3)
    assert (_bin_sums(columns[:, :0], start[:0], gradient[:0], 128) == 0).all()


def test_training_needs_rows_and_labels_of_0_and_1(rows):
    with pytest.raises(ValueError, match="no rows"):
        train_boosted_trees(rows.filter("id < 0"), ["a"], "y", rounds=1)
    with pytest.raises(Exception, match="other values than 0 and 1"):
        train_boosted_trees(rows.withColumn("y", F.lit(2)), ["a"], "y", rounds=1)
