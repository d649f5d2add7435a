import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows: list, entries: int, rounds: int = 4) -> tuple[dict, list]:
    """Codes and errors by id, comparing every part with every entry in each round."""
    kept = sorted((r[0], [math.floor(1024 * x) for x in r[1]]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][1]) // 4
    codes, errors, books = {i: "" for i, _ in kept}, {i: 0 for i, _ in kept}, []
    for p in range(4):
        points = np.array([v[p * width:(p + 1) * width] for _, v in kept], dtype=np.int64)
        book = points[:entries].copy()
        for number in range(rounds + 1):
            square = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            own = [min(range(len(book)), key=lambda k: (row[k], k)) for row in square]
            if number < rounds:
                for k in set(own):
                    mine = points[[o == k for o in own]]
                    book[k] = mine.sum(axis=0) // len(mine)
        for (i, _), k, row in zip(kept, own, square):
            codes[i] += f"{k:02x}"
            errors[i] += row[k]
        books.append(book.tolist())
    return {i: (codes[i], errors[i]) for i in codes}, books


def check(spark, rows: list, entries: int) -> None:
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5),
                                    entries=entries)
    want, want_books = plain_codes(rows, entries)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == want
    assert books.tolist() == want_books


def test_codes_equal_a_search_of_all_entries(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(40, 16)) / 4
    near = centres[pick.integers(0, 40, 1500)] + pick.normal(size=(1500, 16)) / 40
    rows = [(int(i), [float(x) for x in np.float32(v)], int(i) % 3)
            for i, v in zip(pick.permutation(1500), near)]
    check(spark, rows, 64)
    # Few different values: many equal distances, entries without parts and repeats.
    coarse = np.round(near * 2) / 2
    check(spark, [(i, [float(x) for x in v], None) for i, v in enumerate(coarse)], 100)


def test_broken_vectors_go_and_odd_tables_work(spark):
    good = [(i, [i / 7, -i / 5, i * i / 9, 1.0], None if i % 2 else 1) for i in range(9)]
    good = [(i, [float(x) for x in np.float32(v)], label) for i, v, label in good]
    broken = [(20, None, 1), (21, [1.0, None, 0.0, 0.0], 1), (22, [float("nan")] * 4, 1),
              (-1, [0.0, float("inf"), 0.0, 0.0], None)]
    check(spark, good + broken, 256)
    table = spark.createDataFrame(good + broken + [(30, [1.0], 2)], SCHEMA)
    named = table.select("vec_id", F.lit("x").alias("code"), "embedding", F.lit(1).alias("near"),
                         F.col("label").alias("point"))
    found, _ = compress_vectors(named.unionByName(named))
    assert found.columns == ["vec_id", "near", "point", "code", "error"]
    assert found.count() == 18 and found.filter("error > 0 OR near <> 1").count() == 0
    assert compress_vectors(table.limit(0))[0].count() == 0
    assert compress_vectors(table.filter("vec_id = 30"))[0].first().code == "00000000"
    assert compress_vectors(table.select("vec_id", F.array().cast("array<float>").alias(
        "embedding")))[0].count() == table.count()
