from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.source_mixing import mix_sources, source_targets


def shared_out(sizes: dict, weights: list, most: int) -> dict:
    """Targets by handing out what is over its limit again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while rest > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: rest * weight[s] / total for s in open_}
        rest = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 10, "c": 5, "d": 300, None: 70},
    {"a": 0, "b": 0}, {"B": 7, "a": 900, "é": 40, "": 3}, {"a": 5}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table, [1, 2, 3], 3).collect()}
    assert got == pytest.approx(shared_out(sizes, [1, 2, 3], 3))


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = documents(spark, [prose(i, 20 + 7 * (i % 40)) for i in range(400)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "hot").otherwise(
        F.concat(F.lit("s"), F.col("doc_id") % 9)))
    rows = mix_sources(docs, [1, 2, 3]).collect()
    assert len(rows) == 400
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source, r.target] += r.copies * r.size
    for (source, target), words in taken.items():
        largest = max(r.size for r in rows if r.source == source)
        assert abs(words - target) <= largest / 2
    again = mix_sources(docs.repartition(7), [1, 2, 3]).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_better_documents_are_drawn_more_often(spark):
    docs = documents(spark, [prose(i, 50) for i in range(600)])
    quality = F.when(F.col("doc_id") < 300, 1.0).otherwise(0.1)
    other = documents(spark, [prose(i, 50) for i in range(600, 1200)], source="web2")
    other = other.withColumn("doc_id", F.col("doc_id") + 600)
    rows = mix_sources(docs.unionByName(other), [1, 3], quality=quality).filter(
        "source = 'web'").collect()
    drawn = [r.doc_id for r in rows if r.copies]
    assert 290 <= len(drawn) <= 310
    assert sum(d < 300 for d in drawn) > 0.7 * len(drawn)


def test_odd_rows_all_have_a_place(spark):
    docs = odd_documents(spark).withColumn("target", F.lit("clash"))
    rows = mix_sources(docs, [1, 2, 3]).collect()
    assert len(rows) == docs.count()
    assert all(r.size == 0 for r in rows if not (r.text or "").strip())
    assert len({r.copies for r in rows if r.doc_id == 7}) == 1
    assert mix_sources(docs.limit(0), [1]).count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark):
    """Of fifty rows of one document, only as many are drawn as the budget has room for."""
    same = documents(spark, [prose(1, 80)] * 50, source="a")
    docs = same.withColumn("doc_id", same.doc_id * 0).unionByName(
        documents(spark, [prose(i, 100) for i in range(2, 42)], source="b"))
    for rows in (mix_sources(docs, [1, 2]).collect(),
                 mix_sources(docs.repartition(5), [1, 2]).collect()):
        assert len(rows) == 90
        own = [r for r in rows if r.source == "a"]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 40
        assert {r.copies for r in own} == {0, 1}
