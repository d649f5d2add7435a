import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm import near_duplicates
from tidemark.llm.near_duplicates import drop_near_duplicates, link_sets, similar_components
from tidemark.operators.graph import connected_components


def roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The first member that each of ``n`` items is connected to."""
    root = list(range(n))
    for a, b in links * n:
        root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def all_links(sets: list[set]) -> list[tuple[int, int]]:
    return [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if a and b and 100 * len(a & b) >= 75 * len(a | b)]


def edited(text: str, seed: int, edits: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    edges += [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
    assert connected_components(table.limit(0)).count() == 0


def test_sets_link_as_in_a_comparison_of_all_pairs():
    pick = random.Random(3)
    base = [pick.sample(range(4000), 120) for _ in range(6)]
    sets = [set(b[:120 - k]) | set(pick.sample(range(9000), k)) for b in base for k in range(0, 40, 3)]
    got = link_sets([np.array(sorted(s), dtype=np.uint64) for s in sets], 75)
    expected = roots(len(sets), all_links(sets))
    assert [got.tolist().index(g) for g in got] == [expected.index(e) for e in expected]


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = [edited(prose(k, 90), 10 * k + e, e) for k in range(8) for e in range(6)]
    texts += [prose(3, 90).upper(), "a b", "A  b", "a b c", prose(4, 90) + " " + prose(5, 20)]
    docs = documents(spark, texts)
    docs = docs.unionByName(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 1000))
    for tile in (4096, 5):  # groups in one tile, and cut into parts
        monkeypatch.setattr(near_duplicates, "TILE_SETS", tile)
        rows = similar_components(docs).collect()
        by_row = {r.row_id: r for r in rows}
        table = near_duplicates.row_identity(docs).collect()
        assert len(rows) == len(table)
        sets = [shingles(r.text) for r in table]
        assert [by_row[r.row_id].n_shingles for r in table] == [len(s) for s in sets]
        expected = roots(len(table), all_links(sets))
        classes = [by_row[r.row_id]["class"] for r in table]
        for i, s in enumerate(sets):
            for j in range(i):
                same = classes[i] is not None and classes[i] == classes[j]
                assert same == (bool(s) and expected[i] == expected[j])


def test_one_row_of_each_class_stays(spark):
    docs = documents(spark, [prose(1, 60), edited(prose(1, 60), 1, 1), prose(2, 60), "", None,
                             prose(2, 60)]).withColumn("row_id", F.lit("clash"))
    docs = docs.unionByName(docs.filter("doc_id IN (2, 4)"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
