import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.near_duplicates import row_identity
from tidemark.llm.passages import (cut_passages, repeated_passages, shared_passages,
                                   wide_nodes)


def test_wide_nodes_are_those_of_the_cartesian_tree():
    pick = np.random.default_rng(1)
    for size in (3, 10, 60, 200):
        values = pick.permutation(size).astype(np.uint64) + np.uint64(1)
        for width in (1, 2, 7, 10):
            expected = []
            for p in range(size):
                first = next((i + 1 for i in range(p, -1, -1) if values[i] < values[p]), 0)
                last = next((i for i in range(p, size) if values[i] < values[p]), size)
                if last - first >= width:
                    expected.append(p)
            assert wide_nodes(values, width).tolist() == expected


def test_shared_passages_are_found_and_clean_documents_left_alone(spark):
    passage, near = prose(90, 55), prose(91, 120).split()
    near[60] = "edited"
    texts = [prose(i, 150) for i in range(40)]
    for i in range(10):
        texts[i] += " " + passage + "\n" + prose(500 + i, 30 + i)
    texts[20] += " " + prose(91, 120)
    texts[21] = " ".join(near) + " " + texts[21]
    texts[30] += " " + prose(92, 40)  # too short to count
    texts[31] += " " + prose(92, 40)
    docs = documents(spark, texts)
    rows = repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} | {r.other_id for r in rows} == {*range(10), 20, 21}
    for r in rows:
        own, other = texts[r.doc_id].split(), texts[r.other_id].split()
        assert r.n_words >= 50 and r.similarity >= 0.75
        assert own[r.first_word] == other[r.other_first_word]
    assert all(r.n_words == 55 for r in rows if r.doc_id < 10)


def test_a_passage_is_found_though_many_documents_hold_excerpts(spark):
    passage = prose(90, 60).split()
    texts = [f"{prose(i, 60)} {' '.join(passage)} {prose(50 + i, 60)}" for i in range(2)]
    for i in range(150):
        start = i % 20
        excerpt = " ".join(passage[start:start + 40])
        texts.append(f"{prose(1000 + i, 30)} {excerpt} {prose(2000 + i, 30)}")
    rows = repeated_passages(documents(spark, texts)).collect()
    assert [({r.doc_id, r.other_id}, r.n_words) for r in rows] == [({0, 1}, 60)]


def test_a_phrase_that_also_stands_elsewhere_does_not_hide_a_near_copy(spark):
    passage = prose(90, 100).split()
    near = passage[:30] + ["edited"] + passage[31:70] + ["twice"] + passage[71:]
    for phrase in (passage[40:45], passage[29:34]):  # one that both hold, one that was edited
        texts = [f"{prose(1, 300)} {' '.join(phrase)} {prose(2, 300)} {' '.join(passage)}",
                 f"{' '.join(near)} {prose(3, 80)}"]
        (row,) = repeated_passages(documents(spark, texts)).collect()
        assert row.n_words == 100 and row.similarity > 0.75


def test_repetitive_texts_are_compared_in_bounded_time():
    words = np.tile(np.arange(3, dtype=np.uint16), 30_000)
    ((first, n, _, similarity),) = shared_passages(words, words[1:], 50, 75)
    assert (first, similarity) == (0, 1) and n >= 89_990
    assert shared_passages(words, np.arange(200, dtype=np.uint16) + 7, 50, 75) == []


def test_cutting_leaves_each_passage_once(spark):
    passage = prose(90, 60)
    texts = [f"{prose(i, 20)} {passage}\n{prose(50 + i, 20)}" for i in range(6)] + [passage]
    docs = documents(spark, texts).unionByName(odd_documents(spark).withColumn(
        "doc_id", F.col("doc_id") + 100)).withColumn("spans", F.lit(1))
    cut = cut_passages(docs, repeated_passages(docs))
    assert cut.columns == docs.columns
    rows = {r.doc_id: r.text for r in cut.collect()}
    whole = [i for i in range(7) if passage in rows.get(i, "")]
    assert len(whole) == 1
    for i in set(range(6)) - set(whole):
        assert rows[i].split() == (prose(i, 20) + " " + prose(50 + i, 20)).split()
    assert (6 in rows) == (whole == [6])
    assert rows[102] == "" and rows[100] is None and rows[109] == "été \U0001f600 \x00\x1f 12"


def test_hot_documents_share_out_their_partners(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.passages.MAX_PARTNERS", 3)
    text = prose(5, 70)
    docs = documents(spark, [f"{text} {random.Random(i).random()}" for i in range(25)])
    rows = repeated_passages(docs).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 24
    assert repeated_passages(row_identity(docs).limit(0)).count() == 0
