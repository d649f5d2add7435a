import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.language_id import (Lattice, distinct_words, expected_counts,
                                      identify_from_labels, word_scores)

PIECES = [b" a", b" ab", b"b", b"ba", b"c", b"abc", b" ", b"bc"]
P = np.array([[0.1, 0.3], [0.2, 0.05], [0.05, 0.2], [0.1, 0.1], [0.2, 0.1], [0.1, 0.05],
              [0.05, 0.1], [0.2, 0.1]])
FLOOR = 1e-3


def segmentations(word: bytes):
    """All ways to cut a word into known pieces or single bytes, as lists of pieces or None."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        head = word[:n]
        for rest in segmentations(word[n:]):
            if head in PIECES:
                yield [PIECES.index(head), *rest]
            if n == 1:
                yield [None, *rest]


def probability(cut: list, language: int) -> float:
    return float(np.prod([FLOOR if i is None else P[i, language] for i in cut]))


def test_scores_and_counts_sum_over_all_segmentations():
    texts = ["ab abc, c ABBA ab", "bcbcb"]
    lattice = Lattice(PIECES)
    (_, letters, lengths, number, rows), = distinct_words(pa.array(texts))
    words = [bytes(w[:n]) for w, n in zip(letters, lengths)]
    assert [words[i] for i in number] == [b" ab", b" abc", b" c", b" abba", b" ab", b" bcbcb"]
    assert rows.tolist() == [0, 5, 6]
    logs = word_scores(lattice, letters, lengths, P, FLOOR)
    times = np.bincount(number)
    counts = expected_counts(lattice, letters, lengths, times, P[:, 1], FLOOR)
    plain = np.zeros(len(PIECES))
    for word, log, n in zip(words, logs, times):
        cuts = list(segmentations(word))
        for language in (0, 1):
            assert np.exp(log[language]) == pytest.approx(
                sum(probability(c, language) for c in cuts))
        total = sum(probability(c, 1) for c in cuts)
        for cut in cuts:
            for piece in filter(lambda x: x is not None, cut):
                plain[piece] += n * probability(cut, 1) / total
    assert counts == pytest.approx(plain)


def test_held_out_texts_get_their_language(spark):
    first, second = "aeiou,bcdfg", "aeiou,klmnp"
    known = documents(spark, [prose(i, 60, first) for i in range(30)], "one").unionByName(
        documents(spark, [prose(i, 60, second) for i in range(60)], "two"))
    new = documents(spark, [prose(100 + i, 40, first if i % 2 else second) for i in range(60)])
    new = new.withColumn("score", F.lit("clash"))
    for row in identify_from_labels(new, known).collect():
        assert row.lang_pred == ("one" if row.doc_id % 2 else "two") and 0.5 < row.score <= 1


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, [None, "", " \n", "12 #$ €", "x", "é"]).unionByName(
        odd_documents(spark).withColumn("doc_id", F.lit(99)))
    known = documents(spark, [prose(i, 60) for i in range(10)])
    rows = identify_from_labels(docs, known).collect()
    assert len(rows) == docs.count()
    for row in rows:
        letters = any(c.isalpha() for c in row.text or "")
        assert row.lang_pred == ("xx" if letters else "und") and 0 <= row.score <= 1
    nothing = identify_from_labels(docs, known.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert identify_from_labels(docs.limit(0), known).count() == 0
