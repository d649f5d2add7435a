import random
import time

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.toxicity import best_segments, fit_toxicity, score_toxicity

# Made-up insults.
BAD = ["zzgrub", "zzgrubbing", "qworp", "qworpish"]


def maximal_segments(scores: list[float]) -> list[tuple[int, int]]:
    """The best segment, then those of what is left and right of it, and so on."""
    best = max(((round(sum(scores[i:j]), 9), i - j, i, j) for i in range(len(scores))
                for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    total, _, i, j = best
    if total <= 0:
        return []
    right = [(a + j, b + j) for a, b in maximal_segments(scores[j:])]
    return [*maximal_segments(scores[:i]), (i, j), *right]


def test_segments_equal_a_search_of_all():
    pick = random.Random(2)
    for _ in range(300):
        scores = [pick.choice([2.3, 1.1, 3.7, -0.61, -0.61, -0.61, -0.61, -0.61])
                  for _ in range(pick.randint(0, 25))]
        at = np.array([i for i, s in enumerate(scores) if s > 0], dtype=np.int64)
        found = best_segments(at, np.array([scores[i] for i in at]), -0.61)
        assert [(a, b) for a, b, _ in found] == maximal_segments(scores)
        for a, b, total in found:
            assert abs(total - sum(scores[a:b])) < 1e-9


def insulted(seed: int, n_words: int) -> str:
    pick, words = random.Random(seed), prose(seed, n_words).split()
    start = pick.randrange(len(words) - 30)
    for i in range(start, start + 30, 4):
        words[i] = pick.choice(BAD)
    return " ".join(words)


def test_held_out_texts_and_their_passages(spark):
    texts = [insulted(i, 150) if i % 5 == 0 else prose(i, 150) for i in range(500)]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    model = fit_toxicity(docs, labels.filter("doc_id < 350"))
    rows = score_toxicity(docs.filter("doc_id >= 350"), model).collect()
    wrong = [r.doc_id for r in rows if (r.score >= 0.3) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 2
    for r in rows:
        words = r.text.split()
        for passage in r.passages if r.doc_id % 5 == 0 else []:
            assert words[passage.first] in BAD and words[passage["last"] - 1] in BAD


def test_odd_rows_and_missing_classes(spark):
    docs = odd_documents(spark)
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    for some in (labels, labels.filter("toxic = 1"), labels.limit(0)):
        rows = score_toxicity(docs, fit_toxicity(docs, some)).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels)).count() == 0


def test_scattered_words_take_linear_time():
    """Single words far apart never join; comparing each with all before takes minutes."""
    at = np.arange(80_000, dtype=np.int64) * 30
    start = time.perf_counter()
    assert len(best_segments(at, np.ones(len(at)), -0.1)) == len(at)
    assert time.perf_counter() - start < 10
