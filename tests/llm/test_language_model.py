import math
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.language_model import (DEPTH, ContextTree, byte_grams, byte_stream, score_texts,
                                         text_runs)
from tidemark.llm.words import text_words
from tidemark.session import checkpoint_root


def tree_of(text: str, depth: int) -> tuple[ContextTree, bytes, np.ndarray]:
    (_, words), = text_words(pa.array([text]))
    stream, bounds = byte_stream(words)
    grams = byte_grams(stream, bounds, depth)
    keys, counts = np.unique(grams, return_counts=True)
    return ContextTree(keys, counts, depth), stream.tobytes(), grams


def test_stream_closes_words_and_texts():
    (_, words), = text_words(pa.array(["A  b\n", None, "", "é"]))
    stream, bounds = byte_stream(words)
    assert stream.tobytes() == "a b \n\n\né \n".encode()
    assert bounds.tolist() == [0, 5, 6, 7, 11]


def test_tree_mixes_estimates_as_defined():
    """Context-tree weighting written out from its recursive definition."""
    depth = 2
    tree, stream, grams = tree_of("abba abab baab abba", depth)
    padded = b"\n" * depth + stream
    seen = [(padded[i - depth:i], padded[i]) for i in range(depth, len(padded))]

    def bits(byte):
        return [(byte >> (8 - k), (byte >> (7 - k)) & 1) for k in range(8)]

    @cache
    def counts(context, path, level):
        own = [b for c, b in seen if c.endswith(context) and b >> (8 - level) == path]
        ones = sum(bits(b)[level][1] for b in own)
        return len(own) - ones, ones

    def kt(zeros, ones):
        return math.exp(math.lgamma(zeros + .5) + math.lgamma(ones + .5)
                        - math.lgamma(zeros + ones + 1)) / math.pi

    @cache
    def weighted(context, path, level):
        own = kt(*counts(context, path, level))
        if len(context) == depth:
            return own
        longer = {c[-len(context) - 1:] for c, _ in seen if c.endswith(context)}
        return 0.5 * own + 0.5 * math.prod(weighted(c, path, level) for c in longer)

    def predicted(context, path, level, size=0):
        own = context[len(context) - size:]
        zeros, ones = counts(own, path, level)
        one = (ones + .5) / (zeros + ones + 1)
        if size == depth:
            return one
        share = 0.5 * kt(zeros, ones) / weighted(own, path, level)
        return share * one + (1 - share) * predicted(context, path, level, size + 1)

    got = np.exp(tree.log_probabilities(grams))
    for (context, byte), p in zip(seen, got):
        expected = 1.0
        for level, (path, bit) in enumerate(bits(byte)):
            one = predicted(context, path, level)
            expected *= one if bit else 1 - one
        assert p == pytest.approx(expected, rel=1e-5)


def test_all_next_bytes_sum_to_one():
    tree, _, grams = tree_of(prose(1, 400), 4)
    contexts = np.concatenate([np.unique(grams >> np.uint64(8))[::7],
                               np.array([0x01020304, 0x20610102], np.uint64)])
    every = (contexts[:, None] << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    total = np.exp(tree.log_probabilities(every.ravel())).reshape(every.shape).sum(axis=1)
    assert total == pytest.approx(np.ones(len(contexts)), abs=1e-4)


@pytest.mark.parametrize("max_words", [1_000_000, 20])
def test_scores(spark, max_words):
    docs = documents(spark, [prose(i, 80) for i in range(40)] + [prose(1, 40).upper()])
    docs = docs.unionByName(odd_documents(spark)).selectExpr(
        "doc_id", "text", "coalesce(doc_id % 4 = 0, false) AS held_out", "'clash' AS score")
    training = docs.filter("NOT held_out")
    found = score_texts(docs, training, max_words=max_words, max_grams=3000).collect()

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall("[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total = sum(counts.values())
    expected = Counter()
    for r in docs.collect():
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        expected[(r.doc_id, len(own), sum(counts[t] > 0 for t in own), round(base, 4))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4))
                   for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)


@pytest.mark.parametrize("max_grams", [250_000, 500])
def test_contexts_keep_their_length_in_a_large_corpus(spark, max_grams):
    """Scores equal those of one whole tree, however few n-grams a part of it holds."""
    texts = [prose(i, 60) for i in range(30)] + ["Unseen, WORDS: été", None]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id >= 25 AS held_out")
    (_, words), = text_words(pa.array(texts))
    stream, bounds = byte_stream(words)
    grams = byte_grams(stream, bounds, 5)
    tree = ContextTree(*np.unique(grams[:bounds[25]], return_counts=True), 5)
    expected = np.add.reduceat(tree.log_probabilities(grams), bounds[:-1]) / math.log(10)
    rows = score_texts(docs, docs.filter("NOT held_out"), max_grams=max_grams).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r.doc_id)] == pytest.approx(expected)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None]).selectExpr("doc_id", "text", "true AS held_out")
    rows = score_texts(docs, docs.limit(0)).collect()
    assert [r.n_known for r in rows] == [0, 0] and all(r.score < 0 for r in rows)
    assert score_texts(docs.limit(0), docs).count() == 0


def test_the_texts_ngrams_are_kept_compressed(spark):
    """The packed texts and their n-grams take less than the plain n-grams alone."""
    docs = documents(spark, [prose(i, 200) for i in range(100)]).selectExpr(
        "doc_id", "false AS held_out", "text")
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def files() -> set[Path]:
        return {f for f in root.rglob("*") if f.is_file()}

    before = files()
    score_texts(docs, docs)
    kept = sum(f.stat().st_size for f in files() - before if "language_model_runs" in f.parts)
    assert 0 < kept < text_runs(docs, DEPTH).selectExpr("sum(8 * size(grams))").head()[0]
