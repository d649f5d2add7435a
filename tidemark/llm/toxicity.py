"""Toxic passages by maximum-scoring segment search.

Every word has a weight: the log-odds of its occurrence in toxic against clean
texts under a Dirichlet prior, taken from the word itself or else from its
longest known beginning, and a small negative weight for all others.  One linear
scan finds every passage whose weight cannot be raised by growing or shrinking
it.  Extreme-value statistics turn a passage's weight into the evidence that
clean text of that length would not reach it, and a logistic curve turns a
document's evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import (ALPHANUMERIC, LOWER_CODES, Words, hash_spans, mix,
                                text_words)
from tidemark.sources.tables import read_table

# Labelled texts of each class that the fit uses, about.
MAX_TEXTS = 20_000
# Bytes of a word's beginnings; 0 is the whole word.
STEMS = (0, 8, 6, 4)
PRIOR_TEXTS = 50.0
# Signed log-likelihood ratio that a feature must exceed.
MIN_EVIDENCE = 12.0
K = 0.1


def features(words: Words, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word's beginning of ``stem`` bytes, and which words are that long."""
    if not stem:
        return words.hash, np.ones(len(words.hash), dtype=bool)
    long = words.end - words.start > stem
    start = words.start[long]
    return mix(hash_spans(words.data, start, start + stem, LOWER_CODES) + np.uint64(stem)), long


@dataclass
class ToxicWords:
    """Sorted feature hashes with their weights, and the calibration."""

    hashes: np.ndarray
    weights: np.ndarray
    other: float = -0.1
    scale: float = 1.0
    intercept: float = -4.0
    slope: float = 1.0

    def word_weights(self, words: Words) -> np.ndarray:
        """Weight of each word; 0 stands for a word without a known feature."""
        found = np.zeros(len(words.hash))
        if not len(self.hashes):
            return found
        for stem in STEMS:
            h, of = features(words, stem)
            at = np.searchsorted(self.hashes, h)
            at[at == len(self.hashes)] = 0
            hit = np.where(self.hashes[at] == h, self.weights[at], 0.0)
            own = np.zeros(len(found))
            own[of] = hit
            found = np.where(found == 0, own, found)
        return found


def best_segments(at: np.ndarray, weights: np.ndarray, other: float
                  ) -> list[tuple[int, int, float]]:
    """All maximal segments of a text: first word, last word + 1 and weight.

    ``at`` and ``weights`` hold the words with positive weight; all other words
    weigh ``other``.  Candidates stand in a list with their running totals, and a
    new one joins the nearest earlier one that begins lower, unless that ends as high.
    Each remembers which one that is, so the search skips all between them and the
    whole scan takes linear time.
    """
    # First and last word, totals before and after, nearest earlier one that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, place = 0.0, 0
    for word, weight in zip(at.tolist(), weights.tolist()):
        total += other * (word - place)
        first, low = word, total
        total, place = total + weight, word + 1
        j = len(found) - 1
        while j >= 0:
            if found[j][2] < low:
                if found[j][3] >= total:
                    break
                first, low = found[j][0], found[j][2]
                earlier = found[j][4]
                del found[j:]
                j = earlier
            else:
                j = found[j][4]
        found.append((first, place, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def evidence(segments: list[tuple[int, int, float]], n_words: int, scale: float
             ) -> list[tuple[int, int, float]]:
    """Segments that clean text of ``n_words`` is expected to hold less than once."""
    noise = np.log(K * max(n_words, 1 / K))
    return [(a, b, scale * s - noise) for a, b, s in segments if scale * s > noise]


def text_passages(texts: pa.Array, model: ToxicWords
                  ) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
    """Row, number of words and significant passages of each text."""
    for row, words in text_words(texts, ALPHANUMERIC):
        weights = model.word_weights(words)
        at = np.flatnonzero(weights > 0)
        cuts = np.searchsorted(at, words.first)
        for i, n in enumerate(np.diff(words.first)):
            own = at[cuts[i]:cuts[i + 1]]
            yield row + i, int(n), evidence(best_segments(
                own - words.first[i], weights[own], model.other), int(n), model.scale)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, by label, that hold each feature."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        hashes, labels = [], []
        for row, words in text_words(batch.column("text"), ALPHANUMERIC):
            of_row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            for stem in STEMS:
                h, long = features(words, stem)
                once = np.unique(np.rec.fromarrays([h, of_row[long]], names="h,row"))
                hashes.append(once.h)
                labels.append(toxic[row + once.row])
        if not hashes:
            continue
        h, at = np.unique(np.concatenate(hashes), return_inverse=True)
        label = np.concatenate(labels)
        yield pa.RecordBatch.from_arrays(
            [pa.array(h.view(np.int64)), pa.array(np.bincount(at, label == 1, len(h))),
             pa.array(np.bincount(at, label == 0, len(h)))], names=["feature", "toxic", "clean"])


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly damped logistic regression."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.array([-2.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (y - p)) - 0.1 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicWords:
    """Learn weights and calibration from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``max_texts`` labels of each class, 0 and 1, are drawn by a hash of the
    doc_id.  They are few enough to be sent to the documents, which stay where
    they are.  Rows with a null are left out.  Without texts of both classes, no
    word is toxic.
    """
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    model = ToxicWords(np.empty(0, np.uint64), np.empty(0))
    if len(sizes) < 2:
        return model
    share = F.when(F.col("toxic") == 1, min(1.0, max_texts / sizes[1])).otherwise(
        min(1.0, max_texts / sizes[0]))
    spark = docs.sparkSession
    drawn_labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = (docs.filter("text IS NOT NULL").select("doc_id", "text")
              .join(F.broadcast(drawn_labels), "doc_id").select("text", "toxic").checkpoint())
    # A third of the texts takes no part in the weights and tells what they are worth.
    spare = F.pmod(F.xxhash64("text", F.lit("spare")), F.lit(3)) == 0
    drawn = {r["toxic"]: r["count"] for r in
             sample.filter(~spare).groupBy("toxic").count().collect()}
    n1, n0 = float(drawn.get(1, 0)), float(drawn.get(0, 0))
    if not n1 or not n0:
        return model

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    both = F.col("toxic") + F.col("clean")
    ratio = 2 * (part(F.col("toxic"), both * (n1 / (n1 + n0)))
                 + part(F.col("clean"), both * (n0 / (n1 + n0))))
    prior = PRIOR_TEXTS * both / (n1 + n0)
    odds = F.log((F.col("toxic") + prior) / (n1 + PRIOR_TEXTS)
                 / ((F.col("clean") + prior) / (n0 + PRIOR_TEXTS)))
    chosen = (sample.filter(~spare)
              .mapInArrow(_feature_counts, "feature bigint, toxic double, clean double")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter((ratio > MIN_EVIDENCE) & (F.col("toxic") / n1 > F.col("clean") / n0))
              .select("feature", odds.alias("weight")).toArrow())
    h = chosen["feature"].to_numpy().view(np.uint64)
    order = np.argsort(h)
    model = ToxicWords(h[order], chosen["weight"].to_numpy()[order])
    sample = sample.filter(spare)
    shared = spark.sparkContext.broadcast(model)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = batch.column("text").filter(pa.array(
                batch.column("toxic").to_numpy(zero_copy_only=False) == 0))
            for _, words in text_words(clean, ALPHANUMERIC):
                weight, times = np.unique(np.round(shared.value.word_weights(words), 1),
                                          return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(weight), pa.array(times)],
                                                 names=["weight", "times"])

    seen = (sample.mapInArrow(hits, "weight double, times bigint").groupBy("weight")
            .agg(F.sum("times").alias("times")).toArrow())
    model.scale = extreme_value_scale(seen["weight"].to_numpy(), seen["times"].to_numpy(),
                                      model.other)
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            for row, _, passages in text_passages(batch.column("text"), shared.value):
                total[row] = sum(p[2] for p in passages)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(total, 1)), batch.column("toxic")],
                                             names=["evidence", "toxic"])

    kind = sample.schema["toxic"].dataType.simpleString()
    judged = (sample.mapInArrow(judge, f"evidence double, toxic {kind}")
              .groupBy("evidence", "toxic").count().toArrow())
    toxic, count = judged["toxic"].to_numpy(), judged["count"].to_numpy()
    # Back to the shares of the classes before the draw.
    weight = count * np.where(toxic == 1, sizes[1] / n1, sizes[0] / n0)
    weight = weight / max(weight.sum(), 1) * count.sum()
    model.intercept, model.slope = logistic(judged["evidence"].to_numpy(), toxic, weight)
    return model


def extreme_value_scale(weight: np.ndarray, times: np.ndarray, other: float) -> float:
    """The positive root of E[exp(scale * weight)] = 1 for the words of clean texts."""
    share, weight = times / times.sum(), np.where(weight > 0, weight, other)
    if not (weight > 0).any() or share @ weight >= 0:
        return 1.0
    low, high = 0.0, 1.0
    while share @ np.exp(high * weight) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * weight) < 1 else (low, middle)
    return high


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` (word ranges with their evidence).

    Null and empty texts have no passage and the lowest score.  Columns of these
    names in ``docs`` are replaced.
    """
    docs = docs.drop("score", "passages")
    added = "score double, passages array<struct<first:int,last:int,evidence:double>>"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                               ("evidence", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total, all_passages = np.zeros(len(batch)), []
            for row, _, passages in text_passages(batch.column("text"), model):
                total[row] = sum(p[2] for p in passages)
                all_passages.append([dict(zip(("first", "last", "evidence"), p))
                                     for p in passages])
            score = 1 / (1 + np.exp(-(model.intercept + model.slope * total)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(all_passages, kind)],
                names=[*batch.schema.names, "score", "passages"])

    return docs.mapInArrow(judge, StructType(docs.schema.fields
                                             + StructType.fromDDL(added).fields))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").filter(bucket != 2))
    docs = docs.withColumn("held_out", F.coalesce(bucket == 2, F.lit(False)))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "passages")
