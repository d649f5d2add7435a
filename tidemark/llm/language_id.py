"""Language identification with unigram pieces and summed segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's score is the sum over its words.  The probabilities
are fitted by expectation-maximisation on a bounded sample of labelled texts.

Work is done per distinct word of a batch, position by position for all words
at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import LOWER, byte_set, find_words, mix, text_slices
from tidemark.sources.tables import read_table

UNKNOWN = "und"
# Labelled texts per language that the fit uses, about.
MAX_TEXTS = 3000
ROUNDS = 4
LONGEST_PIECE = 10
# Longer words are cut at this many bytes.
LONGEST_WORD = 32
BATCH_BYTES = 4 << 20
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_CODES = np.random.Generator(np.random.PCG64(5)).integers(1, 2 ** 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def public_pieces(vocabulary: str | None = None) -> list[bytes]:
    """Lower-case pieces of a SentencePiece model; a leading space marks a word's start.

    ``vocabulary`` is the model's path, by default piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode()
              for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p.strip())


class Lattice:
    """All pieces inside words, for many words at once."""

    def __init__(self, pieces: list[bytes]):
        h = np.array([self._hash(np.frombuffer(p, np.uint8)) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(h)
        self.hashes = h[self.order]
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[h >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: np.ndarray) -> np.uint64:
        h = np.zeros(1, dtype=np.uint64)
        for byte in piece[::-1]:
            h = h * _STEP + _CODES[byte]
        return mix(h)[0]

    def arcs(self, letters: np.ndarray, lengths: np.ndarray
             ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield start, end, words and pieces, by end; words must be in falling length."""
        for end in range(1, letters.shape[1] + 1):
            longest = int(np.searchsorted(-lengths, -end, side="right"))
            h = np.zeros(longest, dtype=np.uint64)
            for start in range(end - 1, max(-1, end - 1 - LONGEST_PIECE), -1):
                h = h * _STEP + _CODES[letters[:longest, start]]
                full = mix(h)
                maybe = np.flatnonzero(self.known[full >> np.uint64(44)])
                at = np.searchsorted(self.hashes, full[maybe])
                at[at == len(self.hashes)] = 0
                found = self.hashes[at] == full[maybe]
                yield start, end, maybe[found], self.order[at[found]]


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray,
                                                      np.ndarray]]:
    """Per run of rows: first row, letters and lengths of distinct words, and where they stand.

    The last two arrays give each word's number among the distinct ones, and the
    bounds of the rows in them.
    """
    for row, data, bounds in text_slices(texts, BATCH_BYTES):
        words = find_words(data, bounds, LETTERS, fold_case=True)
        parts = np.maximum(1, -(-(words.end - words.start) // LONGEST_WORD))
        if (parts > 1).any():
            first = np.concatenate([[0], np.cumsum(parts)])
            of = np.repeat(np.arange(len(parts)), parts)
            nth = np.arange(len(of)) - first[of]
            start = words.start[of] + nth * LONGEST_WORD
            end = np.minimum(start + LONGEST_WORD, words.end[of])
            key = mix(words.hash[of] + nth.astype(np.uint64))
            rows = first[words.first]
        else:
            start, end, key, rows = words.start, words.end, words.hash, words.first
        _, at, number = np.unique(key, return_index=True, return_inverse=True)
        lengths = end[at] - start[at]
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        at, lengths = at[order], lengths[order]
        letters = np.full((len(at), int(lengths.max(initial=0)) + 1), 0x20, dtype=np.uint8)
        for i in range(letters.shape[1] - 1):
            n = int(np.searchsorted(-lengths, -i, side="left"))
            letters[:n, i + 1] = LOWER[data[start[at[:n]] + i]]
        yield row, letters, lengths + 1, place[number], rows


def word_scores(lattice: Lattice, letters: np.ndarray, lengths: np.ndarray,
                model: np.ndarray, floor: float) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations.

    ``model`` holds a row of language probabilities per piece.  Any single byte
    may stand alone at probability ``floor``.
    """
    out = np.empty((len(letters), model.shape[1]))
    for low in range(0, len(letters), 20_000):
        part, size = letters[low:low + 20_000], lengths[low:low + 20_000]
        part = part[:, :int(size[0])]
        forward = np.zeros((part.shape[1] + 1, len(part), model.shape[1]))
        forward[0] = 1
        for start, end, words, pieces in lattice.arcs(part, size):
            if start == end - 1:
                forward[end] += forward[start] * floor
            forward[end, words] += forward[start, words] * model[pieces]
        out[low:low + 20_000] = np.log(forward[size, np.arange(len(part))])
    return out


def expected_counts(lattice: Lattice, letters: np.ndarray, lengths: np.ndarray,
                    times: np.ndarray, model: np.ndarray, floor: float) -> np.ndarray:
    """How often each piece is expected in words that occur ``times`` often, in one language."""
    total = np.zeros(len(model))
    for low in range(0, len(letters), 20_000):
        part, size = letters[low:low + 20_000], lengths[low:low + 20_000]
        part = part[:, :int(size[0])]
        every = np.arange(len(part))
        arcs = list(lattice.arcs(part, size))
        forward = np.zeros((part.shape[1] + 1, len(part)))
        forward[0] = 1
        for start, end, words, pieces in arcs:
            if start == end - 1:
                forward[end] += forward[start] * floor
            forward[end, words] += forward[start, words] * model[pieces]
        backward = np.zeros_like(forward)
        backward[size, every] = times[low:low + 20_000] / forward[size, every]
        for start, end, words, pieces in reversed(arcs):
            if start == end - 1:
                backward[start] += backward[end] * floor
            through = backward[end, words] * model[pieces]
            backward[start, words] += through
            total += np.bincount(pieces, forward[start, words] * through, minlength=len(total))
    return total


def fit_languages(labelled: DataFrame, pieces: list[bytes], max_texts: int = MAX_TEXTS,
                  rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece in each of them.

    ``labelled`` holds text and lang; about ``max_texts`` texts of each language
    are drawn by a hash of the text.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces), 0))
    share = F.get(F.array(*[F.lit(min(1.0, max_texts / sizes[x])) for x in languages]),
                  F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    sample = sample.repartition(2 * labelled.sparkSession.sparkContext.defaultParallelism,
                                F.xxhash64("text")).checkpoint()
    lattice = Lattice(pieces)
    model = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        now = labelled.sparkSession.sparkContext.broadcast((lattice, languages, model))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, languages, model = now.value
            for batch in batches:
                langs = np.array(batch.column("lang").to_pylist(), dtype=object)
                for k, lang in enumerate(languages):
                    own = batch.column("text").filter(pa.array(langs == lang))
                    total = np.zeros(len(model))
                    for _, letters, lengths, number, _ in distinct_words(own):
                        if len(lengths):
                            total += expected_counts(lattice, letters, lengths,
                                                     np.bincount(number), model[:, k], 1e-7)
                    piece = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(piece), pa.array(np.full(len(piece), k)),
                         pa.array(total[piece])], names=["piece", "language", "expected"])

        counts = (sample.mapInArrow(expect, "piece bigint, language bigint, expected double")
                  .groupBy("piece", "language").agg(F.sum("expected").alias("expected"))
                  .toArrow())
        model = np.full((len(pieces), len(languages)), 0.1)
        model[counts["piece"].to_numpy(), counts["language"].to_numpy()] += \
            counts["expected"].to_numpy()
        model /= model.sum(axis=0)
    return languages, model


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def identify_languages(docs: DataFrame, languages: list[str], pieces: list[bytes],
                       model: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each document.

    The score compares the languages' mean log-probability per word and lies
    between 0 and 1.  A null text, one without a letter, or any text when no
    language is known, is `und` with score 0.  Columns of these names in
    ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast((Lattice(pieces), languages, model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, languages, model = shared.value
        for batch in batches:
            best = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            for row, letters, lengths, number, rows in distinct_words(batch.column("text")):
                counts = np.diff(rows)
                full = np.flatnonzero(counts)
                if not len(full) or not languages:
                    continue
                logs = word_scores(lattice, letters, lengths, model, 1e-7)
                mean = np.stack([np.add.reduceat(logs[:, k][number], rows[:-1][full])
                                 for k in range(len(languages))], axis=1) / counts[full, None]
                odds = np.exp(mean - mean.max(axis=1, keepdims=True))
                best[row + full] = mean.argmax(axis=1)
                scores[row + full] = 1 / odds.sum(axis=1)
            texts = batch.column("text")
            names = [languages[b] if b >= 0 and has_letter(texts[i].as_py()) else UNKNOWN
                     for i, b in enumerate(best)]
            scores[np.array(names, dtype=object) == UNKNOWN] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType(docs.schema.fields + StructType.fromDDL(
        "lang_pred string, score double").fields)
    return docs.mapInArrow(predict, schema)


def identify_from_labels(docs: DataFrame, labelled: DataFrame, vocabulary: str | None = None
                         ) -> DataFrame:
    """Fit the languages on ``labelled`` (text, lang) and identify those of ``docs``."""
    pieces = public_pieces(vocabulary)
    languages, model = fit_languages(labelled, pieces)
    return identify_languages(docs, languages, pieces, model)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    found = identify_from_labels(docs.select("doc_id", "held_out", "text"),
                                 docs.filter("NOT held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
