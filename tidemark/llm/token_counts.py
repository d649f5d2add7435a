"""Token counts of texts, from the lengths of their pre-tokens.

A tokenizer merges neighbouring characters only where some piece of its
vocabulary holds both.  Cutting a text everywhere else gives pre-tokens that are
encoded independently, so a text's count is the sum of their lengths.  Lengths of
frequent pre-tokens are broadcast; each Python worker encodes the others and
remembers them.  Pre-tokens never leave the task that reads their text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import hash_spans, text_slices
from tidemark.sources.tables import read_table

# Texts from which the frequent pre-tokens are taken, about.  They decide what is
# looked up and what is encoded, never a count.
SAMPLE_TEXTS = 2000
SAMPLE_TASKS = 16
SLOT_BITS = 17
CONTEXT_LENGTH = 4096
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2 ** 63, 256, dtype=np.uint64)
# No piece may hold the line feed: it keeps a pre-token apart from the encoder's first space.
APART = b"\n"


class LengthTable:
    """Lengths of pre-tokens by hash, one in each slot, so its size is fixed."""

    def __init__(self):
        self.hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.lengths = np.zeros(1 << SLOT_BITS, dtype=np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Length of each pre-token, 0 where it is not held."""
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        return np.where(self.hashes[slot] == hashes, self.lengths[slot], 0)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Hold these lengths; of those that share a slot, the last one stays."""
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        self.hashes[slot] = hashes
        self.lengths[slot] = lengths


class TokenCounter:
    """Counts the tokens that a SentencePiece model gives for texts.

    Raises ValueError for a model that changes characters before it encodes them,
    since its texts cannot be cut beforehand.
    """

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        if self.model.normalize(" ﬁÉ \t x ") != "▁▁ﬁÉ▁\t▁x▁":
            raise ValueError(f"{model_path} does not encode texts as they are")
        # Pairs of bytes that may lie in one pre-token: within a character, and wherever
        # a piece has two characters side by side.
        self.joined = np.zeros((256, 256), dtype=bool)
        self.joined[:, 0x80:0xC0] = True
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            for a, b in zip(piece, piece[1:]):
                for left in self._forms(a):
                    for right in self._forms(b):
                        self.joined[left[-1], right[0]] = True
        if self.joined[APART[0]].any(where=np.arange(256) < 0x80) or self.joined[:, APART[0]].any():
            raise ValueError(f"{model_path} merges line feeds")
        self.joined = self.joined.ravel()
        self.frequent, self.seen = LengthTable(), LengthTable()

    @staticmethod
    def _forms(character: str) -> list[bytes]:
        """A space and the mark that stands for it in pieces are the same to the model."""
        return [b" ", "▁".encode()] if character == "▁" else [character.encode()]

    def cut(self, data: np.ndarray, bounds: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokens of rows: bytes, starts, ends, and the rows' bounds in them.

        Rows with text get the space that the encoder puts in front.
        """
        full = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][full], 0x20)
        bounds = bounds + np.concatenate([[0], np.cumsum(full)])
        opens = np.ones(len(data), dtype=bool)
        opens[1:] = ~self.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        opens[bounds[:-1][full]] = True
        start = np.flatnonzero(opens)
        return data, start, np.append(start[1:], len(data)), np.searchsorted(start, bounds)

    def lengths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
                hashes: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token."""
        found = self.frequent.get(hashes)
        missing = np.flatnonzero(found == 0)
        distinct, at, number = np.unique(hashes[missing], return_index=True, return_inverse=True)
        known = self.seen.get(distinct)
        new = np.flatnonzero(known == 0)
        if len(new):
            alone = len(self.model.encode(APART))
            encoded = self.model.encode([APART + data[start[i]:end[i]].tobytes()
                                         for i in missing[at[new]]], num_threads=1)
            known[new] = [len(ids) - alone for ids in encoded]
            self.seen.put(distinct[new], known[new])
        found[missing] = known[number]
        return found

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, 0 for a null."""
        counts = np.zeros(len(texts), dtype=np.int64)
        for row, data, bounds in text_slices(texts):
            data, start, end, rows = self.cut(data, bounds)
            found = self.lengths(data, start, end, hash_spans(data, start, end, _CODES))
            upto = np.concatenate([[0], np.cumsum(found, dtype=np.int64)])
            counts[row:row + len(rows) - 1] = upto[rows[1:]] - upto[rows[:-1]]
        return counts

    def tally(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, length and number of occurrences of each distinct pre-token."""
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int64))]
        for _, data, bounds in text_slices(texts):
            data, start, end, _ = self.cut(data, bounds)
            hashes, at, times = np.unique(hash_spans(data, start, end, _CODES),
                                          return_index=True, return_counts=True)
            parts.append((hashes, self.lengths(data, start[at], end[at], hashes), times))
        hashes, lengths, times = (np.concatenate(p) for p in zip(*parts))
        distinct, at, number = np.unique(hashes, return_index=True, return_inverse=True)
        return distinct, lengths[at], np.bincount(number, times, len(distinct)).astype(np.int64)


def learn_frequent(texts: DataFrame, counter: TokenCounter, sample_texts: int = SAMPLE_TEXTS
                   ) -> None:
    """Give ``counter`` the lengths of pre-tokens that are frequent in about ``sample_texts``.

    Each of a fixed number of tasks returns the most frequent ones of its texts.
    """
    share = min(1.0, sample_texts / max(1, texts.count()))
    sample = texts.select("text").sample(share, seed=1).repartition(SAMPLE_TASKS)
    shared = texts.sparkSession.sparkContext.broadcast(counter)

    def most_frequent(batches):
        for batch in batches:
            hashes, lengths, times = shared.value.tally(batch.column("text"))
            top = np.argsort(-times, kind="stable")[:(1 << SLOT_BITS) // SAMPLE_TASKS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[top].view(np.int64)), pa.array(lengths[top], pa.int32()),
                 pa.array(times[top])], names=["hash", "length", "times"])

    found = sample.mapInArrow(most_frequent, "hash bigint, length int, times bigint").toArrow()
    order = np.argsort(found["times"].to_numpy(), kind="stable")
    counter.frequent.put(found["hash"].to_numpy()[order].view(np.uint64),
                         found["length"].to_numpy()[order])


def token_count(text: Column | str, counter: TokenCounter, spark: SparkSession) -> Column:
    """Number of tokens of a text column: 0 for a null or empty text.

    Equal to the length of what the model's own library returns for the whole
    text, without begin, end or padding; special strings are ordinary text.
    """
    shared = spark.sparkContext.broadcast(counter)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.count(texts))

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Add ``n_tokens`` to each document; a column of that name is replaced.

    ``model_path`` is a SentencePiece model on the driver, which sends it to the
    workers.  Repeated rows, other columns and their order stay as they are.
    """
    counter = TokenCounter(model_path)
    learn_frequent(docs, counter, sample_texts)
    return docs.withColumn("n_tokens", token_count("text", counter, docs.sparkSession))


def run_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None
                     ) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a model's context.

    ``model_path`` is by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           model_path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"))
