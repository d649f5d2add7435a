"""Benchmark decontamination: find test passages inside training documents.

Benchmark texts are cut into windows of words.  The hashes of all windows form
a set that is broadcast in blocks of bounded size; documents are scanned window
by window, and every match of a hash is verified against the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import ALPHANUMERIC, Words, text_words
from tidemark.sources.tables import read_table

WINDOW = 13
# Windows in one broadcast block: about 100 MB with their words.
MAX_BLOCK_WINDOWS = 500_000
FILTER_BITS = 20
FOUND = "n_words bigint, hits array<struct<first:int,last:int,item:string>>"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: length, hash, words and item_id as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item")
            for row, words in text_words(batch.column("text"), ALPHANUMERIC):
                found = []
                counts = np.diff(words.first)
                for i in np.flatnonzero(counts):
                    n = int(min(window, counts[i]))
                    for at in range(words.first[i], words.first[i + 1] - n + 1):
                        found.append((n, words.plain(at, n), items[row + int(i)].as_py()))
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array([f[0] for f in found], pa.int32()),
                    "words": pa.array([f[1] for f in found], pa.binary()),
                    "item": pa.array([f[2] for f in found], pa.string())})

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             "text")
    return items.mapInArrow(cut, "length int, words binary, item string").distinct()


class WindowSet:
    """The windows of one block, looked up by hash and verified by their words."""

    def __init__(self, windows: pa.Table):
        self.items: dict[bytes, list[str]] = defaultdict(list)
        for text, item in zip(windows.column("words").to_pylist(),
                              windows.column("item").to_pylist()):
            self.items[text].append(item)
        by_length = defaultdict(list)
        for text in self.items:
            by_length[text.count(b" ") + 1].append(text)
        self.hashes = {}
        for n, texts in by_length.items():
            h = np.concatenate([words.ngrams(n)[0] for _, words in text_words(
                pa.array([t.decode("utf-8", "surrogateescape") for t in texts]), ALPHANUMERIC)])
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[h >> np.uint64(64 - FILTER_BITS)] = True
            self.hashes[n] = np.unique(h), known

    def hits(self, words: Words) -> Iterator[tuple[int, int, str]]:
        """First word, last word + 1 and item of each window found, by length and place."""
        for n, (hashes, known) in self.hashes.items():
            h, at = words.ngrams(n)
            maybe = np.flatnonzero(known[h >> np.uint64(64 - FILTER_BITS)])
            for i in maybe[np.isin(h[maybe], hashes)]:
                for item in self.items.get(words.plain(at[i], n), ()):
                    yield int(at[i]), int(at[i]) + n, item


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_block_windows: int = MAX_BLOCK_WINDOWS) -> DataFrame:
    """Add ``n_words`` and ``hits``: the word ranges that each item covers.

    A benchmark with more windows than one block holds takes a scan per block.
    Null texts have no words and no hits.  An item with fewer words than a
    window is one window; an item without words is never found.  Columns of
    these names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hits")
    windows = benchmark_windows(benchmark, window).checkpoint()
    blocks = -(-windows.count() // max_block_windows)
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.expr(
        "cast(array() as array<struct<first:int,last:int,item:string>>)")})
    for block in range(max(1, blocks)):
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(max(1, blocks))) == block)
        found = _scan(found, spark.sparkContext.broadcast(WindowSet(part.toArrow())))
        if block + 1 < blocks:
            found = found.checkpoint()
    return found


def _scan(docs: DataFrame, block) -> DataFrame:
    schema = StructType([f for f in docs.schema if f.name not in ("n_words", "hits")]
                        + StructType.fromDDL(FOUND).fields)
    hit_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                   ("item", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in batches:
            before = batch.column("hits").to_pylist()
            hits = [list(h or ()) for h in before]
            counts = []
            for row, words in text_words(batch.column("text"), ALPHANUMERIC):
                counts.append(np.diff(words.first))
                open_: dict[tuple[int, str], dict] = {}
                for first, last, item in windows.hits(words):
                    i = int(np.searchsorted(words.first, first, side="right")) - 1
                    own = int(words.first[i])
                    now = open_.get((i, item))
                    if now and now["last"] >= first - own >= now["first"]:
                        now["last"] = max(now["last"], last - own)
                    else:
                        now = {"first": first - own, "last": last - own, "item": item}
                        open_[i, item] = now
                        hits[row + i].append(now)
            kept = [(f, c) for f, c in zip(batch.schema.names, batch.columns)
                    if f not in ("n_words", "hits")]
            n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [c for _, c in kept] + [pa.array(n_words, pa.int64()), pa.array(hits, hit_type)],
                names=[f for f, _ in kept] + ["n_words", "hits"])

    return docs.mapInArrow(scan, schema)


def words_hit(hits: Column) -> Column:
    """Number of words that lie in at least one of the ranges."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.sort_array(hits), state,
        lambda s, x: F.struct(
            F.greatest(s["end"], x["last"]).alias("end"),
            (s["total"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["end"], x["first"])))
            .alias("total")),
        lambda s: s["total"])


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.05
                      ) -> DataFrame:
    """Add ``n_words``, ``hits``, ``n_hit`` and ``contaminated`` to each document.

    A document is contaminated when benchmark passages cover at least
    ``min_share`` of its words.
    """
    found = find_passages(docs, benchmark).withColumn("n_hit", words_hit(F.col("hits")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (
        F.col("n_hit") * (1 / min_share) >= F.col("n_words")))


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items and words found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.sort_array(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        "contaminated", "hits")
