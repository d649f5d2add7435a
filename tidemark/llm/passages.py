"""Passages that documents share, exactly or nearly.

Every 5-word shingle of a document gets min-hash values.  In the Cartesian tree
over them, each node is the least value of a compact window, the widest run around
it in which nothing is smaller.  Two documents that share a passage share the node
of the passage's least value.  Nodes whose window is as wide as a passage are few,
and they are the least values of the sliding windows of that width, which gives
them without building the tree.

The words beside each node, on either side, make up its signature.  Documents with
a signature in common are joined with the first of them, and the pair's texts are
compared to find the passages and verify their similarity.

That first document may hold only an excerpt of what later ones share.  So where a
signature led to no passage for some document, each run of words around it that is as
long as a passage is a key as well, and its documents are joined with the first that
holds the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import put_back, set_aside
from tidemark.llm.near_duplicates import SHINGLE, row_identity
from tidemark.llm.words import Words, mix, text_words
from tidemark.operators.graph import with_least
from tidemark.sources.tables import read_table

MIN_WORDS = 50
SIGNATURE_WORDS = 20
HASHES = 2
# Shingles that edits may break between matching ones of one passage.
MAX_GAP = 10
# Comparisons with one copy of a document.
MAX_PARTNERS = 1000
_SEEDS = np.random.Generator(np.random.PCG64(13)).integers(1, 2 ** 63, HASHES, dtype=np.uint64)


def wide_nodes(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least of some ``width`` values in a row."""
    if len(values) < width:
        return np.empty(0, np.int64)
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # A node equals the greatest of the minima of the windows that hold it.
    pad = np.zeros(width - 1, dtype=values.dtype)
    most, reach = np.concatenate([pad, least, pad]), 1
    while reach < width:
        step = min(reach, width - reach)
        most = np.maximum(most[:-step], most[step:])
        reach += step
    return np.flatnonzero(most == values)


def signatures(words: Words, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, signatures and their nodes' places of each text of at least ``min_words`` words."""
    shingles, at = words.ngrams(SHINGLE)
    runs, run_at = words.ngrams(SIGNATURE_WORDS)
    back = SIGNATURE_WORDS - SHINGLE
    first, run_first = np.searchsorted(at, words.first), np.searchsorted(run_at, words.first)
    for row in np.flatnonzero(np.diff(words.first) >= min_words):
        own = shingles[first[row]:first[row + 1]]
        beside = runs[run_first[row]:run_first[row + 1]]
        found, places = [], []
        for seed in _SEEDS:
            nodes = wide_nodes(mix(own ^ seed), min_words - SHINGLE + 1)
            after, before = nodes[nodes < len(beside)], nodes[nodes >= back]
            found += [beside[after], beside[before - back]]
            places += [after, before]
        yield int(row), np.concatenate(found), np.concatenate(places)


def whole_runs(words: np.ndarray, places: np.ndarray, min_words: int) -> np.ndarray:
    """Distinct hashes of the runs of ``min_words`` words that hold a shingle at ``places``.

    ``words`` are word codes.
    """
    n = len(words) - min_words + 1
    near = np.zeros(n + 1, dtype=np.int64)
    np.add.at(near, np.maximum(places - (min_words - SHINGLE), 0), 1)
    np.add.at(near, np.minimum(places + 1, n), -1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(min_words):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n] + np.uint64(1)
    return np.unique(mix(h[np.cumsum(near[:-1]) > 0]))


def shingle_codes(words: np.ndarray) -> np.ndarray:
    """Shingle hashes from 16-bit word codes."""
    n = len(words) - SHINGLE + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n] + np.uint64(1)
    return mix(h)


def counterparts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles of ``a`` that ``b`` holds too, and the place of each in ``b``.

    A shingle that ``b`` holds once fixes how far the texts are shifted there.  One that
    it repeats goes to the place that fits the shift of the nearest such shingle.
    """
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    low, high = np.searchsorted(ranked, a), np.searchsorted(ranked, a, side="right")
    hits = np.flatnonzero(high > low)
    low, high = low[hits], high[hits]
    place = order[low]
    single = np.flatnonzero(high - low == 1)
    many = np.flatnonzero(high - low > 1)
    if len(single) and len(many):
        after = np.minimum(np.searchsorted(single, many), len(single) - 1)
        before = np.maximum(after - 1, 0)
        nearer = hits[many] - hits[single[before]] < hits[single[after]] - hits[many]
        fixed = single[np.where(nearer, before, after)]
        wanted = np.clip(hits[many] + place[fixed] - hits[fixed], 0, len(b) - 1)
        # Equal shingles stand together in ``order``, by place.
        group = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        at = np.searchsorted(group * len(b) + order, group[low[many]] * len(b) + wanted)
        right = order[np.minimum(at, high[many] - 1)]
        left = order[np.maximum(at - 1, low[many])]
        place[many] = np.where(np.abs(left - wanted) <= np.abs(right - wanted), left, right)
    return hits, place


def shared_passages(a: np.ndarray, b: np.ndarray, min_words: int, percent: int
                    ) -> list[tuple[int, int, int, float]]:
    """Passages of ``a`` that ``b`` holds too: first word, words, first word in b, similarity.

    ``a`` and ``b`` are word codes.  A passage is similar if the shingles it
    shares with its counterpart are ``percent`` hundredths of all of theirs.
    """
    a, b = shingle_codes(a), shingle_codes(b)
    width = min_words - SHINGLE + 1
    if len(a) < width or len(b) < width:
        return []
    hits, place = counterparts(a, b)
    if len(hits) < width // 2:
        return []
    # Matches with about the same shift belong together, wherever others lie between them.
    shift = place - hits
    by_shift = np.argsort(shift, kind="stable")
    band = np.empty(len(hits), dtype=np.int64)
    band[by_shift] = np.cumsum(np.concatenate([[False], np.diff(shift[by_shift]) > MAX_GAP]))
    order = np.lexsort((hits, band))
    hits, place, band = hits[order], place[order], band[order]
    found = []
    for run in np.split(np.arange(len(hits)), np.flatnonzero(
            (np.diff(hits) > MAX_GAP) | (np.diff(band) > 0)) + 1):
        mine_at, theirs_at = hits[run], place[run]
        if mine_at[-1] - mine_at[0] + 1 < width:
            continue
        low, high = theirs_at.min(), theirs_at.max()
        mine, theirs = np.unique(a[mine_at[0]:mine_at[-1] + 1]), np.unique(b[low:high + 1])
        both = len(np.intersect1d(mine, theirs, assume_unique=True))
        similarity = both / (len(mine) + len(theirs) - both)
        if 100 * similarity >= percent:
            found.append((mine_at[0], mine_at[-1] - mine_at[0] + SHINGLE, low, similarity))
            continue
        for exact in np.split(run, np.flatnonzero(
                (np.diff(mine_at) != 1) | (np.diff(theirs_at) != 1)) + 1):
            if len(exact) >= width:
                found.append((hits[exact[0]], len(exact) + SHINGLE - 1, place[exact[0]], 1.0))
    return [(int(x), int(n), int(y), float(s)) for x, n, y, s in found]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = 75
                      ) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    One row per passage and pair of rows of ``docs`` (doc_id, text), with row_id
    and doc_id, first_word and n_words of the passage, the same of the earlier
    row (other_id, other_first_word) and their similarity.  Rows are ordered by a
    hash of doc_id and text, so each group of documents with a signature in common
    has a first one.  Null and short texts have no passages.  Repeated rows, alike
    in doc_id and text, count as one document.
    """
    docs = row_identity(docs.select("doc_id", "text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row_id").to_numpy()
            found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
            for row, words in text_words(batch.column("text")):
                for i, keys, places in signatures(words, min_words):
                    found.append((keys, np.full(len(keys), ids[row + i]), places))
            keys, rows, places = map(np.concatenate, zip(*found))
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:i + 100_000].view(np.int64)), pa.array(rows[i:i + 100_000]),
                     pa.array(places[i:i + 100_000], pa.int32())], names=["a", "b", "place"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for _, words in text_words(batch.column("text")):
                short = (words.hash >> np.uint64(48)).astype(np.uint16)
                codes += [short[i:j].tobytes() for i, j in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(codes, pa.binary())],
                names=["row_id", "doc_id", "codes"])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, codes, places in zip(batch.column("row_id"), batch.column("codes"),
                                          batch.column("places")):
                keys = whole_runs(np.frombuffer(codes.as_buffer(), np.uint16),
                                  places.values.to_numpy(), min_words).view(np.int64)
                for i in range(0, len(keys), 100_000):
                    part = pa.array(keys[i:i + 100_000])
                    yield pa.RecordBatch.from_arrays(
                        [part, pa.array(np.full(len(part), row.as_py()))], names=["a", "b"])

    def with_first(keys: DataFrame) -> DataFrame:
        return (keys.filter("b <> least")
                .select(F.col("b").alias("row_id"), F.col("least").alias("other")))

    found = "first_word int, n_words int, other_first_word int, similarity double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, passages = [], []
            for i, (mine, theirs) in enumerate(zip(batch.column("codes"),
                                                   batch.column("other_codes"))):
                own = shared_passages(np.frombuffer(mine.as_buffer(), np.uint16),
                                      np.frombuffer(theirs.as_buffer(), np.uint16),
                                      min_words, percent)
                rows += [i] * len(own)
                passages += own
            columns = list(zip(*passages)) if passages else [()] * 4
            ids = batch.select(["row_id", "other", "doc_id", "other_id"]).take(
                pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, *[pa.array(c, pa.int32()) for c in columns[:3]],
                 pa.array(columns[3], pa.float64())],
                names=["row_id", "other", "doc_id", "other_id", "first_word", "n_words",
                       "other_first_word", "similarity"])

    def passages_of(pairs: DataFrame) -> DataFrame:
        """Compare the texts of each pair of rows (row_id, other)."""
        # A document that many are compared with is copied, so that they share out.
        copies = F.ceil(F.count("*").over(Window.partitionBy("other")) / MAX_PARTNERS).cast("int")
        pairs = (pairs.withColumn("copies", copies)
                 .withColumn("copy", F.pmod(F.hash("row_id"), F.col("copies"))).checkpoint())
        others = (coded.join(pairs.select(F.col("other").alias("row_id"), "copies").distinct(),
                             "row_id")
                  .select(F.col("row_id").alias("other"), F.col("doc_id").alias("other_id"),
                          F.col("codes").alias("other_codes"),
                          F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
        both = pairs.drop("copies").join(others, ["other", "copy"]).join(coded, "row_id")
        return both.select("row_id", "other", "doc_id", "other_id", "codes", "other_codes").mapInArrow(
            compare, f"row_id bigint, other bigint, doc_id {kind}, other_id {kind}, {found}")

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = (docs.mapInArrow(encode, f"row_id bigint, doc_id {kind}, codes binary")
             .dropDuplicates(["row_id"]))
    signed = docs.select("row_id", "text").mapInArrow(sign, "a bigint, b bigint, place int")
    shared = with_least(signed, shared_only=True).select("a", "b", "least", "place").checkpoint()
    near_first = with_first(shared).distinct()
    passages = passages_of(near_first).checkpoint()

    # Signatures whose first document shares no whole passage there with some other one.
    spans = passages.groupBy(F.col("row_id").alias("b"), F.col("other").alias("least")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    explained = F.exists("spans", lambda s: (F.col("place") >= s["first_word"]) & (
        F.col("place") + SHINGLE <= s["first_word"] + s["n_words"]))
    excerpts = (shared.filter("b <> least").join(spans, ["b", "least"], "left")
                .filter(~F.coalesce(explained, F.lit(False))).select("a").distinct())
    places = (shared.join(excerpts, "a", "left_semi").groupBy(F.col("b").alias("row_id"))
              .agg(F.collect_set("place").alias("places")))
    runs = (coded.select("row_id", "codes").join(places, "row_id")
            .mapInArrow(list_runs, "a bigint, b bigint"))
    more = with_first(with_least(runs, shared_only=True)).distinct().join(
        near_first, ["row_id", "other"], "left_anti")
    return passages.unionByName(passages_of(more)).drop("other")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Take ``passages`` (row_id, first_word, n_words) out of the texts of ``docs``.

    The text around a passage is joined as it stands.  A document that has no
    word left is dropped; one without passages stays as it is.
    """
    spans = passages.groupBy("row_id").agg(F.collect_set(
        F.struct("first_word", "n_words")).alias("spans"))
    used, names = ["doc_id", "text"], docs.columns
    docs = set_aside(docs, used)
    joined = row_identity(docs).join(spans, "row_id", "left")
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column("text").to_pylist(), np.ones(len(batch), dtype=bool)
            spans = batch.column("spans").to_pylist()
            for i in [i for i, s in enumerate(spans) if s]:
                (_, words), = text_words(batch.column("text").slice(i, 1))
                gone = np.zeros(len(words.data), dtype=bool)
                left = np.ones(len(words.start), dtype=bool)
                for span in spans[i]:
                    last = span["first_word"] + span["n_words"]
                    gone[words.start[span["first_word"]]:words.end[last - 1]] = True
                    left[span["first_word"]:last] = False
                texts[i] = words.data[~gone].tobytes().decode()
                keep[i] = left.any()
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name)
                       for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep))

    cut_docs = joined.select(*docs.columns, "spans").mapInArrow(cut, schema)
    return put_back(cut_docs, names, used)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of over 50 words that documents share, each with an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).drop("row_id")
