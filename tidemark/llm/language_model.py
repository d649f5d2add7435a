"""Scoring texts with a context tree over bytes, learned from the corpus.

Texts are read as lower-case words, each closed by a space, and an end mark.
The next byte is coded bit by bit; for every context of the last bytes, from none
to the longest, Krichevsky-Trofimov estimates come from the counts of its bits.
Context-tree weighting mixes the estimates of all depths by how well each explains
the whole corpus.  Those weights depend on counts alone, so Spark counts byte
n-grams over all texts.

The tree grows with the corpus, so only its contexts of up to two bytes are held in
one place; valid text has few of them, however long it is.  The longer ones lie in
parts that tasks build side by side, each with all contexts that share their latest
three bytes.  The n-grams of a run of texts are looked up once for the whole run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, Words, text_slices, text_words
from tidemark.session import checkpoint_root, new_run_id
from tidemark.sources.tables import read_table

DEPTH = 5
# Longest contexts of the part of the tree that every task has.
UPPER_DEPTH = 2
# N-grams of each other part, about; a corpus with more of them has more parts.
MAX_GRAMS = 250_000
# Bytes of the texts that look up their n-grams together, about.
RUN_BYTES = 16 << 20
# Words whose counts are broadcast; counts of rarer ones are joined.
MAX_WORDS = 1_000_000
SPACE, END = 0x20, 0x0A
# Words have keys with the highest bit set, n-grams of up to seven bytes have not.
WORD_KEY = np.uint64(1 << 63)
END_KEY = WORD_KEY
# Counts that a task holds before it passes them on.
HELD_COUNTS = 2_500_000
# New keys that wait before they are merged with the held ones.
MERGED_COUNTS = 300_000


def byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the rows' words with their closing marks, and the rows' bounds."""
    length = words.end - words.start
    ahead = np.concatenate([[0], np.cumsum(length)])
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    place = np.arange(ahead[-1])
    source = place + np.repeat(words.start - ahead[:-1], length)
    target = place + np.repeat(np.arange(len(length)) + row, length)
    ends = ahead[words.first[1:]] + words.first[1:] + np.arange(len(words.first) - 1)
    out = np.full(int(ends[-1]) + 1, SPACE, dtype=np.uint8)
    out[target] = LOWER[words.data[source]]
    out[ends] = END
    return out, np.concatenate([[0], ends + 1])


def byte_grams(stream: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """For each byte its context, the latest byte first, and the byte itself, as one number."""
    key = np.zeros(len(stream), dtype=np.uint64)
    for back in range(1, depth + 1):
        before = np.full(len(stream), END, dtype=np.uint8)
        before[back:] = stream[:-back]
        for i in range(back):  # nothing is seen of the row before
            at = bounds[:-1] + i
            before[at[at < bounds[1:]]] = END
        key = (key << np.uint64(8)) | before
    return (key << np.uint64(8)) | stream


def shorter(grams: np.ndarray) -> np.ndarray:
    """The same n-grams without the byte furthest back."""
    return ((grams >> np.uint64(16)) << np.uint64(8)) | (grams & np.uint64(255))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x above 0."""
    shift = np.zeros_like(x)
    for i in range(7):
        shift += np.log(x + i)
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * y) - 1 / (360 * y ** 3)) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any string with these counts."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1)
            - math.log(math.pi))


def node_keys(grams: np.ndarray, bit: int) -> np.ndarray:
    """For each n-gram its context and the first ``bit`` bits of its last byte, as one number."""
    first = (grams & np.uint64(255)) >> np.uint64(8 - bit)
    return ((grams >> np.uint64(8)) << np.uint64(8)) | np.uint64(1 << bit) | first


class Levels:
    """Counted n-grams with contexts of ``least`` to ``depth`` bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int, least: int = 0):
        order = np.argsort(grams)
        self.levels = [(grams[order], counts[order].astype(float))]
        self.ups: list[np.ndarray] = []
        for _ in range(depth - least):
            keys, up = np.unique(shorter(self.levels[0][0]), return_inverse=True)
            self.levels.insert(0, (keys, np.bincount(up, self.levels[0][1], len(keys))))
            self.ups.insert(0, up)

    def weigh(self, bit: int, below: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        """Estimate one bit at every node, and weigh each node against the longer contexts.

        ``below`` has the keys of the deepest nodes, sorted, and the summed weights
        of the contexts one byte longer.
        """
        self.nodes, self.first, self.ones, kt = [], [], [], []
        for keys, counts in self.levels:
            path = keys >> np.uint64(8 - bit)
            opens = np.concatenate([[True], path[1:] != path[:-1]])
            node = np.cumsum(opens) - 1
            one = np.bincount(node, counts * ((keys >> np.uint64(7 - bit)) & np.uint64(1)))
            n = np.bincount(node, counts)
            self.nodes.append(node)
            self.first.append(np.flatnonzero(opens))
            kt.append(log_kt(n - one, one))
            self.ones.append((one + 0.5) / (n + 1))
        self.weighted, self.own_share = kt[-1], [np.ones(len(kt[-1]))]
        if below is not None:
            longer = below[1][np.searchsorted(below[0], self.node_keys(-1, bit))]
            self.weighted = np.logaddexp(kt[-1], longer) - math.log(2)
            self.own_share = [np.exp(kt[-1] - np.logaddexp(kt[-1], longer))]
        self.parents: list[np.ndarray] = []
        for d in range(len(self.levels) - 2, -1, -1):
            parent = self.nodes[d][self.ups[d][self.first[d + 1]]]
            longer = np.bincount(parent, self.weighted, len(kt[d]))
            self.weighted = np.logaddexp(kt[d], longer) - math.log(2)
            self.own_share.insert(0, np.exp(kt[d] - np.logaddexp(kt[d], longer)))
            self.parents.insert(0, parent)

    def node_keys(self, level: int, bit: int) -> np.ndarray:
        return node_keys(self.levels[level][0][self.first[level]], bit)

    def parent_keys(self, bit: int) -> np.ndarray:
        """For the nodes of the least depth, the keys of those with a context one byte shorter."""
        return node_keys(shorter(self.levels[0][0][self.first[0]]), bit)


class ContextTree:
    """Log-probabilities of the next byte, for every n-gram seen and every depth.

    An n-gram that was not seen takes its probability from the context one byte
    shorter, scaled so that all bytes after a context sum to one.

    A tree may be built in parts: ``above`` is the one with the shorter contexts,
    which was itself built with the weights ``below`` it.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int,
                 above: ContextTree | None = None,
                 below: tuple[np.ndarray, np.ndarray] | None = None):
        self.depth, self.above = depth, above
        tree = Levels(grams, counts, depth, above.depth + 1 if above else 0)
        self.grams = [keys for keys, _ in tree.levels]
        self.logs = [np.zeros(len(keys)) for keys in self.grams]
        # For each bit, the deepest nodes with what longer contexts add to.
        self.open: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for bit in range(8):
            tree.weigh(bit, below)
            self._add_bit(tree, bit, below is not None)
        self._scale_unseen(tree.ups)

    def _add_bit(self, tree: Levels, bit: int, is_open: bool) -> None:
        """Mix the estimates of one bit over all depths and add them to the logs."""
        if self.above:
            nodes, mixed, left = self.above.open[bit]
            at = np.searchsorted(nodes, tree.parent_keys(bit))
            mixed, left = mixed[at], left[at]
        else:
            mixed, left = np.zeros(len(tree.ones[0])), np.ones(len(tree.ones[0]))
        for d, keys in enumerate(self.grams):
            if d:
                mixed, left = mixed[tree.parents[d - 1]], left[tree.parents[d - 1]]
            one = (mixed + left * tree.ones[d])[tree.nodes[d]]
            is_one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            self.logs[d] += np.log(np.where(is_one, one, 1 - one))
            mixed = mixed + left * tree.own_share[d] * tree.ones[d]
            left = left * (1 - tree.own_share[d])
        if is_open:
            self.open.append((tree.node_keys(-1, bit), mixed, left))

    def _scale_unseen(self, ups: list[np.ndarray]) -> None:
        self.contexts, self.unseen = [], []
        for d, keys in enumerate(self.grams):
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            rest = 1 - np.bincount(of, np.exp(self.logs[d]))
            if d:
                shorter_rest = 1 - np.bincount(of, np.exp(self.logs[d - 1][ups[d - 1]]))
            elif self.above:
                at = np.searchsorted(self.above.grams[-1], shorter(keys))
                shorter_rest = 1 - np.bincount(of, np.exp(self.above.logs[-1][at]))
            else:
                shorter_rest = np.array([max(1.0, 256.0 - len(keys))])
            self.contexts.append(contexts)
            self.unseen.append(np.log(np.maximum(rest, 1e-12))
                               - np.log(np.maximum(shorter_rest, 1e-12)))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each n-gram's last byte."""
        keys, back = np.unique(grams, return_inverse=True)
        out = np.zeros(len(keys))
        open_ = np.arange(len(keys))
        for d in range(len(self.grams) - 1, -1, -1):
            at = np.searchsorted(self.grams[d], keys)
            at[at == len(self.grams[d])] = 0
            seen = self.grams[d][at] == keys
            out[open_[seen]] += self.logs[d][at[seen]]
            open_, keys = open_[~seen], keys[~seen]
            context = keys >> np.uint64(8)
            at = np.searchsorted(self.contexts[d], context)
            at[at == len(self.contexts[d])] = 0
            known = self.contexts[d][at] == context
            out[open_[known]] += self.unseen[d][at[known]]
            keys = shorter(keys)
            if not len(keys):
                break
        if self.above and len(keys):
            out[open_] += self.above.log_probabilities(keys)
        return out[back]


class Tally:
    """Keys in order and how often each was counted.

    Counts of known keys grow in place; new keys wait until they are worth a merge.
    """

    def __init__(self):
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count distinct keys, given in order."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        self.counts[at[known]] += counts[known]
        self.waiting.append((keys[~known], counts[~known]))
        self.n_waiting += len(keys) - int(known.sum())
        self.size = len(self.keys) + self.n_waiting
        if self.n_waiting > MERGED_COUNTS:
            self.merge()

    def merge(self) -> None:
        """Bring the waiting keys into the order."""
        keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *[k for k, _ in self.waiting]]),
                             return_inverse=True)
        counts = np.zeros(len(keys), dtype=np.int64)
        np.add.at(counts, at, np.concatenate([np.empty(0, np.int64), *[n for _, n in self.waiting]]))
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.counts = np.insert(self.counts, place, counts)
        self.waiting, self.n_waiting, self.size = [], 0, len(self.keys)

    def batches(self) -> Iterator[pa.RecordBatch]:
        self.merge()
        for i in range(0, len(self.keys), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.keys[i:i + 100_000].view(np.int64)),
                 pa.array(self.counts[i:i + 100_000])], names=["key", "n"])


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared checkpoint folder and return it read back.

    This cuts the lineage as a checkpoint does, but compresses long tables of numbers to
    a fraction of their size.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}/{new_run_id()}"
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def corpus_counts(docs: DataFrame, depth: int) -> DataFrame:
    """Key and n of all byte n-grams (key >= 0) and words (key < 0) of ``docs``.

    The end of a text counts as the word END_KEY.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, words in text_words(batch.column("text")):
                stream, bounds = byte_stream(words)
                tally.add(*np.unique(byte_grams(stream, bounds, depth), return_counts=True))
                tally.add(*np.unique(words.hash | WORD_KEY, return_counts=True))
                tally.add(np.array([END_KEY]), np.array([len(bounds) - 1]))
                if tally.size > HELD_COUNTS:
                    yield from tally.batches()
                    tally = Tally()
        yield from tally.batches()

    return (docs.select("text").mapInArrow(count, "key bigint, n bigint")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All keys and counts of a task."""
    keys, n = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        keys.append(batch.column("key").to_numpy())
        n.append(batch.column("n").to_numpy())
    return np.concatenate(keys).view(np.uint64), np.concatenate(n)


def gram_logs(grams: DataFrame, depth: int, max_grams: int = MAX_GRAMS) -> DataFrame:
    """Natural log of the probability of each n-gram's last byte (key, log).

    ``grams`` has distinct keys and their counts n; those with n = 0 are looked up
    in the tree of the others.
    """
    grams = stored(grams, "language_model_grams")
    upper = min(UPPER_DEPTH, depth - 1)
    n_parts = max(grams.sparkSession.sparkContext.defaultParallelism,
                  -(-grams.count() // max_grams))
    parts = grams.repartition(n_parts, F.shiftright("key", 8 * (depth - upper)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = _part(batches)
        if n.any():
            tree = Levels(keys[n > 0], n[n > 0], depth, upper + 1)
            for bit in range(8):
                tree.weigh(bit)
                nodes, at = np.unique(tree.parent_keys(bit), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.array(np.bincount(at, tree.weighted))],
                    names=["node", "weight"])

    below = (parts.mapInArrow(weigh, "node bigint, weight double")
             .groupBy("node").agg(F.sum("weight").alias("weight")).sort("node").toArrow())
    key = F.shiftleft(F.shiftright("key", 8 * (depth - upper + 1)), 8).bitwiseOR(
        F.col("key").bitwiseAND(F.lit(255)))
    short = grams.filter("n > 0").groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    if short.num_rows:
        top = ContextTree(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), upper,
                          below=(below["node"].to_numpy().view(np.uint64),
                                 below["weight"].to_numpy()))
    else:  # an empty corpus: one end mark keeps the tree well formed
        end = sum(END << (8 * i) for i in range(upper + 1))
        top = ContextTree(np.array([end], np.uint64), np.array([1]), upper)
    shared = grams.sparkSession.sparkContext.broadcast(top)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = _part(batches)
        if n.any():
            tree, asked = ContextTree(keys[n > 0], n[n > 0], depth, above=shared.value), keys
        else:
            tree, asked = shared.value, keys
            for _ in range(depth - upper):
                asked = shorter(asked)
        logs = tree.log_probabilities(asked).astype(np.float32)
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[i:i + 100_000].view(np.int64)), pa.array(logs[i:i + 100_000])],
                names=["key", "log"])

    return parts.mapInArrow(predict, "key bigint, log float")


def text_runs(docs: DataFrame, depth: int) -> DataFrame:
    """Runs of rows of ``docs``: number, packed rows and the sorted distinct n-grams of each."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, _, bounds in text_slices(batch.column("text"), RUN_BYTES):
                part = batch.slice(row, len(bounds) - 1)
                grams = np.unique(np.concatenate([
                    np.unique(byte_grams(*byte_stream(words), depth))
                    for _, words in text_words(part.column("text"))])).view(np.int64)
                packed = pa.BufferOutputStream()
                with pa.ipc.new_stream(packed, part.schema, options=pa.ipc.IpcWriteOptions(
                        compression="zstd")) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.array([packed.getvalue().to_pybytes()], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(grams)], pa.int32()),
                                              pa.array(grams))],
                    names=["run", "packed", "grams"])
                run += 1

    return docs.mapInArrow(split, "run bigint, packed binary, grams array<bigint>")


class WordCounts:
    """Counts of the corpus's frequent words and of the end of a text, and its totals."""

    def __init__(self, words: DataFrame, max_words: int):
        size = F.floor(F.log2("n"))
        sizes = words.groupBy(size.alias("size")).agg(
            F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()
        self.distinct = sum(r["words"] for r in sizes)
        self.tokens = sum(r["tokens"] for r in sizes)
        held, self.least = 0, 0
        for r in sorted(sizes, key=lambda r: -r["size"]):
            held += r["words"]
            if held > max_words:
                self.least = 2 ** (r["size"] + 1)
                break
        end = F.lit(int(END_KEY.view(np.int64)))
        table = words.filter((F.col("n") >= self.least) | (F.col("key") == end)).toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], table["n"].to_numpy()[order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Count of each word, 0 for one that isn't held."""
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == hashes, self.counts[at], 0)


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH,
                max_grams: int = MAX_GRAMS, max_words: int = MAX_WORDS) -> DataFrame:
    """Log10-probabilities of each text of ``docs`` (doc_id, held_out, text).

    ``score`` is that of the context tree, ``base_score`` that of single words
    with additive smoothing; ``bits_per_byte`` is the tree's code length.  Both
    learn from all of ``training``.  A null or empty text is its end mark alone.
    """
    counts = stored(corpus_counts(training, depth), "language_model_counts")
    words = counts.filter("key < 0")
    known = WordCounts(words, max_words)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    total = math.log10(known.tokens + 0.1 * (known.distinct + 1)) if known.tokens else -1.0
    runs = stored(text_runs(docs.select(
        "doc_id", "held_out", F.xxhash64("doc_id", "text").alias("row_id"), "text"), depth),
        "language_model_runs")
    asked = runs.select(F.col("run").alias("asked_by"), F.posexplode("grams").alias("place", "key"))
    grams = (counts.filter("key >= 0").unionByName(asked.select("key", F.lit(0).alias("n")))
             .groupBy("key").agg(F.sum("n").alias("n")))
    logs = asked.join(gram_logs(grams, depth, max_grams), "key").drop("key")

    def score(run: pa.Table, logs: pa.Table) -> pa.Table:
        known = shared.value
        end = int(known.of(np.array([END_KEY]))[0])
        texts = pa.ipc.open_stream(run["packed"][0].as_buffer()).read_all()
        slices = []
        for _, words in text_words(texts["text"]):
            stream, bounds = byte_stream(words)
            own, back = np.unique(byte_grams(stream, bounds, depth), return_inverse=True)
            slices.append((words.hash | WORD_KEY, words.first, bounds, own, back.astype(np.int32)))
        grams = np.unique(np.concatenate([own for _, _, _, own, _ in slices]))
        log = np.empty(len(grams))
        log[logs["place"].to_numpy()] = logs["log"].to_numpy()
        parts = []
        rare: list[np.ndarray] = []
        for hashes, first, bounds, own, back in slices:
            found = log[np.searchsorted(grams, own)][back]
            n = np.diff(first)
            keys, back = np.unique(hashes, return_inverse=True)
            count = known.of(keys)[back]
            common = np.concatenate([[0.0], np.cumsum(
                np.where(count > 0, np.log10(count + 0.1), 0.0))])
            held = np.concatenate([[0], np.cumsum(count > 0)])
            parts.append((
                n + 1, held[first[1:]] - held[first[:-1]] + (end > 0),
                common[first[1:]] - common[first[:-1]] + math.log10(end + 0.1),
                np.add.reduceat(found, bounds[:-1]) / math.log(10), np.diff(bounds)))
            keys = hashes.view(np.int64)
            rare += [keys[a:b][count[a:b] == 0] for a, b in zip(first, first[1:])]
        columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["held_out"], texts["row_id"],
             *[pa.array(c, t) for c, t in zip(columns, (
                 pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
             pa.array(rare, pa.list_(pa.int64()))],
            names=["doc_id", "held_out", "row_id", "n_tokens", "n_common", "common",
                   "score", "n_bytes", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (runs.drop("grams").groupBy("run").cogroup(logs.groupBy("asked_by"))
              .applyInArrow(score, f"doc_id {kind}, held_out boolean, row_id bigint, "
                                   "n_tokens bigint, n_common bigint, common double, "
                                   "score double, n_bytes bigint, rare array<bigint>")
              .checkpoint())
    # Words that are not held: their counts are joined, and summed per text.
    rare = (scored.select("row_id", "rare").filter(F.size("rare") > 0)
            .dropDuplicates(["row_id"]).select("row_id", F.explode("rare").alias("key"))
            .join(words.filter(F.col("n") < known.least), "key", "left")
            .groupBy("row_id").agg(F.count("n").alias("n_rare"), F.sum(
                F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_sum")))
    return (scored.drop("rare").join(rare, "row_id", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(known.tokens).cast("long").alias("train_tokens"),
                    (F.col("common") + F.coalesce("rare_sum", F.lit(0.0))
                     - F.col("n_tokens") * F.lit(total)).alias("base_score"),
                    "score",
                    (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte")))


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    docs = (read_table(spark, tables_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", F.coalesce(bucket == 0, F.lit(False))))
    return score_texts(docs, docs.filter("NOT held_out"))
