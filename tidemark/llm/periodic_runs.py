"""Periodic runs: stretches of words that repeat one block four times or more.

Every word of a run of ``n`` blocks occurs ``n`` times inside it.  A word that is
rarer than that within its segment of the text lies in no run there and splits the
segment; the parts are split again until nothing more goes.  Ordinary prose falls
apart at once.  What survives is scanned for the lag at which the words from each
place on come again: where that lag stays the same from word to word, there is a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import SPACED, Words, text_words

# A run holds its block this many times, and this many words at least.
MIN_BLOCKS = 4
MIN_WORDS = 6
# Splitting ends when it takes less than one word in so many; the scan copes with the rest.
LAST_SHARE = 100
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_rare(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that rare ones do not split off, and the segment of each.

    ``words`` numbers the distinct words; ``first`` bounds the texts in them.
    """
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(at):
        key = segment * (int(words.max()) + 1) + words[at]
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        stay = times[number] >= MIN_BLOCKS
        # A segment ends where words were split off or another one began.
        left, old = at[stay], segment[stay]
        begins = np.ones(len(left), dtype=bool)
        begins[1:] = (np.diff(left) > 1) | (np.diff(old) > 0)
        new = np.cumsum(begins) - 1
        long = np.bincount(new)[new] >= MIN_WORDS if len(new) else stay[:0]
        gone = len(at) - int(long.sum())
        at, segment = left[long], new[long]
        if gone * LAST_SHARE <= len(at):
            break
    return at, segment


def scan_lags(words: np.ndarray, segment: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs, by place in ``words``.

    Periods from ``2 ** k`` on and below ``2 ** (k + 1)`` are found together.  All
    stretches of ``2 ** (k + 1)`` words are numbered by their content.  Inside a run
    of such a period, a stretch comes again exactly one period later and not before.
    """
    found = [(np.empty(0, np.int64),) * 3]
    size = 1
    name = words
    place = np.arange(len(words))
    last = np.searchsorted(segment, segment, side="right")  # end of each word's segment
    while len(place):
        # Names of stretches twice as long, which must end within the segment.
        keep = place + 2 * size <= last[place]
        pair = np.full(len(words), -1)
        pair[place] = name
        place = place[keep]
        _, name = np.unique(pair[place] * (len(words) + 1) + pair[place + size],
                            return_inverse=True)
        order = np.argsort(name, kind="stable")
        again = (name[order[1:]] == name[order[:-1]]) & (
            segment[place[order[1:]]] == segment[place[order[:-1]]])
        lag = np.zeros(len(place), dtype=np.int64)
        lag[order[:-1]] = np.where(again, place[order[1:]] - place[order[:-1]], 0)
        here = np.flatnonzero((lag >= size) & (lag < 2 * size))
        if len(here):
            opens = np.ones(len(here), dtype=bool)
            opens[1:] = (np.diff(place[here]) > 1) | (np.diff(lag[here]) != 0)
            start, period = place[here[opens]], lag[here[opens]]
            steps = np.diff(np.append(np.flatnonzero(opens), len(here)))
            length = steps - 1 + period + 2 * size
            run = length >= np.maximum(MIN_WORDS, MIN_BLOCKS * period)
            found.append((start[run], length[run], period[run]))
        # Only stretches in segments with room for longer periods go on.
        size *= 2
        room = np.bincount(segment)[segment[place]] >= MIN_BLOCKS * size
        place, name = place[room], name[room]
    return tuple(np.concatenate(column) for column in zip(*found))


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of the runs of all texts, by first word and period."""
    _, number = np.unique(words.hash, return_inverse=True)
    at, segment = split_rare(number, words.first)
    start, length, period = scan_lags(number[at], segment)
    start = at[start]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapsed_texts(words: Words, start: np.ndarray, length: np.ndarray,
                    period: np.ndarray) -> pa.Array:
    """Each text's words, joined by one space, without the repeats of its runs."""
    change = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    rows = np.searchsorted(kept, words.first)
    # Bytes of kept words, and the byte before each but a text's first as their space.
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.start[kept]] += 1
    edges[words.end[kept]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaced = np.ones(len(kept), dtype=bool)
    spaced[rows[:-1][np.diff(rows) > 0]] = False
    spaces = words.start[kept[spaced]] - 1
    stays[spaces] = True
    data = words.data.copy()
    data[spaces] = 0x20
    sizes = words.end[kept] - words.start[kept] + spaced
    upto = np.concatenate([[0], np.cumsum(sizes)])[rows]
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [
        None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(data[stays])])


def _find(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of each text of a batch."""
    runs, collapsed = [], []
    for _, words in text_words(texts, SPACED, fold_case=False):
        start, length, period = runs_of(words)
        bounds = np.searchsorted(start, words.first)
        own = start - np.repeat(words.first[:-1], np.diff(bounds))
        values = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (own, length, period)], fields=list(_RUN))
        runs.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values))
        collapsed.append(collapsed_texts(words, start, length, period).cast(pa.string()))
    return pa.StructArray.from_arrays(
        [pa.chunked_array(runs, pa.list_(_RUN)).combine_chunks(),
         pa.chunked_array(collapsed, pa.string()).combine_chunks()], names=["runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each document.

    ``runs`` holds each run's first word (from 0), length in words and period, by
    first word and period.  A run repeats the shortest possible block at least four
    times, has six words or more and cannot be extended; runs may overlap.
    ``collapsed`` is the text with the first block of each run alone, words joined by
    one space.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows are treated alike, and columns of these names are replaced.
    """
    find = F.arrow_udf(_find, f"struct<runs:{RUNS},collapsed:string>")
    found = docs.drop("runs", "collapsed").withColumn("_found", find("text"))
    return found.select("*", "_found.runs", "_found.collapsed").drop("_found")


def longest_repeat(runs: Column) -> Column:
    """The run with most blocks; ties go to the first, then to the shortest period.

    Null without runs.  Lengths are compared as exact fractions of the period.
    """
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest repeat, and digests of all runs and collapsed texts."""
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", longest_repeat(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                    r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period", F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period"))
        .alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
