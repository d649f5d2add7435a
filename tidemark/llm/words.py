"""Words and word n-grams of whole Arrow batches of texts, as NumPy arrays.

Texts are read in place from the Arrow buffers, a slice of rows at a time, so
memory depends on the slice and the longest text, not on the batch.  Separators
are ASCII bytes, so words are found in the UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_U64 = np.uint64


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Bytes that words consist of: everything but white space ...
SPACED = ~byte_set((0x09, 0x0D), (0x20, 0x20))
# ... or digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _RANDOM.integers(1, 2 ** 63, 256, dtype=_U64)
LOWER_CODES = _BYTE_CODES[LOWER]
# Odd multipliers for the words of an n-gram, and a constant for each n.
_PLACES = _RANDOM.integers(1, 2 ** 62, 64, dtype=_U64) * _U64(2) + _U64(1)
_LENGTHS = _RANDOM.integers(1, 2 ** 63, 64, dtype=_U64)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=_U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U64)


_PIECE = 1 << 18
_UP = _powers(_BASE, _PIECE)
_DOWN = _powers(pow(_BASE, -1, 2 ** 64), _PIECE)


@dataclass
class Words:
    """Words of a slice of rows.

    ``start`` and ``end`` are byte offsets into ``data``; ``first[i]`` and
    ``first[i + 1]`` bound the words of row ``i`` of the slice.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a row, and their first words."""
        total = len(self.hash) - n + 1
        if total <= 0:
            return np.empty(0, _U64), np.empty(0, np.int64)
        h = np.full(total, _LENGTHS[n], dtype=_U64)
        for j in range(n):
            h += self.hash[j:j + total] * _PLACES[j]
        inside = np.ones(total, dtype=bool)
        for row_start in self.first[1:-1]:
            inside[max(0, row_start - n + 1):row_start] = False
        at = np.flatnonzero(inside)
        return mix(h[at]), at

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words by row, and each row's bounds in them.

        The words of a row that has fewer than ``n`` make up one shingle.
        """
        counts = np.diff(self.first)
        h, at = self.ngrams(n)
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            more = np.array([self.whole_row(r) for r in short], dtype=_U64)
            at = np.concatenate([at, self.first[short]])
            order = np.argsort(at, kind="stable")
            h = np.concatenate([h, more])[order]
        sizes = np.where(counts >= n, counts - n + 1, counts > 0)
        return h, np.concatenate([[0], np.cumsum(sizes)])

    def whole_row(self, row: int) -> np.uint64:
        """Hash of all the words of a row of fewer than 64 words, as one n-gram."""
        own = self.hash[self.first[row]:self.first[row + 1]]
        return mix(_LENGTHS[len(own)] + np.sum(own * _PLACES[:len(own)], dtype=_U64,
                                               keepdims=True))[0]

    def plain(self, at: int, n: int) -> bytes:
        """``n`` words from word ``at`` on, in lower case and joined by a space."""
        data = self.data
        return b" ".join(data[s:e].tobytes().lower()
                         for s, e in zip(self.start[at:at + n], self.end[at:at + n]))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over pieces of the bytes."""
    out = np.empty(len(start), dtype=_U64)
    i = 0
    while i < len(start):
        origin = start[i]
        j = int(np.searchsorted(end, origin + _PIECE, side="right"))
        if j <= i:  # one word longer than a piece
            h = np.zeros(1, dtype=_U64)
            for at in range(origin, end[i], _PIECE):
                part = codes[data[at:min(at + _PIECE, end[i])]]
                h = mix(h + np.sum(part * _UP[:len(part)], dtype=_U64, keepdims=True))
            out[i] = h[0]
            i += 1
            continue
        sums = np.zeros(end[j - 1] - origin + 1, dtype=_U64)
        part = codes[data[origin:end[j - 1]]]
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        from_, to = start[i:j] - origin, end[i:j] - origin
        out[i:j] = mix((sums[to] - sums[from_]) * _DOWN[from_])
        i = j
    return out


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray,
               fold_case: bool) -> Words:
    """Words of the rows that ``bounds`` cut ``data`` into."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = LOWER_CODES if fold_case else _BYTE_CODES
    return Words(data, start, end, hash_spans(data, start, end, codes),
                 np.searchsorted(start, bounds))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of rows of about ``slice_bytes``.

    Yields the first row, the bytes and the rows' bounds in them.  A null text
    is empty; a text longer than a slice is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size
            else np.empty(0, np.uint8))
    row = 0
    while row < len(texts):
        upto = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        upto = min(max(upto, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def text_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold_case: bool = True
               ) -> Iterator[tuple[int, Words]]:
    """The first row and the words of each slice of an Arrow string array."""
    for row, data, bounds in text_slices(texts):
        yield row, find_words(data, bounds, word_bytes, fold_case)
