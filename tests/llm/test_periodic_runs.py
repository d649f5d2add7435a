import random

import numpy as np
import pyarrow as pa

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.periodic_runs import find_runs, run_digests, runs_of
from tidemark.llm.words import text_words


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying all periods at all places."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            block = words[i:i + q]
            if length >= max(6, 4 * q) and all(
                    block != block[d:] + block[:d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list, runs: list) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(3)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(pick.randint(0, 6)):
            block = [pick.choice("abc") for _ in range(pick.randint(1, 9))]
            words += (block * pick.randint(1, 7))[:pick.randint(1, 60)]
            words += [pick.choice("abcdefgh") for _ in range(pick.randint(0, 3))]
        texts.append(" ".join(words))
    row = 0
    for _, words in text_words(pa.array(texts), fold_case=False):
        start, length, period = runs_of(words)
        for first, last in zip(words.first, words.first[1:]):
            own = (start >= first) & (start < last)
            got = list(zip((start[own] - first).tolist(), length[own].tolist(),
                           period[own].tolist()))
            assert got == plain_runs(texts[row].split()), texts[row]
            row += 1
    assert row == len(texts)


def test_long_texts_of_few_words_are_scanned_in_bounded_time():
    pick = np.random.default_rng(1)
    noise = pick.choice(list("abcdefgh"), 200_000)
    noise[50_000:150_000] = np.tile(noise[50_000:62_500], 8)
    (_, words), = text_words(pa.array([" ".join(noise)]), fold_case=False)
    start, length, period = runs_of(words)
    longest = int(np.argmax(length))
    assert period[longest] == 12_500 and length[longest] >= 100_000


def test_found_runs_and_collapsed_texts(spark):
    docs = documents(spark, [
        "to be " * 3 + "or not", "x " * 5, "x " * 6, "so\n so\tso so so so so end",
        prose(1, 50) + " " + (prose(2, 30) + "\n") * 5 + prose(3, 20), "a A " * 4 + "a"])
    docs = docs.unionByName(odd_documents(spark)).withColumnRenamed("source", "runs")
    rows = find_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.text or "").replace("\x1f", "?").split()
        words = [w.replace("?", "\x1f") for w in words]
        if len(words) < 5000:
            assert [tuple(r) for r in row.runs] == plain_runs(words)
        assert row.collapsed == plain_collapse(words, [tuple(r) for r in row.runs])
    assert find_runs(docs.limit(0)).count() == 0


def test_the_longest_repeat_is_compared_exactly(spark):
    docs = documents(spark, ["u v " * 4 + "- " + "x " * 6 + "- " + "y " * 6, "none"])
    first, none = sorted(run_digests(docs).collect())
    assert first[1:6] == (3, 9, 6, 1, 6000)
    assert none[1:6] == (0, None, None, None, None)
