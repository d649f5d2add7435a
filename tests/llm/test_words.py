import random
import re

import numpy as np
import pyarrow as pa

from tidemark.llm.words import ALPHANUMERIC, SPACED, text_words

PATTERNS = [(SPACED, "[^\x20\x09-\x0D]+"), (ALPHANUMERIC, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]


def test_words_equal_those_of_a_regular_expression():
    pick = random.Random(1)
    texts = ["".join(pick.choice("aBc \t\n\x0b\r-9é €\x1f") for _ in range(pick.randint(0, 60)))
             for _ in range(500)] + [None, "", "x" * 700_000, "a" * 300_000 + " b"]
    for word_bytes, pattern in PATTERNS:
        seen: dict[int, str] = {}
        rows = 0
        for row, words in text_words(pa.array(texts), word_bytes):
            assert row == rows
            rows += len(words.first) - 1
            for i in range(len(words.first) - 1):
                span = range(words.first[i], words.first[i + 1])
                found = [words.plain(w, 1).decode() for w in span]
                text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row + i] or "")
                assert found == re.findall(pattern, text)
                for w, word in zip(span, found):
                    assert seen.setdefault(int(words.hash[w]), word) == word
        assert rows == len(texts)
        assert len(set(seen.values())) == len(seen)


def test_ngrams_stay_inside_their_text():
    (_, words), = text_words(pa.array(["a b c d", "b c", None, "x a b c"]))
    hashes, at = words.ngrams(3)
    assert at.tolist() == [0, 1, 6, 7]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3


def test_a_short_text_is_one_shingle():
    (_, words), = text_words(pa.array(["a b", "", "A  B", "a b c d e f", "a"]))
    hashes, bounds = words.shingles(5)
    assert np.diff(bounds).tolist() == [1, 0, 1, 2, 1]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 4
