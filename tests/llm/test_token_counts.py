import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with marks, runs of blanks, control characters and rare scripts.
TEXTS = ["", " ", "  a  b ", "\n", "a\nb \n\n c", "x▁y ▁ ▁▁z", "</s>[INST] <0x0A> <s>", "a\x00b\x1f",
         ");\r\n\t}\r", "12345 3.14 1,000", "été ÉTÉ é", "漢字かな交じり文 한국어", "\U0001f600\U0001f600 ok",
         "　 \xa0 x", "don't re-enter (now)...", "Ünïcödé" * 50, "a" * 5000, None]


@pytest.fixture(scope="module")
def library():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(model.encode(text or ""))


def test_counts_equal_the_library(spark, library):
    docs = documents(spark, TEXTS + [prose(1, 3000), prose(2, 40) + "\r\n" * 9])
    docs = docs.unionByName(odd_documents(spark)).withColumnRenamed("source", "n_tokens")
    for sample in (0, 2000):  # without frequent pre-tokens, and with those of all texts
        rows = count_tokens(docs, MODEL, sample).collect()
        assert len(rows) == docs.count()
        assert all(r.n_tokens == library(r.text) for r in rows)
    assert count_tokens(docs.limit(0), MODEL).count() == 0


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(MODEL)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"),
                                  st.sampled_from(" ▁\n\r;){}<>aeiou1")), max_size=40), max_size=5))
def test_any_text_is_counted_as_a_whole(library, counter, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [library(t) for t in texts]


def test_a_full_table_forgets_but_stays_right(library, monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_counts.SLOT_BITS", 3)
    counter = TokenCounter(MODEL)
    texts = [prose(i, 200) for i in range(5)] * 2
    assert counter.count(pa.array(texts)).tolist() == [library(t) for t in texts]
