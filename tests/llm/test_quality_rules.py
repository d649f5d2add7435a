import re
from collections import Counter

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.quality_rules import quality_rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated runs of eight."""
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1
               for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    part = prose(4, 30)
    docs = documents(spark, [part + "\n" + prose(5, 9) + "\n" + part, "a " * 25, "a " * 9 + "#$",
                             "x\nx\n \n \nx", prose(6, 50)]).unionByName(odd_documents(spark))
    rows = quality_rules(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                   r.base_failed) for r in rows)
    expected = Counter()
    for d in docs.collect():
        m = measures(d.text)
        expected[(d.doc_id, *m, m[0] < 20 or 100 * m[4] > 30 * m[0])] += 1
    assert got == expected


def test_documents_made_of_frequent_lines_are_rejected(spark):
    notice = "This line stands on 9 pages of the host and says nothing at all."
    texts = [f"{notice}\n{prose(i, 40)}" for i in range(20)]
    texts += [f"{notice.upper()}\n{notice}\n{notice} \nlong {i} own text" for i in range(3)]
    rows = {r.doc_id: r for r in quality_rules(documents(spark, texts), min_documents=5).collect()}
    assert all(rows[i].kept and rows[i].removed_chars == len(notice) for i in range(20))
    assert not any(rows[i].kept for i in range(20, 23))


def test_frequent_lines_are_taken_out_of_the_text(spark):
    """Wherever they stand; blank lines and all others stay in order."""
    notice = "Every made-up page of this host says so."
    own = [prose(i, 30) for i in range(8)]
    frames = ["{n}\n{t}", "{t}\n{n}", "{n}\n\n{n}\n{t}\n ", "{t}\n{n}\n{n}\nlast {i}\n", "{n}",
              "{t}", "\n{t}\n\n{n}\nnext {i}", "{n}\n{n}"]
    texts = [f.format(n=notice, t=t, i="i" * i) for i, (f, t) in enumerate(zip(frames, own))]
    docs = documents(spark, [*texts, None])
    rows = {r.doc_id: r.clean_text for r in quality_rules(docs, min_documents=4).collect()}
    assert rows == {8: None} | {i: "\n".join(
        line for line in text.split("\n") if line != notice) for i, text in enumerate(texts)}


def test_a_line_is_counted_within_its_host(spark):
    line = "The same words begin every one of these made-up documents here."
    one = documents(spark, [f"{line}\n{prose(i, 5)}" + " a b c d e f" for i in range(12)])
    rows = quality_rules(one.withColumn("source", one.doc_id.cast("string")), min_documents=2)
    assert rows.filter("removed_chars > 0").count() == 0
    assert quality_rules(one, min_documents=2).filter("removed_chars > 0").count() == 12


def test_a_frequent_line_is_removed_from_a_large_host(spark):
    """Twelve of 200 documents hold the line; repeated rows lose it once each."""
    line = "The same words begin a few of these made-up documents here."
    docs = documents(spark, [f"{line}\n{prose(i, 30)}" if i < 12 else prose(i, 30)
                             for i in range(200)])
    rows = quality_rules(docs.union(docs.filter("doc_id = 3"))).collect()
    assert (Counter((r.doc_id, r.removed_chars) for r in rows if r.removed_chars)
            == Counter((i, len(line)) for i in [*range(12), 3]))


def test_repeated_rows_are_one_document(spark):
    """Twenty rows of one document don't make its lines frequent; other ids do."""
    same = documents(spark, [prose(1, 60)] * 20)
    rows = quality_rules(same.withColumn("doc_id", same.doc_id * 0)).collect()
    assert len(rows) == 20 and all(r.kept and not r.removed_chars for r in rows)
    assert quality_rules(same).filter("removed_chars > 0").count() == 20


def test_rows_of_different_figures_are_different_lines(spark):
    texts = ["\n".join(" ".join(str(1000 * i + 7 * j + k) for k in range(5)) for j in range(8))
             for i in range(12)]
    assert quality_rules(documents(spark, texts)).filter("kept").count() == 12


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, [prose(i, 40) for i in range(3)])
    clash = docs.selectExpr("*", "1 AS n_words", "2 AS row_id", "3 AS line", "4 AS salt")
    assert sorted(quality_rules(clash).collect()) == sorted(quality_rules(docs).collect())
    assert quality_rules(docs.limit(0)).count() == 0
