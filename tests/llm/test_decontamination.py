import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_documents, prose
from tidemark.llm.decontamination import find_passages, mark_contaminated

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text: str | None, items: list) -> dict[str, set[int]]:
    """Word positions that each item's windows cover."""
    found, own = defaultdict(set), words(text)
    for item, item_text in items:
        w = words(item_text)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i:i + n]) in windows:
                found["" if item is None else str(item)].update(range(i, i + n))
    return found


def test_hits_equal_a_plain_search(spark):
    items = [(1, prose(50, 30)), (2, prose(51, 13)), (3, "Short-item, here"), (4, None), (5, "..."),
             (None, prose(52, 20)), (7, prose(50, 30))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    inside = prose(50, 30).replace(" ", " -- ", 3).upper()
    docs = documents(spark, [
        prose(1, 40) + " " + inside + "\n" + prose(2, 20), prose(51, 13), prose(51, 12),
        "short ITEM here short item, here!", prose(3, 500) + " " + prose(52, 20), prose(4, 90),
        " ".join(prose(50, 30).split()[9:] + prose(50, 30).split()[:20])])
    docs = docs.unionByName(odd_documents(spark)).withColumn("hits", F.lit(1))
    for block in (500_000, 9):  # all windows at once, and block by block
        for row in find_passages(docs, benchmark, max_block_windows=block).collect():
            got = defaultdict(set)
            for hit in row.hits:
                got[hit.item].update(range(hit.first, hit.last))
            assert row.n_words == len(words(row.text))
            assert got == plain_hits(row.text, items)


def test_a_twentieth_of_the_words_contaminates(spark):
    benchmark = spark.createDataFrame([(1, prose(9, 13))], "item_id bigint, text string")
    docs = documents(spark, [prose(9, 13) + " " + prose(8, n) for n in (100, 247, 248)])
    marked = {r.doc_id: (r.n_hit, r.contaminated) for r in
              mark_contaminated(docs, benchmark).collect()}
    assert marked == {0: (13, True), 1: (13, True), 2: (13, False)}
    assert mark_contaminated(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert mark_contaminated(docs.limit(0), benchmark).count() == 0
