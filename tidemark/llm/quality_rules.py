"""Quality rules for documents, with line frequencies counted across documents.

Boilerplate (menus, notices, slogans) repeats from document to document of one
host.  Normalised lines are hashed, the documents of a host that hold a line
are counted, lines above the limit are taken out of the texts, and a document that
keeps too little of its text is rejected.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import WHITE_SPACE, WORD, let
from tidemark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Tasks that share the documents of one frequent line.
SALTS = 16


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(
            runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))),
            lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(
                F.coalesce(F.get(s, i + 1) - p, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, n: total + n))

    def of(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, window)))
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0))
                   .otherwise(covered(r)))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), of)).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def line_hash(line: Column) -> Column:
    """Hash of a line and its host, without regard to case and white space.

    Digits count only in lines without letters: a page number changes nothing about a
    notice, but rows of figures differ by nothing else.
    """
    solid = F.translate(F.lower(line), WHITE_SPACE, "")
    return F.xxhash64(F.col("source"), F.when(
        solid.rlike(r"\p{L}"), F.translate(solid, "0123456789", "")).otherwise(solid))


def frequent_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of lines that more than ``min_documents`` different documents of one host hold."""
    held = docs.select(row_hash().alias("row_id"), F.explode(F.array_distinct(F.transform(
        lines(F.col("text")), line_hash))).alias("line"))
    return (held.groupBy("line").agg(F.count_distinct("row_id").alias("n_docs"))
            .filter(F.col("n_docs") > min_documents).select("line"))


def removed_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Frequent lines of each document that has any: row_id, removed_chars and removed, the
    sorted places of these lines among all lines of the text.

    A line that very many documents hold spans several tasks.
    """
    placed = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        line.alias("text"), i.alias("place")))
    own = docs.select(row_hash().alias("row_id"), F.explode(F.transform(
        F.filter(placed, lambda x: x["text"].rlike(WORD)), lambda x: F.struct(
            line_hash(x["text"]).alias("line"), F.length(x["text"]).alias("chars"),
            x["place"].alias("place")))).alias("of"))
    own = own.select("row_id", "of.*", F.pmod(F.hash("row_id"), F.lit(SALTS)).alias("salt"))
    frequent = frequent_lines(docs, min_documents).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Repeated rows have the same lines in the same places, which count once.
    return (own.join(frequent, ["line", "salt"])
            .groupBy("row_id", "place").agg(F.max("chars").alias("chars"))
            .groupBy("row_id").agg(F.sum("chars").alias("removed_chars"),
                                   F.sort_array(F.collect_list("place")).alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the sorted places ``removed``."""
    def stretches(rows: Column) -> Column:
        """Lines between one removed line and the next."""
        edges = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(rows)))
        return let(edges, lambda e: F.transform(
            F.slice(e, 2, F.size(removed) + 1),
            lambda end, i: F.slice(rows, F.get(e, i) + 2, end - F.get(e, i) - 1)))

    return let(F.split(text, "\n"), lambda rows: F.array_join(F.flatten(stretches(rows)), "\n"))


def row_hash() -> Column:
    return F.xxhash64("doc_id", F.lit("/"), "source", F.lit("/"), "text")


def quality_rules(docs: DataFrame, min_documents: int = 10,
                  min_kept_share: float = 0.5) -> DataFrame:
    """Base measures and the verdict for each row of ``docs`` (doc_id, text, source).

    A line is taken out when more than ``min_documents`` documents of its
    source hold it, however many the source has.  A document is kept if it
    passes the base rules and still has ``min_kept_share`` of its characters in
    the lines that stay.  ``clean_text`` is the text without the lines taken out.

    A null text has no words, fails and stays null.  Rows with a null source form a source
    of their own.  Repeated rows (equal doc_id, source and text) each get a result
    but count as one document.  An empty table gives an empty result.  Other columns
    of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    solid = F.translate(text, WHITE_SPACE, "")
    measured = docs.select(
        "doc_id", "text", row_hash().alias("row_id"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                      repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(solid, lambda s: F.struct(
            F.length(s).cast("long").alias("word_chars"),
            (F.length(s) - F.length(F.translate(s, SYMBOLS, ""))).cast("long")
            .alias("n_symbols"))).alias("c"),
        let(lines(text), lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.aggregate(x, F.lit(0).cast("long"), lambda total, line: total + F.length(line))
            .alias("line_chars"))).alias("l"))
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured
            .join(removed_lines(docs, min_documents), "row_id", "left")
            .select("doc_id", "w.n_words", "c.word_chars", "c.n_symbols", "l.n_dup_lines",
                    "w.n_repeat_words", "l.line_chars",
                    F.coalesce("removed_chars", F.lit(0).cast("long")).alias("removed_chars"),
                    F.when(F.col("removed").isNull(), F.col("text"))
                    .otherwise(without_lines(F.col("text"), F.col("removed")))
                    .alias("clean_text"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("removed_chars") <= (1 - min_kept_share) * F.col("line_chars"))))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
