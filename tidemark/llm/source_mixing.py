"""Mixing sources to target weights.

Each source gets a budget of words.  Whole epochs come first: a source whose
budget is 2.4 times its size is taken twice in full.  The rest is drawn by
Efraimidis-Spirakis sampling: every document gets an exponential key divided by
its quality weight, documents are ordered by key, and a running total of their
words is cut at the budget.

The order is never built for a whole source.  Sizes are added up per source and
slice of the key range, which finds the slice in which the budget ends, and only
the documents of that slice are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import uniform, word_count
from tidemark.sources.tables import read_table

SLICES = 4096
# Sources whose budgets are sent to every task; with more, budgets are joined by a shuffle.
MAX_SENT_SOURCES = 100_000


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1 that falls with the share of symbol characters."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: int) -> DataFrame:
    """Word budget per source, for ``sizes`` of (source, source_size).

    Sources in code point order (null last) take the weights in turn and share
    the sum of all sizes.  No budget exceeds ``max_epochs`` times its source;
    what is over goes to the other sources by weight.  Sources fill up in the
    order of limit per unit of weight, so running totals give the level at which
    the rest share.  This sorts one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", "position")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes
            .withColumn("position", F.row_number().over(by_name))
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("most", max_epochs * F.col("source_size").cast("double"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            # Levels fall again after the first source that isn't full, so it sets the highest.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("most", F.coalesce(
                F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[float], max_epochs: int = 3,
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``copies`` says how often the mix holds the document, at most ``max_epochs``.
    Keys depend on doc_id, text and seed only, so a rerun draws the same mix.  The
    last document drawn is the one whose size fits best what the budget has left.
    Repeated rows share a key and are drawn together, but of the last document only
    as many as fit.  Null and empty texts have size 0.  Columns of these names in
    ``docs`` are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    weight = text_quality(F.col("text")) if quality is None else quality
    rank = F.struct(
        (1 - F.pow(uniform("doc_id", F.xxhash64("text"), F.lit(seed)), 1 / weight)).alias("key"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("id"))
    sized = (docs.select("source", rank.alias("rank"), word_count(F.col("text")).alias("size"))
             .groupBy("source", "rank").agg(F.sum("size").alias("size"),
                                            F.count("*").alias("n_rows"))
             .withColumn("slice", F.floor(F.col("rank.key") * SLICES)).checkpoint())
    cuts = budget_cuts(sized, weights, max_epochs).checkpoint()
    some_split = not cuts.filter("fitting.rows < fitting.n_rows").isEmpty()
    if cuts.count() <= MAX_SENT_SOURCES:
        cuts = F.broadcast(cuts)
    is_last = F.coalesce(F.col("_rank.id") == F.col("fitting.id"), F.lit(False))
    drawn = F.coalesce(F.col("_rank") <= F.col("last"), F.lit(False)) | is_last
    placed = (docs.withColumns({"size": word_count(F.col("text")), "_rank": rank})
              .join(cuts, F.col("source").eqNullSafe(F.col("of"))))
    if some_split:
        split = is_last & (F.col("fitting.rows") < F.col("fitting.n_rows"))
        numbered = number_repeats(placed.filter(split), F.col("_rank.id"))
        placed = placed.filter(~split).withColumn("_number", F.lit(0).cast("long")).unionByName(
            numbered)
        drawn = drawn & ((F.col("_number") == 0) | (F.col("_number") <= F.col("fitting.rows")))
    return (placed.withColumn("copies", (F.col("epochs") + drawn.cast("int")).cast("int"))
            .drop("of", "epochs", "last", "fitting", "_rank", "_number"))


def number_repeats(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``_number``, which counts the rows of each ``key`` from 1.

    Rows are counted where they lie, and each partition starts after the rows of those
    before it, so a key with very many rows is never brought to one task.
    """
    placed = rows.withColumns({"_key": key, "_part": F.spark_partition_id(),
                               "_at": F.monotonically_increasing_id()}).checkpoint()
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_key", "_part").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    within = Window.partitionBy("_key", "_part").orderBy("_at")
    return (placed.withColumn("_number", F.row_number().over(within))
            .join(starts, ["_key", "_part"])
            .withColumn("_number", F.col("_number") + F.col("_start"))
            .drop("_key", "_part", "_at", "_rows", "_start"))


def budget_cuts(sized: DataFrame, weights: list[float], max_epochs: int) -> DataFrame:
    """Per source its budget, whole epochs and the rank at which the draw ends.

    ``sized`` holds source, rank, slice, size and n_rows.  ``last`` is the highest
    rank drawn; ``fitting`` names one more document, if one brings the words drawn
    nearer to the budget, and how many of its ``n_rows`` repeated rows to draw.
    """
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (targets.withColumnRenamed("source", "of").withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    mine = F.col("source").eqNullSafe(F.col("of"))

    up_to = Window.partitionBy("source").orderBy("slice")
    ends = (slices.withColumn("upper", F.sum("slice_size").over(up_to))
            .join(budgets, mine).filter(F.col("upper") > F.col("rest"))
            .groupBy("of", "source_size", "target", "epochs", "rest")
            .agg(F.min(F.struct("slice", "upper", "slice_size")).alias("end"))
            .select("of", "source_size", "target", "epochs", "rest",
                    F.col("end.slice").alias("end_slice"),
                    (F.col("end.upper") - F.col("end.slice_size")).alias("below")))
    by_rank = Window.partitionBy("source").orderBy("rank")
    taken = (sized.join(ends, mine & (F.col("slice") == F.col("end_slice")))
             .withColumn("upper", F.col("below") + F.sum("size").over(by_rank))
             .filter(F.col("upper") <= F.col("rest"))
             .groupBy(F.col("of").alias("taken_of"))
             .agg(F.max("rank").alias("last"), F.max("upper").alias("words")))
    start = F.struct((F.col("end_slice") / SLICES).alias("key"),
                     F.lit(-2 ** 63).cast("long").alias("id"))
    cuts = (ends.join(taken, F.col("of").eqNullSafe(F.col("taken_of")), "left")
            .withColumn("last", F.coalesce("last", start))
            .withColumn("gap", F.col("rest") - F.coalesce("words", "below"))
            .select("of", "source_size", "target", "epochs", "last", "gap"))
    each = F.col("size") / F.col("n_rows")
    fitting_rows = F.least(F.col("n_rows"), F.round(F.col("gap") / each).cast("long"))
    off = F.abs(F.col("rows") * each - F.col("gap"))
    fitting = (sized.join(cuts, mine)
               .filter((F.col("rank") > F.col("last")) & (F.col("size") > 0))
               .withColumn("rows", fitting_rows).filter(off < F.col("gap"))
               .groupBy(F.col("of").alias("fitting_of"))
               .agg(F.min(F.struct(off.alias("off"), F.col("rank.id").alias("id"), "rows",
                                   "n_rows")).alias("fitting")))
    whole = budgets.filter(F.col("source_size") == 0)
    return (cuts.join(fitting, F.col("of").eqNullSafe(F.col("fitting_of")), "left")
            .select("of", "source_size", "target", "epochs", "last", "fitting")
            .unionByName(whole.select("of", "source_size", "target", "epochs"),
                         allowMissingColumns=True))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, sources weighing 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), [1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
