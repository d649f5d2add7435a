"""Preparing a training corpus from raw documents, in five stages.

Documents in no clear language go, one of each group of near duplicates stays,
passages that an earlier document holds are cut, documents with benchmark passages
go, and what is left is mixed to source weights.  Each stage works on all that the
one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import put_back, set_aside
from tidemark.llm.decontamination import mark_contaminated
from tidemark.llm.language_id import fit_languages, identify_languages, public_pieces
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.passages import cut_passages, repeated_passages
from tidemark.llm.source_mixing import mix_sources
from tidemark.session import checkpoint_root, new_run_id
from tidemark.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
SOURCE_WEIGHTS = [1, 2, 3]
USED = ["doc_id", "text"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the labelled languages.

    Without labels, every text with a letter stays.
    """
    pieces = public_pieces()
    languages, model = fit_languages(docs, pieces)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(set_aside(docs, USED), languages, pieces, model)
    clear = (F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return put_back(found.filter(clear), docs.columns, USED)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    cut = cut_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    marked = mark_contaminated(set_aside(docs, USED), read_table(spark, tables_dir, "benchmark"))
    return put_back(marked.filter("NOT contaminated"), docs.columns, USED)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the mix; ``copies`` says how often it holds a document."""
    return mix_sources(docs, SOURCE_WEIGHTS).filter("copies > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", keep_one_of_similar),
    ("passage deduplication", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's result is written to a new folder under the shared checkpoint
    folder and read from there by the next.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
