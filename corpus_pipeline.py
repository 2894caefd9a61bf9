"""Turn a folder's documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)``.  All but the last return the documents they keep with all
their columns; each result is written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm import decontaminate, exact_dedup, language, packing, simhash
from salvo.llm.queries import table, vocabulary
from salvo.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: without text, or without a letter."""
    # The documents' own columns travel under other names, as the verdict has columns that they may have too.
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    found = language.identify(docs.toDF(*names), language.learn(docs))
    return found.filter(F.col("language") != language.UNDETERMINED).select(names).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every kept document in a sequence of 4096 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 4096)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
