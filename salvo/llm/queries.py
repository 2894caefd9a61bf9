"""The operators applied to whole tables of a folder: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm import (
    decontaminate,
    divergence,
    exact_dedup,
    language,
    ngram,
    packing,
    search,
    secrets,
    sharding,
    simhash,
    suffix_dedup,
    tokenfile,
    warc,
)

SHARDS = 40


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def key_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 equal shards, and its shard once there are 41."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length("text").cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32")
    )
    docs = docs.fillna(16, "size")
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, new_weight=1.0)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for all equal texts."""
    groups = exact_dedup.equal_texts(table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the three basic kinds, their digest, and all spans as text."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    basic = ["assign", "access", "hex"]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(written(of(*basic)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the two thirds that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 4096)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids as read back from seekable files."""
    files = tokenfile.write_token_files(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return tokenfile.read_token_files(files)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return warc.read_archives(warc.write_archives(table(spark, folder, "pages")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = ngram.learn(docs.filter(~held_out))
    return ngram.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the strings of 200 bytes that occur more than once: sizes and digest."""
    cut = suffix_dedup.remove_repeats(table(spark, folder, "documents"), 200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of every source differs from its language's other sources."""
    return divergence.source_divergence(table(spark, folder, "documents"), at_least=30, top=50)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
