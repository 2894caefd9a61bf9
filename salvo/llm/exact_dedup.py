"""Find documents with equal texts by a stateful stream of content digests.

Documents arrive on a stream of ``(id, digest, locator)``.  Spark's keyed
state, kept on disk by RocksDB and never expired, holds for every digest the
document to retain, where its content is stored, and how many documents came.
Documents whose digest came more than once are *hits*: their stored texts are
read again and compared in full, so two texts that merely share a digest
stay apart.  Everything runs on built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.storage import stored
from salvo.session import run_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keep state on disk; many small stores reserve no space ahead and share one bounded cache.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def sha256_of(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def retain_stream(arrivals: DataFrame, checkpoint: str) -> None:
    """Feed a stream of ``doc_id, digest, locator`` into the keyed state until the stream is drained.

    The state lives under ``checkpoint``.  A later call with the same folder goes on
    from there, so earlier documents are still known.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("retained"), F.count(F.lit(1)).alias("copies")
    )
    writer = state.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def retained(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state as a table: ``digest, doc_id, locator, copies``."""
    state = spark.read.format("statestore").load(checkpoint)
    value = state.schema["value"].dataType.names
    kept = F.col("value").getField(value[0])
    return state.select(
        F.col("key.digest").alias("digest"),
        kept["doc_id"].alias("doc_id"),
        kept["locator"].alias("locator"),
        F.col("value").getField(value[1]).alias("copies"),
    )


def equal_texts(docs: DataFrame, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    document with the largest id stays; ``keep_id`` names it for the whole group.
    NULL texts are empty texts.  Rows that repeat an id and its text count as
    copies of each other and are all marked as kept.  An empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.input_file_name().alias("locator"), folded(F.col("text")).alias("content"))
    landing = run_dir(spark, "arrivals")
    texts.select("doc_id", digest(F.col("content")).alias("digest"), "locator").write.parquet(landing)
    schema = "doc_id bigint, digest string, locator string"
    arrivals = spark.read.schema(schema).parquet(landing)
    checkpoint = run_dir(spark, "retained")
    retain_stream(spark.readStream.schema(schema).parquet(landing), checkpoint)
    state = stored(retained(spark, checkpoint), "state")

    repeated = state.filter("copies > 1").select("digest")
    hits = arrivals.join(repeated, "digest")
    # Grouping by the full text compares every byte, and copies meet within
    # their map task first, so a group of any size spreads over all tasks.
    contents = (
        texts.join(hits, ["doc_id", "locator"])
        .groupBy("digest", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    clashes = stored(contents.groupBy("digest").count().filter("count > 1").select("digest"), "clashes")
    by_digest = arrivals.join(
        state.select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")), "digest"
    )
    if not clashes.isEmpty():
        apart = texts.join(hits.join(clashes, "digest"), ["doc_id", "locator"]).join(contents, ["digest", "content"])
        by_digest = by_digest.join(clashes, "digest", "left_anti").unionByName(apart.drop("content"))
    return by_digest.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a later equal text replaces; all columns stay as they are.

    Rows without an id are kept.  Of rows that repeat an id and its text one stays.
    """
    key = ["doc_id", "_text_digest"]
    copies = equal_texts(docs).filter("group_size > 1").withColumnRenamed("digest", key[1])
    groups = copies.groupBy(key).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    changed = stored(groups.filter("not kept or rows > 1"), "copies")
    marked = docs.withColumn(key[1], sha256_of(folded(F.col("text"))))
    rest = marked.join(changed, key, "left_anti")
    again = changed.filter("kept")
    if not again.isEmpty():
        rest = rest.unionByName(marked.join(again, key, "left_semi").dropDuplicates(key))
    return rest.select(docs.columns)
