"""Keyed logs: ``key STRING, value STRING, seq BIGINT, ts_ms BIGINT``.

Logs are read from their earliest record with an explicit schema, never an
inferred one.  Files (parquet or JSON lines) stand in for topics; Kafka is
supported through Spark's Kafka connector where it is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.schemas import LOG_SCHEMA, REQUEST_SCHEMA

#: Session setting: into how many partitions batch scans of logs are dealt before decoding; unset or 0 for none.
SCAN_PARTITIONS = "spark.salvo.scanPartitions"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a keyed log from files, as a batch or as a stream.

    A streaming read starts from the earliest file; ``options`` go to the
    reader unchanged (for example ``maxFilesPerTrigger``).  ``partitions``
    deals the undecoded records out anew, which pays for a log stored as few
    large row groups.  Jobs that read logs by themselves take it from the setting
    ``spark.salvo.scanPartitions``.  By default every split is decoded where it is read.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).schema(LOG_SCHEMA)
    if streaming and path.rstrip("/").endswith(f".{fmt}"):
        # The file source treats a plain path as the folder to discover
        # partitions in, which fails for a single file; a glob matching just
        # that file (its last character as a class) lists it as a file.
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions and not streaming else df


def read_kafka_log(
    spark: SparkSession,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a keyed log.

    ``options`` carries the caller's ``kafka.*`` settings (brokers, login).
    The log position combines partition and offset, so positions stay unique
    across partitions and increase within a key, which always lives in one
    partition.  Needs Spark's Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    if options:
        reader = reader.options(**options)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.unix_millis(F.col("timestamp")).alias("ts_ms"),
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the log of requests made to the read endpoints."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def write_kafka_log(df: DataFrame, topic: str, options: dict[str, str] | None = None) -> None:
    """Publish a keyed log (``key``, ``value``) to a Kafka topic in one batch write.

    Kafka delivery is at least once; readers dedupe by position as every job
    here does.  Needs Spark's Kafka connector on the classpath.
    """
    writer = df.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
    writer = writer.option("topic", topic)
    if options:
        writer = writer.options(**options)
    writer.save()
