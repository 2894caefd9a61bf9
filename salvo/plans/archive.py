"""Archive keyed logs by day, before the message broker drops old records.

Each log is a Parquet table partitioned by the UTC day of its records' time.  A manifest beside it
says what every day must hold.  It is worked out from the records on their way in, and
the archive is read back and compared with it before the run counts as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.sources.tables import overwrite_partitions, read_if_any, stored

_DAY_MS = 86_400_000
_FIELDS = ["key", "value", "seq", "ts_ms"]
_RECORDS = "key string, value string, seq bigint, ts_ms bigint, day_start_ms bigint"
_MANIFEST = (
    "records bigint, keys bigint, null_values bigint, value_bytes bigint, first_seq bigint, last_seq bigint, "
    "checksum decimal(38,0), day_start_ms bigint"
)


def summarise(records: DataFrame) -> DataFrame:
    """One manifest row per day; ``checksum`` adds up a hash of every record, so it notices any change but order."""
    # A hash skips nulls, so their places are hashed as well.
    record_hash = F.xxhash64(*_FIELDS, F.col("key").isNull(), F.col("value").isNull())
    return records.groupBy("day_start_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("value_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(record_hash.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"),
    )


def archive_log(spark: SparkSession, log: DataFrame, root: str) -> list[int]:
    """Add the records of ``log`` that the archive under ``root`` lacks; returns the days that were rewritten.

    Records with one ``seq`` are copies, and one is kept.  The manifest is written before the records, so a
    run that stops between the two finds the same records missing when it is repeated.
    """
    day = F.col("ts_ms") - F.pmod("ts_ms", F.lit(_DAY_MS))
    new = log.select(*_FIELDS, day.alias("day_start_ms")).dropDuplicates(["seq"])
    archived = None
    if read_if_any(spark, f"{root}/records") is not None:
        # Copies share their time, so only the days that the log speaks of are read.
        spoken_of = [r[0] for r in log.select(day).distinct().collect()]
        archived = spark.read.schema(_RECORDS).parquet(f"{root}/records").filter(F.col("day_start_ms").isin(spoken_of))
        new = new.join(archived.select("seq"), "seq", "left_anti").select(new.columns)
    new = stored(new, "archive-new")
    days = sorted(r[0] for r in new.select("day_start_ms").distinct().collect())
    whole = new
    if archived is not None:
        whole = new.unionByName(archived.filter(F.col("day_start_ms").isin(days)))
    overwrite_partitions(summarise(whole), f"{root}/manifest", "day_start_ms")
    overwrite_partitions(whole.hint("rebalance", "day_start_ms"), f"{root}/records", "day_start_ms")
    check_archive(spark, root, days)
    return days


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """What each archived day must hold."""
    return spark.read.schema(_MANIFEST).parquet(f"{root}/manifest")


def check_archive(spark: SparkSession, root: str, days: list[int] | None = None) -> None:
    """Read the archive back, all of it or some days, and raise ``ValueError`` naming days that differ from the manifest."""
    expected = manifest(spark, root)
    found = summarise(spark.read.schema(_RECORDS).parquet(f"{root}/records"))
    if days is not None:
        expected, found = (t.filter(F.col("day_start_ms").isin(days)) for t in (expected, found))
    found = found.select(expected.columns)
    wrong = expected.exceptAll(found).unionAll(found.exceptAll(expected))
    differing = sorted({r[0] for r in wrong.select("day_start_ms").collect()})
    if differing:
        raise ValueError(f"the archive differs from its manifest on the days that begin at {differing}")


def archive_logs(spark: SparkSession, logs: dict[str, DataFrame], root: str) -> DataFrame:
    """Archive every log under ``root/<name>``; returns the manifest of all days, with the log's name in ``log``."""
    manifests = None
    for name, log in logs.items():
        archive_log(spark, log, f"{root}/{name}")
        days = manifest(spark, f"{root}/{name}").select(
            F.lit(name).alias("log"),
            "day_start_ms", "records", "keys", "null_values", "value_bytes", "first_seq", "last_seq",
        )
        manifests = days if manifests is None else manifests.unionAll(days)
    return manifests
