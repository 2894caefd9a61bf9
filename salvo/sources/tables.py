"""Plain Parquet tables in the shared folder: results of a step, and keyed tables that jobs merge into."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.session import run_dir

#: Number of partitions of a keyed table; it stays the same for the life of a table.
BUCKETS = 32


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Later steps read the file instead of repeating the work, and a lost executor costs only its own tasks.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace just the partitions of ``path`` that ``df`` has rows for."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def gathered(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Bring the rows of each table partition together, so that it is written as few files.

    ``column`` holds the partition, and ``keys`` cut a partition into several files where the session has many tasks.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", column)
    # Spark drops that hint in the batches of a stream, where adaptive execution is off.
    pieces = ceil(int(conf.get("spark.sql.shuffle.partitions")) / BUCKETS)
    return df.repartition(column, F.pmod(F.xxhash64(*keys), F.lit(pieces)))


def bucket_of(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def merge_into(
    path: str,
    changes: DataFrame,
    keys: list[str],
    combine: Callable[[DataFrame], DataFrame],
    tag: str,
    *,
    remember_all: bool,
    bucket: Column | None = None,
) -> None:
    """Merge ``changes`` (rows of the table's own columns) into the keyed table at ``path``.

    The table is partitioned by a hash of its keys, or by ``bucket``, an integer that follows from them.  Only partitions that hold a changed key are
    read and rewritten; there ``combine`` gets the old and the new rows of the changed keys together
    and gives one row per key.  Every row carries the tags merged into its partition, so a
    merge that is repeated, or that stopped half way, changes only partitions it has not reached.
    ``remember_all`` keeps all tags, for merges that come in any order; otherwise
    the last is enough, as with the batches of one stream.
    """
    spark = changes.sparkSession
    bucket = bucket_of(keys) if bucket is None else bucket
    changes = changes.withColumn("bucket", bucket).persist()
    try:
        touched = {r["bucket"] for r in changes.select("bucket").distinct().collect()}
        table = read_if_any(spark, path)
        tags: dict[int, list[str]] = {}
        if table is not None:
            old = table.filter(F.col("bucket").isin(list(touched)))
            tags = {r["bucket"]: r["merged"] for r in old.groupBy("bucket").agg(F.first("merged").alias("merged")).collect()}
        pending = [b for b in touched if tag not in tags.get(b, [])]
        if not pending:
            if table is None:
                overwrite_partitions(changes, path, "bucket")
            return
        new = changes.filter(F.col("bucket").isin(pending))
        rows = new.drop("bucket")
        kept = None
        if table is not None:
            old = table.filter(F.col("bucket").isin(pending)).drop("merged", "bucket")
            changed = new.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
            same = F.lit(True)
            for k in keys:
                same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
            rows = rows.unionByName(old.join(changed, same, "left_semi"))
            kept = old.join(changed, same, "left_anti")
        merged = combine(rows)
        whole = merged if kept is None else merged.unionByName(kept)
        before = F.create_map(*[F.lit(v) for b in pending for v in (b, "\n".join(tags.get(b, [])))])
        earlier = F.filter(F.split(before[F.col("bucket")], "\n"), lambda t: t != "")
        marks = F.array_append(earlier, F.lit(tag)) if remember_all else F.array(F.lit(tag))
        placed = whole.withColumn("bucket", bucket).withColumn("merged", marks)
        overwrite_partitions(gathered(placed, "bucket", keys), path, "bucket")
    finally:
        changes.unpersist()


def rows_of(path: str, wanted: DataFrame, keys: list[str], schema: str) -> DataFrame:
    """The rows of a keyed table whose keys are in ``wanted``; reads only their partitions.

    The table must be partitioned by the hash of its keys.
    """
    wanted = wanted.select(*keys).distinct()
    buckets = [r[0] for r in wanted.select(bucket_of(keys)).distinct().collect()]
    table = wanted.sparkSession.read.schema(schema).parquet(path).filter(F.col("bucket").isin(buckets))
    wanted = wanted.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return table.join(wanted, same, "left_semi").drop("bucket")
