"""Deal records out to weighted shards by rendezvous hashing of their keys.

Every shard draws a score from the hash of (record key, shard number), scaled
by its weight, and the highest score wins.  A record's shard depends on its key and
the shards alone, so adding a shard moves only the records that the new shard
wins, and removing one moves only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score(key: Column, shard: Column, weight: Column) -> Column:
    """-weight / ln(u) for u uniform in (0, 1): shards win in proportion to their weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return -weight / F.ln(uniform)


def winning_shard(key: Column, weights: list[float]) -> Column:
    """Struct ``score, shard`` of the shard that wins ``key``; a NULL key is a key like any other."""
    shards = F.array(
        *[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)]
    )
    return F.array_max(
        F.transform(
            shards, lambda s: F.struct(_score(key, s["shard"], s["weight"]).alias("score"), s["shard"].alias("shard"))
        )
    )


def assign_shards(
    rows: DataFrame, key: str, weights: list[float], *, new_weight: float | None = None, buckets: int = 1024
) -> DataFrame:
    """Add ``shard``, ``slot`` and, with ``new_weight``, ``grown_shard`` to ``rows``.

    ``weights`` has one positive weight per shard.  ``slot`` numbers a shard's
    records from 0 without gaps.  ``grown_shard`` is the shard after one more
    of weight ``new_weight`` joins.  Equal keys share a shard and take
    neighbouring slots.  An empty table gives an empty result.  The three new
    columns replace columns of the same names.

    Slots need no pass over a whole shard in one task: each shard is split in
    ``buckets`` by key hash, records are numbered within their bucket, and a
    table of one count per bucket says where each bucket starts.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    rows = rows.drop("shard", "slot", "grown_shard")
    k, new = F.col(key), len(weights)
    best, bucket, start, order = "_best", "_bucket", "_start", "_order"
    bucket_of = F.pmod(F.xxhash64(F.lit("slot"), k), F.lit(buckets)).cast("int")

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn(best, winning_shard(k, weights)).withColumn("shard", F.col(f"{best}.shard"))

    sizes = placed(rows.select(key)).groupBy("shard", bucket_of.alias(bucket)).count()
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))

    out = placed(rows)
    if new_weight is not None:
        rival = F.struct(_score(k, F.lit(new), F.lit(float(new_weight))).alias("score"), F.lit(new).alias("shard"))
        out = out.withColumn("grown_shard", F.greatest(F.col(best), rival)["shard"])
    within = Window.partitionBy("shard", bucket).orderBy(key)
    out = out.drop(best).withColumn(bucket, bucket_of).withColumn(order, F.row_number().over(within))
    out = out.join(starts, ["shard", bucket])
    return out.withColumn("slot", F.col(start) + F.col(order) - 1).drop(bucket, start, order)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard's records, in slot order, to its own sub-folder ``shard=N``."""
    sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
