"""Log audits: records that arrive late, and records delivered more than once.

Late records break time-ordered processing: a record is late when an
earlier record of its key (smaller ``seq``) has a greater ``ts_ms``.  The
running maximum behind that test is computed in ``seq`` chunks, so one hot
key (a long match can hold a large share of a log) is spread over many tasks
instead of one window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNKS = 1024


def prior_max(df: DataFrame, key: str, order: str, value: str, chunks: int = DEFAULT_CHUNKS) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among rows of the same ``key`` with smaller ``order``.

    The ``order`` range is cut into ``chunks`` equal-width chunks (a tiny
    min/max aggregate gives the width).  Per (key, chunk) a running window
    gives the maximum inside the chunk; per key a window over the small table
    of chunk maxima gives the maximum of all earlier chunks.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn("prior_max", F.lit(None).cast("long"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = (hi - lo) // chunks + 1
    chunked = df.withColumn("_chunk", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = chunked.withColumn("_local", F.max(value).over(in_chunk))
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(key, "_chunk", F.max("_cmax").over(before).alias("_carried"))
    joined = with_local.join(carried, [key, "_chunk"], "left")
    return joined.withColumn("prior_max", F.greatest("_local", "_carried")).drop("_chunk", "_local", "_carried")


def late_records(logs: dict[str, DataFrame], chunks: int = DEFAULT_CHUNKS) -> DataFrame:
    """Late records of each named log: ``log, key, seq, ts_ms, lateness_ms``."""
    parts = []
    for name, log in logs.items():
        recs = log.filter(F.col("key").isNotNull()).select("key", "seq", "ts_ms").dropDuplicates(["seq"])
        with_prior = prior_max(recs, "key", "seq", "ts_ms", chunks)
        late = with_prior.filter(F.col("prior_max") > F.col("ts_ms")).select(
            F.lit(name).alias("log"),
            "key",
            "seq",
            "ts_ms",
            (F.col("prior_max") - F.col("ts_ms")).alias("lateness_ms"),
        )
        parts.append(late)
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(logs: dict[str, DataFrame]) -> DataFrame:
    """Groups of records with equal key, value and ts_ms under two or more distinct seq.

    Null equals null in the grouping.  Rows repeated under one seq are one
    record.  Nothing is removed from the logs.
    """
    parts = []
    for name, log in logs.items():
        groups = log.groupBy("key", "value", "ts_ms").agg(
            F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("copies")
        )
        parts.append(
            groups.filter(F.col("copies") >= 2).select(
                F.lit(name).alias("log"), "key", "ts_ms", "first_seq", "copies"
            )
        )
    return reduce(DataFrame.unionByName, parts)


_ALL_LOGS_SQL = """
SELECT 'shot_log' AS log, key, value, seq, ts_ms FROM shot_log
UNION ALL SELECT 'player_log', key, value, seq, ts_ms FROM player_log
UNION ALL SELECT 'shot_lines', key, value, seq, ts_ms FROM shot_lines
"""

# Reference SQL (DuckDB) for late records of the three logs.
LATE_RECORDS_SQL = f"""
WITH logs AS ({_ALL_LOGS_SQL}),
recs AS (SELECT DISTINCT log, key, seq, ts_ms FROM logs WHERE key IS NOT NULL),
prior AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY log, key ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM recs
)
SELECT log, key, seq, ts_ms, prior_max - ts_ms AS lateness_ms FROM prior WHERE prior_max > ts_ms
"""

# Reference SQL (DuckDB) for records delivered under several log positions.
DUPLICATE_DELIVERIES_SQL = f"""
WITH logs AS ({_ALL_LOGS_SQL})
SELECT log, key, ts_ms, min(seq) AS first_seq, count(DISTINCT seq) AS copies
FROM logs GROUP BY log, key, value, ts_ms HAVING count(DISTINCT seq) >= 2
"""
