"""Streaming jobs: live enrichment, distribution, replays, players and a live feed.

Every job dedupes its input by ``seq`` in Spark's state store, so a record
re-delivered in a later micro-batch is seen once, and hands each micro-batch
to ``foreachBatch``.  There the batch is first read in full, since Spark records
the dedupe state only of batches that were consumed, and then merged into a stored table with the
same code the batch merges use, tagged with the batch id: a micro-batch
retried after a failure changes only what it had not reached, and cannot count twice.  Checkpoints hold the offsets and
the dedupe state, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salvo.functions.keys import player_key
from salvo.operators.decode import decode_player_values, decode_shot_values
from salvo.operators.enrich import DECODED_SHOT_FIELDS, judge, readable, to_lines
from salvo.operators.players import VERSION_FIELDS
from salvo.plans import increments
from salvo.plans.activity import add_activity, shot_facts
from salvo.plans.sessions import add_sessions
from salvo.sources.logs import read_log
from salvo.streaming.player_state import with_versions

REJECT_COLUMNS = ["key", "seq", "ts_ms", "value", "reason"]
#: Keep keyed state on disk, not in the executor's heap; small stores reserve no space ahead, and
#: writing a key does not look it up first just to count the keys.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """Start a query whose state is kept on disk; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str,
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _read(spark: SparkSession, source: str | DataFrame, options: dict[str, str] | None) -> DataFrame:
    """The keyed log at a path, or a stream the caller opened, such as ``read_kafka_log``'s."""
    return source if isinstance(source, DataFrame) else read_log(spark, source, streaming=True, options=options)


@contextmanager
def _consumed(batch: DataFrame) -> Iterator[DataFrame]:
    """The micro-batch, read once and kept on disk while it is in use, since the first one may be the whole log so far."""
    batch = batch.persist(StorageLevel.DISK_ONLY)
    batch.count()
    try:
        yield batch
    finally:
        batch.unpersist()


def start_merge_stream(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    merge: increments.Merge,
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 second",
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Stream a keyed log into the table ``merge`` maintains under ``root``.

    ``prepare`` cuts each record down to what ``merge`` takes, before records are shuffled and kept.
    """
    log = _read(spark, source, source_options)
    stream = (prepare(log) if prepare else log).dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _consumed(batch) as kept:
            merge(kept.sparkSession, root, kept, f"{batch_id:09d}", ordered=True)

    # Every seq ever seen stays in the state, which would fill the executors' heaps.
    with _disk_state(spark):
        return _start(stream, handle, checkpoint or f"{root}/_checkpoint", available_now, processing_time)


def start_distribution_stream(spark: SparkSession, lines: str | DataFrame, root: str, **kw) -> StreamingQuery:
    """Keep the per-game distribution table current and publish each micro-batch's changes (``increments.published``)."""
    return start_merge_stream(spark, lines, root, increments.merge_distribution, **kw)


def start_replay_stream(spark: SparkSession, lines: str | DataFrame, root: str, **kw) -> StreamingQuery:
    """Keep the replay table current and publish each micro-batch's changes (``increments.published``)."""
    return start_merge_stream(spark, lines, root, increments.merge_replays, **kw)


def start_player_stream(spark: SparkSession, player_log: str | DataFrame, root: str, **kw) -> StreamingQuery:
    """Keep the current player table up to date; deletes remain as tombstones."""
    return start_merge_stream(spark, player_log, root, increments.merge_players, **kw)


def start_activity_stream(spark: SparkSession, shot_log: str | DataFrame, root: str, **kw) -> StreamingQuery:
    """Keep shots and active players per game and hour current; late records count in their own hour."""
    return start_merge_stream(spark, shot_log, root, add_activity, prepare=shot_facts, **kw)


def start_session_stream(spark: SparkSession, shot_log: str | DataFrame, root: str, **kw) -> StreamingQuery:
    """Keep each match's playing sessions current; a late record may extend a session or join two."""
    return start_merge_stream(spark, shot_log, root, add_sessions, prepare=shot_facts, **kw)


def start_shot_enricher(
    spark: SparkSession,
    shot_log: str | DataFrame,
    player_log: str | DataFrame,
    root: str,
    *,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 second",
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Enrich live shots against live player changes.

    Both logs feed one query, so a micro-batch holds the shots and player
    records that arrived together.  Keyed state holds each player's versions; a shot is
    matched as of its time against the records received up to and including
    its own micro-batch.  Lines go to ``enriched/batch=N``; rows already
    written are never changed.
    """
    shots = _read(spark, shot_log, source_options).withColumn("log", F.lit("shot"))
    players = _read(spark, player_log, source_options).withColumn("log", F.lit("player"))
    new = shots.unionByName(players).dropDuplicates(["log", "seq"])
    # Records that cannot be looked up pass through under keys of their own, which no player has.
    aside = F.concat(F.lit("unmatched-"), (F.col("seq") % 1024).cast("string"))
    asking = decode_shot_values(new.filter("log = 'shot'")).filter(F.col("key").isNotNull())
    asking = asking.select(
        *DECODED_SHOT_FIELDS,
        "value",
        F.lit("shot").alias("log"),
        F.when(readable(), player_key(F.col("game"), F.col("attacker"))).alias("player_key"),
    ).withColumn("player_key", F.coalesce("player_key", aside))
    known = decode_player_values(new.filter("log = 'player'"))
    usable = F.col("error").isNull() & F.col("key").isNotNull()
    versions = known.select(
        "key", "seq", "ts_ms", "value", "error",
        F.when(usable, "player").otherwise("unreadable player").alias("log"),
        F.when(usable, F.col("key")).otherwise(aside).alias("player_key"),
        F.struct("key", *VERSION_FIELDS).alias("_version"),
    )
    answered = with_versions(asking.unionByName(versions, allowMissingColumns=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _consumed(batch) as kept:
            found = [F.col("_version")[c].alias(f"p_{c}") for c in ("key", *VERSION_FIELDS)]
            judged = judge(kept.filter("log = 'shot'").select("*", *found), "p_", "value")
            bad_shots = judged.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
            bad_players = kept.filter("log != 'shot' and error is not null").withColumn("reason", F.col("error"))
            for name, rows in (
                ("enriched", to_lines(judged.filter("enriched"))),
                ("quarantine/shots", bad_shots),
                ("quarantine/players", bad_players.select(*REJECT_COLUMNS)),
            ):
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

    with _disk_state(spark):
        return _start(answered, handle, checkpoint or f"{root}/_checkpoint", available_now, processing_time)


def enriched_log(spark: SparkSession, root: str) -> DataFrame:
    """The enriched log a shot enricher stream has written under ``root``."""
    return spark.read.parquet(f"{root}/enriched").select("key", "value", "seq", "ts_ms")


def start_live_feed(
    spark: SparkSession,
    lines: str | DataFrame,
    root: str,
    *,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 second",
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Push every new enriched line, without its key, to each subscriber.

    Subscribers register under ``root/subscribers`` (see ``subscribe``); each
    micro-batch is written once per subscriber registered at that moment, so
    a subscriber receives only records that arrive after it joins.
    """
    stream = _read(spark, lines, source_options).dropDuplicates(["seq"]).filter(F.col("value").isNotNull())
    stream = stream.select("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _consumed(batch) as kept:
            for name in subscribers(kept.sparkSession, root):
                kept.write.mode("overwrite").parquet(f"{root}/feeds/{name}/batch={batch_id}")

    return _start(stream, handle, checkpoint or f"{root}/_checkpoint", available_now, processing_time)


def subscribe(spark: SparkSession, root: str, name: str) -> None:
    """Register subscriber ``name`` of a live feed."""
    spark.createDataFrame([(name,)], "name string").write.mode("overwrite").json(
        f"{root}/subscribers/name={name}"
    )


def subscribers(spark: SparkSession, root: str) -> list[str]:
    try:
        rows = spark.read.schema("name string").json(f"{root}/subscribers").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return sorted({r["name"] for r in rows})


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What subscriber ``name`` has received so far."""
    return spark.read.parquet(f"{root}/feeds/{name}").select("value")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
