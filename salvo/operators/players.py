"""The player changelog: current players, versions with validity intervals.

The latest record by ``seq`` is a player's current state and a null value
deletes the player.  Records that cannot be decoded are skipped everywhere,
so a broken record neither stops a job nor deletes a player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.keys import player_of_key
from salvo.operators.decode import decode_player_values

VERSION_FIELDS = ["deleted", "uuid", "username", "human", "has_data"]
LATEST_PLAYER_COLUMNS = ["key", "uuid", "username", "human", "seq", "ts_ms"]
HISTORY_COLUMNS = ["key", "seq", "valid_from_ms", "valid_to_ms", "deleted", "uuid", "username", "human"]


def readable_player_records(player_log: DataFrame) -> DataFrame:
    """Decodable player records, deletes included, one per seq.

    Copies are dropped before the filter: the aggregate keeps the filter on
    decoded columns from being pushed into the scan, where it would decode
    every record a second time.
    """
    decoded = decode_player_values(player_log).select("key", "seq", "ts_ms", "error", *VERSION_FIELDS)
    return decoded.dropDuplicates(["seq"]).filter(F.col("error").isNull()).drop("error")


def latest_players(player_log: DataFrame) -> DataFrame:
    """Current version of every existing player: the readable record with the greatest seq.

    One aggregation shuffled by player key, with partial aggregation; copies
    under one seq do not matter to ``max_by``, and unreadable records get a
    NULL ordering so ``max_by`` skips them.  Keeps ``has_data`` for joins.
    """
    recs = decode_player_values(player_log)
    readable_seq = F.when(F.col("error").isNull(), F.col("seq"))
    latest = recs.groupBy("key").agg(
        F.max_by(F.struct("seq", "ts_ms", *VERSION_FIELDS), readable_seq).alias("r")
    ).filter(F.col("r").isNotNull())
    return latest.select("key", "r.*").filter(~F.col("deleted")).select(
        *LATEST_PLAYER_COLUMNS, "has_data"
    )


DECODED_PLAYER_COLUMNS = ["key", "seq", "ts_ms", "error", *VERSION_FIELDS]


def decoded_players(player_log: DataFrame) -> DataFrame:
    """Player records decoded to the columns versions need, errors kept; copies not removed."""
    return decode_player_values(player_log).select(*DECODED_PLAYER_COLUMNS)


def player_versions(player_log: DataFrame | None, decoded: DataFrame | None = None) -> DataFrame:
    """Readable records with ``valid_from_ms``/``valid_to_ms``, ordered by (ts_ms, seq) per key.

    ``valid_to_ms`` is the next record's time, NULL for the last.  A record
    with an equal successor time has an empty interval: it is superseded at
    once, which gives a player record priority over a shot at the same time.
    The shuffle by player key also removes copies under one seq.  Callers
    that keep decoded records (``decoded_players``) pass them as ``decoded``.
    """
    if decoded is None:
        decoded = decoded_players(player_log)
    recs = decoded.repartition("key").dropDuplicates(["key", "seq"]).filter(F.col("error").isNull())
    w = Window.partitionBy("key").orderBy("ts_ms", "seq")
    return recs.select(
        "key",
        "seq",
        F.col("ts_ms").alias("valid_from_ms"),
        F.lead("ts_ms").over(w).alias("valid_to_ms"),
        *VERSION_FIELDS,
    )


def player_history(player_log: DataFrame) -> DataFrame:
    """One row per readable player record with its validity interval."""
    return player_versions(player_log).select(*HISTORY_COLUMNS)


def player_key_mismatch(player_log: DataFrame) -> DataFrame:
    """Readable, non-delete records whose ``uuid`` is null or differs from the id in the key."""
    recs = readable_player_records(player_log).filter(~F.col("deleted"))
    recs = recs.select("key", "seq", player_of_key(F.col("key")).alias("key_player"), "uuid")
    differs = F.col("uuid").isNull() | ~F.col("uuid").eqNullSafe(F.col("key_player"))
    return recs.filter(differs).dropDuplicates(["seq"])
