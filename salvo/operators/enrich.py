"""Enrich shots with the player who fired them.

The player key is the payload ``game:attacker``; it is matched against the
player log's *record keys*.  Two lookups are offered:

* **as of** the shot's time: the player version valid at ``ts_ms``, which is
  what a live enricher sees when both logs arrive in time order;
* **snapshot**: today's player table, which is what a rerun after a reset
  sees, since every player is loaded before the first shot.

The snapshot is an equi-join on the player key.  The as-of lookup runs along each
player's shots and versions in time order; see ``match_asof``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.functions.keys import cell_text, game_of_key, player_key
from salvo.functions.lines import format_line
from salvo.operators.decode import decode_shot_values
from salvo.operators.players import VERSION_FIELDS, decoded_players, latest_players, player_versions
from salvo.operators.running import running
from salvo.sources.tables import stored

ENRICHED_COLUMNS = ["key", "seq", "ts_ms", "ai", "hit", "x", "y", "cell", "username"]
LINE_LOG_COLUMNS = ["key", "value", "seq", "ts_ms"]

DECODED_SHOT_FIELDS = [
    "key", "seq", "ts_ms", "game", "attacker", "hit", "x", "y", "has_origin", "has_data", "error",
]


def decoded_shots(shot_log: DataFrame) -> DataFrame:
    """The shot columns enrichment and validation need, decoded, one row per seq.

    Copies are dropped before any filter on decoded columns: the aggregate
    keeps such filters from being pushed into the scan, where they would
    inline the whole decoding a second time.  The undecoded value is left
    behind; the few jobs that report it fetch it by ``seq``.
    """
    return decode_shot_values(shot_log).select(*DECODED_SHOT_FIELDS).dropDuplicates(["seq"])


def readable() -> Column:
    """The record decodes without error and has ``data``."""
    return F.col("error").isNull() & F.col("has_data")


def _with_player_key(shots: DataFrame) -> DataFrame:
    """Shots with a key; unreadable ones get no player key, so they meet no player."""
    shots = shots.filter(F.col("key").isNotNull())
    return shots.withColumn("player_key", F.when(readable(), player_key(F.col("game"), F.col("attacker"))))


def asking_shots(shot_log: DataFrame) -> DataFrame:
    """Shot records with a key for ``match_asof``, which drops copies itself."""
    return _with_player_key(decode_shot_values(shot_log).select(*DECODED_SHOT_FIELDS))


def readable_shots(shot_log: DataFrame) -> DataFrame:
    """Shots with a key that decode without error and have ``data``; one per seq."""
    return _with_player_key(decoded_shots(shot_log)).filter(readable())


def _player_side(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def match_asof(
    shots: DataFrame,
    player_log: DataFrame | None,
    prefix: str = "p_",
    players: DataFrame | None = None,
    **cut: int,
) -> DataFrame:
    """Give each shot the player version that is current at its ``ts_ms``.

    That is the last readable record of its player key by ``(ts_ms, seq)``, a record
    at the shot's own time included.  Adds ``key`` and the version's fields with
    ``prefix``; all NULL when the key has no record yet.  A matched delete has ``deleted`` true.
    ``players`` may hold already decoded player records instead of the log.  Of shots under one ``seq`` one is kept.

    Shots and versions form one sequence per player, and every shot takes the last
    version before it.  So the work grows with their number, not with shots times
    versions, and a player with very many of both is cut into slices (see
    ``running``, which ``cut`` is for).
    """
    if players is None:
        players = decoded_players(player_log)
    version = F.struct("key", *VERSION_FIELDS)
    versions = players.filter(F.col("error").isNull() & F.col("key").isNotNull()).select(
        F.col("key").alias("player_key"), "ts_ms", "seq", F.lit(0).alias("_asks"), version.alias("_version")
    )
    asking = shots.withColumn("_asks", F.lit(1))
    events = stored(asking.unionByName(versions, allowMissingColumns=True), "player-events")
    known = running(
        events.filter(F.col("player_key").isNotNull()),
        "player_key", ["ts_ms", "_asks", "seq"], last=("_version",), distinct=True, **cut,
    )
    without_key = events.filter(F.col("player_key").isNull()).dropDuplicates(["seq"])
    answered = known.filter("_asks = 1").unionByName(without_key)
    fields = [F.col("_version")[c].alias(f"{prefix}{c}") for c in ("key", *VERSION_FIELDS)]
    return answered.select(*shots.columns, *fields)


def match_snapshot(shots: DataFrame, player_log: DataFrame, prefix: str = "s_") -> DataFrame:
    """Left-join each shot to the current version of its player (deleted players are absent)."""
    p = _player_side(latest_players(player_log).withColumn("deleted", F.lit(False)), prefix)
    return shots.join(p, F.col("player_key") == F.col(f"{prefix}key"), "left")


def matched(prefix: str) -> Column:
    """A player version stands behind the shot."""
    return F.col(f"{prefix}key").isNotNull() & ~F.col(f"{prefix}deleted")


def reject_reason(prefix: str) -> Column:
    """Why a matched shot cannot be enriched; NULL when it can (or when unmatched)."""
    return (
        F.when(~matched(prefix), F.lit(None))
        .when(F.col("hit").isNull(), F.lit("no_hit"))
        .when(~F.col("has_origin"), F.lit("no_origin"))
        .when(~F.col(f"{prefix}has_data"), F.lit("no_player_data"))
        .when(F.col(f"{prefix}human").isNull(), F.lit("no_human"))
    )


def enriched_columns(prefix: str) -> list[Column]:
    return [
        F.col("key"),
        F.col("seq"),
        F.col("ts_ms"),
        (~F.col(f"{prefix}human")).alias("ai"),
        F.col("hit"),
        F.col("x"),
        F.col("y"),
        cell_text(F.col("x"), F.col("y")).alias("cell"),
        F.col(f"{prefix}username").alias("username"),
    ]


def _enriched(joined: DataFrame, prefix: str) -> DataFrame:
    ok = matched(prefix) & reject_reason(prefix).isNull()
    return joined.filter(ok).select(*enriched_columns(prefix), "player_key")


def enrich_shots_asof(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Shots joined to the player version current when they were fired."""
    return _enriched(match_asof(asking_shots(shot_log), player_log), "p_")


def enrich_shots_snapshot(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Shots joined to today's version of their player."""
    return _enriched(match_snapshot(readable_shots(shot_log), player_log), "s_")


def to_lines(enriched: DataFrame) -> DataFrame:
    """Enriched rows as the line log ``key, value, seq, ts_ms``."""
    value = format_line(F.col("ai"), F.col("hit"), F.col("cell"), F.col("username"))
    return enriched.select("key", value.alias("value"), "seq", "ts_ms")


def shot_lines_asof(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """The enriched shot log a live enricher writes: ``side:result:cell:name`` per shot."""
    return to_lines(enrich_shots_asof(shot_log, player_log))


def judge(joined: DataFrame, prefix: str = "p_", *more: str) -> DataFrame:
    """What the enricher makes of each shot that was looked up: the enriched columns, ``reason`` and ``enriched``.

    ``more`` columns are passed on.

    ``reason`` is the first that applies to a record the enricher cannot process.  Undecodable
    records and records without ``data`` are rejected outright; the other checks are for
    shots that match a player.  Rows that are neither enriched nor rejected have no player behind them.
    """
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("has_data"), "no_data")
        .otherwise(reject_reason(prefix))
    )
    found = F.coalesce(matched(prefix), F.lit(False))
    return joined.select(*enriched_columns(prefix), *more, "player_key", reason.alias("reason"), found.alias("_found")).select(
        "*", (F.col("_found") & F.col("reason").isNull()).alias("enriched")
    ).drop("_found")


def judged_shots(shot_log: DataFrame, player_log: DataFrame, *, snapshot: bool = False) -> DataFrame:
    """``judge`` for every shot record with a key and a value, with players as of each shot's time or, with ``snapshot``, today's."""
    if snapshot:
        return judge(match_snapshot(_with_player_key(decoded_shots(shot_log)), player_log, "p_"))
    return judge(match_asof(asking_shots(shot_log), player_log))


def rejects(judged: DataFrame, shot_log: DataFrame) -> DataFrame:
    """The rejected records of ``judged`` with their undecoded values, which are looked up by ``seq``."""
    bad = judged.filter(F.col("reason").isNotNull()).select("seq", "reason")
    records = shot_log.select("key", "seq", "ts_ms", "value").join(bad, "seq")
    return records.dropDuplicates(["seq"]).select("key", "seq", "ts_ms", "value", "reason")


def unless_rejected(judged: DataFrame) -> DataFrame:
    """``judged``, but reading it fails at the first rejected record and names that record.

    The check is part of the plan, so a strict job needs no pass of its own to validate its input.
    """
    message = F.format_string("shot record seq=%d key=%s rejected: %s", "seq", "key", "reason")
    checked = F.when(F.col("reason").isNull(), F.col("enriched")).otherwise(F.raise_error(message).cast("boolean"))
    return judged.withColumn("enriched", checked)


def strict_runs(judged: DataFrame) -> DataFrame:
    """Per game, how far a strict enricher gets in ``seq`` order before the first record it cannot process.

    ``game, processed, enriched, stop_seq, stop_reason``; the last two are NULL for a game that never stops.
    """
    games = judged.withColumn("game", game_of_key(F.col("key")))
    stops = games.groupBy("game").agg(
        F.min(F.when(F.col("reason").isNotNull(), F.struct("seq", "reason"))).alias("stop")
    )
    done = F.col("stop").isNull() | (F.col("seq") < F.col("stop.seq"))
    return games.join(stops, "game").groupBy("game").agg(
        F.count_if(done).alias("processed"),
        F.count_if(done & F.col("enriched")).alias("enriched"),
        F.first("stop.seq").alias("stop_seq"),
        F.first("stop.reason").alias("stop_reason"),
    )


def lines_before_stop(judged: DataFrame, runs: DataFrame) -> DataFrame:
    """The enriched lines that strict runs write: each game's up to its stop."""
    stops = runs.select("game", "stop_seq")
    games = judged.filter("enriched").withColumn("game", game_of_key(F.col("key"))).join(stops, "game")
    return to_lines(games.filter(F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))))


def unmatched_shots(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Readable shots that no player version stands behind, with the reason.

    ``deleted``: the version at the shot's time is a delete; ``registered_later``:
    the key's records all come later; ``other_game``: another player key
    ends in ``:attacker``; otherwise ``unknown_player``.
    """
    joined = match_asof(asking_shots(shot_log), player_log)
    lost = joined.filter(readable() & ~F.coalesce(matched("p_"), F.lit(False)))
    versions = player_versions(player_log)
    first_seen = versions.groupBy(F.col("key").alias("fk")).agg(F.min("valid_from_ms").alias("first_ms"))
    # Every suffix after a ':' of a readable key, so an attacker id can find
    # the keys it appears under in any game.
    suffixes = (
        versions.select("key")
        .filter(F.col("key").contains(":"))
        .distinct()
        .select(
            "key",
            F.explode(F.sequence(F.lit(1), F.size(F.split("key", ":", -1)) - 1)).alias("n"),
        )
        .select(F.expr("substring_index(key, ':', -n)").alias("suffix"), "key")
        .groupBy("suffix")
        .agg(F.min("key").alias("min_key"), F.max("key").alias("max_key"))
    )
    lost = lost.join(first_seen, F.col("player_key") == F.col("fk"), "left").join(
        suffixes, F.col("attacker") == F.col("suffix"), "left"
    )
    other_game = F.col("suffix").isNotNull() & (
        (F.col("min_key") != F.col("player_key")) | (F.col("max_key") != F.col("player_key"))
    )
    reason = (
        F.when(F.col("attacker").isNull(), F.lit("unknown_player"))
        .when(F.coalesce(F.col("p_deleted"), F.lit(False)), F.lit("deleted"))
        .when(F.col("first_ms").isNotNull(), F.lit("registered_later"))
        .when(other_game, F.lit("other_game"))
        .otherwise(F.lit("unknown_player"))
    )
    return lost.select("key", "seq", "ts_ms", "player_key", reason.alias("reason"))


def snapshot_vs_asof(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Shots that today's players would enrich differently from the point-in-time lookup.

    Each shot is compared on its own row.
    """
    both = match_snapshot(match_asof(asking_shots(shot_log), player_log), player_log)
    in_snap = matched("s_") & reject_reason("s_").isNull()
    in_asof = matched("p_") & reject_reason("p_").isNull()
    rows = both.select(
        "key",
        "seq",
        F.coalesce(in_snap, F.lit(False)).alias("in_snapshot"),
        F.coalesce(in_asof, F.lit(False)).alias("in_asof"),
        F.when(in_snap, ~F.col("s_human")).alias("snapshot_ai"),
        F.when(in_snap, F.col("s_username")).alias("snapshot_username"),
        F.when(in_asof, ~F.col("p_human")).alias("asof_ai"),
        F.when(in_asof, F.col("p_username")).alias("asof_username"),
    )
    differs = (F.col("in_snapshot") != F.col("in_asof")) | (
        F.col("in_snapshot")
        & (
            ~F.col("snapshot_ai").eqNullSafe(F.col("asof_ai"))
            | ~F.col("snapshot_username").eqNullSafe(F.col("asof_username"))
        )
    )
    return rows.filter(differs)


def matches_with_two_humans(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Match keys whose human shots (as of their time) come from two or more player keys."""
    humans = enrich_shots_asof(shot_log, player_log).filter(~F.col("ai"))
    per_match = humans.groupBy("key").agg(F.count_distinct("player_key").alias("human_players"))
    return per_match.filter(F.col("human_players") >= 2)


def hit_miss_by_cell(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Hits and misses per game and cell from the raw logs, using today's players."""
    from salvo.operators.distribution import count_cells

    enriched = enrich_shots_snapshot(shot_log, player_log)
    return count_cells(enriched.withColumn("game", game_of_key(F.col("key"))))
