"""Decode keyed logs into typed rows.

Shot and player logs hold JSON envelopes ``{"ts", "data": {...}, "cluster"}``;
enriched shot logs hold text lines.  Decoding is a narrow projection, so the
job needs no shuffle and scales with the number of input splits.  Records written in the
usual forms are read as one typed structure.  The others, and the unknown fields
where a job asks for them, are read from a VARIANT field by field.
Fields the schema does not know are kept, by dotted path, as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.functions import lenient_json as J
from salvo.functions.keys import game_of_key
from salvo.functions.lines import cell_xy, line_parts, part

SHOT_ENVELOPE_FIELDS = ["ts", "data", "cluster"]
SHOT_DATA_FIELDS = ["game", "match", "attacker", "scoreDelta", "destroyed", "hit", "origin"]
SHOT_ORIGIN_FIELDS = ["x", "y"]
PLAYER_DATA_FIELDS = ["uuid", "username", "human"]

MALFORMED = "malformed_json"
BAD_TYPE = "bad_type"


def _decode(log: DataFrame, paths: dict[str, str], convert: Callable[[dict[str, J.Field]], dict[str, J.Converted]],
            flags: list[str], unknown: Column) -> DataFrame:
    """``key, value, seq, ts_ms`` and the decoded columns of a log that ``read_plain`` has read.

    Plain records have no error, and their fields are taken as they were read.  The others are converted
    field by field; records with an error have no decoded columns.  ``unknown`` is worked out from ``_u``,
    every record's VARIANT, where a job asks for it.
    """
    plain = F.col("_plain")
    parsed = J.with_object(J.with_object(log, "_v", unless=plain), "_u")
    read = parsed.withColumn("_read", J.convert_fields(F.col("_v"), paths, convert))
    error = F.when(plain, None).when(F.col("_v").isNull(), MALFORMED).when(F.col("_read._bad"), BAD_TYPE)
    names = [n for n in read.schema["_read"].dataType.names if n != "_bad"]
    with_error = read.withColumn("error", error)
    ok = F.col("error").isNull()
    return with_error.select(
        "key", "value", "seq", "ts_ms",
        *[
            F.when(plain, True if n in flags else F.col(f"_p_{n}")).when(ok, F.col("_read")[n]).alias(n)
            for n in names
        ],
        F.when(ok, unknown).alias("unknown"),
        "error",
    )


SHOT_PATHS = {
    "ts": "$.ts", "cluster": "$.cluster", "data": "$.data", "game": "$.data.game",
    "match": "$.data.match", "attacker": "$.data.attacker", "scoreDelta": "$.data.scoreDelta",
    "destroyed": "$.data.destroyed", "hit": "$.data.hit", "origin": "$.data.origin",
    "x": "$.data.origin.x", "y": "$.data.origin.y",
}


_SHOT_SHAPE = (
    "ts: bigint, cluster: string, data: struct<game: string, match: string, attacker: string, scoreDelta: int, "
    "destroyed: string, hit: boolean, origin: struct<x: int, y: int>>"
)
_PLAIN_SHOT = {
    "envelope_ts": "ts", "cluster": "cluster", "game": "data.game", "match_id": "data.match",
    "attacker": "data.attacker", "score_delta": "data.scoreDelta", "destroyed": "data.destroyed",
    "hit": "data.hit", "x": "data.origin.x", "y": "data.origin.y",
}


def plain_shots(log: DataFrame) -> DataFrame:
    """Shot records with ``_plain`` and the fields that ``read_plain`` reads."""
    return J.read_plain(log, _SHOT_SHAPE, ["data", "data.origin"], _PLAIN_SHOT)


def _shot_fields(f: dict[str, J.Field]) -> dict[str, J.Converted]:
    return {
        "envelope_ts": J.to_integer(f["ts"], "bigint"),
        "cluster": J.to_text(f["cluster"]),
        "game": J.to_text(f["game"]),
        "match_id": J.to_text(f["match"]),
        "attacker": J.to_text(f["attacker"]),
        "score_delta": J.to_integer(f["scoreDelta"]),
        "destroyed": J.to_text(f["destroyed"]),
        "hit": J.to_boolean(f["hit"]),
        "x": J.to_integer(f["x"]),
        "y": J.to_integer(f["y"]),
        "has_data": J.object_present(f["data"]),
        "has_origin": J.object_present(f["origin"]),
    }


def decode_shot_values(log: DataFrame) -> DataFrame:
    """Decode every record with a non-null value; copies are not removed.

    Keeps ``key, value, seq, ts_ms`` and adds the typed shot columns,
    ``has_data``, ``has_origin``, ``unknown`` and ``error``.
    """
    unknown = F.map_concat(
        J.unknown_fields(F.col("_u"), SHOT_ENVELOPE_FIELDS),
        J.unknown_fields(J.field(F.col("_u"), "$.data"), SHOT_DATA_FIELDS, "data."),
        J.unknown_fields(J.field(F.col("_u"), "$.data.origin"), SHOT_ORIGIN_FIELDS, "data.origin."),
    )
    log = plain_shots(log.filter(F.col("value").isNotNull()))
    return _decode(log, SHOT_PATHS, _shot_fields, ["has_data", "has_origin"], unknown)


SHOT_COLUMNS = [
    "key", "seq", "ts_ms", "envelope_ts", "cluster", "game", "match_id", "attacker",
    "score_delta", "destroyed", "hit", "x", "y", "has_data", "has_origin", "unknown", "error",
]


def decode_shots(shot_log: DataFrame) -> DataFrame:
    """One typed row per shot record with a non-null value (copies under one seq kept once)."""
    return decode_shot_values(shot_log).select(*SHOT_COLUMNS).dropDuplicates(["seq"])


PLAYER_PATHS = {
    "ts": "$.ts", "cluster": "$.cluster", "data": "$.data", "uuid": "$.data.uuid",
    "username": "$.data.username", "human": "$.data.human",
}


_PLAYER_SHAPE = "ts: bigint, cluster: string, data: struct<uuid: string, username: string, human: boolean>"
_PLAIN_PLAYER = {
    "envelope_ts": "ts", "cluster": "cluster", "uuid": "data.uuid", "username": "data.username", "human": "data.human",
}


def _player_fields(f: dict[str, J.Field]) -> dict[str, J.Converted]:
    return {
        "envelope_ts": J.to_integer(f["ts"], "bigint"),
        "cluster": J.to_text(f["cluster"]),
        "uuid": J.to_text(f["uuid"]),
        "username": J.to_text(f["username"]),
        "human": J.to_boolean(f["human"]),
        "has_data": J.object_present(f["data"]),
    }


def decode_player_values(log: DataFrame) -> DataFrame:
    """Decode every player record; a null value is a delete marker.

    Keeps ``key, value, seq, ts_ms`` and adds ``deleted``, the typed player
    columns, ``has_data``, ``unknown`` and ``error``.  ``deleted`` comes from
    the raw value, so a record that fails to parse never looks like a delete.
    """
    unknown = F.map_concat(
        J.unknown_fields(F.col("_u"), SHOT_ENVELOPE_FIELDS),
        J.unknown_fields(J.field(F.col("_u"), "$.data"), PLAYER_DATA_FIELDS, "data."),
    )
    plain = J.read_plain(log, _PLAYER_SHAPE, ["data"], _PLAIN_PLAYER)
    decoded = _decode(plain, PLAYER_PATHS, _player_fields, ["has_data"], unknown)
    is_delete = F.col("value").isNull()
    fields = [c for c in decoded.columns if c not in ("key", "value", "seq", "ts_ms")]
    return decoded.select(
        "key", "value", "seq", "ts_ms", is_delete.alias("deleted"),
        *[F.when(~is_delete, F.col(n)).alias(n) for n in fields],
    )


PLAYER_COLUMNS = [
    "key", "seq", "ts_ms", "deleted", "envelope_ts", "cluster", "uuid", "username",
    "human", "has_data", "unknown", "error",
]


def decode_players(player_log: DataFrame) -> DataFrame:
    """One typed row per player record (copies under one seq kept once)."""
    return decode_player_values(player_log).select(*PLAYER_COLUMNS).dropDuplicates(["seq"])


def parse_line_values(lines: DataFrame) -> DataFrame:
    """Parse enriched lines; copies are not removed.

    Adds ``game, ai, hit, cell, x, y, username``, the part count ``n_parts``
    and whether the distribution (``for_distribution``) and the replay job
    (``for_replay``) accept the record.
    """
    parts = F.col("_parts")
    p1, p2, cell, name = part(parts, 1), part(parts, 2), part(parts, 3), part(parts, 4)
    staged = lines.select("key", "value", "seq", "ts_ms", line_parts(F.col("value")).alias("_parts")).select(
        "key", "value", "seq", "ts_ms",
        game_of_key(F.col("key")).alias("game"),
        F.when(p1.isNotNull(), p1 == "ai").alias("ai"),
        F.when(p2.isNotNull(), p2 == "hit").alias("hit"),
        cell.alias("cell"),
        name.alias("username"),
        F.size(parts).alias("n_parts"),
    )
    x, y = cell_xy(F.col("cell"))
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    judged = F.struct(
        F.col("x"),
        F.col("y"),
        (present & (F.col("n_parts") >= 3)).alias("for_distribution"),
        (present & (F.col("n_parts") >= 4) & F.col("x").isNotNull()).alias("for_replay"),
    )
    # A filter on generated columns is not moved down to the log, where it would parse every line many times over.
    return staged.withColumn("x", x).withColumn("y", y).select(*staged.columns, F.inline(F.array(judged)))


LINE_COLUMNS = [
    "key", "seq", "ts_ms", "game", "ai", "hit", "cell", "x", "y", "username",
    "for_distribution", "for_replay",
]


def parse_shot_lines(lines: DataFrame) -> DataFrame:
    """One typed row per enriched line record (copies under one seq kept once)."""
    return parse_line_values(lines).select(*LINE_COLUMNS).dropDuplicates(["seq"])
