"""Write typed shot and player rows back out as JSON envelopes.

Null fields are left out, ``data`` and ``origin`` only appear when the row
had them, and every unknown field returns at its dotted path, so decoding the
output gives back the input row.  A deleted player becomes a null value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.functions import lenient_json as J


def _envelope(data_json, unknown):
    top = J.unknown_under(unknown, "")
    return J.json_object(
        [("ts", F.col("envelope_ts")), ("cluster", F.col("cluster")), ("data", F.parse_json(data_json))],
        extra=top,
    )


def export_shot_envelopes(shots: DataFrame) -> DataFrame:
    """``key, seq, value`` for decoded shot rows without error."""
    unknown = F.coalesce(F.col("unknown"), F.create_map().cast("map<string,string>"))
    origin = J.json_object(
        [("x", F.col("x")), ("y", F.col("y"))], extra=J.unknown_under(unknown, "data.origin.")
    )
    data = J.json_object(
        [
            ("game", F.col("game")),
            ("match", F.col("match_id")),
            ("attacker", F.col("attacker")),
            ("scoreDelta", F.col("score_delta")),
            ("destroyed", F.col("destroyed")),
            ("hit", F.col("hit")),
            ("origin", F.when(F.col("has_origin"), F.parse_json(origin))),
        ],
        extra=J.unknown_under(unknown, "data."),
    )
    value = _envelope(F.when(F.col("has_data"), data), unknown)
    return shots.filter(F.col("error").isNull()).select("key", "seq", value.alias("value"))


def export_player_envelopes(players: DataFrame) -> DataFrame:
    """``key, seq, value`` for decoded player rows without error; deletes give a null value."""
    unknown = F.coalesce(F.col("unknown"), F.create_map().cast("map<string,string>"))
    data = J.json_object(
        [("uuid", F.col("uuid")), ("username", F.col("username")), ("human", F.col("human"))],
        extra=J.unknown_under(unknown, "data."),
    )
    value = F.when(~F.col("deleted"), _envelope(F.when(F.col("has_data"), data), unknown))
    return players.filter(F.col("error").isNull()).select("key", "seq", value.alias("value"))
