"""Record keys are ``game:match`` for shots and ``game:player`` for players."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def game_of_key(key: Column) -> Column:
    """The key up to its first ``:``; the whole key when it has none."""
    return F.substring_index(key, ":", 1)


def player_of_key(key: Column) -> Column:
    """The key after its first ``:``; NULL when it has none."""
    pos = F.instr(key, ":")
    return F.when(pos > 0, key.substr(pos + 1, F.length(key)))


def player_key(game: Column, attacker: Column) -> Column:
    """Key of the player who fired a shot; a missing part is written ``null``."""
    return F.concat(F.coalesce(game, F.lit("null")), F.lit(":"), F.coalesce(attacker, F.lit("null")))


def cell_text(x: Column, y: Column) -> Column:
    """``x,y``, or ``null`` when either coordinate is missing."""
    return F.when(x.isNull() | y.isNull(), F.lit("null")).otherwise(
        F.concat(x.cast("string"), F.lit(","), y.cast("string"))
    )
