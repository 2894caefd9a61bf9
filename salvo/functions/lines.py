"""Enriched shot lines: ``side:result:x,y:username`` under the match key.

Lines are not escaped.  They are split at ``:`` with trailing empty parts
removed, so ``ai:hit:0,0:`` has three parts and the name ``a:b`` reads as
``a``.  The distribution needs three parts and treats the cell as opaque text;
replays need four parts and a cell that starts with two integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = "^[+-]?[0-9]+\\z"


def line_parts(value: Column) -> Column:
    """The parts of a line; trailing empty parts removed; NULL for a NULL value."""
    stripped = F.regexp_replace(value, ":+\\z", "")
    return F.when(value.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, ":", -1))


def part(parts: Column, n: int) -> Column:
    """Part ``n`` (1-based), NULL when missing."""
    return F.get(parts, n - 1)


def int_piece(piece: Column) -> Column:
    """A 32-bit integer written as optional sign and digits, else NULL."""
    return F.when(piece.rlike(_INT_TEXT), piece.try_cast("int"))


def cell_xy(cell: Column) -> tuple[Column, Column]:
    """x and y from the first two ``,``-separated pieces of a cell, both or neither."""
    pieces = F.split(cell, ",", -1)
    x = int_piece(F.get(pieces, 0))
    y = int_piece(F.get(pieces, 1))
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def format_line(ai: Column, hit: Column, cell: Column, username: Column) -> Column:
    """Write an enriched line; a missing cell or name prints as ``null``."""
    return F.concat_ws(
        ":",
        F.when(ai, "ai").otherwise("human"),
        F.when(hit, "hit").otherwise("miss"),
        F.coalesce(cell, F.lit("null")),
        F.coalesce(username, F.lit("null")),
    )
