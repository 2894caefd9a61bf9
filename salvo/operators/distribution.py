"""The shot distribution: hits and misses of humans and AIs per game and cell.

A record counts under the game in its key (up to the first ``:``).  Side and
result are exact, case-sensitive matches of ``ai`` and ``hit``; the cell is
opaque text, so off-grid and malformed cells are cells too.  Counting is a
``groupBy(game, cell)`` with partial aggregation: a hot game is absorbed by
map-side combining, and only per-partition counters cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.operators.decode import parse_line_values
from salvo.schemas import COUNTER_NAMES

CELL_COUNT_COLUMNS = ["game", "cell", *COUNTER_NAMES]
#: Counters of a distribution's history that are in memory at once.
_COUNTERS_AT_ONCE = 1 << 20


def distribution_records(lines: DataFrame) -> DataFrame:
    """Records the distribution accepts (key and value set, three parts or more), one per seq."""
    parsed = parse_line_values(lines).select("key", "seq", "ts_ms", "game", "ai", "hit", "cell", "for_distribution")
    return parsed.dropDuplicates(["seq"]).filter(F.col("for_distribution")).drop("for_distribution")


def side_result_flags() -> list[tuple[str, F.Column]]:
    """(counter name, condition) for the four counters, from boolean ``ai`` and ``hit``."""
    ai, hit = F.col("ai"), F.col("hit")
    return [
        ("ai_miss", ai & ~hit),
        ("ai_hit", ai & hit),
        ("human_miss", ~ai & ~hit),
        ("human_hit", ~ai & hit),
    ]


def count_cells(records: DataFrame, *more: str) -> DataFrame:
    """Counters per (game, cell) from rows with ``game, cell, ai, hit``; ``more`` columns split the groups further."""
    return records.groupBy("game", *more, "cell").agg(
        *[F.count_if(flag).alias(name) for name, flag in side_result_flags()]
    )


def cell_counts(lines: DataFrame) -> DataFrame:
    """Flat counters per (game, cell) over the accepted enriched lines."""
    return count_cells(distribution_records(lines))


def counters() -> F.Column:
    return F.struct(*[F.col(c) for c in COUNTER_NAMES])


def to_distribution(cells: DataFrame) -> DataFrame:
    """One row per game: ``cells`` maps each named cell to its counters."""
    entries = F.collect_list(F.struct(F.col("cell"), counters()))
    return cells.groupBy("game").agg(F.map_from_entries(entries).alias("cells"))


def distribution_batch(lines: DataFrame) -> DataFrame:
    """The per-game distribution table over all accepted enriched lines."""
    return to_distribution(cell_counts(lines))


def distribution_as_of(lines: DataFrame, t_ms: int) -> DataFrame:
    """The distribution over the records with ``ts_ms`` at most ``t_ms``.

    The time filter sits on the scan, so parquet statistics skip row groups.
    """
    return distribution_batch(lines.filter(F.col("ts_ms") <= F.lit(t_ms)))


def game_totals(cells: DataFrame) -> DataFrame:
    """Counters summed over each game's cells, and the number of cells."""
    return cells.groupBy("game").agg(
        *[F.sum(c).alias(c) for c in COUNTER_NAMES], F.count("*").alias("cells")
    )


ON_GRID = "^[0-4],[0-4]$"


def off_grid_cells(cells: DataFrame) -> DataFrame:
    """Cells other than the 25 of the 5x5 board (``0,0`` to ``4,4`` exactly)."""
    on_grid = (F.length("cell") == 3) & F.col("cell").rlike(ON_GRID)
    shots = sum((F.col(c) for c in COUNTER_NAMES), F.lit(0))
    return cells.filter(~on_grid).select("game", "cell", shots.cast("long").alias("shots"))


def distribution_document(distribution: DataFrame) -> DataFrame:
    """All games' distributions as one JSON object ``{game: {cell: counters}}``."""
    games = F.map_from_entries(F.collect_list(F.struct("game", "cells")))
    return distribution.agg(F.to_json(games).alias("body"))


def _carried_counts(recs: DataFrame) -> DataFrame:
    """``game, slice, c, b_*``: each cell's counters before a slice begins, for all cells named up to its end."""
    named = count_cells(recs, "slice")
    grid = named.select("game", "slice").distinct().join(named.select("game", "cell").distinct(), "game")
    counts = grid.join(named, ["game", "slice", "cell"], "left")
    w = Window.partitionBy("game", "cell").orderBy("slice")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = sum((F.coalesce(F.sum(n).over(w), F.lit(0)) for n in COUNTER_NAMES), F.lit(0))
    carried = [F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"b_{n}") for n in COUNTER_NAMES]
    rows = counts.select("game", "slice", F.col("cell").alias("c"), *carried, so_far.alias("so_far"))
    return rows.filter("so_far > 0").drop("so_far")


def _after_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record with its game's map after it.

    Rows come slice by slice: first the counters a slice starts from, one row per cell, then its records in order.
    """
    at, places, names, totals = None, {}, [], np.zeros((0, len(COUNTER_NAMES)), dtype=np.int64)
    for batch in batches:
        slices = list(zip(batch["game"].to_pylist(), batch["slice"].to_pylist(), strict=True))
        starts = [i for i in range(len(slices)) if i == 0 or slices[i] != slices[i - 1]]
        for start, end in pairwise([*starts, len(slices)]):
            rows = batch.slice(start, end - start)
            if slices[start] != at:
                at, names, totals = slices[start], [], totals[:0]
            carried = len(rows) - rows["is_record"].true_count
            if carried:
                first = rows.slice(0, carried)
                names = names + first["cell"].to_pylist()
                totals = np.vstack([totals, np.column_stack([first[n].to_numpy() for n in COUNTER_NAMES])])
                places = {name: i for i, name in enumerate(names)}
            step = max(1, _COUNTERS_AT_ONCE // max(1, totals.size))
            for k in range(carried, len(rows), step):
                part = rows.slice(k, step)
                counts = np.zeros((len(part), *totals.shape), dtype=np.int64)
                counts[np.arange(len(part)), [places[c] for c in part["cell"].to_pylist()], part["counter"].to_numpy()] = 1
                counts = counts.cumsum(axis=0) + totals
                totals = counts[-1]
                named = counts.any(axis=2)
                ends = np.concatenate([[0], named.sum(axis=1).cumsum()])
                cells = pa.array(names, pa.string()).take(pa.array(named.nonzero()[1]))
                values = pa.StructArray.from_arrays([pa.array(v) for v in counts[named].T], COUNTER_NAMES)
                maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), cells, values)
                kept = ["game", "key", "seq", "ts_ms"]
                yield pa.RecordBatch.from_arrays([*[part[n] for n in kept], maps], [*kept, "cells"])


def distribution_history(lines: DataFrame, slice_ms: int = 3_600_000) -> DataFrame:
    """Each game's whole distribution after every accepted record.

    Records of a game are ordered by ``(ts_ms, key, seq)`` and cut into slices of ``slice_ms``,
    so a busy game spreads over many tasks.  A slice starts from the counters that
    earlier slices add up to, a small table.  Only records and that table are shuffled and sorted; the
    maps, records times cells by nature, are made on the way out.
    """
    recs = distribution_records(lines).withColumn("slice", F.floor(F.col("ts_ms") / slice_ms))
    counter = F.coalesce(*[F.when(flag, i) for i, (_, flag) in enumerate(side_result_flags())])
    records = recs.select("game", "slice", "key", "seq", "ts_ms", "cell", counter.alias("counter"), F.lit(True).alias("is_record"))
    carried = _carried_counts(recs).select(
        "game", "slice", F.col("c").alias("cell"), *[F.col(f"b_{n}").alias(n) for n in COUNTER_NAMES], F.lit(False).alias("is_record")
    )
    rows = records.unionByName(carried, allowMissingColumns=True).repartition("game", "slice")
    rows = rows.sortWithinPartitions("game", "slice", "is_record", "ts_ms", "key", "seq")
    counts = ", ".join(f"{n}: bigint" for n in COUNTER_NAMES)
    return rows.mapInArrow(
        _after_each, f"game string, key string, seq bigint, ts_ms bigint, cells map<string, struct<{counts}>>"
    )


def distribution_changelog(lines: DataFrame) -> DataFrame:
    """Keyed changelog: after each accepted record, its game's whole map as JSON."""
    hist = distribution_history(lines)
    return hist.select("game", "seq", F.to_json("cells").alias("value"))


# Reference SQL (DuckDB) for the flat per-cell counters, over a view ``shot_lines``.
CELL_COUNTS_SQL = """
WITH recs AS (
    SELECT DISTINCT key, value, seq FROM shot_lines
    WHERE key IS NOT NULL AND value IS NOT NULL
), stripped AS (
    SELECT split_part(key, ':', 1) AS game, regexp_replace(value, ':+$', '') AS v FROM recs
), parts AS (
    SELECT game, string_split(v, ':') AS p FROM stripped WHERE v <> ''
)
SELECT game, p[3] AS cell,
       count(*) FILTER (WHERE p[1] = 'ai' AND p[2] <> 'hit') AS ai_miss,
       count(*) FILTER (WHERE p[1] = 'ai' AND p[2] = 'hit') AS ai_hit,
       count(*) FILTER (WHERE p[1] <> 'ai' AND p[2] <> 'hit') AS human_miss,
       count(*) FILTER (WHERE p[1] <> 'ai' AND p[2] = 'hit') AS human_hit
FROM parts WHERE len(p) >= 3
GROUP BY game, p[3]
"""

# Reference SQL (DuckDB) for per-game totals.
GAME_TOTALS_SQL = f"""
WITH cells AS ({CELL_COUNTS_SQL})
SELECT game, sum(ai_miss) AS ai_miss, sum(ai_hit) AS ai_hit, sum(human_miss) AS human_miss,
       sum(human_hit) AS human_hit, count(*) AS cells
FROM cells GROUP BY game
"""

# Reference SQL (DuckDB) for cells off the 5x5 board.
OFF_GRID_CELLS_SQL = f"""
WITH cells AS ({CELL_COUNTS_SQL})
SELECT game, cell, ai_miss + ai_hit + human_miss + human_hit AS shots
FROM cells WHERE NOT regexp_full_match(cell, '[0-4],[0-4]')
"""
