"""Running values along each key's events, where one key may own a large part of all rows.

A window over a whole key runs in one task.  Here the few keys with very many
events are cut into slices of about equal length.  Each slice starts from what the slices
before it came to, one small row per slice, so all slices run side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events from which a key is cut into slices.
HOT_ROWS = 1_000_000
#: Slices of such a key.
SLICES = 256


def _cuts(events: DataFrame, key: str, at: str, hot_rows: int, slices: int) -> DataFrame:
    """Per key with over ``hot_rows`` events, the places along ``at`` where a slice ends.

    There is at most one row for every ``hot_rows`` events, few enough to send to every task.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.filter(F.col("n") > hot_rows).select(key)
    shares = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    of_hot = events.select(key, at).join(F.broadcast(hot), key, "left_semi")
    return of_hot.groupBy(key).agg(F.array_distinct(F.percentile_approx(at, shares)).alias("_cuts"))


def running(
    events: DataFrame,
    key: str,
    order: list[str],
    *,
    last: tuple[str, ...] = (),
    most: tuple[str, ...] = (),
    total: tuple[str, ...] = (),
    distinct: bool = False,
    hot_rows: int = HOT_ROWS,
    slices: int = SLICES,
) -> DataFrame:
    """Replace columns with their running values along each key.

    A ``last`` column gets its last non-null value so far, a ``most`` column its greatest and a
    ``total`` column its sum.  "So far" takes in the row itself.  ``order`` names the columns that order a
    key's events, without nulls; hot keys are cut along the first one, a number.  Events that are equal there stay together.
    With ``distinct``, of a key's events that are equal in all of ``order`` one is kept; sums still count them all.
    ``events`` is read several times, so pass a stored table where it is costly.
    """
    cuts = _cuts(events, key, order[0], hot_rows, slices)
    at = F.col(order[0])
    sliced = events.join(F.broadcast(cuts), key, "left").withColumn(
        "_slice", F.size(F.filter("_cuts", lambda c: c < at))
    )
    place = F.struct(*order)
    ends = (
        sliced.filter(F.col("_cuts").isNotNull())
        .groupBy(key, "_slice")
        .agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in last],
            *[F.max(c).alias(c) for c in most],
            *[F.sum(c).alias(c) for c in total],
        )
    )
    grid = cuts.select(key, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_slice"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.join(ends, [key, "_slice"], "left").select(
        key,
        "_slice",
        *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in last],
        *[F.max(c).over(earlier).alias(c) for c in most],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in total],
        F.lit(True).alias("_carried"),
    )
    rows = sliced.drop("_cuts").withColumn("_carried", F.lit(False))
    in_order = Window.partitionBy(key, "_slice").orderBy(F.col("_carried").desc(), *order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values: dict[str, Column] = {c: F.last(c, ignorenulls=True).over(so_far) for c in last}
    values |= {c: F.max(c).over(so_far) for c in most} | {c: F.sum(c).over(so_far) for c in total}
    wanted = ~F.col("_carried")
    if distinct:
        values["_copy"] = F.lag(place).over(in_order) == place
        wanted = wanted & ~F.coalesce("_copy", F.lit(False))
    together = rows.unionByName(carried, allowMissingColumns=True)
    return together.withColumns(values).filter(wanted).select(events.columns)


def numbered(rows: DataFrame, by: str, name: str, **cut: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... by ascending ``by``, a number without repeats, over all rows.

    Equals ``row_number`` over the whole table, which would sort it in one task.
    """
    events = rows.withColumn("_all", F.lit(0)).withColumn(name, F.lit(1).cast("long"))
    return running(events, "_all", [by], total=(name,), **cut).withColumn(name, F.col(name) - 1).drop("_all")
