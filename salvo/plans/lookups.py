"""Lookups that answer many requests at once without bringing all items, or all requests, into one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.sources.tables import stored

#: Stretches of ascending match keys that are searched side by side.
RANGES = 64


def each_with_all(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Every request with every item, for requests that return all of them; the requests are dealt into blocks."""
    dealt = requests.withColumn("_block", F.pmod(F.xxhash64("request_id"), F.lit(RANGES)).cast("int"))
    return dealt.join(items.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1)))), "_block").drop("_block")


def _ranges(matches: DataFrame) -> F.Column:
    """The range of a match: how many of some evenly picked matches are not after it.

    Which ones are picked affects only how even the ranges are.
    """
    picked = matches.select("item").orderBy(F.xxhash64("item"), "item").limit(RANGES - 1).collect()
    starts = F.array(*[F.lit(r["item"]) for r in picked]) if picked else F.array().cast("array<string>")
    return F.size(F.filter(starts, lambda s: s <= F.col("item")))


def _existing(requests: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
    """How many of a range's matches exist at each request."""
    known = np.searchsorted(np.sort(matches["since_ms"].to_numpy()), requests["at_ms"].to_numpy(), side="right")
    return requests[["request_id", "at_ms", "n", "part"]].assign(existing=known)


def _pick(requests: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
    """The first matches of a range that exist at each request, as many as it still needs."""
    matches = matches.sort_values("item", key=lambda keys: keys.str.encode("utf-8"))
    items, since = matches["item"].to_numpy(), matches["since_ms"].to_numpy()

    ids, times, places, ranks = [], [], [], []
    for r in requests.itertuples():
        at, rank = 0, r.before
        while rank < r.n and at < len(items):
            found = np.flatnonzero(since[at : at + 4096] <= r.at_ms)[: r.n - rank] + at
            ids.append(np.full(len(found), r.request_id))
            times.append(np.full(len(found), r.at_ms))
            places.append(found)
            ranks.append(np.arange(rank + 1, rank + 1 + len(found)))
            at, rank = at + 4096, rank + len(found)
    none = [np.empty(0, dtype="int64")]
    columns = {"request_id": ids, "at_ms": times, "item": places, "rank": ranks}
    picked = pd.DataFrame({name: np.concatenate(parts or none) for name, parts in columns.items()})
    return picked.assign(item=items[picked["item"]], rank=picked["rank"].astype("int32"))


def first_existing(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """For requests ``request_id, at_ms, n`` the first ``n`` matches by key that exist at ``at_ms``: ``request_id, at_ms, item, rank``.

    ``matches`` has ``item, since_ms``.  Matches are cut into ranges of their keys.  A first pass counts what exists
    in each range, so the second searches only the ranges that a request gets to.
    """
    placed = stored(matches.withColumn("part", _ranges(matches)), "matches-by-key")
    everywhere = requests.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))))
    counted = everywhere.groupBy("part").cogroup(placed.groupBy("part")).applyInPandas(
        _existing, "request_id bigint, at_ms bigint, n bigint, part int, existing bigint"
    )
    # One row per range and request, so the frame holds 64 rows.
    earlier = Window.partitionBy("request_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.withColumn("before", F.coalesce(F.sum("existing").over(earlier), F.lit(0)))
    wanted = before.filter((F.col("before") < F.col("n")) & (F.col("existing") > 0))
    return wanted.groupBy("part").cogroup(placed.groupBy("part")).applyInPandas(
        _pick, "request_id bigint, at_ms bigint, item string, rank int"
    )
