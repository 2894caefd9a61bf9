"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.storage import stored


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge ``u, v`` with ``low``, the smallest ``v`` of its ``u``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v`` longs); a component is its smallest node.

    Alternates two rewrites until nothing changes: link each node's larger
    neighbours to its smallest one, then do the same for its smaller neighbours.
    Each keeps the graph connected as it was and pulls nodes towards the
    smallest, so a few rounds turn every component into a star.  Each round's
    edges go to a stored table, and only their count and checksum reach the driver.
    """
    ordered = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    ordered, before = stored(ordered, "edges"), None
    while True:
        mark = ordered.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        both = ordered.union(ordered.select("v", "u"))
        larger = _with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        smaller = _with_lowest(larger.distinct())
        moved = smaller.select(F.explode(F.array(F.struct("u", "low"), F.struct(F.col("v").alias("u"), "low"))).alias("e"))
        ordered = stored(moved.select("e.u", F.col("e.low").alias("v")).filter("u != v").distinct(), "edges")
    leaves = ordered.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = ordered.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return leaves.union(roots)
