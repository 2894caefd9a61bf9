"""Group documents whose SimHash fingerprints differ in at most two bits.

A fingerprint is cut into 32 segments of two bits, and the number of ones in
each segment places it on a grid.  The Manhattan distance between two places
never exceeds the number of differing bits, so only fingerprints within
Manhattan distance 2 can be near.  Every fingerprint registers in its own grid
cell and the cells one step away; two within distance 2 always share a cell, and
a fingerprint alone in all its cells has no neighbour.

The rest are verified exactly.  Two fingerprints differ in at most two bits
just when some 64-bit value lies within one bit of both, and all fingerprints around
such a value are near each other.  Linking each to the smallest of them keeps the
groups right with one link per member, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.llm.components import connected_components
from salvo.llm.storage import stored

_SEED = 42
_BLOCK = 1 << 16
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text: bit i is 1 if it is set in over half the shingle hashes.

    A-Z count as a-z, words are split at ASCII white space, and a text shorter
    than ``shingle`` words is one shingle.  No words: 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at : min(at + _BLOCK, total) + width - 1]
        joined = map(b" ".join, zip(*[part[i:] for i in range(width)], strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in joined), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document; a NULL text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view("<i8"))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _bits(value: int) -> Column:
    """A 64-bit pattern as a long literal."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _grid_cells(mark: Column) -> list[Column]:
    """The cells within one step of a fingerprint's place, NULL for steps off the grid.

    A place packs 32 two-bit counts, each 0, 1 or 2, in one long.
    """
    low = mark.bitwiseAND(_bits(_LOW_BITS))
    high = F.shiftrightunsigned(mark, 1).bitwiseAND(_bits(_LOW_BITS))
    place = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = [place]
    for at in range(0, 64, 2):
        is_two = place.bitwiseAND(_bits(2 << at)) != 0
        is_zero = place.bitwiseAND(_bits(3 << at)) == 0
        cells.append(F.when(~is_two, place.bitwiseXOR(_bits(1 << at))))
        cells.append(F.when(~is_zero, place.bitwiseXOR(_bits(3 << at))))
    return cells


def _one_bit_away(mark: Column) -> list[Column]:
    """The fingerprint itself and the 64 values that differ from it in one bit."""
    return [mark, *[mark.bitwiseXOR(_bits(1 << at)) for at in range(64)]]


def near_groups(marks: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` from ``doc_id, fingerprint``.

    ``component_id`` is the smallest id that links of two or fewer differing
    bits reach, the document itself included.
    """
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    cells = nodes.select("node", "fingerprint", F.explode(F.array(*_grid_cells(F.col("fingerprint")))).alias("cell"))
    cells = cells.filter("cell is not null")
    shared = cells.groupBy("cell").count().filter("count > 1").select("cell")
    candidates = stored(cells.join(shared, "cell", "left_semi").select("node", "fingerprint").distinct(), "candidates")

    around = candidates.select("node", F.explode(F.array(*_one_bit_away(F.col("fingerprint")))).alias("centre"))
    hubs = around.groupBy("centre").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = around.join(hubs, "centre").filter("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    groups = connected_components(links)

    placed = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marks.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; fingerprints as 16 hex digits.

    NULL and empty texts have fingerprint zero and are linked like any other.
    An empty table gives an empty result; other columns are ignored.
    """
    groups = near_groups(stored(fingerprints(docs, shingle), "simhash"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each group; all columns stay as they are.

    Rows without an id are kept.
    """
    dropped = near_duplicates(docs, shingle).filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
