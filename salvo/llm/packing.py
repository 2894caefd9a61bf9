"""Pack tokenised documents into as few sequences of a fixed length as possible.

Pieces are dealt by hash to groups of bounded size, and each group is packed
in one task: best fit first, then a local search that moves documents between
underfull sequences, or exchanges one or two of them for one, so that the sum
of squared fills grows and the emptiest sequences dissolve.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.batches import keyed_texts
from salvo.llm.storage import stored
from salvo.llm.wordids import encoder

_END = np.array([1], dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's token ids, cut where they exceed ``length``.

    A document is its ids and an end id 1; a NULL text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, False)
        for keys, texts in keyed_texts(batches):
            rows = []
            for key, ids in zip(keys, encode(texts), strict=True):
                ids += _END
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, limit: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, place = limit, count
            count += 1
        bins[item] = place
        if room > size:
            with_room[room - size].append(place)
            rooms |= 1 << (room - size)
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, limit: int) -> np.ndarray:
    """Empty the least filled bins into the others, as long as the sum of squared fills grows.

    The bins give in turn, emptiest first, until a whole turn moves nothing, or
    no more bins are left than the items' total length needs.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    items = np.flatnonzero(fill[bins] < limit)
    needed = -(-int(lengths.sum()) // limit)
    moved = True
    while moved and np.count_nonzero(fill) > needed:
        moved = False
        for donor in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[donor] < limit and _give(donor, lengths, bins, fill, items, limit):
                moved = True
    return bins


def _gifts(own: list[int], lengths: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Each total length that one or two of the items ``own`` can have, with the first items that have it.

    Items of one length are interchangeable, so many short items make no more choices than they have lengths.
    """
    alike: dict[int, list[int]] = {}
    for item in own:
        alike.setdefault(int(lengths[item]), []).append(item)
    some = sorted((item, size) for size, items in alike.items() for item in items[:2])
    singles = {size: (items[0],) for size, items in alike.items()}
    pairs: dict[int, tuple[int, ...]] = {}
    for n, (a, size) in enumerate(some):
        for b, other in some[n + 1 :]:
            pairs.setdefault(size + other, (a, b))
    return [*singles.items(), *pairs.items()]


def _give(donor: int, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, items: np.ndarray, limit: int) -> bool:
    """Make the best move or exchange out of ``donor``; False when none makes the squares grow."""
    own = items[bins[items] == donor]
    others = items[(bins[items] != donor) & (fill[bins[items]] >= fill[donor])]
    if not len(others):
        return False
    room = limit - fill[bins[others]]
    best_gain, best = 0, None
    for size, given in _gifts(own.tolist(), lengths):
        if len(given) == 1:
            free = np.where(room >= size, size * (fill[bins[others]] - fill[donor] + size), 0)
            at = int(free.argmax())
            if free[at] > best_gain:
                best_gain, best = int(free[at]), (given, None, bins[others[at]])
        more = size - lengths[others]
        gain = np.where((more > 0) & (more <= room), more * (fill[bins[others]] - fill[donor] + more), 0)
        at = int(gain.argmax())
        if gain[at] > best_gain:
            best_gain, best = int(gain[at]), (given, others[at], bins[others[at]])
    if best is None:
        return False
    given, taken, to = best
    moved = int(lengths[list(given)].sum())
    bins[list(given)] = to
    if taken is not None:
        bins[taken] = donor
        moved -= int(lengths[taken])
    fill[to] += moved
    fill[donor] -= moved
    return True


def pack(pieces: DataFrame, limit: int, group_size: int = 16_384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length, ...``).

    Every sequence holds at most ``limit`` tokens, and its pieces follow each other without
    gaps.  Groups hold about ``group_size`` pieces however many there are, so that each leaves at
    most a few sequences underfull.  An empty table gives an empty result.
    """
    groups = max(1, round(pieces.count() / group_size))
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = frame["length"].to_numpy()
        bins = improve(lengths, best_fit(lengths, limit), limit)
        frame["sequence_id"] = frame.pop("_group").to_numpy() << 32 | bins
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - lengths
        return frame

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    grouped = pieces.withColumn("_group", group).groupBy("_group")
    return grouped.applyInPandas(run, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Tokenise ``docs`` and say where in which sequence each piece of a document stands."""
    return pack(stored(token_pieces(docs, vocabulary, limit), "pieces"), limit)
