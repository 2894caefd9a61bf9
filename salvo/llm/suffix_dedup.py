"""Find text that repeats anywhere in a corpus, byte by byte, with families of suffix arrays.

A byte repeats when it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or another.

1. Each text is cut into *pieces*: runs of consecutive starting places whose strings share the
   smallest hash of any ``ANCHOR`` bytes in them.  Equal strings have equal anchors wherever they
   stand, so only pieces whose anchor occurs twice matter.  That drops most of the text early.
2. Pieces that are equal as a whole repeat as a whole.  What is left are
   different pieces with one anchor, which lie at the edges of repeated passages.
3. Those pieces are dealt to tasks by anchor.  There they arrive in batches.  Each batch gets a
   suffix array, which is scanned against those of earlier batches for matches; arrays of
   equal size are then merged, so their number grows with the logarithm of the batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.storage import stored

#: Bytes of an anchor.  Longer ones are rarer in unrelated text, but make more pieces.
ANCHOR = 64
#: Places of a text that are looked at together.
_STRETCH = 1 << 18
#: Pieces of one anchor from which their strings are counted one by one rather than compared in one task.
CROWD = 50_000
#: Pieces that one task compares, about 250 bytes each.
_PIECES_AT_ONCE = 100_000

_U = np.uint64
_SPREAD, _MIX = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, built from those of half as many."""
    part = data.astype(_U) * _SPREAD
    part ^= part >> _U(29)
    size, whole, done = 1, None, 0
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                whole = whole[: len(part) - done] * _MIX + part[done:]
                whole ^= whole >> _U(31)
            done += size
        if done == length:
            return whole
        part = part[:-size] * _MIX + part[size:]
        part ^= part >> _U(31)
        size *= 2


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    rows = np.concatenate([values, np.full(-len(values) % width, ~_U(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def cut_pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of texts that lie end to end in ``data``: place, number of starting places, anchor hash and content hash."""
    strings = string_hashes(data, length)
    anchors = string_hashes(data, ANCHOR)
    high = _U(0xFFFFFFFF00000000)
    least = _window_min((anchors & high) | np.arange(len(anchors), dtype=_U), length - ANCHOR + 1)
    anchor_at = (least & ~high).astype(np.int64)
    place = np.arange(len(strings))
    place = place[place + length <= ends[np.searchsorted(ends, place, side="right")]]
    if not len(place):
        return (place,) * 4
    new = np.ones(len(place), dtype=bool)
    new[1:] = (anchor_at[place[1:]] != anchor_at[place[:-1]]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(place)))
    start = place[first]
    # The first and the last string of a piece overlap, so together they stand for all of it.
    content = (strings[start] * _MIX + strings[start + count - 1]) ^ (count.astype(_U) * _SPREAD)
    return start, count, anchors[anchor_at[start]].view(np.int64), content.view(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Row keys, offsets and bytes of texts, some hundred thousand bytes at once; long texts are cut with an overlap."""
    keys, offsets, parts, size = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_buffer()
            for at in range(0, max(len(text) - length + 1, 0), _STRETCH):
                part = text[at : at + _STRETCH + length - 1].to_pybytes()
                keys.append(key)
                offsets.append(at)
                parts.append(part)
                size += len(part)
                if size >= _STRETCH:
                    yield keys, offsets, parts
                    keys, offsets, parts, size = [], [], [], 0
    if parts:
        yield keys, offsets, parts


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """``row, start, strings, anchor, content`` for all pieces of ``docs`` (``row, bytes``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, offsets, parts in _stretches(batches, length):
            ends = np.cumsum([len(p) for p in parts])
            start, count, anchor, content = cut_pieces(np.frombuffer(b"".join(parts), dtype=np.uint8), ends, length)
            text = np.searchsorted(ends, start, side="right")
            begin = np.concatenate([[0], ends[:-1]])[text]
            columns = [np.array(keys)[text], np.array(offsets)[text] + start - begin, count.astype(np.int32), anchor, content]
            names = ["row", "start", "strings", "anchor", "content"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.mapInArrow(cut, "row bigint, start bigint, strings int, anchor bigint, content bigint")


class SuffixArrays:
    """Suffix arrays of batches, each a power of two as long as the next, that mark strings which occur twice.

    Suffixes are ordered by the hash of their first ``length`` bytes, not by the alphabet, as only
    matches of that length count.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeats: list[np.ndarray] = []
        self.size = 0

    def add(self, suffixes: np.ndarray) -> None:
        """Take in a batch of suffix keys; they are numbered on from the last batch."""
        order = np.argsort(suffixes)
        array = suffixes[order], order + self.size
        self.size += len(suffixes)
        self._mark_neighbours(*array)
        for keys, places in self.levels:
            at = np.searchsorted(keys, array[0])
            hit = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == array[0])
            self.repeats += [array[1][hit], places[at[hit]]]
        self.levels.append(array)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels.pop(), self.levels.pop()
            keys = np.concatenate([c, a])
            order = np.argsort(keys, kind="stable")
            self.levels.append((keys[order], np.concatenate([d, b])[order]))

    def _mark_neighbours(self, keys: np.ndarray, places: np.ndarray) -> None:
        same = np.flatnonzero(keys[1:] == keys[:-1])
        self.repeats += [places[same], places[same + 1]]

    def repeated(self) -> np.ndarray:
        """For each suffix whether its string came more than once."""
        marks = np.zeros(self.size, dtype=bool)
        for places in self.repeats:
            marks[places] = True
        return marks


def _runs(marks: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return [{"first": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: which strings of its pieces (``anchor, content, bytes``) occur in another piece."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, counts, names = SuffixArrays(), [], []
        for batch in batches:
            if not len(batch):
                continue
            texts = batch.column(2).to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            hashes = string_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
            place = np.arange(len(hashes))
            inside = place + length <= ends[np.searchsorted(ends, place, side="right")]
            anchors = batch.column(0).to_numpy(zero_copy_only=False).view(_U)
            count = np.array([len(t) - length + 1 for t in texts])
            # Only strings with one anchor can be equal; with it in the key, 128 bits tell strings apart.
            arrays.add((hashes[inside] * _MIX) ^ np.repeat(anchors * _SPREAD, count))
            counts.append(count)
            names.append(batch.select([0, 1]))
        if not names:
            return
        marks = np.split(arrays.repeated(), np.cumsum(np.concatenate(counts))[:-1])
        at = 0
        for batch in names:
            runs = pa.array([_runs(m) for m in marks[at : at + len(batch)]], pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()})))
            at += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, runs], names=["anchor", "content", "runs"])

    return compare


_RUNS = "array<struct<first:int,end:int>>"


def _with_text(variants: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``variants`` with their ``bytes``, looked up in the text that ``at`` points to."""
    piece = F.struct("anchor", "content", "kinds", "at.start", "at.strings")
    wanted = variants.groupBy("at.row").agg(F.collect_list(piece).alias("wanted"))
    found = docs.join(wanted, "row").dropDuplicates(["row"]).select("bytes", F.explode("wanted").alias("w"))
    text = F.substring("bytes", F.col("w.start").cast("int") + 1, F.col("w.strings") + length - 1)
    return found.select("w.anchor", "w.content", "w.kinds", text.alias("bytes"))


def _count_strings(crowded: DataFrame, length: int) -> DataFrame:
    """What ``_compare`` finds, for anchors with so many different pieces that one task should not hold them."""
    place = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("first")
    strings = crowded.select("anchor", "content", "bytes", place)
    strings = strings.select("anchor", "content", "first", F.md5(F.substring("bytes", F.col("first") + 1, F.lit(length))).alias("s"))
    twice = strings.groupBy("anchor", "s").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    run = F.struct("first", (F.col("first") + 1).alias("end"))
    return strings.join(twice, ["anchor", "s"]).groupBy("anchor", "content").agg(F.collect_list(run).alias("runs"))


def repeated_places(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``row, spans`` for every text with repeated bytes; spans are ``start, end`` in bytes and may overlap.

    ``docs`` has ``row``, a 64-bit key that only equal rows share, and ``bytes``.
    """
    pieces = stored(_pieces(docs, length), "pieces")
    common = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = stored(pieces.join(common, "anchor", "left_semi"), "shared-pieces")
    variants = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "strings")).alias("at")
    )
    kinds = shared.groupBy("anchor", "content").agg(F.lit(1)).groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    variants = stored(variants.join(kinds, "anchor"), "variants")

    edges = variants.filter("kinds > 1")
    tasks = edges.count() // _PIECES_AT_ONCE + 1
    texts = stored(_with_text(edges, docs, length), "edges")
    few = texts.filter(F.col("kinds") <= crowd).select("anchor", "content", "bytes")
    found = few.repartition(tasks, "anchor").mapInArrow(_compare(length), f"anchor bigint, content bigint, runs {_RUNS}")
    found = found.unionByName(_count_strings(texts.filter(F.col("kinds") > crowd), length))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("at.strings").alias("end")))
    copied = variants.filter("copies > 1").select("anchor", "content", whole.alias("runs"))
    repeated = copied.unionByName(found.filter(F.size("runs") > 0))

    spans = shared.join(repeated, ["anchor", "content"]).select("row", "start", F.explode("runs").alias("r"))
    begin, end = F.col("start") + F.col("r.first"), F.col("start") + F.col("r.end") + (length - 1)
    return spans.groupBy("row").agg(F.collect_set(F.struct(begin.alias("start"), end.alias("end"))).alias("spans"))


def _merged(spans: list[dict[str, int]] | None) -> list[dict[str, int]]:
    whole: list[dict[str, int]] = []
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if whole and span["start"] <= whole[-1]["end"]:
            whole[-1]["end"] = max(whole[-1]["end"], span["end"])
        else:
            whole.append(span)
    return whole


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated bytes."""
    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        removed = [_merged(spans) for spans in batch.column(2).to_pylist()]
        kept = []
        for text, spans in zip(batch.column(1), removed, strict=True):
            text, at, parts = text.as_buffer(), 0, []
            for s in spans:
                parts.append(text[at : s["start"]])
                at = s["end"]
            kept.append(b"".join([*parts, text[at:]]))
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, span)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Per document ``doc_id``, the ``kept`` bytes of its text, and the ``removed`` stretches (``start, end`` in bytes).

    Removes every byte of a string of ``length`` bytes that also starts anywhere else, in all its places; overlapping
    strings count, and all are judged on the texts as they came.  Matches do not cross documents.  A NULL
    text is empty.  Rows that repeat an id and a text repeat each other like any two documents.  An
    empty table gives an empty result; other columns are ignored.  ``crowd``
    only decides how the pieces of very common anchors are compared.
    """
    rows = docs.select(
        "doc_id",
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"),
        F.xxhash64("doc_id", "text").alias("row"),
    )
    places = repeated_places(rows.select("row", "bytes"), length, crowd)
    marked = rows.join(places, "row", "left").select("doc_id", "bytes", "spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(_cut_out, f"doc_id {id_type}, kept binary, removed array<struct<start:bigint,end:bigint>>")
