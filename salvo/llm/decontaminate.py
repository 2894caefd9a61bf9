"""Find benchmark items in documents even where words were replaced.

Spaced seeds are word windows that ignore fixed positions, so a replaced word at such a
position leaves the hash as it was.  The seeds of all documents are looked up among the
benchmark's, and around each hit the document and the item are laid side by side: they
overlap where at least four fifths of a long enough stretch of words agree.

In scripts written without spaces, each letter counts as a word.  An item too short for a
seed is looked up as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.batches import keyed_texts
from salvo.llm.storage import stored

#: Positions marked 1 count, those marked 0 are ignored.  With a fifth of its words
#: replaced at random, an item of 14 or more words practically always keeps a seed.
MASKS = ("111111", "1101111", "11110011", "1110111")
_FILTER_BITS = 1 << 26
_SHORTEST = 13
_SHORTEST_MASK = min(map(len, MASKS))

#: Thai, Lao, Tibetan, Burmese, Khmer, Tai and Javanese letters, kana and Han.
_UNSPACED = re.compile(
    "([\u0e01-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u0f40-\u0fbc\u1000-\u109f\u1780-\u17d3\u1950-\u19df\u1a20-\u1aad"
    "\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9c0\ua9e0-\ua9fe\uaa60-\uaadf"
    "\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
)

_LETTERS = bytes.maketrans(
    bytes(range(65, 91)) + bytes(b for b in range(128) if not chr(b).isalnum()),
    bytes(range(97, 123)) + b" " * sum(not chr(b).isalnum() for b in range(128)),
)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, or letter of a script without spaces; case and punctuation of ASCII do not count."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    words = text.encode().translate(_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each window of words under ``mask``; a text shorter than the mask has none."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.full(count, xxhash.xxh3_64_intdigest(mask), np.uint64)
    for at in (i for i, used in enumerate(mask) if used == "1"):
        mixed = (mixed ^ words[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _seed_table(texts: DataFrame, key: str, known: object | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """``key, words, seeds``: word hashes and ``seed, place`` pairs of each text.

    ``known`` is a broadcast bitmap: only seeds in it are kept, and texts without any are left out.
    Then ``short`` has the lengths of items without a mask, and the first of equal windows of such a length is kept.
    Without ``known``, a text too short for all masks has itself as its seed.
    """
    place = pa.struct([("seed", pa.int64()), ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if known is None else np.frombuffer(known.value, np.uint8)
        for keys, group in keyed_texts(batches):
            rows = []
            for name, text in zip(keys, group, strict=True):
                words = word_hashes(text)
                found = []
                whole = (len(words),) if bitmap is None and 0 < len(words) < _SHORTEST_MASK else short
                for mask in (*MASKS, *("1" * n for n in whole)):
                    marks = seeds(words, mask)
                    if bitmap is None:
                        at = np.arange(len(marks))
                    else:
                        bits = marks % np.uint64(_FILTER_BITS)
                        at = np.flatnonzero(bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                        if len(mask) < _SHORTEST_MASK:
                            at = at[np.unique(marks[at], return_index=True)[1]]
                    found += zip(marks[at].view(np.int64).tolist(), at.tolist(), strict=True)
                if found or bitmap is None:
                    rows.append((name, words.view(np.int64), [{"seed": s, "place": p} for s, p in found]))
            names, words, pairs = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(pairs, pa.list_(place))],
                [key, "words", "seeds"],
            )

    return texts.select(key, "text").mapInArrow(
        run, f"{key} bigint, words array<bigint>, seeds array<struct<seed bigint, place bigint>>"
    )


def _bitmap(items: DataFrame) -> bytes:
    """One bit per hashed seed of the benchmark: 8 MB however many seeds there are."""
    bit = F.expr(f"pmod(shiftrightunsigned(seed, 0), {_FILTER_BITS}L) + 1")
    marks = items.select(F.explode("seeds.seed").alias("seed")).select(bit.alias("bit"))
    blocks = marks.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    bitmap = bytearray(_FILTER_BITS // 8)
    for block, bits in blocks.toLocalIterator():
        bitmap[(block - 1) * 4096 : block * 4096] = bits
    return bytes(bitmap)


def longest_overlap(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch with at least four agreeing words of five."""
    balance = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    lowest = np.minimum.accumulate(balance).tolist()
    highest = np.maximum.accumulate(balance[::-1])[::-1].tolist()
    best, start, end = (0, 0), 0, 0
    while end < len(balance):
        if highest[end] >= lowest[start]:
            if end - start > best[1] - best[0]:
                best = (start, end)
            end += 1
        else:
            start += 1
    return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, words, agreeing`` for every document that holds a benchmark item.

    ``start`` is the overlap's first word in the document, ``words`` its length and ``agreeing`` how many
    words are the same.  An overlap has at least 13 words, or four fifths of a shorter item.
    An item of fewer than six words must occur as a whole.  A document has one row per item, the
    longest overlap.  NULL and empty texts overlap with nothing; empty tables give an empty result.
    """
    items = stored(_seed_table(benchmark, "item_id"), "benchmark-seeds")
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(items))
    lengths = items.select(F.size("words").alias("n")).filter(F.col("n").between(1, _SHORTEST_MASK - 1)).distinct()
    short = tuple(sorted(r["n"] for r in lengths.collect()))
    suspects = stored(_seed_table(docs, "doc_id", known, short), "document-seeds")

    def placed(table: DataFrame, key: str, place: str) -> DataFrame:
        return table.select(key, F.explode("seeds").alias("s")).select(key, "s.seed", F.col("s.place").alias(place))

    hits = placed(suspects, "doc_id", "in_doc").join(placed(items, "item_id", "in_item"), "seed")
    # Stored, so that Spark knows how few these are before it fetches the words of their documents.
    sides = stored(hits.select("doc_id", "item_id", (F.col("in_doc") - F.col("in_item")).alias("shift")).distinct(), "hits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc, item, shift = (batch.column(c)[i].as_py() for c in range(3))
                beside, wanted = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                low = max(0, -shift)
                same = beside == wanted[low : low + len(beside)]
                start, end = longest_overlap(same)
                if end - start >= min(_SHORTEST, 0.8 * len(wanted)):
                    rows.append((doc, item, low + shift + start, end - start, int(same[start:end].sum())))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "words", "agreeing"]
            )

    laid = sides.join(suspects.select("doc_id", "words"), "doc_id").join(
        items.select("item_id", F.col("words").alias("wanted")), "item_id"
    )
    shift = F.col("shift").cast("int")
    beside = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.size("wanted") + F.least(shift, F.lit(0)))
    found = laid.select("doc_id", "item_id", "shift", beside, "wanted").mapInArrow(
        compare, "doc_id bigint, item_id bigint, start bigint, words bigint, agreeing bigint"
    )
    longest = F.max(F.struct("words", "agreeing", (-F.col("start")).alias("before"))).alias("o")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("o.before")).alias("start"), "o.words", "o.agreeing"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id are kept."""
    held = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
