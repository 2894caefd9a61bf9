"""Identify languages, span by span, in texts that may mix several.

The scripts of a word's letters narrow the languages it may belong to.  Among those,
letter trigrams give the word a score per language.  The Viterbi algorithm then
labels all words of a text at once: each word adds its language's score, and every change of
language costs a penalty, so a change must be worth it over a whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.batches import by_size

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_CODE_POINTS = 0x110000
_SMOOTHING = 0.5
_FOREIGN_SCRIPT = -20.0

#: First code points of the Unicode ranges of scripts, each up to the next range.
SCRIPTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0780, "other"),
    (0x0900, "devanagari"),
    (0x0980, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3130, "hangul"),
    (0x3190, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x1B000, "kana"),
    (0x1B170, "other"),
    (0x20000, "han"),
    (0x40000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter (0 for what is no letter) and its script."""
    lower = np.zeros(_CODE_POINTS, dtype=np.uint32)
    for c in filter(str.isalpha, map(chr, range(_CODE_POINTS))):
        lower[ord(c)] = ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    starts = np.array([start for start, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], dtype=np.uint8)
    return lower, names[np.searchsorted(starts, np.arange(_CODE_POINTS), "right") - 1]


@dataclass
class Words:
    """The letters of some texts: their trigrams and, per word, where it starts and its script."""

    places: np.ndarray
    trigrams: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray


def words_of(texts: str) -> Words:
    """Words are runs of letters; each letter has the trigram around it, cut off at the word's ends."""
    lower, script = _characters()
    points = np.frombuffer(texts.encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([[0], lower[points], [0]]).astype(np.uint32)
    places = np.flatnonzero(letters[1:-1])
    mixed = letters[places] * np.uint32(0x9E3779B1)
    mixed ^= letters[places + 1] * np.uint32(0x85EBCA77)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    mixed ^= letters[places + 2] * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x165667B1)
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return Words(places, mixed >> np.uint32(16), starts, script[points[places[starts]]])


@dataclass
class Model:
    """Learned languages, their trigram log-probabilities and the scripts they use."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def learn(docs: DataFrame, rows_per_language: int = 20_000) -> Model:
    """Learn every language that ``docs`` (``doc_id, text, lang``) names.

    Trigrams are counted over about ``rows_per_language`` whole documents of
    each language, chosen by a hash of their id, or all where there are
    fewer.  Only the counts, at most 65,536 per language, reach the driver.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    trigrams = np.zeros((_BUCKETS, len(languages)), dtype=np.float64)
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)), dtype=np.float64)
    if languages:
        number = {name: i for i, name in enumerate(languages)}
        share = F.create_map(*[F.lit(x) for n in languages for x in (n, min(1.0, rows_per_language / sizes[n]))])
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((len(number), _BUCKETS), dtype=np.int64)
            used = np.zeros((len(number), len(SCRIPT_NAMES)), dtype=np.int64)
            for batch in batches:
                for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                    words = words_of(text.as_py())
                    np.add.at(seen[number[lang.as_py()]], words.trigrams, 1)
                    np.add.at(used[number[lang.as_py()]], words.scripts, 1)
            for kind, table in (("trigram", seen), ("script", used)):
                lang, item = np.nonzero(table)
                columns = [pa.array([kind] * len(lang), pa.string()), pa.array(lang), pa.array(item), pa.array(table[lang, item])]
                yield pa.RecordBatch.from_arrays(columns, ["kind", "lang", "item", "n"])

        sample = labelled.filter(place < share[F.col("lang")]).select("text", "lang")
        counted = sample.mapInArrow(count, "kind string, lang bigint, item bigint, n bigint")
        counts = counted.groupBy("kind", "lang", "item").agg(F.sum("n").alias("n")).toArrow()
        kind, lang, item, n = (counts.column(i).to_numpy() for i in range(4))
        for name, table in (("trigram", trigrams), ("script", scripts)):
            of = kind == name
            table[item[of], lang[of]] = n[of]
    chance = (trigrams + _SMOOTHING) / (trigrams.sum(axis=0) + _SMOOTHING * _BUCKETS)
    common = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return Model(languages, np.log(chance).astype(np.float32), np.where(common, 0.0, _FOREIGN_SCRIPT).astype(np.float32))


def label(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that makes the sum of scores, less a penalty per change, greatest.

    ``scores`` has a row per word and a column per language.
    """
    best = int(scores.sum(axis=0).argmax())
    # A stretch in another language pays only if it gains more than one change costs.  Where other languages
    # take all words, they have one change less than stretches, so the first and the last share the cost of one.
    gained = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
    before = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gained[:-1]]), axis=0)
    ends = gained.max() + (gained[-1] - before[-1]).max()
    if max((gained - before).max(), ends) <= penalty:
        return np.full(len(scores), best)
    came_from = np.empty(scores.shape, dtype=np.int32)
    stay = np.arange(scores.shape[1])
    total = scores[0].astype(np.float64)
    for i in range(1, len(scores)):
        top = int(total.argmax())
        change = total[top] - penalty > total
        came_from[i] = np.where(change, top, stay)
        total = np.where(change, total[top] - penalty, total) + scores[i]
    path = np.empty(len(scores), dtype=np.int64)
    path[-1] = int(total.argmax())
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came_from[i, path[i]]
    return path


def _identify(texts: list[str], model: Model, penalty: float) -> Iterator[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    words = words_of("\n".join(texts))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    if len(words.starts):
        scores = np.add.reduceat(model.trigrams[words.trigrams], words.starts, axis=0) + model.scripts[words.scripts]
    first = np.searchsorted(words.places[words.starts], offsets)
    ends = np.append(words.starts[1:], len(words.places)) - 1
    for i in range(len(texts)):
        low, high = first[i], first[i + 1]
        if low == high or not model.languages:
            yield UNDETERMINED, 0.0, []
            continue
        path = label(scores[low:high], penalty)
        letters = np.bincount(path, (ends - words.starts + 1)[low:high], len(model.languages))
        top = int(letters.argmax())
        begin = np.flatnonzero(np.diff(path, prepend=-1))
        finish = np.append(begin[1:], len(path)) - 1
        spans = [
            {
                "start": int(words.places[words.starts[low + b]] - offsets[i]),
                "end": int(words.places[ends[low + e]] - offsets[i]) + 1,
                "language": model.languages[path[b]],
            }
            for b, e in zip(begin, finish, strict=True)
        ]
        yield model.languages[top], float(letters[top] / letters.sum()), spans


def identify(docs: DataFrame, model: Model, penalty: float = 25.0) -> DataFrame:
    """Add ``language``, ``score`` and ``spans`` to ``docs``, replacing columns of these names.

    ``spans`` lists ``start, end, language`` in code points, end exclusive;
    ``language`` has the most letters, and ``score`` is its share of them.  A text that is
    NULL or has no letter, and any text under a model that learned nothing, is
    ``und`` with score 0.  An empty table gives an empty result.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())])
    kept = docs.drop("language", "score", "spans")
    names, text_at = kept.columns, kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_at).to_pylist()]
            found = [x for group in by_size(texts) for x in _identify(group, learned.value, penalty)]
            languages, scores, spans = zip(*found, strict=True) if found else ((), (), ())
            added = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "language", "score", "spans"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    added = "language string, score double, spans array<struct<start bigint, end bigint, language string>>"
    return kept.mapInArrow(run, f"{kinds}, {added}")
