"""Score texts with an interpolated n-gram language model.

The probability of a word mixes three maximum-likelihood estimates: of the word
after its predecessor, of the word alone, and of any word of the vocabulary.  Predecessors are put
in buckets by how often they occur, and each bucket has mixture weights of its own,
learned by expectation-maximisation on counts from documents that the estimates
have not seen.

Every word and every pair of words has its exact count, in tables that grow with the corpus.
Words are known by numbers: the frequent ones by rank, all others by a 64-bit hash.

The most frequent pairs are scored where their text is.  All others travel to meet
their counts, and none of those is common enough to crowd a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.llm.batches import keyed_texts
from salvo.llm.storage import stored

#: The end of a text, counted as a token; no word is empty.
_END = b""
_FREQUENT = 1 << 17
#: Bits of a frequent word's number in the key of a pair.
_BITS = 20
_FREQUENT_PAIRS = 1 << 19
_COUNTED_AT_ONCE = 500_000
_PAIRS_AT_ONCE = 4_000_000
_ROUNDS = 30
#: Predecessors whose counts have the same power of two share a bucket.
_BUCKETS = 64


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    words = text.encode().lower().split()
    words.append(_END)
    return words


@dataclass
class Frequent:
    """Number by frequent word, in order of falling count, and count by number."""

    numbers: dict[bytes, int]
    counts: np.ndarray

    def numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens per text, and over all texts the number of each token and of its predecessor.

        Numbers of words that are not frequent are negative.  The end stands before a text's first word.
        """
        words = [tokens(t) for t in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        flat = list(chain.from_iterable(words))
        known = self.numbers.get
        numbers = np.fromiter((known(w, -1) for w in flat), np.int64, len(flat))
        rare = np.flatnonzero(numbers < 0)
        hashes = np.fromiter((xxhash.xxh64_intdigest(flat[i], 42) for i in rare.tolist()), np.uint64, len(rare))
        numbers[rare] = (hashes | np.uint64(1 << 63)).view(np.int64)
        before = np.roll(numbers, 1)
        before[np.cumsum(sizes) - sizes] = self.numbers[_END]
        return sizes, numbers, before


@dataclass
class Model:
    """Exact counts of words and pairs as tables, and what tasks need as broadcasts."""

    #: ``number, count, held`` of the frequent words, and of all others.
    common: DataFrame
    rare: DataFrame
    #: ``before, word, seen, held``: how often each pair occurs outside and inside the documents held back.
    pairs: DataFrame
    tokens: int
    words: int
    frequent: Broadcast
    #: Keys of the most frequent pairs, ascending, and the log10 probability of each.
    frequent_pairs: Broadcast
    #: Per bucket of predecessors, the weights of the bigram, unigram and uniform estimates.
    weights: np.ndarray


def _parted(docs: DataFrame) -> DataFrame:
    """``held, text``: a tenth of the documents are held back (1), the others not (0)."""
    return docs.select((F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).cast("int").alias("held"), "text")


def _count_words(docs: DataFrame) -> DataFrame:
    """``word, count, held`` over all texts and over those held back, summed up in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())

        def summed() -> Iterator[pa.RecordBatch]:
            for held, part in enumerate(counts):
                n = pa.array(part.values(), pa.int64())
                zeros = pa.array(np.zeros(len(part), dtype=np.int64))
                columns = [pa.array(part.keys(), pa.binary()), n, n if held else zeros]
                yield pa.RecordBatch.from_arrays(columns, ["word", "count", "held"])
                part.clear()

        for keys, texts in keyed_texts(batches):
            for held, text in zip(keys, texts, strict=True):
                counts[held].update(tokens(text))
            if sum(map(len, counts)) > _COUNTED_AT_ONCE:
                yield from summed()
        yield from summed()

    counted = _parted(docs).mapInArrow(run, "word binary, count bigint, held bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"), F.sum("held").alias("held"))


def _most_frequent(table: DataFrame, count: Column, most: int) -> Column:
    """A condition that at most ``most`` rows meet: those above a count that a histogram of counts gives."""
    step = F.floor(F.log2(count) * 16)
    least, total = None, 0
    for at, rows in sorted(((r[0], r[1]) for r in table.groupBy(step).count().collect()), reverse=True):
        total += rows
        if total > most:
            break
        least = at
    return F.lit(False) if least is None else step >= least


def _count_pairs(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """``before, word, seen, held``; pairs of frequent words are summed up in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def batch(before: np.ndarray, word: np.ndarray, held: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [before, word, n * (1 - held), n * held]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "word", "seen", "held"])

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
            waiting.clear()
            low = (1 << _BITS) - 1
            return batch(keys >> _BITS & low, keys & low, keys >> 2 * _BITS, n)

        for keys, texts in keyed_texts(batches):
            sizes, word, before = frequent.value.numbered(texts)
            held = np.repeat(np.array(keys, dtype=np.int64), sizes)
            both = (word >= 0) & (before >= 0)
            waiting.append((held << 2 * _BITS | before << _BITS | word)[both])
            yield batch(before[~both], word[~both], held[~both], np.ones(np.count_nonzero(~both), dtype=np.int64))
            if sum(map(len, waiting)) > _PAIRS_AT_ONCE:
                yield summed()
        yield summed()

    counted = _parted(docs).mapInArrow(run, "before bigint, word bigint, seen bigint, held bigint")
    return counted.groupBy("before", "word").agg(F.sum("seen").alias("seen"), F.sum("held").alias("held"))


def _with_counts(pairs: DataFrame, common: DataFrame, rare: DataFrame | None) -> DataFrame:
    """Add ``count`` and ``held`` of both words of ``pairs``, as ``before_count`` and so on.

    Without ``rare``, all words must be frequent.
    """
    for side in ("before", "word"):
        names = [f"{side}_count", f"{side}_held"]
        pairs = pairs.join(F.broadcast(common.toDF(side, *names)), side, "left")
        if rare is not None:
            # Frequent words find nothing here, so they are dealt evenly, by keys that no rare word has.
            spread = F.shiftrightunsigned(F.xxhash64(*pairs.columns), 1)
            found = rare.toDF("_key", "_count", "_held")
            pairs = (
                pairs.withColumn("_key", F.when(F.col(side) < 0, F.col(side)).otherwise(spread))
                .join(found, "_key", "left")
                .withColumns({n: F.coalesce(n, f, F.lit(0)) for n, f in zip(names, ("_count", "_held"), strict=True)})
                .drop(*found.columns)
            )
    return pairs


def _bucket(count: Column) -> Column:
    return (F.floor(F.log2(count + 0.5)) + 1).cast("int")


def mixture_weights(bucket: np.ndarray, n: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimates for each bucket of predecessors.

    ``estimates`` has a row for each of the three and a column per kind of held-back pair, which occurs ``n`` times.
    """
    weights = np.full((3, _BUCKETS), 1 / 3)
    for _ in range(_ROUNDS):
        shares = weights[:, bucket] * estimates
        shares *= n / shares.sum(axis=0)
        summed = np.stack([np.bincount(bucket, s, _BUCKETS) for s in shares])
        # A pseudo-count each keeps all three estimates in use.
        weights = (summed + 1) / (summed.sum(axis=0) + 3)
    # Nothing follows a predecessor that has not been learned.
    weights[1, 0] += weights[0, 0]
    weights[0, 0] = 0
    return weights


def _learn_weights(pairs: DataFrame, common: DataFrame, rare: DataFrame, seen_tokens: int, words: int) -> np.ndarray:
    """Mixture weights from all held-back pairs.

    Pairs whose estimates differ by less than a fifth are summed up and share their mean, so
    the driver gets a table whose size does not grow with the corpus.
    """
    held = _with_counts(pairs.filter("held > 0"), common, rare)
    before = F.col("before_count") - F.col("before_held")
    word = F.col("word_count") - F.col("word_held")
    rows = held.select(
        _bucket(before).alias("bucket"),
        F.col("held").alias("n"),
        (F.col("seen") / F.greatest(before, F.lit(1))).alias("bigram"),
        (word / F.lit(max(seen_tokens, 1))).alias("unigram"),
    )
    steps = [F.floor(F.log2(F.col(c)) * 4) for c in ("bigram", "unigram")]
    means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("bigram", "unigram")]
    table = rows.groupBy("bucket", *[s.alias(f"step{i}") for i, s in enumerate(steps)]).agg(*means, F.sum("n").alias("n"))
    found = table.toArrow()
    bucket, n, bigram, unigram = (found[c].to_numpy() for c in ("bucket", "n", "bigram", "unigram"))
    return mixture_weights(bucket, n, np.stack([bigram, unigram, np.full(len(n), 1 / (words + 1))]))


def _chance(weights: np.ndarray, total: int, words: int) -> Column:
    """The log10 probability of ``word`` after ``before``, from the columns of ``_with_counts`` and the pair's ``n``."""
    bucket = _bucket(F.col("before_count"))
    bigram, unigram, uniform = (F.array(*[F.lit(float(x)) for x in w])[bucket] for w in weights)
    return F.log10(
        bigram * F.col("n") / F.greatest("before_count", F.lit(1))
        + unigram * F.col("word_count") / F.lit(max(total, 1))
        + uniform / F.lit(words + 1)
    )


def learn(docs: DataFrame) -> Model:
    """Learn from every text of ``docs`` (``doc_id, text``); a NULL text is empty."""
    spark = docs.sparkSession
    vocabulary = stored(_count_words(docs), "vocabulary")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("count", "held")]
    total, held, words = vocabulary.agg(*sums, F.count(F.lit(1))).first()
    is_frequent = _most_frequent(vocabulary, F.col("count"), _FREQUENT) | (F.col("word") == _END)
    table = vocabulary.filter(is_frequent).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    if not len(table):
        table = pa.table({"word": [_END], "count": [0], "held": [0]})
    numbers = {w: i for i, w in enumerate(table["word"].to_pylist())}
    frequent = spark.sparkContext.broadcast(Frequent(numbers, table["count"].to_numpy()))
    common = spark.createDataFrame(table.drop(["word"]).add_column(0, "number", pa.array(range(len(table)), pa.int64())))
    number = F.xxhash64("word").bitwiseOR(F.lit(-(1 << 63)))
    rare = vocabulary.filter(~is_frequent).select(number.alias("number"), "count", "held")

    pairs = stored(_count_pairs(docs, frequent), "pairs")
    weights = _learn_weights(pairs, common, rare, total - held, words)
    n = F.col("seen") + F.col("held")
    of_frequent = pairs.filter("before >= 0 and word >= 0").select("before", "word", n.alias("n"))
    top = of_frequent.filter(_most_frequent(of_frequent, F.col("n"), _FREQUENT_PAIRS))
    key = F.shiftleft("before", _BITS).bitwiseOR(F.col("word"))
    chances = _with_counts(top, common, None).select(key.alias("key"), _chance(weights, total, words).alias("chance"))
    found = chances.toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((found["key"].to_numpy(), found["chance"].to_numpy()))
    return Model(common, rare, pairs, total, words, frequent, shared, weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every document.

    ``score`` is the log10 probability of the text and its end.  ``base_score`` is that of words
    drawn independently, by counts plus one.  ``n_known`` tokens have been learned.  A
    NULL text is empty, and an empty table gives an empty result; other columns are ignored.
    """
    frequent, frequent_pairs = model.frequent, model.frequent_pairs
    base_total = float(np.log10(model.tokens + model.words + 1))
    pair = pa.struct([("before", pa.int64()), ("word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, (keys_of_pairs, chances) = frequent.value.counts, frequent_pairs.value
        for keys, texts in keyed_texts(batches):
            sizes, word, before = frequent.value.numbered(texts)
            starts = np.cumsum(sizes) - sizes
            count = np.where(word >= 0, counts[np.maximum(word, 0)], 0)
            both = (word >= 0) & (before >= 0)
            chance, here = np.zeros(len(word)), np.zeros(len(word), dtype=bool)
            if len(keys_of_pairs):
                wanted = np.where(both, before << _BITS | word, -1)
                at = np.minimum(np.searchsorted(keys_of_pairs, wanted), len(keys_of_pairs) - 1)
                here = keys_of_pairs[at] == wanted
                chance = np.where(here, chances[at], 0)

            def listed(chosen: np.ndarray) -> pa.ListArray:
                places = np.flatnonzero(chosen)
                cuts = np.searchsorted(places, np.append(starts, len(word))).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(before[places]), pa.array(word[places])], fields=list(pair))
                return pa.ListArray.from_arrays(pa.array(cuts), pairs)

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array(sizes),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.log10(count + 1) - base_total, starts)),
                    pa.array(np.add.reduceat(chance, starts)),
                    listed(both & ~here),
                    listed(~both),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "common", "rare"],
            )

    listed_pairs = "array<struct<before bigint, word bigint>>"
    kinds = (
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        f"common {listed_pairs}, rare {listed_pairs}"
    )
    scored = stored(docs.select("doc_id", "text").mapInArrow(run, kinds), "scored")
    learned = model.pairs.select("before", "word", (F.col("seen") + F.col("held")).alias("n"))
    both = (F.col("before") >= 0) & (F.col("word") >= 0)

    def looked_up(name: str, counted: DataFrame, rare: DataFrame | None) -> DataFrame:
        """``doc_id, known, base, chance`` of the listed pairs; the first two only of rare words."""
        rows = scored.select("doc_id", F.explode(name).alias("p")).select("doc_id", "p.before", "p.word")
        rows = rows.join(counted, ["before", "word"], "left").fillna(0, "n")
        is_rare, count = F.col("word") < 0, F.col("word_count")
        return _with_counts(rows, model.common, rare).select(
            "doc_id",
            (is_rare & (count > 0)).cast("long").alias("known"),
            F.when(is_rare, F.log10(count + 1)).otherwise(0.0).alias("base"),
            _chance(model.weights, model.tokens, model.words).alias("chance"),
        )

    rest = looked_up("common", learned.filter(both), None).union(looked_up("rare", learned.filter(~both), model.rare))
    added = rest.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("known", "base", "chance")])
    zero = F.lit(0)
    return scored.join(added, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("chance", zero)).alias("score"),
    )
