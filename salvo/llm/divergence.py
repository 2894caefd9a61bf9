"""Audit how the word use of sources differs within a language.

A first pass counts in how many documents each term occurs and keeps those in
enough of them, exactly.  The kept terms are numbered by minimal perfect hashes, one per
shard of terms.  A second pass sends the hashes to all tasks and counts every
occurrence into dense arrays, one slot per kept term for each group of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.llm.perfect_hash import PerfectHash
from salvo.llm.storage import stored
from salvo.llm.terms import splitting_table, terms_of

#: Kept terms per shard, and shards sent to the tasks at once: about 50 MB.  More shards take more passes.
SHARD_TERMS = 50_000
SHARDS_AT_ONCE = 16
#: Counters, of any kind, that a task holds before it hands them on.
_COUNTERS = 4_000_000
#: Slots whose shares are compared in one task.
_BLOCK = 1024
_TABLE = splitting_table(digits=False)


def _texts(docs: DataFrame) -> DataFrame:
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(*named, F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[bytes]]]:
    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, text in zip(langs, sources, batch.column(2), strict=True):
            yield lang, source, terms_of(text.as_py(), _TABLE)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per language and term, summed within the task."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            terms, n = pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), terms, n], names=["lang", "term", "n"])
        counts.clear()

    for i, (lang, _, terms) in enumerate(_rows(batches)):
        counts[lang].update(set(terms))
        if i % 1000 == 0 and sum(map(len, counts.values())) > _COUNTERS // 4:
            yield from handed_on()
    yield from handed_on()


def kept_terms(docs: DataFrame, at_least: int) -> DataFrame:
    """``lang, term`` for every term in ``at_least`` documents of its language."""
    counts = _texts(docs).mapInArrow(_count_documents, "lang string, term binary, n bigint")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= at_least).drop("n")


def _number_terms(shard: pd.DataFrame) -> pd.DataFrame:
    """One shard's perfect hash: its seeds, and its terms in the order of their numbers."""
    built = PerfectHash.build([bytes(t) for t in shard["term"]])
    first = shard.iloc[0]
    return pd.DataFrame({"lang": [first["lang"]], "shard": [first["shard"]], "seeds": [built.seeds], "terms": [list(built.keys)]})


def perfect_hashes(terms: DataFrame) -> DataFrame:
    """``lang, shard, seeds, terms, base, turn``: hashes of up to about ``SHARD_TERMS`` terms each.

    The slots of a language go from 0 on without gaps; those of a shard begin at ``base``.  Shards with the same ``turn`` are sent out together.
    """
    sizes = terms.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    placed = terms.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int"))
    built = placed.select("lang", "term", "shard").groupBy("lang", "shard").applyInPandas(
        _number_terms, "lang string, shard int, seeds array<bigint>, terms array<binary>"
    )
    built = stored(built, "perfect-hashes")
    earlier = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per shard, so this window stays small.
    place = F.row_number().over(Window.orderBy("lang", "shard")) - 1
    placed = built.select("lang", "shard", F.size("terms").alias("size")).select(
        "lang", "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"), F.floor(place / SHARDS_AT_ONCE).alias("turn")
    )
    return built.join(placed, ["lang", "shard"])


class _Slots:
    """Looks terms up in a language's shards, each distinct term once per task."""

    def __init__(self, shards: list[tuple[int, PerfectHash]]) -> None:
        self.shards = [(base, of) for base, of in shards]
        self.start = min(base for base, _ in shards)
        self.size = max(base + len(of.keys) for base, of in shards) - self.start
        self.known: dict[bytes, int] = {}

    def of(self, terms: list[bytes]) -> np.ndarray:
        new = [t for t in terms if t not in self.known]
        slots = np.full(len(new), -1)
        for base, numbered in self.shards:
            numbers = numbered.numbers_of(new)
            slots = np.where(numbers >= 0, numbers + base - self.start, slots)
        fresh = dict(zip(new, slots.tolist(), strict=True))
        if len(self.known) < _COUNTERS // 4:
            self.known |= fresh
            fresh = {}
        return np.array([fresh[t] if t in fresh else self.known[t] for t in terms], dtype=np.int64)


def recount(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``lang, source, slot, n``: occurrences of every kept term in each group, zeros left out."""
    spark, total = docs.sparkSession, None
    for turn in range((hashes.agg(F.max("turn")).first()[0] or 0) + 1):
        shards = defaultdict(list)
        for r in hashes.filter(F.col("turn") == turn).toLocalIterator():
            keys = np.empty(len(r["terms"]), dtype=object)
            keys[:] = [bytes(t) for t in r["terms"]]
            shards[r["lang"]].append((r["base"], PerfectHash(np.array(r["seeds"], dtype=np.int64), keys)))
        sent = spark.sparkContext.broadcast(dict(shards))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            slots = {lang: _Slots(of) for lang, of in sent.value.items()}
            dense: dict[tuple[str, str], np.ndarray] = {}
            waiting: dict[tuple[str, str], list[bytes]] = defaultdict(list)

            def add() -> None:
                for group, terms in waiting.items():
                    found = Counter(terms)
                    at = slots[group[0]].of(list(found))
                    n = np.fromiter(found.values(), dtype=np.int64, count=len(found))
                    counts = dense.setdefault(group, np.zeros(slots[group[0]].size, dtype=np.int64))
                    counts[at[at >= 0]] += n[at >= 0]
                waiting.clear()

            def handed_on() -> Iterator[pa.RecordBatch]:
                for (lang, source), counts in dense.items():
                    used = np.flatnonzero(counts)
                    names = [pa.array([name] * len(used), pa.string()) for name in (lang, source)]
                    columns = [*names, pa.array(used + slots[lang].start), pa.array(counts[used])]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "slot", "n"])
                dense.clear()

            held = 0
            for lang, source, terms in _rows(batches):
                if lang in slots:
                    waiting[lang, source] += terms
                    held += len(terms)
                if held > _COUNTERS // 4:
                    add()
                    held = 0
                    if sum(map(len, dense.values())) > _COUNTERS:
                        yield from handed_on()
            add()
            yield from handed_on()

        counted = _texts(docs).mapInArrow(count, "lang string, source string, slot bigint, n bigint")
        counted = stored(counted.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "term-counts")
        total = counted if total is None else total.unionByName(counted)
    return total


def _share(count: str, of: str) -> Column:
    """The smoothed share of a count in billionths, rounded down; decimals keep it exact at any size."""
    return F.expr(f"1 + (1000000000BD * ({count} + 5)) div {of}")


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all sources' shares over one block of slots; the rows without a slot name every source."""
    sources = block[block["slot"].isna()].sort_values("source")
    names, least = sources["source"].to_numpy(), sources["share"].to_numpy(dtype=np.int64)
    counted = block[block["slot"].notna()]
    shares = np.repeat(least[:, None], int(sources["slots"].iloc[0]), axis=1)
    shares[np.searchsorted(names, counted["source"].to_numpy()), counted["slot"].to_numpy(dtype=np.int64)] = counted["share"]
    sums = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    n = len(names)
    return pd.DataFrame({
        "lang": block["lang"].iloc[0], "source": np.repeat(names, n), "item": np.tile(names, n), "value": sums.ravel(),
    }).query("source != item")


def source_divergence(docs: DataFrame, at_least: int = 30, top: int = 50) -> DataFrame:
    """How each source's word use differs from the other sources of its language: ``lang, source, part, item, value, rank``.

    Terms count when ``at_least`` documents of the language hold them.  A source's share of a term is smoothed, so that a
    term it never uses has a small share too, and given in billionths.  Part ``pair`` has every other
    source of the language with the summed difference of all shares.  Part ``term`` has up to ``top`` terms that the source uses
    more than its language as a whole, by how much more.  Ranks begin with the largest value; equal values are in the order of ``item``.
    NULL in any column counts as empty text.  Groups without a counted term still have pairs.
    An empty table gives an empty result; other columns are ignored.
    """
    terms = stored(kept_terms(docs, at_least), "kept-terms")
    hashes = stored(perfect_hashes(terms), "term-numbers")
    counts = recount(docs, hashes)
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = _texts(docs).select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.fillna(0).withColumn("all", F.col("n") + 5 * F.col("terms")), "groups")
    shares = counts.join(groups.select("lang", "source", "all"), ["lang", "source"])
    shares = shares.select("lang", "source", "slot", _share("n", "`all`").alias("share"))

    last = F.floor((F.col("terms") - 1) / _BLOCK)
    named = groups.filter("terms > 0").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    width = F.least(F.lit(_BLOCK), F.col("terms") - F.col("block") * _BLOCK)
    named = named.select("lang", "source", "block", _share("0", "`all`").alias("share"), width.alias("slots"))
    placed = shares.withColumns({"block": F.floor(F.col("slot") / _BLOCK), "slot": F.col("slot") % _BLOCK})
    blocks = placed.unionByName(named, allowMissingColumns=True)
    apart = blocks.groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value bigint")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source != item")
    pairs = pairs.join(apart, ["lang", "source", "item"], "left").fillna(0, "value").withColumn("part", F.lit("pair"))

    of_lang = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    whole = groups.groupBy("lang").agg((F.sum("n") + 5 * F.first("terms")).alias("all"))
    expected = of_lang.join(whole, "lang").select("lang", "slot", _share("n", "`all`").alias("expected"))
    names = hashes.select("lang", "base", F.posexplode("terms").alias("at", "term"))
    names = names.select("lang", (F.col("base") + F.col("at")).alias("slot"), F.decode("term", "UTF-8").alias("item"))
    more = shares.join(expected.join(names, ["lang", "slot"]), ["lang", "slot"]).filter("share > expected")
    more = more.select("lang", "source", "item", (F.col("share") - F.col("expected")).alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = more.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(columns)
    return pairs.withColumn("rank", F.row_number().over(order)).select(columns).unionByName(ranked)
