"""Ranked search for many queries over an inverted index, with bounds on pairs of terms.

The index is cut into segments of documents.  For every segment and term it lists the documents and how
often each holds the term.  A document's score is the sum of its terms' *impacts*.

Before a search, terms that a query holds are paired, and the intersection of each pair's lists is gone through
once: it gives the largest joint impact, often far less than the sum of both terms' own, and
a score that the best documents reach for certain.  The search adds these joint bounds up to tell which lists
cannot alone lift a document into the result, and looks such lists up only for documents that others bring up.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.llm.storage import stored
from salvo.llm.terms import splitting_table, terms_of

#: Pairs of a term and a document in a segment, and bytes of queries that are answered together.
SEGMENT = 2_000_000
QUERY_BYTES = 1 << 20
_TABLE = splitting_table(digits=True)
_POSTINGS = "segment bigint, term binary, docs binary, uses binary"


def _lists(numbers: np.ndarray, order: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per term with its numbers, without a copy for each."""
    data = numbers.astype("<i4")[order].tobytes()
    offsets = np.concatenate([[0], ends * 4]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (TaskContext.get().partitionId() << 32 | n for n in count())
    terms: dict[bytes, int] = defaultdict(count().__next__)
    of_term, uses, held, ids, lengths = [], [], [], [], []

    def segment() -> pa.RecordBatch:
        of, order = np.array(of_term, dtype=np.int64), np.argsort(np.array(of_term, dtype=np.int64), kind="stable")
        ends = np.cumsum(np.bincount(of, minlength=len(terms)))
        documents = np.repeat(np.arange(len(held)), held)
        docs, used = _lists(documents, order, ends), _lists(np.array(uses), order, ends)
        # The row without a term lists the segment's documents and their lengths.
        docs = pa.concat_arrays([docs, pa.array([np.array(ids, dtype="<i8").tobytes()])])
        used = pa.concat_arrays([used, pa.array([np.array(lengths, dtype="<i8").tobytes()])])
        number = pa.array([next(segments)] * (len(terms) + 1), pa.int64())
        names = pa.array([*terms, None], pa.binary())
        for part in (of_term, uses, held, ids, lengths):
            part.clear()
        terms.clear()
        terms.default_factory = count().__next__
        return pa.RecordBatch.from_arrays([number, names, docs, used], names=["segment", "term", "docs", "uses"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = terms_of(text.as_py(), _TABLE)
            if not found:
                continue
            counted = Counter(found)
            of_term += map(terms.__getitem__, counted)
            uses += counted.values()
            held.append(len(counted))
            ids.append(doc_id)
            lengths.append(len(found))
            if len(of_term) >= SEGMENT:
                yield segment()
    if ids:
        yield segment()


def build_index(docs: DataFrame) -> DataFrame:
    """Index all ``docs`` with an id and a term in their text: one row per segment and term; stored."""
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return stored(texts.select("doc_id", F.encode("text", "UTF-8")).mapInArrow(_index, _POSTINGS), "index")


class _Segment:
    """The query terms' lists in one segment, as document numbers and impacts."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, documents: int, terms: int) -> None:
        listed = rows["number"].isna()
        own = rows[listed].iloc[0]
        self.ids = np.frombuffer(own["docs"], dtype="<i8")
        length = 10 + 90 * np.frombuffer(own["uses"], dtype="<i8") * documents // terms
        self.lists = {}
        for number, docs, uses in rows.loc[~listed, ["number", "docs", "uses"]].itertuples(index=False):
            at, used = np.frombuffer(docs, dtype="<i4"), np.frombuffer(uses, dtype="<i4").astype(np.int64)
            self.lists[int(number)] = at, weights[int(number)] * (1_000_000_000 * used // (1000 * used + 8 * length[at]))

    def joint(self, pair: tuple[int, ...], k: int) -> tuple[int, int]:
        """The largest joint impact of a pair of terms, and the ``k``-th largest, which ``k`` documents reach."""
        found = [self.lists[t] for t in pair if t in self.lists]
        if not found:
            return 0, 0
        impacts = found[0][1]
        if len(found) == 2:
            both = np.zeros(len(self.ids), dtype=np.int64)
            for at, impact in found:
                both[at] += impact
            impacts = both[np.union1d(found[0][0], found[1][0])]
        reached = np.partition(impacts, len(impacts) - k)[-k] if len(impacts) >= k else 0
        return int(impacts.max()), int(reached)

    def best(self, pairs: list[tuple[tuple[int, ...], int]], floor: int, k: int) -> list[tuple[int, int]]:
        """Up to ``k`` best documents and scores of a query; documents below ``floor`` are not looked for.

        ``pairs`` has the query's pairs of terms, each with its joint bound, largest bound first.
        """
        rest = np.cumsum([bound for _, bound in reversed(pairs)])[::-1].tolist() + [0]
        needed = next(i for i in range(len(rest)) if rest[i] < max(floor, 1))
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for at, impact in (self.lists[t] for pair, _ in pairs[:needed] for t in pair if t in self.lists):
            scores[at] += impact
        alive = np.flatnonzero(scores)
        for i in range(needed, len(pairs) + 1):
            if len(alive) > k:
                floor = max(floor, int(np.partition(scores[alive], len(alive) - k)[-k]))
            alive = alive[scores[alive] + rest[i] >= floor]
            for t in pairs[i][0] if i < len(pairs) else ():
                if t in self.lists and len(alive):
                    at, impact = self.lists[t]
                    place = np.minimum(np.searchsorted(at, alive), len(at) - 1)
                    hit = at[place] == alive
                    scores[alive[hit]] += impact[place[hit]]
        order = np.lexsort((self.ids[alive], -scores[alive]))[:k]
        return [(int(self.ids[d]), int(scores[d])) for d in alive[order]]


def _answer(index: DataFrame, queries: dict[object, list[bytes]], documents: int, terms: int, k: int, id_type: str) -> DataFrame:
    """The ``k`` best documents for a bounded set of queries, given by their distinct terms."""
    spark = index.sparkSession
    known = {t: i for i, t in enumerate(sorted({t for of in queries.values() for t in of}))}
    numbers = spark.createDataFrame([(bytearray(t), i) for t, i in known.items()], "term binary, number int")
    lists = index.join(F.broadcast(numbers), "term").unionByName(index.filter("term is null"), allowMissingColumns=True)
    lists = stored(lists.drop("term"), "query-lists")
    counts = lists.filter("number is not null").groupBy("number").agg((F.sum(F.octet_length("docs")) / 4).cast("bigint").alias("n"))
    weights = np.zeros(len(known), dtype=np.int64)
    for number, n in counts.collect():
        weights[number] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))

    pairs_of = {}
    for query, of in queries.items():
        heaviest = sorted((known[t] for t in of), key=lambda t: (-weights[t], t))
        pairs_of[query] = [tuple(heaviest[i : i + 2]) for i in range(0, len(heaviest), 2)]
    pairs = sorted({p for of in pairs_of.values() for p in of})

    def intersect(rows: pd.DataFrame) -> pd.DataFrame:
        segment = _Segment(rows, weights, documents, terms)
        return pd.DataFrame([(i, *segment.joint(p, k)) for i, p in enumerate(pairs)], columns=["pair", "most", "reached"])

    joint = lists.groupBy("segment").applyInPandas(intersect, "pair int, most bigint, reached bigint")
    joint = joint.groupBy("pair").agg(F.max("most"), F.max("reached")).collect()
    most, reached = {pairs[i]: m for i, m, _ in joint}, {pairs[i]: r for i, _, r in joint}
    plans = []
    for query, of in pairs_of.items():
        bounds = sorted(((p, most.get(p, 0)) for p in of), key=lambda b: -b[1])
        plans.append((query, bounds, max((reached.get(p, 0) for p in of), default=0)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        segment = _Segment(rows, weights, documents, terms)
        found = [(q, *hit) for q, bounds, floor in plans for hit in segment.best(bounds, floor, k)]
        return pd.DataFrame(found, columns=["item_id", "doc_id", "score"])

    return lists.groupBy("segment").applyInPandas(search, f"item_id {id_type}, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id, rank, doc_id, score``.

    A query's terms count once each.  Only scores above 0 are returned, and equal scores are in the order of
    ``doc_id``.  Texts that are NULL or hold no term find nothing and are not found, nor are documents without an
    id.  Rows that repeat an id are ranked each by themselves; queries that repeat an id are one query with the terms of all.
    Empty tables give an empty result; other columns are ignored.
    """
    index = build_index(docs)
    own = index.filter("term is null").select("docs", "uses")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(u, dtype="<i8") for u in batch.column(1).to_pylist()]
            sums = [[len(n) for n in lengths], [int(n.sum()) for n in lengths]]
            yield pa.RecordBatch.from_arrays([pa.array(s, pa.int64()) for s in sums], names=["n", "terms"])

    documents, terms = own.mapInArrow(measure, "n bigint, terms bigint").agg(F.sum("n"), F.sum("terms")).first()
    id_type = queries.schema["item_id"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"item_id {id_type}, doc_id bigint, score bigint")
    asked = queries.select("item_id", F.encode("text", "UTF-8").alias("text")).filter("text is not null")
    turns = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    for turn in range(turns if documents else 0):
        of: dict[object, set[bytes]] = defaultdict(set)
        for item, text in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toLocalIterator():
            of[item].update(terms_of(bytes(text), _TABLE))
        if of:
            found = _answer(index, {q: sorted(t) for q, t in of.items() if t}, documents, terms, k, id_type)
            result = result.unionByName(stored(found, "found") if turns > 1 else found)
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = result.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
