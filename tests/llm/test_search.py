"""Ranked search against scores of all documents; texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salvo.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def all_scores(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in queries:
        found = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if t in c
            )
            if score > 0:
                found.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
def test_search_equals_scoring_everything(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(S, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcxyzÄé9") for _ in range(rng.randrange(1, 5))) for _ in range(300)]

    def text(n):
        return rng.choice(" ,-").join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))

    docs = [(i * 3, text(rng.randrange(60))) for i in range(500)]
    docs += [(7000 + i, docs[5][1]) for i in range(15)] + [(8000, None), (8001, "..."), (None, "abc"), (8002, text(20_000))]
    queries = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(30, None), (31, "zzzzzz"), (32, "- -"), (33, docs[5][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, rank int")
    got = sorted(tuple(r) for r in S.search(frame, asked).collect())
    assert got == sorted(all_scores(docs, queries, 10))
    assert S.search(frame.limit(0), asked).count() == S.search(frame, asked.limit(0)).count() == 0


def test_lists_below_the_bound_are_not_searched_in_full():
    """A long list of a weak term is looked up only for documents that the strong terms bring up."""
    import numpy as np

    segment = S._Segment.__new__(S._Segment)
    segment.ids = np.arange(1000)
    few, many = np.arange(0, 1000, 50, dtype="<i4"), np.arange(1000, dtype="<i4")
    segment.lists = {0: (few, np.full(20, 90)), 1: (many, np.arange(1000) % 7)}
    assert segment.joint((0, 1), 10)[0] == 96
    best = segment.best([((0,), 90), ((1,), 6)], 50, 3)
    assert best == sorted(((int(d), 90 + int(d) % 7) for d in few), key=lambda h: (-h[1], h[0]))[:3]
