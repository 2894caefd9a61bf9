"""The audit of sources against a plain count; texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salvo.llm import divergence
from salvo.llm.perfect_hash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, at_least, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([c or "" for c in r] for r in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        groups[lang, source].update(terms)
        held[lang].update(set(terms))
    kept = {lang: {t for t, n in c.items() if n >= at_least} for lang, c in held.items()}

    def shares(counts, lang):
        total = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept[lang]}

    whole = {lang: shares(sum((c for (at, _), c in groups.items() if at == lang), Counter()), lang) for lang in kept}
    own = {g: shares(c, g[0]) for g, c in groups.items()}
    for (lang, source), p in own.items():
        pairs = [(-sum(abs(p[t] - q[t]) for t in p), o) for (at, o), q in own.items() if at == lang and o != source]
        terms = [(whole[lang][t] - p[t], t) for t in p if groups[lang, source][t] and p[t] > whole[lang][t]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda f: (f[0], f[1].encode()))[:top])):
            for rank, (value, item) in enumerate(sorted(found, key=lambda f: (f[0], f[1].encode())), 1):
                yield lang, source, part, item, -value, rank


@pytest.mark.parametrize("shard_terms", [50_000, 7])
def test_audit_equals_a_plain_count(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence, "SHARDS_AT_ONCE", 3)
    monkeypatch.setattr(divergence, "_BLOCK", 16)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé漢A") for _ in range(rng.randrange(1, 4))) for _ in range(80)]
    rows = [
        (" ".join(rng.choices(words[: rng.randrange(5, 80)], k=rng.randrange(40))) + "7x-Y", rng.choice(["en", "de", None]), rng.choice("ABCDE"))
        for _ in range(300)
    ]
    rows += [(None, "en", "void"), ("", "la", None), ("solo", "la", "x"), ("1 2", "la", "y")]
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "text string, lang string, source string, slot int, item string")
    got = [tuple(r) for r in divergence.source_divergence(docs, at_least=5, top=6).collect()]
    assert sorted(got) == sorted(plain_audit(rows, 5, 6))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_its_keys_and_no_others():
    for size in (0, 1, 2, 5000):
        keys = [f"key {i}".encode() for i in range(size)]
        built = PerfectHash.build(keys)
        assert sorted(built.numbers_of(keys)) == list(range(size))
        assert (built.numbers_of([k + b"!" for k in keys]) == np.full(size, -1)).all()
