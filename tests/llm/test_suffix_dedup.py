"""Removal of repeated text against a count of all strings; texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salvo.llm.suffix_dedup import SuffixArrays, remove_repeats


def brute_force(texts, length):
    """Per text the kept bytes and the number of removed stretches."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(c for c, g in zip(t, gone) if not g), sum(g and not p for g, p in zip(gone, b"\0" + gone))


def made_up_texts(rng):
    def words(n):
        return " ".join("".join(rng.choice("abcdefgh é") for _ in range(6)) for _ in range(n))

    passages = [words(n) for n in (40, 60, 28, 29)]
    texts = [words(rng.randrange(120)) for _ in range(40)]
    for _ in range(60):
        text = words(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 3)
            text += passage[cut : cut + rng.randrange(150, 400)] + words(rng.randrange(20))
        texts.append(text)
    return [*texts, texts[0], texts[1], None, "", "a" * 700, "ab" * 300, "x" * 199, passages[0][:200], texts[3] + texts[5]]


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_removed_text_equals_a_count_of_all_strings(spark, crowd):
    texts = made_up_texts(random.Random(5))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[2], None), (7, texts[7], None)], "doc_id bigint, text string, row string")
    want = Counter(zip([*range(len(texts)), None, 7], brute_force([*texts, texts[2], texts[7]], 200)))
    got = Counter((r["doc_id"], (bytes(r["kept"]), len(r["removed"]))) for r in remove_repeats(docs, crowd=crowd).collect())
    assert got == want


def test_long_text_is_whole_and_empty_table_is_empty(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefghijkl ") for _ in range(600_000))
    docs = spark.createDataFrame([(1, text), (2, text[100:] + "!"), (3, text[:250_000])], "doc_id bigint, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs).collect()}
    assert got == {1: b"", 2: b"!", 3: b""}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_suffix_arrays_find_what_occurs_twice():
    rng = np.random.default_rng(3)
    arrays, batches = SuffixArrays(), [rng.integers(0, 3000, n).astype(np.uint64) for n in rng.integers(1, 200, 40)]
    for keys in batches:
        arrays.add(keys)
    every = np.concatenate(batches)
    values, count = np.unique(every, return_counts=True)
    assert (arrays.repeated() == np.isin(every, values[count > 1])).all()
    assert len(arrays.levels) <= 12
