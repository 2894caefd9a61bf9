"""The chain of stages over made-up documents, and the labelling it begins with."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

import corpus_pipeline
from salvo.llm.language import label


def test_labels_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    assert label(np.array([[0, -100, -20], [-100, 0, -20]]), 25).tolist() == [0, 1]
    for _ in range(400):
        scores, penalty = rng.integers(-40, 1, (rng.integers(1, 6), 3)).astype(float), float(rng.integers(1, 40))

        def worth(path, scores=scores, penalty=penalty):
            return sum(scores[i, k] for i, k in enumerate(path)) - penalty * np.count_nonzero(np.diff(path))

        assert worth(label(scores, penalty)) == max(map(worth, product(range(3), repeat=len(scores))))


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(9)

    def text(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    item, clean = text(30), [text(60) for _ in range(20)]
    texts = [*clean, clean[0], clean[1].upper(), text(20) + " " + item + " " + text(20), None, "", "123 456"]
    rows = [(i, t, "en", "own", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, lang string, language string, score int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, folder = docs, str(tmp_path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["language"], r["score"]) for r in kept.collect()) == [(i, "own", 7) for i in range(2, 22)]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(range(2, 22))
