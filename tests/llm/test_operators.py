"""Each operator against a plain restatement or an exact round trip, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salvo.llm import (
    decontaminate,
    exact_dedup,
    language,
    ngram,
    packing,
    secrets,
    sharding,
    simhash,
    tokenfile,
    warc,
    wordids,
)
from salvo.llm.automaton import compile_rules

SCHEMA = "doc_id bigint, text string, lang string, locator string, digest string"
ODD_TEXTS = [None, "", " \n", "one", "One", "ONE", "a b", "ab " * 4000, "é Ü ß 中文", "!!! 123", "x\x00y  z\t"]


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with extra columns whose names operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, name)


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_shards_are_weighted_gapless_and_stable(spark):
    docs = spark.range(4000).withColumn("shard", F.lit("old"))
    rows = sharding.assign_shards(docs, "id", [1.0, 1.0, 2.0], new_weight=1.0).collect()
    counts = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)]
    assert all(c == list(range(len(c))) for c in counts) and sum(map(len, counts)) == 4000
    assert 0.45 < len(counts[2]) / 4000 < 0.55
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {3} and 600 < len(moved) < 1000
    grown = sharding.assign_shards(docs, "id", [1.0, 1.0, 2.0, 1.0]).collect()
    assert {r["id"]: r["shard"] for r in grown} == {r["id"]: r["grown_shard"] for r in rows}
    assert sharding.assign_shards(docs.limit(0), "id", [1.0]).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts_keep_the_largest_id_even_when_digests_clash(spark, weak):
    texts = [*ODD_TEXTS, "one", "É ü ß 中文"]
    digest = (lambda c: F.length(c).cast("string")) if weak else exact_dedup.sha256_of
    found = by_id(exact_dedup.equal_texts(documents(spark, texts), digest))
    fold = [re.sub("[A-Z]", lambda c: c[0].lower(), t or "") for t in texts]
    for i, text in enumerate(fold):
        same = [j for j, other in enumerate(fold) if other == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))


def test_rows_that_repeat_an_id_lose_only_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "only here"), (2, "A"), (3, "b"), (3, "b"), (None, "b"), (None, "b"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in exact_dedup.drop_equal_texts(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, "only here"), (2, "A"), (3, "b"), (None, "b"), (None, "b"), (5, "")], key=str)


def test_retained_state_outlives_a_restart(spark, tmp_path):
    folder = str(tmp_path / "in")
    rows = spark.createDataFrame([(1, "a", "f"), (2, "a", "f"), (3, "b", "f")], "doc_id bigint, digest string, locator string")
    for _ in range(2):
        rows.write.mode("append").parquet(folder)
        exact_dedup.retain_stream(spark.readStream.schema(rows.schema).parquet(folder), str(tmp_path / "state"))
    state = by_id(exact_dedup.retained(spark, str(tmp_path / "state")), "digest")
    assert {k: (r["doc_id"], r["copies"]) for k, r in state.items()} == {"a": (2, 4), "b": (3, 2)}


def test_near_groups_equal_brute_force(spark):
    rng = random.Random(3)
    marks = []
    for _ in range(40):
        mark = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            marks.append(mark)
            for _ in range(rng.randint(0, 3)):
                mark ^= 1 << rng.randrange(64)
    marks += [0, 1, (1 << 64) - 1, (1 << 64) - 4]
    group = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    signed = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    found = by_id(simhash.near_groups(spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint")))
    assert [found[i]["component_id"] for i in range(len(marks))] == group


def test_odd_texts_have_fingerprints(spark):
    found = by_id(simhash.near_duplicates(documents(spark, ODD_TEXTS)))
    assert [found[i]["fingerprint"] for i in range(3)] == ["0" * 16] * 3
    assert found[2]["component_id"] == 0 and found[5]["component_id"] == 3
    assert simhash.near_duplicates(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_automaton_matches_like_regular_expressions():
    patterns = ["ab*(c|d)+", "[^a-c]x?", "a{2,3}b", "a.c"]
    automaton = compile_rules([(p, False) for p in patterns], anywhere=False)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("abcdx") for _ in range(rng.randint(0, 6)))
        state = 0
        for b in text.encode():
            state = automaton.moves[state, b]
        assert automaton.rules[state] == {i for i, p in enumerate(patterns) if re.fullmatch(p, text)}


def test_secrets_equal_regular_expressions(spark):
    """The credentials are made up for the test."""
    rng = random.Random(2)
    parts = ["token", "Secret", "api_key", "=", ": ", " ", '"', "abcdef", "é", "AKIA", "Z9" * 8, "0af3" * 6, "passwd", ".", "=="]
    texts = [*ODD_TEXTS, *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = by_id(secrets.find_secrets(documents(spark, texts), secrets.RULES[:3]))
    for i, text in enumerate(texts):
        text = text or ""
        wanted = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        wanted += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        wanted += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = ["assign", "access", "hex"]
        assert [(s["start"], kinds.index(s["kind"]), s["end"]) for s in found[i]["secrets"]] == sorted(wanted)


def test_mixed_languages_are_labelled_by_span(spark):
    english, german = "the cat and the dog went home with them", "der Hund und die Katze gehen nach Hause"
    greek = "το σπίτι είναι μεγάλο και ωραίο"
    texts = [english, german, greek] * 5 + [" ".join([english] * 3 + [german] * 4), *ODD_TEXTS]
    docs = documents(spark, texts, {i: ["en", "de", "el"][i % 3] for i in range(15)})
    found = by_id(language.identify(docs, language.learn(docs)))
    assert [found[i]["language"] for i in range(3)] == ["en", "de", "el"]
    spans = found[15]["spans"]
    assert [s["language"] for s in spans] == ["en", "de"] and found[15]["language"] == "de"
    assert abs(spans[1]["start"] - 3 * (len(english) + 1)) < 12
    und = {i - 16 for i, r in found.items() if r["language"] == language.UNDETERMINED}
    assert und == {0, 1, 2, 9} and language.identify(docs, language.learn(docs.limit(0))).count() == len(texts)


def test_letters_of_all_planes_have_a_language(spark):
    adlam, osage = "𞤢𞤣𞤤𞤢𞤥 𞤨𞤵𞤤𞤢𞤪", "𐓷𐓘𐓻𐓘𐓻𐓟"
    docs = documents(spark, ["the cat and the dog", adlam, osage, "𠀀𠀁𠀂", "😀 123"], {0: "en", 1: "ff"})
    found = by_id(language.identify(docs, language.learn(docs)))
    assert [found[i]["language"] for i in range(2)] == ["en", "ff"]
    assert [i for i, r in found.items() if r["language"] == language.UNDETERMINED] == [4]


def test_word_ids_equal_those_of_whole_texts():
    rng = random.Random(4)
    parts = list("aB's \n\t.,!é9Σσİ中ßſñ×²S") + ["  ", "<|endoftext|>", "\x1c", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    for name, spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        encoder = wordids.WordEncoder(vocabulary(name), keeps_spaces=spaces)
        assert encoder.encode(texts) == encoder._ids(texts) == encoder.encode(texts)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = packing.pack_documents(documents(spark, ODD_TEXTS * 3), vocabulary("word_bpe_49k.json"), 100).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    total = sum(r["length"] for r in rows)
    assert len(sequences) == math.ceil(total / 100) and {r["doc_id"] for r in rows} == set(range(33))


def test_exchanges_save_bins_where_best_fit_leaves_room():
    lengths = np.random.default_rng(1).integers(1000, 1700, 400)
    first = packing.best_fit(lengths, 4096)
    better = packing.improve(lengths, first, 4096)
    assert len(set(better)) < len(set(first)) and np.bincount(better, lengths).max() <= 4096


@pytest.mark.parametrize(("low", "high", "most"), [(900, 2000, 152), (700, 1500, 110)])
def test_exchanges_go_on_after_a_turn_that_empties_no_bin(low, high, most):
    lengths = np.random.default_rng(1).integers(low, high, 400)
    better = packing.improve(lengths, packing.best_fit(lengths, 4096), 4096)
    assert len(set(better)) <= most and np.bincount(better, lengths).max() <= 4096


def test_many_equal_short_pieces_are_packed_at_once():
    lengths = np.full(16_384, 40)
    bins = packing.improve(lengths, packing.best_fit(lengths, 4096), 4096)
    assert len(set(bins)) == -(-len(lengths) // (4096 // 40))


def test_token_files_give_back_what_was_written(spark):
    name = vocabulary("byte_bpe_50k.json")
    files = tokenfile.write_token_files(documents(spark, ODD_TEXTS).repartition(3), name)
    found, start = by_id(tokenfile.read_token_files(files)), 0
    encoder = wordids.WordEncoder(name, keeps_spaces=True)
    for i, ids in enumerate(encoder._ids([t or "" for t in ODD_TEXTS])):
        ids += b"\0\0\0\0"
        assert tuple(found[i])[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    with tokenfile.open_stored(files.first()["file"]) as file:
        first = files.first()["first_doc_id"]
        assert [k for k, _, ids in tokenfile.read_frames(file, {first}) if ids is not None] == [first]


def test_archives_give_back_every_page(spark):
    pages = ["x" * 200, None, "short", "short", "x" * 200, "é" * 99, "x" * 200]
    rows = [(i, None if i == 2 else f"http://example.com/{i} \n", h, "old") for i, h in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    found = by_id(warc.read_archives(warc.write_archives(docs)), "page_id")
    assert [found[i]["refers_to"] for i in range(7)] == [None, None, None, None, 0, None, 0]
    assert [found[i]["payload_bytes"] for i in range(7)] == [len((h or "").encode()) for h in pages]
    assert warc.write_archives(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.sample(words, n) for n in (14, 20, 40)]
    texts, leaked = list(ODD_TEXTS), set()
    for i, item in enumerate(items * 6):
        changed = list(item)
        for at in rng.sample(range(1, len(item) - 1), len(item) // 6):
            changed[at] = "other"
        leaked.add((len(texts), i % 3))
        texts.append(" ".join([*rng.sample(words, 30), *changed, *rng.sample(words, 30)]).title())
        texts.append(" ".join(rng.sample(words, 60)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = decontaminate.benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == leaked
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_those_without_spaces_are_found(spark):
    items = ["床前明月光疑是地上霜举头望明月低头思故乡", "สวัสดีครับวันนี้อากาศดีมาก", "Zebra crossing ahead", "東京", "!"]
    texts = [f"他说{items[0]}然后走了", f"เขาพูดว่า{items[1]}แล้วไป", "a zebra crossing, ahead: zebra crossing ahead", "私は東京へ行く"]
    others = ["ahead crossing zebra", "京東 zebra crossing", "今天天气很好我们去公园", *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.benchmark_overlaps(documents(spark, texts + others), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {(0, 0, 2), (1, 1, 9), (2, 2, 1), (3, 3, 2)}


@pytest.mark.parametrize("frequent", [1 << 17, 8])
def test_text_scores_are_probabilities_of_the_learned_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram, "_FREQUENT", frequent)
    monkeypatch.setattr(ngram, "_FREQUENT_PAIRS", frequent)
    texts = ["the cat sat", "the dog sat", "a cat ran", "the cat ran"] * 30 + ODD_TEXTS
    docs = documents(spark, texts)
    model = ngram.learn(docs)
    found = by_id(ngram.score(docs, model))
    counts = ngram.Counter(w for t in texts for w in ngram.tokens(t or ""))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = ngram.tokens(text or "")
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i]["n_tokens"] == found[i]["n_known"] == len(words) and abs(found[i]["base_score"] - base) < 1e-6
    assert found[0]["score"] > found[0]["base_score"]
    pairs, after = ngram.Counter(), ngram.Counter()
    for text in texts:
        words = ngram.tokens(text or "")
        pairs.update(zip([b"", *words], words, strict=False))
    for (before, _), n in pairs.items():
        after[before] += n

    def chance(before, word):
        bigram, unigram, uniform = model.weights[:, after[before].bit_length()]
        seen = pairs[before, word] / max(after[before], 1)
        return bigram * seen + unigram * counts[word] / total + uniform / (len(counts) + 1)

    for before in [*counts, b"never learned"]:
        assert abs(sum(chance(before, w) for w in [*counts, b"never learned"]) - 1) < 1e-6
    new = ["cat the never learned", "ran sat dog"]
    scored = by_id(ngram.score(documents(spark, new), model))
    for text, row in [*((t, found[i]) for i, t in enumerate(texts)), *((t, scored[i]) for i, t in enumerate(new))]:
        words = ngram.tokens(text or "")
        assert abs(row["score"] - sum(math.log10(chance(*p)) for p in zip([b"", *words], words, strict=False))) < 1e-6


def test_pairs_of_rare_words_count(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [f"{a} {b}" for a, b in zip(words[::2], words[1::2], strict=True)] * 4
    model = ngram.learn(documents(spark, texts))
    found = by_id(ngram.score(documents(spark, ["w2900 w2901", "w2900 w2903"]), model))
    assert found[0]["score"] > found[1]["score"] + 1
