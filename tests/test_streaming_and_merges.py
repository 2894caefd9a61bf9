"""Streams over several micro-batches and restarts, and merges of increments, equal batch results."""

from __future__ import annotations

import json
import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salvo.operators import distribution, enrich
from salvo.operators.players import latest_players
from salvo.schemas import LOG_SCHEMA
from salvo.sources.tables import merge_into
from salvo.streaming import jobs as live

ARROW_LOG = pa.schema([("key", pa.string()), ("value", pa.string()), ("seq", pa.int64()), ("ts_ms", pa.int64())])


def write_chunks(folder, chunks):
    """Write each chunk of (key, value, seq, ts_ms) rows as its own file, in order."""
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(chunks):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.table({n: list(c) for n, c in zip(ARROW_LOG.names, cols)}, schema=ARROW_LOG)
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table, path)
        # The file source takes files in modification-time order; files written
        # within one millisecond would tie, so space them a second apart.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


# Made-up lines of two games; the last chunk re-delivers copies of earlier rows
# and holds a record whose seq is smaller than records already streamed.
LINES = [
    [("g1:m1", "ai:hit:0,0:Bot", 10, 10), ("g1:m1", "human:miss:1,1:Ada", 11, 11), ("g2:m1", "ai:miss:2,2:Bot", 12, 12)],
    [("g1:m2", "human:hit:3,3:Bo", 13, 13), (None, "ai:hit:0,0:x", 14, 14), ("g1:m1", "ai:x", 15, 15)],
    [("g1:m1", "ai:hit:0,0:Bot", 10, 10), ("g1:m1", "human:hit:4,4:Ada2", 9, 16), ("g2:m1", "ai:miss:2,2:Bot", 17, 17)],
]


def _rows(df, key):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def player(name, human=True):
    return json.dumps({"data": {"uuid": "p", "username": name, "human": human}})


def shot(attacker):
    return json.dumps({"data": {"game": "g", "attacker": attacker, "hit": True, "origin": {"x": 1, "y": 2}}})


def test_enricher_stream_matches_only_players_received_so_far(spark, tmp_path):
    shots_dir, players_dir = tmp_path / "shots", tmp_path / "players"
    # Batch 1: a shot before its player arrives; batch 2: the player (with an
    # earlier time) and a second shot; batch 3: a copy of the first shot.
    write_chunks(shots_dir, [[("g:m", shot("p"), 100, 50)], [("g:m", shot("p"), 101, 60)], [("g:m", shot("p"), 101, 60)]])
    write_chunks(players_dir, [[], [("g:p", player("Ada"), 1, 10)], []])
    root = str(tmp_path / "enricher")
    q = live.start_shot_enricher(
        spark, str(shots_dir), str(players_dir), root, available_now=True, source_options={"maxFilesPerTrigger": "1"}
    )
    live.run_to_end(q)
    got = [(r["seq"], r["value"]) for r in live.enriched_log(spark, root).collect()]
    assert got == [(101, "human:hit:1,2:Ada")]
    shots = spark.read.schema(LOG_SCHEMA).parquet(str(shots_dir))
    players = spark.read.schema(LOG_SCHEMA).parquet(str(players_dir))
    batch = sorted((r["seq"], r["value"]) for r in enrich.shot_lines_asof(shots, players).collect())
    assert batch == [(100, "human:hit:1,2:Ada"), (101, "human:hit:1,2:Ada")]


def test_live_feed_serves_every_subscriber(spark, tmp_path):
    src = tmp_path / "lines"
    write_chunks(src, LINES)
    root = str(tmp_path / "feed")
    live.subscribe(spark, root, "a")
    live.subscribe(spark, root, "b")
    live.run_to_end(live.start_live_feed(spark, str(src), root, available_now=True))
    a = sorted(r["value"] for r in live.feed(spark, root, "a").collect())
    b = sorted(r["value"] for r in live.feed(spark, root, "b").collect())
    distinct = {r[2]: r[1] for c in LINES for r in c if r[1] is not None}
    assert a == b == sorted(distinct.values())


def test_merge_rewrites_only_the_partitions_it_touches(spark, tmp_path):
    path = str(tmp_path / "table")

    def add(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    def merge(keys, tag):
        changes = spark.createDataFrame([(k, 1) for k in keys], "key string, n bigint")
        merge_into(path, changes, ["key"], add, tag, remember_all=True)

    def files():
        return {f for f in os.listdir(path) if f.startswith("bucket=") for f in os.listdir(f"{path}/{f}")}

    merge([None, *"abcdefghij"], "first")
    before = files()
    merge([None, "a", "new"], "second")
    merge(["a"], "first")
    assert before & files()
    got = {r["key"]: r["n"] for r in spark.read.parquet(path).collect()}
    assert got == dict.fromkeys("bcdefghij", 1) | {None: 2, "a": 2, "new": 1}


def test_merge_that_stopped_half_way_is_completed(spark, tmp_path):
    """The half-way state is made up by putting one partition back as it was before the merge."""
    root = tmp_path / "half"
    rows = spark.createDataFrame([(f"k{i}", 1) for i in range(40)], "key string, n bigint")

    def add(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    merge_into(str(root), rows, ["key"], add, "1", remember_all=False)
    bucket = next(f for f in root.iterdir() if f.name.startswith("bucket="))
    copy = tmp_path / "copy"
    shutil.copytree(bucket, copy)
    merge_into(str(root), rows, ["key"], add, "2", remember_all=False)
    shutil.rmtree(bucket)
    shutil.copytree(copy, bucket)
    spark.catalog.refreshByPath(str(root))
    merge_into(str(root), rows, ["key"], add, "2", remember_all=False)
    assert {r["n"] for r in spark.read.parquet(str(root)).collect()} == {2}


def test_live_feed_runs_before_anybody_subscribes(spark, tmp_path):
    src, root = tmp_path / "lines", str(tmp_path / "feed")
    write_chunks(src, LINES[:1])
    live.run_to_end(live.start_live_feed(spark, str(src), root, available_now=True))
    live.subscribe(spark, root, "late")
    write_chunks(src, LINES[:2])
    live.run_to_end(live.start_live_feed(spark, str(src), root, available_now=True))
    new = {r[1] for r in LINES[1]}
    assert {r["value"] for r in live.feed(spark, root, "late").collect()} == new
