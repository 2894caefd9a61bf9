"""Archives by day, playing sessions and open matches, against plain Python over the same logs."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salvo import catalog
from salvo.plans import archive
from salvo.session import run_dir
from salvo.sources.logs import read_log, table_path
from tests import reference as R

DAY, HOUR, MINUTE = 86_400_000, 3_600_000, 60_000


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _records(folder, name):
    return R.one_per_seq(pq.read_table(table_path(folder, name)).to_pylist())


def _turns(folder):
    """``(time, attacker)`` of the readable shots of each match, in order of time."""
    turns = defaultdict(list)
    for r in _records(folder, "shot_log"):
        if r["key"] is not None and r["value"] is not None:
            s, reason = R.decode_shot(r["value"])
            if reason is None and s["has_data"]:
                turns[r["key"]].append((r["ts_ms"], s["attacker"]))
    return {k: sorted(v, key=lambda t: t[0]) for k, v in turns.items()}


def _sessions(turns):
    found = set()
    for key, shots in turns.items():
        run = []
        for i, one in enumerate(shots):
            run.append(one)
            if i + 1 == len(shots) or shots[i + 1][0] - one[0] > 10 * MINUTE:
                found.add((key, run[0][0], one[0], len(run), len({a for _, a in run} - {None})))
                run = []
    return found


def test_sessions_equal_a_plain_scan(spark, folder):
    got = [tuple(r) for r in catalog.live_match_sessions(spark, folder).collect()]
    want = _sessions(_turns(folder))
    assert want and len(got) == len(want) and set(got) == want


def test_open_matches_equal_a_plain_count(spark, folder):
    games, hours = defaultdict(list), set()
    for key, shots in _turns(folder).items():
        game = key.split(":")[0]
        games[game].append((shots[0][0], shots[-1][0]))
        hours |= {(game, t // HOUR * HOUR) for t, _ in shots}
    want = set()
    for game, hour in hours:
        near = [(a, b) for a, b in games[game] if a < hour + HOUR and b >= hour]
        moments = {max(a, hour) for a, _ in near}
        peak, at = max((sum(a <= t <= b for a, b in near), -t) for t in moments)
        want.add((game, hour, sum(a >= hour for a, _ in near), peak, -at))
    got = [tuple(r) for r in catalog.match_load(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_the_manifest_accounts_for_every_record(spark, folder):
    want = set()
    for name in ("shot_log", "player_log", "shot_lines"):
        days = defaultdict(list)
        for r in _records(folder, name):
            days[r["ts_ms"] // DAY * DAY].append(r)
        for day, rows in days.items():
            values = [r["value"] for r in rows if r["value"] is not None]
            seqs = [r["seq"] for r in rows]
            keys = {r["key"] for r in rows} - {None}
            size = sum(len(v.encode()) for v in values)
            want.add((name, day, len(rows), len(keys), len(rows) - len(values), size, min(seqs), max(seqs)))
    got = [tuple(r) for r in catalog.archive_logs(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_archiving_again_adds_only_new_records(spark, folder):
    log, root = read_log(spark, table_path(folder, "player_log")), run_dir(spark, "archive")
    early = log.filter(F.col("seq") % 3 > 0)
    assert archive.archive_log(spark, early, root)
    assert archive.archive_log(spark, early, root) == []
    late = {r["ts_ms"] // DAY * DAY for r in _records(folder, "player_log") if r["seq"] % 3 == 0}
    assert set(archive.archive_log(spark, log, root)) == late
    archive.check_archive(spark, root)
    back = spark.read.parquet(f"{root}/records").select("key", "value", "seq", "ts_ms")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == sorted(
        (tuple(r[c] for c in ("key", "value", "seq", "ts_ms")) for r in _records(folder, "player_log")), key=lambda r: r[2]
    )


def test_a_damaged_archive_is_noticed(spark, make_log):
    root = run_dir(spark, "archive")
    archive.archive_log(spark, make_log([("k", "v", 1, 5), ("k", None, 2, DAY)]), root)
    other = make_log([("k", "w", 1, 5)]).withColumn("day_start_ms", F.lit(0))
    other.write.mode("append").partitionBy("day_start_ms").parquet(f"{root}/records")
    with pytest.raises(ValueError, match=r"\[0\]"):
        archive.check_archive(spark, root)
