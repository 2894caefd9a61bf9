"""Running values of hot keys, reads at past moments, strict runs and live activity, against plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from salvo import catalog
from salvo.operators import enrich
from salvo.operators.enrich import match_asof
from salvo.operators.running import numbered, running
from salvo.plans import jobs
from salvo.sources.logs import table_path
from salvo.streaming import jobs as live
from tests import reference as R
from tests.test_streaming_and_merges import player, shot, write_chunks


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


@pytest.mark.parametrize("hot_rows", [10, 10_000])
def test_running_values_equal_a_plain_scan(spark, hot_rows):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), rng.randrange(50), i, rng.choice([None, i]), rng.randrange(5)) for i in range(400)]
    events = spark.createDataFrame([(*r, r[4]) for r in rows], "k string, t long, i long, v long, n long, m long")
    got = running(events, "k", ["t", "i"], last=("v",), total=("n",), most=("m",), hot_rows=hot_rows, slices=7)
    state, want = {}, {}
    for k, _, i, v, n in sorted(rows, key=lambda r: (r[1], r[2])):
        last, total, most = state.get(k, (None, 0, 0))
        state[k] = want[i] = (last if v is None else v, total + n, max(most, n))
    assert {r["i"]: (r["v"], r["n"], r["m"]) for r in got.collect()} == want


@pytest.mark.parametrize("hot_rows", [10, 10_000])
def test_copies_of_an_event_are_kept_once(spark, hot_rows):
    rows = [("a", t, i, t) for i, t in enumerate([3, 1, 2] * 20)]
    events = spark.createDataFrame(rows * 2 + rows[:7], "k string, t long, i long, v long")
    got = running(events, "k", ["t", "i"], last=("v",), distinct=True, hot_rows=hot_rows, slices=3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_numbering_equals_the_sorted_order(spark):
    rows = spark.range(3000).selectExpr("(id * 7919) % 3001 * 1000003 as s")
    got = sorted((r["s"], r["place"]) for r in numbered(rows, "s", "place", hot_rows=10, slices=16).collect())
    assert [place for _, place in got] == list(range(3000))


def test_a_player_with_many_versions_is_cut_into_slices(spark):
    rng = random.Random(2)
    log = [(rng.randrange(900), seq, rng.random() < 0.2) for seq in range(2000)]
    names = [("g:p", t, s, gone, None, str(s), True, True, None) for t, s, gone in log]
    fields = "key string, ts_ms long, seq long, deleted boolean, uuid string, username string, human boolean, has_data boolean, error string"
    shots = [(i, rng.randrange(-5, 1000), rng.choice(["g:p", "g:p", "g:q", None])) for i in range(3000)]
    found = match_asof(
        spark.createDataFrame(shots, "seq long, ts_ms long, player_key string"), None,
        players=spark.createDataFrame(names, fields), hot_rows=500, slices=9,
    )
    best = {t: max(r[:2] for r in log if r[0] <= t)[1] for t in range(min(r[0] for r in log), 1000)}
    want = {i: str(best[t]) if key == "g:p" and t in best else None for i, t, key in shots}
    assert {r["seq"]: r["p_username"] for r in found.collect()} == want


def test_looking_up_players_needs_no_shuffle_of_its_own_for_copies(spark, monkeypatch):
    written = []
    monkeypatch.setattr(enrich, "stored", lambda df, name: written.append(df) or df)
    log = spark.createDataFrame([], "key string, value string, seq long, ts_ms long")
    enrich.enrich_shots_asof(log, log)
    assert "Aggregate" not in written[0]._jdf.queryExecution().analyzed().toString()


def test_requests_see_the_tables_of_their_moment(spark, folder):
    lines = R.one_per_seq(_rows(folder, "shot_lines"))
    want = set()
    for q in _rows(folder, "replay_requests"):
        at = q["requested_at"].timestamp() * 1000
        seen = [r for r in lines if r["ts_ms"] <= at]
        matches, counts = R.replays(seen), defaultdict(int)
        for r in seen:
            counts[r["key"]] += r["key"] in matches and bool(R.replays([r]))
        if q["endpoint"] == "/replays":
            n = 12 if q["count"] is None else max(q["count"], 0)
            first = sorted(matches, key=lambda k: k.encode())[:n]
            want |= {(q["request_id"], k, rank, counts[k]) for rank, k in enumerate(first, 1)}
        elif q["endpoint"] == "/replays/{user}" and q["user_name"] is not None:
            want |= {(q["request_id"], k, None, counts[k]) for k, m in matches.items() if q["user_name"] in m[1:]}
        elif q["endpoint"] == "/shot-distribution":
            games = {g: sum(map(sum, cells.values())) for g, cells in R.distribution(seen).items()}
            want |= {(q["request_id"], g, None, n) for g, n in games.items()}
    got = [(r["request_id"], r["item"], r["rank"], r["shots"]) for r in catalog.serve_requests_live(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def _reasons(folder):
    """Per shot record with a key and a value, in order of seq: key, reason and whether it is enriched."""
    shots, players = R.one_per_seq(_rows(folder, "shot_log")), R.readable_players(_rows(folder, "player_log"))
    lines = R.enrich_asof(shots, _rows(folder, "player_log"))
    for r in sorted(shots, key=lambda r: r["seq"]):
        if r["key"] is None or r["value"] is None:
            continue
        s, reason = R.decode_shot(r["value"])
        if reason is None and not s["has_data"]:
            reason = "no_data"
        if reason is None:
            key = ":".join("null" if s[c] is None else s[c] for c in ("game", "attacker"))
            known = [v for v in players.get(key, []) if v[0] <= r["ts_ms"]]
            p = max(known, key=lambda v: v[:2])[2] if known else {"deleted": True}
            if not p["deleted"]:
                checks = {"no_hit": s["hit"] is None, "no_origin": not s["has_origin"]}
                checks |= {"no_player_data": not p["has_data"], "no_human": p["human"] is None}
                reason = next((name for name, bad in checks.items() if bad), None)
        yield r["seq"], r["key"], reason, r["seq"] in lines


def test_strict_runs_stop_at_each_games_first_bad_record(spark, folder):
    runs, rejected = {}, {}
    for seq, key, reason, enriched in _reasons(folder):
        if reason:
            rejected[seq] = reason
        run = runs.setdefault(key.split(":", 1)[0], [0, 0, None, None])
        if run[2] is None:
            if reason:
                run[2:] = seq, reason
            else:
                run[0], run[1] = run[0] + 1, run[1] + enriched
    got = {r["game"]: [r["processed"], r["enriched"], r["stop_seq"], r["stop_reason"]] for r in catalog.strict_enricher_runs(spark, folder).collect()}
    assert got == runs
    assert {r["seq"]: r["reason"] for r in catalog.validate_shot_log(spark, folder).collect()} == rejected


def test_strict_job_fails_and_names_the_record(spark, tmp_path, make_log):
    """The unreadable record is made up for the test."""
    make_log([("g:p", player("Ada"), 1, 1)]).write.parquet(str(tmp_path / "players"))
    make_log([("g:m", shot("p"), 2, 2)]).write.parquet(str(tmp_path / "good"))
    make_log([("g:m", shot("p"), 2, 2), ("g:m", "{", 77, 3)]).write.parquet(str(tmp_path / "bad"))
    players = str(tmp_path / "players")
    assert jobs.shot_enricher(spark, str(tmp_path / "good"), players, str(tmp_path / "a"), strict=True).count() == 1
    with pytest.raises(PySparkException, match="seq=77 key=g:m rejected: malformed_json"):
        jobs.shot_enricher(spark, str(tmp_path / "bad"), players, str(tmp_path / "b"), strict=True)


def test_enricher_remembers_players_across_a_restart(spark, tmp_path):
    shots, players, root = tmp_path / "shots", tmp_path / "players", str(tmp_path / "enricher")
    hour = 3_600_000
    known = [[("g:p", player("Ada"), 1, 1), ("g:p", player("Bo"), 2, 30 * hour)], [("g:p", None, 3, 60 * hour)]]
    fired = [[("g:m", shot("p"), 10, 5)], [("g:m", shot("p"), 10 + n, t) for n, t in enumerate((7, 31 * hour, 61 * hour), 1)]]
    for n in (1, 2):
        write_chunks(players, known[:n])
        write_chunks(shots, fired[:n])
        live.run_to_end(live.start_shot_enricher(spark, str(shots), str(players), root, available_now=True))
    got = {r["seq"]: r["value"].rsplit(":", 1)[1] for r in live.enriched_log(spark, root).collect()}
    assert got == {10: "Ada", 11: "Ada", 12: "Bo"}
