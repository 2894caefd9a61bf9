"""Values of whole jobs over the logs, against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salvo import catalog
from salvo.operators import decode
from salvo.sources.logs import table_path
from tests import reference as R


@pytest.fixture(params=["odd", "sf0.001"], scope="module")
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def logs(folder):
    names = ("shot_log", "player_log", "shot_lines")
    return {n: R.one_per_seq(pq.read_table(table_path(folder, n)).to_pylist()) for n in names}


def _today(players):
    """The current readable version of each player that exists."""
    latest = {key: max(versions, key=lambda v: v[1]) for key, versions in R.readable_players(players).items()}
    return {key: (ts, seq, p) for key, (ts, seq, p) in latest.items() if not p["deleted"]}


def _shot_keys(shots):
    for r in shots:
        if r["key"] is not None and r["value"] is not None:
            s, error = R.decode_shot(r["value"])
            if not error and s["has_data"]:
                yield r, s, ":".join("null" if s[c] is None else s[c] for c in ("game", "attacker"))


def _snapshot(logs):
    """seq -> line of each shot with today's player."""
    players = _today(logs["player_log"])
    for r, s, key in _shot_keys(logs["shot_log"]):
        p = players.get(key, (0, 0, {"has_data": False, "human": None}))[2]
        if s["hit"] is not None and s["has_origin"] and p["has_data"] and p["human"] is not None:
            cell = "null" if s["x"] is None or s["y"] is None else f"{s['x']},{s['y']}"
            yield r["seq"], (r["key"], not p["human"], s["hit"], cell, p["username"])


def _cells(df):
    return {r["game"]: {c: tuple(v) for c, v in r["cells"].items()} for r in df.collect()}


def _replays(df):
    return {r["key"]: ([tuple(t) for t in r["shots"]], r["ai_name"], r["human_name"]) for r in df.collect()}


def _line_rows(logs):
    lines = R.enrich_asof(logs["shot_log"], logs["player_log"])
    return [{"key": k, "value": v, "seq": s, "ts_ms": t} for s, (k, v, t) in lines.items()]


def test_players_are_decoded_and_exported(spark, folder, logs):
    rows = {r["seq"]: r for r in catalog.decode_players(spark, folder).collect()}
    exported = {r["seq"]: r["value"] for r in catalog.export_player_envelopes(spark, folder).collect()}
    assert len(rows) == len(logs["player_log"])
    for r in logs["player_log"]:
        want, error = R.decode_player(r["value"])
        got = rows[r["seq"]]
        assert (got["deleted"], got["error"]) == (r["value"] is None, error)
        if error is None:
            assert {c: got[c] for c in want} == want
            assert R.decode_player(exported[r["seq"]]) == (want, None)


def test_key_mismatches(spark, folder, logs):
    want = set()
    for key, versions in R.readable_players(logs["player_log"]).items():
        own = key.split(":", 1)[1] if key and ":" in key else None
        want |= {seq for _, seq, p in versions if not p["deleted"] and (p["uuid"] is None or p["uuid"] != own)}
    assert {r["seq"] for r in catalog.player_key_mismatch(spark, folder).collect()} == want


def test_hits_and_misses_of_todays_players(spark, folder, logs):
    want = Counter()
    for _, (key, ai, hit, cell, _) in _snapshot(logs):
        want[key.split(":", 1)[0], cell, (0 if ai else 2) + hit] += 1
    got = {
        (r["game"], r["cell"], i): n
        for r in catalog.hit_miss_by_cell(spark, folder).collect() for i, n in enumerate(list(r)[2:]) if n
    }
    assert got == want


def test_snapshot_differences(spark, folder, logs):
    today = {seq: (ai, name) for seq, (_, ai, _, _, name) in _snapshot(logs)}
    then, players = {}, R.readable_players(logs["player_log"])
    lines = R.enrich_asof(logs["shot_log"], logs["player_log"])
    for r, _, key in _shot_keys(logs["shot_log"]):
        if r["seq"] in lines:
            p = max((v for v in players[key] if v[0] <= r["ts_ms"]), key=lambda v: v[:2])[2]
            then[r["seq"]] = (not p["human"], p["username"])
    want = {seq: (today.get(seq), then.get(seq)) for seq in today.keys() | then.keys() if today.get(seq) != then.get(seq)}
    got = {
        r["seq"]: (
            (r["snapshot_ai"], r["snapshot_username"]) if r["in_snapshot"] else None,
            (r["asof_ai"], r["asof_username"]) if r["in_asof"] else None,
        )
        for r in catalog.snapshot_vs_asof(spark, folder).collect()
    }
    assert got == want


def test_matches_with_two_humans(spark, folder, logs):
    lines, humans = R.enrich_asof(logs["shot_log"], logs["player_log"]), defaultdict(set)
    for r, _, key in _shot_keys(logs["shot_log"]):
        if r["seq"] in lines and lines[r["seq"]][1].startswith("human"):
            humans[r["key"]].add(key)
    got = {r["key"]: r["human_players"] for r in catalog.matches_with_two_humans(spark, folder).collect()}
    assert got == {k: len(p) for k, p in humans.items() if len(p) > 1}


def test_raw_logs_give_distributions_and_replays(spark, folder, logs):
    lines = _line_rows(logs)
    assert _cells(catalog.raw_to_distribution(spark, folder)) == R.distribution(lines)
    assert _replays(catalog.raw_to_replays(spark, folder)) == R.replays(lines)


def test_chained_streams_give_distributions_and_replays(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    logs = {n: pq.read_table(table_path(folder, n)).to_pylist() for n in ("shot_log", "player_log")}
    lines = _line_rows(logs)
    assert _cells(catalog.live_distribution_from_raw(spark, folder)) == R.distribution(lines)
    assert _replays(catalog.live_replays_from_raw(spark, folder)) == R.replays(lines)


def test_current_players_from_a_stream(spark, folder, logs):
    got = {r["key"]: (r["ts_ms"], r["seq"], r["uuid"], r["username"], r["human"]) for r in catalog.stream_latest_players(spark, folder).collect()}
    assert got == {k: (ts, seq, p["uuid"], p["username"], p["human"]) for k, (ts, seq, p) in _today(logs["player_log"]).items()}


def test_distribution_at_a_moment_and_as_a_document(spark, folder, logs):
    times = sorted(r["ts_ms"] for r in logs["shot_lines"])
    at = times[len(times) // 3]
    seen = [r for r in logs["shot_lines"] if r["ts_ms"] <= at]
    assert _cells(catalog.distribution_as_of(spark, folder, at)) == R.distribution(seen)
    names = ("ai_miss", "ai_hit", "human_miss", "human_hit")
    whole = {g: {c: dict(zip(names, n, strict=True)) for c, n in cells.items()} for g, cells in R.distribution(logs["shot_lines"]).items()}
    assert [json.loads(r["body"]) for r in catalog.shot_distribution_document(spark, folder).collect()] == [whole]


def test_of_a_repeated_name_the_last_value_counts(spark, make_log):
    log = make_log([("g:m", '{"ts":1,"ts":2,"data":{"hit":true,"hit":false,"z":1,"z":2}}', 1, 1)])
    row = decode.decode_shots(log).first()
    assert (row["error"], row["envelope_ts"], row["hit"], row["unknown"]) == (None, 2, False, {"data.z": "2"})
