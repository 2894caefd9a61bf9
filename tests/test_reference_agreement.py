"""Spark jobs against the plain-Python statements in ``reference.py``, on whole tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from salvo.operators import audit, decode, distribution, enrich
from salvo.sources.logs import read_log, table_path
from tests import reference as R

FOLDERS = ["odd", "sf0.001"]


def _rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_decode_errors_match(spark, folder):
    got = {
        r["seq"]: r["error"]
        for r in decode.decode_shots(read_log(spark, table_path(folder, "shot_log"))).select("seq", "error").collect()
    }
    want = {}
    for r in R.one_per_seq(_rows(folder, "shot_log")):
        if r["value"] is not None:
            want[r["seq"]] = R.decode_shot(r["value"])[1]
    assert got == want


def test_decoded_fields_match(spark, folder):
    cols = ["seq", "envelope_ts", "game", "attacker", "score_delta", "hit", "x", "y", "has_data", "has_origin"]
    got = {
        r["seq"]: tuple(r[c] for c in cols[1:])
        for r in decode.decode_shots(read_log(spark, table_path(folder, "shot_log"))).select(*cols).collect()
    }
    for r in R.one_per_seq(_rows(folder, "shot_log")):
        if r["value"] is None:
            continue
        fields, err = R.decode_shot(r["value"])
        if err is None:
            assert got[r["seq"]] == tuple(fields[c] for c in cols[1:]), r["value"]


def test_enriched_lines_match(spark, folder):
    shots = read_log(spark, table_path(folder, "shot_log"))
    players = read_log(spark, table_path(folder, "player_log"))
    got = {r["seq"]: (r["key"], r["value"], r["ts_ms"]) for r in enrich.shot_lines_asof(shots, players).collect()}
    assert got == R.enrich_asof(_rows(folder, "shot_log"), _rows(folder, "player_log"))


def test_distribution_matches(spark, folder):
    lines = read_log(spark, table_path(folder, "shot_lines"))
    got = {
        r["game"]: {c: tuple(v) for c, v in r["cells"].items()}
        for r in distribution.distribution_batch(lines).collect()
    }
    assert got == R.distribution(_rows(folder, "shot_lines"))


def test_late_records_match(spark, folder):
    logs = {n: read_log(spark, table_path(folder, n)) for n in ("shot_log", "player_log", "shot_lines")}
    got = {
        (r["log"], r["seq"]): (r["key"], r["ts_ms"], r["lateness_ms"])
        for r in audit.late_records(logs, chunks=7).collect()
    }
    want = {}
    for n in logs:
        for seq, v in R.late_records(_rows(folder, n)).items():
            want[(n, seq)] = v
    assert got == want


def test_history_ends_at_batch(spark, folder):
    """The last history row of each game equals that game's distribution."""
    lines = read_log(spark, table_path(folder, "shot_lines"))
    hist = distribution.distribution_history(lines).collect()
    last = {}
    for r in hist:
        k = (r["ts_ms"], r["key"], r["seq"])
        if r["game"] not in last or k > last[r["game"]][0]:
            last[r["game"]] = (k, {c: tuple(v) for c, v in r["cells"].items()})
    assert {g: v[1] for g, v in last.items()} == R.distribution(_rows(folder, "shot_lines"))


@pytest.mark.parametrize("slice_ms", [1, 90_000_000])
def test_history_is_right_after_every_record(spark, data_root, slice_ms):
    lines = read_log(spark, table_path(os.path.join(data_root, "sf0.001"), "shot_lines")).filter("seq % 5 = 0")
    rows = sorted((r.asDict() for r in lines.collect() if r["key"]), key=lambda r: (r["ts_ms"], r["key"], r["seq"]))
    got = {r["seq"]: (r["game"], r["cells"]) for r in distribution.distribution_history(lines, slice_ms).collect()}
    assert len(got) > 100
    counts = {}
    for r in R.one_per_seq(rows):
        for game, cells in R.distribution([r]).items():
            seen = counts.setdefault(game, {})
            for cell, added in cells.items():
                seen[cell] = tuple(a + b for a, b in zip(seen.get(cell, (0, 0, 0, 0)), added, strict=True))
            assert got.pop(r["seq"]) == (game, seen)
    assert not got


def test_counts_sum_to_accepted_records(spark, folder):
    lines = read_log(spark, table_path(folder, "shot_lines"))
    totals = distribution.game_totals(distribution.cell_counts(lines)).collect()
    accepted = distribution.distribution_records(lines).count()
    assert sum(r["ai_miss"] + r["ai_hit"] + r["human_miss"] + r["human_hit"] for r in totals) == accepted
