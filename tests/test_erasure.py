"""Names of deleted players leave every stored table.  Players and shots are made up for the tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from salvo import catalog
from salvo.plans import jobs
from salvo.session import run_dir
from salvo.sources.logs import table_path
from tests import reference as R
from tests.test_cases import player, shot


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def stored_jobs(spark, make_log):
    """Ada left, her namesake stayed, and Bo left but came back."""
    root = run_dir(spark, "erasure")
    make_log([
        ("g:a", player("a", "Ada", True), 1, 1), ("g:b", player("b", "Ada", True), 2, 1), ("g:c", player("c", "Bo", False), 3, 1),
        ("g:a", player("a", "A:da:", True), 4, 20), ("g:a", None, 5, 90), ("g:c", None, 6, 90), ("g:c", player("c", "Bo", False), 7, 91),
        ("g:b", "{broken", 8, 95),
    ]).write.parquet(f"{root}/player_log")
    make_log([
        ("g:m", shot("g", "m", "a"), 10, 10), ("g:m", shot("g", "m", "c"), 11, 11), ("g:n", shot("g", "n", "b"), 12, 12),
        ("g:m", shot("g", "m", "a", False, 2, 3), 13, 30),
    ]).write.parquet(f"{root}/shot_log")
    logs = f"{root}/shot_log", f"{root}/player_log"
    jobs.raw_to_replays(spark, *logs, f"{root}/out")
    jobs.player_history_job(spark, logs[1], f"{root}/out")
    return logs, f"{root}/out"


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_erased_lines_equal_a_plain_scan(spark, data_root, name):
    folder = os.path.join(data_root, name)
    shots, players = (pq.read_table(table_path(folder, t)).to_pylist() for t in ("shot_log", "player_log"))
    newest = {k: max(v, key=lambda r: r[1])[2]["deleted"] for k, v in R.readable_players(players).items()}
    lines = R.enrich_asof(R.one_per_seq(shots), players)
    want = set()
    for r in R.one_per_seq(shots):
        if r["seq"] in lines:
            s, _ = R.decode_shot(r["value"])
            value = lines[r["seq"]][1]
            if newest[":".join("null" if s[c] is None else s[c] for c in ("game", "attacker"))]:
                value = ":".join([*value.split(":")[:3], "null"])
            want.add((r["key"], value, r["seq"], r["ts_ms"]))
    got = [tuple(r) for r in catalog.erase_deleted_players(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
