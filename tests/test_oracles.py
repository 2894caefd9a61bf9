"""Jobs with flat results against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from salvo import catalog
from salvo.oracles import oracle_statements
from salvo.sources.logs import table_path

JOBS = {
    "cell_counts": catalog.cell_counts,
    "game_totals": catalog.game_totals,
    "off_grid_cells": catalog.off_grid_cells,
    "late_records": catalog.late_records,
    "duplicate_deliveries": catalog.duplicate_deliveries,
}


def _norm(rows):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    for table in ("shot_log", "player_log", "shot_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    df = JOBS[name](spark, folder)
    sql = oracle_statements()[name]
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _norm(got) == _norm(want)
