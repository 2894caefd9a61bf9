"""Collects the reference SQL (DuckDB dialect) that sits beside each job's code."""

from __future__ import annotations

from salvo.operators.audit import DUPLICATE_DELIVERIES_SQL, LATE_RECORDS_SQL
from salvo.operators.distribution import CELL_COUNTS_SQL, GAME_TOTALS_SQL, OFF_GRID_CELLS_SQL


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL over views named after the log tables."""
    return {
        "cell_counts": CELL_COUNTS_SQL,
        "game_totals": GAME_TOTALS_SQL,
        "off_grid_cells": OFF_GRID_CELLS_SQL,
        "late_records": LATE_RECORDS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    }
