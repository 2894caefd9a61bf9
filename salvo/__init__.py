"""salvo: Spark jobs over the event logs of a turn-based grid-shooting game.

Shots and player changes arrive as keyed logs (``key, value, seq, ts_ms``).
The package decodes them, enriches every shot with the player who fired it,
counts hits and misses per game and cell, assembles ordered match replays,
and keeps those results current from streams.  Every job is a function from
DataFrames to DataFrames, shared by batch and Structured Streaming runs.
"""

__all__ = ["schemas"]
