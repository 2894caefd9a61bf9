"""Data-quality jobs: list the records a stage cannot process, with a reason.

Instead of stopping on the first bad record, each stage's rejects become rows
that a job writes to a quarantine table, while the good records go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.operators.decode import decode_player_values, parse_line_values
from salvo.operators.enrich import judged_shots, rejects


def validate_shot_log(shot_log: DataFrame, player_log: DataFrame) -> DataFrame:
    """Shot records the enricher cannot process, with the first reason that applies (see ``enrich.judge``)."""
    return rejects(judged_shots(shot_log, player_log), shot_log)


def validate_player_log(player_log: DataFrame) -> DataFrame:
    """Player records with a value that cannot be decoded; deletes are never listed."""
    decoded = decode_player_values(player_log).select("key", "seq", "ts_ms", "value", "error")
    bad = decoded.dropDuplicates(["seq"]).filter(F.col("value").isNotNull() & F.col("error").isNotNull())
    return bad.select("key", "seq", "ts_ms", "value", F.col("error").alias("reason"))


def validate_shot_lines(lines: DataFrame) -> DataFrame:
    """Enriched lines rejected by the distribution or the replay stage, one row per (record, stage)."""
    parsed = parse_line_values(lines).dropDuplicates(["seq"])
    key_set, value_set = F.col("key").isNotNull(), F.col("value").isNotNull()
    n = F.col("n_parts")
    dist_reason = F.when(~key_set, F.lit("null_key")).when(value_set & (n < 3), F.lit("too_few_parts"))
    replay_reason = F.when(key_set & value_set & (n < 4), F.lit("too_few_parts")).when(
        key_set & value_set & F.col("x").isNull(), F.lit("bad_cell")
    )
    stages = F.array(
        F.struct(F.lit("distribution").alias("stage"), dist_reason.alias("reason")),
        F.struct(F.lit("replay").alias("stage"), replay_reason.alias("reason")),
    )
    rows = parsed.select("key", "seq", "ts_ms", "value", F.explode(stages).alias("s"))
    return rows.select("key", "seq", "ts_ms", "value", "s.stage", "s.reason").filter(
        F.col("reason").isNotNull()
    )


def rejected_lines(lines: DataFrame, stage: str) -> DataFrame:
    """Rejects of one stage (``distribution`` or ``replay``)."""
    return validate_shot_lines(lines).filter(F.col("stage") == stage)
