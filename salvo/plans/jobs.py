"""Batch jobs from raw logs to stored tables.

Each job reads its logs with explicit schemas, writes the good rows to its
output table and the rejects, with a reason, to quarantine tables, under a
folder given by the caller.  Chained jobs read back the table the previous
stage wrote, which cuts the lineage between stages exactly as the streaming
pipeline's intermediate log does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.operators.distribution import distribution_batch
from salvo.operators.enrich import judged_shots, lines_before_stop, rejects, strict_runs, to_lines, unless_rejected
from salvo.operators.players import HISTORY_COLUMNS, LATEST_PLAYER_COLUMNS, latest_players, player_history
from salvo.operators.replays import replay_batch
from salvo.operators.validate import rejected_lines, validate_player_log
from salvo.sources.logs import read_log


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shot_enricher(
    spark: SparkSession, shot_path: str, player_path: str, out_dir: str, *, reprocess: bool = False, strict: bool = False
) -> DataFrame:
    """Backfill the enriched shot log from the raw shot and player logs.

    By default each shot sees its player as of the shot's time, as the live
    enricher does.  With ``reprocess`` every player is loaded before the first
    shot, as after a reset: each shot sees today's player.  Writes
    ``enriched``, ``quarantine/shots`` and ``quarantine/players`` under
    ``out_dir`` and returns the stored enriched log.  A ``strict`` job
    fails at the first shot record it would quarantine, and names it.
    """
    shots = read_log(spark, shot_path)
    players = read_log(spark, player_path)
    judged = judged_shots(shots, players, snapshot=reprocess)
    if strict:
        return write_table(to_lines(unless_rejected(judged).filter("enriched")), f"{out_dir}/enriched")
    judged = write_table(judged, f"{out_dir}/judged")
    rejects(judged, shots).write.mode("overwrite").parquet(f"{out_dir}/quarantine/shots")
    validate_player_log(players).write.mode("overwrite").parquet(f"{out_dir}/quarantine/players")
    return write_table(to_lines(judged.filter("enriched")), f"{out_dir}/enriched")


def strict_enricher(spark: SparkSession, shot_path: str, player_path: str, out_dir: str) -> DataFrame:
    """Enrich game by game, each up to its first record that cannot be processed.

    Writes the lines before each stop to ``enriched`` and returns the stored account of all games (see ``strict_runs``).
    """
    judged = write_table(judged_shots(read_log(spark, shot_path), read_log(spark, player_path)), f"{out_dir}/judged")
    runs = write_table(strict_runs(judged), f"{out_dir}/runs")
    write_table(lines_before_stop(judged, runs), f"{out_dir}/enriched")
    return runs


def distribution_job(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Build the per-game distribution table from an enriched line log."""
    lines = read_log(spark, lines_path)
    rejected_lines(lines, "distribution").write.mode("overwrite").parquet(f"{out_dir}/quarantine/lines")
    return write_table(distribution_batch(lines), f"{out_dir}/distribution")


def replay_job(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Build the replay table, one row per match, from an enriched line log."""
    lines = read_log(spark, lines_path)
    rejected_lines(lines, "replay").write.mode("overwrite").parquet(f"{out_dir}/quarantine/lines")
    return write_table(replay_batch(lines), f"{out_dir}/replays")


def raw_to_distribution(spark: SparkSession, shot_path: str, player_path: str, out_dir: str) -> DataFrame:
    """Enrich the raw logs, store the enriched log, then build the distribution from it."""
    shot_enricher(spark, shot_path, player_path, out_dir)
    return distribution_job(spark, f"{out_dir}/enriched", out_dir)


def raw_to_replays(spark: SparkSession, shot_path: str, player_path: str, out_dir: str) -> DataFrame:
    """Enrich the raw logs, store the enriched log, then build the replays from it."""
    shot_enricher(spark, shot_path, player_path, out_dir)
    return replay_job(spark, f"{out_dir}/enriched", out_dir)


def players_job(spark: SparkSession, player_path: str, out_dir: str) -> DataFrame:
    """Write the current player table (and quarantine unreadable records)."""
    players = read_log(spark, player_path)
    validate_player_log(players).write.mode("overwrite").parquet(f"{out_dir}/quarantine/players")
    return write_table(latest_players(players).select(*LATEST_PLAYER_COLUMNS), f"{out_dir}/players")


def player_history_job(spark: SparkSession, player_path: str, out_dir: str) -> DataFrame:
    """Write the player version table with validity intervals."""
    players = read_log(spark, player_path)
    return write_table(player_history(players).select(*HISTORY_COLUMNS), f"{out_dir}/player_history")


def write_keyed_log(df: DataFrame, key: str, path: str) -> DataFrame:
    """Store a keyed changelog (``key``, ``seq``, JSON ``value``), partitioned for readers by key hash."""
    return write_table(df.repartition(F.col(key)).sortWithinPartitions(key, "seq"), path)
