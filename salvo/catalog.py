"""Every job of the package as a function of a session and a folder of logs.

The folder holds the logs as ``shot_log.parquet``, ``player_log.parquet``,
``shot_lines.parquet`` and ``replay_requests.parquet``.  Jobs that store
tables write them under a fresh folder in the cluster's checkpoint folder
and return the stored table; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.operators import audit, decode, distribution, enrich, export, players, replays, reports, validate
from salvo.plans import archive, erasure, jobs, past_serving, serving
from salvo.plans.activity import current_activity
from salvo.plans.increments import current_distribution, current_players, current_replays
from salvo.plans.sessions import current_sessions
from salvo.session import run_dir
from salvo.sources.logs import read_log, read_requests, table_path
from salvo.streaming import jobs as live

SHOTS, PLAYERS, LINES, REQUESTS = "shot_log", "player_log", "shot_lines", "replay_requests"


def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_log(spark, table_path(folder, name))


# Decoding and export -------------------------------------------------------


def decode_shots(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_shots(_log(spark, folder, SHOTS))


def decode_players(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_players(_log(spark, folder, PLAYERS))


def parse_shot_lines(spark: SparkSession, folder: str) -> DataFrame:
    return decode.parse_shot_lines(_log(spark, folder, LINES))


def export_shot_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return export.export_shot_envelopes(decode.decode_shots(_log(spark, folder, SHOTS)))


def export_player_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return export.export_player_envelopes(decode.decode_players(_log(spark, folder, PLAYERS)))


# Validation (quarantine tables) --------------------------------------------


def _quarantined(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    return jobs.write_table(df, f"{run_dir(spark, job)}/quarantine")


def validate_shot_log(spark: SparkSession, folder: str) -> DataFrame:
    rejects = validate.validate_shot_log(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))
    return _quarantined(spark, rejects, "validate_shot_log")


def validate_player_log(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantined(spark, validate.validate_player_log(_log(spark, folder, PLAYERS)), "validate_player_log")


def validate_shot_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantined(spark, validate.validate_shot_lines(_log(spark, folder, LINES)), "validate_shot_lines")


# Enrichment ----------------------------------------------------------------


def _paths(folder: str) -> tuple[str, str]:
    return table_path(folder, SHOTS), table_path(folder, PLAYERS)


def shot_enricher_batch(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.shot_enricher(spark, *_paths(folder), run_dir(spark, "shot_enricher"))


def shot_enricher_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.shot_enricher(spark, *_paths(folder), run_dir(spark, "shot_enricher_reprocess"), reprocess=True)


def strict_enricher_runs(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.strict_enricher(spark, *_paths(folder), run_dir(spark, "strict_enricher"))


def enrich_shots_asof(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_shots_asof(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS)).select(
        *enrich.ENRICHED_COLUMNS
    )


def enrich_shots_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_shots_snapshot(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS)).select(
        *enrich.ENRICHED_COLUMNS
    )


def unmatched_shots(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.unmatched_shots(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def snapshot_vs_asof(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.snapshot_vs_asof(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def matches_with_two_humans(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.matches_with_two_humans(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def hit_miss_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.hit_miss_by_cell(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def raw_to_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_to_distribution(spark, *_paths(folder), run_dir(spark, "raw_to_distribution"))


def raw_to_replays(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_to_replays(spark, *_paths(folder), run_dir(spark, "raw_to_replays"))


# Players -------------------------------------------------------------------


def latest_players(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.players_job(spark, table_path(folder, PLAYERS), run_dir(spark, "latest_players"))


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.player_history_job(spark, table_path(folder, PLAYERS), run_dir(spark, "player_history"))


def player_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_key_mismatch(_log(spark, folder, PLAYERS))


# Distribution --------------------------------------------------------------


def distribution_batch(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.distribution_job(spark, table_path(folder, LINES), run_dir(spark, "distribution"))


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.cell_counts(_log(spark, folder, LINES))


def game_totals(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.game_totals(distribution.cell_counts(_log(spark, folder, LINES)))


def off_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.off_grid_cells(distribution.cell_counts(_log(spark, folder, LINES)))


def shot_distribution_document(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.distribution_document(distribution.distribution_batch(_log(spark, folder, LINES)))


def distribution_history(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.distribution_history(_log(spark, folder, LINES))


def distribution_changelog(spark: SparkSession, folder: str) -> DataFrame:
    changelog = distribution.distribution_changelog(_log(spark, folder, LINES))
    return jobs.write_keyed_log(changelog, "game", f"{run_dir(spark, 'distribution_changelog')}/changelog")


def midpoint_ms(lines: DataFrame) -> int | None:
    """The middle of a log's time range, a sample moment for point-in-time reads."""
    row = lines.agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return (int(row["lo"]) + int(row["hi"])) // 2


def distribution_as_of(spark: SparkSession, folder: str, t_ms: int | None = None) -> DataFrame:
    """The distribution at ``t_ms``; by default at the middle of the log's time range."""
    lines = _log(spark, folder, LINES)
    if t_ms is None:
        t_ms = midpoint_ms(lines)
    if t_ms is None:
        return distribution.distribution_batch(lines.limit(0))
    return distribution.distribution_as_of(lines, t_ms)


# Replays -------------------------------------------------------------------


def replay_batch(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replay_job(spark, table_path(folder, LINES), run_dir(spark, "replays"))


def list_replays(spark: SparkSession, folder: str, count: int | None = None) -> DataFrame:
    return replays.first_replays(_log(spark, folder, LINES), count)


def replays_for_user(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Replays of ``user``; by default of the human (else AI) name on the first replay by key."""
    lines = _log(spark, folder, LINES)
    if user is None:
        first = replays.first_replays(lines, 1).select(F.coalesce("human_name", "ai_name")).first()
        user = first[0] if first else None
    return replays.user_replays(lines, user)


def replay_name_index(spark: SparkSession, folder: str) -> DataFrame:
    index = replays.replay_name_index(replays.replay_batch(_log(spark, folder, LINES)))
    root = run_dir(spark, "replay_name_index")
    replays.write_name_index(index, f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    return replays.replay_history(_log(spark, folder, LINES))


def replay_changelog(spark: SparkSession, folder: str) -> DataFrame:
    changelog = replays.replay_changelog(_log(spark, folder, LINES))
    return jobs.write_keyed_log(changelog, "key", f"{run_dir(spark, 'replay_changelog')}/changelog")


def serve_replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    lines = _log(spark, folder, LINES)
    requests = read_requests(spark, table_path(folder, REQUESTS))
    return serving.serve_requests(requests, replays.replay_batch(lines), distribution.distribution_batch(lines))


def serve_requests_live(spark: SparkSession, folder: str) -> DataFrame:
    lines, root = _log(spark, folder, LINES), run_dir(spark, "serve_requests_live")
    matches = jobs.write_table(past_serving.match_history(lines), f"{root}/matches")
    games = jobs.write_table(past_serving.game_history(lines), f"{root}/games")
    return past_serving.serve_requests_live(read_requests(spark, table_path(folder, REQUESTS)), matches, games)


# Game reports --------------------------------------------------------------


def unmatched_players_by_game(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_players_by_game(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def reconcile_stages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconcile_stages(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def player_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.player_leaderboard(_log(spark, folder, SHOTS), _log(spark, folder, PLAYERS))


def targeting_habits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.targeting_habits(_log(spark, folder, LINES))


def match_load(spark: SparkSession, folder: str) -> DataFrame:
    return reports.match_load(_log(spark, folder, SHOTS))


def erase_deleted_players(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched log, the replays and the player versions, then remove deleted players' names from them."""
    root = run_dir(spark, "erase_deleted_players")
    jobs.raw_to_replays(spark, *_paths(folder), root)
    jobs.player_history_job(spark, table_path(folder, PLAYERS), root)
    return erasure.erase_deleted_players(spark, *_paths(folder), root)


# Log audits ----------------------------------------------------------------


def _all_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _log(spark, folder, name) for name in (SHOTS, PLAYERS, LINES)}


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_records(_all_logs(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_deliveries(_all_logs(spark, folder))


def archive_logs(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_logs(spark, _all_logs(spark, folder), run_dir(spark, "archive_logs"))


# Streams (each run drains the logs once with an availableNow trigger) -------


def shot_enricher_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "shot_enricher_stream")
    live.run_to_end(live.start_shot_enricher(spark, *_paths(folder), root, available_now=True))
    return live.enriched_log(spark, root)


def distribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "distribution_stream")
    live.run_to_end(live.start_distribution_stream(spark, table_path(folder, LINES), root, available_now=True))
    return current_distribution(spark, root)


def replay_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "replay_stream")
    live.run_to_end(live.start_replay_stream(spark, table_path(folder, LINES), root, available_now=True))
    return current_replays(spark, root)


def stream_latest_players(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "stream_latest_players")
    live.run_to_end(live.start_player_stream(spark, table_path(folder, PLAYERS), root, available_now=True))
    return current_players(spark, root)


def live_player_activity(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "live_player_activity")
    live.run_to_end(live.start_activity_stream(spark, table_path(folder, SHOTS), root, available_now=True))
    return current_activity(spark, root)


def live_match_sessions(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "live_match_sessions")
    live.run_to_end(live.start_session_stream(spark, table_path(folder, SHOTS), root, available_now=True))
    return current_sessions(spark, root)


def live_shot_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed two subscribers from one stream and return what the first received."""
    root = run_dir(spark, "live_shot_feed")
    live.subscribe(spark, root, "first")
    live.subscribe(spark, root, "second")
    live.run_to_end(live.start_live_feed(spark, table_path(folder, LINES), root, available_now=True))
    return live.feed(spark, root, "first")


def _enrich_then(spark: SparkSession, folder: str, job: str, start, current) -> DataFrame:
    root = run_dir(spark, job)
    live.run_to_end(live.start_shot_enricher(spark, *_paths(folder), f"{root}/enricher", available_now=True))
    live.run_to_end(start(spark, f"{root}/enricher/enriched/*", f"{root}/table", available_now=True))
    return current(spark, f"{root}/table")


def live_distribution_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich_then(spark, folder, "live_distribution", live.start_distribution_stream, current_distribution)


def live_replays_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich_then(spark, folder, "live_replays", live.start_replay_stream, current_replays)
