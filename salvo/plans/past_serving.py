"""Answer each logged read request from the tables as they stood when it came.

A match or game exists from its first accepted record on.  The stored
tables here keep what is needed to look back: every match's records with their
times and names, and every game's record counts by time.  ``running`` then
gives the state behind each answer at the moment of its request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.functions.keys import game_of_key
from salvo.operators.distribution import distribution_records
from salvo.operators.replays import DEFAULT_REPLAY_COUNT, replay_records
from salvo.operators.running import running
from salvo.plans.lookups import each_with_all, first_existing
from salvo.plans.serving import BY_USER, DISTRIBUTION, LIST
from salvo.sources.tables import stored

def match_history(lines: DataFrame) -> DataFrame:
    """Per accepted replay record: ``item`` (its match), ``ts_ms``, ``ai_last`` and ``human_last`` (seq and name, one of them set)."""
    records = replay_records(lines.select("key", "value", "seq", "ts_ms"), "ts_ms").dropDuplicates(["seq"])
    named = F.struct("seq", "username")
    return records.select(
        F.col("key").alias("item"), "ts_ms",
        F.when(F.col("ai"), named).alias("ai_last"), F.when(~F.col("ai"), named).alias("human_last"),
    )


def game_history(lines: DataFrame) -> DataFrame:
    """Accepted distribution records per game and moment: ``item, ts_ms, shots``."""
    records = distribution_records(lines).select(game_of_key(F.col("key")).alias("item"), "ts_ms")
    return records.groupBy("item", "ts_ms").agg(F.count(F.lit(1)).alias("shots"))


def _state_at(asked: DataFrame, history: DataFrame, **values: tuple[str, ...]) -> DataFrame:
    """``asked`` (``item, at_ms``) with the running ``values`` of ``history`` at each moment, its own records included."""
    asks = asked.withColumn("ts_ms", F.col("at_ms")).withColumn("_asks", F.lit(1))
    events = asks.unionByName(history.withColumn("_asks", F.lit(0)), allowMissingColumns=True)
    return running(stored(events, "asked-items"), "item", ["ts_ms", "_asks"], **values).filter("_asks = 1")


def serve_requests_live(requests: DataFrame, matches: DataFrame, games: DataFrame) -> DataFrame:
    """One row per request and returned item: ``request_id, endpoint, item, rank, shots``.

    ``matches`` and ``games`` are the stored histories.  ``shots`` counts the records behind the item at that moment.
    """
    asked = requests.withColumn("at_ms", F.unix_millis("requested_at"))
    n = F.coalesce(F.col("count"), F.lit(DEFAULT_REPLAY_COUNT)).cast("long")
    listing = asked.filter(F.col("endpoint") == LIST).select("request_id", "at_ms", n.alias("n")).filter("n > 0")
    since = matches.groupBy("item").agg(F.min("ts_ms").alias("since_ms"))
    listed = first_existing(listing, since)

    name = F.coalesce("ai_last", "human_last")["username"]
    ever = matches.select("item", name.alias("user_name")).distinct()
    by_user = asked.filter(F.col("endpoint") == BY_USER).select("request_id", "at_ms", "user_name").join(ever, "user_name")
    found = _state_at(
        listed.withColumn("endpoint", F.lit(LIST)).unionByName(by_user.withColumn("endpoint", F.lit(BY_USER)), allowMissingColumns=True),
        matches.withColumn("shots", F.lit(1).cast("long")),
        most=("ai_last", "human_last"),
        total=("shots",),
    )
    is_named = (F.col("ai_last.username") == F.col("user_name")) | (F.col("human_last.username") == F.col("user_name"))
    of_matches = found.filter((F.col("endpoint") == LIST) | F.coalesce(is_named, F.lit(False)))

    begun = games.groupBy("item").agg(F.min("ts_ms").alias("since_ms"))
    all_games = asked.filter(F.col("endpoint") == DISTRIBUTION).select("request_id", "endpoint", "at_ms")
    of_games = _state_at(each_with_all(all_games, begun).filter("since_ms <= at_ms"), games, total=("shots",))
    columns = ["request_id", "endpoint", "item", "rank", "shots"]
    return of_matches.select(columns).unionByName(of_games.withColumn("rank", F.lit(None).cast("int")).select(columns))
