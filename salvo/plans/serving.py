"""Answer the read endpoints over the stored tables, for a whole request log.

* ``/replays``: the first ``count`` replays by key (12 when unset);
* ``/replays/{user}``: every replay whose last AI or human name is the user;
* ``/shot-distribution``: every game's distribution.

All requests are answered in one job: listings search ranges of the match keys
side by side, and names are looked up by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.operators.replays import DEFAULT_REPLAY_COUNT, replay_name_index
from salvo.plans.lookups import each_with_all, first_existing

LIST = "/replays"
BY_USER = "/replays/{user}"
DISTRIBUTION = "/shot-distribution"
SERVED_COLUMNS = ["request_id", "endpoint", "item", "rank"]


def serve_requests(requests: DataFrame, replays: DataFrame, distribution: DataFrame) -> DataFrame:
    """One row per (request, returned item): ``request_id, endpoint, item, rank``."""
    n = F.coalesce(F.col("count"), F.lit(DEFAULT_REPLAY_COUNT)).cast("long")
    listing = requests.filter(F.col("endpoint") == LIST).select("request_id", F.lit(0).cast("long").alias("at_ms"), n.alias("n"))
    # Every replay of the table exists when the requests are answered.
    keys = replays.select(F.col("key").alias("item"), F.lit(0).cast("long").alias("since_ms"))
    listed = first_existing(listing.filter("n > 0"), keys).select("request_id", F.lit(LIST).alias("endpoint"), "item", "rank")

    by_user = requests.filter(F.col("endpoint") == BY_USER).select("request_id", "endpoint", "user_name")
    index = replay_name_index(replays).select(F.col("name").alias("user_name"), F.col("key").alias("item"))
    found = (
        by_user.join(index, "user_name")
        .select("request_id", "endpoint", "item", F.lit(None).cast("int").alias("rank"))
        .dropDuplicates(["request_id", "item"])
    )

    games = distribution.select(F.col("game").alias("item"))
    everything = requests.filter(F.col("endpoint") == DISTRIBUTION).select("request_id", "endpoint")
    served_games = each_with_all(everything, games).withColumn("rank", F.lit(None).cast("int"))
    return listed.unionByName(found).unionByName(served_games)
