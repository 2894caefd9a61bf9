"""Spark types shared by all jobs.  Inputs are always read with these schemas."""

from pyspark.sql import types as T

# A keyed message log: the record key, its undecoded value, the log position
# (increasing in arrival order within a key) and the producer's time in ms.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Requests made to the read endpoints.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
    ]
)

# Hit and miss counters of one cell.
COUNTERS = T.StructType(
    [
        T.StructField("ai_miss", T.LongType()),
        T.StructField("ai_hit", T.LongType()),
        T.StructField("human_miss", T.LongType()),
        T.StructField("human_hit", T.LongType()),
    ]
)
COUNTER_NAMES = [f.name for f in COUNTERS.fields]

# A game's distribution: cell text -> counters.
CELLS = T.MapType(T.StringType(), COUNTERS)

# One shot of a replay, and a replay's ordered shots.
TURN = T.StructType(
    [
        T.StructField("hit", T.BooleanType()),
        T.StructField("ai", T.BooleanType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
    ]
)
TURNS = T.ArrayType(TURN)

UNKNOWN_FIELDS = T.MapType(T.StringType(), T.StringType())
