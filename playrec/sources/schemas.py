"""Declared schemas of the warehouse tables and of the datasets derived from them.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

FACT_PLAY = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("operator_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("turnover", T.DecimalType(18, 2)),
    T.StructField("ggr", T.DecimalType(18, 4)),
    T.StructField("round_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DIM_GAME = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("provider_id", T.LongType()),
])

DIM_PROVIDER = T.StructType([
    T.StructField("provider_id", T.LongType()),
    T.StructField("provider_code", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("party", T.StringType()),
])

DIM_OPERATOR = T.StructType([
    T.StructField("operator_id", T.LongType()),
    T.StructField("operator_name", T.StringType()),
])

DIM_PLAYER = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("playerid", T.StringType()),
])

PLAYER_VECTORS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

PLAYER_FEATURES = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("country_count", T.LongType()),
    T.StructField("ggr", T.DecimalType(28, 4)),
    T.StructField("turnover", T.DecimalType(28, 2)),
    T.StructField("round_count", T.LongType()),
])

GAME_PARTY = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("party", T.StringType()),
])

DAILY_PLAY_COUNTS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("play_times", T.LongType()),
])

GAME_LISTS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("games", T.ArrayType(T.LongType())),
])

RECOMMENDATIONS = GAME_LISTS

TABLES = {
    "fact_play": FACT_PLAY,
    "dim_game": DIM_GAME,
    "dim_provider": DIM_PROVIDER,
    "dim_operator": DIM_OPERATOR,
    "dim_player": DIM_PLAYER,
    "player_vectors": PLAYER_VECTORS,
}
