"""Extraction jobs: the four datasets, their lookups and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.operators import extract as ops
from playrec.sources import schemas
from playrec.sources.store import read_stored, write_table
from playrec.sources.warehouse import Warehouse
from playrec.workspace import fresh_path, saved_path, written

# Games with some dim_game row whose provider's label contains 1st, any case.
FIRST_PARTY_GAMES_CTE = """
fp_games AS (
  SELECT DISTINCT g.game_id
  FROM dim_game g JOIN dim_provider p ON g.provider_id = p.provider_id
  WHERE lower(p.party) LIKE '%1st%')"""


def _written(spark: SparkSession, data_dir: str, df: DataFrame, name: str,
             schema) -> DataFrame:
    path = fresh_path(spark, "datasets", name)
    write_table(df, path, schema)
    return read_stored(spark, path, schema)


FIRST_PARTY_PROVIDERS_SQL = """
SELECT provider_id, party FROM dim_provider WHERE lower(party) LIKE '%1st%'
"""


def first_party_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_party_providers(Warehouse(spark, data_dir).dim_provider)


NORMALIZE_PARTY_SQL = """
SELECT provider_id, party,
       CASE WHEN lower(party) LIKE '%1st%' THEN '1st Party'
            WHEN lower(party) LIKE '%3rd%' THEN '3rd Party'
            ELSE party END AS party_normalized
FROM dim_provider
"""


def normalize_party(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalized_parties(Warehouse(spark, data_dir).dim_provider)


DUPLICATE_GAME_KEYS_SQL = """
SELECT game_id, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count,
       count(DISTINCT game_name) AS name_count
FROM dim_game GROUP BY game_id HAVING count(*) >= 2
"""


def duplicate_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_game_keys(Warehouse(spark, data_dir).dim_game)


PLAYS_WITH_PROVIDER_SQL = """
SELECT f.date_id, f.player_id, f.game_id, f.country, f.turnover, f.ggr, f.round_count,
       g.provider_id, p.party
FROM fact_play f JOIN dim_game g ON f.game_id = g.game_id
JOIN dim_provider p ON g.provider_id = p.provider_id
"""


def plays_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return ops.plays_with_provider(w.fact_play, w.dim_game, w.dim_provider)


UNMATCHED_PLAYS_SQL = """
WITH status AS (
  SELECT g.game_id,
         max(CASE WHEN p.provider_id IS NOT NULL THEN 1 END) AS joins,
         count(g.provider_id) AS with_provider
  FROM dim_game g LEFT JOIN (SELECT DISTINCT provider_id FROM dim_provider) p
    ON g.provider_id = p.provider_id
  GROUP BY g.game_id)
SELECT f.date_id, f.player_id, f.game_id, f.ggr, f.loaded_at,
       CASE WHEN f.game_id IS NULL THEN 'no_game'
            WHEN s.game_id IS NULL THEN 'unknown_game'
            WHEN s.with_provider = 0 THEN 'no_provider'
            ELSE 'unknown_provider' END AS reason
FROM fact_play f LEFT JOIN status s ON f.game_id = s.game_id
WHERE s.joins IS NULL
"""


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays lost by the star join, written to a quarantine table and read back."""
    w = Warehouse(spark, data_dir)
    rows = ops.unmatched_plays(w.fact_play, w.dim_game, w.dim_provider)
    path = fresh_path(spark, "quarantine", "unmatched_plays")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


DROP_INCOMPLETE_PLAYS_SQL = """
SELECT * FROM fact_play
WHERE date_id IS NOT NULL AND player_id IS NOT NULL AND operator_id IS NOT NULL
  AND game_id IS NOT NULL AND country IS NOT NULL AND turnover IS NOT NULL
  AND ggr IS NOT NULL AND round_count IS NOT NULL AND loaded_at IS NOT NULL
"""


def drop_incomplete_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_incomplete(Warehouse(spark, data_dir).fact_play)


PLAYER_GAME_PARTY_SQL = """
SELECT player_id, game_id,
       CASE WHEN lower(party) LIKE '%1st%' THEN '1st Party'
            WHEN lower(party) LIKE '%3rd%' THEN '3rd Party' ELSE party END AS party
FROM (SELECT DISTINCT f.player_id, f.game_id, p.party
      FROM fact_play f JOIN dim_game g ON f.game_id = g.game_id
      JOIN dim_provider p ON g.provider_id = p.provider_id
      WHERE lower(p.party) LIKE '%1st%') t
"""


def player_game_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game2party dataset, written and read back."""
    w = Warehouse(spark, data_dir)
    return _written(spark, data_dir, ops.player_game_party(w.fact_play, w.dim_game, w.dim_provider),
                    "game2party", schemas.GAME_PARTY)


FIRST_PARTY_GAMES_SQL = f"""
WITH {FIRST_PARTY_GAMES_CTE}
SELECT DISTINCT f.game_id, '1st Party' AS party
FROM fact_play f JOIN fp_games USING (game_id)
"""


def first_party_games(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return ops.first_party_games(w.fact_play, w.dim_game, w.dim_provider)


PLAYER_FEATURES_SQL = """
SELECT player_id, count(country) AS country_count, sum(ggr) AS ggr,
       sum(turnover) AS turnover, sum(round_count) AS round_count
FROM fact_play GROUP BY player_id
"""


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player_features dataset, written and read back."""
    return _written(spark, data_dir, ops.player_features(Warehouse(spark, data_dir).fact_play),
                    "player_features", schemas.PLAYER_FEATURES)


DAILY_PLAY_COUNTS_SQL = """
SELECT player_id, game_id, count(date_id) AS play_times
FROM fact_play
GROUP BY player_id, date_id, game_id
HAVING player_id IS NOT NULL AND game_id IS NOT NULL
"""


def daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player_likes dataset, written and read back."""
    return _written(spark, data_dir, ops.daily_play_counts(Warehouse(spark, data_dir).fact_play),
                    "player_likes", schemas.DAILY_PLAY_COUNTS)


FIRST_PARTY_DAILY_PLAY_COUNTS_SQL = f"""
WITH {FIRST_PARTY_GAMES_CTE}
SELECT player_id, game_id, count(date_id) AS play_times
FROM fact_play
WHERE game_id IN (SELECT game_id FROM fp_games)
GROUP BY player_id, date_id, game_id
HAVING player_id IS NOT NULL AND game_id IS NOT NULL
"""


def first_party_daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return ops.first_party_daily_play_counts(w.fact_play, w.dim_game, w.dim_provider)


PLAYER_GAME_PAIRS_SQL = """
SELECT DISTINCT player_id, game_id FROM fact_play
"""


def player_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.player_game_pairs(Warehouse(spark, data_dir).fact_play)


FLAG_FIRST_PARTY_SQL = f"""
WITH {FIRST_PARTY_GAMES_CTE}
SELECT pr.player_id, pr.game_id,
       CASE WHEN fp_games.game_id IS NOT NULL THEN 1 END::INTEGER AS is_first_party
FROM (SELECT DISTINCT player_id, game_id FROM fact_play) pr
LEFT JOIN fp_games ON pr.game_id = fp_games.game_id
"""


def flag_first_party(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return ops.flag_first_party(w.fact_play, w.dim_game, w.dim_provider)


FIRST_PARTY_PLAYS_SQL = f"""
WITH {FIRST_PARTY_GAMES_CTE}
SELECT DISTINCT f.player_id, f.game_id
FROM fact_play f JOIN fp_games USING (game_id)
WHERE f.player_id IS NOT NULL
"""


def first_party_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return ops.first_party_plays(w.fact_play, w.dim_game, w.dim_provider)


PLAYER_GAME_LISTS_SQL = f"""
WITH {FIRST_PARTY_GAMES_CTE}
SELECT f.player_id, list_sort(list(DISTINCT f.game_id)) AS games
FROM fact_play f JOIN fp_games USING (game_id)
WHERE f.player_id IS NOT NULL
GROUP BY f.player_id
"""


def player_game_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player_played dataset, written and read back."""
    w = Warehouse(spark, data_dir)
    return _written(spark, data_dir, ops.player_game_lists(w.fact_play, w.dim_game, w.dim_provider),
                    "player_played", schemas.GAME_LISTS)


PLAYER_COUNT_SQL = """
SELECT count(DISTINCT player_id) AS n_players FROM fact_play
"""


def player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.player_count(Warehouse(spark, data_dir).fact_play)


ACTIVE_PLAYERS_SQL = """
SELECT DISTINCT player_id FROM fact_play
WHERE player_id IS NOT NULL AND game_id IS NOT NULL
ORDER BY player_id
"""


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.active_players(Warehouse(spark, data_dir).fact_play)


LATE_LOAD_PROFILE_SQL = """
WITH days AS (
  SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date,
         strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS play_date, ggr
  FROM fact_play)
SELECT load_date, count(*) AS plays,
       count(CASE WHEN date_diff('day', play_date, load_date) >= 2 THEN 1 END) AS late_plays,
       sum(CASE WHEN date_diff('day', play_date, load_date) >= 2 THEN ggr END) AS late_ggr,
       CAST(max(date_diff('day', play_date, load_date)) AS INTEGER) AS max_days_late
FROM days GROUP BY load_date
"""


def late_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much arrives late, per load day: sizes the window upserts and streams must merge."""
    return ops.late_load_profile(Warehouse(spark, data_dir).fact_play)


PROVIDER_REVENUE_SHARE_SQL = """
WITH grouped AS (
  SELECT f.date_id // 100 AS month, p.provider_id, p.party, count(*) AS plays,
         sum(f.turnover) AS turnover, sum(f.ggr) AS ggr
  FROM fact_play f JOIN dim_game g ON f.game_id = g.game_id
  JOIN dim_provider p ON g.provider_id = p.provider_id
  WHERE f.date_id IS NOT NULL
  GROUP BY f.date_id // 100, p.provider_id, p.party)
SELECT month, provider_id,
       CASE WHEN lower(party) LIKE '%1st%' THEN '1st Party'
            WHEN lower(party) LIKE '%3rd%' THEN '3rd Party' ELSE party END AS party_normalized,
       plays, turnover, ggr,
       ggr::DOUBLE / nullif(sum(ggr) OVER (PARTITION BY month), 0)::DOUBLE AS ggr_share
FROM grouped
"""


def provider_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each provider's content plays and earns per month, first party or not."""
    w = Warehouse(spark, data_dir)
    return ops.provider_revenue_share(w.fact_play, w.dim_game, w.dim_provider)


LAPSED_PLAYERS_SQL = """
WITH days AS (
  SELECT player_id, CASE WHEN length(date_id::VARCHAR) = 8
                         THEN try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE END AS day
  FROM fact_play)
SELECT player_id, max(day) AS last_play_date,
       ((SELECT max(day) FROM days) - max(day))::INTEGER AS days_since_last_play
FROM days WHERE player_id IS NOT NULL GROUP BY player_id
"""


def lapsed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ago each player last played, to recommend to active players only."""
    return ops.lapsed_players(Warehouse(spark, data_dir).fact_play)


REPLAYED_PLAYS_SQL = """
WITH counted AS (
  SELECT *, count(*) AS copies FROM fact_play GROUP BY ALL)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS rows_kept,
       sum(copies - 1)::BIGINT AS rows_removed,
       sum((copies - 1) * coalesce(turnover, 0))::DECIMAL(28,2) AS turnover_removed,
       sum((copies - 1) * coalesce(ggr, 0))::DECIMAL(28,4) AS ggr_removed
FROM counted GROUP BY 1
"""


def replayed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the copies that replayed loads stored, and report what they overstated per load day.

    Saves ``plays``, one copy of each, and ``replayed``, every removed copy."""
    counted = written(ops.count_copies(Warehouse(spark, data_dir).fact_play), "counted-plays")
    place = lambda name: saved_path(spark, data_dir, "replayed_plays", name)
    write_table(counted.drop("copies"), place("plays"), schemas.FACT_PLAY)
    removed = counted.where("copies > 1").withColumn("copy", F.explode(F.sequence(F.lit(2), F.col("copies"))))
    write_table(removed, place("replayed"), schemas.FACT_PLAY)
    return ops.replay_report(counted)
