"""Neighbour and recommendation jobs over the stored player vectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.functions.vectors import rejection_reason
from playrec.operators import extract as ops
from playrec.operators import recommend as rec
from playrec.operators.approximate import knn_ivf
from playrec.operators.indexing import index_by
from playrec.plans.extract import FIRST_PARTY_GAMES_CTE, player_game_lists
from playrec.sources.store import save_recommendations, load_recommendations
from playrec.sources.warehouse import Warehouse
from playrec.workspace import fresh_path

K = 10
MIN_GAMES = 4

# Lists, valid vectors, corpus and the exact top-10 by squared distance, as views.
NEIGHBOR_CTES = f"""
WITH {FIRST_PARTY_GAMES_CTE},
lists AS (
  SELECT f.player_id, list_sort(list(DISTINCT f.game_id)) AS games
  FROM fact_play f JOIN fp_games USING (game_id)
  WHERE f.player_id IS NOT NULL GROUP BY f.player_id),
valid AS (
  SELECT player_id, embedding FROM player_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 50
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
corpus AS (SELECT * FROM valid WHERE player_id IN (SELECT player_id FROM lists)),
pairs AS (
  SELECT q.player_id, c.player_id AS neighbor_id,
         list_sum(list_transform(range(1, 51),
           lambda i: (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE)
              * (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE))) AS distance
  FROM valid q CROSS JOIN corpus c),
knn AS (
  SELECT * FROM (
    SELECT player_id, neighbor_id, distance,
           CAST(row_number() OVER (PARTITION BY player_id
                                   ORDER BY distance, neighbor_id) AS INTEGER) AS rank
    FROM pairs) WHERE rank <= 10),
sel AS (
  SELECT * FROM (
    SELECT player_id, neighbor_id, distance,
           CAST(row_number() OVER (PARTITION BY player_id ORDER BY rank) AS INTEGER) AS rank
    FROM knn WHERE neighbor_id <> player_id) WHERE rank <= 9),
cand AS (
  SELECT s.player_id, s.rank, s.neighbor_id,
         coalesce(o.games, []::BIGINT[]) AS own, n.games AS theirs,
         list_sort(list_filter(n.games,
           lambda x: NOT list_contains(coalesce(o.games, []::BIGINT[]), x))) AS candidates
  FROM sel s LEFT JOIN lists o ON o.player_id = s.player_id
  JOIN lists n ON n.player_id = s.neighbor_id),
walk AS (
  SELECT *, coalesce(sum(len(candidates)) OVER (
      PARTITION BY player_id ORDER BY rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM cand),
acc AS (
  SELECT player_id, flatten(list(candidates ORDER BY rank)) AS games,
         CAST(max(rank) AS INTEGER) AS stop_rank
  FROM walk WHERE before < 4 GROUP BY player_id),
full_pos AS (SELECT player_id, row_number() OVER (ORDER BY player_id) - 1 AS pos FROM valid),
corpus_pos AS (SELECT player_id, row_number() OVER (ORDER BY player_id) - 1 AS pos FROM corpus),
positions AS (
  SELECT c.pos AS corpus_position, c.player_id AS corpus_player_id,
         f.player_id AS resolved_player_id
  FROM corpus_pos c JOIN full_pos f ON c.pos = f.pos),
cand_w AS (
  SELECT s.player_id, s.rank, p.resolved_player_id, p.corpus_position,
         CASE WHEN len(list_intersect(coalesce(o.games, []::BIGINT[]), n.games)) > 0
              THEN list_sort(list_filter(n.games,
                     lambda x: NOT list_contains(coalesce(o.games, []::BIGINT[]), x)))
              ELSE []::BIGINT[] END AS candidates
  FROM knn s JOIN positions p ON p.corpus_player_id = s.neighbor_id
  LEFT JOIN lists o ON o.player_id = s.player_id
  JOIN lists n ON n.player_id = p.resolved_player_id
  WHERE s.rank > 1),
walk_w AS (
  SELECT *, coalesce(sum(len(candidates)) OVER (
      PARTITION BY player_id ORDER BY rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM cand_w),
acc_w AS (
  SELECT player_id, flatten(list(candidates ORDER BY rank)) AS games,
         arg_max(corpus_position, rank) AS key
  FROM walk_w WHERE before < 4 GROUP BY player_id)
"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(player vectors, first-party game lists); the lists are written once and re-read."""
    return Warehouse(spark, data_dir).player_vectors, player_game_lists(spark, data_dir)


INVALID_VECTORS_SQL = """
SELECT player_id, CAST(len(embedding) AS INTEGER) AS n_values,
       CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 50 THEN 'length' ELSE 'nan' END AS reason
FROM player_vectors
WHERE embedding IS NULL OR len(embedding) <> 50
   OR len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) > 0
"""


def invalid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors that cannot be compared, with the reason; written to a quarantine table."""
    vectors = Warehouse(spark, data_dir).player_vectors
    rejected = (vectors.select(
        "player_id",
        F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int").alias("n_values"),
        rejection_reason(F.col("embedding")).alias("reason"))
        .filter(F.col("reason").isNotNull()))
    path = fresh_path(spark, "quarantine", "invalid_vectors")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


INDEX_PLAYERS_SQL = NEIGHBOR_CTES + """
SELECT player_id, pos AS position FROM full_pos
"""


def index_players(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = Warehouse(spark, data_dir).player_vectors
    return index_by(rec.valid_vectors(vectors).select("player_id"))


NEIGHBOR_CORPUS_SQL = NEIGHBOR_CTES + """
SELECT player_id, embedding FROM corpus
"""


def neighbor_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    return rec.neighbor_corpus(vectors, lists)


POSITIONS_AS_WRITTEN_SQL = NEIGHBOR_CTES + """
SELECT corpus_position, corpus_player_id, resolved_player_id FROM positions
"""


def positions_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    return rec.positions_as_written(vectors, lists)


KNN_EXACT_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, neighbor_id, distance FROM knn
"""


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    return rec.nearest_players(vectors, lists, K)


SELECT_NEIGHBORS_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, neighbor_id, distance FROM sel
"""


def select_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.select_neighbors(knn_exact(spark, data_dir), "corrected", K)


SELECT_NEIGHBORS_AS_WRITTEN_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, neighbor_id, distance FROM knn WHERE rank > 1
"""


def select_neighbors_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.select_neighbors(knn_exact(spark, data_dir), "as_written", K)


SHARED_GAMES_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, neighbor_id, list_sort(list_intersect(own, theirs)) AS shared,
       len(list_intersect(own, theirs)) > 0 AS overlaps
FROM cand
"""


def shared_games(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    neighbors = rec.select_neighbors(rec.nearest_players(vectors, lists, K), "corrected", K)
    return rec.shared_games(neighbors, lists)


NEIGHBOR_CANDIDATES_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, neighbor_id, candidates FROM cand
"""


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    neighbors = rec.select_neighbors(rec.nearest_players(vectors, lists, K), "corrected", K)
    return rec.neighbor_candidates(neighbors, lists)


NEIGHBOR_CANDIDATES_AS_WRITTEN_SQL = NEIGHBOR_CTES + """
SELECT player_id, rank, resolved_player_id, candidates FROM cand_w
"""


def neighbor_candidates_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    neighbors = rec.select_neighbors(rec.nearest_players(vectors, lists, K), "as_written", K)
    positions = rec.positions_as_written(vectors, lists)
    return rec.neighbor_candidates_as_written(neighbors, lists, positions).select(
        "player_id", "rank", "resolved_player_id", "candidates")


ACCUMULATE_CANDIDATES_SQL = NEIGHBOR_CTES + """
SELECT player_id, games, stop_rank FROM acc WHERE len(games) >= 4
"""


def accumulate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, lists = _inputs(spark, data_dir)
    neighbors = rec.select_neighbors(rec.nearest_players(vectors, lists, K), "corrected", K)
    return rec.accumulate_candidates(rec.neighbor_candidates(neighbors, lists), MIN_GAMES)


RECOMMEND_GAMES_SQL = NEIGHBOR_CTES + """
SELECT player_id, games FROM acc WHERE len(games) >= 4
"""


def recommend_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations keyed by player id, written to the recommendations table."""
    vectors, lists = _inputs(spark, data_dir)
    path = fresh_path(spark, "recommendations", "corrected")
    save_recommendations(rec.recommend_games(vectors, lists, K, MIN_GAMES), path)
    return load_recommendations(spark, path)


RECOMMEND_GAMES_AS_WRITTEN_SQL = NEIGHBOR_CTES + """
SELECT key, arg_max(games, player_id) AS games
FROM acc_w WHERE len(games) >= 4 GROUP BY key
"""


def recommend_games_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations as the legacy rule keys them, by corpus position."""
    vectors, lists = _inputs(spark, data_dir)
    path = fresh_path(spark, "recommendations", "as_written")
    result = rec.recommend_games(vectors, lists, K, MIN_GAMES, mode="as_written")
    save_recommendations(result, path, key="key")
    return load_recommendations(spark, path, key="key")


def _approximate_neighbors(spark: SparkSession, data_dir: str):
    vectors, lists = _inputs(spark, data_dir)
    corpus = rec.neighbor_corpus(vectors, lists)
    knn, settings = knn_ivf(rec.valid_vectors(vectors), corpus, K)
    return knn, lists, settings


def knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-10 neighbours, calibrated on a sample of players to find 95% of the
    exact ones."""
    knn, _, settings = _approximate_neighbors(spark, data_dir)
    print(f"approximate neighbours: {settings}")
    return knn


def recommend_games_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation rule over approximate neighbours."""
    vectors, lists = _inputs(spark, data_dir)
    return rec.recommend_games(vectors, lists, K, MIN_GAMES, search="approximate")


RECOMMENDATION_COVERAGE_SQL = NEIGHBOR_CTES + """,
shown AS (
  SELECT g AS game_id, count(DISTINCT player_id) AS players, count(*) AS appearances
  FROM (SELECT player_id, unnest(games) AS g FROM acc WHERE len(games) >= 4)
  GROUP BY g),
played AS (SELECT DISTINCT f.game_id FROM fact_play f JOIN fp_games USING (game_id))
SELECT p.game_id, coalesce(s.players, 0) AS players, coalesce(s.appearances, 0) AS appearances
FROM played p LEFT JOIN shown s USING (game_id)
"""


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which first-party games the recommendations surface, and to how many players."""
    w = Warehouse(spark, data_dir)
    played = ops.first_party_games(w.fact_play, w.dim_game, w.dim_provider)
    return rec.recommendation_coverage(recommend_games(spark, data_dir), played)


# Lists from plays loaded before 2022-07-01 UTC feed the rule; later plays judge it.
_LISTS_BEFORE = NEIGHBOR_CTES.replace(
    "WHERE f.player_id IS NOT NULL GROUP BY f.player_id),",
    "WHERE f.player_id IS NOT NULL AND f.loaded_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'\n"
    "  GROUP BY f.player_id),", 1)

RECOMMENDATION_HOLDOUT_HIT_RATE_SQL = _LISTS_BEFORE + """,
recs AS (SELECT player_id, games FROM acc WHERE len(games) >= 4),
later AS (
  SELECT DISTINCT f.player_id, f.game_id FROM fact_play f JOIN fp_games USING (game_id)
  WHERE f.player_id IS NOT NULL AND f.loaded_at >= TIMESTAMPTZ '2022-07-01 00:00:00+00'
    AND f.date_id >= 20220701),
new_games AS (
  SELECT l.player_id, list(l.game_id) AS new_games FROM later l
  LEFT JOIN lists b ON b.player_id = l.player_id
  WHERE b.games IS NULL OR NOT list_contains(b.games, l.game_id)
  GROUP BY l.player_id),
judged AS (
  SELECT r.player_id, n.new_games IS NOT NULL AS evaluated,
         coalesce(len(list_intersect(r.games, n.new_games)) > 0, false) AS hit
  FROM recs r LEFT JOIN new_games n USING (player_id))
SELECT count(*) AS recommended_players,
       count(CASE WHEN evaluated THEN 1 END) AS evaluated_players,
       count(CASE WHEN hit THEN 1 END) AS hits,
       count(CASE WHEN hit THEN 1 END) / count(CASE WHEN evaluated THEN 1 END) AS hit_rate
FROM judged
"""


def recommendation_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from the plays loaded before the cutoff, then count players whose later
    first-party plays include a recommended game they had not played before. The stored
    vectors may have been learned from later plays too, which flatters the rate."""
    cutoff = F.lit(dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)
                   .strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    w = Warehouse(spark, data_dir)
    before = w.fact_play.filter(F.col("loaded_at") < cutoff)
    # Plays of earlier days that were loaded late are no later plays.
    after = w.fact_play.filter((F.col("loaded_at") >= cutoff) & (F.col("date_id") >= 20220701))
    lists_before = ops.player_game_lists(before, w.dim_game, w.dim_provider)
    later_pairs = ops.first_party_plays(after, w.dim_game, w.dim_provider)
    recs = rec.recommend_games(w.player_vectors, lists_before, K, MIN_GAMES)
    return rec.holdout_hit_rate(recs, lists_before, later_pairs)
