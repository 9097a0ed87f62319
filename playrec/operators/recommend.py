"""User-based collaborative filtering over nearest players.

Each player's nearest corpus players (the corpus: players with a first-party
history) are walked nearest first; each contributes the first-party games of its
list that the player has not played, and contributions are appended until at
least ``min_games`` are gathered. The walk is a running sum over at most k rows
per player, so it is a window, not a loop.

``mode="corrected"`` (the default) removes the player by id, lets a neighbour who
shares no game contribute its whole list, and keys results by player id.
``mode="as_written"`` keeps four known defects of the legacy recommender's
rule, for comparison with results it produced:

* the first hit is dropped whoever it is;
* hits are corpus positions but are read as positions in the full player table;
* a neighbour sharing no game with the player contributes nothing;
* the result is keyed by the corpus position of the last hit used, and when keys
  collide the highest player id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrec.functions.vectors import EMBEDDING_DIM, is_valid_vector
from playrec.operators.approximate import knn_ivf
from playrec.operators.indexing import index_by
from playrec.operators.neighbors import knn_exact

MODES = ("corrected", "as_written")


def _no_games():
    return F.array().cast("array<bigint>")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    return mode


def valid_vectors(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Vectors that can be compared: exactly ``dim`` values, none NULL or NaN."""
    return vectors.filter(is_valid_vector(F.col("embedding"), dim)).select(
        "player_id", "embedding")


def neighbor_corpus(vectors: DataFrame, lists: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Valid vectors of players who have a first-party game list."""
    return valid_vectors(vectors, dim).join(lists.select("player_id"), "player_id", "left_semi")


def positions_as_written(vectors: DataFrame, lists: DataFrame,
                         dim: int = EMBEDDING_DIM) -> DataFrame:
    """Corpus position -> (corpus player, the full-table player with the same number)."""
    full = index_by(valid_vectors(vectors, dim).select("player_id"))
    corpus = index_by(neighbor_corpus(vectors, lists, dim).select("player_id"))
    return (corpus.select(F.col("position").alias("corpus_position"),
                          F.col("player_id").alias("corpus_player_id"))
            .join(full.select(F.col("position").alias("corpus_position"),
                              F.col("player_id").alias("resolved_player_id")),
                  "corpus_position"))


SEARCHES = ("exact", "approximate")


def nearest_players(vectors: DataFrame, lists: DataFrame, k: int = 10,
                    dim: int = EMBEDDING_DIM, search: str = "exact") -> DataFrame:
    """Every valid-vector player's k nearest corpus players (rank from 1); ``search`` is
    ``exact`` or ``approximate`` (k-means cells, for player counts where exact costs too
    much)."""
    queries, corpus = valid_vectors(vectors, dim), neighbor_corpus(vectors, lists, dim)
    if search == "exact":
        return knn_exact(queries, corpus, k)
    if search == "approximate":
        return knn_ivf(queries, corpus, k)[0]
    raise ValueError(f"unknown search {search!r}; expected one of {SEARCHES}")


def select_neighbors(knn: DataFrame, mode: str = "corrected", k: int = 10) -> DataFrame:
    """Corrected: drop the player by id, keep k - 1, renumber. As written: drop rank 1."""
    if check_mode(mode) == "as_written":
        return knn.filter(F.col("rank") > 1)
    ordered = Window.partitionBy("player_id").orderBy("rank")
    return (knn.filter(F.col("neighbor_id") != F.col("player_id"))
            .withColumn("rank", F.row_number().over(ordered).cast("int"))
            .filter(F.col("rank") <= k - 1)
            .select("player_id", "rank", "neighbor_id", "distance"))


def own_games(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Attach each player's own game list as ``own_games``; ``[]`` for a player with none."""
    own = lists.select("player_id", F.col("games").alias("own_games"))
    return (pairs.join(own, "player_id", "left")
            .withColumn("own_games", F.coalesce("own_games", _no_games())))


def neighbor_games(pairs: DataFrame, lists: DataFrame,
                   neighbor_col: str = "neighbor_id") -> DataFrame:
    """Attach the neighbour's game list as ``neighbor_games``; a neighbour without a list
    is skipped."""
    theirs = lists.select(F.col("player_id").alias(neighbor_col),
                          F.col("games").alias("neighbor_games"))
    return pairs.join(theirs, neighbor_col)


def resolve_positions(neighbors: DataFrame, positions: DataFrame) -> DataFrame:
    """Read each hit's corpus position as a position in the full player table: adds
    ``corpus_position`` and ``resolved_player_id``."""
    return neighbors.join(
        positions.select(F.col("corpus_player_id").alias("neighbor_id"), "corpus_position",
                         "resolved_player_id"), "neighbor_id")


def _with_lists(neighbors: DataFrame, lists: DataFrame, neighbor_col: str) -> DataFrame:
    return neighbor_games(own_games(neighbors, lists), lists, neighbor_col)


def shared_games(neighbors: DataFrame, lists: DataFrame) -> DataFrame:
    """Games both the player and the neighbour have played, and whether there are any."""
    shared = F.array_sort(F.array_intersect("own_games", "neighbor_games"))
    return (_with_lists(neighbors, lists, "neighbor_id")
            .select("player_id", "rank", "neighbor_id", shared.alias("shared"))
            .withColumn("overlaps", F.size("shared") > 0))


def neighbor_candidates(neighbors: DataFrame, lists: DataFrame) -> DataFrame:
    """Per (player, neighbour): the neighbour's games the player has not played, ascending."""
    unplayed = F.array_sort(F.array_except("neighbor_games", "own_games"))
    return (_with_lists(neighbors, lists, "neighbor_id")
            .select("player_id", "rank", "neighbor_id", unplayed.alias("candidates")))


def neighbor_candidates_as_written(neighbors: DataFrame, lists: DataFrame,
                                   positions: DataFrame) -> DataFrame:
    """Candidates through the position mix-up: each hit is replaced by the full-table
    player with its corpus number; a list sharing no game adds nothing."""
    with_lists = _with_lists(resolve_positions(neighbors, positions), lists,
                             "resolved_player_id")
    overlap = F.size(F.array_intersect("own_games", "neighbor_games")) > 0
    unplayed = F.array_sort(F.array_except("neighbor_games", "own_games"))
    return with_lists.select(
        "player_id", "rank", "resolved_player_id", "corpus_position",
        F.when(overlap, unplayed).otherwise(_no_games()).alias("candidates"))


def accumulate_candidates(candidates: DataFrame, min_games: int = 4,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """Walk neighbours by rank, keeping one while earlier ranks hold fewer than
    ``min_games`` candidates; concatenate the kept ones (repeats stay).

    Returns (player_id, games, stop_rank, *extra of the stop row) for players who
    reach ``min_games``.
    """
    earlier = (Window.partitionBy("player_id").orderBy("rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    kept = (candidates
            .withColumn("_before", F.coalesce(F.sum(F.size("candidates")).over(earlier),
                                              F.lit(0)))
            .filter(F.col("_before") < min_games))
    steps = F.array_sort(F.collect_list(F.struct("rank", "candidates", *extra)))
    gathered = (kept.groupBy("player_id")
                .agg(steps.alias("_steps"))
                .withColumn("games", F.flatten(F.transform("_steps", lambda s: s["candidates"])))
                .withColumn("_last", F.element_at("_steps", -1))
                .filter(F.size("games") >= min_games))
    return gathered.select("player_id", "games",
                           F.col("_last.rank").cast("int").alias("stop_rank"),
                           *[F.col(f"_last.{c}").alias(c) for c in extra])


def key_recommendations_as_written(accumulated: DataFrame) -> DataFrame:
    """One list per corpus position of the last hit used; the highest player id wins."""
    return (accumulated.groupBy(F.col("corpus_position").alias("key"))
            .agg(F.max_by("games", "player_id").alias("games")))


def recommend_games(vectors: DataFrame, lists: DataFrame, k: int = 10, min_games: int = 4,
                    mode: str = "corrected", dim: int = EMBEDDING_DIM,
                    search: str = "exact", knn: DataFrame | None = None) -> DataFrame:
    """The whole rule: corrected gives (player_id, games); as written gives (key, games).
    ``knn`` can give the result of ``nearest_players`` if it is known already."""
    knn = nearest_players(vectors, lists, k, dim, search) if knn is None else knn
    if check_mode(mode) == "corrected":
        cands = neighbor_candidates(select_neighbors(knn, "corrected", k), lists)
        return accumulate_candidates(cands, min_games).select("player_id", "games")
    positions = positions_as_written(vectors, lists, dim)
    cands = neighbor_candidates_as_written(select_neighbors(knn, "as_written", k), lists,
                                           positions)
    acc = accumulate_candidates(cands, min_games, extra=("corpus_position",))
    return key_recommendations_as_written(acc)


def recommendation_coverage(recommendations: DataFrame, first_party_games: DataFrame) -> DataFrame:
    """Per first-party game somebody played: how many players it is recommended to and how
    often it appears in all lists (repeats count); 0 for games never recommended."""
    shown = (recommendations.select("player_id", F.explode("games").alias("game_id"))
             .groupBy("game_id")
             .agg(F.countDistinct("player_id").alias("players"),
                  F.count(F.lit(1)).alias("appearances")))
    return (first_party_games.select("game_id").join(shown, "game_id", "left")
            .select("game_id", F.coalesce("players", F.lit(0)).alias("players"),
                    F.coalesce("appearances", F.lit(0)).alias("appearances")))


def holdout_hit_rate(recommendations: DataFrame, lists_before: DataFrame,
                     later_pairs: DataFrame) -> DataFrame:
    """How often recommendations made from earlier plays come true later.

    ``recommendations``: (player_id, games) from the earlier lists; ``later_pairs``:
    first-party (player_id, game_id) played later. A player is evaluated when they have
    a recommendation and later play a first-party game not in their earlier list; a hit
    is such a new game among the recommended ones. One row: recommended_players,
    evaluated_players, hits, hit_rate.
    """
    earlier = lists_before.select("player_id", F.explode("games").alias("game_id"))
    new_games = (later_pairs.select("player_id", "game_id")
                 .join(earlier, ["player_id", "game_id"], "left_anti")
                 .groupBy("player_id").agg(F.collect_set("game_id").alias("new_games")))
    judged = (recommendations.select("player_id", "games")
              .join(new_games, "player_id", "left")
              .select("player_id",
                      F.col("new_games").isNotNull().alias("_evaluated"),
                      F.coalesce(F.arrays_overlap("games", "new_games"), F.lit(False))
                      .alias("_hit")))
    return judged.agg(
        F.count(F.lit(1)).alias("recommended_players"),
        F.count(F.when(F.col("_evaluated"), F.lit(1))).alias("evaluated_players"),
        F.count(F.when(F.col("_hit"), F.lit(1))).alias("hits"),
    ).withColumn("hit_rate", F.try_divide("hits", "evaluated_players"))
