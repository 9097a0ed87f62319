import pytest

from playrec.plans import recommend as plans
from tests.oracle import assert_same_rows

CASES = [
    ("invalid_vectors", plans.invalid_vectors, plans.INVALID_VECTORS_SQL),
    ("index_players", plans.index_players, plans.INDEX_PLAYERS_SQL),
    ("neighbor_corpus", plans.neighbor_corpus, plans.NEIGHBOR_CORPUS_SQL),
    ("positions_as_written", plans.positions_as_written, plans.POSITIONS_AS_WRITTEN_SQL),
    ("knn_exact", plans.knn_exact, plans.KNN_EXACT_SQL),
    ("select_neighbors", plans.select_neighbors, plans.SELECT_NEIGHBORS_SQL),
    ("select_neighbors_as_written", plans.select_neighbors_as_written,
     plans.SELECT_NEIGHBORS_AS_WRITTEN_SQL),
    ("shared_games", plans.shared_games, plans.SHARED_GAMES_SQL),
    ("neighbor_candidates", plans.neighbor_candidates, plans.NEIGHBOR_CANDIDATES_SQL),
    ("neighbor_candidates_as_written", plans.neighbor_candidates_as_written,
     plans.NEIGHBOR_CANDIDATES_AS_WRITTEN_SQL),
    ("accumulate_candidates", plans.accumulate_candidates, plans.ACCUMULATE_CANDIDATES_SQL),
    ("recommend_games", plans.recommend_games, plans.RECOMMEND_GAMES_SQL),
    ("recommend_games_as_written", plans.recommend_games_as_written,
     plans.RECOMMEND_GAMES_AS_WRITTEN_SQL),
    ("recommendation_coverage", plans.recommendation_coverage,
     plans.RECOMMENDATION_COVERAGE_SQL),
    ("recommendation_holdout_hit_rate", plans.recommendation_holdout_hit_rate,
     plans.RECOMMENDATION_HOLDOUT_HIT_RATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0
