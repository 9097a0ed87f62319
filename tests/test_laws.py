"""Laws for jobs whose rows are not fixed: learned vectors, approximate neighbours, the
whole pipeline."""

import math

import numpy as np
import pytest

from playrec.plans import extract, model, recommend


def _lists(spark, data_dir):
    return {r[0]: set(r[1]) for r in extract.player_game_lists(spark, data_dir).collect()}


def test_recommendations_never_repeat_own_games(spark, sf001):
    lists = _lists(spark, sf001)
    for r in recommend.recommend_games(spark, sf001).collect():
        assert len(r["games"]) >= 4
        assert not set(r["games"]) & lists.get(r["player_id"], set())


@pytest.fixture(scope="module")
def approximate(spark, sf001):
    return recommend.knn_approximate(spark, sf001).collect()


def test_approximate_neighbours_recall(spark, sf001, approximate):
    exact = recommend.knn_exact(spark, sf001).collect()
    truth = {(r["player_id"], r["neighbor_id"]) for r in exact}
    found = {(r["player_id"], r["neighbor_id"]) for r in approximate}
    assert len(found & truth) / len(truth) >= 0.9
    per_query = {}
    for r in approximate:
        per_query.setdefault(r["player_id"], []).append(r)
    assert set(per_query) == {p for p, _ in truth}
    for hits in per_query.values():
        assert len(hits) == 10 and len({h["neighbor_id"] for h in hits}) == 10
        ordered = sorted(hits, key=lambda h: h["rank"])
        assert [h["rank"] for h in ordered] == list(range(1, 11))
        keys = [(h["distance"], h["neighbor_id"]) for h in ordered]
        assert keys == sorted(keys)


def test_approximate_distances_are_exact(spark, sf001, approximate):
    vectors = {r[0]: np.asarray(r[1], dtype=np.float64)
               for r in spark.read.parquet(f"{sf001}/player_vectors.parquet").collect()
               if r[1] is not None}
    for r in approximate[:2000]:
        d = float(((vectors[r["player_id"]] - vectors[r["neighbor_id"]]) ** 2).sum())
        assert r["distance"] == pytest.approx(d, rel=1e-6, abs=1e-9)


def test_approximate_neighbours_repeat(spark, sf001, approximate):
    again = recommend.knn_approximate(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, approximate))


def test_starting_vectors(spark, sf001):
    rows = model.init_embeddings(spark, sf001).collect()
    players = {r[0] for r in extract.player_features(spark, sf001).collect()} - {None}
    assert {r[0] for r in rows} == players
    values = np.array([list(r[1]) for r in rows], dtype=np.float64)
    assert values.shape[1] == 50
    n = values.size
    assert abs(values.mean()) < 5 / math.sqrt(n)
    assert abs(values.std() - 1) < 5 / math.sqrt(n)
    other = {r[0]: list(r[1]) for r in model.init_embeddings(spark, sf001, seed=2).collect()}
    assert all(other[r[0]] != list(r[1]) for r in rows[:20])
