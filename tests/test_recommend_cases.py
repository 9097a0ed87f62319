"""The recommendation rule on a hand-traced case, and the exact neighbour search
against a brute-force one."""

import numpy as np
import pytest

from playrec.operators import recommend as rec
from playrec.operators import neighbors
from playrec.operators.approximate import knn_ivf
from playrec.operators.neighbors import _shortlist, knn_exact, local_top_k
from tests import builders

VECTORS = [(101, [0, 0]), (102, [1, 0]), (103, [3, 0]), (104, [7, 0]), (105, [15, 0]),
           (106, [31, 0])]
LISTS = [(101, [1, 2, 10]), (102, [2, 3, 4]), (104, [1, 3, 5]), (105, [6, 7, 8, 9]),
         (106, [1, 2, 3, 4, 5, 6, 10])]


@pytest.fixture(scope="module")
def case(spark):
    return builders.vectors(spark, VECTORS), builders.lists(spark, LISTS)


def test_neighbours_of_a_player_outside_the_corpus(case):
    vectors, lists = case
    knn = rec.nearest_players(vectors, lists, k=10, dim=2)
    hits = [(r["neighbor_id"], r["distance"])
            for r in knn.filter("player_id = 103").orderBy("rank").collect()]
    assert hits == [(102, 4.0), (101, 9.0), (104, 16.0), (105, 144.0), (106, 784.0)]
    corrected = rec.select_neighbors(knn, "corrected", 10).filter("player_id = 103")
    written = rec.select_neighbors(knn, "as_written", 10).filter("player_id = 103")
    assert corrected.count() == 5
    assert [r["neighbor_id"] for r in written.orderBy("rank").collect()] == [101, 104, 105, 106]


def test_corrected_recommendations(case):
    vectors, lists = case
    got = {r["player_id"]: list(r["games"])
           for r in rec.recommend_games(vectors, lists, 10, 4, dim=2).collect()}
    assert got == {101: [3, 4, 3, 5], 102: [1, 10, 1, 5], 103: [2, 3, 4, 1, 2, 10],
                   104: [2, 4, 2, 10], 105: [1, 3, 5, 2, 3, 4]}
    for player, games in got.items():
        own = dict(LISTS).get(player, [])
        assert not set(games) & set(own)


def test_as_written_recommendations(case):
    vectors, lists = case
    got = {r["key"]: list(r["games"])
           for r in rec.recommend_games(vectors, lists, 10, 4, mode="as_written",
                                        dim=2).collect()}
    assert got == {0: [2, 4, 2, 10], 3: [1, 10, 1, 5]}


def test_positions_law(case):
    vectors, lists = case
    rows = rec.positions_as_written(vectors, lists, dim=2).orderBy("corpus_position").collect()
    assert [(r[0], r[1], r[2]) for r in rows] == [
        (0, 101, 101), (1, 102, 102), (2, 104, 103), (3, 105, 104), (4, 106, 105)]
    assert all(r["resolved_player_id"] <= r["corpus_player_id"] for r in rows)


def test_unknown_mode(case):
    vectors, lists = case
    with pytest.raises(ValueError):
        rec.recommend_games(vectors, lists, mode="sideways", dim=2)


def test_invalid_vectors_are_not_compared(spark):
    vectors = builders.vectors(spark, [(1, [0, 0]), (2, [1, 0]), (3, [float("nan"), 0]),
                                       (4, [1, 0, 0]), (5, None)])
    assert sorted(r[0] for r in rec.valid_vectors(vectors, 2).collect()) == [1, 2]


def _brute_force(q_ids, q, c_ids, c, k):
    out = []
    for i, qid in enumerate(q_ids):
        d = ((c.astype(np.float64) - q[i].astype(np.float64)) ** 2).sum(axis=1)
        order = sorted(range(len(c_ids)), key=lambda j: (d[j], c_ids[j]))[:k]
        out += [(int(qid), r + 1, int(c_ids[j]), float(d[j])) for r, j in enumerate(order)]
    return sorted(out)


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    q = rng.normal(size=(40, 5)).astype(np.float32)
    c = np.concatenate([q[:25], rng.normal(size=(10, 5)).astype(np.float32), q[:3]])
    q_ids = np.arange(1000, 1040)
    c_ids = np.concatenate([np.arange(1000, 1025), np.arange(2000, 2010), [1, 2, 3]])
    queries = builders.vectors(spark, list(zip(q_ids.tolist(), q.tolist())))
    corpus = builders.vectors(spark, list(zip(c_ids.tolist(), c.tolist())))
    want = _brute_force(q_ids, q, c_ids, c, 10)
    for block_rows in (4, 16, 10_000):
        got = sorted(tuple(r) for r in knn_exact(queries, corpus, 10, block_rows).collect())
        assert [(a, b, c_) for a, b, c_, _ in got] == [(a, b, c_) for a, b, c_, _ in want]
        assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_identical_vectors_rank_by_id(spark):
    queries = builders.vectors(spark, [(5, [1, 1]), (9, [0, 0])])
    corpus = builders.vectors(spark, [(5, [1, 1]), (3, [1, 1]), (7, [1, 1]), (9, [0, 0])])
    got = [r["neighbor_id"] for r in knn_exact(queries, corpus, 3).filter("player_id = 5")
           .orderBy("rank").collect()]
    assert got == [3, 5, 7]


def test_small_corpus_returns_fewer_rows(spark):
    queries = builders.vectors(spark, [(1, [0, 0]), (2, [5, 5])])
    corpus = builders.vectors(spark, [(1, [0, 0]), (3, [1, 1])])
    assert knn_exact(queries, corpus, 10).count() == 4


def test_approximate_search_finds_most_exact_neighbours(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(scale=6.0, size=(12, 8))
    points = (centers[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8))).astype(np.float32)
    ids = np.arange(600) * 3 + 11
    vectors = builders.vectors(spark, list(zip(ids.tolist(), points.tolist())))
    corpus = vectors.filter("player_id % 2 = 1")
    exact = {(r[0], r[2]) for r in knn_exact(vectors, corpus, 10).collect()}
    approx_df, settings = knn_ivf(vectors, corpus, 10, block_rows=64)
    approx = approx_df.collect()
    assert len(approx) == len(exact)
    assert len({(r[0], r[2]) for r in approx} & exact) / len(exact) >= 0.9
    assert 1 <= settings["n_probe"] <= settings["n_cells"]


def test_approximate_search_probes_more_cells_where_few_miss_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(700, 30)).astype(np.float32)
    vectors = builders.vectors(spark, list(enumerate(points.tolist())))
    exact = {(r[0], r[2]) for r in knn_exact(vectors, vectors, 10).collect()}
    found = {(r[0], r[2]) for r in knn_ivf(vectors, vectors, 10, probe_share=0.1)[0].collect()}
    assert len(found & exact) / len(exact) >= 0.9


def test_approximate_search_does_not_depend_on_partitioning(spark):
    points = np.random.default_rng(5).normal(size=(400, 8)).astype(np.float32)
    vectors = builders.vectors(spark, list(enumerate(points.tolist())))
    rows = [sorted(map(tuple, knn_ivf(vectors.repartition(n), vectors.repartition(n), 10)[0].collect()))
            for n in (11, 17)]
    assert rows[0] == rows[1]


def test_outlier_vectors_widen_only_their_own_pairs():
    rng = np.random.default_rng(4)
    corpus = rng.normal(size=(3000, 50)).astype(np.float32).astype(np.float64)
    corpus[5], corpus[6, 3], corpus[7, 3] = 1e9, np.inf, -np.inf
    corpus[9] = corpus[8]
    queries, ids = corpus[:40], np.arange(3000)[::-1].copy()
    squares = (corpus ** 2).sum(axis=1)
    rows, _ = _shortlist(queries, squares[:40], corpus, squares, 10)
    ordinary = np.bincount(rows)[[i for i in range(40) if i != 5]]
    assert ordinary.max() <= 20
    q, c, distance, rank = local_top_k(np.arange(40), queries, ids, corpus, 10)
    for i in range(40):
        with np.errstate(invalid="ignore"):
            true = ((queries[i] - corpus) ** 2).sum(axis=1)
        true[np.isnan(true)] = np.inf
        best = np.lexsort((ids, true))[:10]
        found = c[q == i][np.argsort(rank[q == i])]
        if i != 5:  # at 1e9 sums in another order round differently
            assert found.tolist() == best.tolist()
        np.testing.assert_allclose(distance[q == i], true[best], rtol=1e-9)


def test_few_pairs_need_double_precision(monkeypatch):
    compared = []

    def counted(q, q_sq, c, c_sq, k):
        compared.append(len(q) * len(c))
        return _shortlist(q, q_sq, c, c_sq, k)

    monkeypatch.setattr(neighbors, "_shortlist", counted)
    rng = np.random.default_rng(8)
    # Far from zero, where products say little about distances.
    corpus = (1000 + rng.normal(size=(9000, 50))).astype(np.float32)
    ids = rng.permutation(9000)
    q, c, _, _ = local_top_k(ids[:600], corpus[:600], ids, corpus, 10)
    assert sum(compared) < 0.05 * 600 * 9000
    for i in range(0, 600, 50):
        true = ((corpus[i].astype(np.float64) - corpus) ** 2).sum(axis=1)
        assert c[q == i].tolist() == np.lexsort((ids, true))[:10].tolist()


def test_unknown_search(case):
    vectors, lists = case
    with pytest.raises(ValueError):
        rec.recommend_games(vectors, lists, dim=2, search="guess")


def test_approximate_search_on_the_traced_case(case):
    vectors, lists = case
    exact = {r["player_id"]: list(r["games"])
             for r in rec.recommend_games(vectors, lists, 10, 4, dim=2).collect()}
    approx = {r["player_id"]: list(r["games"])
              for r in rec.recommend_games(vectors, lists, 10, 4, dim=2,
                                           search="approximate").collect()}
    assert approx == exact


def test_holdout_hit_rate(spark):
    recs = builders.lists(spark, [(1, [5, 6, 7, 8]), (2, [5, 6, 7, 8]), (3, [9, 10, 11, 12])])
    before = builders.lists(spark, [(1, [1]), (2, [2]), (3, [3])])
    later = spark.createDataFrame([(1, 5), (1, 1), (2, 1), (2, 2), (4, 5)],
                                  "player_id bigint, game_id bigint")
    row = rec.holdout_hit_rate(recs, before, later).first()
    # Player 1 plays recommended game 5; player 2's only new game (1) was not recommended;
    # player 3 plays nothing new; player 4 had no recommendation.
    assert (row["recommended_players"], row["evaluated_players"], row["hits"]) == (3, 2, 1)
    assert row["hit_rate"] == 0.5


def test_rare_flags_are_found_wherever_they_are():
    from playrec.operators.neighbors import _few_true
    for shape, share in (((7, 13), 0.1), ((16, 64), 0.01), ((3, 1), 1.0), ((5, 8), 0.0)):
        flags = np.random.default_rng(3).random(shape) < share
        assert _few_true(flags).tolist() == np.flatnonzero(flags).tolist()


def test_nearest_of_two_parts_are_those_of_the_whole(spark):
    from playrec.operators.neighbors import knn_exact, merge_nearest
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(0, 3, 3)]) for i in range(60)]
    players = spark.createDataFrame(rows, "player_id bigint, embedding array<float>")
    parts = [knn_exact(players, players.where(part), 5) for part in ("player_id % 7 < 2", "player_id % 7 >= 2")]
    found = lambda df: sorted(map(tuple, df.select("player_id", "rank", "neighbor_id", "distance").collect()))
    assert found(merge_nearest(*parts, 5)) == found(knn_exact(players, players, 5))
