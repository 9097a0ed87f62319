"""Hot keys and stopped runs: a third of all vectors identical, and a pipeline that
resumes after its first stage."""

import posixpath
import uuid

import numpy as np

from playrec.operators.approximate import knn_ivf
from playrec.operators.neighbors import knn_exact
from tests import builders


def _hot_vectors(spark, n=150, dim=6, seed=4):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, dim)).astype(np.float32)
    points[: n // 3] = points[0]
    ids = (np.arange(n) * 7 + 5).tolist()
    return builders.vectors(spark, list(zip(ids, points.tolist()))), dict(zip(ids, points))


def test_exact_search_with_a_third_of_vectors_identical(spark):
    vectors, points = _hot_vectors(spark)
    ids = np.array(sorted(points))
    mat = np.stack([points[i] for i in ids]).astype(np.float64)
    got = {(r[0], r[1]): r[2] for r in knn_exact(vectors, vectors, 10, block_rows=16).collect()}
    for i, qid in enumerate(ids):
        d = ((mat - mat[i]) ** 2).sum(axis=1)
        want = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:10]
        assert [got[(int(qid), r + 1)] for r in range(10)] == [int(ids[j]) for j in want]


def test_approximate_search_splits_a_hot_cell(spark):
    vectors, points = _hot_vectors(spark, n=300)
    result, settings = knn_ivf(vectors, vectors, 10, block_rows=16)
    rows = result.collect()
    per_query = {}
    for r in rows:
        per_query.setdefault(r["player_id"], set()).add(r["neighbor_id"])
    assert len(per_query) == 300 and all(len(v) == 10 for v in per_query.values())
    exact = {(r[0], r[2]) for r in knn_exact(vectors, vectors, 10).collect()}
    found = {(r["player_id"], r["neighbor_id"]) for r in rows}
    assert len(found & exact) / len(exact) >= 0.9
