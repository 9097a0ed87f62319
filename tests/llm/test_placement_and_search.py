"""Sharding, source mixes and vector searches on small made-up tables."""

import math
from collections import Counter

import numpy as np
import pytest

from playrec.llm import graph_search, norm_search, shard_tree, source_mix


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    for n in (24, 25, 30):
        before = shard_tree.choose_shard(rows, "doc_id", shard_tree.regular_tree(n))
        both = shard_tree.choose_shard(before, "doc_id", shard_tree.regular_tree(n + 1), "grown").collect()
        assert {r.grown for r in both if r.grown != r.shard} == {n}
        assert set(Counter(r.shard for r in both)) == set(range(n))


def test_weights_move_rows_only_where_they_change(spark):
    rows = spark.range(6000).withColumnRenamed("id", "doc_id")
    tree = [(0, 0, 0, 1.0), (0, 0, 1, 1.0), (0, 1, 2, 1.0), (1, 2, 3, 3.0)]
    heavier = [(0, 0, 0, 1.0), (0, 0, 1, 1.0), (0, 1, 2, 1.0), (1, 2, 3, 6.0)]
    placed = shard_tree.choose_shard(shard_tree.choose_shard(rows, "doc_id", tree), "doc_id", heavier, "later").collect()
    assert {r.later for r in placed if r.later != r.shard} == {3}
    assert abs(Counter(r.shard for r in placed)[3] / 6000 - 0.5) < 0.03


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i,) for i in range(500)] + [(None,), (None,), (3,)], "doc_id bigint")
    placed = shard_tree.choose_shard(rows, "doc_id", shard_tree.regular_tree(5))
    slots = {}
    for r in shard_tree.number_slots(placed, "doc_id", 503).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def filled(sizes, weights, share, passes):
    """Targets by handing out what is over again and again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), share * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        given = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, more in given.items():
            target[s] += more
            if target[s] >= passes * sizes[s]:
                left += target[s] - passes * sizes[s]
                target[s] = passes * sizes[s]
                open_.discard(s)
    return target


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(1)
    rows = [(i, "w " * int(random.integers(0, 200)), random.choice(["a", "b", "c", "d", "Z"])) for i in range(600)]
    rows += [(1000 + i, "w " * 50, None) for i in range(30)] + [(None, None, "a"), (7, "w", "a")]
    docs = spark.createDataFrame([(d, t, None if s is None else str(s)) for d, t, s in rows],
                                 "doc_id bigint, text string, source string")
    mixed = source_mix.mix_sources(docs, [3, 1, 2]).collect()
    assert len(mixed) == len(rows)
    sizes = Counter()
    for r in mixed:
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    taken = Counter()
    for r in mixed:
        assert r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.02 * expected[s] + 16 for s in sizes)
    again = source_mix.mix_sources(docs.repartition(7), [3, 1, 2]).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def plain_quotas(claims):
    """Seat after seat to the highest quotient, the first of equal ones."""
    seats = dict.fromkeys(claims, 0)
    for _ in range(round(sum(claims.values()))):
        seats[max(seats, key=lambda i: (claims[i] / (2 * seats[i] + 1), -i))] += 1
    return {i: n for i, n in seats.items() if claims[i]}


def test_quotas_go_to_the_highest_quotients(spark):
    claims = dict(enumerate([530.0, 470.0, 121.0, 64.0, 15.0, 3.0, 0.0]))
    cells = spark.createDataFrame([(s, i, c * (1 + s)) for s in (0, 1) for i, c in claims.items()],
                                  "source int, cell int, claim double")
    found = {(r.source, r.cell): r.quota for r in source_mix.apportion(cells, "cell", ["source"]).collect()}
    assert found == {(s, i): n for s in (0, 1) for i, n in plain_quotas({i: c * (1 + s) for i, c in claims.items()}).items()}


def test_small_sources_get_their_words_and_documents(spark):
    rows = [(i, "one two three", "tiny") for i in range(12)] + [(100 + i, "w " * 900, "long") for i in range(9)]
    rows += [(1000 + i, "w " * 40, "big") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = source_mix.mix_sources(docs, [3, 1, 2]).collect()
    for source in ("tiny", "long", "big"):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target
        # Whole documents add up to the same share.
        assert abs(sum(r.copies for r in own) - sum(r.taken / r.size for r in own)) <= 1
    assert sum(r.taken for r in mixed if r.source == "tiny") == 72
    assert source_mix.take_mixed(docs, [3, 1, 2]).count() == sum(r.copies for r in mixed)


VECTORS = "vec_id bigint, embedding array<double>, stripe string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)


def odd_vectors(seed, n, dim):
    random = np.random.default_rng(seed)
    found = random.normal(size=(n, dim)) * random.choice([0.1, 1, 8], (n, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    rows += [(n + i, rows[3][1]) for i in range(40)]  # equal vectors tie
    return rows, [(9000, None), (9001, []), (9002, [None] * dim), (9003, [math.nan] * dim), (9004, [math.inf] * dim)]


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(norm_search, "BUCKET_ROWS", 50)
    monkeypatch.setattr(norm_search, "LEAST_ROWS", 200)
    rows, unusable = odd_vectors(1, 900, 12)
    rows += [(5000, [0.0] * 12), (5001, [1.0, 2.0]), (5002, [1e12] * 12)]
    table = vectors(spark, rows + unusable)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (12 - len(v)) for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 25 == 0):
        scores = sorted((-min(2**63 - 1, max(-2**63, sum(a * b for a, b in zip(whole[q], v)))), i)
                        for i, v in whole.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert set(map(tuple, norm_search.top_products(table.where("vec_id % 25 = 0"), table).collect())) == expected


def test_graph_search_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 700)
    rows, unusable = odd_vectors(2, 1500, 16)
    table = vectors(spark, rows + unusable + [(9005, [0.0] * 16)])
    found = graph_search.nearest(table.where("vec_id % 20 = 0"), table, k=20).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = total = 0
    for q in ids[ids % 20 == 0]:
        scores = matrix @ matrix[ids == q][0]
        best = [i for i in ids[np.lexsort((ids, -scores.round(9)))] if i != q][:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(math.isclose(r.score, scores[ids == r.vec_id][0], abs_tol=1e-9) for r in own)
        hits, total = hits + len(set(best) & {r.vec_id for r in own}), total + 20
    assert hits / total >= 0.9


@pytest.mark.parametrize("search", [norm_search.top_products, graph_search.nearest])
def test_searches_of_few_or_no_vectors(spark, search):
    none = vectors(spark, [])
    assert search(none, none).count() == 0
    three = vectors(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])])
    assert [r.vec_id for r in search(three.where("vec_id = 1"), three).orderBy("rank").collect()] == [2, 3]


def test_mix_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert source_mix.mix_sources(empty, [3, 1, 2]).count() == 0
    assert source_mix.take_mixed(empty, [3, 1, 2]).columns == empty.columns
