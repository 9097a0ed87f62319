"""Segments, campaign recommendations, replayed plays and saved results."""

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest
from playrec.operators import extract as ext
from playrec.operators import recommend as rec
from playrec.operators import segments
from playrec.operators.segments import segment_players
from playrec.plans import extract, model
from playrec.sources.warehouse import Warehouse
from playrec.workspace import saved_path
from tests import builders
from tests.oracle import duck_rows


# -- segments

def _settled(rows, points):
    """The share of players no farther from their own segment's mean than from any other."""
    ids = sorted(points)
    x = np.array([points[i] for i in ids], float)
    own = np.array([dict(rows)[i] for i in ids])
    centers = np.stack([x[own == s].mean(axis=0) for s in np.unique(own)])
    apart = ((x[:, None] - centers) ** 2).sum(axis=2)
    return (apart[np.arange(len(x)), np.searchsorted(np.unique(own), own)] <= apart.min(axis=1) * (1 + 1e-6)).mean()


def test_segments_do_not_depend_on_row_order_and_are_all_used(spark):
    random = np.random.default_rng(2)
    # Most players share one vector; the others leave some starting centres without players.
    points = {i: [0.0, 0.0] if i % 3 else random.normal(size=2).tolist() for i in range(300)}
    rows = list(points.items())
    first = sorted(map(tuple, segment_players(builders.vectors(spark, rows), 7).collect()))
    other = segment_players(builders.vectors(spark, rows[::-1]).repartition(5), 7).collect()
    assert first == sorted(map(tuple, other))
    assert {s for _, s in first} == set(range(7))
    assert _settled(first, {i: np.float32(v) for i, v in points.items()}) >= 0.99


def test_fewer_vectors_than_segments(spark):
    rows = segment_players(builders.vectors(spark, [(1, [0.0]), (2, [-0.0]), (3, [5.0])]), 4).collect()
    assert sorted(r.segment for r in rows) in ([0, 0, 1], [0, 1, 1])
    assert segment_players(builders.vectors(spark, []), 4).count() == 0


def test_rounds_read_vectors_in_the_precision_given(spark):
    near, far = 1.0, 1.0 + 2.0 ** -40
    frames = {"f4": np.float32([[near, 2.0]]), "f8": np.float64([[far, 2.0]])}
    for precision, rows in frames.items():
        kept = next(segments._as_bytes(precision)([pd.DataFrame({"embedding": list(rows)})]))
        assert np.array_equal(np.frombuffer(kept["vector"][0], precision), rows[0])
    vectors = spark.createDataFrame([(1, [near]), (2, [far])], "player_id bigint, embedding array<double>")
    assert len({r.segment for r in segment_players(vectors, 2).collect()}) == 2


# -- recommendations for everybody


# -- saved results

def test_replayed_plays_are_kept_once_and_quarantined(spark, sf001):
    extract.replayed_plays(spark, sf001)
    fact = Warehouse(spark, sf001).fact_play
    read = lambda name: spark.read.parquet(saved_path(spark, sf001, "replayed_plays", name))
    plays, removed = read("plays"), read("replayed")
    assert plays.count() == fact.distinct().count() and plays.count() + removed.count() == fact.count()
    assert ext.replay_report(ext.count_copies(plays)).where("rows_removed > 0").count() == 0


# -- the model on later plays


def test_holdout(spark, sf0001):
    first, again = (model.ggr_model_holdout(spark, sf0001).collect() for _ in range(2))
    assert first == again and len(first) == 1
    part = lambda sign: f"""SELECT player_id, coalesce(sum(ggr), 0)::FLOAT AS label FROM fact_play
                            WHERE player_id IS NOT NULL AND date_id {sign} 20220101 GROUP BY player_id"""
    sql = f"""WITH a AS ({part('<')}), b AS ({part('>=')})
              SELECT count(*), avg(abs(label::DOUBLE - (SELECT median(label::DOUBLE) FROM a)))
              FROM b WHERE player_id IN (SELECT player_id FROM a)"""
    n_players, constant = duck_rows(sf0001, sql)[1][0]
    assert first[0].n_players == n_players < 10_000 and first[0].constant_loss == pytest.approx(constant)
    assert math.isfinite(first[0].model_loss) and first[0].model_loss >= 0
    assert model.ggr_model_holdout(spark, sf0001, 1).first().model_loss is None


def test_new_players_leave_earlier_vectors_alone(spark, sf0001):
    rows = {r.player_id: r for r in model.embed_new_players(spark, sf0001).collect()}
    sql = """SELECT player_id, min(loaded_at) >= TIMESTAMPTZ '2022-07-01 00:00:00+00' FROM fact_play
             WHERE player_id IS NOT NULL GROUP BY player_id"""
    assert {p: r.is_new for p, r in rows.items()} == dict(duck_rows(sf0001, sql)[1])
    assert all(len(r.embedding) == 50 and all(map(math.isfinite, r.embedding)) for r in rows.values())
    # A later cutoff only trains more players first; an earlier table without new ones has none.
    everybody = model.embed_new_players(spark, sf0001, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).collect()
    trained = {r.player_id: r.embedding for r in model.embed_players(spark, sf0001).collect()}
    assert {r.player_id: r.embedding for r in everybody} == trained and not any(r.is_new for r in everybody)
