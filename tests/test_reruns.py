"""What a second run returns: new data, other parameters, held results, stopped runs."""

import datetime as dt
import os
import uuid

import pytest

from playrec.operators import extract as ops
from playrec.operators.recommend import holdout_hit_rate
from playrec.plans import extract, model, recommend
from playrec.workspace import job_path
from tests import builders

TABLES = ("dim_game", "dim_provider", "dim_operator", "dim_player", "player_vectors")


@pytest.fixture
def growing(spark, sf0001, tmp_path):
    """A data folder with half of the players' plays, and a function that loads the rest."""
    for name in TABLES:
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    fact = spark.read.parquet(os.path.join(sf0001, "fact_play.parquet"))
    path = str(tmp_path / "fact_play.parquet")
    fact.where("player_id % 2 = 0").write.parquet(path)
    return str(tmp_path), lambda: fact.where("player_id % 2 = 1 or player_id is null").write.mode("append").parquet(path)


def test_two_results_can_be_held_at_once(spark, sf0001):
    corpus = recommend.neighbor_corpus(spark, sf0001)
    lists = extract.player_game_lists(spark, sf0001)
    extract.player_game_lists(spark, sf0001).count()
    assert corpus.count() > 0 and lists.count() > 0


def test_resumable_folders_do_not_depend_on_the_session(spark, sf0001):
    assert job_path(spark, sf0001, "x") == job_path(spark.newSession(), sf0001, "x")


def test_nobody_to_evaluate_gives_no_rate(spark):
    none = spark.createDataFrame([], "player_id bigint, games array<bigint>")
    pairs = spark.createDataFrame([], "player_id bigint, game_id bigint")
    assert holdout_hit_rate(none, none, pairs).first().hit_rate is None


def test_months_without_revenue_have_no_share(spark):
    plays = builders.fact(spark, [(20220101, 1, 1, "GR", 1, 5, 1), (20220101, 1, 1, "GR", 1, -5, 1)])
    rows = ops.provider_revenue_share(plays, builders.games(spark, [(1, 1)]), builders.providers(spark, [(1, "1st")]))
    assert [r.ggr_share for r in rows.collect()] == [None]


def test_lapsed_players(spark):
    plays = builders.fact(spark, [(20220101, 1, 1, "GR", 1, 1, 1), (20220131, 1, 1, "GR", 1, 1, 1),
                                  (20220230, 2, 1, "GR", 1, 1, 1), (None, 3, 1, "GR", 1, 1, 1),
                                  (20220228, None, 1, "GR", 1, 1, 1), (20220228, 4, None, "GR", 1, 1, 1)])
    assert {r[0]: r[2] for r in ops.lapsed_players(plays).collect()} == {1: 28, 2: None, 3: None, 4: 0}
