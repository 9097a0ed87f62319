"""Tables kept current by merges and streams equal the tables built at once."""

import datetime as dt
import posixpath
import uuid

from playrec.operators import extract as ops
from playrec.operators import rollups
from playrec.sources import schemas
from playrec.sources.batches import BatchedTable
from playrec.streaming.rollups import run_until_caught_up
from playrec.workspace import work_path
from tests import builders

EARLY = dt.datetime(2022, 1, 2, 6, 0)
LATE = dt.datetime(2022, 9, 1, 6, 0)
PLAYS = [
    (20220101, 1, 10, "GR", 10, 2, 5, EARLY),
    (20220101, 1, 10, "GR", 10, 2, 5, LATE),
    (20220101, 1, 11, None, 1, None, 1, LATE),
    (None, 2, 10, "MT", 3, 1, 1, EARLY),
    (20220102, None, 10, "SE", 2, 2, 1, LATE),
    (20220103, 3, 12, None, None, None, None, EARLY),
]


def _table(spark, rollup, schema):
    return BatchedTable(spark, work_path(spark, "tests", "merged", uuid.uuid4().hex), rollup,
                       schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_retried_and_later_batches(spark):
    fact = builders.fact(spark, PLAYS)
    table = _table(spark, rollups.PLAYER_FEATURES, schemas.PLAYER_FEATURES)
    assert table.read().count() == 0
    table.put(fact.filter("loaded_at < '2022-07-01'"), "first")
    # A batch that was cut off, then written again.
    table.put(fact.filter("loaded_at >= '2022-07-01'").limit(1), "second")
    table.put(fact.filter("loaded_at >= '2022-07-01'"), "second")
    assert _rows(table.read()) == _rows(ops.player_features(fact))
    table.put(fact, "third")
    assert _rows(table.read()) == _rows(ops.player_features(fact.union(fact)))


def test_stream_restart_gives_the_full_result(spark):
    fact = builders.fact(spark, PLAYS)
    games = builders.games(spark, [(10, 1), (11, 2), (12, 1)])
    providers = builders.providers(spark, [(1, "1st Party"), (2, "3rd Party")])
    run = work_path(spark, "tests", "stream", uuid.uuid4().hex)
    landing = posixpath.join(run, "landing")
    table = BatchedTable(spark, posixpath.join(run, "table"),
                        rollups.player_game_lists(games, providers), schemas.GAME_LISTS)
    checkpoint = posixpath.join(run, "checkpoint")
    fact.filter("loaded_at < '2022-07-01'").write.parquet(posixpath.join(landing, "a"))
    first = run_until_caught_up(spark, landing + "/*", table, checkpoint, 1)
    early = fact.filter("loaded_at < '2022-07-01'")
    assert _rows(first) == _rows(ops.player_game_lists(early, games, providers))
    fact.filter("loaded_at >= '2022-07-01'").write.parquet(posixpath.join(landing, "b"))
    final = run_until_caught_up(spark, landing + "/*", table, checkpoint, 1)
    again = run_until_caught_up(spark, landing + "/*", table, checkpoint, 1)
    want = _rows(ops.player_game_lists(fact, games, providers))
    assert _rows(final) == want and _rows(again) == want
