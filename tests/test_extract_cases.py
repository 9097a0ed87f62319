"""A hand-traced extraction case: party labels, NULL keys, a game without a provider,
a game never played, NULL dates and all-NULL sums."""

from decimal import Decimal

import pytest

from playrec.operators import extract as ops
from tests import builders

PROVIDERS = [(1, "1st Party"), (2, "in-house 1ST party"), (3, "3rd party content"), (4, None),
             (5, "3rd, was 1st"), (6, "Unknown")]
GAMES = [(10, 1), (11, 2), (12, 3), (13, 4), (14, 5), (15, 99), (16, 1)]
PLAYS = [
    (20220101, 1, 10, "GR", 10, 2, 5),
    (20220101, 1, 10, "GR", 20, -3, 7),
    (20220102, 1, 10, None, 5, 1, 1),
    (20220102, 1, 12, "GR", 8, 8, 2),
    (20220101, 2, 11, "MT", 4, 1, 3),
    (20220102, 2, 11, "MT", 6, 1, 3),
    (None, 2, 14, "MT", 1, 0.5, 1),
    (20220103, 3, 13, None, None, None, None),
    (20220103, 4, 15, "SE", 9, -9, 4),
    (20220103, None, 10, "SE", 2, 2, 1),
    (20220104, 4, None, "SE", 1, 1, 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (builders.fact(spark, PLAYS), builders.games(spark, GAMES),
            builders.providers(spark, PROVIDERS))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_player_game_party(tables):
    out = rows(ops.player_game_party(*tables))
    assert out == sorted([(1, 10, "1st Party"), (2, 11, "1st Party"), (2, 14, "1st Party"),
                          (None, 10, "1st Party")], key=repr)


def test_first_party_games(tables):
    assert sorted(r[0] for r in ops.first_party_games(*tables).collect()) == [10, 11, 14]


def test_player_features(tables):
    fact, _, _ = tables
    got = {r[0]: tuple(r[1:]) for r in ops.player_features(fact).collect()}
    d = Decimal
    assert got[1] == (3, d("8.0000"), d("43.00"), 15)
    assert got[2] == (3, d("2.5000"), d("11.00"), 7)
    assert got[3] == (0, None, None, None)
    assert got[4] == (2, d("-8.0000"), d("10.00"), 5)
    assert got[None] == (1, d("2.0000"), d("2.00"), 1)


def test_daily_play_counts(tables):
    fact, _, _ = tables
    assert sorted(tuple(r) for r in ops.daily_play_counts(fact).collect()) == sorted(
        [(1, 10, 1), (1, 10, 2), (1, 12, 1), (2, 11, 1), (2, 11, 1), (2, 14, 0), (3, 13, 1),
         (4, 15, 1)])


def test_player_game_lists(tables):
    assert sorted((r[0], list(r[1])) for r in ops.player_game_lists(*tables).collect()) == [
        (1, [10]), (2, [11, 14])]


def test_active_players_in_order(tables):
    fact, _, _ = tables
    assert [r[0] for r in ops.active_players(fact).collect()] == [1, 2, 3, 4]


def test_flag_first_party_keeps_every_pair(tables):
    got = {(r[0], r[1]): r[2] for r in ops.flag_first_party(*tables).collect()}
    assert got[(1, 10)] == 1 and got[(1, 12)] is None and got[(4, None)] is None
    assert len(got) == len({(p[1], p[2]) for p in PLAYS})


def test_unmatched_reasons(tables):
    got = sorted(((r["game_id"], r["reason"]) for r in ops.unmatched_plays(*tables).collect()),
                 key=repr)
    assert got == sorted([(None, "no_game"), (15, "unknown_provider")], key=repr)


def test_normalize_party_laws(spark):
    labels = [(1, "1st Party"), (2, "In-house 1ST party"), (3, " 1st Party "), (4, "3rd, was 1st"),
              (5, "3RD party"), (6, "Third party"), (7, "first party"), (8, "１st Party"),
              (9, None), (10, ""), (11, "Unknown")]
    out = {r[0]: r[2] for r in ops.normalized_parties(builders.providers(spark, labels)).collect()}
    assert [out[i] for i in range(1, 12)] == [
        "1st Party", "1st Party", "1st Party", "1st Party", "3rd Party", "Third party",
        "first party", "１st Party", None, "", "Unknown"]
    again = builders.providers(spark, [(i, v) for i, v in out.items()])
    assert {r[0]: r[2] for r in ops.normalized_parties(again).collect()} == out
    fp = {r[0] for r in ops.first_party_providers(builders.providers(spark, labels)).collect()}
    upper = builders.providers(spark, [(i, v.upper() if v else v) for i, v in labels])
    assert fp == {1, 2, 3, 4}
    assert {r[0] for r in ops.first_party_providers(upper).collect()} == fp


def test_duplicate_game_keys(spark):
    games = spark.createDataFrame(
        [(1, "A", 1), (1, "A", 1), (2, "B", 1), (2, "b", 2), (3, "C", None), (3, None, None)],
        "game_id bigint, game_name string, provider_id bigint")
    got = sorted(tuple(r) for r in ops.duplicate_game_keys(games).collect())
    assert got == [(1, 2, 1, 1), (2, 2, 2, 2), (3, 2, 0, 1)]


def test_repeated_dimension_key_gives_two_labels(spark):
    fact = builders.fact(spark, [(20220101, 1, 10, "GR", 1, 1, 1)])
    games = builders.games(spark, [(10, 1), (10, 2)])
    providers = builders.providers(spark, [(1, "1st Party"), (2, "1ST party")])
    assert ops.player_game_party(fact, games, providers).count() == 2
    assert ops.plays_with_provider(fact, games, providers).count() == 2
    assert ops.player_game_lists(fact, games, providers).first()["games"] == [10]


def test_empty_fact_table(spark):
    fact = builders.fact(spark, [])
    games = builders.games(spark, GAMES)
    providers = builders.providers(spark, PROVIDERS)
    assert ops.player_features(fact).count() == 0
    assert ops.player_game_lists(fact, games, providers).count() == 0
    assert ops.player_count(fact).first()["n_players"] == 0


def test_no_first_party_provider(spark):
    fact = builders.fact(spark, PLAYS)
    games = builders.games(spark, GAMES)
    providers = builders.providers(spark, [(p, "3rd Party") for p, _ in PROVIDERS])
    assert ops.player_game_party(fact, games, providers).count() == 0
    assert ops.flag_first_party(fact, games, providers).filter("is_first_party = 1").count() == 0


def test_late_load_profile(spark):
    import datetime as dt
    plays = [
        (20220101, 1, 10, "GR", 1, 1, 1, dt.datetime(2022, 1, 2, 6, 0)),
        (20220101, 1, 10, "GR", 1, 2, 1, dt.datetime(2022, 1, 3, 6, 0)),
        (20211201, 2, 10, "GR", 1, 3, 1, dt.datetime(2022, 1, 3, 23, 59)),
        (None, 3, 10, "GR", 1, 4, 1, dt.datetime(2022, 1, 3, 1, 0)),
    ]
    got = {str(r["load_date"]): (r["plays"], r["late_plays"], r["late_ggr"], r["max_days_late"])
           for r in ops.late_load_profile(builders.fact(spark, plays)).collect()}
    assert got["2022-01-02"] == (1, 0, None, 1)
    assert got["2022-01-03"][:2] == (3, 2)
    assert float(got["2022-01-03"][2]) == 5.0 and got["2022-01-03"][3] == 33


def test_provider_revenue_share(tables):
    rows = ops.provider_revenue_share(*tables).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r)
    assert set(by_month) == {202201}
    shares = [r["ggr_share"] for r in by_month[202201]]
    # Provider 4's only play has no revenue, so its share is NULL.
    assert shares.count(None) == 1
    assert abs(sum(x for x in shares if x is not None) - 1.0) < 1e-9
    labels = {r["provider_id"]: r["party_normalized"] for r in rows}
    assert labels[1] == "1st Party" and labels[2] == "1st Party" and labels[3] == "3rd Party"
