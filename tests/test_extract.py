import pytest

from playrec.plans import extract as plans
from tests.oracle import assert_same_rows

CASES = [
    ("first_party_providers", plans.first_party_providers, plans.FIRST_PARTY_PROVIDERS_SQL),
    ("normalize_party", plans.normalize_party, plans.NORMALIZE_PARTY_SQL),
    ("duplicate_game_keys", plans.duplicate_game_keys, plans.DUPLICATE_GAME_KEYS_SQL),
    ("plays_with_provider", plans.plays_with_provider, plans.PLAYS_WITH_PROVIDER_SQL),
    ("unmatched_plays", plans.unmatched_plays, plans.UNMATCHED_PLAYS_SQL),
    ("drop_incomplete_plays", plans.drop_incomplete_plays, plans.DROP_INCOMPLETE_PLAYS_SQL),
    ("player_game_party", plans.player_game_party, plans.PLAYER_GAME_PARTY_SQL),
    ("first_party_games", plans.first_party_games, plans.FIRST_PARTY_GAMES_SQL),
    ("player_features", plans.player_features, plans.PLAYER_FEATURES_SQL),
    ("daily_play_counts", plans.daily_play_counts, plans.DAILY_PLAY_COUNTS_SQL),
    ("first_party_daily_play_counts", plans.first_party_daily_play_counts,
     plans.FIRST_PARTY_DAILY_PLAY_COUNTS_SQL),
    ("player_game_pairs", plans.player_game_pairs, plans.PLAYER_GAME_PAIRS_SQL),
    ("flag_first_party", plans.flag_first_party, plans.FLAG_FIRST_PARTY_SQL),
    ("first_party_plays", plans.first_party_plays, plans.FIRST_PARTY_PLAYS_SQL),
    ("player_game_lists", plans.player_game_lists, plans.PLAYER_GAME_LISTS_SQL),
    ("player_count", plans.player_count, plans.PLAYER_COUNT_SQL),
    ("late_load_profile", plans.late_load_profile, plans.LATE_LOAD_PROFILE_SQL),
    ("provider_revenue_share", plans.provider_revenue_share, plans.PROVIDER_REVENUE_SHARE_SQL),
    ("lapsed_players", plans.lapsed_players, plans.LAPSED_PLAYERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def test_active_players_sorted(spark, sf001):
    assert_same_rows(plans.active_players(spark, sf001), sf001, plans.ACTIVE_PLAYERS_SQL,
                     ordered=True)
