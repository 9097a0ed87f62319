"""Extraction from the star schema: the four datasets the recommender is built from,
and the lookups and checks around them.

The fact table is the only large input. Every operator here reads it once, in a
single pass that a broadcast dimension join (checked for size) and a map-side
partial aggregation keep free of fact-side shuffles until the final grouping.
Skewed keys (a hot game, a house test account) only meet partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrec.functions.party import FIRST_PARTY, is_first_party, normalize_party
from playrec.operators.sizing import broadcast_if_small


# -- dimensions -------------------------------------------------------------------------

def first_party_providers(providers: DataFrame) -> DataFrame:
    """Providers whose party label contains ``1st`` in any case; columns as stored."""
    return providers.filter(is_first_party(F.col("party"))).select("provider_id", "party")


def normalized_parties(providers: DataFrame) -> DataFrame:
    """Every provider with its stored label and the canonical one."""
    return providers.select("provider_id", "party",
                            normalize_party(F.col("party")).alias("party_normalized"))


def game_providers(games: DataFrame, providers: DataFrame) -> DataFrame:
    """dim_game joined to dim_provider: (game_id, provider_id, party); NULL keys drop out.
    A game or provider repeated in its dimension multiplies rows."""
    return (games.select("game_id", "provider_id")
            .join(providers.select("provider_id", "party"), "provider_id")
            .select("game_id", "provider_id", "party"))


def first_party_game_labels(games: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (game_id, stored party label) of games with a first-party provider."""
    return (game_providers(games, first_party_providers(providers))
            .select("game_id", "party").distinct())


def first_party_game_ids(games: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct ids of games having some dim_game row whose provider is first party."""
    return game_providers(games, first_party_providers(providers)).select("game_id").distinct()


def duplicate_game_keys(games: DataFrame) -> DataFrame:
    """Game ids with several dim_game rows, and how many distinct providers and names."""
    return (games.groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("provider_id").alias("provider_count"),
                 F.countDistinct("game_name").alias("name_count"))
            .filter(F.col("row_count") >= 2))


# -- fact joins -------------------------------------------------------------------------

def plays_with_provider(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner join fact -> game -> provider, dimensions joined first and broadcast."""
    dims = broadcast_if_small(game_providers(games, providers))
    return (fact.join(dims, "game_id")
            .select("date_id", "player_id", "game_id", "country", "turnover", "ggr",
                    "round_count", "provider_id", "party"))


def unmatched_plays(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Fact rows that join no (game, provider) pair, with the first reason that applies:
    no_game, unknown_game, no_provider or unknown_provider."""
    known_provider = providers.select("provider_id").distinct().withColumn("_known", F.lit(1))
    status = (games.select("game_id", "provider_id")
              .join(broadcast_if_small(known_provider), "provider_id", "left")
              .groupBy("game_id")
              .agg(F.max("_known").alias("_joins"),
                   F.count("provider_id").alias("_with_provider")))
    reason = (F.when(F.col("game_id").isNull(), F.lit("no_game"))
              .when(F.col("_with_provider").isNull(), F.lit("unknown_game"))
              .when(F.col("_joins").isNotNull(), F.lit(None).cast("string"))
              .when(F.col("_with_provider") == 0, F.lit("no_provider"))
              .otherwise(F.lit("unknown_provider")))
    return (fact.join(broadcast_if_small(status), "game_id", "left")
            .select("date_id", "player_id", "game_id", "ggr", "loaded_at",
                    reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a value in every column; repeats kept."""
    return df.na.drop(how="any")


# -- the four extracted datasets ---------------------------------------------------------

def player_game_party(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (player, first-party game, stored label) triples, then the label normalised.

    A game reaching two differently spelled first-party labels gives two rows.
    """
    labels = broadcast_if_small(first_party_game_labels(games, providers))
    return (fact.select("player_id", "game_id")
            .join(labels, "game_id")
            .select("player_id", "game_id", "party")
            .distinct()
            .withColumn("party", normalize_party(F.col("party"))))


def first_party_games(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """First-party games somebody played, each labelled ``1st Party``."""
    fp = broadcast_if_small(first_party_game_ids(games, providers))
    return (fact.select("game_id").join(fp, "game_id", "left_semi").distinct()
            .withColumn("party", F.lit(FIRST_PARTY)))


def player_features(fact: DataFrame) -> DataFrame:
    """Per player (NULL player is a group): rows with a country, and exact sums of
    ggr, turnover and rounds (NULL when every value is NULL)."""
    return fact.groupBy("player_id").agg(
        F.count("country").alias("country_count"),
        F.sum("ggr").alias("ggr"),
        F.sum("turnover").alias("turnover"),
        F.sum("round_count").alias("round_count"))


def daily_play_counts_by_day(fact: DataFrame) -> DataFrame:
    """Rows per (player, day, game) counting non-null days; NULL day is a key value.
    Groups with a NULL player or game are left out."""
    return (fact.filter(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
            .groupBy("player_id", "date_id", "game_id")
            .agg(F.count("date_id").alias("play_times")))


def daily_play_counts(fact: DataFrame) -> DataFrame:
    """Daily counts with the day dropped: a pair appears once per day it was played."""
    return daily_play_counts_by_day(fact).select("player_id", "game_id", "play_times")


def first_party_daily_play_counts(fact: DataFrame, games: DataFrame,
                                  providers: DataFrame) -> DataFrame:
    """Daily counts of first-party games only; the game filter runs before grouping."""
    fp = broadcast_if_small(first_party_game_ids(games, providers))
    return daily_play_counts(fact.join(fp, "game_id", "left_semi"))


def player_game_pairs(fact: DataFrame) -> DataFrame:
    """Distinct (player, game), NULL a value in either column."""
    return fact.select("player_id", "game_id").distinct()


def flag_first_party(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Every distinct (player, game) pair with is_first_party 1 or NULL (never 0)."""
    fp = broadcast_if_small(first_party_game_ids(games, providers)
                            .withColumn("is_first_party", F.lit(1)))
    return player_game_pairs(fact).join(fp, "game_id", "left").select(
        "player_id", "game_id", "is_first_party")


def first_party_plays(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (player, game) with both known and the game first party."""
    fp = broadcast_if_small(first_party_game_ids(games, providers))
    return (fact.select("player_id", "game_id")
            .filter(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
            .join(fp, "game_id", "left_semi")
            .distinct()
            .select("player_id", "game_id"))


def player_game_lists(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Each known player's ascending distinct first-party games; no row without one.

    collect_set is partially aggregated per task, and a set is bounded by the
    catalogue, so a heavy player never holds more than the games there are.
    """
    fp = broadcast_if_small(first_party_game_ids(games, providers))
    return (fact.select("player_id", "game_id")
            .filter(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
            .join(fp, "game_id", "left_semi")
            .groupBy("player_id")
            .agg(F.array_sort(F.collect_set("game_id")).alias("games")))


def player_count(fact: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null players."""
    return fact.agg(F.countDistinct("player_id").alias("n_players"))


def active_players(fact: DataFrame) -> DataFrame:
    """Sorted distinct known players with at least one play of a known game id."""
    return (fact.filter(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
            .select("player_id").distinct().orderBy("player_id"))


def example_players(fact: DataFrame) -> DataFrame:
    """Distinct non-null player ids: the players the model embeds."""
    return fact.filter(F.col("player_id").isNotNull()).select("player_id").distinct()


def calendar_day(date_id: Column) -> Column:
    """The date that a yyyymmdd number names, NULL if it names none."""
    digits = date_id.cast("string")
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def count_copies(plays: DataFrame) -> DataFrame:
    """Distinct rows of ``plays`` with ``copies``, how often each occurs. NULL equals NULL, text is
    compared exactly. Copies are counted before rows are shuffled."""
    return plays.groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("copies"))


def replay_report(counted: DataFrame) -> DataFrame:
    """Per load day (UTC): rows kept (one of each) and removed (the other copies), and the turnover
    and revenue of the removed ones."""
    more = (F.col("copies") - 1).cast("decimal(9,0)")
    amount = lambda column: F.sum(more * F.coalesce(column, F.lit(0)))
    return (counted.groupBy(utc_day(F.col("loaded_at")).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows_kept"), F.sum(F.col("copies") - 1).alias("rows_removed"),
                 amount("turnover").cast("decimal(28,2)").alias("turnover_removed"),
                 amount("ggr").cast("decimal(28,4)").alias("ggr_removed")))


def late_load_profile(fact: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load day (UTC): plays loaded, plays loaded ``late_days`` or more days after their
    play day, the late plays' revenue, and the greatest delay in days.

    The load day comes from the instant itself, not the session time zone; a play with
    no play day, or one that is no calendar day, is never late.
    """
    load_day = utc_day(F.col("loaded_at"))
    play_day = calendar_day(F.col("date_id"))
    delay = F.datediff(load_day, play_day)
    late = delay >= F.lit(late_days)
    return (fact.select(load_day.alias("load_date"), delay.alias("_delay"), late.alias("_late"),
                        "ggr")
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(F.col("_late"), F.lit(1))).alias("late_plays"),
                 F.sum(F.when(F.col("_late"), F.col("ggr"))).alias("late_ggr"),
                 F.max("_delay").alias("max_days_late")))


def provider_revenue_share(fact: DataFrame, games: DataFrame, providers: DataFrame) -> DataFrame:
    """Per play month (yyyymm) and provider: plays, turnover and revenue through the star
    join, the provider's canonical party label, and its share of the month's revenue.

    A game listed under two providers counts for both, as in the star join. The share is
    taken over the grouped rows (one per month and provider), a table far smaller than
    the plays.
    """
    month = F.floor(F.col("date_id") / F.lit(100)).cast("bigint")
    grouped = (plays_with_provider(fact, games, providers)
               .filter(F.col("date_id").isNotNull())
               .groupBy(month.alias("month"), "provider_id", "party")
               .agg(F.count(F.lit(1)).alias("plays"), F.sum("turnover").alias("turnover"),
                    F.sum("ggr").alias("ggr")))
    month_total = Window.partitionBy("month")
    return grouped.select(
        "month", "provider_id", normalize_party(F.col("party")).alias("party_normalized"),
        "plays", "turnover", "ggr",
        F.try_divide(F.col("ggr").cast("double"), F.sum("ggr").over(month_total).cast("double"))
        .alias("ggr_share"))


def lapsed_players(fact: DataFrame) -> DataFrame:
    """Per player: their last play day and the days from it to the last play day of all.

    A ``date_id`` that is no calendar day (yyyymmdd) is no play day; players without one
    get NULLs. One value, the last day of all, is joined to the players.
    """
    days = fact.select("player_id", calendar_day(F.col("date_id")).alias("day"))
    last = days.agg(F.max("day").alias("last_day"))
    return (days.filter(F.col("player_id").isNotNull())
            .groupBy("player_id").agg(F.max("day").alias("last_play_date"))
            .join(F.broadcast(last))
            .select("player_id", "last_play_date",
                    F.datediff("last_day", "last_play_date").alias("days_since_last_play")))
