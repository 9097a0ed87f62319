"""Mergeable per-key aggregates: how a batch of plays is summarised, and how any
number of summaries fold into one.

Counts and exact sums add up, and game sets unite, so a table built from all rows
at once equals one folded from summaries of any split of the rows. That is what
lets upserts and streams touch only the new rows, however late they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.operators import extract as ops


@dataclass(frozen=True)
class Rollup:
    """``summarize`` turns plays into one row per key; ``fold`` merges a union of such
    rows into one row per key; ``columns`` is the order of the output."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]


def _fold_features(parts: DataFrame) -> DataFrame:
    return parts.groupBy("player_id").agg(
        F.sum("country_count").alias("country_count"),
        F.sum("ggr").cast("decimal(28,4)").alias("ggr"),
        F.sum("turnover").cast("decimal(28,2)").alias("turnover"),
        F.sum("round_count").alias("round_count"))


PLAYER_FEATURES = Rollup(
    "player_features", ("player_id",),
    ("player_id", "country_count", "ggr", "turnover", "round_count"),
    ops.player_features, _fold_features)


def _fold_daily(parts: DataFrame) -> DataFrame:
    return parts.groupBy("player_id", "date_id", "game_id").agg(
        F.sum("play_times").alias("play_times"))


DAILY_PLAY_COUNTS = Rollup(
    "daily_play_counts", ("player_id", "date_id", "game_id"),
    ("player_id", "date_id", "game_id", "play_times"),
    ops.daily_play_counts_by_day, _fold_daily)


def _fold_lists(parts: DataFrame) -> DataFrame:
    return parts.groupBy("player_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("games")))).alias("games"))


def player_game_lists(games: DataFrame, providers: DataFrame) -> Rollup:
    """First-party game lists; the game and provider dimensions stay fixed for the job."""
    return Rollup(
        "player_game_lists", ("player_id",), ("player_id", "games"),
        lambda fact: ops.player_game_lists(fact, games, providers), _fold_lists)
