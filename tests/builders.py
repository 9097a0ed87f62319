"""Small tables built by the tests, with the declared schemas of the real ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from playrec.sources import schemas

LOADED = dt.datetime(2022, 1, 5, 6, 0, 0)


def fact(spark, rows):
    """rows: (date_id, player_id, game_id, country, turnover, ggr, round_count[, loaded_at])."""
    out = []
    for r in rows:
        date_id, player, game, country, turnover, ggr, rounds = r[:7]
        loaded = r[7] if len(r) > 7 else LOADED
        out.append((date_id, player, 1, game, country,
                    None if turnover is None else Decimal(str(turnover)).quantize(Decimal("0.01")),
                    None if ggr is None else Decimal(str(ggr)).quantize(Decimal("0.0001")),
                    rounds, loaded))
    return spark.createDataFrame(out, schemas.FACT_PLAY)


def games(spark, rows):
    """rows: (game_id, provider_id)."""
    return spark.createDataFrame([(g, f"game {g}", p) for g, p in rows], schemas.DIM_GAME)


def providers(spark, rows):
    """rows: (provider_id, party)."""
    return spark.createDataFrame([(p, f"P{p}", f"Provider {p}", party) for p, party in rows],
                                 schemas.DIM_PROVIDER)


def vectors(spark, rows):
    return spark.createDataFrame([(p, [float(x) for x in v] if v is not None else None)
                                  for p, v in rows], schemas.PLAYER_VECTORS)


def lists(spark, rows):
    return spark.createDataFrame(rows, schemas.GAME_LISTS)
