"""Compare a Spark result with the same question asked of DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("fact_play", "dim_game", "dim_provider", "dim_operator", "dim_player",
          "player_vectors")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value, places: int = 4):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, places: int = 4, ordered: bool = False):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(data_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    s_norm = [tuple(norm(v, places) for v in r) for r in s_rows]
    d_norm = [tuple(norm(v, places) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        missing = list((d_count - s_count).elements())[:5]
        extra = list((s_count - d_count).elements())[:5]
        assert not missing and not extra, f"missing {missing} extra {extra}"
    return len(s_rows)
