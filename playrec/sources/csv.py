"""Headed CSV datasets, in this library's layout and in the legacy export layout.

This library writes CSV with a header and no index column; a NULL is an empty
field. The legacy exporter wrote a leading unnamed index column, its own column
names, game lists as bracketed text, and integers in decimal form (``15.0``) once
a column had held a missing value. :func:`read_exported_csv` reads that layout
into the declared schemas.
"""

from __future__ import annotations

import csv as _csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrec.functions.lists import format_game_list, parse_game_list
from playrec.sources import schemas

# Column names of the legacy exporter's CSV files, mapped to this library's names.
EXPORTED_COLUMNS = {
    "player_features": {"Player_DWID": "player_id", "CountryPlayer": "country_count",
                        "GGR": "ggr", "Turnover": "turnover", "RoundCount": "round_count"},
    "game2party": {"Player_DWID": "player_id", "Game_DWID": "game_id",
                   "IsSGDContent": "party"},
    "player_likes": {"Player_DWID": "player_id", "Game_DWID": "game_id",
                     "play_times": "play_times"},
    "player_played": {"Player_DWID": "player_id", "Game_DWID": "games"},
}

EXPORTED_SCHEMAS = {
    "player_features": schemas.PLAYER_FEATURES,
    "game2party": schemas.GAME_PARTY,
    "player_likes": schemas.DAILY_PLAY_COUNTS,
    "player_played": schemas.GAME_LISTS,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing earlier output; NULL is an empty field, empty text is ``""``."""
    df.write.mode("overwrite").option("header", True).csv(path)


# An unquoted empty field reads as this marker and then as NULL, while a quoted
# empty field ("") reads as empty text; the marker itself never occurs in data.
_UNQUOTED_EMPTY = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema.

    An empty field is NULL and ``""`` is empty text, so the two stay apart.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("nullValue", _UNQUOTED_EMPTY).csv(path))


def write_game_lists_csv(lists: DataFrame, path: str) -> None:
    """One row per player, the list as bracketed text such as ``[5012, 7301]``."""
    write_csv(lists.select("player_id", format_game_list(F.col("games")).alias("games")), path)


def read_game_lists_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_game_lists_csv` output back into integer lists."""
    text = T.StructType([T.StructField("player_id", T.LongType()),
                         T.StructField("games", T.StringType())])
    return read_csv(spark, path, text).select(
        "player_id", parse_game_list(F.col("games")).alias("games"))


def _integral(text: F.Column) -> F.Column:
    """An integer written as ``15`` or ``15.0``; NULL for a nonzero fraction."""
    as_decimal = text.try_cast("decimal(38,6)")
    return F.when(as_decimal == F.floor(as_decimal), as_decimal.cast("bigint"))


def read_exported_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read one of the legacy exporter's CSV datasets into its declared schema.

    The header names the exporter's columns; a leading unnamed index column, if
    present, is skipped. Every field is read as declared text first and then
    converted, because integers may be written in decimal form.
    """
    names = EXPORTED_COLUMNS[dataset]
    target = EXPORTED_SCHEMAS[dataset]
    header = spark.read.text(path).first()
    columns = next(_csv.reader([header[0]])) if header else []
    raw_fields = [T.StructField(c if c else "_index", T.StringType()) for c in columns]
    raw = (spark.read.schema(T.StructType(raw_fields)).option("header", True)
           .option("mode", "FAILFAST").csv(path))
    out = []
    for field in target.fields:
        source = next(k for k, v in names.items() if v == field.name)
        col = F.col(f"`{source}`")
        if isinstance(field.dataType, T.LongType):
            col = _integral(col)
        elif isinstance(field.dataType, T.ArrayType):
            col = parse_game_list(col)
        else:
            col = col.cast(field.dataType)
        out.append(col.alias(field.name))
    return raw.select(*out)
