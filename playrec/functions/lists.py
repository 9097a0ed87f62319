"""Game lists stored as bracketed text, such as ``[5012, 7301]``.

A list column that once held a NULL is written by the exporting side in
decimal form, ``[5012.0, 7301.0]``; both forms parse to the same integers.
Parsing goes through text and an exact integer cast, never through floating
point, so ids beyond 32 (and 53) bits stay exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST_SHAPE = r"^\s*\[[^\[\]]*\]\s*$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"


def format_game_list(games: Column) -> Column:
    """``[g1, g2, ...]`` text for an integer list, in list order."""
    return F.concat(F.lit("["), F.array_join(games.cast("array<string>"), ", "), F.lit("]"))


def parse_game_list(text: Column) -> Column:
    """Integer list from bracketed text, in written order.

    A value with a nonzero fraction, a non-number, an id out of the 64-bit range
    or unbalanced brackets makes the whole list NULL; ``[]`` is the empty list.
    """
    inner = F.trim(F.regexp_extract(text, r"^\s*\[(.*)\]\s*$", 1))
    items = F.transform(F.split(inner, ","), lambda x: F.trim(x))
    integral = F.forall(items, lambda x: x.rlike(_INTEGRAL))
    parsed = F.transform(
        items, lambda x: F.regexp_extract(x, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
    in_range = F.forall(parsed, lambda x: x.isNotNull())
    return (F.when(~text.rlike(_LIST_SHAPE), F.lit(None).cast("array<bigint>"))
            .when(inner == F.lit(""), F.array().cast("array<bigint>"))
            .when(integral & in_range, parsed))
