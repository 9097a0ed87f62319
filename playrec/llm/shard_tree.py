"""Place rows in shards by descending a weighted tree: region, rack, shard.

At each level every child draws a number for the row from a hash of the row's key and the
child's name, scaled by the child's weight; the smallest draw wins. A child's draw depends
on nothing but the key, its name and its weight, so a change of weights moves rows only
into subtrees that gain weight and out of those that lose it. A shard added as a region
of its own takes rows only into itself.

Defined cases: a null key is a value like any other; rows with equal keys share a shard;
an empty table gives an empty result. All expressions are built-in functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers within a shard.
CELL_ROWS = 500_000
MIN_CELLS = 16

# (region, rack, shard, weight)
Leaf = tuple[int, int, int, float]


def regular_tree(n_shards: int, founded: int = 24, racks: int = 3, per_rack: int = 4) -> list[Leaf]:
    """Equal shards: the first ``founded`` fill racks and regions, every later one is a
    region of its own, so that growth never moves rows between existing shards."""
    leaves = []
    for shard in range(min(n_shards, founded)):
        rack = shard // per_rack
        leaves.append((rack // racks, rack, shard, 1.0))
    regions = 1 + (founded - 1) // (racks * per_rack)
    for extra, shard in enumerate(range(founded, n_shards)):
        leaves.append((regions + extra, racks * regions + extra, shard, 1.0))
    return leaves


def _draw(key: Column, level: str, child: int, weight: float) -> Column:
    """An exponential draw of rate ``weight``: the chance to be smallest is in proportion."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(child), key), 11)
    return -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(weight))


def _choose(key: Column, level: str, weights: dict[int, float]) -> Column:
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = [F.struct(_draw(key, level, child, weight), F.lit(child).alias("child"))
             for child, weight in sorted(weights.items())]
    return F.least(*draws)["child"]


def choose_shard(docs: DataFrame, key: str, tree: list[Leaf], name: str = "shard") -> DataFrame:
    """Add the column ``name``: the shard that ``key`` reaches in ``tree``."""
    top, racks, shards = defaultdict(float), defaultdict(dict), defaultdict(dict)
    for region, rack, shard, weight in tree:
        top[region] += weight
        racks[region][rack] = racks[region].get(rack, 0.0) + weight
        shards[rack][shard] = weight

    def descend(parent: Column, level: str, children: dict[int, dict[int, float]]) -> Column:
        branches = [(parent == F.lit(node), _choose(F.col(key), level, weights))
                    for node, weights in sorted(children.items())]
        choice = F.when(*branches[0])
        for branch in branches[1:]:
            choice = choice.when(*branch)
        return choice

    region, rack = f"{name}_region", f"{name}_rack"
    return (docs.withColumn(region, _choose(F.col(key), "region", dict(top)))
            .withColumn(rack, descend(F.col(region), "rack", racks))
            .withColumn(name, descend(F.col(rack), "shard", shards).cast("int"))
            .drop(region, rack))


def number_slots(placed: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, without gaps.

    Each shard is cut into cells by a hash of the key; cells are numbered on their own and
    start where the counts of the cells before them end. The broadcast counts are one row
    per cell, and a cell holds at most about ``CELL_ROWS`` rows, even of a shard with all the weight.
    """
    cells = max(MIN_CELLS, math.ceil(n_rows / CELL_ROWS))
    celled = placed.withColumn("cell", F.pmod(F.xxhash64(F.lit("cell"), key), F.lit(cells)))
    before = (Window.partitionBy("shard").orderBy("cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (celled.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "cell").orderBy(key)
    return (celled.join(F.broadcast(starts), ["shard", "cell"])
            .withColumn("slot", F.col("first") + F.row_number().over(within) - 1)
            .drop("cell", "first"))
