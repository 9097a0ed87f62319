"""Dense positions and training batches.

A global ``row_number`` would pull every row into one task. Instead the keys are
cut into id ranges at approximate quantiles, each range is numbered on its own,
and the ranges' row counts (one small row per range) give each range its offset.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per id range; one range is sorted and numbered inside one task, in its memory.
RANGE_ROWS = 250_000


def _range_ids(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Add ``_range``: a bucket number that never decreases as ``key`` grows."""
    if n_ranges <= 1:
        return df.withColumn("_range", F.lit(0.0))
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.approxQuantile(key, probabilities, 0.25 / n_ranges)
    splits = [-math.inf] + sorted({float(c) for c in cuts}) + [math.inf]
    keyed = df.withColumn("_key_d", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_range",
                          handleInvalid="keep").transform(keyed)
    return bucketed.drop("_key_d")


def index_by(df: DataFrame, key: str = "player_id", position: str = "position",
             range_rows: int = RANGE_ROWS) -> DataFrame:
    """Number the rows 0, 1, 2, ... by ascending ``key`` (distinct, non-null), no gaps."""
    n = df.count()
    n_ranges = max(1, math.ceil(n / range_rows))
    within = Window.partitionBy("_range").orderBy(key)
    if n_ranges == 1:
        # At most range_rows keys: one range, numbered by one task, offset 0.
        return (df.withColumn("_range", F.lit(0))
                .withColumn(position, (F.row_number().over(within) - 1).cast("bigint"))
                .drop("_range"))
    ranged = _range_ids(df, key, n_ranges)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(position, (F.col("_offset") + F.row_number().over(within) - 1)
                        .cast("bigint"))
            .drop("_range", "_offset"))


def assign_batches(examples: DataFrame, batch_size: int = 10_000,
                   key: str = "player_id") -> DataFrame:
    """Consecutive, unshuffled batches of ``batch_size`` by ascending ``key``;
    the last batch keeps whatever remains."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    return (index_by(examples, key)
            .withColumn("batch_id", F.floor(F.col("position") / F.lit(batch_size))
                        .cast("bigint")))
