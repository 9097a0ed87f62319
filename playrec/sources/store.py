"""Parquet tables written by the jobs: datasets, player vectors, recommendations.

Writes replace earlier output (``overwrite``); reads always use a declared schema,
so a table reads back with exactly the types it was written with. Parquet keeps
float bits as stored: NaN stays NaN and negative zero stays negative zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from playrec.sources import schemas


def write_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what was there."""
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def save_embeddings(embeddings: DataFrame, path: str) -> None:
    """Save (player_id, embedding) vectors, labelled by player id."""
    write_table(embeddings.select("player_id", "embedding"), path, schemas.PLAYER_VECTORS)


def load_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, schemas.PLAYER_VECTORS)


def save_recommendations(recommendations: DataFrame, path: str,
                         key: str = "player_id") -> None:
    """Save key -> ordered game list (order and repeats kept)."""
    write_table(recommendations.select(key, "games"), path, _keyed_lists(key))


def load_recommendations(spark: SparkSession, path: str, key: str = "player_id") -> DataFrame:
    return read_stored(spark, path, _keyed_lists(key))


def _keyed_lists(key: str) -> StructType:
    return T.StructType([T.StructField(key, T.LongType()),
                         T.StructField("games", T.ArrayType(T.LongType()))])
