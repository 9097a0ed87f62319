"""Load the warehouse tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playrec.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table (``fact_play``, ``dim_game``, ...) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Warehouse:
    """The star schema of one data folder, each table read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def fact_play(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "fact_play")

    @property
    def dim_game(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dim_game")

    @property
    def dim_provider(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dim_provider")

    @property
    def dim_player(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dim_player")

    @property
    def player_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "player_vectors")
