"""A table kept current by batches of new rows.

It is one Parquet table with a partition per batch, which holds the batch's summary by key.
Writing a batch again replaces its partition, so a retry counts once; reading folds the
summaries of all batches by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playrec.operators.rollups import Rollup
from playrec.workspace import path_exists


@dataclass(frozen=True)
class BatchedTable:
    spark: SparkSession
    path: str
    rollup: Rollup
    schema: StructType

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def put(self, rows: DataFrame, batch: str) -> None:
        """Summarise ``rows`` (new plays) and save them as ``batch``, in place of an earlier try."""
        (self._shaped(self.rollup.summarize(rows)).withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def read(self) -> DataFrame:
        """The table as of all batches."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._shaped(self.rollup.fold(self.spark.read.schema(self.schema).parquet(self.path)))
