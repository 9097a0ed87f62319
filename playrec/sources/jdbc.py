"""Read a warehouse table, or a query's rows, over JDBC in parallel slices.

Connection settings come from the environment (``PLAYREC_WAREHOUSE_URL``,
``PLAYREC_WAREHOUSE_USER``, ``PLAYREC_WAREHOUSE_PASSWORD`` and optionally
``PLAYREC_WAREHOUSE_DRIVER``). The rows are split into ``num_partitions`` reads by
ranges of a numeric column; Spark's slices cover the whole range with no gaps or
overlaps, and rows whose split column is NULL go to the first slice. Column types
are declared, never inferred, and the result has the declared column order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENV_PREFIX = "PLAYREC_WAREHOUSE_"


def connection_from_env(prefix: str = ENV_PREFIX) -> dict[str, str]:
    """JDBC options from the environment; the URL names server and database."""
    options = {"url": os.environ[prefix + "URL"], "user": os.environ[prefix + "USER"],
               "password": os.environ[prefix + "PASSWORD"]}
    driver = os.environ.get(prefix + "DRIVER")
    if driver:
        options["driver"] = driver
    return options


def _source(table_or_query: str) -> str:
    text = table_or_query.strip().rstrip(";")
    if text.lower().startswith(("select ", "with ")):
        return f"({text}) warehouse_rows"
    return text


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields
                     if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)))


def read_warehouse(spark: SparkSession, table_or_query: str, schema: T.StructType,
                   partition_column: str | None = None, num_partitions: int = 8,
                   bounds: tuple[int, int] | None = None,
                   connection: dict[str, str] | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``table_or_query`` with ``schema``, read by ranges of ``partition_column``."""
    options = dict(connection or connection_from_env())
    source = _source(table_or_query)
    reader = (spark.read.format("jdbc").options(**options).option("dbtable", source)
              .option("fetchsize", fetch_size).option("customSchema", _custom_schema(schema)))
    if partition_column and num_partitions > 1:
        if bounds is None:
            edges = (spark.read.format("jdbc").options(**options)
                     .option("dbtable", f"(SELECT min({partition_column}) AS lo, "
                                        f"max({partition_column}) AS hi FROM {source}) b")
                     .load().first())
            bounds = (edges["lo"], edges["hi"])
        if bounds[0] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(bounds[0]))
                      .option("upperBound", int(bounds[1]) + 1)
                      .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
