"""Continuously maintained per-player and per-day tables.

Plays arrive as Parquet files in a landing folder. A Structured Streaming query
reads them with the declared fact schema and, in ``foreachBatch``, writes each
micro-batch's summary (counts, exact sums, game sets) as one batch of a
:class:`~playrec.sources.batches.BatchedTable`, named after the micro-batch id.
Spark's checkpoint records which files each micro-batch read, so after a stop
the query restarts where it left off; a micro-batch run again after a failure
replaces its own batch instead of adding a second one.

No watermark is used: plays months late still update their day, and no state
store is needed, because the summaries fold by key whenever the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playrec.sources import schemas
from playrec.sources.batches import BatchedTable


def start_rollup_stream(spark: SparkSession, landing: str, table: BatchedTable,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``table`` from the play files under ``landing`` (a path or glob)."""
    reader = spark.readStream.schema(schemas.FACT_PLAY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plays = reader.parquet(landing)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, f"stream-{batch_id:012d}")

    writer = plays.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, table: BatchedTable,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has landed, stop, and return the table."""
    query = start_rollup_stream(spark, landing, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.read()
