"""Helpers for reading feed tables as streams and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridmart.sources.feed import FEED_SCHEMAS


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed table as a stream from the Parquet files in ``folder`` and its subfolders."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def create_checkpointed_writer(
    stream: DataFrame, root: str, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``root`` and resumes from there on restart.

    ``trigger_interval`` is a processing time such as "30 seconds". Without one, the query processes
    all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{root}/progress/{name}")
    return writer.trigger(**trigger)


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    root: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch. The last batch is replayed after a failure."""
    return (
        create_checkpointed_writer(stream, root, name, trigger_interval)
        .foreachBatch(apply_batch)
        .start()
    )
