"""The SCD Type 2 driver dimension, maintained from a stream of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmart.streaming.partitioned import (
    PART,
    PartitionedTable,
    id_bucket,
    compute_scan_bounds,
)
from gridmart.streaming.runner import start_foreach_batch
from gridmart.streaming.sinks import UpsertTable
from gridmart.warehouse.history import build_driver_versions

TABLE = "driver_history"


class DriverHistoryStream:
    """Stores the full change log and rebuilds the versions of only the drivers in each batch.

    An out-of-order change can split or renumber older versions, so appending a version is not
    enough. Duplicate changes in the log do not affect the result.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._edits = PartitionedTable(spark, f"{root}/{TABLE}_edits", ["driver_id"])
        self._versions = _versions(spark, root)

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(changes, self.apply_batch, self._root, TABLE, every)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        bucket = id_bucket("driver_id")
        bucketed_changes = changes.withColumn(PART, bucket)
        self._edits.append(bucketed_changes)
        candidate_changes = self._edits.rows(
            compute_scan_bounds(bucketed_changes, "driver_id")
        ).drop(PART)
        affected_drivers = changes.select("driver_id").distinct()
        versions = build_driver_versions(
            candidate_changes.join(affected_drivers, "driver_id", "left_semi")
        )
        self._versions.append(versions.withColumn(PART, bucket))

    def table(self) -> DataFrame:
        """Return the current contents of the dimension."""
        return stored(self._spark, self._root)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Read the driver dimension that the stream has written under ``root``."""
    return _versions(spark, root).rows().drop(PART)


def _versions(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/{TABLE}", ["driver_id"])
