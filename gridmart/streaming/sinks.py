"""Idempotent sinks: replaying a fully or partially applied micro-batch gives the same result.

All rows with the same key must always be assigned the same ``part``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.aggregation import Measure, aggregate, get_rollup_measures
from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import null_safe_join
from gridmart.operators.sequences import (
    BLOCK,
    with_block,
    is_absent_from_bitmap,
    build_sequence_bitmaps,
)
from gridmart.streaming.partitioned import PART, WRITE, PartitionedTable, ScanBounds

STREAM_BATCH = "stream_batch"


class DeduplicatedEventLog(PartitionedTable):
    """Stores each event once with its micro-batch id, even if it arrives late or is redelivered.

    An event is identified by ``key``, whose last column is a sequence number, such as the lap.
    """

    def add(self, events: DataFrame, bounds: ScanBounds, batch_id: int) -> None:
        """Append the events not yet stored. ``events`` must be distinct and within ``bounds``."""
        if self.exists():
            *group_columns, sequence_column = self.key
            bitmaps = build_sequence_bitmaps(
                self.rows(bounds), group_columns, sequence_column
            )
            joined = with_block(events, sequence_column).join(
                bitmaps, [*group_columns, BLOCK], "left"
            )
            events = joined.filter(is_absent_from_bitmap(sequence_column)).select(
                *events.columns
            )
        self.append(
            events.drop(BLOCK).withColumn(STREAM_BATCH, F.lit(batch_id).cast("bigint"))
        )

    def added_by(self, batch_id: int, bounds: ScanBounds) -> DataFrame:
        """Return the events written by the given batch, across all of its attempts."""
        return (
            self.rows(bounds).filter(F.col(STREAM_BATCH) == batch_id).drop(STREAM_BATCH)
        )


class UpsertTable(PartitionedTable):
    """A merge-on-read table where the latest write for a ``key`` replaces all its earlier rows."""

    def rows(
        self, bounds: ScanBounds | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest rows per key, optionally limited to ``bounds`` and keys in ``among``."""
        all_versions = self._written(bounds)
        if among is not None:
            keys = among.select(*self.key).distinct()
            all_versions = null_safe_join(all_versions, keys, self.key, "left_semi")
        latest_writes = all_versions.groupBy(*self.key).agg(F.max(WRITE).alias(WRITE))
        return null_safe_join(
            all_versions, latest_writes, [*self.key, WRITE], "left_semi"
        ).drop(WRITE)


@dataclass(frozen=True)
class RunningTotals:
    """Incremental aggregates per key of the ``cells`` table. Each batch is applied exactly once."""

    cells: UpsertTable
    measures: Mapping[str, Measure]

    def rows(self) -> DataFrame:
        return self.cells.rows().drop(STREAM_BATCH, PART)

    def add(self, df: DataFrame, bounds: ScanBounds, batch_id: int) -> None:
        """Merge ``df`` into the stored aggregates, skipping those that already include this batch."""
        group_columns = [*self.cells.key, PART]
        partial_aggregates = [
            aggregate(df, group_columns, self.measures).withColumn(
                STREAM_BATCH, F.lit(None)
            )
        ]
        if self.cells.exists():
            partial_aggregates.append(
                self.cells.rows(bounds, among=df).select(*partial_aggregates[0].columns)
            )
        rollup_measures = {
            **get_rollup_measures(self.measures),
            STREAM_BATCH: Measure("max", STREAM_BATCH),
        }
        merged = aggregate(
            union_all(partial_aggregates), group_columns, rollup_measures
        )
        updates = merged.filter(
            F.isnull(STREAM_BATCH) | (F.col(STREAM_BATCH) < batch_id)
        )
        self.cells.append(
            updates.withColumn(STREAM_BATCH, F.lit(batch_id).cast("bigint"))
        )
