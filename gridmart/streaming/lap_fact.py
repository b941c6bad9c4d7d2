"""Streaming load of the lap fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.sequences import (
    BLOCK,
    with_block,
    join_per_block,
    deduplicate_events,
)
from gridmart.sources.layouts import LAP_TIMES
from gridmart.streaming.context import with_race_and_team
from gridmart.streaming.partitioned import PART
from gridmart.streaming.placement import DEFAULT_PERIOD, RacePartitioner
from gridmart.streaming.runner import start_foreach_batch
from gridmart.streaming.sinks import STREAM_BATCH, DeduplicatedEventLog
from gridmart.tables import Tables
from gridmart.warehouse.facts import ENTRY

TABLE = "lap_fact"


class LapFactStream:
    """Deduplicates streamed laps and stores them partitioned by the ``period`` of the race date.

    ``source`` provides the static races and results tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Tables,
        root: str,
        period: str = DEFAULT_PERIOD,
    ) -> None:
        self._spark = spark
        self._source = source
        self._root = root
        self._placement = RacePartitioner(
            source["races"], f"{root}/{TABLE}_races", period
        )
        self._ledger = _ledger(spark, root)

    def start(self, laps: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(laps, self.apply_batch, self._root, TABLE, every)

    def apply_batch(self, laps: DataFrame, batch_id: int) -> None:
        incoming = with_block(
            laps.select(*LAP_TIMES.key, "lap_position", "time_ms"), "lap"
        )
        race_partitions, bounds = self._placement.place(laps, "left")
        blocks = incoming.select(*ENTRY, BLOCK).distinct()
        blocks = with_race_and_team(blocks, self._source, bounds.around, "left")
        blocks = blocks.join(race_partitions, "race_id")
        enriched = join_per_block(
            deduplicate_events(incoming, ENTRY, "lap"), blocks, ENTRY, "inner"
        ).select(
            *LAP_TIMES.key,
            "date_key",
            "circuit_id",
            "constructor_id",
            "lap_position",
            "time_ms",
            BLOCK,
            PART,
        )
        self._ledger.add(enriched, bounds, batch_id)

    def table(self) -> DataFrame:
        """Return the current contents of the fact table."""
        return stored(self._spark, self._root)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Read the lap fact table that the stream has written under ``root``."""
    return _ledger(spark, root).rows().drop(STREAM_BATCH, PART)


def _ledger(spark: SparkSession, root: str) -> DeduplicatedEventLog:
    return DeduplicatedEventLog(spark, f"{root}/{TABLE}", LAP_TIMES.key)
