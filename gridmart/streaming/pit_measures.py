"""Pit stop measures per season and team, updated incrementally without reprocessing the cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.numbers import flag
from gridmart.olap.racing import MODEL
from gridmart.operators.aggregation import Measure
from gridmart.sources.layouts import PIT_STOPS
from gridmart.streaming.context import with_race_and_team
from gridmart.streaming.partitioned import PART, id_bucket, compute_scan_bounds
from gridmart.streaming.placement import DEFAULT_PERIOD, RacePartitioner
from gridmart.streaming.runner import start_foreach_batch
from gridmart.streaming.sinks import DeduplicatedEventLog, RunningTotals, UpsertTable
from gridmart.tables import Tables
from gridmart.warehouse.facts import IS_OUTLIER

TABLE = "pit_measures"
_MEASURES = {
    **MODEL.stored_measures(["stop_count"]),
    "outlier_count": Measure("sum", "is_outlier"),
    **MODEL.stored_measures(["total_pit_ms", "fastest_stop_ms"]),
}


class PitMeasuresStream:
    """Aggregates each streamed stop of a known race exactly once. Races and results are static.

    Stops are partitioned by the ``period`` of the race date, and aggregates by season.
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
        self._seen = DeduplicatedEventLog(spark, f"{root}/{TABLE}_stops", PIT_STOPS.key)
        self._totals = _totals(spark, root)

    def start(self, stops: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(stops, self.apply_batch, self._root, TABLE, every)

    def apply_batch(self, stops: DataFrame, batch_id: int) -> None:
        distinct_stops = stops.select(*PIT_STOPS.key, "duration_ms").distinct()
        race_partitions, bounds = self._placement.place(stops, "inner")
        enriched = with_race_and_team(
            distinct_stops, self._source, bounds.around, "inner"
        )
        self._seen.add(
            enriched.drop("date_key", "circuit_id").join(race_partitions, "race_id"),
            bounds,
            batch_id,
        )
        derived_columns = {
            "is_outlier": flag(IS_OUTLIER),
            PART: id_bucket("season", run=1),
        }
        new_stops = self._seen.added_by(batch_id, bounds).withColumns(derived_columns)
        self._totals.add(
            new_stops, compute_scan_bounds(new_stops, "constructor_id"), batch_id
        )

    def table(self) -> DataFrame:
        """Return the current pit stop measures."""
        return stored(self._spark, self._root)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Read the measures written under ``root`` and derive the average pit stop duration."""
    aggregates = (
        _totals(spark, root).rows().select("season", "constructor_id", *_MEASURES)
    )
    totals = aggregates.fillna({"total_pit_ms": 0})
    return totals.withColumn("avg_pit_seconds", MODEL.ratios["avg_pit_seconds"].value())


def _totals(spark: SparkSession, root: str) -> RunningTotals:
    aggregate_table = UpsertTable(
        spark, f"{root}/{TABLE}", ["constructor_id", "season"]
    )
    return RunningTotals(aggregate_table, _MEASURES)
