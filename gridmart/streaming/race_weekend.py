"""One summary row per race, updated incrementally from the results and pit stop streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.aggregation import Measure
from gridmart.operators.cleanse import union_tagged
from gridmart.operators.lookups import coalesce_to_unknown
from gridmart.streaming.placement import DEFAULT_PERIOD, RacePartitioner
from gridmart.streaming.runner import start_foreach_batch
from gridmart.streaming.sinks import DeduplicatedEventLog, RunningTotals, UpsertTable
from gridmart.tables import Tables
from gridmart.warehouse.weekend import ROLES, winning_margin

TABLE = "race_weekend"

# Sentinel batch id treated as already applied to every stored row, so seeding adds only new races.
_BEFORE_ALL_BATCHES = -1

# Taking the min of the structs picks the lowest result id per role, regardless of arrival order.
_MEASURES = {
    "entrants": Measure("sum", "IF(kind = 'result', 1, NULL)"),
    "stop_count": Measure("sum", "IF(kind = 'stop', 1, NULL)"),
    "race_laps": Measure("max", "laps"),
    **{
        role: Measure(
            "min", f"IF({ROLES[role]}, struct(result_id, driver_id, time_ms), NULL)"
        )
        for role in ("winner", "runner_up")
    },
}


class RaceWeekendStream:
    """Upserts the summaries of the races in each batch. ``source`` provides the races table.

    Events and summaries are partitioned by the ``period`` of the race date.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Tables,
        root: str,
        period: str = DEFAULT_PERIOD,
    ) -> None:
        self._spark = spark
        self._races = source["races"].select("race_id")
        self._root = root
        self._placement = RacePartitioner(
            source["races"], f"{root}/{TABLE}_races", period
        )
        event_key = ["kind", "race_id", "event_id", "event_no"]
        self._seen = DeduplicatedEventLog(spark, f"{root}/{TABLE}_events", event_key)
        self._totals = _totals(spark, root)

    def start(
        self, results: DataFrame, stops: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Seed an empty summary for each race that has none, then start consuming both streams."""
        events = build_race_events(results, stops)
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in events.schema
        }
        del null_columns["race_id"]
        race_partitions, bounds = self._placement.place(self._races, "inner")
        self._totals.add(
            race_partitions.withColumns(null_columns), bounds, _BEFORE_ALL_BATCHES
        )
        return start_foreach_batch(events, self.apply_batch, self._root, TABLE, every)

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        race_partitions, bounds = self._placement.place(events, "inner")
        self._seen.add(
            events.distinct().join(race_partitions, "race_id"), bounds, batch_id
        )
        self._totals.add(self._seen.added_by(batch_id, bounds), bounds, batch_id)

    def table(self) -> DataFrame:
        """Return the current race weekend snapshot."""
        return stored(self._spark, self._root)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Read the race weekend snapshot that the stream has written under ``root``."""
    aggregates = _totals(spark, root).rows()
    return aggregates.select(
        "race_id",
        "entrants",
        "stop_count",
        "race_laps",
        coalesce_to_unknown("winner.driver_id").alias("winner_driver_id"),
        winning_margin().alias("margin_ms"),
    )


def build_race_events(results: DataFrame, stops: DataFrame) -> DataFrame:
    """Union results and pit stops into events keyed by kind, race, event id and event number."""
    events_by_kind = {
        "result": results.selectExpr(
            "race_id",
            "result_id AS event_id",
            "0 AS event_no",
            "result_id",
            "driver_id",
            "finish_position",
            "laps",
            "time_ms",
        ),
        "stop": stops.selectExpr(
            "race_id", "driver_id AS event_id", "stop_no AS event_no"
        ),
    }
    return union_tagged(events_by_kind, "kind")


def _totals(spark: SparkSession, root: str) -> RunningTotals:
    return RunningTotals(UpsertTable(spark, f"{root}/{TABLE}", ["race_id"]), _MEASURES)
