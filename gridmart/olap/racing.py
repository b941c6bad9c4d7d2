"""The racing cube definition, built on the star schema."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from gridmart.olap.cube import Cube
from gridmart.olap.model import CubeModel, Hierarchy, MeasureGroup, Ratio
from gridmart.operators.aggregation import ROW_COUNT, Measure, aggregate
from gridmart.operators.keys import Dimension
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse.dimensions import (
    CIRCUIT,
    CONSTRUCTOR,
    DATE,
    DRIVER,
    RACE,
    STATUS,
)
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.facts import ENTRY, POINTS_TYPE
from gridmart.warehouse.star import star_keys, star_view

CALENDAR = Hierarchy(
    {
        "decade": "decade",
        "year": "year",
        "quarter": "quarter",
        "month": "month",
        "date": "race_date",
    }
)
SEASONS = Hierarchy({"season": "season", "race": "race_id"})
GEOGRAPHY = Hierarchy({"country": "country", "city": "city", "circuit": "circuit_id"})
DRIVERS = Hierarchy({"nationality": "driver_nationality", "driver": "driver_id"})
TEAMS = Hierarchy({"nationality": "team_nationality", "constructor": "constructor_id"})
STATUSES = Hierarchy({"status_group": "status_group", "status": "status_id"})

RESULTS = MeasureGroup(
    "race_result",
    (DATE, RACE, CIRCUIT, STATUS, DRIVER, CONSTRUCTOR),
    {
        "entries": ROW_COUNT,
        "points": Measure("sum", "points"),
        "laps": Measure("sum", "laps"),
        "wins": Measure("sum", "is_win"),
        "podiums": Measure("sum", "is_podium"),
        "finishes": Measure("sum", "is_finished"),
        "best_grid": Measure("min", "grid"),
        "best_finish": Measure("min", "finish_position"),
        "best_race_ms": Measure("min", "time_ms"),
        "best_lap_ms": Measure("min", "fastest_lap_ms"),
    },
)

QUALIFYING = MeasureGroup(
    "qualifying",
    (DATE, RACE, CIRCUIT, DRIVER, CONSTRUCTOR),
    {
        "qualifying_entries": ROW_COUNT,
        "best_quali_position": Measure("min", "quali_position"),
        "best_q1_ms": Measure("min", "q1_ms"),
        "best_q2_ms": Measure("min", "q2_ms"),
        "best_q3_ms": Measure("min", "q3_ms"),
        "best_quali_lap_ms": Measure("min", "best_lap_ms"),
    },
)

LAPS = MeasureGroup(
    "lap_time",
    (DATE, RACE, CIRCUIT, DRIVER),
    {
        "lap_count": ROW_COUNT,
        "total_lap_ms": Measure("sum", "time_ms"),
        "fastest_lap_ms": Measure("min", "time_ms"),
        "best_lap_position": Measure("min", "lap_position"),
    },
)

PIT_STOPS = MeasureGroup(
    "pit_stop",
    (DATE, RACE, CIRCUIT, DRIVER, CONSTRUCTOR),
    {
        "stop_count": ROW_COUNT,
        "total_pit_ms": Measure("sum", "duration_ms"),
        "fastest_stop_ms": Measure("min", "duration_ms"),
        "earliest_lap": Measure("min", "lap"),
    },
)

# Points and wins in the standings are running totals, so they are never summed.
STANDINGS = MeasureGroup(
    "driver_standing",
    (DATE, RACE, DRIVER),
    {
        "standing_rows": ROW_COUNT,
        "best_standing": Measure("min", "standing_position"),
        "top_points": Measure("max", "cumulative_points"),
        "top_wins": Measure("max", "cumulative_wins"),
    },
)


def _build_column_map(*columns: str, **aliases: str) -> dict[str, str]:
    return {**{name: name for name in columns}, **aliases}


MODEL = CubeModel(
    attributes={
        DATE: _build_column_map(
            "decade", "year", "quarter", "month", "day", race_date="full_date"
        ),
        RACE: _build_column_map("season", "round_no", "race_id", "race_name"),
        CIRCUIT: _build_column_map("country", "city", "circuit_id", "circuit_name"),
        DRIVER: _build_column_map(
            "driver_id", "full_name", "code", "dob", driver_nationality="nationality"
        ),
        CONSTRUCTOR: _build_column_map(
            "constructor_id", "constructor_name", team_nationality="nationality"
        ),
        STATUS: _build_column_map("status_group", "status_id", "status_text"),
    },
    groups=(RESULTS, QUALIFYING, LAPS, PIT_STOPS, STANDINGS),
    ratios={
        "win_rate": Ratio("wins", "entries"),
        "finish_rate": Ratio("finishes", "entries"),
        "avg_lap_seconds": Ratio("total_lap_ms", "lap_count", unit=1000),
        "avg_pit_seconds": Ratio("total_pit_ms", "stop_count", unit=1000),
    },
    fact_attributes=("season",),
    small_dimensions=(DATE, CIRCUIT, STATUS),
    types={"points": POINTS_TYPE},
)


def build_racing_cube(tables: Tables) -> Cube:
    """Build the cube over a star schema, or over the stored aggregates of a processed cube."""
    return Cube(MODEL, tables)


def with_lap_aggregate(source: Tables, fact_keys: FactKeys) -> Tables:
    """Add an aggregate of the source's laps to the warehouse view ``fact_keys`` uses for lookups.

    Laps are pre-aggregated per race entry before the dimension key lookup, so a cube over the view
    never joins individual laps.
    """

    def build_lap_aggregate() -> DataFrame:
        entry_totals = aggregate(source["lap_times"], ENTRY, LAPS.measures)
        keyed_totals = fact_keys.attach(entry_totals, CIRCUIT, DRIVER)
        return keyed_totals.selectExpr(*MODEL.grain(LAPS), *LAPS.measures)

    return ChainMap(
        LazyTables({LAPS.aggregate_table: build_lap_aggregate}), fact_keys.dimensions
    )


def build_star_view(source: Tables, deferred: Dimension | None = None) -> Tables:
    """Build a star schema view over the source, for reports and cubes that run without a load."""
    return with_lap_aggregate(source, star_keys(star_view(source, deferred), deferred))
