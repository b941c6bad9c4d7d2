"""Explicit columns, types and keys of the source tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """A table schema in file order. The first ``key_length`` columns form the primary key."""

    name: str
    types: Mapping[str, str]
    key_length: int = 1

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_length]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping of each foreign key column to the table it references."""
        return {
            column: parent
            for column, parent in PARENT_TABLES.items()
            if column in self.types and parent != self.name
        }

    def without(self, *columns: str, name: str) -> Layout:
        """Return a copy of this layout named ``name``, with the given columns dropped."""
        types = {
            column: sql_type
            for column, sql_type in self.types.items()
            if column not in columns
        }
        return Layout(name, types, self.key_length)


PARENT_TABLES = {
    "season": "seasons",
    "circuit_id": "circuits",
    "race_id": "races",
    "driver_id": "drivers",
    "constructor_id": "constructors",
    "status_id": "statuses",
}

SEASONS = Layout("seasons", {"season": "int", "url": "string"})

STATUSES = Layout("statuses", {"status_id": "bigint", "status_text": "string"})

STATUS_REVISIONS = STATUSES.without(name="status_revisions")

CIRCUITS = Layout(
    "circuits",
    {
        "circuit_id": "bigint",
        "circuit_ref": "string",
        "circuit_name": "string",
        "city": "string",
        "country": "string",
        "lat": "decimal(9,5)",
        "lng": "decimal(9,5)",
        "alt": "int",
        "url": "string",
    },
)

CONSTRUCTORS = Layout(
    "constructors",
    {
        "constructor_id": "bigint",
        "constructor_ref": "string",
        "constructor_name": "string",
        "nationality": "string",
        "url": "string",
    },
)

DRIVERS = Layout(
    "drivers",
    {
        "driver_id": "bigint",
        "driver_ref": "string",
        "car_number": "int",
        "code": "string",
        "forename": "string",
        "surname": "string",
        "dob": "date",
        "nationality": "string",
        "url": "string",
    },
)

RACES = Layout(
    "races",
    {
        "race_id": "bigint",
        "season": "int",
        "round_no": "int",
        "circuit_id": "bigint",
        "race_name": "string",
        "race_date": "date",
        "start_time": "string",
        "url": "string",
        "fp1_date": "date",
        "fp1_time": "string",
        "fp2_date": "date",
        "fp2_time": "string",
        "fp3_date": "date",
        "fp3_time": "string",
        "quali_date": "date",
        "quali_time": "string",
        "sprint_date": "date",
        "sprint_time": "string",
    },
)

RESULTS = Layout(
    "results",
    {
        "result_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "car_number": "int",
        "grid": "int",
        "finish_position": "int",
        "position_text": "string",
        "position_order": "int",
        "points": "decimal(6,2)",
        "laps": "int",
        "time_text": "string",
        "time_ms": "int",
        "fastest_lap": "int",
        "fastest_lap_rank": "int",
        "fastest_lap_time": "string",
        "fastest_lap_speed": "decimal(7,3)",
        "status_id": "bigint",
    },
)

SPRINT_RESULTS = RESULTS.without(
    "fastest_lap_rank", "fastest_lap_speed", name="sprint_results"
)

QUALIFYING = Layout(
    "qualifying",
    {
        "qualify_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "car_number": "int",
        "quali_position": "int",
        "q1": "string",
        "q2": "string",
        "q3": "string",
    },
)

LAP_TIMES = Layout(
    "lap_times",
    {
        "race_id": "bigint",
        "driver_id": "bigint",
        "lap": "int",
        "lap_position": "int",
        "time_text": "string",
        "time_ms": "int",
    },
    key_length=3,
)

PIT_STOPS = Layout(
    "pit_stops",
    {
        "race_id": "bigint",
        "driver_id": "bigint",
        "stop_no": "int",
        "lap": "int",
        "time_of_day": "string",
        "duration_text": "string",
        "duration_ms": "int",
    },
    key_length=3,
)

STANDINGS = Layout(
    "standings",
    {
        "standing_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "constructor_id": "bigint",
        "points": "decimal(6,2)",
        "standing_position": "int",
        "position_text": "string",
        "wins": "int",
    },
)

DRIVER_STANDINGS = STANDINGS.without("constructor_id", name="driver_standings")

CONSTRUCTOR_STANDINGS = STANDINGS.without("driver_id", name="constructor_standings")

CONSTRUCTOR_RESULTS = Layout(
    "constructor_results",
    {
        "constructor_result_id": "bigint",
        "race_id": "bigint",
        "constructor_id": "bigint",
        "points": "decimal(6,2)",
        "status_text": "string",
    },
)

CSV_LINES = Layout(
    "csv_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    key_length=2,
)

# Source tables used to build the warehouses.
WAREHOUSE_INPUTS = (
    CIRCUITS,
    STATUSES,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    SPRINT_RESULTS,
    QUALIFYING,
    LAP_TIMES,
    PIT_STOPS,
    DRIVER_STANDINGS,
    CONSTRUCTOR_STANDINGS,
)

# Files expected in a CSV delivery.
DELIVERED_FILES = (SEASONS, *WAREHOUSE_INPUTS, CONSTRUCTOR_RESULTS)
