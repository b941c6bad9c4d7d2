"""Star schema of Grand Prix facts, where every foreign key references an existing dimension row."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from gridmart.operators.keys import Dimension
from gridmart.operators.lookups import OnMiss
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import facts
from gridmart.warehouse.calendar import STAR_CALENDAR, build_date_dimension
from gridmart.warehouse.dimensions import (
    DATE,
    DRIVER,
    SOURCED_DIMENSIONS,
    prepare_for_lookups,
    build_keyed_dimensions,
    members,
)
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.status_groups import coarse_group

DIMENSIONS = (DATE, *SOURCED_DIMENSIONS)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
FACT_TABLES = (
    "fact_race_result",
    "fact_qualifying",
    "fact_lap_time",
    "fact_pit_stop",
    "fact_driver_standing",
)


def build_star(source: Tables) -> Tables:
    """Build the star schema's eleven tables, with surrogate keys starting at 1."""
    return _build_star_tables(source, numbered=True)


def star_view(source: Tables, deferred: Dimension | None = None) -> Tables:
    """Build the star schema as a view over the source, using natural keys.

    Reports return the same results as on a materialized star schema, but nothing is sorted or
    stored. See ``FactKeys`` for details on ``deferred`` lookups.
    """
    return _build_star_tables(source, numbered=False, deferred=deferred)


def star_keys(dimensions: Tables, deferred: Dimension | None = None) -> FactKeys:
    """Return the star schema's key lookups, which drop rows with any unmatched dimension or date."""
    return FactKeys(
        dimensions, OnMiss.DROP_ROW, calendar=STAR_CALENDAR, deferred=deferred
    )


def _build_star_tables(
    source: Tables, numbered: bool, deferred: Dimension | None = None
) -> Tables:
    dimensions = build_keyed_dimensions(
        members(source, coarse_group, race_context=False), numbered
    )
    lookups = star_keys(
        prepare_for_lookups(dimensions) if numbered else dimensions, deferred
    )

    def get_lookups(*tables: str) -> FactKeys:
        return (
            lookups.spreading(*(source[table] for table in tables))
            if numbered
            else lookups
        )

    def get_entry_teams() -> DataFrame:
        return facts.lowest_team_per_entry(source["results"])

    table_builders = {
        "dim_date": lambda: build_date_dimension(
            source["races"].sparkSession, *STAR_CALENDAR
        ),
        "fact_race_result": lambda: facts.build_race_result_fact(
            source["results"], get_lookups("results")
        ),
        "fact_qualifying": lambda: facts.build_qualifying_fact(
            facts.parse_qualifying_times(source["qualifying"]),
            get_lookups("qualifying"),
        ),
        "fact_lap_time": lambda: facts.lap_times(
            source["lap_times"], get_lookups("lap_times")
        ),
        "fact_pit_stop": lambda: facts.pit_stops(
            source["pit_stops"], get_lookups("pit_stops", "results"), get_entry_teams()
        ),
        "fact_driver_standing": lambda: facts.build_standings_fact(
            source["driver_standings"], get_lookups("driver_standings"), DRIVER
        ),
    }
    return ChainMap(LazyTables(table_builders), dimensions)
