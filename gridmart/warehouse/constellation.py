"""The constellation schema: sprints, team standings and derived measures. No rows are dropped."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from gridmart.operators.keys import Dimension, add_row_numbers
from gridmart.operators.lookups import OnMiss
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import facts
from gridmart.warehouse.calendar import build_date_dimension_for_races
from gridmart.warehouse.dimensions import (
    CONSTRUCTOR,
    DATE,
    DRIVER,
    SESSION_TYPE,
    SOURCED_DIMENSIONS,
    prepare_for_lookups,
    build_keyed_dimensions,
    members,
    build_session_types,
)
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.status_groups import keyword_group

DIMENSION_TABLES = tuple(d.table for d in (DATE, *SOURCED_DIMENSIONS, SESSION_TYPE))
FACT_TABLES = (
    "fact_result",
    "fact_qualifying",
    "fact_lap_time",
    "fact_pit_stop",
    "fact_driver_standing",
    "fact_constructor_standing",
)


def build_constellation(source: Tables, shuffle_large: bool = True) -> Tables:
    """Build the thirteen constellation tables, with sequential surrogate keys starting at 1.

    If ``shuffle_large`` is false, only Spark's broadcast threshold decides which dimensions are
    broadcast. This shuffles fewer fact rows, but collects more dimension rows on the Spark driver.
    """
    return _build_constellation_tables(
        source, SOURCED_DIMENSIONS, numbered=True, shuffle_large=shuffle_large
    )


def constellation_view(
    source: Tables, *selected_dimensions: Dimension, deferred: Dimension | None = None
) -> Tables:
    """Return the constellation as a view over the source, with ids as keys and no ``result_key``.

    These lookups never drop rows, so a report can select the dimensions it needs and skip the
    joins to the others, whose keys are then null. See ``FactKeys`` for ``deferred`` lookups.
    """
    return _build_constellation_tables(
        source,
        selected_dimensions or SOURCED_DIMENSIONS,
        numbered=False,
        deferred=deferred,
    )


def constellation_keys(
    dimensions: Tables, deferred: Dimension | None = None
) -> FactKeys:
    """Return the constellation's key lookups, which resolve null or unknown ids to null keys."""
    return FactKeys(dimensions, OnMiss.NULL_KEY, deferred=deferred)


def _build_constellation_tables(
    source: Tables,
    selected_dimensions: tuple[Dimension, ...],
    numbered: bool,
    deferred: Dimension | None = None,
    shuffle_large: bool = False,
) -> Tables:
    dimensions = build_keyed_dimensions(
        members(source, keyword_group), numbered, selected_dimensions
    )
    lookups = constellation_keys(
        prepare_for_lookups(dimensions) if shuffle_large else dimensions, deferred
    )

    def get_lookups(*tables: str) -> FactKeys:
        return (
            lookups.spreading(*(source[table] for table in tables))
            if numbered
            else lookups
        )

    def build_results() -> DataFrame:
        df = facts.union_session_results(source)
        fact_lookups = get_lookups("results", "sprint_results")
        if not numbered:
            return facts.build_session_result_fact(df, fact_lookups, *facts.ENTRY)
        df = add_row_numbers(df, [SESSION_TYPE.key, "result_id"], "result_key")
        return facts.build_session_result_fact(
            df, fact_lookups, "result_key", *facts.ENTRY
        )

    def build_qualifying() -> DataFrame:
        times = facts.parse_qualifying_times(source["qualifying"])
        fact_lookups = get_lookups("qualifying")
        return facts.build_qualifying_fact(
            facts.with_pole_gaps(times, fact_lookups), fact_lookups
        )

    def get_teams() -> DataFrame:
        return facts.first_team_per_entry(source["results"])

    def build_standings(table: str, dimension: Dimension) -> DataFrame:
        return facts.build_standings_fact(
            source[table], get_lookups(table), dimension, mark_final=True
        )

    table_builders = {
        "dim_date": lambda: build_date_dimension_for_races(source["races"]),
        "dim_session_type": lambda: build_session_types(source["races"].sparkSession),
        "fact_result": build_results,
        "fact_qualifying": build_qualifying,
        "fact_lap_time": lambda: facts.lap_times(
            source["lap_times"], get_lookups("lap_times", "results"), get_teams()
        ),
        "fact_pit_stop": lambda: facts.pit_stops(
            source["pit_stops"], get_lookups("pit_stops", "results"), get_teams()
        ),
        "fact_driver_standing": lambda: build_standings("driver_standings", DRIVER),
        "fact_constructor_standing": lambda: build_standings(
            "constructor_standings", CONSTRUCTOR
        ),
    }
    return ChainMap(LazyTables(table_builders), dimensions)
