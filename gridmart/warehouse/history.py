"""The history warehouse: SCD Type 2 driver and constructor dimensions, and append-only facts.

Dimensions store missing values and flags as text labels that reports can display directly. Fact
keys are never null: a failed lookup resolves to the unknown member.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.keys import UNKNOWN_LABEL, Dimension
from gridmart.operators.lookups import (
    OnMiss,
    coalesce_to_unknown,
    point_in_time_join_by_day,
)
from gridmart.operators.sequences import BLOCK, with_block, join_per_block
from gridmart.operators.versions import as_first_versions, build_versions_from_edits
from gridmart.sources.feed import ARRIVED_AT
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import dimensions, facts
from gridmart.warehouse.dimensions import (
    CIRCUIT,
    CONSTRUCTOR,
    DATE,
    DRIVER,
    RACE,
    SOURCED_DIMENSIONS,
    STATUS,
)
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.status_groups import presumed_group
from gridmart.warehouse.weekend import build_race_weekend_fact

NOT_APPLICABLE = "N/A"

# Changes to these columns create a new version (SCD Type 2). Other changes are corrections.
TRACKED_COLUMNS = {
    DRIVER: ("code", "car_number", "nationality", "nationality_country"),
    CONSTRUCTOR: ("constructor_name", "nationality"),
}

# Append-only fact tables, in load order, mapped to their source tables.
APPENDED_TABLES = {
    "fact_race_result": "results",
    "fact_qualifying": "qualifying",
    "fact_lap_time": "lap_times",
    "fact_pit_stop": "pit_stops",
    "fact_driver_standing": "driver_standings",
    "fact_constructor_standing": "constructor_standings",
}
WEEKEND_TABLE = "fact_race_weekend"

# Fact tables whose source rows have no constructor id, so it is looked up in the results.
TEAM_FROM_RESULTS = ("fact_lap_time", "fact_pit_stop")

_LABELS = {
    RACE: {
        "is_season_finale": "IF(is_season_finale = 1, 'Yes', 'No')",
        "weekend_format": "IF(has_sprint = 1, 'Sprint', 'Standard')",
    },
    DRIVER: {"car_number": "CAST(car_number AS STRING)"},
    STATUS: {
        "finish_classification": "IF(is_classified = 1, 'Classified', 'Not classified')"
    },
    DATE: {"day_type": "IF(is_weekend = 1, 'Weekend', 'Weekday')"},
}

_DEFAULTS = {
    CIRCUIT: {"city": UNKNOWN_LABEL, "country": UNKNOWN_LABEL},
    DRIVER: {
        "code": NOT_APPLICABLE,
        "car_number": NOT_APPLICABLE,
        "nationality": UNKNOWN_LABEL,
        "nationality_country": UNKNOWN_LABEL,
    },
    CONSTRUCTOR: {"nationality": UNKNOWN_LABEL},
}


def with_labels_and_defaults(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add text labels for a dimension's flags and fill nulls with default values."""
    labels = {column: F.expr(sql) for column, sql in _LABELS.get(dimension, {}).items()}
    return df.withColumns(labels).fillna(_DEFAULTS.get(dimension, {}))


def extract_dimension(source: Tables, dimension: Dimension) -> DataFrame:
    """Extract the current snapshot of a dimension, ready to be merged into the stored table."""
    return with_labels_and_defaults(
        dimensions.members(source, presumed_group)[dimension.table], dimension
    )


def history_keys(dimension_tables: Tables) -> FactKeys:
    """Return lookups that resolve to the version valid on the race date, or the unknown member."""
    return FactKeys(
        dimension_tables, OnMiss.UNKNOWN_MEMBER, versioned=tuple(TRACKED_COLUMNS)
    )


def get_source_rows(source: Tables, table: str) -> DataFrame:
    """Return all source rows for one of the ``APPENDED_TABLES``."""
    if table == "fact_race_result":
        return facts.union_session_results(source)
    return source[APPENDED_TABLES[table]]


def build_fact_rows(
    table: str,
    df: DataFrame,
    source: Tables,
    lookups: FactKeys,
    cluster_laps_by: Sequence[Column] = (),
) -> DataFrame:
    """Transform a subset of the rows from ``get_source_rows`` to the fact table's schema.

    Teams and qualifying gaps are derived from the full source, not just from ``df``. Laps are
    clustered by the ``cluster_laps_by`` expressions.
    """
    match table:
        case "fact_race_result":
            return facts.build_session_result_fact(df, lookups)
        case "fact_qualifying":
            race_ids = df.select("race_id").distinct()
            sessions = source["qualifying"].join(race_ids, "race_id", "left_semi")
            times = facts.parse_qualifying_times(df)
            all_times = facts.parse_qualifying_times(sessions)
            return facts.build_qualifying_fact(
                facts.with_pole_gaps(times, lookups, all_times), lookups
            )
        case "fact_lap_time":
            teams = facts.lowest_team_per_entry(source["results"])
            return facts.lap_times(df, lookups, teams, cluster_laps_by)
        case "fact_pit_stop":
            return facts.pit_stops(
                df, lookups, facts.lowest_team_per_entry(source["results"])
            )
        case "fact_driver_standing":
            return facts.build_standings_fact(df, lookups, DRIVER)
        case "fact_constructor_standing":
            return facts.build_standings_fact(df, lookups, CONSTRUCTOR)
    raise ValueError(f"{table} is not an appended fact")


def build_initial_load(source: Tables, numbered: bool = True) -> Tables:
    """Build the history tables for an initial load, with no existing warehouse to merge into.

    Each driver and constructor has only its first version. Keys are source ids unless ``numbered``.
    """

    def build_dimension(dimension: Dimension) -> DataFrame:
        df = dimensions.with_keys(
            extract_dimension(source, dimension), dimension, numbered
        )
        return as_first_versions(df) if dimension in TRACKED_COLUMNS else df

    dimension_tables = LazyTables(
        {d.table: partial(build_dimension, d) for d in SOURCED_DIMENSIONS}
    )
    lookups = history_keys(dimension_tables)

    def build_facts(fact_lookups: FactKeys) -> Tables:
        def build_fact(table: str) -> DataFrame:
            return build_fact_rows(
                table, get_source_rows(source, table), source, fact_lookups
            )

        return LazyTables(
            {table: partial(build_fact, table) for table in APPENDED_TABLES}
        )

    def build_weekends() -> DataFrame:
        # Drop rows for unknown races: with ids as keys, they would count toward a race with id -1.
        return build_race_weekend_fact(
            source["races"],
            lookups,
            build_facts(replace(lookups, known_races_only=True)),
        )

    return ChainMap(
        LazyTables({WEEKEND_TABLE: build_weekends}),
        build_facts(lookups),
        dimension_tables,
    )


def build_driver_versions(changes: DataFrame) -> DataFrame:
    """Build each driver's full version history from all of their records in the feed.

    A load only sees the snapshot as of its load date, whereas this dates each change by arrival.
    """
    driver_states = with_labels_and_defaults(
        dimensions.transform_drivers(changes, ARRIVED_AT), DRIVER
    )
    return build_versions_from_edits(
        driver_states, DRIVER.id, ARRIVED_AT, TRACKED_COLUMNS[DRIVER]
    )


def join_laps_to_driver_versions(source: Tables, versions: DataFrame) -> DataFrame:
    """Join laps to the driver version valid on the race date. ``version_no`` is -1 if unmatched."""
    laps = with_block(source["lap_times"], "lap")
    race_dates = source["races"].select("race_id", "race_date")
    blocks = laps.select(*facts.ENTRY, BLOCK).distinct().join(race_dates, "race_id")
    attributes = ["effective_date", "code", "nationality"]
    blocks = point_in_time_join_by_day(
        blocks, versions, DRIVER.id, "race_date", ["version_no", *attributes]
    )
    return join_per_block(laps, blocks, facts.ENTRY, "left").select(
        *facts.ENTRY,
        "lap",
        coalesce_to_unknown("version_no").alias("version_no"),
        *attributes,
        "time_ms",
    )
