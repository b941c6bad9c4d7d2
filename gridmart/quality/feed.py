"""Pre-load data quality checks on the raw feed. All rows are checked, including duplicates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from gridmart.operators.checks import (
    count_column_violations,
    in_range,
    max_width,
    find_multi_parent_members,
    find_orphan_keys,
    not_null,
    find_duplicate_keys,
    find_duplicate_sequence_numbers,
)
from gridmart.operators.cleanse import union_tagged
from gridmart.sources.feed import snapshot
from gridmart.sources.layouts import PARENT_TABLES
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import dimensions

# Source table and grain within a race for each fact: (table, id column, sequence column).
_GRAINS = {
    "lap_time": ("lap_times", "driver_id", "lap"),
    "pit_stop": ("pit_stops", "driver_id", "stop_no"),
    "qualifying": ("qualifying", "driver_id", None),
    "driver_standing": ("standings", "driver_id", None),
    "constructor_standing": ("standings", "constructor_id", None),
}

_CHILD_TABLES = (
    "races",
    "results",
    "sprint_results",
    "qualifying",
    "lap_times",
    "pit_stops",
    "standings",
)

# Column constraints required by the warehouse, keyed by source table.
COLUMN_RULES = {
    "races": [
        *not_null("season", "round_no", "race_name", "race_date"),
        max_width("race_name", 100),
        in_range("round_no", 0, 255),
    ],
    "drivers": [
        *not_null("forename", "surname"),
        max_width("code", 3),
        max_width("forename", 50),
        max_width("surname", 50),
        max_width("url", 255),
    ],
    "constructors": [*not_null("constructor_name"), max_width("constructor_name", 100)],
    "statuses": [*not_null("status_text"), max_width("status_text", 50)],
    "results": [
        *not_null(
            "race_id", "driver_id", "constructor_id", "status_id", "points", "laps"
        ),
        in_range("points", Decimal("-999.99"), Decimal("999.99")),
    ],
    "qualifying": not_null("quali_position"),
    "lap_times": not_null("time_ms"),
    "pit_stops": not_null("lap"),
    "standings": not_null("standing_position", "points", "wins"),
}


def find_duplicate_grains(feed: Tables) -> DataFrame:
    """Return each fact's duplicate grain keys, with total and distinct row counts."""

    def find_duplicates(table: str, id_col: str, seq_col: str | None) -> DataFrame:
        df, keys = feed[table], ["race_id", id_col]
        duplicates = (
            find_duplicate_sequence_numbers(df, keys, seq_col)
            if seq_col
            else find_duplicate_keys(df, keys)
        )
        return duplicates.selectExpr(
            "race_id",
            f"{id_col} AS member_id",
            f"CAST({seq_col or 'NULL'} AS INT) AS seq_no",
            "row_count",
            "distinct_rows",
        )

    return union_tagged(
        {fact: find_duplicates(*grain) for fact, grain in _GRAINS.items()}, "fact"
    )


def orphaned_ids(feed: Tables) -> DataFrame:
    """Return the foreign key values that never appear in their parent table."""
    parents = {
        column: feed[table] for column, table in PARENT_TABLES.items() if table in feed
    }
    return find_orphan_keys({table: feed[table] for table in _CHILD_TABLES}, parents)


def check_column_rules(feed: Tables) -> DataFrame:
    """Return the violation count for each rule in ``COLUMN_RULES``, including zero counts."""
    counts = {
        table: count_column_violations(feed[table], rules)
        for table, rules in COLUMN_RULES.items()
    }
    return union_tagged(counts, "table_name")


def find_ambiguous_members(source: Tables) -> DataFrame:
    """Return city, driver and team names that map to more than one country or nationality.

    A roll-up by name would combine the facts of different members.
    """
    hierarchies = {
        "city": dimensions.transform_circuits(source["circuits"]).select(
            "city", "country"
        ),
        "driver": dimensions.transform_drivers(source["drivers"]).select(
            "full_name", "nationality"
        ),
        "constructor": dimensions.transform_constructors(source["constructors"]).select(
            "constructor_name", "nationality"
        ),
    }
    ambiguous_by_level = {
        level: find_multi_parent_members(
            df.toDF("member", "parent"), "member", "parent"
        )
        for level, df in hierarchies.items()
    }
    return union_tagged(ambiguous_by_level, "level")


def run_all_checks(feed: Tables) -> Tables:
    """Return the violations found by each check, keyed by check name."""
    return LazyTables(
        {
            "repeated_grains": lambda: find_duplicate_grains(feed),
            "orphaned_ids": lambda: orphaned_ids(feed),
            "broken_column_rules": lambda: check_column_rules(feed).filter(
                "violations > 0"
            ),
            "ambiguous_members": lambda: find_ambiguous_members(snapshot(feed)),
        }
    )
