"""Transformations that build the racing dimensions from source tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.dates import decade
from gridmart.functions.labels import full_name, map_literal_lookup, standardize
from gridmart.functions.numbers import flag
from gridmart.operators.groups import add_exists_flag, mark_last_in_group
from gridmart.operators.keys import Dimension
from gridmart.operators.lookups import disable_broadcast_if_large
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import geography
from gridmart.warehouse.status_groups import CLASSIFIED_GROUPS

DATE = Dimension("date")
RACE = Dimension("race", leading_order=("season", "round_no"))
CIRCUIT = Dimension("circuit")
DRIVER = Dimension("driver")
CONSTRUCTOR = Dimension("constructor")
STATUS = Dimension("status")
SESSION_TYPE = Dimension("session_type")

SOURCED_DIMENSIONS = (CIRCUIT, RACE, DRIVER, CONSTRUCTOR, STATUS)

# Dimensions that grow with the fact tables and may be too large to broadcast.
GROWING_DIMENSIONS = (RACE, DRIVER, CONSTRUCTOR)

GRAND_PRIX = 1
SPRINT = 2

StatusGrouping = Callable[[Column], Column]


def transform_circuits(df: DataFrame) -> DataFrame:
    """Standardize each circuit's country name and add its continent."""
    country = standardize(F.col("country"), geography.COUNTRY_ALIASES)
    continent = map_literal_lookup(
        country, geography.CONTINENT_OF_COUNTRY, geography.DEFAULT_CONTINENT
    )
    return df.withColumns({"country": country, "continent": continent}).selectExpr(
        "circuit_id",
        "circuit_ref",
        "circuit_name",
        "city",
        "country",
        "continent",
        "lat",
        "lng",
        "alt",
    )


def races(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the race dimension's columns and derive the decade from the season."""
    return df.withColumn("decade", decade("season")).selectExpr(
        "race_id",
        "season",
        "decade",
        "round_no",
        "race_name",
        "race_date",
        "start_time",
        "circuit_id",
        *extra_columns,
    )


def enrich_races(df: DataFrame, sprint_results: DataFrame) -> DataFrame:
    """Return ``races`` with the season's number of rounds, a finale flag and a sprint flag.

    A weekend has a sprint if one is scheduled or any sprint result refers to it.
    """
    flagged_df = mark_last_in_group(
        df,
        ["season"],
        "round_no",
        highest="rounds_in_season",
        is_last="is_season_finale",
    )
    flagged_df = add_exists_flag(
        flagged_df, sprint_results, ["race_id"], "sprint_was_run"
    )
    flagged_df = flagged_df.withColumn(
        "has_sprint", flag("sprint_date IS NOT NULL OR sprint_was_run = 1")
    )
    return races(flagged_df, "rounds_in_season", "is_season_finale", "has_sprint")


def transform_drivers(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Trim each driver's nationality and add their full name and home country."""
    nationality = F.trim("nationality")
    derived_columns = {
        "full_name": full_name("forename", "surname"),
        "nationality": nationality,
        "nationality_country": map_literal_lookup(
            nationality, geography.COUNTRY_OF_NATIONALITY
        ),
    }
    return df.withColumns(derived_columns).selectExpr(
        "driver_id",
        "driver_ref",
        "code",
        "car_number",
        "forename",
        "surname",
        "full_name",
        "dob",
        "nationality",
        "nationality_country",
        *extra_columns,
    )


def transform_constructors(df: DataFrame) -> DataFrame:
    """Select the constructor dimension's columns and trim the nationality."""
    return df.selectExpr(
        "constructor_id",
        "constructor_ref",
        "constructor_name",
        "trim(nationality) AS nationality",
    )


def transform_statuses(df: DataFrame, status_grouping: StatusGrouping) -> DataFrame:
    """Assign each status to a group and flag the groups that count as a classified finish."""
    categorized_df = df.select(
        "status_id",
        "status_text",
        status_grouping(F.col("status_text")).alias("status_group"),
    )
    return categorized_df.withColumn(
        "is_classified", flag(F.col("status_group").isin(*CLASSIFIED_GROUPS))
    )


def build_session_types(spark: SparkSession) -> DataFrame:
    """Build the dimension of the two session types that award points, with fixed keys."""
    return spark.sql(
        f"VALUES ({GRAND_PRIX}, 'Grand Prix'), ({SPRINT}, 'Sprint') "
        "AS session_types(session_type_key, session_type)"
    )


def members(
    source: Tables, status_grouping: StatusGrouping, race_context: bool = True
) -> Tables:
    """Return the ``SOURCED_DIMENSIONS`` tables without surrogate keys."""

    def build_race_dimension() -> DataFrame:
        if race_context:
            return enrich_races(source["races"], source["sprint_results"])
        return races(source["races"])

    return LazyTables(
        {
            CIRCUIT.table: lambda: transform_circuits(source["circuits"]),
            RACE.table: build_race_dimension,
            DRIVER.table: lambda: transform_drivers(source["drivers"]),
            CONSTRUCTOR.table: lambda: transform_constructors(source["constructors"]),
            STATUS.table: lambda: transform_statuses(
                source["statuses"], status_grouping
            ),
        }
    )


def with_keys(
    df: DataFrame, dimension: Dimension, use_surrogate_keys: bool
) -> DataFrame:
    """Add the key column: a sequence from 1 if ``use_surrogate_keys``, otherwise the source id."""
    if use_surrogate_keys:
        return dimension.number(df)
    return df.selectExpr(f"{dimension.id} AS {dimension.key}", "*")


def build_keyed_dimensions(
    unkeyed_tables: Tables,
    use_surrogate_keys: bool,
    selected_dimensions: tuple[Dimension, ...] = SOURCED_DIMENSIONS,
) -> Tables:
    """Return the tables for ``selected_dimensions``, with keys added by ``with_keys``."""

    def build_dimension(dimension: Dimension) -> DataFrame:
        return with_keys(unkeyed_tables[dimension.table], dimension, use_surrogate_keys)

    return LazyTables(
        {
            dimension.table: partial(build_dimension, dimension)
            for dimension in selected_dimensions
        }
    )


def prepare_for_lookups(tables: Tables) -> Tables:
    """Wrap the tables to apply ``disable_broadcast_if_large`` to growing dimensions on first use."""

    def prepare_table(table: str) -> DataFrame:
        return disable_broadcast_if_large(tables[table])

    growing_tables = [
        dimension.table for dimension in GROWING_DIMENSIONS if dimension.table in tables
    ]
    return ChainMap(
        LazyTables({table: partial(prepare_table, table) for table in growing_tables}),
        tables,
    )
