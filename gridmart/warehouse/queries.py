"""Queries that build one dimension or fact from a feed folder. Facts are written to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators.keys import Dimension
from gridmart.session import run_in_parallel
from gridmart.sources.feed import read_feed, read_source, snapshot
from gridmart.sources.store import TableStore
from gridmart.tables import Tables
from gridmart.warehouse import dimensions, history
from gridmart.warehouse.calendar import (
    HISTORY_CALENDAR,
    build_date_dimension,
    build_date_dimension_for_races,
    extend_calendar,
)
from gridmart.warehouse.constellation import build_constellation
from gridmart.warehouse.dimensions import (
    CIRCUIT,
    CONSTRUCTOR,
    DATE,
    DRIVER,
    RACE,
    SESSION_TYPE,
    STATUS,
)
from gridmart.warehouse.star import build_star
from gridmart.warehouse.status_groups import coarse_group, keyword_group

_ENTRY_DIMENSIONS = (CIRCUIT, DRIVER, CONSTRUCTOR)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension for the years with races, then append missing dates up to 2030."""
    store = TableStore.scratch(spark, "calendar")
    extend_calendar(
        store, build_date_dimension_for_races(read_source(spark, folder)["races"])
    )
    extend_calendar(store, build_date_dimension(spark, *HISTORY_CALENDAR))
    return store[DATE.table]


def dim_race(spark: SparkSession, folder: str) -> DataFrame:
    """Return races keyed in calendar order, with season length, finale flag and sprint flag."""
    return _read_dimension(spark, folder, RACE).select(
        "race_id",
        "race_key",
        "season",
        "decade",
        "round_no",
        "rounds_in_season",
        "is_season_finale",
        "race_name",
        "race_date",
        "start_time",
        "has_sprint",
    )


def dim_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per circuit, with its standardized country name and continent."""
    return _read_dimension(spark, folder, CIRCUIT)


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per driver, with full name, trimmed nationality and home country."""
    return _read_dimension(spark, folder, DRIVER).drop("forename", "surname")


def dim_constructor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per constructor, with trimmed nationality."""
    return _read_dimension(spark, folder, CONSTRUCTOR)


def dim_status_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Classify statuses into the constellation schema's eight groups, defaulting to Other."""
    return dimensions.transform_statuses(
        read_source(spark, folder)["statuses"], keyword_group
    )


def dim_status_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Classify statuses into the star schema's three groups and the history warehouse's eight."""
    return history.extract_dimension(read_source(spark, folder), STATUS).select(
        "status_id",
        "status_text",
        coarse_group(F.col("status_text")).alias("coarse_group"),
        "status_group",
        "finish_classification",
    )


def driver_scd_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 driver history from all driver records in the feed."""
    return history.build_driver_versions(read_feed(spark, folder)["drivers"]).select(
        "driver_id",
        "version_no",
        "driver_ref",
        "full_name",
        "dob",
        "code",
        "car_number",
        "nationality",
        "effective_date",
        "expiration_date",
        "row_status",
    )


def point_in_time_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Join each lap to the driver version that was valid on the race date."""
    feed = read_feed(spark, folder)
    versions = history.build_driver_versions(feed["drivers"])
    return history.join_laps_to_driver_versions(snapshot(feed), versions)


def fact_race_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the star schema's Grand Prix results, excluding rows that fail a dimension lookup."""
    star = build_star(read_source(spark, folder))
    return _written(spark, star, "fact_race_result", *_ENTRY_DIMENSIONS, STATUS)


def fact_session_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return constellation Grand Prix and sprint results with surrogate keys and derived measures."""
    warehouse = _read_constellation(spark, folder)
    return _written(
        spark, warehouse, "fact_result", *_ENTRY_DIMENSIONS, STATUS, SESSION_TYPE
    ).select(
        "session_type_key",
        "result_id",
        "result_key",
        "race_id",
        "driver_id",
        "points",
        "fastest_lap_rank",
        "driver_age",
        "positions_gained",
        "is_win",
        "is_podium",
        "is_pole",
        "is_points_finish",
        "is_home_race",
        "is_dnf",
    )


def fact_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constellation schema's qualifying times, with the gap to each race's fastest lap."""
    fact = _written(
        spark, _read_constellation(spark, folder), "fact_qualifying", *_ENTRY_DIMENSIONS
    )
    return fact.drop("race_id", "date_key", "circuit_key")


def fact_lap_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return constellation laps with dimension keys and the team from each entry's first result."""
    return _written(
        spark, _read_constellation(spark, folder), "fact_lap_time", *_ENTRY_DIMENSIONS
    )


def fact_driver_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver standings after each race, with the final standings flagged."""
    return _written(
        spark, _read_constellation(spark, folder), "fact_driver_standing", DRIVER
    )


def fact_constructor_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constructor standings after each race, with the final standings flagged."""
    return _written(
        spark,
        _read_constellation(spark, folder),
        "fact_constructor_standing",
        CONSTRUCTOR,
    )


def fact_pit_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return history warehouse pit stops with team and outlier flag; failed lookups get key -1."""
    warehouse = history.build_initial_load(read_source(spark, folder))
    return _written(spark, warehouse, "fact_pit_stop", *_ENTRY_DIMENSIONS)


def fact_race_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per race, run or not, with natural keys for races, drivers and teams."""
    warehouse = history.build_initial_load(read_source(spark, folder), numbered=False)
    weekends = _written(spark, warehouse, history.WEEKEND_TABLE).drop("circuit_key")
    prefixes = (
        "race",
        "winner_driver",
        "winner_constructor",
        "pole_driver",
        "fastest_driver",
    )
    return weekends.withColumnsRenamed(
        {f"{prefix}_key": f"{prefix}_id" for prefix in prefixes}
    )


def _read_constellation(spark: SparkSession, folder: str) -> Tables:
    return build_constellation(read_source(spark, folder))


def _read_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    df = _read_constellation(spark, folder)[dimension.table]
    return df.select(
        dimension.id, *[name for name in df.columns if name != dimension.id]
    )


def _written(
    spark: SparkSession, warehouse: Tables, fact_name: str, *dims: Dimension
) -> DataFrame:
    """Write a fact table and read it back. The race dimension and ``dims`` are keyed in parallel."""
    run_in_parallel(
        spark, warehouse.get, [fact_name, *(d.table for d in (RACE, *dims))]
    )
    store = TableStore.scratch(spark, fact_name)
    store.replace_all(
        warehouse,
        [fact_name, SESSION_TYPE.table] if SESSION_TYPE in dims else [fact_name],
    )
    return store[fact_name].drop("season")
