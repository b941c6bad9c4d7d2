"""Read the feed: Parquet tables holding the full history of records from the results system.

Rows have an arrival timestamp. Circuits, teams and drivers are resent on every update, and laps
and pit stops may contain duplicates. A snapshot reduces the feed to a point-in-time source with
one row per key.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.dates import timestamp_literal
from gridmart.operators.groups import get_latest_rows
from gridmart.operators.sequences import deduplicate_events
from gridmart.sources import layouts
from gridmart.tables import LazyTables, Tables

ARRIVED_AT = "arrived_at"

_TIMESTAMPED_LAYOUTS = (
    layouts.STATUS_REVISIONS,
    layouts.CIRCUITS,
    layouts.CONSTRUCTORS,
    layouts.DRIVERS,
    layouts.RACES,
    layouts.RESULTS,
    layouts.SPRINT_RESULTS,
    layouts.QUALIFYING,
    layouts.LAP_TIMES,
    layouts.PIT_STOPS,
    layouts.STANDINGS,
)

FEED_SCHEMAS = {
    **{
        layout.name: f"{layout.schema}, {ARRIVED_AT} timestamp_ntz"
        for layout in _TIMESTAMPED_LAYOUTS
    },
    **{layout.name: layout.schema for layout in (layouts.STATUSES, layouts.CSV_LINES)},
}


def read_feed(spark: SparkSession, folder: str) -> Tables:
    """Read the feed in ``folder``, where each table is a ``<table>.parquet`` file or folder."""

    def read_table(table: str) -> DataFrame:
        return spark.read.schema(FEED_SCHEMAS[table]).parquet(
            f"{folder}/{table}.parquet"
        )

    return LazyTables({table: partial(read_table, table) for table in FEED_SCHEMAS})


def snapshot(
    feed: Tables,
    before: datetime | None = None,
    since: datetime | None = None,
    keep_lap_copies: bool = False,
) -> Tables:
    """Build source tables from the rows with an arrival time in ``[since, before)``.

    Statuses have no arrival time and are never filtered. Laps and pit stops omit their redundant
    duration strings. ``keep_lap_copies`` skips lap deduplication, the largest shuffle, for callers
    that only compute minimums or distinct counts, or that deduplicate laps themselves.
    """

    def filter_by_arrival(table: str) -> DataFrame:
        df = feed[table]
        if before:
            df = df.filter(F.col(ARRIVED_AT) < timestamp_literal(before))
        if since:
            df = df.filter(F.col(ARRIVED_AT) >= timestamp_literal(since))
        return df

    def get_insert_only(table: str) -> DataFrame:
        return filter_by_arrival(table).drop(ARRIVED_AT)

    def get_latest(layout: layouts.Layout) -> DataFrame:
        return get_latest_rows(filter_by_arrival(layout.name), layout.key, ARRIVED_AT)

    def get_lap_times() -> DataFrame:
        laps_df = filter_by_arrival("lap_times").drop(ARRIVED_AT, "time_text")
        *entry_keys, lap_column = layouts.LAP_TIMES.key
        return (
            laps_df
            if keep_lap_copies
            else deduplicate_events(laps_df, entry_keys, lap_column)
        )

    def get_standings(layout: layouts.Layout, id_column: str) -> DataFrame:
        return (
            filter_by_arrival("standings")
            .filter(f"{id_column} IS NOT NULL")
            .select(*layout.columns)
        )

    return LazyTables(
        {
            "statuses": lambda: feed["statuses"],
            "circuits": partial(get_latest, layouts.CIRCUITS),
            "constructors": partial(get_latest, layouts.CONSTRUCTORS),
            "drivers": partial(get_latest, layouts.DRIVERS),
            "races": partial(get_insert_only, "races"),
            "results": partial(get_insert_only, "results"),
            "sprint_results": partial(get_insert_only, "sprint_results"),
            "qualifying": partial(get_insert_only, "qualifying"),
            "lap_times": get_lap_times,
            "pit_stops": lambda: filter_by_arrival("pit_stops")
            .drop(ARRIVED_AT, "duration_text")
            .distinct(),
            "driver_standings": partial(
                get_standings, layouts.DRIVER_STANDINGS, "driver_id"
            ),
            "constructor_standings": partial(
                get_standings, layouts.CONSTRUCTOR_STANDINGS, "constructor_id"
            ),
        }
    )


def read_source(
    spark: SparkSession, folder: str, keep_lap_copies: bool = False
) -> Tables:
    """Return a ``snapshot`` of the entire feed in ``folder``."""
    return snapshot(read_feed(spark, folder), keep_lap_copies=keep_lap_copies)


def get_statuses_before(feed: Tables, before: datetime | None = None) -> Tables:
    """Return a source with only ``statuses``, each at its latest revision prior to ``before``."""
    revisions_df = feed[layouts.STATUS_REVISIONS.name]
    if before:
        revisions_df = revisions_df.filter(
            F.col(ARRIVED_AT) < timestamp_literal(before)
        )
    return {"statuses": get_latest_rows(revisions_df, layouts.STATUSES.key, ARRIVED_AT)}


def filter_source_by_dimension(
    source: Tables, table: str, id_column: str, condition: Column
) -> Tables:
    """Return the source with ``table`` filtered to rows whose dimension row meets ``condition``.

    Spark doesn't push a report's dimension filter below a view's joins, so it is applied here.
    """
    matching_ids = (
        source[layouts.PARENT_TABLES[id_column]].filter(condition).select(id_column)
    )
    return ChainMap(
        {table: source[table].join(matching_ids, id_column, "left_semi")}, source
    )


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed's raw CSV delivery."""
    return read_feed(spark, folder)[layouts.CSV_LINES.name]
