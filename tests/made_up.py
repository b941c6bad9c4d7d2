"""Factories for small test tables. All names and numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.sources.feed import FEED_SCHEMAS, snapshot
from gridmart.tables import LazyTables, Tables, create_small_df

LONG_AGO = datetime(1990, 1, 1)
RACE_DAY = date(2020, 5, 3)

# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def race(race_id: int, **overrides: object) -> dict:
    """Build a race row, defaulting to the 2020 season and circuit 1."""
    defaults = {"season": 2020, "round_no": 1, "circuit_id": 1, "race_date": RACE_DAY}
    return {"race_id": race_id, **defaults, **overrides}


def result(result_id: int, **overrides: object) -> dict:
    """Build a result row, defaulting to the first race, driver and constructor."""
    defaults = {"race_id": 1, "driver_id": 1, "constructor_id": 3, "status_id": 1}
    return {"result_id": result_id, **defaults, **overrides}


def make_event(**overrides: object) -> dict:
    """Build an event row, defaulting to the first race and driver."""
    return {"race_id": 1, "driver_id": 1, **overrides}


ONE_RACE = {
    "circuits": [{"circuit_id": 1, "circuit_name": "Lakeside", "country": "Italy"}],
    "statuses": [
        {"status_id": 1, "status_text": "Finished"},
        {"status_id": 2, "status_text": "Retired"},
    ],
    "constructors": [
        {"constructor_id": 3, "constructor_name": "Alder"},
        {"constructor_id": 9, "constructor_name": "Birch"},
    ],
    "drivers": [
        {"driver_id": 1, "code": "AAA", "forename": "Ada", "surname": "Ash"},
        {"driver_id": 2, "code": "BBB", "forename": "Bo", "surname": "Beech"},
    ],
    "races": [race(1)],
}


def feed_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a feed table. ``arrived_at`` defaults to ``LONG_AGO`` and other columns to null."""
    columns = StructType.fromDDL(FEED_SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    row_values = [
        [{"arrived_at": LONG_AGO, **row}.get(column) for column in columns]
        for row in rows
    ]
    return create_small_df(spark, row_values, FEED_SCHEMAS[name])


def make_feed(spark: SparkSession, **tables: list[dict]) -> Tables:
    """Build a feed from the given rows. Omitted tables fall back to ``ONE_RACE`` or are empty."""
    rows = {**ONE_RACE, **tables}
    table_factories = {
        name: partial(feed_table, spark, name, rows.get(name, []))
        for name in FEED_SCHEMAS
    }
    return LazyTables(table_factories)


def make_source(spark: SparkSession, **tables: list[dict]) -> Tables:
    """Return a source snapshot of the feed that ``make_feed`` builds from the given rows."""
    return snapshot(make_feed(spark, **tables))


def write_feed(output_dir: Path, **tables: list[dict]) -> str:
    """Write the same tables as ``make_feed`` to Parquet files and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in FEED_SCHEMAS.items():
        rows = [
            {"arrived_at": LONG_AGO, **row}
            for row in {**ONE_RACE, **tables}.get(name, [])
        ]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
