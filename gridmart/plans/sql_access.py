"""SQL access to job outputs: warehouse tables, refreshed cubes and streaming tables.

Files written by cube refreshes and streams also contain superseded rows. These tables are
therefore exposed through the jobs' own readers, which return only the current version of each row.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from gridmart.olap.racing import MODEL
from gridmart.plans.cube_refresh import SEASONS_TABLE, read_refreshed_cube
from gridmart.sources.catalog import publish_names, run_sql
from gridmart.sources.store import TableStore
from gridmart.streaming import driver_history, lap_fact, pit_measures, race_weekend
from gridmart.tables import MissingTableError

LIVE_PREFIX = "live_"

_STREAMS = (driver_history, lap_fact, pit_measures, race_weekend)


def answer_sql(
    spark: SparkSession,
    sql: str,
    warehouse_path: str | None = None,
    live: str | None = None,
    database: str = "gridmart",
) -> DataFrame:
    """Run a SQL query against ``warehouse_path``, the ``live`` streaming output folder, or both.

    A refreshed cube's aggregate tables are exposed under the same names as in a processed cube.
    """
    extra_tables = read_live_tables(spark, live) if live else {}
    if not warehouse_path:
        return run_sql(spark, spark.catalog.currentDatabase(), sql, extra_tables)
    store = TableStore(spark, warehouse_path)
    publish_names(store, database)
    if SEASONS_TABLE in store:
        cube_tables = read_refreshed_cube(store).tables
        extra_tables |= {
            group.aggregate_table: cube_tables[group.aggregate_table]
            for group in MODEL.groups
        }
    return run_sql(spark, database, sql, extra_tables)


def read_live_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read each stream's current rows under ``root``, keyed by name (e.g. ``live_lap_fact``)."""
    tables = {}
    for stream in _STREAMS:
        with suppress(MissingTableError):
            tables[LIVE_PREFIX + stream.TABLE] = stream.stored(spark, root)
    if not tables:
        raise MissingTableError(f"no stream has written to {root}")
    return tables
