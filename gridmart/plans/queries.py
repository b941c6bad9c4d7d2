"""End-to-end runs of the load plans on a feed folder, each writing to a new scratch store.

Incremental plans replay the feed as a series of loads. Each load reads the records that arrived
before its load time, and the final load reads the whole feed.
"""

from __future__ import annotations

import uuid
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.olap import racing
from gridmart.olap.summaries import store_summaries, read_summarized_cube
from gridmart.operators.checks import count_table_rows
from gridmart.operators.cleanse import union_all, union_tagged
from gridmart.operators.groups import null_safe_join
from gridmart.operators.keys import UNKNOWN_KEY, Dimension
from gridmart.operators.lookups import coalesce_to_unknown, star_join
from gridmart.plans import full_load
from gridmart.plans import report_run as reporting
from gridmart.plans.checked_history import load_history_checked
from gridmart.plans.checked_publish import publish_checked
from gridmart.plans.cube_process import process_cube
from gridmart.plans.cube_refresh import SEASONS_TABLE, refresh_cube
from gridmart.plans.history_load import HistoryLoad
from gridmart.plans.progress_load import PROGRESS_TABLE, update_race_progress
from gridmart.plans.source_load import load_source
from gridmart.quality.comparison import compare_warehouses
from gridmart.reports import overview
from gridmart.reports.careers import DRIVER_CAREERS
from gridmart.reports.cube import group_seasons, season_totals
from gridmart.reports.history import (
    lineage,
    link_counts,
    links_before_and_after,
    version_history,
)
from gridmart.reports.parameters import DEFAULTS, ReportParameters
from gridmart.session import run_in_parallel, materialize, new_scratch_path
from gridmart.sources.catalog import query_warehouse
from gridmart.sources.feed import (
    read_delivery,
    read_feed,
    read_source,
    get_statuses_before,
    snapshot,
)
from gridmart.sources.store import TableStore
from gridmart.tables import Tables
from gridmart.warehouse import constellation, star
from gridmart.warehouse.dimensions import CIRCUIT, CONSTRUCTOR, DRIVER, RACE, STATUS

MILLENNIUM_LOAD = datetime(2000, 1, 1)
MIDSEASON_LOAD = datetime(2021, 7, 1)
FINAL_LOAD = datetime(2025, 4, 1)

# Expected row counts for each file of a complete 1950-2024 delivery, and for the date dimension.
STATED_ROWS = {
    "seasons": 75,
    "circuits": 77,
    "constructors": 212,
    "drivers": 861,
    "statuses": 139,
    "races": 1125,
    "results": 26759,
    "sprint_results": 360,
    "qualifying": 10494,
    "lap_times": 589081,
    "pit_stops": 11371,
    "driver_standings": 34863,
    "constructor_standings": 13391,
    "constructor_results": 12625,
    "dim_date": 27394,
}

_TWO_LOADS = (MIDSEASON_LOAD, FINAL_LOAD)
_THREE_LOADS = (MILLENNIUM_LOAD, MIDSEASON_LOAD, FINAL_LOAD)
_FINAL_LOAD_REPEATED = (MIDSEASON_LOAD, FINAL_LOAD, FINAL_LOAD)

# For plans with validation: whether each load in _FINAL_LOAD_REPEATED runs in strict mode.
_STRICT_FLAGS = (False, True, False)


def source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV delivery into typed tables and reconcile the line counts of each file."""
    return load_source(
        read_delivery(spark, folder), TableStore.scratch(spark, "source")
    )


def star_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star warehouse and compare each table's row count with its source."""
    source = read_source(spark, folder, keep_lap_copies=True)
    return full_load.load_star(source, TableStore.scratch(spark, "star"))


def constellation_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build the constellation from the CSV delivery, export it as CSV and count exported rows."""
    export_path = new_scratch_path(spark, "constellation")
    return full_load.export_constellation(read_delivery(spark, folder), export_path)


def warehouse_checked_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid facts as of mid-2021, then reload the full feed in strict and non-strict mode.

    Returns each run's row counts by fault, its outcome, and the row counts visible to a new reader.
    """
    runs = []
    for counts, outcome, reader in _run_checked_reloads(spark, folder):
        visible_counts = count_table_rows(
            {fact: reader[fact] for fact in constellation.FACT_TABLES}
        )
        runs.append(
            counts.withColumn("outcome", F.lit(outcome)).join(
                visible_counts, "table_name"
            )
        )
    return union_all(runs).selectExpr(
        *counts.columns, "outcome", "row_count AS visible_rows"
    )


def warehouse_sql_access(
    spark: SparkSession, folder: str, sql: str = DRIVER_CAREERS
) -> DataFrame:
    """Run the same SQL query against the catalog tables after each of three validated reloads.

    The second reload is strict. If it fails validation, all tables still show the first load.
    """
    database = f"racing_{uuid.uuid4().hex}"
    results = {}
    for run_no, (_, _, warehouse) in enumerate(
        _run_checked_reloads(spark, folder), start=1
    ):
        results[run_no] = materialize(query_warehouse(warehouse, sql, database))
    return union_tagged(results, "run_no")


def warehouse_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three warehouses (history in two loads) and return their fact count mismatches."""
    source = read_source(spark, folder, keep_lap_copies=True)
    constellation_tables = constellation.build_constellation(source)
    loaders = [
        lambda: _stored(spark, star.build_star(source), star.FACT_TABLES),
        lambda: _stored(spark, constellation_tables, constellation.FACT_TABLES),
        lambda: _load_archive_and_live(spark, folder),
    ]
    return compare_warehouses(*run_in_parallel(spark, lambda loader: loader(), loaders))


def delivery_reconciliation(
    spark: SparkSession, folder: str, expected_counts: Mapping[str, int] = STATED_ROWS
) -> DataFrame:
    """Load the CSV delivery into source and star tables and reconcile with expected row counts."""
    target_path = new_scratch_path(spark, "delivery")
    return full_load.reconcile_delivery(
        read_delivery(spark, folder), expected_counts, target_path
    )


def delivery_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV delivery into source and star tables and return team totals per season."""
    return full_load.team_seasons_from_delivery(
        read_delivery(spark, folder),
        TableStore.scratch(spark, "source"),
        TableStore.scratch(spark, "star"),
    )


def cube_process(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star, process the cube, and compute season totals from its aggregates only."""
    source = read_source(spark, folder, keep_lap_copies=True)
    warehouse = _stored(spark, star.build_star(source), star.FACT_TABLES)
    return season_totals(
        process_cube(racing.MODEL, warehouse, TableStore.scratch(spark, "cube"))
    )


def cube_summary_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-aggregate results and laps at three grains, and run five queries on each fact."""
    tables = star.build_star(read_source(spark, folder, keep_lap_copies=True))
    warehouse = _stored(
        spark, tables, (racing.RESULTS.fact_table, racing.LAPS.fact_table)
    )
    target = TableStore.scratch(spark, "summaries")
    store_summaries(racing.MODEL, warehouse, overview.SUMMARIES, target)
    return overview.run_requests(read_summarized_cube(racing.MODEL, warehouse, target))


def cube_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube as of mid-2021, refresh it, and summarize each season and when it changed."""
    store = TableStore.scratch(spark, "cube")
    for source, _ in _build_source_snapshots(spark, folder, _TWO_LOADS):
        cube = refresh_cube(source, store)
    changes_df = store[SEASONS_TABLE].select("group_name", "season", "changed_in")
    joined_df = null_safe_join(
        group_seasons(cube), changes_df, ["group_name", "season"], "inner"
    )
    return joined_df.drop("group_name")


def report_run(
    spark: SparkSession, folder: str, params: ReportParameters = DEFAULTS
) -> DataFrame:
    """Load all three warehouses, write every standard report, and return the report row counts."""
    feed = read_feed(spark, folder)
    source = snapshot(feed, keep_lap_copies=True)
    history_store = TableStore.scratch(spark, "history")
    constellation_tables = constellation.build_constellation(source)
    loaders = [
        lambda: _stored(spark, star.build_star(source), star.FACT_TABLES),
        lambda: _stored(spark, constellation_tables, constellation.FACT_TABLES),
        lambda: HistoryLoad(history_store).run(source, FINAL_LOAD, "feed"),
    ]
    star_store, constellation_store, _ = run_in_parallel(
        spark, lambda loader: loader(), loaders
    )
    reports = ChainMap(
        reporting.star_reports(star_store, params),
        reporting.constellation_reports(constellation_store, params),
        reporting.build_cube_reports(star_store, params),
        reporting.history_reports(history_store, params),
        reporting.build_feed_reports(feed),
    )
    return reporting.run_reports(reports, TableStore.scratch(spark, "reports"))


def history_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history warehouse as of mid-2021 and 2025, rerun, and return row counts per run."""
    loader = HistoryLoad(TableStore.scratch(spark, "history"))
    snapshots = _build_source_snapshots(spark, folder, _FINAL_LOAD_REPEATED)
    return union_all([loader.run(source, load_time) for source, load_time in snapshots])


def history_checked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load mid-2021 history without orphans, then the full feed in strict and non-strict mode."""
    warehouse = TableStore.scratch(spark, "history")
    reports = []
    for (source, load_time), strict in zip(
        _build_source_snapshots(spark, folder, _FINAL_LOAD_REPEATED), _STRICT_FLAGS
    ):
        try:
            reports.append(load_history_checked(source, warehouse, load_time, strict))
        except full_load.LoadValidationError as error:
            reports.append(error.findings)
    return union_all(reports)


def history_load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Load history from the archive and then the live system, and return the fact lineage."""
    return lineage(_load_archive_and_live(spark, folder))


def unknown_member_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run two history loads and count facts by dimension link before and after key repair."""
    loader = HistoryLoad(TableStore.scratch(spark, "history"))
    for source, load_time in _build_source_snapshots(spark, folder, _TWO_LOADS):
        loader.run(source, load_time)
    counts_before = materialize(link_counts(loader.warehouse))
    loader.repair(source, load_time)
    return links_before_and_after(counts_before, link_counts(loader.warehouse))


def driver_change_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load drivers and results three times and return each driver version with its results."""
    mart = TableStore.scratch(spark, "history")
    loader = HistoryLoad(mart, [RACE.table, DRIVER.table, "fact_race_result"])
    for source, load_time in _build_source_snapshots(spark, folder, _THREE_LOADS):
        loader.run(source, load_time)
    return version_history(mart)


def circuit_scd1_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the circuit dimension after an initial load and an SCD1 merge of later changes only."""
    feed = read_feed(spark, folder)
    loads = [
        (snapshot(feed, before=MIDSEASON_LOAD), MIDSEASON_LOAD),
        (snapshot(feed, since=MIDSEASON_LOAD), FINAL_LOAD),
    ]
    return _members(_load_mart(spark, loads, CIRCUIT.table), CIRCUIT).drop("continent")


def status_scd1_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the status dimension twice; a renamed status keeps its key and is recategorized."""
    feed = read_feed(spark, folder)
    loads = [
        (get_statuses_before(feed, before=MIDSEASON_LOAD), MIDSEASON_LOAD),
        (get_statuses_before(feed), FINAL_LOAD),
    ]
    return _members(_load_mart(spark, loads, STATUS.table), STATUS).drop(
        "is_classified"
    )


def race_scd1_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the race dimension twice; new races and sprints also update existing rows."""
    mart = _load_mart(
        spark, _build_source_snapshots(spark, folder, _TWO_LOADS), RACE.table
    )
    return _members(mart, RACE).select(
        "race_id",
        "race_key",
        "season",
        "round_no",
        "rounds_in_season",
        "is_season_finale",
        "weekend_format",
        "inserted_at",
        "updated_at",
    )


def constructor_scd_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the SCD2 constructor dimension three times; renamed teams keep their history."""
    mart = _load_mart(
        spark, _build_source_snapshots(spark, folder, _THREE_LOADS), CONSTRUCTOR.table
    )
    return _members(mart, CONSTRUCTOR).select(
        "constructor_id",
        "version_no",
        "constructor_key",
        "constructor_ref",
        "constructor_name",
        "nationality",
        "effective_date",
        "expiration_date",
        "row_status",
    )


def append_new_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result fact after two loads and a rerun, with its dimensions' natural keys."""
    dimensions = (RACE, DRIVER, CONSTRUCTOR, STATUS)
    mart = _load_append_only_facts(spark, folder, dimensions, "fact_race_result")
    return _with_linked_ids(mart, "fact_race_result", dimensions).selectExpr(
        "session_type_key",
        "result_id",
        "audit_key",
        *[f"linked_{dimension.id} AS {dimension.id}" for dimension in dimensions],
        "points",
    )


def append_new_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """Return the qualifying fact after two loads and a rerun; stored gaps are not recomputed."""
    mart = _load_append_only_facts(spark, folder, (), "fact_qualifying")
    return mart["fact_qualifying"].select(
        "qualify_id", "audit_key", "race_id", "best_lap_ms", "gap_ms", "gap_pct"
    )


def append_new_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lap fact after two loads and a rerun, with each lap's race and driver version."""
    mart = _load_append_only_facts(spark, folder, (RACE, DRIVER), "fact_lap_time")
    version = coalesce_to_unknown("version_no").alias("linked_version_no")
    linked_df = _with_linked_ids(
        mart, "fact_lap_time", (RACE, DRIVER), {DRIVER: version}
    )
    linked_columns = ("linked_race_id", "linked_driver_id", "linked_version_no")
    return linked_df.select(
        "race_id", "driver_id", "lap", "audit_key", *linked_columns, "time_ms"
    )


def append_new_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return both standings snapshots after two loads and a rerun; later revisions are ignored."""
    tables = {
        dimension: f"fact_{dimension.name}_standing"
        for dimension in (DRIVER, CONSTRUCTOR)
    }
    mart = _load_append_only_facts(spark, folder, (RACE, *tables), *tables.values())
    version = coalesce_to_unknown("version_no").alias("linked_version_no")
    snapshots = {
        dimension.name: _with_linked_ids(
            mart, table, (RACE, dimension), {dimension: version}
        ).selectExpr(
            "standing_id",
            "audit_key",
            "linked_race_id",
            f"linked_{dimension.id} AS linked_member_id",
            "linked_version_no",
            "standing_position",
            "cumulative_points AS points",
            "cumulative_wins AS wins",
        )
        for dimension, table in tables.items()
    }
    return union_tagged(snapshots, "snapshot")


def race_weekend_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's progress after two loads and a rerun, with the last load to update it."""
    store = TableStore.scratch(spark, "progress")
    for audit_key, (source, _) in enumerate(
        _build_source_snapshots(spark, folder, _FINAL_LOAD_REPEATED), start=1
    ):
        update_race_progress(source, store, audit_key)
    return store[PROGRESS_TABLE]


def _stored(
    spark: SparkSession, tables: Tables, fact_tables: tuple[str, ...]
) -> TableStore:
    store = TableStore.scratch(spark, "warehouse")
    full_load.write_warehouse(tables, store, fact_tables)
    return store


def _build_source_snapshots(
    spark: SparkSession, folder: str, load_times: Sequence[datetime]
) -> list[tuple[Tables, datetime]]:
    take_snapshot = partial(snapshot, read_feed(spark, folder), keep_lap_copies=True)
    return [
        (take_snapshot(before=None if time == FINAL_LOAD else time), time)
        for time in load_times
    ]


def _run_checked_reloads(
    spark: SparkSession, folder: str
) -> Iterator[tuple[DataFrame, str, TableStore]]:
    """Reload one constellation three times, yielding each run's counts, outcome and a new reader."""
    root = new_scratch_path(spark, "constellation")
    quarantine = TableStore.scratch(spark, "quarantine")
    for (source, _), strict in zip(
        _build_source_snapshots(spark, folder, _FINAL_LOAD_REPEATED), _STRICT_FLAGS
    ):
        try:
            counts = publish_checked(
                source, TableStore(spark, root), quarantine, strict
            )
            outcome = "Published"
        except full_load.LoadValidationError as error:
            counts, outcome = error.findings, "Refused"
        yield counts, outcome, TableStore(spark, root)


def _load_archive_and_live(spark: SparkSession, folder: str) -> TableStore:
    """Load the history warehouse from the archive source system, then from the live one."""
    loader = HistoryLoad(TableStore.scratch(spark, "history"))
    for (source, load_time), system in zip(
        _build_source_snapshots(spark, folder, _TWO_LOADS), ("archive", "live")
    ):
        loader.run(source, load_time, system)
    return loader.warehouse


def _load_mart(
    spark: SparkSession, loads: Sequence[tuple[Tables, datetime]], *tables: str
) -> TableStore:
    """Apply ``loads`` to the given history warehouse tables, with audit keys starting at 1."""
    loader = HistoryLoad(TableStore.scratch(spark, "history"), tables)
    for audit_key, (source, load_time) in enumerate(loads, start=1):
        loader.apply(source, load_time, audit_key)
    return loader.warehouse


def _load_append_only_facts(
    spark: SparkSession, folder: str, dimensions: Sequence[Dimension], *fact_tables: str
) -> TableStore:
    loads = _build_source_snapshots(spark, folder, _FINAL_LOAD_REPEATED)
    return _load_mart(
        spark, loads, *(dimension.table for dimension in dimensions), *fact_tables
    )


def _members(mart: Tables, dimension: Dimension) -> DataFrame:
    """Return a dimension without its unknown member, with the natural key as the first column."""
    df = mart[dimension.table].filter(F.col(dimension.key) != UNKNOWN_KEY)
    return df.select(
        dimension.id, *[name for name in df.columns if name != dimension.id]
    )


def _with_linked_ids(
    mart: Tables,
    fact_table: str,
    dimensions: Sequence[Dimension],
    extra_columns: Mapping[Dimension, Column] | None = None,
) -> DataFrame:
    """Add each dimension's natural key to a fact as ``linked_<id>`` (-1 for the unknown member)."""

    def build_lookup(dimension: Dimension) -> DataFrame:
        linked_id = coalesce_to_unknown(dimension.id).alias(f"linked_{dimension.id}")
        extras = (
            [extra_columns[dimension]]
            if extra_columns and dimension in extra_columns
            else []
        )
        return mart[dimension.table].select(dimension.key, linked_id, *extras)

    return star_join(
        mart[fact_table], [build_lookup(dimension) for dimension in dimensions]
    )
