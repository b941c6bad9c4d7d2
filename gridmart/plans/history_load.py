"""Incremental load and repair of the history warehouse.

Every step compares the source with the stored data and writes only if they differ. Loads are
therefore idempotent, and an interrupted load is completed by the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gridmart.operators.changes import diff_rows, merge_snapshot
from gridmart.operators.checks import RowCountObserver, count_table_rows
from gridmart.operators.cleanse import union_all
from gridmart.operators.keys import Dimension
from gridmart.operators.scd import merge_scd1, merge_scd2, with_unknown_member
from gridmart.plans.audit import audited, was_interrupted
from gridmart.session import run_in_parallel, materialize
from gridmart.sources.partitions import partition_path_expr, replacing_partitions
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables, create_small_df
from gridmart.warehouse import history
from gridmart.warehouse.calendar import (
    HISTORY_CALENDAR,
    build_date_dimension,
    extend_calendar,
)
from gridmart.warehouse.dimensions import (
    DATE,
    RACE,
    SESSION_TYPE,
    SOURCED_DIMENSIONS,
    prepare_for_lookups,
    build_session_types,
)
from gridmart.warehouse.increments import (
    IS_LINKED,
    RACES_PER_RANGE,
    IncrementalLoad,
    partition_columns,
)
from gridmart.warehouse.weekend import build_race_weekend_fact, find_stale_races

DIMENSIONS = (DATE, *SOURCED_DIMENSIONS)
FACT_TABLES = (*history.APPENDED_TABLES, history.WEEKEND_TABLE)
ALL_TABLES = (*(dimension.table for dimension in DIMENSIONS), *FACT_TABLES)

# Takes a load's source and audit key, and returns the filtered source to load, or raises.
SourceFilter = Callable[[Tables, int], Tables]

_REPAIR_BATCH_NAME = "unknown member repair"

_REPORT_SCHEMA = (
    "audit_key int, table_name string, rows_added bigint, total_rows bigint"
)


@dataclass(frozen=True)
class _FactRepair:
    """Fact table repair plan: ``rows`` to write, partitions to replace and affected ``races``."""

    rows: DataFrame
    outdated: list[str]
    races: DataFrame


@dataclass(frozen=True)
class HistoryLoad:
    """Loads ``warehouse``, or a subset of its ``tables`` to maintain a smaller data mart.

    Facts reference the unknown member for any dimension missing from the warehouse.
    ``races_per_range`` sets the fact partition size and must not change for a given warehouse. The
    first load fixes ``id_buckets`` for results and qualifying; the default is one bucket per core.

    Source laps may contain duplicates; only new laps are deduplicated.
    """

    warehouse: TableStore
    tables: Collection[str] = ALL_TABLES
    races_per_range: int = RACES_PER_RANGE
    id_buckets: int | None = None

    def __post_init__(self) -> None:
        if unknown_tables := set(self.tables).difference(ALL_TABLES):
            raise ValueError(
                f"the history warehouse has no tables {sorted(unknown_tables)}"
            )

    def run(
        self,
        source: Tables,
        load_time: datetime,
        source_system: str | None = None,
        source_filter: SourceFilter | None = None,
    ) -> DataFrame:
        """Run the load as a new audit batch and return added and total row counts per table.

        The audit total includes appended fact rows and upserted weekend rows. ``source_filter`` is
        applied before any data is loaded; if it raises, the load fails as with any other error.
        """
        with audited(
            self.warehouse, "incremental load", load_time, source_system
        ) as batch:
            if source_filter:
                source = source_filter(source, batch.audit_key)
            merged_tables = set(self.tables).difference(history.APPENDED_TABLES)
            counts_before = self.sizes(merged_tables)
            written_counts = self.apply(source, load_time, batch.audit_key)
            batch.rows_inserted = sum(written_counts.values())

        totals = self.sizes(self.tables)
        added_counts = written_counts | {
            table: totals[table] - counts_before.get(table, 0)
            for table in merged_tables
        }
        report_rows = [
            (batch.audit_key, t, added_counts.get(t, 0), totals[t])
            for t in sorted(totals)
        ]
        return create_small_df(self.warehouse.spark, report_rows, _REPORT_SCHEMA)

    def apply(
        self, source: Tables, load_time: datetime, audit_key: int
    ) -> dict[str, int]:
        """Merge the dimensions, append the facts in order, then update the race weekend fact.

        Returns the number of rows tagged with ``audit_key`` in each fact table that was written,
        as observed at write time.
        """
        self._load_dimensions(source, load_time)
        increment = self._increment(source, audit_key)
        observer = RowCountObserver()

        def prepare_new_rows(table: str) -> DataFrame | None:
            new_df = increment.new_rows(table)
            return (
                None
                if new_df is None
                else observer.counting(table, increment.arranged(table, new_df))
            )

        inserts = LazyTables(
            {table: partial(prepare_new_rows, table) for table in self._facts()}
        )
        self.warehouse.append_all(inserts, {t: increment.layout(t) for t in inserts})
        self._store_checksums(increment)
        self._update_weekends(source, self._weekends(), audit_key, observer)
        return observer.totals()

    def repair(
        self, source: Tables, load_time: datetime, source_system: str | None = None
    ) -> None:
        """Reload fact rows with an unresolved race, circuit, driver or team as a new audit batch.

        This links them to late-arriving dimension members and removes duplicates left by loads.
        ``source`` must be complete, since those rows are rebuilt from it. Only partitions that lose
        or gain rows are written, and files of fully linked rows are not modified. A failed repair
        leaves facts and weekends unchanged; a killed repair is completed by the next one.
        """
        needs_recovery = was_interrupted(self.warehouse, _REPAIR_BATCH_NAME)
        with audited(
            self.warehouse, _REPAIR_BATCH_NAME, load_time, source_system
        ) as batch:
            self._load_dimensions(source, load_time)
            increment = self._increment(source, batch.audit_key, linked_only=True)
            observer = RowCountObserver()
            plans = run_in_parallel(
                self.warehouse.spark,
                partial(_plan_fact_repair, increment),
                self._facts(),
            )
            repairs = {table: plan for table, plan in zip(self._facts(), plans) if plan}

            current_df = None if needs_recovery else self._weekends()
            if current_df is not None and repairs:
                affected_races_df = union_all(
                    plan.races for plan in repairs.values()
                ).distinct()
                current_df = current_df.join(affected_races_df, RACE.key, "left_anti")
            with replacing_partitions(
                self.warehouse,
                {
                    t: observer.counting(t, increment.arranged(t, plan.rows))
                    for t, plan in repairs.items()
                },
                {table: plan.outdated for table, plan in repairs.items()},
                {table: increment.layout(table) for table in repairs},
            ):
                self._update_weekends(source, current_df, batch.audit_key, observer)
            self._store_checksums(increment)
            batch.rows_inserted = sum(observer.totals().values())

    def sizes(self, tables: Collection[str]) -> dict[str, int]:
        """Count rows per stored table, excluding unknown members, without reading any columns."""
        stored_tables = {
            table: self.warehouse[table] for table in tables if table in self.warehouse
        }
        row_counts = count_table_rows(stored_tables).collect() if stored_tables else []
        return {
            table: count if table in FACT_TABLES else count - 1
            for table, count in row_counts
        }

    def _facts(self) -> list[str]:
        return [table for table in history.APPENDED_TABLES if table in self.tables]

    def _increment(
        self, source: Tables, audit_key: int, linked_only: bool = False
    ) -> IncrementalLoad:
        partitioning = self.races_per_range, self.id_buckets
        return IncrementalLoad(
            source, self.warehouse, audit_key, *partitioning, linked_only
        )

    def _store_checksums(self, increment: IncrementalLoad) -> None:
        if increment.checksums:
            self.warehouse.replace_all(increment.checksums)

    def _weekends(self) -> DataFrame | None:
        return self.warehouse.get(history.WEEKEND_TABLE)

    def _update_weekends(
        self,
        source: Tables,
        current_df: DataFrame | None,
        audit_key: int,
        observer: RowCountObserver,
    ) -> None:
        """Recompute weekend summaries, skipping races that are up to date in ``current_df``."""
        if history.WEEKEND_TABLE not in self.tables:
            return
        keys = history.history_keys(prepare_for_lookups(self.warehouse))
        stored_df = self._weekends()
        races_df = source["races"]
        if current_df is not None:
            races_df = materialize(
                find_stale_races(races_df, keys, self.warehouse, current_df)
            )
            if races_df.isEmpty():
                return
        weekends_df = build_race_weekend_fact(races_df, keys, self.warehouse)
        merged_df = merge_snapshot(stored_df, weekends_df, [RACE.key], audit_key)
        if merged_df is not stored_df:
            observed_df = observer.counting(
                history.WEEKEND_TABLE, merged_df, f"audit_key = {audit_key}"
            )
            self.warehouse.replace(history.WEEKEND_TABLE, observed_df)

    def _load_dimensions(self, source: Tables, load_time: datetime) -> None:
        run_in_parallel(
            self.warehouse.spark,
            lambda dimension: self._load_dimension(dimension, source, load_time),
            [dimension for dimension in DIMENSIONS if dimension.table in self.tables],
        )

    def _load_dimension(
        self, dimension: Dimension, source: Tables, load_time: datetime
    ) -> None:
        if dimension == DATE:
            self._load_fixed_dimensions()
            return
        stored_df = self.warehouse.get(dimension.table)
        source_df = history.extract_dimension(source, dimension)
        if dimension in history.TRACKED_COLUMNS:
            tracked_columns = history.TRACKED_COLUMNS[dimension]
            merged_df = merge_scd2(
                stored_df, source_df, dimension, tracked_columns, load_time
            )
        else:
            merged_df = merge_scd1(stored_df, source_df, dimension, load_time)
        if stored_df is None:
            merged_df = with_unknown_member(merged_df, dimension.key)
        if merged_df is not stored_df:
            self.warehouse.replace(dimension.table, merged_df)

    def _load_fixed_dimensions(self) -> None:
        """Load the static dimensions, which have no source: session types and any missing dates."""
        spark = self.warehouse.spark
        if SESSION_TYPE.table not in self.warehouse:
            self.warehouse.replace(SESSION_TYPE.table, build_session_types(spark))
        dates_df = history.with_labels_and_defaults(
            build_date_dimension(spark, *HISTORY_CALENDAR), DATE
        )
        extend_calendar(self.warehouse, with_unknown_member(dates_df, DATE.key))


def _plan_fact_repair(increment: IncrementalLoad, table: str) -> _FactRepair | None:
    """Diff unlinked fact rows against a reload; return a repair plan, or None if they match."""
    unlinked_df = increment.warehouse[table].filter(f"{IS_LINKED} = 0")
    reloaded_df = increment.new_rows(table)
    reloaded_df = materialize(
        unlinked_df.limit(0) if reloaded_df is None else reloaded_df
    )

    partition_path = partition_path_expr(partition_columns(table))
    diff_df = diff_rows(unlinked_df.drop("audit_key"), reloaded_df.drop("audit_key"))
    affected_df = materialize(
        diff_df.select(partition_path.alias("name"), IS_LINKED, RACE.key).distinct()
    )
    changed_partitions = dict(
        affected_df.select("name", IS_LINKED).distinct().collect()
    )
    if not changed_partitions:
        return None
    outdated_partitions = [
        partition
        for partition, is_linked in changed_partitions.items()
        if not is_linked
    ]
    return _FactRepair(
        reloaded_df.filter(partition_path.isin(*changed_partitions)),
        outdated_partitions,
        affected_df.select(RACE.key),
    )
