"""Incremental refresh of the racing cube, with cost proportional to the changed data.

Cells are recomputed only for the races that ``SourceChanges`` reports as affected, then compared
with the stored cells for those races. Only seasons that differ are rewritten. The ``cube_seasons``
table maps each season to its current batch. It is replaced last, so a failed refresh does not
affect query results. Source IDs are used as keys, which keeps cells compatible across runs.
"""

from __future__ import annotations

import operator
from collections import ChainMap
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridmart.olap.cube import Cube
from gridmart.olap.deltas import SourceChanges
from gridmart.olap.model import MeasureGroup
from gridmart.olap.racing import LAPS, MODEL, build_star_view, build_racing_cube
from gridmart.operators.changes import diff_rows, find_outdated_tables
from gridmart.session import run_in_parallel, materialize
from gridmart.sources.store import BATCH_NO, TableStore
from gridmart.tables import LazyTables, Tables, create_small_df
from gridmart.warehouse.dimensions import RACE
from gridmart.warehouse.facts import deduplicate_laps

SEASONS_TABLE = "cube_seasons"

_SEASONS_SCHEMA = "group_name string, season int, changed_in int, stored_in int"


def refresh_cube(source: Tables, target: TableStore) -> Cube:
    """Incrementally refresh the aggregates in ``target``, which may be empty, from the source.

    Refreshes that write a season are numbered from 1, and ``changed_in`` records the last refresh
    that wrote each season. Seasons with no remaining facts are removed from the metadata. Source
    laps may contain duplicates; only the affected races are deduplicated. Dimensions are written
    only if they changed, so refreshing from an unchanged source writes nothing.
    """
    season_metadata = _read_season_metadata(target)
    stored_tables = read_refreshed_cube(target).tables
    changes = SourceChanges(source, stored_tables)
    run_no = max((row.changed_in for row in season_metadata), default=0) + 1

    def refresh_group(group: MeasureGroup) -> list[tuple]:
        group_metadata = [
            row for row in season_metadata if row.group_name == group.name
        ]
        if not changes.affect(group):
            return group_metadata
        changed_seasons, cells_df = [], _cells(group, changes.affected_source(group))
        if group_metadata:
            changed_seasons, cells_df = _merge_season_cells(
                group, stored_tables, changes.affected_races(group), cells_df
            )
            if not changed_seasons:
                return group_metadata
        table = _get_versions_table_name(group)
        target.append(
            table, cells_df.hint("rebalance", "season"), partition_by=["season"]
        )
        batch_no = target.last_batch_no(table)
        written_seasons = _collect_distinct_seasons(
            target.with_batch_numbers(table).filter(F.col(BATCH_NO) == batch_no)
        )
        unchanged_metadata = [
            row for row in group_metadata if row.season not in changed_seasons
        ]
        return [
            *unchanged_metadata,
            *((group.name, season, run_no, batch_no) for season in written_seasons),
        ]

    metadata_rows = [
        row
        for rows in run_in_parallel(target.spark, refresh_group, MODEL.groups)
        for row in rows
    ]
    metadata_tables = {
        SEASONS_TABLE: create_small_df(
            target.spark, metadata_rows, _SEASONS_SCHEMA
        ).coalesce(1)
    }
    change_records = changes.records()
    star = build_star_view(source)
    state_tables = ChainMap(metadata_tables, change_records) if change_records else {}
    outdated_dimensions = find_outdated_tables(
        star, target, [dimension.table for dimension in MODEL.attributes]
    )
    if state_tables or outdated_dimensions:
        target.replace_all(
            ChainMap(state_tables, star), [*state_tables, *outdated_dimensions]
        )
    return read_refreshed_cube(target)


def read_refreshed_cube(store: TableStore) -> Cube:
    """Return the cube stored by ``refresh_cube``, pruning superseded season partitions on read."""
    season_metadata = _read_season_metadata(store)

    def read_current_cells(group: MeasureGroup) -> DataFrame:
        group_metadata = [
            row for row in season_metadata if row.group_name == group.name
        ]
        batch_filters = (
            (F.col(BATCH_NO) == batch_no)
            & _build_season_filter(
                [row.season for row in group_metadata if row.stored_in == batch_no]
            )
            for batch_no in {row.stored_in for row in group_metadata}
        )
        is_current = reduce(operator.or_, batch_filters, F.lit(False))
        return (
            store.with_batch_numbers(_get_versions_table_name(group))
            .filter(is_current)
            .drop(BATCH_NO)
        )

    aggregates = {
        group.aggregate_table: partial(read_current_cells, group)
        for group in MODEL.groups
    }
    return build_racing_cube(ChainMap(LazyTables(aggregates), store))


def _cells(group: MeasureGroup, source: Tables) -> DataFrame:
    if group is LAPS:
        source = ChainMap({"lap_times": deduplicate_laps(source["lap_times"])}, source)
    return build_racing_cube(build_star_view(source)).aggregates(group)


def _merge_season_cells(
    group: MeasureGroup,
    stored_tables: Tables,
    races: DataFrame,
    new_cells_df: DataFrame,
) -> tuple[list[int | None], DataFrame]:
    """Merge the recomputed cells for ``races``; return the changed seasons and all their cells."""
    race_keys_df = races.toDF(RACE.key)
    new_cells_df = materialize(new_cells_df)
    seasons = _collect_distinct_seasons(
        stored_tables[RACE.table].join(race_keys_df, RACE.key, "left_semi")
    )
    stored_cells_df = stored_tables[group.aggregate_table]
    old_cells_df = stored_cells_df.filter(_build_season_filter(seasons)).join(
        race_keys_df, RACE.key, "left_semi"
    )
    changed_seasons = _collect_distinct_seasons(diff_rows(new_cells_df, old_cells_df))
    merged_df = new_cells_df.unionByName(
        stored_cells_df.join(race_keys_df, RACE.key, "left_anti")
    )
    return changed_seasons, merged_df.filter(_build_season_filter(changed_seasons))


def _collect_distinct_seasons(rows: DataFrame) -> list[int | None]:
    return [row.season for row in rows.select("season").distinct().collect()]


def _get_versions_table_name(group: MeasureGroup) -> str:
    return f"{group.aggregate_table}_versions"


def _read_season_metadata(store: TableStore) -> list[Row]:
    if SEASONS_TABLE not in store:
        return []
    return (
        store[SEASONS_TABLE]
        .select("group_name", "season", "changed_in", "stored_in")
        .collect()
    )


def _build_season_filter(seasons: list[int | None]) -> Column:
    in_seasons = F.col("season").isin(
        [season for season in seasons if season is not None]
    )
    return in_seasons | F.isnull("season") if None in seasons else in_seasons
