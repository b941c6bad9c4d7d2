"""Tests for incremental cube refresh on synthetic sources."""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gridmart.olap.deltas import CELL_INPUTS, SourceChanges
from gridmart.olap.racing import LAPS, MODEL, build_star_view, build_racing_cube
from gridmart.plans import cube_refresh
from gridmart.plans.cube_refresh import SEASONS_TABLE, refresh_cube, read_refreshed_cube
from gridmart.reports.cube import season_totals
from gridmart.session import run_in_parallel
from gridmart.sources.feed import read_source, snapshot
from gridmart.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.made_up import ONE_RACE, make_event, make_feed, race, result, make_source
from tests.plans import optimized_plan

ALL_GROUPS = [group.name for group in MODEL.groups]

# Driver 7 and circuit 8 are late-arriving dimension members: referenced but not yet present.
BASELINE_TABLES = {
    **ONE_RACE,
    "races": [
        race(1),
        race(2),
        race(3, season=2019),
        race(4, season=2018, circuit_id=8),
    ],
    "results": [result(n, race_id=n, grid=5) for n in (1, 2, 3, 4)],
    "lap_times": [
        make_event(lap=1),
        make_event(lap=1, race_id=2),
        make_event(lap=1, race_id=3, driver_id=7),
    ],
    "pit_stops": [make_event(stop_no=1, race_id=2)],
    "standings": [make_event(standing_id=1, race_id=3, driver_id=2)],
}

# Maps each source edit to (table overrides, affected race IDs per measure group).
EDITS = {
    "renamed team": (
        {"constructors": [{"constructor_id": 3, "constructor_name": "New"}]},
        {},
    ),
    "renamed race": (
        {"races": [race(1, race_name="New"), *BASELINE_TABLES["races"][1:]]},
        {},
    ),
    "late driver": (
        {"drivers": [*ONE_RACE["drivers"], {"driver_id": 7}]},
        {"lap_time": [3]},
    ),
    "lost driver": ({"drivers": ONE_RACE["drivers"][:1]}, {"driver_standing": [3]}),
    "late circuit": (
        {"circuits": [*ONE_RACE["circuits"], {"circuit_id": 8}]},
        dict.fromkeys(ALL_GROUPS, [4]),
    ),
    "old lap": (
        {"lap_times": [*BASELINE_TABLES["lap_times"], *[make_event(lap=2)] * 2]},
        {"lap_time": [1]},
    ),
    "value in another column": (
        {"results": [result(1, finish_position=5), *BASELINE_TABLES["results"][1:]]},
        {"race_result": [1], "pit_stop": [1]},
    ),
    "moved race": (
        {
            "races": [
                race(1, season=2021, race_date=date(2021, 1, 1)),
                *BASELINE_TABLES["races"][1:],
            ]
        },
        dict.fromkeys(ALL_GROUPS, [1]),
    ),
}


def make_source_with_overrides(spark, overrides):
    return snapshot(
        make_feed(spark, **{**BASELINE_TABLES, **overrides}), keep_lap_copies=True
    )


def collect_all_cells(spark, cube):
    return run_in_parallel(
        spark, lambda group: collect_sorted_rows(cube.aggregates(group)), MODEL.groups
    )


@pytest.fixture(scope="module")
def stored(spark):
    """Return the tables of a cube built from ``BASELINE_TABLES``."""
    return refresh_cube(
        make_source_with_overrides(spark, {}), TableStore.scratch(spark, "cube")
    ).tables


@pytest.mark.parametrize("edit", EDITS)
def test_change_detection_finds_exactly_the_affected_races(spark, stored, edit):
    overrides, expected = EDITS[edit]
    changes = SourceChanges(make_source_with_overrides(spark, overrides), stored)
    affected = {
        g.name: changes.affected_races(g) for g in MODEL.groups if changes.affect(g)
    }
    assert {
        name: [n for (n,) in collect_sorted_rows(races_df)]
        for name, races_df in affected.items()
    } == expected
    laps_df = changes.affected_source(LAPS)["lap_times"]
    assert {n for (n,) in collect_sorted_rows(laps_df, "race_id")} <= set(
        expected.get(LAPS.name, [])
    )


def test_combined_edits_match_full_rebuild_after_failed_refresh(spark, store):
    baseline_cells = collect_all_cells(
        spark, refresh_cube(make_source_with_overrides(spark, {}), store)
    )
    overrides = {
        table: rows for tables, _ in EDITS.values() for table, rows in tables.items()
    }
    overrides["drivers"] = [*overrides["drivers"], {"driver_id": 7}]

    with patch.object(store, "replace_all", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh_cube(make_source_with_overrides(spark, overrides), store)
    assert collect_all_cells(spark, read_refreshed_cube(store)) == baseline_cells

    rebuilt_cells = collect_all_cells(
        spark,
        build_racing_cube(
            build_star_view(make_source(spark, **{**BASELINE_TABLES, **overrides}))
        ),
    )
    assert (
        collect_all_cells(
            spark, refresh_cube(make_source_with_overrides(spark, overrides), store)
        )
        == rebuilt_cells
        != baseline_cells
    )
    with patch.object(
        cube_refresh, "_cells", side_effect=AssertionError("a cell was built")
    ):
        assert (
            collect_all_cells(
                spark, refresh_cube(make_source_with_overrides(spark, overrides), store)
            )
            == rebuilt_cells
        )


def test_refresh_writes_only_changed_seasons_and_matches_full_rebuild(spark, store):
    races = [race(1), race(2, season=None), race(3, season=2019)]
    results = [result(n, race_id=n, points=Decimal(n)) for n in (1, 2, 3)]
    tables = {"races": races, "pit_stops": [make_event(stop_no=1)]}
    initial_cube = refresh_cube(make_source(spark, results=results, **tables), store)
    initial_files = set(initial_cube.tables["agg_race_result"].inputFiles())

    # Result 5 assigns the only pit stop to an unknown team, which excludes that stop from the cube.
    results += [result(4, race_id=2, driver_id=2), result(5, constructor_id=1)]
    source = make_source(spark, results=results, **tables)
    for _ in range(2):
        cube = refresh_cube(source, store)

    assert collect_sorted_rows(season_totals(cube)) == collect_sorted_rows(
        season_totals(build_racing_cube(build_star_view(source)))
    )
    changes = collect_sorted_rows(store[SEASONS_TABLE], "season", "changed_in")
    assert changes == [(None, 2), (2019, 1), (2020, 1)]
    assert len(set(cube.tables["agg_race_result"].inputFiles()) - initial_files) == 1


def test_cells_do_not_depend_on_columns_excluded_from_digests(spark, small_feed):
    source = read_source(spark, small_feed, keep_lap_copies=True)

    def guard_untracked_columns(table):
        untracked_columns = [
            (n, t) for n, t in source[table].dtypes if n not in CELL_INPUTS[table]
        ]
        error_exprs = {
            n: F.raise_error(F.lit(n)).cast(t)
            for n, t in untracked_columns
            if n != "race_id"
        }
        return source[table].withColumns(error_exprs)

    guarded_source = ChainMap(
        {table: guard_untracked_columns(table) for table in CELL_INPUTS}, source
    )
    assert "raise_error" in optimized_plan(
        build_star_view(guarded_source)["fact_race_result"]
    )
    for group in MODEL.groups:
        assert "raise_error" not in optimized_plan(
            cube_refresh._cells(group, guarded_source)
        ), group.name


def test_team_rename_rewrites_one_table_and_rerun_writes_nothing(spark, store):
    def refresh_and_get_written_tables(overrides):
        batches_before = set(Path(store.root).glob("load=*/*/batch_no=*"))
        refresh_cube(make_source_with_overrides(spark, overrides), store)
        batches_after = set(Path(store.root).glob("load=*/*/batch_no=*"))
        return {batch.parent.name for batch in batches_after - batches_before}

    rename_overrides, _ = EDITS["renamed team"]
    assert refresh_and_get_written_tables({}) > {
        dimension.table for dimension in MODEL.attributes
    }
    assert refresh_and_get_written_tables(rename_overrides) == {"dim_constructor"}
    assert refresh_and_get_written_tables(rename_overrides) == set()
    assert collect_sorted_rows(
        read_refreshed_cube(store).totals(["constructor_name"], ["entries"])
    ) == [("New", 3)]
