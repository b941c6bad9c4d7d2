"""Tests for cube semantics and report edge cases on a synthetic star schema."""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from decimal import Decimal

import pytest

from gridmart.olap import navigation, racing
from gridmart.plans.cube_process import KeyIntegrityError, process_cube
from gridmart.plans.full_load import FINDINGS_TABLE, load_star
from gridmart.reports import star as star_reports
from gridmart.reports.cube import season_totals
from gridmart.session import overriding
from gridmart.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, race, result, make_source


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    source = make_source(
        spark,
        races=[race(1), race(2, season=None, race_date=date(1985, 6, 2))],
        results=[
            result(1, finish_position=1, points=Decimal(25)),
            result(2, driver_id=2, constructor_id=9, status_id=2),
            result(3, race_id=2, status_id=2),
            result(4, driver_id=404, finish_position=1),
        ],
        lap_times=[
            make_event(lap=1, time_ms=90_000),
            make_event(lap=2),
            make_event(race_id=2, lap=1),
        ],
        pit_stops=[
            make_event(stop_no=1, duration_ms=20_000),
            make_event(stop_no=2, duration_ms=20_001),
            make_event(driver_id=2, stop_no=1, duration_ms=20_000),
            make_event(driver_id=2, stop_no=2, duration_ms=20_000),
            make_event(driver_id=2, stop_no=3, duration_ms=60_001),
        ],
        standings=[
            make_event(standing_id=1, points=Decimal(9)),
            make_event(standing_id=2, points=Decimal(4)),
        ],
    )
    star_store = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    load_star(source, star_store, by_season=True)
    return star_store


@pytest.fixture(scope="module")
def cube(star):
    return racing.build_racing_cube(star)


def test_load_reports_dropped_rows_duplicate_keys_and_nulls(star):
    mismatches = collect_sorted_rows(star["load_counts"].filter("verdict = 'MISMATCH'"))
    assert mismatches == [("fact_race_result", 4, 3, "MISMATCH")]
    findings = collect_sorted_rows(star[FINDINGS_TABLE])
    assert ("fact_lap_time", "time_ms", "not_null", 2) in findings
    uniqueness_violations = [row for row in findings if row[2] == "unique"]
    assert uniqueness_violations == [
        ("fact_driver_standing", "race_key, driver_key", "unique", 1)
    ]


def test_sums_treat_null_as_zero_but_missing_fact_rows_yield_null(cube):
    measures = [
        "points",
        "total_lap_ms",
        "fastest_lap_ms",
        "avg_lap_seconds",
        "top_points",
    ]
    assert collect_sorted_rows(cube.totals(["season"], measures)) == [
        (None, 0, 0, None, 0.0, None),
        (2020, 25, 90_000, 90_000, 45.0, 9),
    ]


def test_totals_without_attributes_return_grand_total(cube):
    assert collect_sorted_rows(cube.totals([], ["entries", "lap_count"])) == [(3, 3)]


def test_measures_repeat_across_unrelated_dimensions(cube):
    by_team_df = cube.totals(["season", "constructor_id"], ["entries", "lap_count"])
    assert collect_sorted_rows(by_team_df) == [
        (None, 3, 1, 1),
        (2020, 3, 1, 2),
        (2020, 9, 1, 2),
    ]
    by_status_df = cube.totals(["status_id"], ["entries", "lap_count"])
    assert collect_sorted_rows(by_status_df) == [(1, 1, 3), (2, 2, 3)]


def test_slices_filter_only_facts_related_to_the_dimension(cube):
    diced_cube = cube.slice(year=2020, constructor_name="Birch")
    assert collect_sorted_rows(
        diced_cube.totals(["country"], ["entries", "lap_count"])
    ) == [("Italy", 1, 2)]
    assert collect_sorted_rows(
        cube.slice(season=None).totals(["year"], ["entries"])
    ) == [(1985, 1)]
    assert collect_sorted_rows(
        cube.between("year", 1985, 2019).totals(["code"], ["entries"])
    ) == [("AAA", 1)]


def test_drill_down_keeps_child_members_without_facts(cube):
    quarters_df = navigation.drill_down(
        cube, racing.CALENDAR, ["2020s", 2020], ["entries"]
    )
    assert quarters_df.collect() == [(1, None), (2, 2), (3, None), (4, None)]


def test_rollup_distinguishes_null_member_from_total(cube):
    rollup_df = cube.rollup(
        {"level": racing.SEASONS.down_to("season")}, ["entries", "lap_count"]
    )
    assert collect_sorted_rows(rollup_df) == [
        ("all", None, 3, 3),
        ("season", None, 1, 1),
        ("season", 2020, 2, 2),
    ]


def test_crosstab_includes_only_columns_with_facts(cube):
    crosstab_df = navigation.crosstab(cube, ["constructor_name"], "decade", "wins")
    assert crosstab_df.columns == ["constructor_name", "1980s", "2020s"]
    assert collect_sorted_rows(crosstab_df) == [("Alder", 0, 1), ("Birch", None, 0)]
    assert navigation.grid(
        cube.slice(season=1), ["constructor_name"], "decade", "wins"
    ).isEmpty()


def test_rejects_invalid_queries(spark, cube):
    with pytest.raises(ValueError, match="no attribute"):
        cube.slice(weather="wet")
    with pytest.raises(ValueError, match="no measure"):
        cube.totals(["season"], ["rainfall"])
    with pytest.raises(ValueError, match="can be split"):
        cube.totals(["constructor_id"], ["lap_count"])
    with pytest.raises(ValueError, match="rolled up"):
        cube.rollup({"level": racing.TEAMS}, ["entries", "lap_count"])


def test_grid_is_not_limited_by_pivot_max_values(spark, cube, monkeypatch):
    monkeypatch.setattr(navigation, "_HEADINGS_PER_STRIP", 1)
    with overriding(spark, {"spark.sql.pivotMaxValues": "1"}):
        assert collect_sorted_rows(
            navigation.grid(cube, ["constructor_name"], "decade", "wins")
        ) == [
            ("Alder", "1980s", 0),
            ("Alder", "2020s", 1),
            ("Birch", "1980s", None),
            ("Birch", "2020s", 0),
        ]


def test_processed_cube_returns_same_totals_without_fact_tables(star, cube, store):
    for _ in range(2):
        processed_cube = process_cube(racing.MODEL, star, store)
    assert not [table for table in store if table.startswith("fact_")]
    assert collect_sorted_rows(season_totals(processed_cube)) == collect_sorted_rows(
        season_totals(cube)
    )


def test_processing_fails_on_key_integrity_violations(star, store):
    invalid_tables = {
        "dim_driver": star["dim_driver"].filter("driver_id = 1"),
        "dim_circuit": star["dim_circuit"].union(star["dim_circuit"]),
        "fact_lap_time": star["fact_lap_time"].replace(19850602, None, ["date_key"]),
    }
    expected_error = (
        "circuit_key: 2 repeated.*date_key: 1 null.*driver_key: 3 unmatched"
    )
    with pytest.raises(KeyIntegrityError, match=expected_error):
        process_cube(racing.MODEL, ChainMap(invalid_tables, star), store)
    assert not list(store)


def test_fastest_pit_team_ties_on_whole_milliseconds_and_requires_min_stops(star):
    tied_df = star_reports.fastest_pit_team(star, min_stops=2, max_stop_ms=60_000)
    assert collect_sorted_rows(tied_df) == [(2020, "Alder", 20), (2020, "Birch", 20)]
    assert star_reports.fastest_pit_team(
        star, min_stops=3, max_stop_ms=60_000
    ).isEmpty()


def test_single_season_report_uses_partition_pruning(star, capsys):
    star_reports.team_points(star, 2020).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "= 2020" in line for line in plan_lines
    )
