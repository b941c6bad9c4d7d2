"""Tests for constellation report edge cases that are rare in sample data, using synthetic rows."""

from __future__ import annotations

from decimal import Decimal

from gridmart.reports import constellation as reports
from gridmart.warehouse.constellation import constellation_view
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, race, result, make_source


def make_warehouse(spark, **tables):
    return constellation_view(make_source(spark, **tables))


def test_unknown_races_are_excluded_from_null_season_group(spark):
    warehouse = make_warehouse(
        spark,
        races=[race(1, season=None)],
        results=[result(1, grid=1), result(2, grid=1, race_id=404)],
        pit_stops=[
            make_event(stop_no=1, duration_ms=20_000),
            make_event(stop_no=1, race_id=404),
        ],
    )
    assert collect_sorted_rows(reports.fastest_pit_team_detail(warehouse, 1)) == [
        (None, "Alder", 20, 1)
    ]
    assert collect_sorted_rows(reports.pole_conversion_by_decade(warehouse)) == [
        (None, 1, 0, 0)
    ]
    assert collect_sorted_rows(reports.status_share_by_decade(warehouse)) == [
        (None, "Finished", 1, 100)
    ]


def test_team_with_only_null_pit_durations_ranks_fastest(spark):
    warehouse = make_warehouse(
        spark,
        results=[result(1), result(2, driver_id=2, constructor_id=9)],
        pit_stops=[
            make_event(stop_no=1, duration_ms=1),
            make_event(stop_no=1, driver_id=2),
        ],
    )
    assert collect_sorted_rows(reports.fastest_pit_team_detail(warehouse, 1)) == [
        (2020, "Birch", None, 1)
    ]


def test_qualifying_gaps_use_pole_time_from_unknown_team(spark):
    qualifying = [
        make_event(qualify_id=1, constructor_id=404, q1="1:20.000"),
        make_event(qualify_id=2, constructor_id=3, q1="junk", q2="1:21.000"),
        make_event(qualify_id=3, constructor_id=9),
    ]
    gaps_df = reports.qualifying_gap_by_team(
        make_warehouse(spark, qualifying=qualifying), 2020
    )
    assert gaps_df.collect() == [("Alder", Decimal("1.25")), ("Birch", None)]


def test_wins_are_zero_with_entries_and_null_without(spark):
    wins_df = reports.team_wins_by_continent(
        make_warehouse(spark, results=[result(1)]), ["Alder"]
    )
    assert collect_sorted_rows(wins_df, "constructor_name", "europe", "asia") == [
        ("Alder", 0, None)
    ]
