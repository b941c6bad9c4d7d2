"""Tests comparing every report with hand-calculated results for a small synthetic feed.

Ada (Vorlanti) and Bo (Quessary) race in Italy in 1985 and 2021, and in Japan in 2024. Ada wins in
1985 from pole, when Bo's engine fails. Bo wins in 2021, and in 2024 when Ada crashes from pole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from gridmart.reports import cube_queries, queries
from tests.comparison import assert_same_rows
from tests.made_up import race, write_feed

ADA = {"driver_id": 1, "constructor_id": 3}
BO = {"driver_id": 2, "constructor_id": 9}
FINISHED, ENGINE, ACCIDENT = 1, 2, 3


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def result(result_id, race_id, entrant, grid, position, points, laps, status_id):
    ids = {
        "result_id": result_id,
        "race_id": race_id,
        "status_id": status_id,
        **entrant,
    }
    return dict(
        ids, grid=grid, finish_position=position, points=Decimal(points), laps=laps
    )


def make_pit_stops(entrant, count, duration_ms):
    stop = {"race_id": 3, **entrant, "duration_ms": duration_ms}
    return [
        {**stop, "stop_no": stop_no, "lap": stop_no} for stop_no in range(1, count + 1)
    ]


FEED = {
    "circuits": rows(
        "circuit_id circuit_name city country",
        (1, "Lakeside", "Lago", "Italy"),
        (2, "Harbour", "Minato", "Japan"),
    ),
    "statuses": rows(
        "status_id status_text",
        (FINISHED, "Finished"),
        (ENGINE, "Engine"),
        (ACCIDENT, "Accident"),
    ),
    "constructors": rows(
        "constructor_id constructor_name nationality",
        (3, "Vorlanti", "Italian"),
        (9, "Quessary", "Italian"),
    ),
    "drivers": rows(
        "driver_id driver_ref code forename surname nationality arrived_at",
        (1, "quelmarsh", "ASH", "Ada", "Ash", "Italian", datetime(1980, 1, 1)),
        (2, "dunsolvar", None, "Bo", "Beech", "Swiss", datetime(1980, 1, 1)),
        (2, "dunsolvar", None, "Bo", "Beech", "German", datetime(2022, 1, 1)),
    ),
    "races": [
        race(1, season=1985, race_date=date(1985, 6, 2)),
        race(2, season=2021, race_date=date(2021, 6, 6), race_name="Lake Prize"),
        race(3, season=2024, race_date=date(2024, 4, 7), circuit_id=2),
    ],
    "results": [
        result(1, 1, ADA, 1, 1, 9, 50, FINISHED),
        result(2, 1, BO, 2, None, 0, 10, ENGINE),
        result(3, 2, ADA, 2, 2, 18, 50, FINISHED),
        result(4, 2, BO, 1, 1, 25, 50, FINISHED),
        result(5, 3, ADA, 1, None, 0, 30, ACCIDENT),
        result(6, 3, BO, 2, 1, 26, 50, FINISHED),
    ],
    "sprint_results": [result(1, 3, ADA, 1, 1, 8, 15, FINISHED)],
    "qualifying": [
        {"qualify_id": 1, "race_id": 3, **ADA, "quali_position": 1, "q1": "1:20.000"},
        {"qualify_id": 2, "race_id": 3, **BO, "quali_position": 2, "q1": "1:22.000"},
    ],
    "lap_times": rows(
        "race_id driver_id lap lap_position time_ms",
        (2, 1, 1, 2, 91_000),
        (2, 1, 1, 2, 91_000),
        (2, 2, 1, 1, 90_000),
        (3, 2, 1, 2, 84_000),
    ),
    "pit_stops": [*make_pit_stops(ADA, 19, 20_000), *make_pit_stops(BO, 21, 24_000)],
    "standings": rows(
        "standing_id race_id driver_id points standing_position wins",
        (1, 1, 1, Decimal(9), 1, 1),
        (2, 2, 1, Decimal(18), 2, 0),
        (3, 2, 2, Decimal(25), 1, 1),
    ),
}

WINNERS = [(1, "Bo Beech", 2, 2, 51), (2, "Ada Ash", 1, 2, 27)]
CHAMPIONS = [(3, 2021, "Bo Beech", 25, 1), (1, 1985, "Ada Ash", 9, 1)]
POLE_WINS = [("1980s", 1, 1, 100), ("2020s", 2, 1, 50)]

EXPECTED_REPORTS = {
    "top_winners": WINNERS,
    "top_grand_prix_winners": WINNERS,
    "season_champions": CHAMPIONS,
    "final_standing_leaders": CHAMPIONS,
    "pole_to_win_rate": POLE_WINS,
    "pole_conversion_by_decade": POLE_WINS,
    "dnf_rate_by_decade": [("1980s", 2, 1, 1, 50, 0.5), ("2020s", 4, 3, 1, 25, 0.75)],
    "status_drilldown": [("Not finished", "Engine", 1), ("Finished", "Finished", 1)],
    "team_points": [("Quessary", 26, 1), ("Vorlanti", 0, 0)],
    "fastest_pit_team": [(2024, "Quessary", 24)],
    "fastest_pit_team_detail": [(2024, "Quessary", 24, 21)],
    "circuit_lap_records": [("Harbour", "Japan", 84), ("Lakeside", "Italy", 90)],
    "circuit_best_laps": [("Harbour", 84), ("Lakeside", 90)],
    "team_wins_by_decade": [
        ("Quessary", None, None, None, 0, None, None, None, 2),
        ("Vorlanti", None, None, None, 1, None, None, None, 0),
    ],
    "status_share_by_decade": [
        ("1980s", "Finished", 1, 50),
        ("1980s", "Mechanical / Technical", 1, 50),
        ("2020s", "Finished", 3, 75),
        ("2020s", "Accident / Collision", 1, 25),
    ],
    "home_advantage": [(0, 3, 17.0, Decimal("66.67")), (1, 1, 18.0, 100)],
    "qualifying_gap_by_team": [("Vorlanti", 0), ("Quessary", Decimal("2.5"))],
    "title_race_progress": [
        (2, 1, "Lake Prize", "Ada Ash", 18, 2),
        (3, 1, "Lake Prize", "Bo Beech", 25, 1),
    ],
    "points_as_was_and_as_is": [
        (1985, "Italian", 1, 9, 1, 9),
        (1985, "Swiss", 1, 0, 0, 0),
        (1985, "German", 0, 0, 1, 0),
        (2021, "Italian", 1, 18, 1, 18),
        (2021, "Swiss", 1, 25, 0, 0),
        (2021, "German", 0, 0, 1, 25),
        (2024, "Italian", 1, 0, 1, 0),
        (2024, "German", 1, 26, 1, 26),
    ],
    "cube_top_drivers": [
        (1, 2, "Bo Beech", 2, 2, 51, 2 / 3),
        (2, 1, "Ada Ash", 1, 2, 27, 1 / 3),
    ],
    "cube_finish_by_decade": [("1980s", 2, 1, 0.5), ("2020s", 4, 3, 0.75)],
    "cube_finish_by_year": [
        (year, 2, 0.5) if year == 1985 else (year, None, None)
        for year in range(1980, 1990)
    ],
    "cube_top_teams": [(1, 9, "Quessary", 26, 1), (2, 3, "Vorlanti", 0, 0)],
    "cube_dnf_causes": [(ACCIDENT, "Accident", 1, 1)],
    "cube_wins_crosstab": [
        (3, "Vorlanti", "1980s", 1),
        (3, "Vorlanti", "2020s", 0),
        (9, "Quessary", "1980s", 0),
        (9, "Quessary", "2020s", 2),
    ],
    "cube_pit_and_lap": [(2021, None, None, 90_000), (2024, 40, 22.1, 84_000)],
    "cube_unknown_member": [("ASH", 0, 3, 1, 27), ("Unknown", 1, 3, 2, 51)],
    "cube_drill_across_teams": [
        (1985, 3, 1, 9, None, None, None, None, None),
        (1985, 9, 1, 0, None, None, None, None, None),
        (2021, 3, 1, 18, None, None, None, 2, 90_000),
        (2021, 9, 1, 25, None, None, None, 2, 90_000),
        (2024, 3, 1, 0, 1, 1, 19, 1, 84_000),
        (2024, 9, 1, 26, 1, 2, 21, 1, 84_000),
    ],
    "cube_driver_careers": [
        (1, "Ada Ash", 3, 1, 27, 1, 1 / 3, 1, 91.0),
        (2, "Bo Beech", 3, 2, 51, 1, 2 / 3, 2, 87.0),
    ],
    "cube_results_by_status": [
        ("all", None, None, 6, 240, 78),
        ("status_group", "Finished", None, 4, 200, 78),
        ("status_group", "Not finished", None, 2, 40, 0),
        ("status", "Finished", FINISHED, 4, 200, 78),
        ("status", "Not finished", ENGINE, 1, 10, 0),
        ("status", "Not finished", ACCIDENT, 1, 30, 0),
    ],
}

# Wide reports are checked on a subset: (filter condition, selected columns, expected rows).
EXPECTED_SUBSETS = {
    "team_wins_by_continent": (
        "true",
        "constructor_name europe asia africa",
        [("Quessary", 1, 1, None), ("Vorlanti", 1, 0, None)],
    ),
    "cube_results_by_date": (
        "level IN ('all', 'quarter')",
        "year quarter entries points finishes",
        [
            (None, None, 6, 78, 4),
            (1985, 2, 2, 9, 1),
            (2021, 2, 2, 43, 2),
            (2024, 2, 2, 26, 1),
        ],
    ),
    "cube_qualifying_by_team": (
        "level <> 'all'",
        "constructor_id entries best_position best_lap_ms",
        [(None, 2, 1, 80_000), (3, 1, 1, 80_000), (9, 1, 2, 82_000)],
    ),
    "cube_laps_by_circuit": (
        "level IN ('all', 'city')",
        "city lap_count total_lap_ms best_position",
        [(None, 3, 265_000, 1), ("Lago", 2, 181_000, 1), ("Minato", 1, 84_000, 2)],
    ),
    "cube_pits_by_race_and_team": (
        "race_level = 'season' AND team_level <> 'all'",
        "constructor_id stop_count avg_pit_seconds",
        [(None, 40, 22.1), (3, 19, 20.0), (9, 21, 24.0)],
    ),
    "cube_standings_by_driver": (
        "race_level = 'all' AND driver_level <> 'nationality'",
        "driver_id standing_rows top_points top_wins",
        [(None, 3, 25, 1), (1, 2, 18, 1), (2, 1, 25, 1)],
    ),
}

CASES = {
    **{name: ("true", "*", expected) for name, expected in EXPECTED_REPORTS.items()},
    **EXPECTED_SUBSETS,
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    folder = write_feed(tmp_path_factory.mktemp("worked"), **FEED)

    def run_report(name):
        condition, columns, _ = CASES[name]
        query = getattr(cube_queries if name.startswith("cube_") else queries, name)
        return query(spark, folder).filter(condition).select(*columns.split()).collect()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_report, name) for name in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), CASES[name][2])
