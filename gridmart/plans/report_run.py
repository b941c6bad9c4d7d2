"""Build and run the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmart.olap.racing import build_racing_cube
from gridmart.operators.checks import count_table_rows
from gridmart.reports import constellation, cube, history, star
from gridmart.reports.parameters import DEFAULTS, ReportParameters
from gridmart.sources.feed import snapshot
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse.dimensions import prepare_for_lookups
from gridmart.warehouse.history import build_driver_versions


def star_reports(tables: Tables, params: ReportParameters = DEFAULTS) -> Tables:
    """Return the star warehouse reports, keyed by name."""
    tables = prepare_for_lookups(tables)
    return LazyTables(
        {
            "top_winners": lambda: star.top_winners(tables, params.top_drivers),
            "season_champions": lambda: star.season_champions(tables),
            "dnf_rate_by_decade": lambda: star.dnf_rate_by_decade(tables),
            "status_drilldown": lambda: star.status_drilldown(tables, params.decade),
            "team_points": lambda: star.team_points(tables, params.season),
            "pole_to_win_rate": lambda: star.pole_to_win_rate(tables),
            "fastest_pit_team": lambda: star.fastest_pit_team(
                tables, params.min_stops, params.max_stop_ms
            ),
            "circuit_lap_records": lambda: star.circuit_lap_records(tables),
            "team_wins_by_decade": lambda: star.team_wins_by_decade(
                tables, params.teams
            ),
        }
    )


def constellation_reports(
    tables: Tables, params: ReportParameters = DEFAULTS
) -> Tables:
    """Return the constellation warehouse reports, keyed by name."""
    tables = prepare_for_lookups(tables)
    return LazyTables(
        {
            "top_grand_prix_winners": lambda: constellation.top_grand_prix_winners(
                tables, params.top_drivers
            ),
            "final_standing_leaders": lambda: constellation.final_standing_leaders(
                tables
            ),
            "status_share_by_decade": lambda: constellation.status_share_by_decade(
                tables
            ),
            "fastest_pit_team_detail": lambda: constellation.fastest_pit_team_detail(
                tables, params.min_stops
            ),
            "pole_conversion_by_decade": lambda: constellation.pole_conversion_by_decade(
                tables
            ),
            "home_advantage": lambda: constellation.home_advantage(
                tables, params.home_races_since
            ),
            "team_wins_by_continent": lambda: constellation.team_wins_by_continent(
                tables, params.teams
            ),
            "circuit_best_laps": lambda: constellation.circuit_best_laps(tables),
            "qualifying_gap_by_team": lambda: constellation.qualifying_gap_by_team(
                tables, params.season
            ),
            "title_race_progress": lambda: constellation.title_race_progress(
                tables, params.rivalry_season, params.rivals
            ),
        }
    )


def build_cube_reports(tables: Tables, params: ReportParameters = DEFAULTS) -> Tables:
    """Return the cube reports for a processed cube or a star warehouse, keyed by name."""
    racing_cube = build_racing_cube(prepare_for_lookups(tables))
    return LazyTables(
        {
            "cube_top_drivers": lambda: cube.top_drivers(
                racing_cube, params.top_drivers
            ),
            "cube_finish_by_decade": lambda: cube.finish_by_decade(racing_cube),
            "cube_finish_by_year": lambda: cube.finish_by_year(
                racing_cube, params.decade
            ),
            "cube_top_teams": lambda: cube.top_teams(
                racing_cube, params.season, params.top_teams
            ),
            "cube_dnf_causes": lambda: cube.dnf_causes(racing_cube, params.season),
            "cube_wins_crosstab": lambda: cube.wins_grid(racing_cube, params.teams),
            "cube_pit_and_lap": lambda: cube.pit_and_lap(
                racing_cube, params.first_pit_season, params.last_pit_season
            ),
            "cube_unknown_member": lambda: cube.results_by_driver_code(racing_cube),
            "cube_drill_across_teams": lambda: cube.teams_across_facts(racing_cube),
            "cube_driver_careers": lambda: cube.driver_careers(racing_cube),
            "cube_results_by_date": lambda: cube.results_by_date(racing_cube),
            "cube_results_by_status": lambda: cube.results_by_status(racing_cube),
            "cube_qualifying_by_team": lambda: cube.qualifying_by_team(racing_cube),
            "cube_laps_by_circuit": lambda: cube.laps_by_circuit(racing_cube),
            "cube_pits_by_race_and_team": lambda: cube.pits_by_race_and_team(
                racing_cube
            ),
            "cube_standings_by_driver": lambda: cube.standings_by_driver(racing_cube),
        }
    )


def history_reports(tables: Tables, params: ReportParameters = DEFAULTS) -> Tables:
    """Return the history warehouse reports, keyed by name."""
    return LazyTables(
        {
            "version_history": lambda: history.version_history(tables, params.rivals),
            "load_log": lambda: history.load_log(tables),
        }
    )


def build_feed_reports(feed: Tables) -> Tables:
    """Return the reports that need the full driver change history, which only the feed has."""

    def build_points_report() -> DataFrame:
        return history.points_as_was_and_as_is(
            snapshot(feed), build_driver_versions(feed["drivers"])
        )

    return LazyTables({"points_as_was_and_as_is": build_points_report})


def run_reports(reports: Tables, target: TableStore) -> DataFrame:
    """Run the reports concurrently, store each as a table, and return their row counts."""
    target.replace_all(reports)
    counts = count_table_rows({name: target[name] for name in reports})
    return counts.withColumnRenamed("table_name", "report")
