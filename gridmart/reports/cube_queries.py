"""Run the cube reports with default parameters directly against a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.olap.cube import Cube
from gridmart.olap.racing import build_star_view, build_racing_cube
from gridmart.operators.keys import Dimension
from gridmart.reports import cube as reports
from gridmart.reports.parameters import DEFAULTS
from gridmart.reports.shared import filter_results_by_team
from gridmart.sources.feed import read_source
from gridmart.warehouse.dimensions import CONSTRUCTOR, DRIVER


def cube_top_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top ten drivers by wins, with podiums, points and win rate."""
    return reports.top_drivers(
        _build_cube(spark, feed_dir, DRIVER), DEFAULTS.top_drivers
    )


def cube_finish_by_decade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return entries, finishes and finish rate for each decade that has results."""
    return reports.finish_by_decade(_build_cube(spark, feed_dir))


def cube_finish_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return entries and finish rate for all ten years of the default decade."""
    return reports.finish_by_year(_build_cube(spark, feed_dir), DEFAULTS.decade)


def cube_top_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top five teams by points in the default season."""
    return reports.top_teams(
        _build_cube(spark, feed_dir, CONSTRUCTOR), DEFAULTS.season, DEFAULTS.top_teams
    )


def cube_dnf_causes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the default season's DNF entries by status, most frequent first."""
    return reports.dnf_causes(_build_cube(spark, feed_dir), DEFAULTS.season)


def cube_wins_crosstab(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every cell of the team-by-decade wins crosstab for the default teams."""
    source = filter_results_by_team(read_source(spark, feed_dir), DEFAULTS.teams)
    return reports.wins_grid(
        build_racing_cube(build_star_view(source, CONSTRUCTOR)), DEFAULTS.teams
    )


def cube_pit_and_lap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pit stop count, average stop duration and fastest lap for seasons with timed stops."""
    season_range = DEFAULTS.first_pit_season, DEFAULTS.last_pit_season
    source = read_source(spark, feed_dir, keep_lap_copies=True)
    return reports.pit_and_lap(
        build_racing_cube(build_star_view(source)), *season_range
    )


def cube_unknown_member(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate results by driver code, with an explicit Unknown member for missing codes."""
    return reports.results_by_driver_code(_build_cube(spark, feed_dir, DRIVER))


def cube_drill_across_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drill across results, qualifying, pit stops and laps by season and team."""
    return reports.teams_across_facts(_build_cube(spark, feed_dir, CONSTRUCTOR))


def cube_driver_careers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return career result and lap measures per driver, including drivers who never raced."""
    return reports.driver_careers(_build_cube(spark, feed_dir, DRIVER))


def cube_results_by_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up result measures from day to month, quarter, year, decade and grand total."""
    return reports.results_by_date(_build_cube(spark, feed_dir))


def cube_results_by_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up entries, laps and points from status to status group and grand total."""
    return reports.results_by_status(_build_cube(spark, feed_dir))


def cube_qualifying_by_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up qualifying measures from team to nationality and grand total."""
    return reports.qualifying_by_team(_build_cube(spark, feed_dir, CONSTRUCTOR))


def cube_laps_by_circuit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up lap measures from circuit to city, country and grand total."""
    return reports.laps_by_circuit(_build_cube(spark, feed_dir))


def cube_pits_by_race_and_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up pit stop measures at every combination of race and team hierarchy levels."""
    return reports.pits_by_race_and_team(_build_cube(spark, feed_dir, CONSTRUCTOR))


def cube_standings_by_driver(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up the best standings by driver and season. Standings are never summed over time."""
    return reports.standings_by_driver(_build_cube(spark, feed_dir, DRIVER))


def _build_cube(
    spark: SparkSession, feed_dir: str, deferred: Dimension | None = None
) -> Cube:
    """Build the cube on a star view, optionally deferring the lookup of a grouping dimension."""
    return build_racing_cube(build_star_view(read_source(spark, feed_dir), deferred))
