"""Run the standard reports with default parameters directly against a feed directory.

No tables are loaded: each query reads the warehouse as a view over the feed. Reports that show
driver or team names defer that dimension lookup, so the join runs once and on few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.olap.racing import build_star_view, with_lap_aggregate
from gridmart.operators.keys import Dimension
from gridmart.reports import constellation, history, star
from gridmart.reports.parameters import DEFAULTS
from gridmart.reports.shared import filter_results_by_team
from gridmart.sources.feed import (
    filter_source_by_dimension,
    read_feed,
    read_source,
    snapshot,
)
from gridmart.tables import Tables
from gridmart.warehouse.constellation import constellation_keys, constellation_view
from gridmart.warehouse.dimensions import CIRCUIT, CONSTRUCTOR, DRIVER, RACE, STATUS
from gridmart.warehouse.history import build_driver_versions


def top_winners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top ten driver names by Grand Prix wins, with podiums and points."""
    return star.top_winners(_build_star(spark, feed_dir, DRIVER), DEFAULTS.top_drivers)


def season_champions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the leaders of the driver standings after each season's last race."""
    return star.season_champions(_build_star(spark, feed_dir, DRIVER))


def dnf_rate_by_decade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return finish and did-not-finish (DNF) counts and rates per decade."""
    return star.dnf_rate_by_decade(_build_star(spark, feed_dir))


def status_drilldown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the default decade's entries by status group and status."""
    return star.status_drilldown(_build_star(spark, feed_dir), DEFAULTS.decade)


def team_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return Grand Prix points and wins per team name in the default season."""
    return star.team_points(_build_star(spark, feed_dir, CONSTRUCTOR), DEFAULTS.season)


def pole_to_win_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the Grand Prix pole-to-win conversion rate per decade."""
    return star.pole_to_win_rate(_build_star(spark, feed_dir))


def fastest_pit_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each season's teams with the lowest average duration across timed pit stops."""
    warehouse = _build_star(spark, feed_dir, CONSTRUCTOR)
    return star.fastest_pit_team(warehouse, DEFAULTS.min_stops, DEFAULTS.max_stop_ms)


def circuit_lap_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fastest recorded lap at each circuit."""
    return star.circuit_lap_records(
        build_star_view(read_source(spark, feed_dir, keep_lap_copies=True))
    )


def team_wins_by_decade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pivot the default teams' wins by decade."""
    source = filter_results_by_team(read_source(spark, feed_dir), DEFAULTS.teams)
    return star.team_wins_by_decade(
        build_star_view(source, CONSTRUCTOR), DEFAULTS.teams
    )


def top_grand_prix_winners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top ten driver names by wins, including rows with unknown race, team or status."""
    warehouse = _build_constellation(spark, feed_dir, DRIVER, deferred=DRIVER)
    return constellation.top_grand_prix_winners(warehouse, DEFAULTS.top_drivers)


def final_standing_leaders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the leaders of all standings flagged as final, including those of undated races."""
    warehouse = _build_constellation(spark, feed_dir, RACE, DRIVER, deferred=DRIVER)
    return constellation.final_standing_leaders(warehouse)


def status_share_by_decade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each status group's share of Grand Prix entries per decade."""
    return constellation.status_share_by_decade(
        _build_constellation(spark, feed_dir, RACE, STATUS)
    )


def fastest_pit_team_detail(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each season's fastest pit crews and their stop counts."""
    warehouse = _build_constellation(
        spark, feed_dir, RACE, CONSTRUCTOR, deferred=CONSTRUCTOR
    )
    return constellation.fastest_pit_team_detail(warehouse, DEFAULTS.min_stops)


def pole_conversion_by_decade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the pole-to-win conversion rate of all known races per decade, based on the season."""
    return constellation.pole_conversion_by_decade(
        _build_constellation(spark, feed_dir, RACE)
    )


def home_advantage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare average points and podium rate for home and away races in recent seasons."""
    warehouse = _build_constellation(spark, feed_dir, RACE, CIRCUIT, DRIVER)
    return constellation.home_advantage(warehouse, DEFAULTS.home_races_since)


def team_wins_by_continent(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pivot the default teams' Grand Prix wins by continent."""
    source = filter_results_by_team(read_source(spark, feed_dir), DEFAULTS.teams)
    warehouse = constellation_view(
        source, RACE, CIRCUIT, CONSTRUCTOR, deferred=CONSTRUCTOR
    )
    return constellation.team_wins_by_continent(warehouse, DEFAULTS.teams)


def circuit_best_laps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fastest lap per circuit name, including unknown drivers and undated races."""
    source = read_source(spark, feed_dir, keep_lap_copies=True)
    keys = constellation_keys(constellation_view(source, RACE, CIRCUIT))
    return constellation.circuit_best_laps(with_lap_aggregate(source, keys))


def qualifying_gap_by_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's mean gap to the fastest qualifying lap in the default season."""
    in_season = F.col("season") == DEFAULTS.season
    source = filter_source_by_dimension(
        read_source(spark, feed_dir), "qualifying", RACE.id, in_season
    )
    warehouse = constellation_view(source, RACE, CONSTRUCTOR, deferred=CONSTRUCTOR)
    return constellation.qualifying_gap_by_team(warehouse, DEFAULTS.season)


def title_race_progress(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the default rivals' points and positions after each race of their rivalry season."""
    is_rival = F.col("driver_ref").isin(*DEFAULTS.rivals)
    source = filter_source_by_dimension(
        read_source(spark, feed_dir), "driver_standings", DRIVER.id, is_rival
    )
    warehouse = constellation_view(source, RACE, DRIVER, deferred=DRIVER)
    return constellation.title_race_progress(
        warehouse, DEFAULTS.rivalry_season, DEFAULTS.rivals
    )


def points_as_was_and_as_is(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return points per season by race-day (as-was) and current (as-is) driver nationality."""
    feed = read_feed(spark, feed_dir)
    return history.points_as_was_and_as_is(
        snapshot(feed), build_driver_versions(feed["drivers"])
    )


def _build_star(
    spark: SparkSession, feed_dir: str, deferred: Dimension | None = None
) -> Tables:
    return build_star_view(read_source(spark, feed_dir), deferred)


def _build_constellation(
    spark: SparkSession,
    feed_dir: str,
    *dimensions: Dimension,
    deferred: Dimension | None = None,
) -> Tables:
    return constellation_view(
        read_source(spark, feed_dir), *dimensions, deferred=deferred
    )
