"""Reports on the racing cube. Grouping by member keeps members with the same name separate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.olap import navigation, racing
from gridmart.olap.cube import Cube
from gridmart.olap.model import MeasureGroup
from gridmart.operators.cleanse import union_all
from gridmart.warehouse.status_groups import NOT_FINISHED

_DRIVER_ATTRIBUTES = ["driver_id", "full_name"]
_TEAM_ATTRIBUTES = ["constructor_id", "constructor_name"]

# Each _SUMMARIES entry holds a measure group, then its measure (or None) for each summary column.
_SUMMARY_COLUMNS = ("fact_rows", "total_ms", "points", "best_position")
_SUMMARIES = {
    "results": (racing.RESULTS, "entries", None, "points", "best_finish"),
    "qualifying": (
        racing.QUALIFYING,
        "qualifying_entries",
        None,
        None,
        "best_quali_position",
    ),
    "laps": (racing.LAPS, "lap_count", "total_lap_ms", None, "best_lap_position"),
    "stops": (racing.PIT_STOPS, "stop_count", "total_pit_ms", None, None),
    "standings": (
        racing.STANDINGS,
        "standing_rows",
        None,
        "top_points",
        "best_standing",
    ),
}


def top_drivers(cube: Cube, n: int) -> DataFrame:
    """Return the top ``n`` drivers by wins, with podiums, points and win rate."""
    return navigation.query_top_members(
        cube, _DRIVER_ATTRIBUTES, ["wins", "podiums", "points", "win_rate"], n
    )


def finish_by_decade(cube: Cube) -> DataFrame:
    """Return entries, finishes and finish rate for each decade that has results."""
    measures = ["entries", "finishes", "finish_rate"]
    return navigation.query_non_empty_members(cube, ["decade"], measures).orderBy(
        "decade"
    )


def finish_by_year(cube: Cube, decade: str) -> DataFrame:
    """Return entries and finish rate for each year of a decade, including years without races."""
    return navigation.drill_down(
        cube, racing.CALENDAR, [decade], ["entries", "finish_rate"]
    )


def top_teams(cube: Cube, season: int, n: int) -> DataFrame:
    """Return the top ``n`` teams by points in a season, with their wins."""
    return navigation.query_top_members(
        cube.slice(season=season), _TEAM_ATTRIBUTES, ["points", "wins"], n
    )


def dnf_causes(cube: Cube, season: int) -> DataFrame:
    """Count a season's did-not-finish (DNF) entries by status, most frequent first."""
    dnf_slice = cube.slice(season=season, status_group=NOT_FINISHED)
    return navigation.rank_members(dnf_slice, ["status_id", "status_text"], ["entries"])


def wins_grid(cube: Cube, teams: Sequence[str]) -> DataFrame:
    """Return wins per team matching the given names, for each decade in which any of them raced."""
    return navigation.grid(
        cube.among("constructor_name", teams), _TEAM_ATTRIBUTES, "decade", "wins"
    )


def pit_and_lap(cube: Cube, first_season: int, last_season: int) -> DataFrame:
    """Return pit stop count, average stop duration and fastest lap for each season in a range."""
    filtered_cube = cube.between("season", first_season, last_season)
    measures = ["stop_count", "avg_pit_seconds", "fastest_lap_ms"]
    return navigation.query_non_empty_members(
        filtered_cube, ["season"], measures
    ).orderBy("season")


def results_by_driver_code(cube: Cube) -> DataFrame:
    """Return entries, wins and points per driver code, grouping missing codes under Unknown."""
    return navigation.query_with_unknown_member(
        cube, "code", ["entries", "wins", "points"]
    )


def teams_across_facts(cube: Cube) -> DataFrame:
    """Drill across four facts by season and team. Laps have no team key and are season-level."""
    measures = [
        "entries",
        "points",
        "qualifying_entries",
        "best_quali_position",
        "stop_count",
        "lap_count",
        "fastest_lap_ms",
    ]
    return cube.totals(["season", "constructor_id"], measures).withColumnsRenamed(
        {"lap_count": "season_laps", "fastest_lap_ms": "season_fastest_lap_ms"}
    )


def driver_careers(cube: Cube) -> DataFrame:
    """Return career result and lap measures per driver, including drivers who never raced."""
    result_measures = ["entries", "wins", "points", "best_finish", "win_rate"]
    return navigation.query_all_members(
        cube, _DRIVER_ATTRIBUTES, [*result_measures, "lap_count", "avg_lap_seconds"]
    )


def season_totals(cube: Cube) -> DataFrame:
    """Aggregate the main measures of all five fact tables by season."""
    measures = [
        "entries",
        "points",
        "wins",
        "qualifying_entries",
        "lap_count",
        "total_lap_ms",
        "fastest_lap_ms",
        "stop_count",
        "total_pit_ms",
        "standing_rows",
        "top_points",
    ]
    return cube.totals(["season"], measures)


def group_seasons(cube: Cube) -> DataFrame:
    """Return row count, total time, points and best position per measure group and season.

    Each measure group covers only the seasons in which it has fact rows.
    """

    def summarize_group(
        label: str, group: MeasureGroup, *measures: str | None
    ) -> DataFrame:
        aliases = {
            measure: column
            for measure, column in zip(measures, _SUMMARY_COLUMNS)
            if measure
        }
        tags = {"measure_group": F.lit(label), "group_name": F.lit(group.name)}
        return (
            cube.totals(["season"], list(aliases))
            .withColumnsRenamed(aliases)
            .withColumns(tags)
        )

    summaries = union_all(
        summarize_group(label, *spec) for label, spec in _SUMMARIES.items()
    )
    return summaries.select("measure_group", "season", *_SUMMARY_COLUMNS, "group_name")


def team_seasons(cube: Cube) -> DataFrame:
    """Return entries, wins and points per season and team."""
    return cube.totals(["season", *_TEAM_ATTRIBUTES], ["entries", "wins", "points"])


def results_by_date(cube: Cube) -> DataFrame:
    """Roll up all result measures at every level from day to decade, with a grand total."""
    measures = [*racing.RESULTS.measures, "win_rate", "finish_rate"]
    return cube.rollup({"level": racing.CALENDAR}, measures)


def results_by_status(cube: Cube) -> DataFrame:
    """Roll up entries, laps and points by status and status group, with a grand total."""
    return cube.rollup({"level": racing.STATUSES}, ["entries", "laps", "points"])


def qualifying_by_team(cube: Cube) -> DataFrame:
    """Roll up qualifying measures by team and team nationality, with a grand total."""
    totals = cube.rollup({"level": racing.TEAMS}, list(racing.QUALIFYING.measures))
    return totals.withColumnsRenamed(
        {
            "team_nationality": "nationality",
            "qualifying_entries": "entries",
            "best_quali_position": "best_position",
            "best_quali_lap_ms": "best_lap_ms",
        }
    )


def laps_by_circuit(cube: Cube) -> DataFrame:
    """Roll up lap measures by circuit, city and country, with a grand total."""
    totals = cube.rollup(
        {"level": racing.GEOGRAPHY}, [*racing.LAPS.measures, "avg_lap_seconds"]
    )
    return totals.withColumnRenamed("best_lap_position", "best_position")


def pits_by_race_and_team(cube: Cube) -> DataFrame:
    """Roll up pit stop measures at all nine combinations of race and team hierarchy levels."""
    totals = cube.rollup(
        {"race_level": racing.SEASONS, "team_level": racing.TEAMS},
        [*racing.PIT_STOPS.measures, "avg_pit_seconds"],
    )
    return totals.withColumnRenamed("team_nationality", "nationality")


def standings_by_driver(cube: Cube) -> DataFrame:
    """Roll up the best standings by driver, nationality and overall, per season and all-time."""
    totals = cube.rollup(
        {
            "driver_level": racing.DRIVERS,
            "race_level": racing.SEASONS.down_to("season"),
        },
        list(racing.STANDINGS.measures),
    )
    return totals.withColumnsRenamed(
        {"driver_nationality": "nationality", "best_standing": "best_position"}
    )
