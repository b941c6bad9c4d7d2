"""Reports on the star warehouse. Grouping by name combines members with the same name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.durations import ms_to_seconds
from gridmart.functions.numbers import percentage
from gridmart.olap.racing import build_racing_cube
from gridmart.operators.aggregation import ROW_COUNT, Measure, aggregate, aggregate_fact
from gridmart.operators.groups import filter_to_group_max
from gridmart.reports import shared
from gridmart.tables import Tables
from gridmart.warehouse.calendar import STAR_CALENDAR
from gridmart.warehouse.facts import IS_POLE, POINTS_TYPE

DECADES = [
    f"{year}s" for year in range(STAR_CALENDAR[0].year, STAR_CALENDAR[1].year + 1, 10)
]


def top_winners(star: Tables, n: int) -> DataFrame:
    """Return the top ``n`` driver names by Grand Prix wins, with podiums and points."""
    return shared.top_winners(star["fact_race_result"], star["dim_driver"], n)


def season_champions(star: Tables) -> DataFrame:
    """Return the standings leaders after each season's last scheduled race, latest season first."""
    final_races = filter_to_group_max(star["dim_race"], ["season"], "round_no")
    final_standings = star["fact_driver_standing"].join(
        final_races, "race_key", "left_semi"
    )
    return shared.champions(final_standings, star["dim_driver"])


def dnf_rate_by_decade(star: Tables) -> DataFrame:
    """Return entries per decade, with finish and did-not-finish (DNF) counts and rates."""
    measures = {"entries": ROW_COUNT, "finishes": Measure("sum", "is_finished")}
    totals = aggregate(_results_with_decade(star), ["decade"], measures)
    dnfs = F.expr("entries - finishes")
    derived_columns = {
        "dnfs": dnfs,
        "dnf_pct": percentage(dnfs, F.col("entries")),
        "finish_rate": F.expr("finishes / entries"),
    }
    return totals.withColumns(derived_columns).orderBy("decade")


def status_drilldown(star: Tables, decade: str) -> DataFrame:
    """Count a decade's entries by status group and status text, most frequent first."""
    results = _results_with_decade(star).filter(F.col("decade") == decade)
    results = results.join(star["dim_status"], "status_key")
    totals = aggregate(results, ["status_group", "status_text"], {"entries": ROW_COUNT})
    return totals.orderBy(F.desc("entries"), "status_text")


def team_points(star: Tables, season: int) -> DataFrame:
    """Return a season's Grand Prix points and wins per team name, ordered by points descending."""
    totals = aggregate_fact(
        star["fact_race_result"].filter(F.col("season") == season),
        [shared.get_team_names(star)],
        {"points": shared.POINTS, "wins": shared.WINS},
    )
    totals = totals.withColumn("points", F.col("points").cast(POINTS_TYPE))
    return totals.orderBy(F.desc("points"), "constructor_name")


def pole_to_win_rate(star: Tables) -> DataFrame:
    """Return the pole-to-win conversion rate per decade, based on the race date."""
    return shared.win_rate_by_decade(_results_with_decade(star).filter(IS_POLE))


def fastest_pit_team(star: Tables, min_stops: int, max_stop_ms: int) -> DataFrame:
    """Return each season's fastest teams by mean duration of timed stops up to ``max_stop_ms``."""
    pit_stops = star["fact_pit_stop"].filter(F.col("duration_ms") <= max_stop_ms)
    fastest = shared.fastest_pit_crews(
        pit_stops, shared.get_team_names(star), min_stops
    )
    avg_seconds = ms_to_seconds("mean_ms", scale=2).alias("avg_seconds")
    return fastest.select("season", "constructor_name", avg_seconds)


def circuit_lap_records(star: Tables) -> DataFrame:
    """Return the fastest recorded lap per circuit name and country, fastest first."""
    lap_records = build_racing_cube(star).totals(
        ["circuit_name", "country"], ["fastest_lap_ms"]
    )
    best_lap_seconds = ms_to_seconds("fastest_lap_ms").alias("best_lap_seconds")
    return lap_records.select("circuit_name", "country", best_lap_seconds).orderBy(
        F.asc_nulls_last("best_lap_seconds"), "circuit_name", "country"
    )


def team_wins_by_decade(star: Tables, teams: Sequence[str]) -> DataFrame:
    """Pivot the given teams' wins by decade, with null where a team had no entries."""
    aliases = {decade: f"wins_{decade}" for decade in DECADES}
    wins = shared.pivot_wins(
        _results_with_decade(star),
        shared.get_team_names(star, teams),
        "decade",
        aliases,
    )
    return wins.orderBy("constructor_name")


def _results_with_decade(star: Tables) -> DataFrame:
    return star["fact_race_result"].join(
        star["dim_date"].select("date_key", "decade"), "date_key"
    )
