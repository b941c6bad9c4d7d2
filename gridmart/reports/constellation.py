"""Reports on the constellation warehouse. Result-based reports cover Grands Prix, not sprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import decade
from gridmart.functions.durations import ms_to_seconds
from gridmart.functions.numbers import percentage, rounded_ratio
from gridmart.olap.racing import build_racing_cube
from gridmart.operators.aggregation import ROW_COUNT, Measure, aggregate, aggregate_fact
from gridmart.operators.lookups import star_join
from gridmart.operators.ranking import add_share_of_parent
from gridmart.reports import shared
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import GRAND_PRIX
from gridmart.warehouse.geography import CONTINENTS

# Filter on the key: a null season can mean either an unknown race or a race without a season.
_RACE_IS_KNOWN = "race_key IS NOT NULL"


def top_grand_prix_winners(warehouse: Tables, n: int) -> DataFrame:
    """Return the top ``n`` driver names by wins, including results that the star schema drops."""
    return shared.top_winners(
        _grand_prix_results(warehouse), warehouse["dim_driver"], n
    )


def final_standing_leaders(warehouse: Tables) -> DataFrame:
    """Return the leaders of the standings flagged as final, latest season first."""
    final_standings = warehouse["fact_driver_standing"].filter("is_final_standing = 1")
    return shared.champions(final_standings, warehouse["dim_driver"])


def status_share_by_decade(warehouse: Tables) -> DataFrame:
    """Count entries per decade and status group, with each group's share of the decade total."""
    results = _results_with_decade(warehouse).join(
        warehouse["dim_status"], "status_key"
    )
    totals = aggregate(results, ["decade", "status_group"], {"entries": ROW_COUNT})
    shares = add_share_of_parent(totals, ["decade"], "entries", "pct_of_decade")
    return shares.orderBy("decade", F.desc("entries"), "status_group")


def fastest_pit_team_detail(warehouse: Tables, min_stops: int) -> DataFrame:
    """Return each season's fastest pit crews and their stop counts, which include untimed stops."""
    pit_stops = (
        warehouse["fact_pit_stop"].filter(_RACE_IS_KNOWN).filter("is_outlier = 0")
    )
    fastest = shared.fastest_pit_crews(
        pit_stops, shared.get_team_names(warehouse), min_stops
    )
    avg_seconds = ms_to_seconds("mean_ms").alias("avg_seconds")
    return fastest.select("season", "constructor_name", avg_seconds, "stops")


def pole_conversion_by_decade(warehouse: Tables) -> DataFrame:
    """Return the pole-to-win conversion rate per decade, based on the season."""
    return shared.win_rate_by_decade(
        _results_with_decade(warehouse).filter("is_pole = 1")
    )


def home_advantage(warehouse: Tables, first_season: int) -> DataFrame:
    """Return average points and podium rate for home and away races from ``first_season`` on."""
    results = _grand_prix_results(warehouse).filter(F.col("season") >= first_season)
    return results.groupBy("is_home_race").agg(
        F.count("*").alias("entries"),
        F.try_divide(F.sum("points").cast("double"), F.count("points")).alias(
            "avg_points"
        ),
        percentage(F.sum("is_podium"), F.count("*"), "decimal(5,2)").alias(
            "podium_pct"
        ),
    )


def team_wins_by_continent(warehouse: Tables, teams: Sequence[str]) -> DataFrame:
    """Pivot the given teams' wins by continent, ordered by European wins descending."""
    wins = shared.pivot_wins(
        _grand_prix_results(warehouse).join(warehouse["dim_circuit"], "circuit_key"),
        shared.get_team_names(warehouse, teams),
        "continent",
        {continent: continent.lower().replace(" ", "_") for continent in CONTINENTS},
    )
    return wins.orderBy(F.desc("europe"), "constructor_name")


def circuit_best_laps(warehouse: Tables) -> DataFrame:
    """Return the fastest lap per circuit name across all drivers, ordered by circuit name."""
    lap_records = build_racing_cube(warehouse).totals(
        ["circuit_name"], ["fastest_lap_ms"]
    )
    best_lap_seconds = ms_to_seconds("fastest_lap_ms").alias("best_lap_seconds")
    return lap_records.select("circuit_name", best_lap_seconds).orderBy("circuit_name")


def qualifying_gap_by_team(warehouse: Tables, season: int) -> DataFrame:
    """Return a season's mean gap to the fastest qualifying lap per team name, smallest first."""
    totals = aggregate_fact(
        warehouse["fact_qualifying"].filter(F.col("season") == season),
        [shared.get_team_names(warehouse)],
        {"total_pct": Measure("sum", "gap_pct"), "gaps": Measure("count", "gap_pct")},
    )
    avg_gap = rounded_ratio(F.col("total_pct"), F.col("gaps"), "decimal(7,3)")
    return totals.select("constructor_name", avg_gap.alias("avg_gap_pct")).orderBy(
        F.asc_nulls_last("avg_gap_pct"), "constructor_name"
    )


def title_race_progress(
    warehouse: Tables, season: int, driver_refs: Sequence[str]
) -> DataFrame:
    """Return the given drivers' cumulative points and positions after each race of a season."""
    drivers = warehouse["dim_driver"].filter(F.col("driver_ref").isin(*driver_refs))
    races = warehouse["dim_race"].filter(F.col("season") == season)
    standings = star_join(
        warehouse["fact_driver_standing"].filter(F.col("season") == season),
        [
            drivers.select("driver_key", "full_name"),
            races.select("race_key", "round_no", "race_name"),
        ],
    )
    return standings.select(
        "standing_id",
        "round_no",
        "race_name",
        "full_name",
        "cumulative_points",
        "standing_position",
    ).orderBy("round_no", "full_name", "standing_id")


def _grand_prix_results(warehouse: Tables) -> DataFrame:
    return warehouse["fact_result"].filter(F.col("session_type_key") == GRAND_PRIX)


def _results_with_decade(warehouse: Tables) -> DataFrame:
    """Return Grand Prix results for known races, with ``decade`` derived from the season."""
    results = _grand_prix_results(warehouse).filter(_RACE_IS_KNOWN)
    return results.withColumn("decade", decade("season"))
