"""Report logic shared by the star and constellation schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import percentage, truncated_mean
from gridmart.operators.aggregation import ROW_COUNT, Measure, aggregate, aggregate_fact
from gridmart.operators.ranking import get_top_per_group, top_n
from gridmart.sources.feed import filter_source_by_dimension
from gridmart.tables import Tables
from gridmart.warehouse.facts import POINTS_TYPE

WINS = Measure("sum", "is_win")
PODIUMS = Measure("sum", "is_podium")
POINTS = Measure("sum", "points")


def get_team_names(warehouse: Tables, names: Sequence[str] | None = None) -> DataFrame:
    """Return the key and name of each team, optionally filtered to ``names``."""
    teams = warehouse["dim_constructor"].select("constructor_key", "constructor_name")
    return (
        teams if names is None else teams.filter(F.col("constructor_name").isin(*names))
    )


def filter_results_by_team(source: Tables, teams: Sequence[str]) -> Tables:
    """Filter the source's results to the given teams, for views that report only on those teams."""
    return filter_source_by_dimension(
        source, "results", "constructor_id", F.col("constructor_name").isin(*teams)
    )


def top_winners(results: DataFrame, drivers: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` driver names by wins, breaking ties by name."""
    totals = aggregate_fact(
        results,
        [drivers.select("driver_key", "full_name")],
        {"wins": WINS, "podiums": PODIUMS, "points": POINTS},
    )
    totals = totals.withColumn("points", F.col("points").cast(POINTS_TYPE))
    return top_n(totals, n, [F.desc("wins"), "full_name"])


def champions(final_standings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the leaders of the given standings with their points and wins, latest season first."""
    leaders = final_standings.filter("standing_position = 1").join(
        drivers, "driver_key"
    )
    return leaders.selectExpr(
        "standing_id",
        "season",
        "full_name",
        "cumulative_points AS points",
        "cumulative_wins AS wins",
    ).orderBy(F.desc("season"), "standing_id")


def win_rate_by_decade(results: DataFrame) -> DataFrame:
    """Return the win percentage of the given results, grouped by their ``decade`` column."""
    totals = aggregate(results, ["decade"], {"starts": ROW_COUNT, "wins": WINS})
    rates = totals.withColumn("win_pct", percentage(F.col("wins"), F.col("starts")))
    return rates.orderBy("decade")


def fastest_pit_crews(
    pit_stops: DataFrame, teams: DataFrame, min_stops: int
) -> DataFrame:
    """Return each season's team names with the lowest ``mean_ms``, requiring ``min_stops`` stops.

    Means are truncated to whole milliseconds before comparison, and all ties are kept.
    """
    measures = {
        "stops": ROW_COUNT,
        "timed_stops": Measure("count", "duration_ms"),
        "total_ms": Measure("sum", "duration_ms"),
    }
    stats = aggregate_fact(pit_stops, ["season", teams], measures).filter(
        F.col("stops") >= min_stops
    )
    stats = stats.withColumn(
        "mean_ms", truncated_mean(F.col("total_ms"), F.col("timed_stops"))
    )
    return get_top_per_group(stats, ["season"], ["mean_ms"]).orderBy(
        "season", "constructor_name"
    )


def pivot_wins(
    results: DataFrame, teams: DataFrame, pivot_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot wins per team name on ``pivot_col``; ``aliases`` maps its values to output columns.

    Conditional sums need only one aggregation, whereas ``pivot`` would aggregate twice.
    """
    measures = {
        alias: Measure("sum", f"IF({pivot_col} = '{value}', is_win, NULL)")
        for value, alias in aliases.items()
    }
    return aggregate_fact(results, [teams], measures)
