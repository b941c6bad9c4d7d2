"""Accumulating snapshot facts with one row per race, updated as the race weekend progresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import date_key
from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import attach_aggregates, first_match_expr
from gridmart.operators.lookups import coalesce_to_unknown
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import CIRCUIT, GRAND_PRIX
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.facts import IS_POLE, IS_WIN

# Predicate for each role in a race. If shared cars produce several matches, the first result is used.
ROLES = {
    "winner": IS_WIN,
    "runner_up": "finish_position = 2",
    "pole": IS_POLE,
    "fastest": "fastest_lap_rank = 1",
}

_SESSION_DATES = ("fp1_date", "quali_date", "sprint_date")
_MILESTONES = (*_SESSION_DATES, "race_date")
_SCHEDULE_KEYS = (
    "race_key",
    "circuit_key",
    *(f"{date_col}_key" for date_col in _MILESTONES),
)


def build_role_aggregates(roles: list[str], *columns: str) -> dict[str, str]:
    """Build one aggregate per role that selects ``columns`` from a race's first matching result."""
    return {
        role: first_match_expr(ROLES[role], "result_id", *columns) for role in roles
    }


def winning_margin() -> Column:
    """Return the runner-up's race time minus the winner's.

    Requires the columns produced by ``build_role_aggregates`` with ``time_ms``.
    """
    return F.col("runner_up.time_ms").cast("bigint") - F.col("winner.time_ms")


def build_race_weekend_fact(
    races: DataFrame, keys: FactKeys, facts: Tables
) -> DataFrame:
    """Build one row per race with milestone dates, role keys, margins and counts from keyed facts.

    A race that hasn't been run keeps its row, with unknown drivers and null counts. Each fact is
    aggregated once, regardless of how many roles are derived from it.
    """
    group_keys = ["race_key"]
    weekends = attach_aggregates(
        _with_milestone_keys(races, keys),
        facts["fact_race_result"].filter(f"session_type_key = {GRAND_PRIX}"),
        group_keys,
        entrants="count(*)",
        dnfs="sum(is_dnf)",
        race_laps="max(laps)",
        **build_role_aggregates(
            list(ROLES), "driver_key", "constructor_key", "time_ms"
        ),
    )
    pole_laps = facts["fact_qualifying"].filter("quali_position = 1")
    weekends = attach_aggregates(
        weekends, pole_laps, group_keys, pole_lap_ms="min(best_lap_ms)"
    )
    weekends = attach_aggregates(
        weekends, facts["fact_pit_stop"], group_keys, stop_count="count(*)"
    )

    return weekends.select(
        *_SCHEDULE_KEYS,
        coalesce_to_unknown("winner.driver_key").alias("winner_driver_key"),
        coalesce_to_unknown("winner.constructor_key").alias("winner_constructor_key"),
        coalesce_to_unknown("pole.driver_key").alias("pole_driver_key"),
        coalesce_to_unknown("fastest.driver_key").alias("fastest_driver_key"),
        "entrants",
        F.expr("entrants - dnfs AS classified"),
        "dnfs",
        "race_laps",
        F.expr("winner.time_ms AS winner_time_ms"),
        winning_margin().alias("margin_ms"),
        "pole_lap_ms",
        "stop_count",
        F.datediff("race_date", "fp1_date").alias("days_fp1_to_race"),
        F.expr("CAST(pole.driver_key = winner.driver_key AS INT) AS pole_converted"),
    )


def find_stale_races(
    races: DataFrame, keys: FactKeys, facts: Tables, existing: DataFrame
) -> DataFrame:
    """Return the races whose row in the ``existing`` weekend fact is missing or may be stale.

    A row may be stale if the race was rescheduled or has facts loaded after the last load that
    changed the weekend fact.
    """
    (watermark,) = existing.agg(F.max("audit_key")).first()
    updated_races = union_all(
        facts[table].filter(F.col("audit_key") > (watermark or 0)).select("race_key")
        for table in ("fact_race_result", "fact_qualifying", "fact_pit_stop")
    )
    unchanged = existing.join(updated_races.distinct(), "race_key", "left_anti")
    stale = _with_milestone_keys(races, keys).join(
        unchanged, list(_SCHEDULE_KEYS), "left_anti"
    )
    return stale.select("race_id", *_SESSION_DATES)


def _with_milestone_keys(races: DataFrame, keys: FactKeys) -> DataFrame:
    keyed = keys.attach(races.select("race_id", *_SESSION_DATES), CIRCUIT)
    return keyed.withColumns(
        {
            f"{date_col}_key": coalesce_to_unknown(date_key(date_col))
            for date_col in _MILESTONES
        }
    )


def summarize_race_progress(source: Tables) -> DataFrame:
    """Summarize the results and pit stops received per race, using natural keys and no lookups."""
    group_keys = ["race_id"]
    progress = attach_aggregates(
        source["races"].select("race_id"),
        source["results"],
        group_keys,
        entrants="count(*)",
        race_laps="max(laps)",
        **build_role_aggregates(["winner", "pole"], "driver_id", "time_ms"),
    )
    progress = attach_aggregates(
        progress, source["pit_stops"], group_keys, stop_count="count(*)"
    )
    return progress.select(
        "race_id",
        "entrants",
        "stop_count",
        "race_laps",
        coalesce_to_unknown("winner.driver_id").alias("winner_driver_id"),
        coalesce_to_unknown("pole.driver_id").alias("pole_driver_id"),
        F.expr("winner.time_ms AS winner_time_ms"),
    )
