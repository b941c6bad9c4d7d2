"""Enrichment of streamed laps and pit stops with static race and result data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from gridmart.functions.dates import date_key
from gridmart.operators.keys import UNKNOWN_KEY
from gridmart.tables import Tables
from gridmart.warehouse.facts import ENTRY, lowest_team_per_entry


def with_race_and_team(
    events: DataFrame, source: Tables, race_filter: Column, join_type: str
) -> DataFrame:
    """Add the season, date key and circuit of each event's race, and its driver's team.

    Missing keys default to -1. ``join_type`` controls whether events of unknown races are kept
    (left) or dropped (inner). ``race_filter`` limits the scans of races and results to the events'
    race id ranges.
    """
    results = source["results"].filter(race_filter).join(events, ENTRY, "left_semi")
    teams = lowest_team_per_entry(results)
    race_date_key = date_key("race_date").alias("date_key")
    races = (
        source["races"]
        .filter(race_filter)
        .select("race_id", "season", race_date_key, "circuit_id")
    )
    enriched = events.join(teams, ENTRY, "left").join(races, "race_id", join_type)
    return enriched.fillna(UNKNOWN_KEY, ["date_key", "circuit_id", "constructor_id"])
