"""Comparisons between drivers who raced for the same team in the same race.

Wins mostly reflect the car. Head-to-head results between teammates control for it, so they are a
better measure of driver skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.components import connected_components
from gridmart.operators.duels import compute_duel_ratings
from gridmart.operators.groups import attach_aggregates
from gridmart.session import materialize

_RACE_CONSTRUCTOR_KEYS = ["race_id", "constructor_id"]


def teammate_groups(results: DataFrame) -> DataFrame:
    """Return the lowest id and size of each driver's connected component in the teammate graph.

    Linking each driver to the lowest id in a line-up gives the same components as all pairs would.
    """
    entries_df = results.select(*_RACE_CONSTRUCTOR_KEYS, "driver_id")
    non_null_df = entries_df.dropna()
    team_edges_df = attach_aggregates(
        non_null_df, non_null_df, _RACE_CONSTRUCTOR_KEYS, anchor="min(driver_id)"
    )
    self_loops_df = entries_df.filter("driver_id IS NOT NULL").selectExpr(
        "driver_id", "driver_id AS anchor"
    )
    edges_df = materialize(
        team_edges_df.select(*self_loops_df.columns)
        .unionByName(self_loops_df)
        .distinct()
    )

    components_df = connected_components(edges_df)
    groups_df = attach_aggregates(
        components_df,
        components_df,
        ["component"],
        group_id="min(node)",
        group_size="count(*)",
    )
    return groups_df.selectExpr("node AS driver_id", "group_id", "group_size")


def teammate_ratings(results: DataFrame) -> DataFrame:
    """Return each driver's wins and losses against teammates and an opponent-adjusted rating.

    A driver with multiple results for a team in one race (shared cars) uses their best position.
    """
    positions_df = results.select(
        *_RACE_CONSTRUCTOR_KEYS, "driver_id", "position_order"
    ).dropna()
    best_positions_df = positions_df.groupBy(*_RACE_CONSTRUCTOR_KEYS, "driver_id").agg(
        F.min("position_order").alias("place")
    )
    return compute_duel_ratings(
        best_positions_df,
        contest=_RACE_CONSTRUCTOR_KEYS,
        player="driver_id",
        place="place",
    )
