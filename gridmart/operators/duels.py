"""PageRank ratings from contests, where each player wins a duel against every lower-placed one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.groups import aggregate_for_skew_join
from gridmart.session import materialize

# Iterations run as one plan before the ratings are materialized and checked for convergence.
_STEPS_PER_CHECK = 5

# A node in the duel graph is either a player or a pool that connects losers to winners.
_NODE_COLUMNS = ["is_pool", "id"]
_TARGET_COLUMNS = ["to_pool", "to_id"]

# A node's ratings from the last few iterations, newest first, and the deltas between them.
_RECENT_RATING_COLUMNS = ["rating", "rating_1", "rating_2", "rating_3"]
_RATING_DELTA_EXPRS = [
    f"({newer} - {older})" for newer, older in pairwise(_RECENT_RATING_COLUMNS)
]


def compute_duel_ratings(
    results: DataFrame,
    contest: Sequence[str],
    player: str,
    place: str,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each player's ``duel_wins``, ``duel_losses`` and PageRank ``rating``.

    ``results`` must have one row per contest and player, with no nulls. Ties are not duels. A
    player's rating is distributed to those who beat them, weighted by losses, or to all players if
    they are unbeaten. Ratings average 1 and are accurate to the relative ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    results = materialize(
        results.selectExpr(*contest, f"{player} AS player", f"{place} AS place")
    )
    duel_edges = materialize(_build_duel_edges(results, contest))
    endpoints = duel_edges.selectExpr(
        "stack(2, is_pool, id, 0L, duels, to_pool, to_id, duels, 0L)"
    )
    endpoints = endpoints.union(results.selectExpr("false", "player", "0L", "0L")).toDF(
        *_NODE_COLUMNS, "won", "lost"
    )
    node_stats = materialize(
        aggregate_for_skew_join(
            endpoints, _NODE_COLUMNS, duel_wins="sum(won)", duel_losses="sum(lost)"
        )
    )

    # Add a null-weight self-loop to every node to carry its rating history between iterations.
    share_expr = f"IF(is_pool, 1D, {damping}D) * duels / duel_losses AS share"
    edges = duel_edges.join(node_stats, _NODE_COLUMNS).selectExpr(
        *_NODE_COLUMNS, *_TARGET_COLUMNS, share_expr
    )
    edges = materialize(
        edges.union(node_stats.selectExpr(*_NODE_COLUMNS, *_NODE_COLUMNS, "NULL"))
    )

    ratings, mean = _iterate_until_converged(
        node_stats.select(*_NODE_COLUMNS), edges, 1 - damping, tolerance
    )
    players = node_stats.join(ratings, _NODE_COLUMNS).filter("NOT is_pool")
    rating = (F.col("rating") / F.lit(mean)).alias("rating")
    return players.select(F.col("id").alias(player), "duel_wins", "duel_losses", rating)


def _iterate_until_converged(
    nodes: DataFrame, edges: DataFrame, reset_prob: float, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Iterate until within ``tolerance``, and return the ratings and the mean player rating.

    Redistributing the ratings of unbeaten players (dangling nodes) scales all ratings equally, so
    it is skipped here; normalizing by the mean compensates. If no player's rating changed by more
    than ``e * reset_prob`` in the last two iterations (a path through a pool takes two), the
    relative error is at most ``2 e``. Normalization can double that bound.
    """
    delta_threshold = reset_prob * tolerance / (2 + tolerance) / 2
    ratings = nodes.selectExpr(
        *_NODE_COLUMNS,
        *[f"IF(is_pool, 0D, 1D) AS {name}" for name in _RECENT_RATING_COLUMNS],
    )
    inner_products_sql = ", ".join(
        f"sum({left} * {right})"
        for left in _RATING_DELTA_EXPRS
        for right in _RATING_DELTA_EXPRS
    )
    prev_total_delta, extrapolating = math.inf, True
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ratings = _propagate_ratings(ratings, edges, reset_prob)
        ratings = materialize(ratings)
        stats = ratings.selectExpr(
            f"max(IF(is_pool, 0D, greatest(abs({_RATING_DELTA_EXPRS[0]}), abs({_RATING_DELTA_EXPRS[1]})))) AS largest_move",
            f"sum(abs({_RATING_DELTA_EXPRS[0]})) AS total_move",
            f"array({inner_products_sql}) AS products",
            "avg(IF(is_pool, NULL, rating)) AS mean",
        ).first()
        if stats.mean is None or stats.largest_move <= delta_threshold:
            return ratings, stats.mean

        # Fall back to plain iteration, which always converges, once extrapolation stops helping.
        extrapolating &= stats.total_move < (1 - reset_prob) * prev_total_delta
        prev_total_delta = stats.total_move
        if extrapolating:
            ratings = ratings.withColumn("rating", _extrapolate_ratings(stats.products))


def _propagate_ratings(
    ratings: DataFrame, edges: DataFrame, reset_prob: float
) -> DataFrame:
    """Run one PageRank iteration, propagating ratings along the edges."""
    rating_expr = (
        f"IF(any_value(to_pool), 0D, {reset_prob}D) + coalesce(sum(rating * share), 0D)"
    )
    history_exprs = {
        older: f"sum(IF(share IS NULL, {newer}, 0D))"
        for newer, older in pairwise(_RECENT_RATING_COLUMNS)
    }
    updated = aggregate_for_skew_join(
        ratings.join(edges, _NODE_COLUMNS),
        _TARGET_COLUMNS,
        rating=rating_expr,
        **history_exprs,
    )
    return updated.toDF(*_NODE_COLUMNS, *_RECENT_RATING_COLUMNS)


def _extrapolate_ratings(inner_products: Sequence[float]) -> Column:
    """Combine the recent ratings to minimize the residual, given their deltas' inner products.

    This is reduced rank extrapolation, which roughly halves the number of iterations.
    """
    gram_matrix = np.reshape(
        inner_products, (len(_RATING_DELTA_EXPRS), len(_RATING_DELTA_EXPRS))
    )
    regularized = gram_matrix + 1e-12 * np.trace(gram_matrix) * np.eye(
        len(_RATING_DELTA_EXPRS)
    )
    weights = np.linalg.solve(regularized, np.ones(len(_RATING_DELTA_EXPRS)))
    return sum(
        F.col(name) * float(w / weights.sum())
        for name, w in zip(_RECENT_RATING_COLUMNS, weights)
    )


def _build_duel_edges(results: DataFrame, contest: Sequence[str]) -> DataFrame:
    """Build the duel graph's edges, each weighted by the number of ``duels`` it represents.

    A contest's range of places is bisected recursively. At each split, every player in the worse
    half lost to every player in the better half, and exactly one split separates any two places.
    If both halves have several players, they are connected through a pool node instead of
    pairwise, so k players produce about k log k edges rather than k^2.
    """
    place_ranges = aggregate_for_skew_join(
        results, contest, best="CAST(min(place) AS BIGINT)", worst="max(place)"
    )
    split_players = (
        results.join(place_ranges.filter("worst > best"), list(contest))
        .selectExpr("*", "explode(sequence(0, length(bin(worst - best)) - 1)) AS bit")
        .selectExpr(
            *contest,
            "bit",
            "shiftright(place - best, bit + 1) AS block",
            "getbit(place - best, bit) = 1 AS lost",
            "player",
        )
    )
    split_keys = [*contest, "bit", "block"]
    splits = aggregate_for_skew_join(
        split_players,
        split_keys,
        losers="count_if(lost)",
        winners="count_if(NOT lost)",
        loser="min(IF(lost, player, NULL))",
        winner="min(IF(lost, NULL, player))",
    ).filter("losers > 0 AND winners > 0")
    splits = materialize(splits.withColumn("pool", F.monotonically_increasing_id()))

    def build_edge_expr(source: str, target: str, duels: str) -> str:
        return (
            f"named_struct('is_pool', {source == 'pool'}, 'id', {source}, "
            f"'to_pool', {target == 'pool'}, 'to_id', {target}, 'duels', {duels})"
        )

    edge_structs = split_players.join(splits, split_keys).selectExpr(f"""
        CASE WHEN losers = 1 THEN IF(lost, NULL, {build_edge_expr("loser", "player", "1L")})
             WHEN winners = 1 THEN IF(lost, {build_edge_expr("player", "winner", "1L")}, NULL)
             WHEN lost THEN {build_edge_expr("player", "pool", "winners")}
             ELSE {build_edge_expr("pool", "player", "losers")} END AS link
    """)
    edges = edge_structs.filter("link IS NOT NULL").select("link.*")
    return edges.groupBy(*_NODE_COLUMNS, *_TARGET_COLUMNS).agg(
        F.sum("duels").alias("duels")
    )
