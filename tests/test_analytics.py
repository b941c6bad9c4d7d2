"""Tests for analytics with no SQL equivalent, using brute-force references and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from gridmart.analytics.teammates import teammate_groups, teammate_ratings
from gridmart.analytics.win_model import predict_win_probabilities
from gridmart.operators.components import connected_components
from gridmart.session import overriding
from gridmart.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.made_up import LARGE_TABLE_CONF, race, result, make_source

RESULT_SCHEMA = (
    "race_id bigint, constructor_id bigint, driver_id bigint, position_order int"
)


def make_edge_case_results():
    """Build synthetic results with small and large teams, a cycle, ties, shared cars, extremes and nulls."""
    rng = random.Random(3)
    rows = [
        (race_id, team, team * 10 + rng.randrange(6), rng.randrange(1, 9))
        for race_id in range(12)
        for team in range(5)
        for _ in range(rng.choice([1, 2, 2, 3, 5]))
    ]
    rows += [(50, 7, driver, rng.randrange(25)) for driver in range(100, 140)]
    rows += [
        (51, 7, 200, -(2**31)),
        (51, 7, 201, 2**31 - 1),
        (52, 7, 201, 1),
        (52, 7, 200, 2),
    ]
    cycle_edges = [(400 + n, 400 + (n + 1) % 7) for n in range(7)]
    for race_id, driver_pair in enumerate([*cycle_edges, (400, 410)], start=70):
        rows += [
            (race_id, 7, driver, position)
            for position, driver in enumerate(driver_pair)
        ]
    rows += [
        (None, 1, 300, 1),
        (None, 1, 301, 2),
        (60, None, 302, 1),
        (60, None, 303, 2),
    ]
    return [
        *rows,
        (61, 1, None, 1),
        (61, 1, 304, None),
        (61, 1, -(2**62), 2),
        (62, 1, 305, 1),
    ]


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_teammate_groups_match_brute_force(spark):
    rows = [row for row in make_edge_case_results() if row[2] is not None]
    joinable_rows = [row for row in rows if None not in row[:2]]
    pairs = [
        (a[2], b[2])
        for a, b in itertools.combinations(joinable_rows, 2)
        if a[:2] == b[:2]
    ]
    groups = expected_components({row[2] for row in rows}, pairs)
    expected = sorted(
        (driver, min(group), len(group)) for driver, group in groups.items()
    )
    assert (
        collect_sorted_rows(
            teammate_groups(
                create_small_df(spark, make_edge_case_results(), RESULT_SCHEMA)
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs_with_small_chunks(spark):
    edges = [(node, node + 1) for node in range(600) if node != 400]
    edges += [(1000, spoke) for spoke in range(1001, 1300)] + [(2000, 2000)]
    with overriding(spark, LARGE_TABLE_CONF):
        edges_df = create_small_df(spark, edges, "a bigint, b bigint")
        labels = connected_components(edges_df, chunk_edges=50).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    expected = expected_components(set(itertools.chain(*edges)), edges)
    assert len(labels) == len(expected)
    assert all(
        nodes == expected[component] for component, nodes in nodes_by_component.items()
    )


def test_teammate_ratings_match_exact_pagerank_solution(spark):
    best_positions = {}
    for *entry_key, position in (
        row for row in make_edge_case_results() if None not in row
    ):
        best_positions[tuple(entry_key)] = min(
            position, best_positions.get(tuple(entry_key), position)
        )
    drivers = sorted({entry_key[2] for entry_key in best_positions})
    losses = np.zeros((len(drivers), len(drivers)))
    for loser, winner in itertools.permutations(best_positions, 2):
        if loser[:2] == winner[:2] and best_positions[loser] > best_positions[winner]:
            losses[drivers.index(loser[2]), drivers.index(winner[2])] += 1
    transition_matrix = np.where(losses.sum(axis=1, keepdims=True) > 0, losses, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    expected_ratings = np.linalg.solve(
        np.eye(len(drivers)) - 0.85 * transition_matrix.T, np.full(len(drivers), 0.15)
    )

    actual = collect_sorted_rows(
        teammate_ratings(
            create_small_df(spark, make_edge_case_results(), RESULT_SCHEMA)
        )
    )
    assert [row[:3] for row in actual] == list(
        zip(drivers, losses.sum(axis=0), losses.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(expected_ratings, rel=0.001)


@pytest.mark.parametrize("analysis", [teammate_groups, teammate_ratings])
def test_empty_input_returns_no_rows(spark, analysis):
    assert analysis(create_small_df(spark, [], RESULT_SCHEMA)).isEmpty()


@pytest.mark.parametrize("earlier_positions", [[], [2, 3], [1, 1], [1, 2]])
def test_edge_case_grid_positions_are_scored_with_any_training_data(
    spark, earlier_positions
):
    training_rows = [
        result(-n, race_id=2, finish_position=p)
        for n, p in enumerate(earlier_positions, 1)
    ]
    grid_positions = [None, 0, -1, 2**31 - 1]
    scoring_rows = [
        result(n, grid=grid, driver_id=None) for n, grid in enumerate(grid_positions)
    ]
    races = [race(1, race_date=None), race(2, season=2000)]
    predictions = collect_sorted_rows(
        predict_win_probabilities(
            make_source(spark, races=races, results=training_rows + scoring_rows)
        )
    )
    assert [row[0] for row in predictions] == [0, 1, 2, 3]
    assert all(0 < row[2] < 1 for row in predictions)


def test_results_are_scored_after_session_uses_observation(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}

    results = [
        result(
            10 * n + grid, race_id=n, driver_id=grid, grid=grid, finish_position=grid
        )
        for n in (1, 2)
        for grid in (1, 2)
    ]
    source = make_source(spark, races=[race(1, season=2010), race(2)], results=results)
    probabilities = dict(
        collect_sorted_rows(
            predict_win_probabilities(source), "result_id", "win_probability"
        )
    )
    assert (
        set(probabilities) == {21, 22}
        and 0 < probabilities[22] < 0.5 < probabilities[21] < 1
    )
