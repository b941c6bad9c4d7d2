"""Tests for near-duplicate embedding detection."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import range_join
from gridmart.llm.range_join import find_near_duplicate_vectors
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("dimensions, min_cosine", [(7, 0.9), (3, 0.995)])
def test_small_cell_and_tile_sizes_match_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(400, dimensions))
    cluster = random_vectors[0] + rng.normal(size=(200, dimensions)) * rng.uniform(
        0, 0.4, (200, 1)
    )
    vectors = np.vstack(
        [
            random_vectors,
            cluster,
            3 * random_vectors[:20],
            np.tile(random_vectors[1], (50, 1)),
        ]
    )
    pairs = brute_force.find_cosine_pairs(vectors, min_cosine)
    neighbor_counts = Counter(index for pair in pairs for index in pair)
    component_ids = brute_force.min_component_ids(range(len(vectors)), pairs)

    vectors_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        vectors_df, min_cosine, cell_size=25, tile_size=40
    )
    assert collect_sorted_by_id(result_df) == [
        (n, neighbor_counts[n], component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_clustered_vectors_are_assigned_only_to_nearest_cell():
    rng = np.random.default_rng(0)
    pivots = range_join._l2_normalize(rng.normal(size=(30, 64)))
    unit_vectors = range_join._l2_normalize(
        np.repeat(pivots, 10, axis=0) + 0.05 * rng.normal(size=(300, 64))
    )
    _, cells, is_primary, _ = range_join._find_vector_cells(
        unit_vectors, pivots, radius=math.sqrt(0.2)
    )
    assert is_primary.all() and cells.tolist() == np.repeat(np.arange(30), 10).tolist()


def test_edge_case_vectors_have_expected_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(10, [1.0, 0.0])] * 2,
        (11, [1e300, 1e299]),
        (12, [1e-300, 0.0]),
        (13, [1.0, 0.0, 0.0]),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [9.0, -3.0, -3.0, -1.0000001]),
        (None, [2.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    vectors_df = table(spark, EMBEDDING_SCHEMA, rows).withColumns(
        {"node": F.lit(1), "kept": F.lit("mine")}
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors_df)) == [
        (None, 0, None, True),
        (None, 4, 10, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(10, 4, 10, True)] * 2,
        (11, 4, 10, False),
        (12, 4, 10, False),
        (13, 0, 13, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )
