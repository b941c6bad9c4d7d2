"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import materialize

# Number of edges a task contracts at a time, regardless of partition size.
CHUNK_EDGES = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in ``edges`` (two bigint columns) with its ``component``'s leader node.

    Each iteration assigns every node a leader, the highest-priority node reachable within its task,
    and rewrites the edges to connect those leaders. Priorities are rehashed each time, so even a
    long chain shrinks by a constant factor per iteration, and total work is linear in the edge count.
    """
    remaining_edges = edges.toDF("a", "b")
    leader_mappings = []
    for seed in itertools.count():
        leaders = materialize(_assign_leaders(remaining_edges, seed, chunk_edges))
        leader_mappings.append(leaders)
        remaining_edges = materialize(_contract_edges(remaining_edges, leaders))
        if remaining_edges.isEmpty():
            break

    labels = leader_mappings.pop()
    while leader_mappings:
        joined = leader_mappings.pop().join(
            labels.toDF("leader", "final"), "leader", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels.toDF("node", "component")


def _assign_leaders(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Assign each node a leader. A node's edges share a partition unless it is split for skew."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    with_priorities = symmetric_edges.sortWithinPartitions("a").selectExpr(
        "a",
        "b",
        f"xxhash64({seed}, a) AS a_priority",
        f"xxhash64({seed}, b) AS b_priority",
    )
    candidates = with_priorities.mapInArrow(
        _make_local_leader_mapper(chunk_edges), "node long, leader long, priority long"
    )
    return candidates.groupBy("node").agg(
        F.max_by("leader", "priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = edges.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    return (
        relabeled.filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _make_local_leader_mapper(chunk_edges: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors need not import this package."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[a_priority, b_priority][first_indices]
        priority_order = np.argsort(priorities)
        left, right = np.argsort(priority_order)[endpoint_indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            endpoint_roots = root[left], root[right]
            np.maximum.at(
                root, np.minimum(*endpoint_roots), np.maximum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]

        leader_indices = priority_order[root]
        columns = [
            nodes[priority_order],
            nodes[leader_indices],
            priorities[leader_indices],
        ]
        return pa.RecordBatch.from_arrays(columns, names=["node", "leader", "priority"])

    def contract_partition(batches: Batches) -> Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                num_edges += chunk[-1].num_rows
                if num_edges >= chunk_edges:
                    yield contract_chunk(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition
