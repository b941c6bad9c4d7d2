"""Cluster confirmed duplicate pairs into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.frames import attach
from gridmart.operators.components import connected_components


def merge_labels(labels: np.ndarray, node: int, neighbors: np.ndarray) -> None:
    """Merge the components of ``node`` and its ``neighbors`` in place, using their minimum label.

    Emitting only these labels preserves the connectivity a task found, with one row per node
    rather than one per pair.
    """
    labels_to_merge = np.append(labels[neighbors], labels[node])
    if labels_to_merge.min() != labels_to_merge.max():
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def propagate_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Replace each node's ``value_col`` with the minimum non-null value in its connected component.

    ``nodes_df`` must be materialized and have a bigint ``node``. ``edges_df`` has two node columns.
    """
    components_df = connected_components(edges_df).join(
        nodes_df.select("node", value_col), "node"
    )
    component_min_df = components_df.groupBy("component").agg(
        F.min(value_col).alias("least")
    )
    node_min_df = attach(components_df, component_min_df, "component", "node").select(
        "node", "least"
    )
    joined_df = nodes_df.join(node_min_df, "node", "left")
    return joined_df.withColumn(value_col, F.coalesce("least", value_col)).drop("least")
