"""Near-duplicate embedding detection using an exact range join with pivot-based partitioning.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned
to the cell of its nearest pivot (its home cell) and replicated to other cells where the triangle
inequality cannot rule out a neighbor. Cells are then joined independently. Pivot choice affects
cost but never the result: clustered vectors are replicated to few cells, while uniformly
distributed high-dimensional vectors are replicated to most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches
from gridmart.llm.expressions import content_hash
from gridmart.llm.frames import attach, stored, materialize_with_ids, split_into_tiles
from gridmart.llm.links import propagate_component_min, merge_labels

# Maximum number of values in the broadcast pivots. Past this limit, cells split into more tiles.
MAX_PIVOT_VALUES = 4_000_000

# Margin added to bounds; much larger than the floating-point error of a distance.
_TOLERANCE = 1e-6

_ROW_BATCH_SIZE = 128


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    cell_size: int = 2048,
    tile_size: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` is the number of direct neighbors, ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true if that id is the row's ``vec_id``.

    Vectors that are null, empty, zero, or contain a null or non-finite element have no links, and
    vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    embedding = F.col("embedding")
    embedding_hash = F.when(
        _is_finite_nonzero(embedding), content_hash(embedding.cast("string"))
    )
    hashed = vectors.select("vec_id", "embedding", embedding_hash.alias("address"))
    by_embedding = hashed.filter("address IS NOT NULL").groupBy("address", "embedding")
    nodes = materialize_with_ids(
        by_embedding.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("component_id")
        ),
        "node",
    )

    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    members = stored(
        _assign_nodes_to_cells(nodes, _sample_pivots(nodes, cell_size, radius), radius)
    )
    tiling_cols = {
        "is_probe": ~F.col("in_core"),
        "is_target": F.col("at_home"),
        "load": F.lit(1),
    }
    tiled = split_into_tiles(members.withColumns(tiling_cols), tile_size)
    tiled_vectors = tiled.join(nodes.select("node", "copies", "embedding"), "node")
    schema = "node long, root long, partners long"
    tile_matches = tiled_vectors.groupBy("cell", "tile").applyInArrow(
        _make_tile_joiner(min_cosine), schema
    )
    matches = stored(tile_matches.union(_link_core_members(members, nodes)))

    links = matches.filter("node <> root").select("node", "root")
    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = propagate_component_min(nodes, links, "component_id").join(
        neighbor_counts, "node", "left"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    node_results = stored(
        components.select("address", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return attach(hashed, node_results, "address", "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check for a finite, nonzero vector. Spark orders NaN above inf, so ``< inf`` rejects both."""
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _sample_pivots(
    nodes: DataFrame, cell_size: int, radius: float
) -> dict[int, np.ndarray]:
    """Sample unit pivots per dimension, over ``radius`` apart to avoid splitting dense clusters."""
    count, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    max_pivots = min(-(-count // cell_size), MAX_PIVOT_VALUES // (max_dim or 1))
    candidates = nodes.filter(
        F.pmod(F.xxhash64("address"), F.lit(count + 1)) < 2 * max_pivots + 16
    )
    sample = (
        candidates.orderBy("address").limit(max_pivots).select("embedding").toArrow()
    )
    pivots = {}
    for dim, rows in _group_by_dimension(sample):
        unit_vectors = _l2_normalize(_to_scaled_matrix(rows["embedding"]))
        is_pivot = np.ones(len(unit_vectors), bool)
        for index in range(len(unit_vectors)):
            if is_pivot[index]:
                distances = _cosine_to_euclidean(
                    unit_vectors[index + 1 :] @ unit_vectors[index]
                )
                is_pivot[index + 1 :] &= distances > radius + _TOLERANCE
        pivots[dim] = unit_vectors[is_pivot]
    return pivots


def _assign_nodes_to_cells(
    nodes: DataFrame, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Assign each node to its home cell (``at_home``) and replicate it to candidate cells.

    Nodes within half the radius of their pivot are flagged ``in_core``. All pairs in a core are
    guaranteed to be linked, which avoids pairwise comparisons within large, dense clusters.
    """
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            for dim, rows in _group_by_dimension(batch):
                dim_pivots = broadcast_pivots.value.get(dim, np.eye(1, dim))
                ids = rows["node"].to_numpy()
                unit_vectors = _l2_normalize(_to_scaled_matrix(rows["embedding"]))
                for start in range(0, len(ids), _ROW_BATCH_SIZE):
                    chunk = slice(start, start + _ROW_BATCH_SIZE)
                    row_idx, cells, is_home, in_core = _find_vector_cells(
                        unit_vectors[chunk], dim_pivots, radius
                    )
                    columns = [
                        ids[chunk][row_idx],
                        (dim << 32) + cells,
                        is_home,
                        in_core,
                    ]
                    yield pa.record_batch(
                        columns, names=["node", "cell", "at_home", "in_core"]
                    )

    schema = "node long, cell long, at_home boolean, in_core boolean"
    return nodes.select("node", "embedding").mapInArrow(assign_cells, schema)


def _find_vector_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return cell assignments as parallel arrays: vector index, cell, home flag and core flag."""
    distances = _cosine_to_euclidean(unit_vectors @ pivots.T)
    home_cells = distances.argmin(axis=1)[:, None]
    home_distances = distances.min(axis=1)[:, None]
    cells = np.arange(len(pivots))

    # For x with home pivot h and a neighbor y with home pivot p:
    # d(x, p) <= r + d(y, p) <= r + d(y, h) <= 2r + d(x, h).
    is_candidate = distances <= home_distances + 2 * radius + _TOLERANCE
    # y also lies across the hyperplane bisecting the pivots, so that plane must be within r of x.
    pivot_distances = _cosine_to_euclidean(pivots[home_cells[:, 0]] @ pivots.T)
    is_candidate &= (
        distances**2 - home_distances**2 <= 2 * pivot_distances * radius + _TOLERANCE
    )
    # Replicate in only one direction per pair of cells, chosen by parity to balance the load.
    is_destination = (home_cells < cells) == ((home_cells + cells) % 2 == 0)

    row_idx, cell_idx = np.nonzero(
        (is_candidate & is_destination) | (home_cells == cells)
    )
    is_home = home_cells[row_idx, 0] == cell_idx
    return (
        row_idx,
        cell_idx,
        is_home,
        is_home & (home_distances[row_idx, 0] < radius / 2 - _TOLERANCE),
    )


def _link_core_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    core_members = (
        members.filter("in_core").join(nodes, "node").select("cell", "node", "copies")
    )
    totals = core_members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return attach(core_members, totals, "cell", "node").selectExpr(
        "node", "root", "total - copies"
    )


def _make_tile_joiner(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Build a tile join returning each node's neighbor count (``partners``) and component ``root``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_home = tile["at_home"].to_numpy()
        in_core = tile["in_core"].to_numpy()
        probes, targets = (
            np.flatnonzero(tile[r].to_numpy()) for r in ("is_probe", "is_target")
        )
        neighbor_counts = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        for probe, neighbors in _iter_links(
            _to_scaled_matrix(tile["embedding"]), probes, targets, min_cosine
        ):
            if is_home[probe]:
                # Pairs of home-cell probes are compared twice; count only from the lower node id.
                neighbors = neighbors[
                    in_core[neighbors] | (nodes[neighbors] > nodes[probe])
                ]
            neighbor_counts[probe] += copies[neighbors].sum()
            neighbor_counts[neighbors] += copies[probe]
            merge_labels(labels, probe, neighbors)
        result = pa.table(
            {"node": nodes, "root": nodes[labels], "partners": neighbor_counts}
        )
        return result.filter(neighbor_counts > 0)

    return join_tile


def _iter_links(
    vectors: np.ndarray, probes: np.ndarray, targets: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(probe, matching targets)`` for each probe that has candidate matches."""
    unit_vectors = _l2_normalize(vectors)
    squared_norms = (vectors * vectors).sum(axis=1)
    target_matrix = np.ascontiguousarray(unit_vectors[targets].T)
    for start in range(0, len(probes), _ROW_BATCH_SIZE):
        probe_batch = probes[start : start + _ROW_BATCH_SIZE]
        cosines = unit_vectors[probe_batch] @ target_matrix
        for row in np.flatnonzero(
            cosines.max(axis=1, initial=-np.inf) >= min_cosine - _TOLERANCE
        ):
            probe, cosine = probe_batch[row], cosines[row]
            # Matmul rounding varies by position, so recompute borderline values deterministically.
            is_borderline = np.abs(cosine - min_cosine) <= _TOLERANCE
            dots = (vectors[targets[is_borderline]] * vectors[probe]).sum(axis=1)
            cosine[is_borderline] = dots / np.sqrt(
                squared_norms[targets[is_borderline]] * squared_norms[probe]
            )
            yield probe, targets[cosine >= min_cosine]


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["embedding"])
    for dim in pc.unique(dims).to_pylist():
        yield dim, rows.filter(pc.equal(dims, dim))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares can't overflow."""
    values, _ = arrays.flatten_lists(vectors)
    matrix = values.to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
