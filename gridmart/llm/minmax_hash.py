"""Near-duplicate detection using min-max hash LSH, verified against full shingle sets.

Min-max hashing (Ji et al., 2013) keeps the minimum and maximum shingle hash per permutation.
Two sets match on either value with probability equal to their Jaccard similarity, so a signature
needs half as many permutations as MinHash, and the estimate has slightly lower variance.

Candidate pairs are never materialized. Each text is first compared with one bucket leader, which
resolves even very large duplicate groups in linear time. The remainder is compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches
from gridmart.llm.expressions import content_hash, text_or_empty
from gridmart.llm.frames import (
    attach,
    private,
    stored,
    materialize_with_ids,
    split_into_tiles,
)
from gridmart.llm.links import propagate_component_min, merge_labels
from gridmart.session import overriding

# Permute long texts in batches of this many shingles so each batch fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 2048

# Fixed cost added to each text's shingle count, which caps the number of short texts per tile.
_PER_TEXT_OVERHEAD = 256

Count = np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability at most
    ``(1 - s ** band_size) ** bands``: with the defaults, 2e-5 at 75% and 1e-7 at 80%.
    The defaults would miss over a quarter of the pairs at 50%, so use ``at`` for other thresholds.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.bands % 2 or not 0 < self.percent <= 100:
            raise ValueError("bands must be even, and percent between 1 and 100")

    @classmethod
    def at(
        cls, percent: int, miss_rate: float = 2e-5, max_bands: int = 64
    ) -> SimilarityConfig:
        """Return the most selective config that stays within ``miss_rate`` at the threshold.

        ``max_bands`` can be exceeded only when the band size is 1, as low thresholds require.
        """
        if not 0 < percent <= 100 or not 0 < miss_rate < 1:
            raise ValueError(
                "percent must be between 1 and 100, and the miss rate a probability"
            )
        for band_size in range(cls.band_size, 0, -1):
            band_miss_prob = 1 - (percent / 100) ** band_size
            bands = (
                2 * math.ceil(math.log(miss_rate, band_miss_prob) / 2)
                if band_miss_prob
                else 2
            )
            if bands <= max_bands:
                break
        return cls(percent, bands=bands, band_size=band_size)

    def holds(self, intersection_size: Count, union_size: Count) -> Count:
        return 100 * intersection_size >= self.percent * union_size


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are compared on their distinct shingles after ASCII lowercasing; a text shorter than
    the shingle width forms a single shingle. ``component_id`` is the minimum ID in the document's
    connected component, and ``kept`` is true when that is the document's own ID. Null texts and
    texts without words match nothing. Null IDs match as usual, but are used as the component ID
    only if the group has no other ID. Duplicate rows get the same result. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, config).select(
        "doc_id",
        "n_shingles",
        F.col("head.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("head.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the minimum ID is kept. Ties are broken by text hash, then by row hash.
    """
    key_col = private("key")
    canonical_keys = (
        _assign_duplicate_groups(docs, config)
        .select(F.col("head").alias(key_col))
        .distinct()
    )
    keyed = docs.withColumn(
        key_col, _dedup_sort_key(F.col("doc_id"), content_hash(text_or_empty()))
    )
    candidates = keyed.join(canonical_keys, key_col, "left_semi").select(
        key_col, F.struct("*").alias("row")
    )
    deduped = candidates.groupBy(key_col).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduped.select("row.*").drop(key_col)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(
            arrays.pair_hash(ngram_hashes[-1][:-1], word_hashes[shift:])
        )
    for start, end in pairwise(words.bounds.tolist()):
        shift = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[shift][start : end - shift])
        yield shingles[arrays.mark_run_starts(shingles)]


def compute_min_max_signatures(
    shingle_sets: list[np.ndarray], permutations: int
) -> np.ndarray:
    """Return one signature row per set: the per-permutation minima followed by the maxima."""
    seeds = arrays.mix64(np.arange(1, permutations + 1, dtype=np.uint64))[:, None]
    multipliers = seeds.astype(np.uint32) | 1
    offsets = (seeds >> 32).astype(np.uint32)
    minima = np.full(
        (len(shingle_sets), permutations), np.iinfo(np.uint32).max, np.uint32
    )
    maxima = np.zeros_like(minima)
    for shingles, min_hashes, max_hashes in zip(shingle_sets, minima, maxima):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return np.hstack([minima, maxima])


def _dedup_sort_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a sort key that orders documents by ID (nulls last), then by content hash."""
    id_is_null = doc_id.isNull().alias("no_id")
    return F.struct(id_is_null, doc_id.alias("doc_id"), text_hash.alias("address"))


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Label each document with ``head``, the minimum ``_dedup_sort_key`` in its group."""
    texts = docs.select(
        "doc_id",
        content_hash(text_or_empty()).alias("address"),
        text_or_empty().alias("text"),
    )
    sort_key = _dedup_sort_key(F.col("doc_id"), F.col("address"))
    bucketed = _materialize_in_chunks(_compute_band_buckets(texts, config))
    by_content = bucketed.filter("n_shingles > 0").groupBy(
        "address", "n_shingles", "buckets"
    )
    nodes = materialize_with_ids(by_content.agg(F.min(sort_key).alias("head")), "node")

    members = _find_shared_buckets(nodes)
    shingle_sets = _get_node_shingle_sets(
        nodes.join(members.select("node").distinct(), "node"), texts, config
    )
    leader_links = _match_to_leaders(members, shingle_sets, config)
    links = stored(
        leader_links.union(
            _find_remaining_links(members, leader_links, shingle_sets, config)
        )
    )

    canonical_keys = stored(
        propagate_component_min(nodes, links, "head").select("address", "head")
    )
    labeled = attach(
        bucketed.drop("buckets"), canonical_keys, "address", "doc_id", "left"
    )
    return labeled.withColumn("head", F.coalesce("head", sort_key))


def _materialize_in_chunks(df: DataFrame) -> DataFrame:
    """Materialize with chunk-sized Arrow batches to limit buffering in the JVM and in Python."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(arrays.CHUNK_BYTES)}
    with overriding(df.sparkSession, settings):
        return stored(df)


def _compute_band_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with its distinct shingle count and one LSH bucket per band.

    A permutation's minimum and maximum go to different bands, so a band's values are independent.
    """
    bands, band_size = config.bands, config.band_size

    def compute_buckets(batches: Batches) -> Batches:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = list(iter_shingle_sets(chunk["text"], config.shingle_words))
            signatures = compute_min_max_signatures(
                shingle_sets, bands * band_size // 2
            )
            buckets = arrays.mix64(np.arange(1, bands + 1, dtype=np.uint64))
            for band_row in range(band_size):
                buckets = arrays.pair_hash(buckets, signatures[:, band_row::band_size])
            offsets = np.arange(len(shingle_sets) + 1) * bands
            bucket_lists = pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingle_sets))
            )
            yield with_counts.append_column("buckets", bucket_lists)

    new_fields = [
        StructField("n_shingles", LongType()),
        StructField("buckets", ArrayType(LongType())),
    ]
    return texts.mapInArrow(
        compute_buckets, StructType([*texts.drop("text").schema, *new_fields])
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``leader`` for each member of a bucket with multiple nodes.

    The leader is the most central member: the one whose shared buckets have the largest total size.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    members = stored(attach(entries, bucket_sizes, "bucket", "node"))
    scored = members.join(
        members.groupBy("node").agg(F.sum("crowd").alias("met")), "node"
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(F.struct("met", "node")).alias("leader")
    )
    return stored(attach(members.drop("crowd"), leaders, "bucket", "node"))


def _get_node_shingle_sets(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each node's full shingle set from one representative document."""

    def compute_shingles(batches: Batches) -> Batches:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = list(iter_shingle_sets(chunk["text"], config.shingle_words))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            values = np.concatenate(shingle_sets).view(np.int64)
            shingle_lists = pa.ListArray.from_arrays(
                arrays.sizes_to_bounds(sizes), values
            )
            yield pa.record_batch(
                {"node": chunk["node"], "size": sizes, "shingles": shingle_lists}
            )

    keyed = texts.select(
        _dedup_sort_key(F.col("doc_id"), F.col("address")).alias("head"), "text"
    )
    node_texts = keyed.join(nodes.select("head", "node"), "head").dropDuplicates(
        ["head"]
    )
    schema = "node long, size long, shingles array<long>"
    return _materialize_in_chunks(
        node_texts.select("node", "text").mapInArrow(compute_shingles, schema)
    )


def _match_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with its top-ranked leader (``hub``) if they meet the Jaccard threshold."""
    top_leaders = (
        members.groupBy("node")
        .agg(F.max("leader")["node"].alias("hub"))
        .filter("node <> hub")
    )
    hub_sets = shingle_sets.toDF("hub", "hub_size", "hub_shingles")
    pairs = attach(top_leaders, hub_sets, "hub", "node").join(shingle_sets, "node")
    n_shared = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    is_similar = config.holds(n_shared, F.col("size") + F.col("hub_size") - n_shared)
    return stored(pairs.filter(is_similar).select("node", "hub"))


def _find_remaining_links(
    members: DataFrame,
    leader_links: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Link similar nodes that share a bucket but are not already linked to the same hub.

    Unresolved buckets with the same leader form a cell. Nodes matched to that leader are already
    connected, so only the remaining nodes probe the cell.
    """
    assigned = members.join(leader_links, "node", "left").select(
        "bucket",
        "node",
        F.col("leader.node").alias("cell"),
        F.coalesce("hub", "node").alias("hub"),
    )
    is_probe = F.col("hub") != F.col("cell")
    unresolved_buckets = assigned.filter(is_probe).select("bucket").distinct()
    cells = stored(
        attach(assigned, unresolved_buckets, "bucket", "node").drop("bucket").distinct()
    )

    tile_cols = {
        "is_probe": is_probe,
        "is_target": F.lit(True),
        "load": F.col("size") + _PER_TEXT_OVERHEAD,
    }
    candidates = stored(
        _prune_candidates(cells, shingle_sets, config).withColumns(tile_cols)
    )
    tiled = split_into_tiles(candidates, config.tile_shingles).join(
        shingle_sets.drop("size"), "node"
    )
    return tiled.groupBy("cell", "tile").applyInArrow(
        _make_tile_linker(config), "a long, b long"
    )


def _prune_candidates(
    cells: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop candidates that have too many unshared shingles to reach the similarity threshold.

    This never drops a true match, and it empties large buckets of texts that only share boilerplate.
    """
    candidate_sets = shingle_sets.join(cells.select("node").distinct(), "node")
    by_shingle = candidate_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    unshared_counts = unshared.groupBy("node").agg(F.count("*").alias("own"))
    max_shared = F.col("size") - F.coalesce("own", F.lit(0))
    eligible = candidate_sets.join(unshared_counts, "node", "left").filter(
        config.holds(max_shared, F.col("size"))
    )
    return cells.join(eligible.select("node", "size"), "node")


def _make_tile_linker(config: SimilarityConfig) -> Callable[[pa.Table], pa.Table]:
    """Build a function that matches a tile's probes to its targets and returns a spanning forest."""

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sizes = tile["size"].to_numpy()
        is_target = tile["is_target"].to_numpy()
        shingles, offsets = arrays.flatten_lists(tile["shingles"])
        encoded = shingles.dictionary_encode()
        codes = encoded.indices.to_numpy()
        targets = np.flatnonzero(is_target)
        target_codes = codes[np.repeat(is_target, sizes)].astype(np.intp)
        target_starts = arrays.sizes_to_bounds(sizes[targets])[:-1]

        _, roots, hub_indices = np.unique(
            tile["hub"].to_numpy(), return_index=True, return_inverse=True
        )
        labels = roots[hub_indices]
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            if (labels[targets] == labels[probe]).all():
                continue
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = 1
            n_shared = np.add.reduceat(
                in_probe[target_codes], target_starts, dtype=np.int64
            )
            in_probe[probe_codes] = 0
            is_similar = config.holds(
                n_shared, sizes[probe] + sizes[targets] - n_shared
            )
            merge_labels(labels, probe, targets[is_similar])
        merged_roots = roots[labels[roots] != roots]
        return pa.table({"a": nodes[merged_roots], "b": nodes[labels[merged_roots]]})

    return link_tile
