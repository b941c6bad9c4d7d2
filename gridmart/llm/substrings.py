"""Substring deduplication: find repeated passages by prefix doubling and remove them.

A window of words can only repeat if both of its halves do, so only the first level counts every
window. Each later level pairs the previous level's repeated windows into candidates of twice the
length and counts those, until no candidates remain. A window's fingerprint (``names``) is a hash
of the fingerprints of its halves, so the texts are not needed after the first level.

Windows are counted in buckets whose number scales with the corpus. The bucket and the fingerprint
are independent hashes, so the collision rate is about 1 in 10**13 windows at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches
from gridmart.llm.expressions import (
    content_hash,
    let,
    text_or_empty,
    slices_outside_spans,
    words,
)
from gridmart.llm.frames import (
    attach,
    create_empty_df,
    private,
    stored,
    materialize_with_ids,
)
from gridmart.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    ShuffleNetwork,
    Windows,
    unpack_parcels,
)

# Target number of windows per bucket. A task also unpacks about this many at a time.
WINDOWS_PER_BUCKET = 750_000

# Estimate used to size the first level's buckets before the word count is known.
_BYTES_PER_WORD = 6

_REPEATED_WINDOWS_SCHEMA = (
    "text_no long, starts array<int>, names array<long>, n_windows long"
)


def remove_repeated_passages(
    docs_df: DataFrame,
    window_size: int = 35,
    min_initial_length: int = 8,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document. Repeats are detected on
    the original input. Adds these columns:

    - ``n_words``, ``n_removed``, and ``kept_text``: the remaining words, joined by single spaces;
    - ``removed_spans``: the removed word ranges, zero-based and end-exclusive;
    - ``longest_repeat``: the word count of the document's longest repeated passage, rounded down
      to ``window_size`` times a power of two unless the whole text is duplicated; 0 if nothing is
      removed.

    Counting starts at the smallest halving of ``window_size`` with at least ``min_initial_length``
    words. That setting, ``windows_per_bucket`` and the shuffle ``fan_out`` affect performance only,
    never the result. Duplicate rows count as repeats and have all their words removed, unless they
    are shorter than a window. Null and empty texts have no words.
    """
    if window_size < 1 or fan_out < 2:
        raise ValueError(
            "a window has at least one word, and the fan-out is at least 2"
        )
    deduplicated_df = docs_df.groupBy(
        content_hash(text_or_empty()).alias("address")
    ).agg(
        F.any_value(text_or_empty()).alias("text"),
        (F.count("*") > 1).alias("is_copied"),
    )
    texts_df = materialize_with_ids(
        deduplicated_df.withColumn("n_bytes", F.octet_length("text")), "text_no"
    )

    hash_col = private("address")
    repeats_col = private("found")
    levels = _run_prefix_doubling(
        texts_df, window_size, min_initial_length, windows_per_bucket, fan_out
    )
    repeats_df = _aggregate_repeats_by_text(docs_df.sparkSession, levels, window_size)
    affected_df = (
        texts_df.join(repeats_df, "text_no", "left")
        .filter("is_copied OR longest IS NOT NULL")
        .select(
            F.col("address").alias(hash_col), F.struct("is_copied", "spans", "longest")
        )
        .toDF(hash_col, repeats_col)
    )
    hashed_df = docs_df.withColumn(hash_col, content_hash(text_or_empty()))
    return _remove_spans(
        attach(hashed_df, affected_df, hash_col, "doc_id", "left").drop(hash_col),
        repeats_col,
        window_size,
    )


def _remove_spans(docs_df: DataFrame, repeats_col: str, window_size: int) -> DataFrame:
    words_col = private("words")
    kept_words_col = private("kept")
    n_words = F.size(words_col)
    repeats = F.col(repeats_col)
    is_full_duplicate = repeats["is_copied"] & (n_words >= window_size)
    full_span = F.array(F.struct(F.lit(0).alias("start"), n_words.alias("end")))
    spans = F.coalesce(
        F.when(is_full_duplicate, full_span), repeats["spans"], F.array()
    )
    longest_repeat = F.coalesce(
        F.when(is_full_duplicate, n_words), repeats["longest"], F.lit(0)
    )
    output_columns = {
        "n_words": n_words.cast("long"),
        "n_removed": (n_words - F.size(kept_words_col)).cast("long"),
        "kept_text": F.array_join(kept_words_col, " "),
    }
    return (
        docs_df.withColumn(words_col, words(text_or_empty()))
        .withColumns(
            {"removed_spans": spans, "longest_repeat": longest_repeat.cast("long")}
        )
        .withColumn(
            kept_words_col,
            F.flatten(slices_outside_spans(F.col(words_col), F.col("removed_spans"))),
        )
        .withColumns(output_columns)
        .drop(words_col, kept_words_col, repeats_col)
    )


def _aggregate_repeats_by_text(
    spark: SparkSession, levels: Iterator[tuple[int, DataFrame]], window_size: int
) -> DataFrame:
    """Return each text's repeated ``spans`` and the length of its ``longest`` repeated window."""
    levels_df = create_empty_df(spark, "text_no long, starts array<int>, length int")
    for length, repeated_df in levels:
        starts = F.col("starts") if length == window_size else F.lit(None)
        if length >= window_size:
            levels_df = levels_df.union(
                repeated_df.select("text_no", starts, F.lit(length))
            )
    return levels_df.groupBy("text_no").agg(
        F.max(_merge_windows_into_spans(F.col("starts"), window_size)).alias("spans"),
        F.max("length").alias("longest"),
    )


def _merge_windows_into_spans(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted ascending."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - prev_start > window_size, F.lit(True))

    def build_spans(offsets: Column) -> Column:
        return F.zip_with(
            F.filter(offsets, lambda start, i: has_gap(F.get(offsets, i - 1), start)),
            F.filter(offsets, lambda start, i: has_gap(start, F.get(offsets, i + 1))),
            lambda first, last: F.struct(
                first.alias("start"), (last + window_size).alias("end")
            ),
        )

    return let(starts, build_spans)


def _run_prefix_doubling(
    texts_df: DataFrame,
    window_size: int,
    min_initial_length: int,
    windows_per_bucket: int,
    fan_out: int,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and repeated windows by text, until no candidates remain."""
    lengths = _iter_window_lengths(window_size)
    initial_lengths = [next(lengths)]
    while initial_lengths[-1] < min(min_initial_length, window_size):
        initial_lengths.append(next(lengths))

    source_df = texts_df
    length = initial_lengths[-1]
    generate_candidates = _make_initial_window_generator(initial_lengths)
    estimated_windows = -(-_sum_column(texts_df, "n_bytes") // _BYTES_PER_WORD)
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    while estimated_windows:
        network = ShuffleNetwork.reaching(
            max(parallelism, -(-estimated_windows // windows_per_bucket)), fan_out
        )
        candidates_df = source_df.mapInArrow(
            _make_window_partitioner(generate_candidates, network), PARCEL_SCHEMA
        )
        repeated_df = network.delivered(candidates_df).applyInArrow(
            _make_repeat_counter(network, windows_per_bucket), PARCEL_SCHEMA
        )
        source_df = stored(
            network.delivered(repeated_df).applyInArrow(
                _group_windows_by_text, _REPEATED_WINDOWS_SCHEMA
            )
        )
        yield length, source_df
        prev_length, length = length, next(lengths)
        generate_candidates = _make_extended_window_generator(length - prev_length)
        estimated_windows = _sum_column(source_df, "n_windows")


def _iter_window_lengths(window_size: int) -> Iterator[int]:
    """Yield 1, ..., window_size / 2, window_size, 2 * window_size, ...

    Halving rounds up, so the halves of an odd-length window overlap by one word.
    """
    halvings = [window_size]
    while halvings[-1] > 1:
        halvings.append((halvings[-1] + 1) // 2)
    yield from reversed(halvings)
    while True:
        window_size *= 2
        yield window_size


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


# Maps a task's input batches to chunks of windows, each with a second hash used for bucketing.
_CandidateGenerator = Callable[[Batches], Iterator[tuple[Windows, np.ndarray]]]


def _make_initial_window_generator(lengths: list[int]) -> _CandidateGenerator:
    """Return a generator of all windows of ``lengths[-1]`` words.

    Fingerprints are built up from single-word hashes through the intermediate lengths.
    """

    def generate_candidates(batches: Batches) -> Iterator[tuple[Windows, np.ndarray]]:
        for chunk in arrays.iter_text_chunks(batches):
            chunk_words = arrays.split_words(chunk["text"])
            fingerprints = left = right = chunk_words.hashes()
            for prev_length, length in pairwise(lengths):
                left = fingerprints[: prev_length - length]
                right = fingerprints[length - prev_length :]
                fingerprints = arrays.pair_hash(left, right)
            row_indices = chunk_words.owners()[: len(fingerprints)]
            starts = np.arange(len(fingerprints)) - chunk_words.bounds[row_indices]
            in_bounds = starts + lengths[-1] <= np.diff(chunk_words.bounds)[row_indices]
            windows = Windows(
                chunk["text_no"].to_numpy()[row_indices], starts, fingerprints
            )
            yield windows.take(in_bounds), arrays.pair_hash(~right, left)[in_bounds]

    return generate_candidates


def _make_extended_window_generator(shift: int) -> _CandidateGenerator:
    """Return a generator that combines pairs of repeated windows starting ``shift`` words apart."""

    def generate_candidates(batches: Batches) -> Iterator[tuple[Windows, np.ndarray]]:
        for batch in batches:
            starts, bounds = arrays.flatten_lists(batch["starts"])
            fingerprints = batch["names"].flatten().to_numpy().view(np.uint64)
            row_indices = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            positions = (row_indices << 32) + starts.to_numpy()
            right_indices = np.searchsorted(positions, positions + shift).clip(
                max=len(positions) - 1
            )
            has_pair = positions[right_indices] == positions + shift
            left = fingerprints[has_pair]
            right = fingerprints[right_indices[has_pair]]
            text_nos = batch["text_no"].to_numpy()[row_indices[has_pair]]
            windows = Windows(
                text_nos, starts.to_numpy()[has_pair], arrays.pair_hash(left, right)
            )
            yield windows, arrays.pair_hash(~right, left)

    return generate_candidates


def _make_window_partitioner(
    generate_candidates: _CandidateGenerator, network: ShuffleNetwork
) -> Callable[[Batches], Batches]:
    """Return a function that hash-partitions windows into buckets, salting hot keys to avoid skew.

    Each chunk sends at most three occurrences of a window to its unsalted bucket; two are enough
    to detect the repeat there. With four or more, all but the first two go to one bucket salted by
    text number, where they are still detected as duplicates of each other.
    """

    def partition_windows(batches: Batches) -> Batches:
        for windows, bucket_hashes in generate_candidates(batches):
            sort_order = np.argsort(windows.names)
            bounds = arrays.find_run_bounds(windows.names[sort_order])
            run_lengths = np.diff(bounds)
            run_starts = np.repeat(bounds[:-1], run_lengths)
            needs_salt = np.repeat(run_lengths >= 4, run_lengths) & (
                np.arange(len(run_starts)) - run_starts >= 2
            )
            salted_indices = sort_order[needs_salt]
            salts = windows.text_nos[sort_order[run_starts[needs_salt]]]
            bucket_hashes[salted_indices] = arrays.pair_hash(
                bucket_hashes[salted_indices], salts.view(np.uint64)
            )
            source_hash = arrays.mix64(windows.text_nos[:1].view(np.uint64)).sum()
            yield network.send(windows, bucket_hashes, int(source_hash))

    return partition_windows


def _make_repeat_counter(
    network: ShuffleNetwork, batch_size: int
) -> Callable[[Batches], Batches]:
    """Return a function that finds a bucket's repeated windows and repartitions them by text.

    Only one window per fingerprint is retained between batches.
    """

    def filter_repeated(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Windows] = []
        for bucket, incoming, _ in unpack_parcels(parcels, batch_size):
            windows = Windows.joined([*seen, incoming])
            sort_order = np.argsort(windows.names)
            is_first = arrays.mark_run_starts(windows.names[sort_order])
            is_unique = is_first & np.append(is_first[1:], True)
            repeated = windows.take(np.sort(sort_order[~is_unique]))
            yield network.send(
                repeated, arrays.mix64(repeated.text_nos.view(np.uint64)), bucket
            )
            seen = [windows.take(sort_order[is_first])]

    return filter_repeated


def _group_windows_by_text(parcels: pa.Table) -> pa.Table:
    windows = Windows.joined(
        [batch.windows for batch in unpack_parcels(parcels.to_batches())]
    )
    windows = windows.take(np.lexsort((windows.starts, windows.text_nos)))
    text_nos, starts, fingerprints = windows.take(
        arrays.mark_run_starts(windows.text_nos, windows.starts)
    )
    bounds = arrays.find_run_bounds(text_nos)
    columns = {
        "text_no": text_nos[bounds[:-1]],
        "starts": pa.ListArray.from_arrays(bounds, starts.astype(np.int32)),
        "names": pa.ListArray.from_arrays(bounds, fingerprints.view(np.int64)),
        "n_windows": np.diff(bounds),
    }
    return pa.table(columns)
