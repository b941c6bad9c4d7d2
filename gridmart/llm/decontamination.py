"""Benchmark decontamination of training text using winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Identical windows have
identical fingerprints, so there are no false negatives. Adjacent windows usually share a
fingerprint, so a text has far fewer fingerprints than windows.

Documents are joined to the benchmark's fingerprints. Each candidate match is then expanded into
its windows, which are verified by exact comparison. Fingerprints are stored with their surrounding
words, so full documents are read once and never shuffled, and a k-gram that is frequent on both
sides does not explode the join into document-item pairs.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import arrays
from gridmart.llm.expressions import (
    content_hash,
    let,
    text_or_empty,
    slices_outside_spans,
)
from gridmart.llm.frames import attach, broadcast, private, stored, materialize_with_ids

# A passage is a run of consecutive windows with the same width and fingerprint.
_PASSAGE_FIELDS = "fingerprint: bigint, width: int, start: int, words: array<string>"
_WINNOWED_SCHEMA = f"n_words long, passages array<struct<{_PASSAGE_FIELDS}>>"

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_WITH_LEADING_SEPARATORS = f"[{_SEPARATORS}]*+[^{_SEPARATORS}]++|[{_SEPARATORS}]++"

# Each fingerprint sets three bits in one 64-bit Bloom filter block. These shifts locate the bit
# fields that select the bits and the block. The highest bits of a minimum hash are mostly zero,
# so the fields start at the low end.
_BLOOM_BIT_SHIFTS = (0, 6, 12)
_BLOOM_BLOCK_SHIFT = 18


@dataclass(frozen=True)
class WinnowingConfig:
    """Parameters for benchmark overlap detection.

    Every overlap of ``window`` consecutive words is detected; shorter items must match in full.

    ``gram`` (words per k-gram) and ``sieve_blocks`` (number of 8-byte Bloom filter blocks) affect
    performance only. The Bloom filter prunes most fingerprints before the join and is the only
    data that is broadcast.
    """

    window: int = 10
    gram: int = 6
    sieve_blocks: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.gram, self.sieve_blocks) < 1:
            raise ValueError("window, gram and sieve_blocks must be positive")


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find each document's overlaps with a benchmark that has ``item_id`` and ``text`` columns.

    Returns one row per document, including duplicates, with only these columns:

    - ``doc_id`` and ``n_words``. Null and empty texts have no words, in either input.
    - ``hit_spans``: maximal word ranges covered by matching windows, zero-based and end-exclusive.
    - ``n_hit``: the number of words in those spans.
    - ``item_ids``: sorted, distinct ids of the matching items. Rows with the same id count as one
      item. Items with a null id contribute to the spans but are not listed.
    """
    scanned, matches, item_windows = _match_windows(docs, benchmark, winnowing)
    spans = F.coalesce("hit_spans", F.array())
    return scanned.join(
        _aggregate_hits_by_document(matches, item_windows), "row_no", "left"
    ).select(
        "doc_id",
        "n_words",
        _count_span_words(spans).alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Remove benchmark overlaps from ``text`` and add ``n_hit`` and ``item_ids`` columns.

    Each word matched by ``find_benchmark_overlaps`` is removed with its leading punctuation and
    whitespace. All other text is unchanged, and nulls stay null. To drop contaminated documents
    entirely, filter the result on ``n_hit = 0``.
    """
    hash_col = private("address")
    spans_col = private("spans")
    hashed_docs = docs.withColumn(hash_col, content_hash(text_or_empty()))
    texts = hashed_docs.select(F.col(hash_col).alias("doc_id"), "text")
    overlaps = (
        find_benchmark_overlaps(texts, benchmark, winnowing)
        .filter("n_hit > 0")
        .drop("n_words")
    )
    overlaps_by_hash = stored(
        overlaps.distinct().withColumnsRenamed(
            {"doc_id": hash_col, "hit_spans": spans_col}
        )
    )

    def remove_spans(words: Column) -> Column:
        return F.array_join(
            F.flatten(slices_outside_spans(words, F.col(spans_col))), ""
        )

    cleaned_text = let(
        F.regexp_extract_all("text", F.lit(_WORD_WITH_LEADING_SEPARATORS), 0),
        remove_spans,
    )
    output_cols = {
        "text": F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("text")),
        "n_hit": F.coalesce("n_hit", F.lit(0)),
        "item_ids": F.coalesce("item_ids", F.array()),
    }
    joined = attach(hashed_docs, overlaps_by_hash, hash_col, "doc_id", "left")
    return joined.withColumns(output_cols).drop(hash_col, spans_col)


def measure_benchmark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Measure contamination per benchmark item, to identify items still valid for evaluation.

    Adds ``n_words``, ``n_leaked`` (words covered by windows found in any document) and
    ``n_documents`` (documents containing such a window). All are 0 for null or empty text. Rows in
    both inputs are counted separately regardless of id. An empty corpus yields no leakage.
    """
    row_id_col = private("number")
    items = materialize_with_ids(benchmark, row_id_col)
    item_texts = items.select(F.col(row_id_col).alias("item_id"), "text")
    _, matches, item_windows = _match_windows(docs, item_texts, winnowing)
    matches = stored(matches.drop("window"))
    matched_window_ids = matches.select("window_no").distinct()
    leaked_windows = stored(
        attach(item_windows.drop("window"), matched_window_ids, "window_no", "item_id")
    )

    starts, ends = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    item_hits = _aggregate_hits_by_document(matches, leaked_windows).select(
        F.explode("item_ids").alias("item_id")
    )
    item_stats = (
        leaked_windows.groupBy("item_id")
        .agg(starts, ends)
        .join(item_hits.groupBy("item_id").count(), "item_id")
        .select(
            F.col("item_id").alias(row_id_col),
            _count_span_words(_merge_spans(F.col("start"), F.col("end"))).alias(
                "n_leaked"
            ),
            F.col("count").alias("n_documents"),
        )
    )
    count_cols = {name: F.zeroifnull(name) for name in ("n_leaked", "n_documents")}
    n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{_SEPARATORS}]+")).cast("long")
    with_word_counts = items.drop(*count_cols).withColumn("n_words", n_words)
    return (
        with_word_counts.join(item_stats, row_id_col, "left")
        .withColumns(count_cols)
        .drop(row_id_col)
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, winnowing: WinnowingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return documents keyed by ``row_no``, their matching windows, and all benchmark windows.

    Identical windows have the same ``window_no``.
    """
    passages = _winnow_column(text_or_empty(), winnowing)["passages"]
    item_passages = stored(benchmark.select("item_id", F.inline(passages)))
    item_windows = _expand_to_windows(item_passages, "item_id")
    distinct_windows = materialize_with_ids(
        item_windows.select("window").distinct(), "window_no"
    )

    widths = [row.width for row in item_passages.select("width").distinct().collect()]
    bloom_filter = broadcast(
        docs.sparkSession, _build_bloom_filter(item_passages, winnowing.sieve_blocks)
    )
    winnowed = docs.select(
        "doc_id",
        _winnow_column(text_or_empty(), winnowing, widths, bloom_filter).alias("scan"),
    )
    scanned = materialize_with_ids(winnowed.select("doc_id", "scan.*"), "row_no")

    candidates = scanned.select("row_no", F.inline("passages"))
    hits = attach(
        candidates,
        item_passages.select("fingerprint").distinct(),
        "fingerprint",
        "row_no",
    )
    matches = attach(
        stored(_expand_to_windows(hits, "row_no")), distinct_windows, "window", "row_no"
    )
    return scanned, matches, attach(item_windows, distinct_windows, "window", "item_id")


def _count_span_words(spans: Column) -> Column:
    total = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return total.cast("long")


def _expand_to_windows(passages: DataFrame, id_col: str) -> DataFrame:
    """Explode passages into one row per ``window``, with ``start`` and ``end`` word offsets."""
    words, width = F.col("words"), F.col("width")
    window_texts = F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1),
        lambda start: F.array_join(F.slice(words, start, width), " "),
    )
    exploded = passages.select(
        id_col, "start", "width", F.posexplode(window_texts).alias("step", "window")
    )
    return exploded.selectExpr(
        id_col, "window", "start + step AS start", "start + step + width AS end"
    )


def _aggregate_hits_by_document(
    matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Aggregate matching windows into ``hit_spans`` and ``item_ids`` per ``row_no``.

    Item ids are collected once per distinct set of windows, however many documents share that set.
    """
    doc_hits = matches.groupBy("row_no").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
        F.sort_array(F.collect_set("window_no")).alias("window_nos"),
    )
    keyed_hits = stored(
        doc_hits.withColumn("quote", content_hash(F.to_json("window_nos")))
    )
    window_sets = keyed_hits.select(
        "quote", F.explode("window_nos").alias("window_no")
    ).distinct()
    item_matches = attach(
        window_sets, item_windows.select("window_no", "item_id"), "window_no", "quote"
    )
    items_by_set = item_matches.groupBy("quote").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    spans = _merge_spans(F.col("starts"), F.col("ends")).alias("hit_spans")
    return attach(
        keyed_hits.select("row_no", "quote", spans), items_by_set, "quote", "row_no"
    ).drop("quote")


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(F.get(starts, index) > F.get(ends, index - 1), F.lit(True))

    return F.zip_with(
        F.filter(starts, lambda _, index: has_gap_before(index)),
        F.filter(ends, lambda _, index: has_gap_before(index + 1)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _build_bloom_filter(passages: DataFrame, n_blocks: int) -> np.ndarray:
    block = F.shiftrightunsigned("fingerprint", _BLOOM_BLOCK_SHIFT) % n_blocks
    mask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    block_masks = (
        passages.groupBy(block.alias("block"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _bloom_might_contain(
    bloom_filter: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    blocks = bloom_filter[
        (fingerprints >> _BLOOM_BLOCK_SHIFT).view(np.int64) % len(bloom_filter)
    ]
    shifted = (blocks >> ((fingerprints >> shift) & 63) for shift in _BLOOM_BIT_SHIFTS)
    return reduce(np.bitwise_and, shifted) & 1 == 1


def _winnow_column(
    text: Column,
    winnowing: WinnowingConfig,
    widths: Sequence[int] = (),
    bloom_filter: Broadcast[np.ndarray] | None = None,
) -> Column:
    """Fingerprint a text column, returning a struct of ``n_words`` and ``passages``.

    With a Bloom filter, each text is treated as a document: it is winnowed at each of the benchmark
    ``widths``, keeping only passages that pass the filter. Without one, each text is treated as a
    benchmark item and winnowed at a single width: the window size, capped at its word count.
    """

    @F.arrow_udf(_WINNOWED_SCHEMA)
    def winnow(texts: pa.Array) -> pa.Array:
        blocks = None if bloom_filter is None else bloom_filter.value
        return arrays.map_in_chunks(
            texts, partial(_winnow_batch, winnowing, widths, blocks)
        )

    return winnow(text)


def _winnow_batch(
    winnowing: WinnowingConfig,
    widths: Sequence[int],
    bloom_filter: np.ndarray | None,
    texts: pa.Array,
) -> pa.StructArray:
    encoded = arrays.split_normalized_words(texts)
    hashes = encoded.hashes()
    text_ids = encoded.owners()
    n_words = np.diff(encoded.bounds)
    text_widths = n_words.clip(1, winnowing.window)

    results = [np.empty((4, 0), np.int64)]
    for width in np.unique(text_widths) if bloom_filter is None else widths:
        fingerprints, starts, sizes = _compute_fingerprints(
            hashes, text_ids, width, min(winnowing.gram, width)
        )
        mask = (
            text_widths[text_ids[starts]] == width
            if bloom_filter is None
            else _bloom_might_contain(bloom_filter, fingerprints)
        )
        columns = (
            starts,
            sizes,
            fingerprints.view(np.int64),
            np.full(len(starts), width),
        )
        results.append(np.stack([column[mask] for column in columns]))
    results = np.concatenate(results, axis=1)
    starts, sizes, fingerprints, width = results[
        :, np.argsort(results[0], kind="stable")
    ]

    words = encoded.vocabulary.take(
        encoded.codes[arrays.concat_ranges(starts, sizes)]
    ).cast(pa.string())
    fields = {
        "fingerprint": fingerprints,
        "width": width.astype(np.int32),
        "start": (starts - encoded.bounds[text_ids[starts]]).astype(np.int32),
        "words": pa.ListArray.from_arrays(arrays.sizes_to_bounds(sizes), words),
    }
    passages = pa.record_batch(fields).to_struct_array()
    passages_by_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, encoded.bounds), passages
    )
    return pa.record_batch(
        {"n_words": n_words, "passages": passages_by_text}
    ).to_struct_array()


def _compute_fingerprints(
    hashes: np.ndarray, text_ids: np.ndarray, width: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint, start offset and word count of each passage in concatenated texts."""
    gram_hashes = reduce(arrays.pair_hash, _get_shifted_slices(hashes, gram_size))
    min_hashes = reduce(
        np.minimum, _get_shifted_slices(gram_hashes, width - gram_size + 1)
    )
    window_starts = np.flatnonzero(text_ids[: len(min_hashes)] == text_ids[width - 1 :])
    bounds = arrays.find_run_bounds(min_hashes[window_starts], text_ids[window_starts])
    passage_starts = window_starts[bounds[:-1]]
    return min_hashes[passage_starts], passage_starts, np.diff(bounds) + width - 1


def _get_shifted_slices(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return ``width`` slices, where slice ``i`` holds element ``i`` of every sliding window."""
    n_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + n_windows] for offset in range(width)]
