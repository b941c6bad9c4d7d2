"""Importance resampling to select documents similar to a target dataset (Xie et al., 2023).

The target and the corpus are each modeled as a bag of hashed n-grams. A document's weight is its
log-likelihood ratio of the target model to the corpus model. Adding Gumbel noise and taking the
top-k scores samples without replacement, in proportion to the likelihood ratio. Weights and scores
are fixed-point integers in thousandths of a nat, so sums do not depend on the order of addition.

N-grams are never materialized. The UTF-8 text is normalized with a byte translation table and
tokenized with ``bytes.split``. Each n-gram's CRC is then extended incrementally with the next word.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrays import BYTE_NORMALIZATION_TABLE, Batches
from gridmart.llm.expressions import seeded_random_ints, text_or_empty
from gridmart.llm.frames import broadcast, private, materialize_with_ids
from gridmart.operators.keys import add_row_numbers

UNITS_PER_NAT = 1000

# Texts longer than this are tokenized in chunks.
_SLICE_BYTES = 1 << 18

# The score histogram uses log-scale bins, each 0.5% wider than the last (under 18,000 in total).
_BINS_PER_LOG = 200


@dataclass(frozen=True)
class FeatureConfig:
    """Space-joined n-grams of up to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    def hashes(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield the text's n-gram hashes in batches of ``(n-gram length, CRCs)``."""
        last_hash_by_length: list[list[int]] = [[] for _ in range(self.longest)]
        for words in _iter_word_chunks(text.translate(BYTE_NORMALIZATION_TABLE)):
            suffixes = [b" " + word for word in words]
            hashes = list(map(crc32, words))
            yield 1, hashes
            for length in range(1, self.longest):
                prefix_hashes = last_hash_by_length[length] + hashes
                last_hash_by_length[length] = prefix_hashes[-1:]
                hashes = list(
                    map(
                        crc32,
                        suffixes[len(suffixes) + 1 - len(prefix_hashes) :],
                        prefix_hashes,
                    )
                )
                yield length + 1, hashes


@dataclass(frozen=True)
class ImportanceModel:
    """Fitted model. ``gains`` holds the per-bucket log ratio a feature adds to a document's weight."""

    features: FeatureConfig
    gains: np.ndarray


def count_features_by_bucket(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> Counter[int]:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, hashes in features.hashes(text.as_py()):
                    counts.update(map(operator.mod, hashes, repeat(features.buckets)))
        if counts:
            yield pa.record_batch({"bucket": list(counts), "n": list(counts.values())})

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    totals = (
        texts.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
    )
    return Counter(dict(totals.collect()))


def fit_importance(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> ImportanceModel:
    """Fit per-bucket log ratios of ``target`` to ``docs`` on all rows, including duplicates.

    Bucket counts use add-one smoothing, so either DataFrame may be empty.
    """

    def compute_smoothed_counts(df: DataFrame) -> list[float]:
        counts = count_features_by_bucket(df, features)
        return [counts[bucket] + 1.0 for bucket in range(features.buckets)]

    target_counts = compute_smoothed_counts(target)
    corpus_counts = compute_smoothed_counts(docs)
    target_total = sum(target_counts)
    corpus_total = sum(corpus_counts)
    ratios = (
        t * corpus_total / (c * target_total)
        for t, c in zip(target_counts, corpus_counts)
    )
    log_ratios = [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns; all are 0 for a null or empty text."""
    broadcast_model = broadcast(docs.sparkSession, model)
    output_cols = ("n_words", "n_features", "weight")

    @F.arrow_udf(", ".join(f"{name} long" for name in output_cols))
    def score_texts(texts: pa.Array) -> pa.Array:
        rows = [_score_text(text.as_py(), broadcast_model.value) for text in texts]
        return pa.array(rows, pa.struct(dict.fromkeys(output_cols, pa.int64())))

    # Mark the UDF nondeterministic so a filter on its output does not make Spark evaluate it twice.
    result_col = private("found")
    scored = docs.withColumn(
        result_col, score_texts.asNondeterministic()(text_or_empty().cast("binary"))
    )
    return scored.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def resample(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to every row and a 1-based ``rank`` to the sampled rows.

    Expects the output of ``add_importance_weights``. Samples ``percent`` of the documents with at
    least ``min_words`` words, rounded down; other rows are retained with a null rank. Ties are
    broken by ascending ``doc_id``, nulls last. Duplicate rows are separate candidates. The input is
    materialized once, so drop unneeded columns first. Only rows near or above the cutoff are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage to draw must be between 0 and 100")
    row_id_col = private("row_no")
    position_col = private("place")
    (random_int,) = seeded_random_ints(seed, 1)
    noise = F.floor(-UNITS_PER_NAT * F.ln(-F.ln((random_int + 0.5) / 2**32)))
    scored = materialize_with_ids(
        weighted_docs.withColumn("score", F.col("weight") + noise), row_id_col
    )

    is_eligible = F.col("n_words") >= min_words
    sample_size, cutoff = _compute_sample_cutoff(scored.filter(is_eligible), percent)
    is_candidate = (
        is_eligible & (F.col("score") >= cutoff) if sample_size else F.lit(False)
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_words", row_id_col]
    candidates = add_row_numbers(scored.filter(is_candidate), order, position_col)
    all_docs = candidates.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    rank = F.when(F.col(position_col) <= sample_size, F.col(position_col))
    return all_docs.withColumn("rank", rank).drop(row_id_col, position_col)


def _compute_sample_cutoff(
    eligible_docs: DataFrame, percent: int
) -> tuple[int, int | None]:
    """Return the sample size and a score cutoff that at least that many rows meet."""
    score_bin = F.floor(F.signum("score") * F.log1p(F.abs("score")) * _BINS_PER_LOG)
    bins = eligible_docs.groupBy(score_bin).agg(
        F.min("score").alias("lowest"), F.count("*").alias("n")
    )
    histogram = sorted(bins.select("lowest", "n").collect(), reverse=True)
    sample_size = remaining = percent * sum(n for _, n in histogram) // 100
    for min_score, n in histogram:
        if (remaining := remaining - n) <= 0:
            return sample_size, min_score
    return 0, None


def _score_text(text: bytes, model: ImportanceModel) -> tuple[int, int, int]:
    n_words = n_features = weight = 0
    for length, hashes in model.features.hashes(text):
        n_words += len(hashes) if length == 1 else 0
        n_features += len(hashes)
        buckets = np.fromiter(hashes, np.int64, len(hashes)) % model.features.buckets
        weight += int(model.gains[buckets].sum())
    return n_words, n_features, weight


def _iter_word_chunks(normalized_text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while (end := normalized_text.find(b" ", start + _SLICE_BYTES)) >= 0:
        yield normalized_text[start:end].split()
        start = end
    yield normalized_text[start:].split()
