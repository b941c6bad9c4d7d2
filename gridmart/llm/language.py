"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and
are interleaved, with one bit per language in every slot, so the AND of an n-gram's slots is a
bitmask of the languages that contain it. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches
from gridmart.llm.expressions import text_or_empty
from gridmart.llm.frames import broadcast, private, stored

UNDETERMINED = "und"

# Maximum n-gram length in characters; the minimum is three.
MAX_NGRAM_LENGTH = 5

# An n-gram's three slot indices are bit fields of its 64-bit hash.
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)

_BOUNDARY = ord(" ")

# Smaller than the usual chunk size, since every letter produces several hashes.
_CHUNK_BYTES = 2_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters with one mask row per slot; ``languages`` is in descending training size."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled_df: DataFrame, min_share: float = 5e-6
) -> LanguageFilters:
    """Fit the Bloom filters on the ``text`` and ``lang`` columns, skipping null labels.

    A language's filter holds the n-grams with a relative frequency of at least ``min_share``. There
    are at most ``1 / min_share`` of those, so the filters don't saturate as the corpus grows. Any
    number of languages is supported; the model takes 2 MB per eight languages.
    """
    texts_df = labelled_df.filter("lang IS NOT NULL").select(
        "lang", text_or_empty().alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts_df = stored(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = tuple(
        row.lang for row in totals_df.orderBy(F.desc("total"), "lang").collect()
    )

    is_common = F.col("n") >= min_share * F.col("total")
    common_df = counts_df.join(F.broadcast(totals_df), "lang").filter(is_common)
    slots = F.array(
        *(F.shiftrightunsigned("gram", s).bitwiseAND(_SLOTS - 1) for s in _SHIFTS)
    )
    blocks_df = (
        common_df.select("lang", F.explode(slots).alias("slot"))
        .groupBy("lang", F.expr("slot div 64 AS block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )
    return _build_bit_sliced_filters(languages, blocks_df.toArrow())


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and the n-gram count ``n_grams``.

    Only ``text`` is used. The score, from 0 to 1, estimates the fraction of its n-grams that are
    common in the predicted language. Ties go to the language with more training text. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Duplicate rows get identical results.
    """
    filters_bc = broadcast(docs_df.sparkSession, filters)

    @F.arrow_udf("lang_pred string, score double, n_grams long")
    def predict(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(
            texts, lambda chunk: _predict(chunk, filters_bc.value), _CHUNK_BYTES
        )

    # Mark the UDF nondeterministic so filtering on its result doesn't make Spark evaluate it twice.
    prediction_col = private("verdict")
    scored_df = docs_df.withColumn(
        prediction_col, predict.asNondeterministic()(text_or_empty())
    )
    output_cols = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score", "n_grams")
    }
    return scored_df.withColumns(output_cols).drop(prediction_col)


def keep_known_languages(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows whose text contains letters and scores at least ``min_score``.

    If the model has no languages, the threshold is ignored and every text with letters is kept.
    """
    wrapped_df = docs_df.select("text", F.struct("*").alias("row"))
    is_known = F.col("score") >= (min_score if filters.languages else 0)
    scored_df = identify_languages(wrapped_df, filters)
    return scored_df.filter((F.col("n_grams") > 0) & is_known).select("row.*")


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in arrays.iter_text_chunks([lang_batch], _CHUNK_BYTES):
                tokenized = arrays.split_words(chunk["text"])
                ngram_hashes, word_indices = _hash_ngrams(tokenized.vocabulary)
                encoded = pa.array(ngram_hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices, np.bincount(tokenized.codes)[word_indices]
                )
                columns = [
                    pa.repeat(lang, len(counts)),
                    encoded.dictionary,
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])


def _build_bit_sliced_filters(
    languages: tuple[str, ...], blocks: pa.Table
) -> LanguageFilters:
    """Interleave per-language 64-slot blocks into bit-sliced Bloom filters."""
    masks = np.zeros((_SLOTS, -(-len(languages) // 8)), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, lang in enumerate(languages):
        lang_blocks = blocks.filter(pc.equal(blocks["lang"], lang))
        packed = np.zeros(_SLOTS // 64, "<i8")
        packed[lang_blocks["block"].to_numpy()] = lang_blocks["bits"].to_numpy()
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[:, index // 8] |= bits << (index % 8)
        fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios ** len(_SHIFTS))


def _predict(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    """Score texts by looking up distinct words, eight languages at a time, weighted by count."""
    tokenized = arrays.split_words(texts)
    ngram_hashes, word_indices = _hash_ngrams(tokenized.vocabulary)
    text_indices = tokenized.owners()

    def count_per_text(vocab_indices: np.ndarray) -> np.ndarray:
        counts_per_word = np.bincount(
            vocab_indices, minlength=len(tokenized.vocabulary)
        ).astype(np.float64)
        return np.bincount(text_indices, counts_per_word[tokenized.codes], len(texts))

    slots = [
        ((ngram_hashes >> shift) & (_SLOTS - 1)).astype(np.int32) for shift in _SHIFTS
    ]
    n_grams = count_per_text(word_indices)
    best_indices = np.zeros(len(texts), np.int64)
    best_scores = np.full(len(texts), -np.inf)
    for index, fp_rate in enumerate(filters.false_positive_rates):
        if index % 8 == 0:
            masks = np.bitwise_and.reduce(
                [filters.masks[slot, index // 8] for slot in slots]
            )
        hits = count_per_text(word_indices[masks & (1 << index % 8) > 0])
        scores = (hits / np.maximum(n_grams, 1) - fp_rate) / (1 - fp_rate)
        is_better = (scores > best_scores) & (n_grams > 0)
        best_indices[is_better], best_scores[is_better] = index + 1, scores[is_better]
    predicted_langs = pa.array([UNDETERMINED, *filters.languages]).take(best_indices)
    columns = [predicted_langs, best_scores.clip(0, 1), n_grams.astype(np.int64)]
    return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "n_grams"])


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every n-gram in ``words``.

    N-grams are extracted from lowercased runs of letters, padded with a boundary at each end.
    """
    padded_text = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    lowercase_map = np.full(code_points.max() + 1, _BOUNDARY, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if chr(code_point).isalpha():
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = lowercase_map[code_points]
    is_letter = code_points != _BOUNDARY
    position_to_word = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 1
    )

    hashes = arrays.mix64((code_points[:-1].astype(np.uint64) << 32) + code_points[1:])
    in_one_run = np.ones(len(hashes), bool)
    ngram_hashes, word_indices = [], []
    for size in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = arrays.pair_hash(hashes[:-1], code_points[size - 1 :])
        in_one_run = in_one_run[:-1] & is_letter[size - 2 : -1]
        ngram_hashes.append(hashes[in_one_run])
        word_indices.append(position_to_word[: len(hashes)][in_one_run])
    return np.concatenate(ngram_hashes), np.concatenate(word_indices)
