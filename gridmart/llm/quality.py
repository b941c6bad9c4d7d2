"""Quality filtering by surface rules and a hashed n-gram likelihood ratio, in built-in functions.

Token unigrams and bigrams are hashed into a fixed number of buckets (Xie et al., 2023). Their
counts in trusted documents and in the whole corpus give two multinomials. A document's score is the
log-likelihood ratio between the two per n-gram: near zero or above for text like the trusted kind,
and well below for text made of what only the raw corpus has.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    zip_with_next,
    words,
)
from gridmart.llm.frames import private

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"

# A token is a run of letters and digits, or a run of other visible characters. Case is kept.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Log ratios are whole millionths, so that sums are exact and verdicts never depend on rounding.
_LOG_RATIO_SCALE = 1_000_000


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, buckets: int = 10_000
) -> list[int]:
    """For each bucket, the log of its trusted share over its share of all ``docs``, in millionths.

    Both multinomials are smoothed with the same uniform mass. A row for which ``is_trusted`` is
    null is not trusted. Without trusted text all ratios are 0, and the model objects to nothing.
    """
    every = _hash_ngrams(text_or_empty(), buckets).alias("all")
    hashed = docs.select(is_trusted.alias("trusted"), every)
    # A plain explode would hash every text a second time, to filter out the empty lists first.
    grams = hashed.select("trusted", F.explode_outer("all").alias("bucket")).dropna(
        subset="bucket"
    )
    counts = grams.groupBy("bucket").agg(F.count_if("trusted"), F.count("*")).collect()
    trusted_share = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    ratios = [0] * buckets
    for bucket, trusted, raw in counts:
        ratios[bucket] = round(
            _LOG_RATIO_SCALE * math.log((trusted + 1) / (raw * trusted_share + 1))
        )
    return ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = -0.3
) -> DataFrame:
    """Add the ``surface_statistics``, the ``score`` in nats per n-gram, and whether it is ``kept``.

    A document is kept if it passes the surface rules and scores at least ``min_score``. Each row is
    judged alone, so repeated rows and equal scores get equal verdicts. A text without tokens
    scores 0.
    """
    table = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<long>")

    def mean_ratio(grams: Column) -> Column:
        total = F.aggregate(
            grams, F.lit(0).cast("long"), lambda n, bucket: n + table[bucket]
        )
        return total / F.greatest(F.size(grams), F.lit(1)) / _LOG_RATIO_SCALE

    score = let(_hash_ngrams(text_or_empty(), len(log_ratios)), mean_ratio)
    scored = add_surface_statistics(docs).withColumn("score", score)
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )


def add_surface_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts, and ``base_failed`` for texts that are too short or too repetitive.

    - ``n_words``, and ``word_chars`` for the code points in them;
    - ``n_symbols``: characters typical of markup and spam;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside a five-word window that the text has twice or more.

    Null and empty texts count 0 throughout, and fail.
    """
    text = text_or_empty()
    every = private("words")
    lines = private("lines")
    parts = {
        every: words(text),
        lines: F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(every),
        "word_chars": F.length(F.array_join(every, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col(every)),
    }
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | repetitive
    return (
        docs.withColumns(parts)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", failed)
        .drop(every, lines)
    )


def _hash_ngrams(text: Column, buckets: int) -> Column:
    def unigrams_and_bigrams(hashes: Column) -> Column:
        return F.concat(
            F.transform(hashes, lambda token: F.pmod(token, buckets)),
            zip_with_next(
                hashes,
                lambda token, following: F.pmod(F.hash(token, following), buckets),
            ),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return let(F.transform(tokens, lambda token: F.hash(token)), unigrams_and_bigrams)


def _count_repeated_words(every: Column) -> Column:
    """Sorting 64-bit hashes puts equal windows side by side. Texts without any skip the sort."""

    def covered(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda w, at: F.struct(w.alias("window"), at.alias("at"))
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(let(F.sort_array(placed), count_words))

    def count_words(ordered: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(zip_with_next(ordered, words_of_twins)))
        )

    def words_of_twins(a: Column, b: Column) -> Column:
        spans = (
            F.sequence(twin["at"], twin["at"] + (REPEAT_WINDOW - 1)) for twin in (a, b)
        )
        return F.when(a["window"] == b["window"], F.concat(*spans)).otherwise(F.array())

    def window_hashes(hashes: Column) -> Column:
        firsts = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))
        )
        others = range(1, REPEAT_WINDOW)
        return F.transform(
            firsts, lambda h, at: F.xxhash64(h, *(hashes[at + k] for k in others))
        )

    return let(
        let(F.transform(every, lambda word: F.xxhash64(word)), window_hashes), covered
    )
