"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into an ordered array of words, without normalization."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def content_hash(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as an exact deduplication key."""
    return F.unhex(F.sha2(text, 256))


def seeded_random_ints(seed: int, count: int) -> list[Column]:
    """Derive up to eight deterministic pseudorandom 32-bit integers from the seed and ``doc_id``.

    The values are the leading 32-bit words of the SHA-256 digest of ``<seed>:<doc_id>``. A null id
    is treated as an empty string.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]


def storage_order() -> Column:
    """Return a sort key that reproduces a sorted table's row order, regardless of input splits."""
    fields = {
        "file": F.input_file_name(),
        "split": F.input_file_block_start(),
        "row": F.monotonically_increasing_id(),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def zip_with_next(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""
    n_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs), combine)


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array slices before, between and after the given spans.

    Spans have a zero-based ``start`` and an exclusive ``end``, and may overlap. The first and last
    slices are always included, even if empty. Starts and ends can be sorted independently because
    no span covers the gap between the n-th end and the (n + 1)-th start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.size(items))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda a, b: F.struct(a.alias("start"), (b - a).alias("size")),
    )
    return F.transform(
        F.filter(gaps, lambda gap: gap["size"] >= 0),
        lambda gap: F.slice(items, gap["start"] + 1, gap["size"]),
    )
