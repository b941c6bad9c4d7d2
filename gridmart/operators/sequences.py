"""Block-wise operations on sequences of numbered events, such as the laps of a race entry.

These sequences are long, so grouping their events into blocks greatly reduces shuffle size. A block
spans 64 consecutive numbers, which bounds its size regardless of sequence length or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.groups import aggregate_for_skew_join

BLOCK = "block"

_BLOCK_BITS = 6
_LAST_BIT = 2**_BLOCK_BITS - 1


def with_block(df: DataFrame, sequence_column: str) -> DataFrame:
    """Add a ``block`` column derived from ``sequence_column``.

    An existing block column from ``deduplicate_events`` is left as is, so Spark still knows that
    the rows are partitioned by it.
    """
    if BLOCK in df.columns:
        return df
    return df.selectExpr(
        "*", f"shiftright({sequence_column}, {_BLOCK_BITS}) AS {BLOCK}"
    )


def blocks_between(first: str, last: str) -> Column:
    """Return an array of the blocks covering the sequence numbers from ``first`` to ``last``."""
    return F.sequence(F.shiftright(first, _BLOCK_BITS), F.shiftright(last, _BLOCK_BITS))


def deduplicate_events(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Deduplicate events and add ``block``. Rows with equal keys and number must be identical.

    Like ``distinct``, this drops duplicates before the shuffle, but it also co-locates each block:
    a join on keys and block needs no further shuffle, and an aggregate by keys is already small.

    Keys and sequence numbers must not be null. An explicit filter in the plan lets all consumers
    of the result reuse one shuffle, whatever predicates Spark infers from their joins.
    """
    return unpack_blocks(pack_blocks(df, keys, sequence_column))


def pack_blocks(df: DataFrame, keys: Sequence[str], sequence_column: str) -> DataFrame:
    """Return one row per key and block, with an array of its distinct ``events``.

    Joining before ``unpack_blocks`` avoids sorting every individual event for the join.
    """
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in (*keys, sequence_column, BLOCK)
    )
    event_fields = ", ".join(name for name in df.columns if name not in (*keys, BLOCK))
    blocks = (
        with_block(df, sequence_column).filter(not_null_condition).groupBy(*keys, BLOCK)
    )
    return blocks.agg(F.expr(f"collect_set(struct({event_fields})) AS events"))


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the output of ``pack_blocks`` into one row per event, keeping all other columns."""
    return blocks.selectExpr(f"* EXCEPT (events, {BLOCK})", "inline(events)", BLOCK)


def join_per_block(
    df: DataFrame, blocks: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join events to a table with a few rows per key and block.

    Events from ``deduplicate_events`` are not reshuffled, and long sequences cannot skew the join.
    """
    return df.join(blocks, [*keys, BLOCK], how)


def build_sequence_bitmaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Build a ``taken`` bitmap of the sequence numbers present for each key and block.

    Joining this and testing ``is_absent_from_bitmap`` acts as an anti-join with no event shuffle.
    """
    return aggregate_for_skew_join(
        with_block(df, sequence_column),
        [*keys, BLOCK],
        taken=_bitmap_agg_expr(sequence_column),
    )


def get_distinct_numbers(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the distinct sequence numbers per key, shuffling only their bitmaps."""
    set_bits_expr = f"filter(sequence(0, {_LAST_BIT}), bit -> getbit(taken, bit) = 1)"
    exploded = build_sequence_bitmaps(df, keys, sequence_column).selectExpr(
        "*", f"explode({set_bits_expr}) AS bit"
    )
    return exploded.selectExpr(
        *keys, f"shiftleft({BLOCK}, {_BLOCK_BITS}) + bit AS {sequence_column}"
    )


def is_absent_from_bitmap(sequence_column: str) -> Column:
    """Test whether a number is absent from the left-joined ``build_sequence_bitmaps`` result."""
    return F.expr(f"getbit(coalesce(taken, 0L), {sequence_column} & {_LAST_BIT}) = 0")


def count_duplicates_per_block(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the blocks with duplicate sequence numbers, counting the extra rows in ``repeats``."""
    duplicate_count = F.expr(
        f"count(*) - bit_count({_bitmap_agg_expr(sequence_column)}) AS repeats"
    )
    return (
        with_block(df, sequence_column)
        .groupBy(*keys, BLOCK)
        .agg(duplicate_count)
        .filter("repeats > 0")
    )


def _bitmap_agg_expr(sequence_column: str) -> str:
    return f"bit_or(shiftleft(1L, {sequence_column} & {_LAST_BIT}))"
