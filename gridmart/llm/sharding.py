"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions.

Each key seeds a pseudorandom sequence of shard counts at which it jumps to the newest shard. The
key is assigned to the last jump below the current shard count. No hash ring or lookup table is
needed, and a new shard receives an even share of the rows without any moving between old shards.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.expressions import int_div, text_or_empty
from gridmart.llm.frames import add_group_row_numbers, private

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. Even with 2**31 shards, the probability of exceeding
# this limit is below 1e-50.
_MAX_JUMPS = 128

# Spark's integer arithmetic raises on overflow, so the generator uses decimals.
_UINT64_DECIMAL = "decimal(20,0)"


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a bigint key, interpreted as an unsigned integer."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def to_uint64(value: Column) -> Column:
        return F.pmod(value, F.lit(Decimal(2**64))).cast(_UINT64_DECIMAL)

    def build_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            seed.alias("seed"), shard.alias("shard"), next_shard.alias("following")
        )

    def jump(state: Column, _: Column) -> Column:
        seed = to_uint64(state["seed"] * F.lit(Decimal(_MULTIPLIER)) + 1)
        stride = F.lit(float(2**31)) / (int_div(seed, 2**33) + 1)
        next_state = build_state(
            seed, state["following"], F.floor((state["following"] + 1) * stride)
        )
        return F.when(state["following"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    steps = F.array_repeat(zero, min(num_shards, _MAX_JUMPS))
    final_state = F.aggregate(
        steps, build_state(to_uint64(key.cast(_UINT64_DECIMAL)), zero, zero), jump
    )
    return final_state["shard"].cast("int")


def compute_shard(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is hashed like any other key."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(docs_df: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, the row number within that shard.

    The shard depends only on ``doc_id`` and the shard count. Slots are contiguous from 0, in a
    deterministic pseudorandom order. Rows with the same id, including null, share a shard and get
    distinct slots.
    """
    hash_col = private("content")
    new_columns = {
        "shard": compute_shard("doc_id", num_shards),
        hash_col: F.xxhash64(text_or_empty()),
    }
    numbered_df = add_group_row_numbers(
        docs_df.withColumns(new_columns), "shard", ["doc_id", hash_col], "slot"
    )
    return numbered_df.drop(hash_col)


def find_resharding_moves(
    docs_df: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return rows that move when shards are added, with their ``shard`` and ``grown_shard``."""
    shard_columns = {
        "shard": compute_shard("doc_id", num_shards),
        "grown_shard": compute_shard("doc_id", new_num_shards),
    }
    return docs_df.withColumns(shard_columns).filter("shard <> grown_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write rows from ``assign_shards`` to a new directory as ``shard=N/part=M``, in slot order.

    Part M holds the M-th range of ``rows_per_file`` slots, so large shards are written in parallel.
    """
    parts_df = sharded_df.withColumn("part", int_div(F.col("slot"), rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
