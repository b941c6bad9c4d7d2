"""Source mixing with proportionate-fair scheduling (Baruah et al., 1996), using Spark built-ins.

The mixture is a sequence of slots, each holding one block of documents. Block k of a source with
weight w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is
assigned to the released block with the earliest deadline. This meets all deadlines, so after any
t slots a source has contributed more than w * t - 1 blocks and fewer than w * t + 1.

With integer shares, the schedule repeats with a period equal to the sum of the shares. Only one
period is computed, and each block's slot is derived from it arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.expressions import int_div, text_or_empty
from gridmart.llm.fair_schedule import deadline, build_period_schedule, release
from gridmart.llm.frames import attach, add_group_row_numbers, private, stored


@dataclass(frozen=True)
class MixtureWeights:
    """Target weights as integer ``shares`` per source; unlisted sources are pooled under ``rest``.

    Shares can be arbitrarily large, but a full period is computed regardless of document count.
    """

    shares: Mapping[str, int]
    rest: int = 0

    def __post_init__(self) -> None:
        if min(self.all_shares) < 0 or not any(self.all_shares):
            raise ValueError(
                "shares must not be negative, and at least one must be positive"
            )

    @property
    def sources(self) -> list[str]:
        return sorted(self.shares)

    @property
    def all_shares(self) -> list[int]:
        """The shares of ``sources`` followed by ``rest``, reduced to lowest terms."""
        shares = [*(self.shares[source] for source in self.sources), self.rest]
        divisor = math.gcd(*shares) or 1
        return [share // divisor for share in shares]


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that keep small sources in full and downsample larger-than-average ones.

    Returns a ``share`` per ``source``: the number of documents it contributes. A source with r times
    the average text size contributes ``r ** exponent`` times the average, rounded to the nearest
    document (minimum one). The null source is not downsampled and is excluded from the average.
    """
    aggs = F.count("*").alias("n"), F.sum(F.octet_length(text_or_empty())).alias(
        "volume"
    )
    source_stats = stored(docs.groupBy("source").agg(*aggs))
    has_source = F.col("source").isNotNull()
    n_docs = F.col("n")
    n_bytes = F.col("volume")
    avg_bytes = F.lit(
        source_stats.filter(has_source).agg(F.avg(n_bytes)).first()[0] or 0.0
    )
    tempered = F.greatest(
        F.round(n_docs * (avg_bytes / n_bytes) ** (1 - exponent)).cast("long"), F.lit(1)
    )
    share = F.when(has_source & (n_bytes > avg_bytes), tempered).otherwise(n_docs)
    return source_stats.select("source", share.alias("share"))


def mix_sources(
    docs: DataFrame,
    weights: MixtureWeights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mixture without dropping or duplicating rows.

    ``weights`` may be a DataFrame with one row per ``source`` and an integer ``share``.
    Each ``source`` is shuffled using ``seed`` and split into blocks of ``block_size`` documents.
    Adds the source's ``weight``, the document's ``block``, that block's ``release``, ``deadline``
    and ``slot``, the document's ``position`` in the output stream, and a ``selected`` flag.

    The target weights hold until the first slot whose source is exhausted. Documents before that
    slot are selected, and their positions are contiguous except in a source's last block. With
    ``MixtureWeights``, deadline ties are broken by source name, and a null source falls under
    ``rest``. With a DataFrame, ties are broken by larger share and then by a hash of the name, and
    null is treated as a regular source. A source without a share has weight 0 and null scheduling
    columns, and is not selected. Duplicate rows each get their own position.
    """
    if isinstance(weights, MixtureWeights):
        stream_key, streams = _build_streams_from_weights(docs.sparkSession, weights)
    else:
        stream_key, streams = _build_streams_from_table(weights)
    key_cols = {
        private("stream"): stream_key,
        private("draw"): F.xxhash64("doc_id", F.lit(seed)),
        private("content"): F.xxhash64(text_or_empty()),
    }
    copy_col = private("copy")
    position_col = private("place")
    keyed = docs.withColumns(key_cols)

    # Compute positions on the keys alone to keep the text column out of most shuffles.
    keys = stored(keyed.select(*key_cols).toDF("stream", "draw", "content"))
    positions = _assign_positions(keys, stored(streams), block_size).toDF(
        *key_cols, copy_col, position_col
    )
    joined = _with_copy_numbers(keyed, keys.toDF(*key_cols), copy_col).join(
        positions, [*key_cols, copy_col]
    )
    output_cols = {
        name: F.col(position_col)[name]
        for name in positions.schema[position_col].dataType.names
    }
    return joined.withColumns(output_cols).drop(*key_cols, copy_col, position_col)


def _with_copy_numbers(df: DataFrame, keys: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number within each key, sorting only rows with duplicate keys."""
    key_cols = keys.columns
    duplicate_keys = stored(
        keys.groupBy(key_cols).count().filter("count > 1").drop("count")
    )
    row_number = F.row_number().over(Window.partitionBy(key_cols).orderBy("doc_id"))
    unique_rows = df.join(duplicate_keys, key_cols, "left_anti").withColumn(
        output_col, F.lit(1)
    )
    return unique_rows.union(
        df.join(duplicate_keys, key_cols, "left_semi").withColumn(
            output_col, row_number
        )
    )


def _build_streams_from_weights(
    spark: SparkSession, weights: MixtureWeights
) -> tuple[Column, DataFrame]:
    """Return the stream key and stream table, with a cohort for each listed source and ``rest``."""
    source_pos = F.array_position(
        F.lit(weights.sources).cast("array<string>"), F.col("source")
    )
    streams = spark.range(len(weights.all_shares)).select(
        F.col("id").alias("stream"),
        F.lit(weights.all_shares)[F.col("id").cast("int")].cast("long").alias("share"),
        F.col("id").alias("cohort"),
        F.lit(0).cast("long").alias("member"),
        F.lit(1).cast("long").alias("members"),
    )
    return (
        F.when(source_pos > 0, source_pos - 1).otherwise(len(weights.sources)),
        streams,
    )


def _build_streams_from_table(shares: DataFrame) -> tuple[Column, DataFrame]:
    """Return the stream key and a table of one stream per source, in cohorts of equal share."""
    # The prefix distinguishes a null source from an empty string.
    stream_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    share = F.col("share").cast("long")
    streams = shares.select(
        stream_key.alias("stream"), share.alias("share"), (-share).alias("cohort")
    )
    cohort_sizes = streams.groupBy("cohort").agg(F.count("*").alias("members"))
    numbered = add_group_row_numbers(streams, "cohort", ["stream"], "member")
    return stream_key, numbered.join(F.broadcast(cohort_sizes), "cohort")


def _assign_positions(
    keys: DataFrame, streams: DataFrame, block_size: int
) -> DataFrame:
    """Return each key with its row number among duplicates and a struct of its mixture position."""
    block = F.col("block")
    rank = F.col("rank")
    share = F.col("share")
    streams = streams.filter(share > 0)
    period = streams.agg(F.sum(share)).first()[0] or 1
    schedule = stored(
        build_period_schedule(
            streams.select("cohort", "share", "members").distinct(), period
        )
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        # Blocks without a share never match; use their block number as the join key to avoid skew.
        turn = F.coalesce(block % share * F.col("members") + F.col("member"), block)
        scheduled = blocks.withColumn("turn", turn).join(
            schedule, ["cohort", "turn"], "left"
        )
        return scheduled.withColumn(
            "slot", int_div(block, share) * period + F.col("slot")
        )

    block_counts = keys.groupBy("stream").agg(
        F.ceil(F.count("*") / block_size).alias("block")
    )
    first_missing_blocks = streams.join(block_counts, "stream", "left").fillna(
        0, "block"
    )
    (cutoff_slot,) = with_slots(first_missing_blocks).agg(F.min("slot")).first()

    ranked = stored(add_group_row_numbers(keys, "stream", ["draw", "content"], "rank"))
    weighted = attach(ranked, streams, "stream", "rank", "left")
    assigned = with_slots(weighted.withColumn("block", int_div(rank, block_size)))
    position_struct = F.struct(
        "block",
        "slot",
        F.coalesce(share / period, F.lit(0.0)).alias("weight"),
        release(block, share, period).alias("release"),
        deadline(block, share, period).alias("deadline"),
        (F.col("slot") * block_size + rank % block_size).alias("position"),
        F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)).alias("selected"),
    )
    copy_number = F.row_number().over(Window.partitionBy(*keys.columns).orderBy(rank))
    return assigned.select(*keys.columns, copy_number, position_struct)
