"""Sequence packing: combine token pieces into training sequences with little padding.

Only a histogram of piece lengths is collected to the driver. The resulting plan specifies how many
sequences use each combination of lengths. Pieces are then assigned to matching slots in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.expressions import int_div
from gridmart.llm.frames import private, stored, materialize_with_ids
from gridmart.llm.packing_plan import PackingPattern, plan_packing
from gridmart.llm.tokens import ID_TYPE
from gridmart.operators.keys import add_row_numbers
from gridmart.tables import create_small_df

# Expand each pattern's slots in runs of this many sequences to distribute the work across tasks.
_SEQUENCES_PER_RUN = 1 << 16


def pack_pieces(
    pieces: DataFrame,
    window: int = 2048,
    grain: int = 8,
    depth: int = 3,
    order: Sequence[Column | str] = ("doc_id", "start"),
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, both contiguous from 0, to pieces with a ``length``.

    Pieces are never split, and no sequence exceeds ``window``. Lengths are rounded up to multiples
    of ``grain``, which keeps the plan small but adds about ``grain / 2`` padding tokens per piece;
    use a smaller value for very short pieces. Raises ``ValueError`` if a length is null or not
    between 1 and ``window``.

    Packing follows ``order``: pieces in a sequence come from roughly the same part of the sort
    order, and sequences are numbered by their earliest piece. Nulls sort first and ties are broken
    by a row hash, so the result does not depend on input partitioning.
    """
    if window % grain:
        raise ValueError("the window must be a multiple of the grain")
    id_col, size_col, position_col = map(private, ("piece", "size", "place"))
    length = F.col("length")
    quantized_size = F.when(
        length.between(1, window), int_div(length + grain - 1, grain)
    ).otherwise(0)
    sized = materialize_with_ids(pieces.withColumn(size_col, quantized_size), id_col)

    histogram = np.zeros(window // grain + 1, np.int64)
    for size, count in sized.groupBy(size_col).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length between 1 and {window}")

    hashable_cols = (
        name for name, dtype in pieces.dtypes if not re.search("map<|variant", dtype)
    )
    sort_key = F.struct(*order, F.xxhash64(*hashable_cols), id_col)
    piece_keys = sized.select(id_col, size_col, length, sort_key).toDF(
        "piece", "size", "length", "turn"
    )
    slots = _expand_plan_to_slots(pieces.sparkSession, plan_packing(histogram, depth))
    assigned = sized.join(
        _assign_pieces_to_slots(piece_keys, slots).toDF(id_col, position_col), id_col
    )
    output_cols = {
        name: F.col(position_col)[name] for name in ("sequence_id", "offset")
    }
    return assigned.withColumns(output_cols).drop(id_col, size_col, position_col)


def assemble_sequences(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window`` and ``piece_lengths``.

    The lengths let a trainer mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _expand_plan_to_slots(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Return one row per slot with its ``size``, its ``sequence`` and that sequence's ``phase``.

    Each pattern's sequences are assigned evenly spaced phases between 0 and 1.
    """
    start_ids = accumulate((pattern.repeats for pattern in plan), initial=0)
    rows = [
        ([*sizes.elements()], n, start_id)
        for (sizes, n), start_id in zip(plan, start_ids)
    ]
    repeats = F.col("repeats")
    run_start = F.col("run")
    repeat_index = F.col("repeat")
    return (
        create_small_df(spark, rows, "sizes array<long>, repeats long, first long")
        .withColumn(
            "run",
            F.explode(F.sequence(F.lit(0), repeats - 1, F.lit(_SEQUENCES_PER_RUN))),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "first", run_start
        )
        .withColumn("end", F.least(run_start + _SEQUENCES_PER_RUN, repeats))
        .withColumn("repeat", F.explode(F.sequence(run_start, F.col("end") - 1)))
        .select(
            F.explode("sizes").alias("size"),
            (F.col("first") + repeat_index).alias("sequence"),
            ((repeat_index + 0.5) / repeats).alias("phase"),
        )
    )


def _assign_pieces_to_slots(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each ``piece`` with a struct of its ``sequence_id`` and ``offset``.

    Each size has as many slots as pieces, so sorting both by size and joining on row number
    matches the n-th piece in sort order to the n-th slot in phase order.
    """
    numbered_slots = add_row_numbers(
        slots, ["size", "phase", "sequence"], "seat"
    ).select("seat", "sequence")
    assigned = stored(
        add_row_numbers(pieces, ["size", "turn"], "seat").join(numbered_slots, "seat")
    )
    min_sort_keys = assigned.groupBy("sequence").agg(F.min("turn").alias("turn"))
    sequence_ids = add_row_numbers(
        min_sort_keys, ["turn"], "sequence_id", start=0
    ).drop("turn")
    offset = F.sum("length").over(
        Window.partitionBy("sequence").orderBy("turn")
    ) - F.col("length")
    position_struct = F.struct("sequence_id", offset.alias("offset"))
    return assigned.join(sequence_ids, "sequence").select("piece", position_struct)
