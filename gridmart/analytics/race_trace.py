"""Lap-by-lap race positions and gaps derived from the timing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.operators.sequences import pack_blocks, unpack_blocks
from gridmart.warehouse.facts import ENTRY

# Sorting this many laps uses about 100 MB of memory per task.
LAPS_PER_TASK = 1_000_000


def compute_gap_trace(
    laps_df: DataFrame, laps_per_task: int = LAPS_PER_TASK
) -> DataFrame:
    """Compute elapsed time, running position, gaps and places gained for each distinct lap.

    Elapsed time requires a time for every one of the driver's laps so far. Without it, the position
    and all other measures are null. Ties are broken by the lower driver id.

    The input may contain duplicates. Rows are counted first so the partition count scales with the
    input and task size stays bounded. Spark would size partitions by compressed bytes, which is a
    poor estimate of sort memory.
    """
    default_parallelism = laps_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(laps_df.count() // laps_per_task + 1, default_parallelism)
    blocks_df = pack_blocks(laps_df.select(*ENTRY, "lap", "time_ms"), ENTRY, "lap")
    elapsed_df = _with_elapsed_time(
        unpack_blocks(blocks_df.repartition(num_partitions, *ENTRY))
    )

    elapsed = F.col("elapsed_ms")
    lap_window = Window.partitionBy("race_id", "lap").orderBy(
        elapsed.asc_nulls_last(), "driver_id"
    )
    ranked_df = elapsed_df.repartition(num_partitions, "race_id", "lap").withColumns(
        {
            "running_position": F.when(
                elapsed.isNotNull(), F.row_number().over(lap_window)
            ),
            "gap_to_leader_ms": elapsed - F.first(elapsed).over(lap_window),
            "gap_ahead_ms": elapsed - F.lag(elapsed).over(lap_window),
        }
    )
    previous_position = F.lag("running_position").over(
        Window.partitionBy(*ENTRY).orderBy("lap")
    )
    places_gained = previous_position - F.col("running_position")
    return ranked_df.repartition(num_partitions, *ENTRY).withColumn(
        "places_gained", places_gained
    )


def _with_elapsed_time(laps_df: DataFrame) -> DataFrame:
    valid_lap_ms = F.expr("IF(lap >= 1, time_ms, NULL)")
    running_window = (
        Window.partitionBy(*ENTRY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    elapsed = F.when(
        F.count(valid_lap_ms).over(running_window) == F.col("lap"),
        F.sum(valid_lap_ms).over(running_window),
    )
    return laps_df.select(*ENTRY, "lap", elapsed.alias("elapsed_ms"))
