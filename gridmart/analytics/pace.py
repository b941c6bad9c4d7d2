"""Lap time and pit stop analytics on the timing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import get_first_rows
from gridmart.operators.sequences import BLOCK, with_block, join_per_block
from gridmart.tables import Tables
from gridmart.warehouse.facts import ENTRY

# The relative rank error of percentile_approx is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000

_CIRCUIT_SEASON_KEYS = ["circuit_id", "season"]


def reconcile_entries(source: Tables) -> DataFrame:
    """Reconcile official laps and times against timing data, with a verdict per race and driver.

    The three tables are unioned and aggregated rather than joined, which avoids join fan-out.
    """
    results_df = source["results"].dropna(subset=ENTRY)
    official_df = results_df.selectExpr(
        *ENTRY, "result_id", "laps AS result_laps", "time_ms AS result_ms"
    )
    input_dfs = [
        get_first_rows(official_df, ENTRY, "result_id").withColumn(
            "has_result", F.lit(True)
        ),
        source["lap_times"].selectExpr(*ENTRY, "lap", "time_ms"),
        source["pit_stops"].selectExpr(*ENTRY, "stop_no"),
    ]
    entries_df = (
        union_all(input_dfs)
        .groupBy(*ENTRY)
        .agg(
            F.max("result_laps").alias("result_laps"),
            F.max("result_ms").alias("result_ms"),
            F.count("lap").alias("timed_laps"),
            F.sum("time_ms").alias("timed_ms"),
            F.count("stop_no").alias("stop_count"),
            F.max("has_result").alias("has_result"),
        )
    )
    verdict = F.expr("""
        CASE WHEN has_result IS NULL THEN 'no_result'
             WHEN timed_laps = 0 THEN 'no_laps'
             WHEN result_laps <> timed_laps THEN 'lap_count_differs'
             WHEN result_ms <> timed_ms THEN 'time_differs'
             ELSE 'ok' END
    """)
    return entries_df.withColumn("verdict", verdict).drop("has_result")


def compute_stint_pace(source: Tables) -> DataFrame:
    """Aggregate lap times per entry and stint. A pit stop lap is the last lap of its stint."""
    laps_df = with_block(source["lap_times"], "lap")
    stops_df = with_block(source["pit_stops"].filter("lap IS NOT NULL"), "lap")
    in_segment = (
        "(after_lap IS NULL OR lap > after_lap) AND (to_lap IS NULL OR lap <= to_lap)"
    )
    return (
        join_per_block(
            laps_df, _split_blocks_at_pit_stops(laps_df, stops_df), ENTRY, "inner"
        )
        .filter(in_segment)
        .groupBy(*ENTRY, "stint_no")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count("*").alias("lap_count"),
            F.min("time_ms").alias("best_lap_ms"),
            F.expr(
                "try_divide(sum(time_ms), count(time_ms)) / 1000 AS avg_lap_seconds"
            ),
        )
    )


def _split_blocks_at_pit_stops(laps_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Split each block of laps into segments at pit stops and assign each a stint number.

    Stop counts are accumulated within blocks and then across them, limiting each window partition
    to one block's laps or one entry's blocks. A null bound means the start or end of the block.
    """
    block_keys = [*ENTRY, BLOCK]
    block_ends_df = laps_df.select(*block_keys).distinct()
    boundaries_df = union_all([stops_df.select(*block_keys, "lap"), block_ends_df])
    boundaries_df = boundaries_df.groupBy(*block_keys, "lap").agg(
        F.count("lap").alias("stops")
    )

    block_totals_df = boundaries_df.groupBy(*block_keys).agg(
        F.sum("stops").alias("stops")
    )
    cumulative_stops = F.sum("stops").over(Window.partitionBy(*ENTRY).orderBy(BLOCK))
    first_stints_df = block_totals_df.select(
        *block_keys, (1 + cumulative_stops - F.col("stops")).alias("first_stint")
    )

    block_window = Window.partitionBy(*block_keys).orderBy(F.asc_nulls_last("lap"))
    stint_no = F.col("first_stint") + F.sum("stops").over(block_window) - F.col("stops")
    return boundaries_df.join(first_stints_df, block_keys).select(
        *block_keys,
        F.lag("lap").over(block_window).alias("after_lap"),
        F.col("lap").alias("to_lap"),
        stint_no.cast("int").alias("stint_no"),
    )


def compute_lap_time_percentiles(source: Tables) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentile lap times per circuit and season.

    Unlike the mean, percentiles are robust to the outlier laps of a suspended race.
    """
    timed_laps_df = _get_timed_laps_with_circuit_season(source)
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "time_ms", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return timed_laps_df.groupBy(*_CIRCUIT_SEASON_KEYS).agg(
        F.count("*").alias("lap_count"),
        *[
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ],
    )


def compute_lap_time_trend(source: Tables) -> DataFrame:
    """Fit a least-squares regression of lap time on lap number per circuit and season.

    The opening lap and pit stop laps are excluded because they are slow for unrelated reasons.
    """
    stops_by_block = with_block(source["pit_stops"], "lap").groupBy(*ENTRY, BLOCK)
    stop_laps_df = stops_by_block.agg(F.collect_set("lap").alias("stop_laps"))
    has_distinct_laps = F.min("lap") < F.max("lap")
    return (
        join_per_block(
            _get_timed_laps_with_circuit_season(source), stop_laps_df, ENTRY, "left"
        )
        .filter("lap > 1 AND array_contains(stop_laps, lap) IS NOT TRUE")
        .groupBy(*_CIRCUIT_SEASON_KEYS)
        .agg(
            F.count("*").alias("lap_count"),
            F.when(has_distinct_laps, F.regr_slope("time_ms", "lap")).alias(
                "slope_ms_per_lap"
            ),
            F.when(has_distinct_laps, F.regr_intercept("time_ms", "lap")).alias(
                "intercept_ms"
            ),
        )
    )


def _get_timed_laps_with_circuit_season(source: Tables) -> DataFrame:
    laps_df = with_block(source["lap_times"], "lap")
    races_df = source["races"].select("race_id", *_CIRCUIT_SEASON_KEYS)
    blocks_df = laps_df.select(*ENTRY, BLOCK).distinct().join(races_df, "race_id")
    return join_per_block(laps_df, blocks_df, ENTRY, "inner").filter(
        "time_ms IS NOT NULL"
    )
