"""Distinct counts over time, which are non-additive across rollup levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import decade
from gridmart.tables import Tables
from gridmart.warehouse.facts import ENTRY

# Sketches have 2 ** 14 registers, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_distinct_participants(source: Tables) -> DataFrame:
    """Estimate distinct drivers and entries with timed laps per season, per decade and overall.

    Laps are scanned once to build two HyperLogLog sketches per season. Unlike distinct counts,
    sketches are mergeable, so higher levels are rolled up from the season sketches.
    """
    seasons_df = (
        source["races"].filter("season IS NOT NULL").select("race_id", "season")
    )
    entries_df = (
        source["lap_times"].select(*ENTRY).distinct().join(seasons_df, "race_id")
    )
    sketches_df = entries_df.groupBy(decade("season").alias("decade"), "season").agg(
        F.hll_sketch_agg("driver_id", HLL_LG_CONFIG_K).alias("drivers"),
        F.hll_sketch_agg(F.xxhash64(*ENTRY), HLL_LG_CONFIG_K).alias("entries"),
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'season' WHEN 1 THEN 'decade' ELSE 'all' END"
    )
    rollup_df = sketches_df.rollup("decade", "season").agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("driver_count"),
        F.hll_sketch_estimate(F.hll_union_agg("entries")).alias("entry_count"),
    )
    return rollup_df.select("level", "decade", "season", "driver_count", "entry_count")
