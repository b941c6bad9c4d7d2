"""Tests for race traces computed from lap times."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmart.analytics.race_trace import compute_gap_trace
from tests.comparison import collect_sorted_rows


def test_partition_size_stays_bounded_as_lap_count_grows(spark):
    for num_races in (20, 80):
        laps_df = spark.range(num_races * 700).selectExpr(
            "id div 700 AS race_id",
            "id % 10 AS driver_id",
            "int(id div 10 % 70) + 1 AS lap",
        )
        laps_df = laps_df.withColumn("time_ms", F.expr("int(1000 + driver_id)"))
        trace_df = compute_gap_trace(
            laps_df.union(laps_df.filter("lap = 64")), laps_per_task=1000
        )
        partition_sizes = [
            size
            for _, size in trace_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == num_races * 700 and max(partition_sizes) < 2500

    last_lap_df = trace_df.filter("race_id = 3 AND driver_id = 2 AND lap = 70")
    assert collect_sorted_rows(last_lap_df) == [(3, 2, 70, 70_140, 3, 140, 70, 0)]
