"""Standalone queries that each run one ingestion or cleaning step on a feed folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.durations import duration_ms
from gridmart.operators import changes
from gridmart.operators.cleanse import TRIMMED, VERBATIM, union_tagged
from gridmart.sources import delivery, layouts
from gridmart.sources.feed import read_delivery, read_feed, snapshot
from gridmart.sources.store import TableStore

# Table name -> (ID column, columns holding lap time strings).
_LAP_TIME_TEXTS = {
    "qualifying": ("qualify_id", ["q1", "q2", "q3"]),
    "results": ("result_id", ["fastest_lap_time"]),
    "sprint_results": ("result_id", ["fastest_lap_time"]),
}


def stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV lines into string fields (null if malformed) and stage them partitioned by file."""
    parsed_df = delivery.split_lines(read_delivery(spark, folder))
    staged_df = parsed_df.selectExpr(
        "file_name", "line_no", "fields", "array_size(fields) AS field_count"
    )
    store = TableStore.scratch(spark, "staging")
    store.replace(delivery.STAGED_LINES, staged_df, partition_by=["file_name"])
    return store[delivery.STAGED_LINES]


def clean_and_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and cast the results CSV, counting the invalid numeric values in each row."""
    lines = read_feed(spark, folder)["csv_lines"]
    return delivery.read_file(
        lines, layouts.RESULTS, TRIMMED, count_bad_as="bad_values"
    )


def read_typed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read and cast the drivers CSV. A string is null only if it is empty or the null marker."""
    return delivery.read_file(
        read_feed(spark, folder)["csv_lines"], layouts.DRIVERS, VERBATIM
    )


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each qualifying and fastest-lap time string with its value in milliseconds."""
    feed = read_feed(spark, folder)
    unpivoted_dfs = {
        table: feed[table].unpivot(
            F.col(key).alias("row_id"), columns, "column_name", "time_text"
        )
        for table, (key, columns) in _LAP_TIME_TEXTS.items()
    }
    non_null_df = union_tagged(unpivoted_dfs, "table_name").filter(
        "time_text IS NOT NULL"
    )
    time_ms = duration_ms("time_text").alias("time_ms")
    return non_null_df.select(
        "table_name", "column_name", "row_id", "time_text", time_ms
    )


def changed_rows(
    spark: SparkSession, folder: str, since: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Return drivers added or changed from the snapshot before ``since``, with changed columns."""
    feed = read_feed(spark, folder)
    tracked_columns = [
        name for name in layouts.DRIVERS.columns if name not in ("driver_id", "url")
    ]
    changes_df = changes.detect_changes(
        snapshot(feed)["drivers"],
        snapshot(feed, before=since)["drivers"],
        ["driver_id"],
        tracked_columns,
    )
    return changes_df.select("driver_id", "change_type", "changed_columns")
