"""Load a CSV delivery into typed source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.checks import count_orphans, verdict
from gridmart.operators.cleanse import TRIMMED, union_all
from gridmart.sources.csv_files import read_csv_folder
from gridmart.sources.delivery import (
    MALFORMED,
    REJECTED_LINES,
    REJECTION_REASONS,
    STAGED_LINES,
    stage_delivery,
)
from gridmart.sources.layouts import DELIVERED_FILES, PARENT_TABLES, Layout
from gridmart.sources.store import TableStore
from gridmart.tables import create_small_df


def load_tables(
    lines_df: DataFrame, target: TableStore, layouts: Sequence[Layout]
) -> None:
    """Overwrite the typed tables for ``layouts`` and the quarantine table of rejected lines."""
    with target.reload() as staging:
        staging.replace_all(stage_delivery(lines_df, layouts, TRIMMED, staging=staging))


def load_source(lines_df: DataFrame, target: TableStore) -> DataFrame:
    """Load all fourteen files of a delivery and reconcile their line counts.

    ``target`` can then be used as the source for any warehouse. Returns one row per file with
    counts of data lines, rejected lines by reason, loaded rows, and orphans (loaded rows whose
    parent was not loaded).
    """
    load_tables(lines_df, target, DELIVERED_FILES)
    return _summarize_line_counts(target)


def load_csv_folder(folder: str, target: TableStore, crlf: bool = True) -> DataFrame:
    """Load the fourteen files in a folder like ``load_source`` and return the parse results.

    Returns one row per record or malformed line, with its file name, ``first_line``,
    ``line_count``, ``outcome`` (ok or broken) and string ``fields`` (null if malformed).
    """
    load_tables(
        read_csv_folder(target.spark, folder, crlf=crlf), target, DELIVERED_FILES
    )
    is_malformed = F.col("reason").eqNullSafe(MALFORMED)
    return target[STAGED_LINES].select(
        "file_name",
        F.col("line_no").alias("first_line"),
        (F.regexp_count("line_text", F.lit("\n")).cast("bigint") + 1).alias(
            "line_count"
        ),
        F.when(is_malformed, MALFORMED).otherwise("ok").alias("outcome"),
        F.when(~is_malformed, F.col("fields")).alias("fields"),
    )


def _summarize_line_counts(store: TableStore) -> DataFrame:
    """Union the staged, rejected, loaded and orphan counts and aggregate to one row per file."""
    file_names = [(layout.file_name,) for layout in DELIVERED_FILES]
    rejection_exprs = [
        f"IF(reason = '{reason}', 1, 0) AS {reason}_lines"
        for reason in REJECTION_REASONS
    ]
    loaded_counts = count_orphans(
        {
            layout.file_name: store[layout.name].select(*layout.foreign_keys)
            for layout in DELIVERED_FILES
        },
        {column: store[table] for column, table in PARENT_TABLES.items()},
    )
    counts = union_all(
        [
            create_small_df(store.spark, file_names, "file_name string"),
            store[STAGED_LINES].selectExpr("file_name", "1 AS data_lines"),
            store[REJECTED_LINES].selectExpr("file_name", *rejection_exprs),
            loaded_counts.toDF("file_name", "loaded_rows", "orphan_rows"),
        ]
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in counts.columns[1:]
    ]
    counts_by_file = counts.groupBy("file_name").agg(*sum_exprs)
    return counts_by_file.withColumn("verdict", verdict("data_lines", "loaded_rows"))
