"""Load a CSV delivery, validating keys and referential integrity before publishing."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.cleanse import TRIMMED, union_all
from gridmart.plans.full_load import LoadValidationError
from gridmart.quality.references import DEPENDENT, ORPHAN, ForeignKeyValidator
from gridmart.sources.delivery import (
    REJECTED_LINES,
    REJECTION_REASONS,
    STAGED_LINES,
    stage_delivery,
)
from gridmart.sources.layouts import DELIVERED_FILES
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, create_small_df

FAULTY_LINES_TABLE = "faulty_lines"

_LINE_COLUMNS = ("line_no", "line_text")
_ANY = "any"

_REPORT_SCHEMA = (
    "run_no int, file_name string, rejected_lines bigint, orphan_rows bigint, "
    "dependent_rows bigint, clean_rows bigint"
)


def load_source_checked(
    lines_df: DataFrame, target: TableStore, strict: bool = False
) -> DataFrame:
    """Overwrite the 14 source tables with the delivery's valid rows and return counts per file.

    Lines that are malformed or violate a key constraint are rejected. Of the remaining rows,
    orphans and their dependent rows are quarantined. All are appended to ``faulty_lines`` in
    ``target`` with their ``run_no``, text and ``reason``. If there are any, a ``strict`` run raises
    ``LoadValidationError`` with the violated constraints and the counts, and leaves all source
    tables unchanged.
    """
    staging = TableStore.scratch(target.spark, "staging")
    staged_tables = stage_delivery(
        lines_df, DELIVERED_FILES, TRIMMED, staging, keep=_LINE_COLUMNS
    )
    validator = ForeignKeyValidator(staged_tables, DELIVERED_FILES)

    run_no = len(target.batches(FAULTY_LINES_TABLE)) + 1
    invalid_df = _build_faulty_lines(staging[REJECTED_LINES], validator)
    target.append(FAULTY_LINES_TABLE, invalid_df.withColumn("run_no", F.lit(run_no)))
    counts = _count_lines(
        staging[STAGED_LINES],
        target[FAULTY_LINES_TABLE].filter(F.col("run_no") == run_no),
    )
    report_df = create_small_df(
        target.spark, _build_report_rows(run_no, counts), _REPORT_SCHEMA
    )

    rejection_messages = sorted(
        f"{file_name} has {n} {reason} lines"
        for (file_name, reason), n in counts.items()
        if reason in REJECTION_REASONS
    )
    if strict and (violations := [*rejection_messages, *validator.describe()]):
        raise LoadValidationError("; ".join(violations), report_df)

    def get_valid_rows(table: str) -> DataFrame:
        return validator.sound(table).drop(*_LINE_COLUMNS)

    target.replace_all(
        LazyTables({table: partial(get_valid_rows, table) for table in staged_tables})
    )
    return report_df


def _build_faulty_lines(
    rejected_df: DataFrame, validator: ForeignKeyValidator
) -> DataFrame:
    quarantined_dfs = (
        validator.faulty(layout.name).select(
            F.lit(layout.file_name).alias("file_name"),
            *_LINE_COLUMNS,
            "reason",
            "broken_references",
        )
        for layout in DELIVERED_FILES
        if validator.may_be_faulty(layout.name)
    )
    return union_all(
        [
            rejected_df.selectExpr("*", "string(NULL) AS broken_references"),
            *quarantined_dfs,
        ]
    )


def _count_lines(
    staged_df: DataFrame, invalid_df: DataFrame
) -> Counter[tuple[str, str]]:
    """Count invalid lines by file and reason, with each file's total data lines under ``_ANY``."""
    combined_df = invalid_df.select("file_name", "reason").union(
        staged_df.select("file_name", F.lit(_ANY))
    )
    return Counter(
        {
            row[:2]: row[2]
            for row in combined_df.groupBy(combined_df.columns).count().collect()
        }
    )


def _build_report_rows(run_no: int, counts: Counter[tuple[str, str]]) -> list[tuple]:
    rows = []
    for file_name in (layout.file_name for layout in DELIVERED_FILES):
        rejected_count = sum(counts[file_name, reason] for reason in REJECTION_REASONS)
        invalid_counts = (
            rejected_count,
            counts[file_name, ORPHAN],
            counts[file_name, DEPENDENT],
        )
        rows.append(
            (
                run_no,
                file_name,
                *invalid_counts,
                counts[file_name, _ANY] - sum(invalid_counts),
            )
        )
    return rows
