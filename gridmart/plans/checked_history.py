"""Incremental history load with referential integrity checks.

The standard load maps orphan rows to the unknown member until they are repaired. This load
quarantines them instead. Every load considers the full source, so no retry queue is needed: a
quarantined row is stored, with all foreign keys resolved, by the first load that has its parents.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_all
from gridmart.plans.audit import AUDIT_TABLE, SUCCEEDED
from gridmart.plans.full_load import LoadValidationError
from gridmart.plans.history_load import HistoryLoad
from gridmart.quality.references import ForeignKeyValidator
from gridmart.sources.layouts import WAREHOUSE_INPUTS, Layout
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables, create_small_df
from gridmart.warehouse.dimensions import RACE
from gridmart.warehouse.history import APPENDED_TABLES

HELD_ROWS_TABLE = "held_rows"

# Maps each source table to the warehouse table its quarantined rows are excluded from.
_SOURCE_TO_TARGET = {
    "races": RACE.table,
    "sprint_results": "fact_race_result",
    **{source_table: table for table, source_table in APPENDED_TABLES.items()},
}
_CHECKED_TABLES = list(dict.fromkeys(_SOURCE_TO_TARGET.values()))

_HELD_SCHEMA = (
    "table_name string, source_table string, row_key array<bigint>, reason string, "
    "broken_references string, source_row string"
)
_REPORT_SCHEMA = (
    "audit_key int, table_name string, batch_status string, held_rows bigint, "
    "released_rows bigint, rows_added bigint, total_rows bigint"
)


def load_history_checked(
    source: Tables,
    warehouse: TableStore,
    load_time: datetime,
    strict: bool = False,
    source_system: str | None = None,
) -> DataFrame:
    """Run the history load, excluding orphan rows and rows that belong to orphaned races.

    Excluded rows are appended to the warehouse's ``held_rows`` table once per load, with the audit
    key, their broken references and their values as JSON. The returned report counts, for the races
    and each appended fact table, the rows quarantined, released from quarantine since the last
    successful load, added, and stored in total.

    If any row is quarantined, a ``strict`` load changes no dimension or fact table. It is recorded
    as Failed and raises ``LoadValidationError`` with the report.
    """
    counts_before = _get_row_counts(warehouse)
    try:
        source_filter = partial(_quarantine_orphans, warehouse, strict)
        HistoryLoad(warehouse).run(source, load_time, source_system, source_filter)
    except LoadValidationError as exc:
        raise LoadValidationError(
            str(exc), _build_report(warehouse, counts_before)
        ) from None
    return _build_report(warehouse, counts_before)


def _quarantine_orphans(
    warehouse: TableStore, strict: bool, source: Tables, audit_key: int
) -> Tables:
    validator = ForeignKeyValidator(source, WAREHOUSE_INPUTS)

    def build_quarantine_rows(layout: Layout) -> DataFrame:
        invalid_df = validator.faulty(layout.name)
        source_row = F.struct(
            *(name for name in layout.columns if name in invalid_df.columns)
        )
        return invalid_df.select(
            F.lit(_SOURCE_TO_TARGET[layout.name]).alias("table_name"),
            F.lit(layout.name).alias("source_table"),
            F.array(*layout.key).alias("row_key"),
            "reason",
            "broken_references",
            F.to_json(source_row).alias("source_row"),
        )

    invalid_dfs = (
        build_quarantine_rows(layout)
        for layout in WAREHOUSE_INPUTS
        if validator.may_be_faulty(layout.name)
    )
    quarantined_df = union_all(
        [create_small_df(warehouse.spark, [], _HELD_SCHEMA), *invalid_dfs]
    ).distinct()
    warehouse.append(
        HELD_ROWS_TABLE, quarantined_df.withColumn("audit_key", F.lit(audit_key))
    )
    if strict and validator.violations:
        raise LoadValidationError("; ".join(validator.describe()), quarantined_df)
    return LazyTables(
        {
            layout.name: partial(validator.sound, layout.name)
            for layout in WAREHOUSE_INPUTS
        }
    )


def _get_row_counts(warehouse: TableStore) -> Counter[str]:
    return Counter(HistoryLoad(warehouse).sizes(_CHECKED_TABLES))


def _build_report(warehouse: TableStore, counts_before: Counter[str]) -> DataFrame:
    """Build the row count report for the latest load from the stored warehouse tables."""
    *previous_batches, (audit_key, status) = sorted(
        warehouse[AUDIT_TABLE].select("audit_key", "batch_status").collect()
    )
    succeeded_keys = [
        key
        for key, batch_status in previous_batches
        if batch_status == status == SUCCEEDED
    ]
    quarantined_df = warehouse[HELD_ROWS_TABLE].filter(
        F.col("audit_key").isin(audit_key, *succeeded_keys[-1:])
    )
    row_status_df = quarantined_df.groupBy("table_name", "source_table", "row_key").agg(
        (F.max("audit_key") == audit_key).alias("is_held")
    )
    held_counts = Counter(
        {
            r[:2]: r[2]
            for r in row_status_df.groupBy("table_name", "is_held").count().collect()
        }
    )
    counts_after = _get_row_counts(warehouse)
    report_rows = [
        (
            audit_key,
            t,
            status,
            held_counts[t, True],
            held_counts[t, False],
            counts_after[t] - counts_before[t],
            counts_after[t],
        )
        for t in _CHECKED_TABLES
    ]
    return create_small_df(warehouse.spark, report_rows, _REPORT_SCHEMA)
