"""Referential integrity checks that find orphaned source rows and their dependents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.checks import find_orphan_keys
from gridmart.operators.cleanse import union_tagged
from gridmart.session import materialize
from gridmart.sources.layouts import PARENT_TABLES, Layout
from gridmart.tables import Tables

# Rejection reasons: an orphan's parent is missing; a dependent's parent exists but was rejected.
ORPHAN = "orphan"
DEPENDENT = "dependent"


class ForeignKeyValidator:
    """Validate all foreign keys between the tables in ``layouts``, which must list parents first.

    Null foreign keys are valid. Each table's key values are counted in one scan, and only the
    invalid ids are joined back. These are materialized so Spark can broadcast them when there are
    few, and columns with no invalid ids skip the join.

    ``violations`` maps each (table, column) that has orphans to its orphan row count.
    """

    def __init__(self, source: Tables, layouts: Sequence[Layout]) -> None:
        self._source = source
        tables = {layout.name for layout in layouts}
        parents = {
            column: table for column, table in PARENT_TABLES.items() if table in tables
        }
        foreign_keys = {
            layout.name: [c for c in layout.foreign_keys if c in parents]
            for layout in layouts
        }
        child_dfs = {
            table: source[table].select(columns)
            for table, columns in foreign_keys.items()
            if columns
        }
        parent_dfs = {column: source[table] for column, table in parents.items()}
        orphan_keys = materialize(find_orphan_keys(child_dfs, parent_dfs))
        counts = (
            orphan_keys.groupBy("child_table", "column_name")
            .sum("orphan_rows")
            .collect()
        )
        self.violations = {
            (table, column): count for table, column, count in sorted(counts)
        }

        self._broken: dict[str, dict[str, DataFrame]] = {
            table: {} for table in foreign_keys
        }
        rejected_keys: dict[str, DataFrame] = {}
        for layout in layouts:
            for column in foreign_keys[layout.name]:
                invalid_ids = (
                    {DEPENDENT: rejected_keys[column]}
                    if column in rejected_keys
                    else {}
                )
                if (layout.name, column) in self.violations:
                    predicate = (
                        f"child_table = '{layout.name}' AND column_name = '{column}'"
                    )
                    invalid_ids[ORPHAN] = orphan_keys.filter(predicate).select(
                        F.col("missing_id").alias(column)
                    )
                if invalid_ids:
                    self._broken[layout.name][column] = union_tagged(
                        invalid_ids, f"_{column}"
                    )
            if layout.name in parents.values() and self._broken[layout.name]:
                (key,) = layout.key
                rejected_keys[key] = materialize(self.faulty(layout.name).select(key))

    def may_be_faulty(self, table: str) -> bool:
        """Return whether the table may contain orphan or dependent rows."""
        return bool(self._broken[table])

    def sound(self, table: str) -> DataFrame:
        """Return the rows whose foreign keys are all valid (the complement of ``faulty``)."""
        df = self._source[table]
        for column, invalid_ids in self._broken[table].items():
            df = df.join(invalid_ids, column, "left_anti")
        return df.select(self._source[table].columns)

    def faulty(self, table: str) -> DataFrame:
        """Return the table's orphan and dependent rows. Requires ``may_be_faulty(table)``.

        Adds ``reason`` and ``broken_references``, which lists the invalid foreign key columns.
        A row that is both an orphan and a dependent is reported as an orphan.
        """
        df = self._source[table]
        invalid_by_column = self._broken[table]
        for column, invalid_ids in invalid_by_column.items():
            df = df.join(invalid_ids, column, "left")
        reasons = [F.col(f"_{column}") for column in invalid_by_column]
        invalid_columns = (
            F.when(reason.isNotNull(), column)
            for reason, column in zip(reasons, invalid_by_column)
        )
        return df.filter(F.coalesce(*reasons).isNotNull()).select(
            *self._source[table].columns,
            F.when(F.lit(ORPHAN).isin(*reasons), ORPHAN)
            .otherwise(DEPENDENT)
            .alias("reason"),
            F.concat_ws(", ", *invalid_columns).alias("broken_references"),
        )

    def describe(self) -> list[str]:
        """Return a human-readable message for each violated constraint."""
        return [
            f"{table}.{column} has {count} rows without a parent in {PARENT_TABLES[column]}"
            for (table, column), count in self.violations.items()
        ]
