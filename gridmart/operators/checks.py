"""Data quality checks. Each returns its violations, and the caller decides whether to fail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_all, union_tagged
from gridmart.operators.sequences import (
    BLOCK,
    with_block,
    join_per_block,
    count_duplicates_per_block,
)
from gridmart.session import materialize
from gridmart.tables import Tables, create_small_df

OK = "OK"
MISMATCH = "MISMATCH"


@dataclass(frozen=True)
class ColumnRule:
    """A column validation rule; ``broken_when`` is a SQL predicate that matches violations."""

    column: str
    name: str
    broken_when: str


def not_null(*columns: str) -> list[ColumnRule]:
    """Build a not-null rule for each column."""
    return [ColumnRule(column, "not_null", f"{column} IS NULL") for column in columns]


def max_width(column: str, max_length: int) -> ColumnRule:
    """Build a rule that limits string length, in code points. Nulls pass."""
    return ColumnRule(column, "width", f"length({column}) > {max_length}")


def in_range(column: str, low: int | Decimal, high: int | Decimal) -> ColumnRule:
    """Build a rule that limits a number to an inclusive range. Nulls pass."""
    return ColumnRule(column, "range", f"{column} < {low} OR {column} > {high}")


def count_column_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the checked rows and violations for each rule in a single table scan."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.expr("count(*) AS checked_rows"),
            F.expr(f"count_if({rule.broken_when}) AS violations"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*rule_results).alias("findings")).select(F.inline("findings"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that occur in more than one row, ignoring keys that contain a null.

    ``row_count`` and ``distinct_rows`` distinguish exact duplicates from conflicting rows.
    """
    row_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_rows"))
    )
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter("row_count > 1")


def find_duplicate_sequence_numbers(
    df: DataFrame, group_keys: Sequence[str], seq_column: str
) -> DataFrame:
    """Run ``find_duplicate_keys`` on sequenced events, checking only blocks that have duplicates.

    Those blocks are materialized first, so Spark knows there are few and broadcasts them.
    """
    duplicate_blocks = materialize(
        count_duplicates_per_block(df, group_keys, seq_column).drop("repeats")
    )
    candidates = join_per_block(
        with_block(df, seq_column), duplicate_blocks, group_keys, "left_semi"
    ).drop(BLOCK)
    return find_duplicate_keys(candidates, [*group_keys, seq_column])


def find_orphan_keys(
    children: Tables, parents: Tables, nulls_pass: bool = True
) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count.

    ``parents`` maps a foreign key column to the table it references. The column is checked in every
    child table that has it. Each child is scanned once, and its values are aggregated before the
    join, so a frequent value is looked up only once.
    """
    unpivoted = {
        name: df.unpivot(
            [], [c for c in parents if c in df.columns], "column_name", "value"
        )
        for name, df in children.items()
    }
    foreign_keys = union_tagged(unpivoted, "child_table")
    key_counts = foreign_keys.groupBy("child_table", "column_name", "value").count()
    if nulls_pass:
        key_counts = key_counts.filter("value IS NOT NULL")
    return _anti_join_parents(key_counts, parents).selectExpr(
        "child_table", "column_name", "value AS missing_id", "count AS orphan_rows"
    )


def count_orphans(children: Tables, parents: Tables) -> DataFrame:
    """Return ``row_count`` and ``orphan_rows`` for each non-empty table, by ``table_name``.

    An orphan has at least one foreign key without a parent; nulls pass. Child tables must contain
    only foreign key columns, and ``parents`` maps each of those to the table it references.
    """
    columns = ["table_name", *parents, "count"]
    key_counts = union_tagged(children, "table_name").groupBy(*columns[:-1]).count()
    with_row_struct = key_counts.select(F.struct(*columns).alias("row"), *parents)
    foreign_keys = with_row_struct.unpivot(
        "row", list(parents), "column_name", "value"
    ).filter("value IS NOT NULL")
    orphans = _anti_join_parents(foreign_keys, parents).select("row.*").distinct()
    count_dfs = [
        key_counts.selectExpr("table_name", "count AS row_count", "0L AS orphan_rows"),
        orphans.selectExpr("table_name", "count AS orphan_rows"),
    ]
    return union_all(count_dfs).groupBy("table_name").sum().toDF(*count_dfs[0].columns)


def _anti_join_parents(foreign_keys: DataFrame, parents: Tables) -> DataFrame:
    """Return rows whose ``value`` is missing from the parent table for their ``column_name``."""
    parent_keys = {
        column: df.selectExpr(f"{column} AS value") for column, df in parents.items()
    }
    return foreign_keys.join(
        union_tagged(parent_keys, "column_name"), ["column_name", "value"], "anti"
    )


def find_multi_parent_members(
    df: DataFrame, member_column: str, parent_column: str
) -> DataFrame:
    """Return members of a hierarchy level with multiple parents; null counts as a parent.

    Includes each member's ``parent_count`` and its row count as ``id_count``.
    """
    pair_counts = (
        df.dropna(subset=[member_column]).groupBy(member_column, parent_column).count()
    )
    parent_counts = pair_counts.groupBy(member_column).agg(
        F.count("*").alias("parent_count"), F.sum("count").alias("id_count")
    )
    return parent_counts.filter("parent_count > 1")


def count_table_rows(tables: Tables, /, **conditions: Mapping[str, str]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, counting all tables in one stage.

    Each keyword argument maps table names to SQL conditions and adds a column that counts the
    matching rows. The column is null for tables without a condition.
    """
    metrics = {"row_count": dict.fromkeys(tables, "true"), **conditions}
    flag_dfs, zero_rows = [], []
    for name, df in tables.items():
        predicates = {
            column: by_table[name]
            for column, by_table in metrics.items()
            if name in by_table
        }
        flag_exprs = [
            f"IF({predicate}, 1, 0) AS {column}"
            for column, predicate in predicates.items()
        ]
        flag_dfs.append(df.selectExpr(f"'{name}' AS table_name", *flag_exprs))
        zero_rows.append(
            [name, *(0 if column in predicates else None for column in metrics)]
        )

    # Add a row of zeros per table so that empty tables still appear in the result.
    schema = ", ".join(["table_name string", *(f"{column} int" for column in metrics)])
    combined = union_all(
        [create_small_df(flag_dfs[0].sparkSession, zero_rows, schema), *flag_dfs]
    )
    return combined.groupBy("table_name").sum(*metrics).toDF("table_name", *metrics)


class RowCountObserver:
    """Collects row counts during writes using Spark observations, avoiding an extra scan."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def counting(self, name: str, df: DataFrame, condition: str = "true") -> DataFrame:
        """Attach an observation that counts the rows matching ``condition``.

        Write the result without further transformations: in the final stage, a retried task is
        counted only once.
        """
        observation = self._observations[name] = Observation()
        return df.observe(observation, F.expr(f"count_if({condition}) AS rows"))

    def totals(self) -> dict[str, int]:
        """Return the observed row counts by name. Blocks until all writes have finished."""
        return {
            name: observation.get["rows"]
            for name, observation in self._observations.items()
        }


def verdict(expected_column: str, loaded_column: str) -> Column:
    """Return OK where the two count columns match, otherwise MISMATCH."""
    return F.when(F.col(expected_column) == F.col(loaded_column), OK).otherwise(
        MISMATCH
    )


def reconcile_counts(expected: Tables, loaded: Tables) -> DataFrame:
    """Return the expected and loaded row counts, and a ``verdict``, for each ``table_name``."""
    expected_counts = count_table_rows(expected).withColumnRenamed(
        "row_count", "expected_rows"
    )
    loaded_counts = count_table_rows({name: loaded[name] for name in expected})
    joined = expected_counts.join(
        loaded_counts.withColumnRenamed("row_count", "loaded_rows"), "table_name"
    )
    return joined.withColumn("verdict", verdict("expected_rows", "loaded_rows"))


def reconcile_control_totals(
    control_totals: Mapping[str, int], loaded: Tables
) -> DataFrame:
    """Like ``reconcile_counts``, but against external control totals, adding the ``difference``."""
    loaded_counts = count_table_rows(
        {name: loaded[name] for name in control_totals}
    ).toDF("table_name", "loaded_rows")
    schema = "table_name string, expected_rows bigint"
    expected_counts = create_small_df(
        loaded_counts.sparkSession, control_totals.items(), schema
    )
    comparison_columns = {
        "difference": F.expr("loaded_rows - expected_rows"),
        "verdict": verdict("expected_rows", "loaded_rows"),
    }
    return expected_counts.join(loaded_counts, "table_name").withColumns(
        comparison_columns
    )
