"""Skew-tolerant group operations that never require a whole group to fit in one task.

A window function shuffles all rows of a group to one task. These operators aggregate instead, which
reduces hot groups on the map side, and add the result back with a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import flag, percentage
from gridmart.operators.skew import SALTED_ID, salt_join_keys


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates, ready to be joined to a skewed table.

    Adaptive query execution (AQE) splits a hot join key only if both sides come directly from a
    shuffle, and none is added after an aggregate on the join key. Returning the keys as aggregated
    values forces that shuffle. This has no cost if the result is small enough to broadcast.
    """
    columns = {**{key: f"any_value({key})" for key in keys}, **aggregates}
    agg_exprs = [F.expr(f"{expr} AS _{name}") for name, expr in columns.items()]
    return (
        rows.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*[f"_{name} AS {name}" for name in columns])
    )


def get_latest_rows(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the last row per key by ``order_by``, without that column. Ties must be duplicates."""
    value_columns = [name for name in rows.columns if name not in (*keys, order_by)]
    return aggregate_for_skew_join(
        rows, keys, **{name: f"max_by({name}, {order_by})" for name in value_columns}
    )


def get_first_rows(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``, without that column. Ties must be duplicates."""
    value_columns = [name for name in rows.columns if name not in (*keys, order_by)]
    return aggregate_for_skew_join(
        rows, keys, **{name: f"min_by({name}, {order_by})" for name in value_columns}
    )


def first_match_expr(condition: str, order_by: str, *columns: str) -> str:
    """Build a SQL aggregate returning the first matching row by ``order_by`` as a struct, or null.

    ``order_by`` is the struct's first field, so partial results can be merged with ``min``.
    """
    return f"min(IF({condition}, struct({order_by}, {', '.join(columns)}), NULL))"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def attach_aggregates(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add aggregates of each parent's child rows, or nulls if the parent has no children."""
    return parents.join(
        aggregate_for_skew_join(children, keys, **aggregates), list(keys), "left"
    )


def add_exists_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a 0/1 flag for whether the row's keys exist in ``other``. Keys are unique in ``rows``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_column, F.lit(1))
    return rows.join(existing_keys, list(keys), "left").fillna({flag_column: 0})


def mark_last_in_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    sequence_column: str,
    highest: str,
    is_last: str,
) -> DataFrame:
    """Add the group's maximum ``sequence_column`` and flag the rows that match it.

    Rows with a null key form their own group. Intended for low-cardinality keys such as seasons:
    Spark then broadcasts the maxima, and prunes the join from queries that use neither column.
    """
    keyed = rows.withColumn("_group", F.struct(*group_keys))
    maxima = keyed.groupBy("_group").agg(F.max(sequence_column).alias(highest))
    joined = keyed.join(maxima, "_group", "left").drop("_group")
    return joined.withColumn(is_last, flag(F.col(sequence_column) == F.col(highest)))


def filter_to_group_max(
    rows: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Keep the rows with their group's maximum value. Null keys and values never match."""
    maxima = aggregate_for_skew_join(
        rows, group_keys, **{value_column: f"max({value_column})"}
    )
    return rows.join(maxima, [*group_keys, value_column], "left_semi")


def add_gap_to_best(
    rows: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    gap_column: str,
    gap_percent_column: str,
    reference_rows: DataFrame | None = None,
    hot_keys: Sequence[int | None] = (),
) -> DataFrame:
    """Add the absolute and percentage gaps between ``value_column`` and its group's minimum.

    The minimum is computed from ``reference_rows`` if given. Rows with a null group key have no
    minimum and get null gaps. ``hot_keys`` are values of the first group column that are salted to
    spread their rows across tasks.
    """
    best = F.col("_best")
    gap = F.col(value_column) - best
    gap_exprs = {
        gap_column: gap,
        gap_percent_column: percentage(gap, best, "decimal(7,3)"),
    }
    candidates = rows if reference_rows is None else reference_rows
    minima = aggregate_for_skew_join(
        candidates, group_keys, _best=f"min({value_column})"
    )
    join_keys = list(group_keys)
    if hot_keys:
        (rows, minima), join_keys = salt_join_keys(
            rows, minima, group_keys[0], hot_keys
        ), [*group_keys, SALTED_ID]
    return (
        rows.join(minima, join_keys, "left")
        .withColumns(gap_exprs)
        .drop("_best", SALTED_ID)
    )
