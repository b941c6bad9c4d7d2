"""Aggregation of fact tables by dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """An aggregate of a fact column that supports partial aggregation and merging."""

    function: Literal["count", "sum", "min", "max"]
    column: str = "*"

    def combined(self, name: str) -> Measure:
        """Return the measure that merges the partial aggregates in column ``name``."""
        return Measure("sum" if self.function == "count" else self.function, name)


ROW_COUNT = Measure("count")


def get_rollup_measures(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return the measures that roll up rows already aggregated with ``measures``."""
    return {name: measure.combined(name) for name, measure in measures.items()}


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    """Build an aliased aggregate expression for each measure."""
    return [
        F.expr(f"{m.function}({m.column}) AS {name}") for name, m in measures.items()
    ]


def aggregate(
    df: DataFrame, group_by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures for each distinct combination of the ``group_by`` columns."""
    return df.groupBy(*dict.fromkeys(group_by)).agg(*build_agg_exprs(measures))


def aggregate_fact(
    fact_df: DataFrame,
    group_by: Sequence[str | DataFrame],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate a fact table by its own columns and by attributes of inner-joined dimensions.

    Each item of ``group_by`` is a column name or a dimension. A dimension's first column is its join
    key and the others are the attributes to group by; a key-only dimension just filters the facts.

    Facts are pre-aggregated by the join keys, then rolled up as each key is replaced by its
    attributes. This reduces a skewed key to a few rows before it is joined.
    """
    dimensions = [item for item in group_by if isinstance(item, DataFrame)]
    grouping_dims = [dim_df for dim_df in dimensions if len(dim_df.columns) > 1]
    for dim_df in dimensions:
        if len(dim_df.columns) == 1:
            fact_df = fact_df.join(dim_df, dim_df.columns, "left_semi")

    group_columns = [dim_df.columns[0] for dim_df in grouping_dims]
    group_columns += [item for item in group_by if isinstance(item, str)]
    totals = aggregate(fact_df, group_columns, measures)
    for dim_df in grouping_dims:
        join_key, *attributes = dim_df.columns
        group_columns = [*group_columns[1:], *attributes]
        totals = aggregate(
            totals.join(dim_df, join_key), group_columns, get_rollup_measures(measures)
        )
    return totals
