"""Rankings and shares of aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.numbers import percentage
from gridmart.operators.keys import add_row_numbers


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows in order, with the row number prepended as ``place``.

    Each task keeps its local top ``n``, so only ``n`` rows are numbered in a single partition.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS INT) AS place", "*"
    )


def rank_all(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and append the row number as ``place``. ``order_by`` must have no ties."""
    numbered = add_row_numbers(df, order_by, "place")
    return numbered.select(*df.columns, F.col("place").cast("int")).orderBy("place")


def get_top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows in each group, including ties.

    Spark also applies the rank limit on the map side, so only each task's top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def add_share_of_parent(
    totals: DataFrame, parent_keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add each value as a percentage of its parent's total. Intended for few categories per parent."""
    parent_total = F.sum(value_column).over(Window.partitionBy(*parent_keys))
    return totals.withColumn(
        output_column, percentage(F.col(value_column), parent_total)
    )
