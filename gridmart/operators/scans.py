"""Cumulative aggregates over sequences (runs) that are too long for one task.

A window over a whole run would shuffle all of it to one task. Instead, a run is split into
consecutive blocks that are scanned independently, and only one value per block is carried forward.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrefixScan:
    """A prefix scan partitioned by the ``run`` column and ordered by ``block``, then ``place``.

    Values must be non-negative. The scan includes the current row.
    """

    run: str
    block: str
    place: str

    def sum(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the running sum of ``value``."""
        return self._scan(df, value, output_column, F.sum, operator.add)

    def max(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the running maximum of ``value``, which is 0 until the first non-null value."""
        return self._scan(df, value, output_column, F.max, F.greatest)

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        output_column: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        frame_start = Window.unboundedPreceding
        carry = F.col("_carried")
        prior_blocks_window = (
            Window.partitionBy(self.run)
            .orderBy(self.block)
            .rowsBetween(frame_start, -1)
        )
        block_window = (
            Window.partitionBy(self.run, self.block)
            .orderBy(self.place)
            .rowsBetween(frame_start, 0)
        )
        block_aggs = df.groupBy(self.run, self.block).agg(
            aggregate(value).alias("_carried")
        )
        block_prefixes = block_aggs.withColumn(
            "_carried", aggregate(carry).over(prior_blocks_window)
        )
        running_value = combine(
            F.zeroifnull(carry), F.zeroifnull(aggregate(value).over(block_window))
        )
        return (
            df.join(block_prefixes, [self.run, self.block])
            .withColumn(output_column, running_value)
            .drop("_carried")
        )
