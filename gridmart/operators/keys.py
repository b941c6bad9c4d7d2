"""Dense row numbers and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.session import materialize

# The unknown member, used when a dimension lookup finds no match.
UNKNOWN_KEY = -1
UNKNOWN_LABEL = "Unknown"

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition id above.
_PARTITION_ID_EXPR = "CAST(shiftright(_at, 33) AS INT)"
_ROW_INDEX_EXPR = "(_at & (shiftleft(1L, 33) - 1))"


@dataclass(frozen=True)
class Dimension:
    """A dimension's names: table ``dim_x``, natural key ``x_id`` and surrogate key ``x_key``.

    New members are assigned surrogate keys ordered by ``leading_order``, then by id.
    """

    name: str
    leading_order: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def number(self, members: DataFrame, start: int = 1) -> DataFrame:
        """Assign consecutive surrogate keys to the members, beginning at ``start``."""
        return add_row_numbers(members, [*self.leading_order, self.id], self.key, start)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint row number column beginning at ``start``. ``order_by`` must have no ties.

    A global ``row_number`` would shuffle every row to one task. Instead, the rows are sorted into
    range partitions and materialized with their index in the partition, which is then offset by
    the sizes of the preceding partitions. Only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _at"
    )
    indexed_df = materialize(sorted_df)
    row_number_expr = f"{start} + {_build_partition_offset_expr(indexed_df)} + {_ROW_INDEX_EXPR} AS {output_column}"
    return indexed_df.selectExpr(row_number_expr, "* EXCEPT (_at)")


def _build_partition_offset_expr(indexed_df: DataFrame) -> str:
    sizes = dict(indexed_df.groupBy(F.expr(_PARTITION_ID_EXPR)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    return (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_EXPR}]"
    )
