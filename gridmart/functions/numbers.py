"""Column expressions for 0/1 indicators and ratios with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a column or SQL expression) is true, and 0 if false or null."""
    if isinstance(condition, str):
        return F.expr(f"IF({condition}, 1, 0)")
    return F.when(condition, 1).otherwise(0)


def rounded_ratio(numerator: Column, denominator: Column, sql_type: str) -> Column:
    """Divide a number with up to three decimal places by an integer, rounding half up.

    Uses decimal arithmetic because a floating-point quotient can fall just below a rounding tie.
    Returns null if the denominator is 0 or the quotient overflows ``sql_type``.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(22,3)"), denominator.cast("decimal(19,0)")
    )
    return quotient.try_cast(sql_type)


def percentage(part: Column, total: Column, sql_type: str = "decimal(5,1)") -> Column:
    """Compute ``100 * part / total`` for integer columns, rounded with ``rounded_ratio``."""
    return rounded_ratio(part.cast("bigint") * 100, total, sql_type)


def truncated_mean(total: Column, count: Column) -> Column:
    """Compute an integer mean truncated toward zero, returning null if ``count`` is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))
