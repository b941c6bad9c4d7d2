"""Duration parsing and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DURATION_PATTERN = r"\A *(?:[0-9]+:)?[0-9]+(?:\.[0-9]+)? *\z"


def duration_ms(text_col: str) -> Column:
    """Convert ``[minutes:]seconds[.fraction]`` to milliseconds with exact half-up rounding.

    Surrounding spaces are ignored. Return null for any other format or on 32-bit overflow.
    """
    minutes = f"IF(contains({text_col}, ':'), substring_index({text_col}, ':', 1), '0')"
    seconds = f"substring_index({text_col}, ':', -1)"
    total_seconds = f"try_cast({minutes} AS DECIMAL(5, 0)) * 60 + try_cast({seconds} AS DECIMAL(10, 3))"
    return F.expr(
        f"IF({text_col} RLIKE r'{_DURATION_PATTERN}', try_cast(({total_seconds}) * 1000 AS INT), NULL)"
    )


def ms_to_seconds(ms_col: str, scale: int = 3) -> Column:
    """Convert integer milliseconds to decimal seconds, rounded half up to ``scale`` places."""
    return F.expr(f"CAST({ms_col} * 0.001 AS DECIMAL(10, {scale}))")
