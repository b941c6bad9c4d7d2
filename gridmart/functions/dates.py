"""Calendar keys, labels and literals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions.numbers import flag


def date_literal(value: date) -> Column:
    """Return a time-zone-independent date literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_key(date_col: str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def decade(year_col: str) -> Column:
    """Return the decade label for a year, e.g. ``2020s`` for 2024."""
    return F.expr(f"concat(floor({year_col} / 10) * 10, 's')")


def age_in_years(birth_date_col: str, as_of_col: str) -> Column:
    """Return the age in 365.25-day years to one decimal place, or null for 1,000 years or more."""
    return F.expr(
        f"try_cast(datediff({as_of_col}, {birth_date_col}) / 365.25 AS DECIMAL(4, 1))"
    )


def date_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date, with English names and weeks starting on Monday."""
    return {
        "day": F.expr(f"day({date_col})"),
        "month": F.expr(f"month({date_col})"),
        "month_name": F.expr(f"date_format({date_col}, 'MMMM')"),
        "quarter": F.expr(f"quarter({date_col})"),
        "year": F.expr(f"year({date_col})"),
        "decade": decade(f"year({date_col})"),
        "day_of_week": F.expr(f"weekday({date_col}) + 1"),
        "day_name": F.expr(f"date_format({date_col}, 'EEEE')"),
        "is_weekend": flag(f"weekday({date_col}) >= 5"),
    }
